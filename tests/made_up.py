"""Synthetic tables, requests and models for the tests, with deliberate data quality issues."""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from orderlens.models.ensemble import LEAF, Ensemble, Tree
from orderlens.runtime import create_small_dataframe
from orderlens.schemas import FEATURES, SCHEMAS

# Start of a one-hour daylight saving gap in the test session's time zone.
DST_GAP_MIDNIGHT = datetime(2017, 10, 15)

DEFAULT_FEATURES = dict(
    zip(FEATURES, (9.0, -3.5, 0, 2, 80.0, 12.25, 700.0, 3.0, 450.0))
)

_FEATURE_RANGES = (
    (0, 40),
    (-20, 20),
    (1, 1),
    (1, 8),
    (0, 900),
    (0, 90),
    (0, 3000),
    (0, 5),
    (0, 900),
)


def table(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    return create_small_dataframe(spark, rows, SCHEMAS[name])


def make_payload(**overrides: object) -> str:
    return json.dumps(DEFAULT_FEATURES | overrides)


def requests(spark: SparkSession, payloads: list[str | None]) -> DataFrame:
    return table(
        spark,
        "score_requests",
        [(i, DST_GAP_MIDNIGHT, body) for i, body in enumerate(payloads)],
    )


def mutate_text(rng: random.Random, text: str, fragments: list[str]) -> str:
    """Insert or substitute a random fragment at up to three random positions in the text."""
    for _ in range(rng.randint(1, 3)):
        position = rng.randint(0, len(text))
        text = (
            text[:position]
            + rng.choice(fragments)
            + text[position + rng.randint(0, 1) :]
        )
    return text


def random_feature_values(rng: random.Random) -> list[int]:
    """Generate integer feature values, so that many fall exactly on the integer thresholds of ``random_model``."""
    return [rng.randint(low - 1, high) for low, high in _FEATURE_RANGES]


def random_model(
    seed: int,
    trees: int = 6,
    depth: int = 4,
    version: int = 1,
    leaf_chance: float = 0.15,
) -> Ensemble:
    """Build an ensemble of a single-leaf intercept followed by unbalanced trees. No split uses the last feature."""
    rng = random.Random(seed)

    def build_subtree(nodes: list, remaining_depth: int) -> int:
        node_id = len(nodes)
        nodes.append(
            (
                LEAF,
                0.0,
                LEAF,
                LEAF,
                rng.randint(-400, 400) / 1024,
                float(rng.randint(1, 50)),
            )
        )
        if remaining_depth and rng.random() >= leaf_chance:
            feature = rng.randrange(len(FEATURES) - 1)
            left = build_subtree(nodes, remaining_depth - 1)
            right = build_subtree(nodes, remaining_depth - 1)
            threshold = float(rng.randint(*_FEATURE_RANGES[feature]))
            nodes[node_id] = (
                feature,
                threshold,
                left,
                right,
                0.0,
                nodes[left][-1] + nodes[right][-1],
            )
        return node_id

    def build_tree(tree_id: int) -> Tree:
        nodes = []
        build_subtree(nodes, depth if tree_id else 0)
        return Tree(tree_id, *map(list, zip(*nodes)))

    return Ensemble(tuple(build_tree(tree_id) for tree_id in range(trees)), version)


def make_stump(
    feature: str,
    threshold: float,
    left_value: float,
    right_value: float,
    version: int = 1,
) -> Ensemble:
    nodes = (
        [FEATURES.index(feature), LEAF, LEAF],
        [threshold, 0.0, 0.0],
        [1, LEAF, LEAF],
        [2, LEAF, LEAF],
    )
    return Ensemble(
        (Tree(0, *nodes, [0.0, left_value, right_value], [4.0, 3.0, 1.0]),), version
    )


def generate_dirty_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate small tables with random nulls, duplicate rows and skewed keys (one value in a third of the rows)."""
    rng = random.Random(seed)

    def skewed_key(prefix: str, cardinality: int) -> str:
        return prefix + str(0 if rng.random() < 1 / 3 else rng.randrange(cardinality))

    def generate_rows(count: int, make_row) -> list[tuple]:
        rows = [
            tuple(None if rng.random() < 0.04 else value for value in make_row())
            for _ in range(count)
        ]
        return rows + rng.sample(rows, count // 10)

    def make_order() -> tuple:
        purchased_at = DST_GAP_MIDNIGHT + timedelta(
            days=rng.choice([0, 0, -3, -40, 25]), minutes=rng.choice([0, 30, 1380])
        )
        delivered_at = purchased_at + timedelta(
            hours=rng.choice([-30, 2, 24, 60, 72, 240, 241, 500, 900])
        )
        due_at = purchased_at.replace(hour=0, minute=0) + timedelta(
            days=rng.choice([3, 10, 10, 400])
        )
        status = rng.choice(
            ["delivered"] * 12 + ["Delivered", "delivered ", "canceled"]
        )
        return (
            skewed_key("o", 70),
            skewed_key("c", 50),
            status,
            purchased_at,
            None,
            None,
            delivered_at,
            due_at,
        )

    def make_item() -> tuple:
        price, freight = (
            Decimal(rng.randrange(limit)) / 100 for limit in (20000, 3000)
        )
        return (
            skewed_key("o", 75),
            rng.randint(1, 3),
            f"p{rng.choice([1, rng.randrange(24)])}",
            "s",
            None,
            price,
            freight,
        )

    def make_review() -> tuple:
        score = rng.choice([0, 1, 1, 2, 3, 4, 5, 5, 5, 10])
        return (
            skewed_key("r", 90),
            skewed_key("o", 75),
            score,
            rng.choice(["", " so, so "]),
            'a "b"\r\n\\',
            None,
            None,
        )

    def make_product() -> tuple:
        category = rng.choice(["café", "CAFÉ", "café ", "jogos", "unknown", "novo"])
        return (
            f"p{rng.randrange(22)}",
            category,
            *(rng.randrange(limit) for limit in (60, 900, 6, 3000, 9, 9, 9)),
        )

    def make_customer() -> tuple:
        return (
            skewed_key("c", 55),
            skewed_key("b", 25),
            "01234",
            "town",
            rng.choice(["XA", "XA", "xa", "XB", "XC", "unknown"]),
        )

    def make_update(update_id: int) -> tuple:
        raw_timestamps = [
            "2018-06-03 10:00:00",
            "2018-06-09T00:00:00",
            " 2018-05-20 ",
            "2017-10-15",
        ] * 4 + ["", None, "n/a"]
        status = rng.choice(["delivered", "delivered", "canceled", None])
        exported_at = datetime(2018, 6, rng.randint(1, 4))
        return (
            update_id,
            exported_at,
            rng.choice([skewed_key("o", 90)] * 9 + [None]),
            "c1",
            status,
            *rng.choices(raw_timestamps, k=3),
        )

    def make_request(request_id: int) -> tuple:
        valid_payload = make_payload(**dict(zip(FEATURES, random_feature_values(rng))))
        invalid_payloads = [
            None,
            "{",
            make_payload(items_count=1.5),
            make_payload(is_delayed=True, avg_photos_qty="NaN"),
        ]
        received_at = rng.choice(
            [DST_GAP_MIDNIGHT, datetime(2018, 6, 7, 23, 59), datetime(2018, 6, 8)]
        )
        return (
            request_id,
            received_at,
            valid_payload if rng.random() < 0.8 else rng.choice(invalid_payloads),
        )

    translations = [
        ("café", "coffee"),
        ("jogos", "games"),
        ("jogos", "toys"),
        (None, "x"),
        ("novo", None),
    ]
    updates = [make_update(i) for i in range(60)]
    request_log = [make_request(i) for i in range(80)]
    return {
        "shop_orders": generate_rows(100, make_order),
        "order_items": generate_rows(150, make_item),
        "order_reviews": generate_rows(100, make_review),
        "products": generate_rows(30, make_product),
        "category_translation": translations,
        "shop_customers": generate_rows(80, make_customer),
        "order_updates": updates + updates[:9],
        "review_files": [
            (
                1,
                DST_GAP_MIDNIGHT,
                "order_id,review_score\no1,5\no1,5\no0,\no80,1\no2,bad\n,3",
            )
        ],
        "score_requests": request_log + request_log[:1] * 40,
    }


def write_shop(
    spark: SparkSession, folder: Path, tables: dict[str, list[tuple]]
) -> str:
    """Write all tables and three model versions as Parquet. Tables missing from ``tables`` are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            table(spark, name, tables.get(name, [])).toArrow(),
            folder / f"{name}.parquet",
        )
    models = (
        random_model(version, version=version).to_frame(spark).toArrow()
        for version in (1, 2, 3)
    )
    pq.write_table(pa.concat_tables(models), folder / "model_trees.parquet")
    return str(folder)
