"""Streaming tests. Each query is fed shuffled micro-batches, stopped, and forced to replay its last batch on restart."""

import os
import random
import uuid
from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from orderlens.models.ensemble import ModelNotFoundError
from orderlens.operators.rows import merge_partial_sums
from orderlens.plans import sql
from orderlens.plans.inputs import models_path, open_shop
from orderlens.runtime import (
    ensure_checkpoint_folder,
    estimate_input_bytes,
    materialize,
    session_settings,
    create_small_dataframe,
)
from orderlens.shop import Shop
from orderlens.sources.stored import StoredTable, read_table
from orderlens.streaming import orders, requests, reviews, state
from orderlens.streaming.feeds import StreamConfig
from orderlens.streaming.state import BatchLog, Buckets, ArrivalHistory
from tests import made_up
from tests.support import (
    EXPORT_DATE,
    assert_matches_sql,
    assert_same_rows,
    count_rows_read,
)

# Backdate the last input file to simulate a late copy that preserves its modification time.
PAST_EPOCH_SECONDS = 1_500_000_000


class StreamReplay:
    def __init__(self, data_dir, temp_dir):
        self.folder, self.scratch = data_dir, temp_dir
        self.run = StreamConfig(
            str(temp_dir / "output"), str(temp_dir / "progress"), files_per_batch=1
        )

    def inbox(self, table):
        (self.scratch / table).mkdir(exist_ok=True)
        return str(self.scratch / table)

    def deliver(self, tables, *batch_ids):
        for table in tables:
            rows = pq.read_table(f"{self.folder}/{table}.parquet")
            shuffled_indices = random.Random(0).sample(range(len(rows)), len(rows))
            for batch_id in batch_ids:
                pq.write_table(
                    rows.take(shuffled_indices[batch_id::3]),
                    f"{self.inbox(table)}/{batch_id}.parquet",
                )

    def __call__(self, start, *tables):
        """Run the query, delete its last commit marker to simulate a crash after the output write, then restart it."""
        self.deliver(tables, 0, 1)
        start(*map(self.inbox, tables)).awaitTermination()
        for commit_file in ("1", ".1.crc"):
            (
                self.scratch / "progress" / "checkpoint" / "commits" / commit_file
            ).unlink()
        self.deliver(tables, 2)
        for table in tables:
            os.utime(
                f"{self.inbox(table)}/2.parquet",
                (PAST_EPOCH_SECONDS, PAST_EPOCH_SECONDS),
            )
        restarted_query = start(*map(self.inbox, tables))
        restarted_query.awaitTermination()
        assert [progress.batchId for progress in restarted_query.recentProgress] == [
            1,
            2,
        ]

    def check(self, actual_df, expected_sql):
        assert_matches_sql(actual_df, self.folder, sql.expand(expected_sql))


@pytest.fixture
def replay(spark, messy_folder, tmp_path):
    """Yield a StreamReplay with a bucket size small enough that the test tables span several buckets."""
    with session_settings(spark, {"spark.orderlens.stream.bucketBytes": "1500"}):
        yield StreamReplay(messy_folder, tmp_path)


def test_each_request_gets_exactly_one_response(spark, replay):
    model_path = models_path(spark, replay.folder)
    replay(
        lambda input_dir: requests.start_scoring(
            spark, input_dir, model_path, replay.run
        ),
        "score_requests",
    )
    replay.check(
        requests.read_responses(spark, replay.run.output), "FROM $score_with_retention"
    )


def test_replayed_batch_does_not_regenerate_offers(
    spark, replay, tmp_path, monkeypatch
):
    model_path = models_path(spark, replay.folder)
    calls_dir = tmp_path / "calls"
    calls_dir.mkdir()

    def generate_offer(request):
        (calls_dir / uuid.uuid4().hex).touch()
        return f"Offer {request.request_id}"

    def start_query(input_dir):
        return requests.start_scoring(
            spark,
            input_dir,
            model_path,
            replay.run,
            generator=generate_offer,
            concurrent_calls=8,
        )

    def raise_write_error(*args):
        raise OSError("The responses cannot be written.")

    replay.deliver(["score_requests"], 0)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="cannot be written"
    ):
        patch.setattr(BatchLog, "append", raise_write_error)
        start_query(replay.inbox("score_requests")).awaitTermination()
    assert list(calls_dir.iterdir())
    replay(start_query, "score_requests")

    responses_df = requests.read_responses(spark, replay.run.output)
    offer_expr = "if(is_high_risk, 'Offer ' || request_id, retention_strategy) AS retention_strategy"
    replay.check(
        responses_df, f"SELECT * REPLACE ({offer_expr}) FROM $score_with_retention"
    )
    assert (
        len(list(calls_dir.iterdir()))
        == read_table(spark, replay.run.output).where("is_high_risk").count()
    )
    with pytest.raises(ValueError, match="begun with a text generator"):
        requests.start_scoring(
            spark, replay.inbox("score_requests"), model_path, replay.run
        )


def test_scoring_does_not_start_without_a_model(spark, replay, tmp_path):
    with pytest.raises(ModelNotFoundError):
        requests.start_scoring(
            spark, str(tmp_path / "requests"), str(tmp_path / "model"), replay.run
        )
    assert not list(tmp_path.iterdir())


def test_hourly_metrics_count_each_request_exactly_once(spark, replay):
    model_path = models_path(spark, replay.folder)
    replay(
        lambda input_dir: requests.start_monitor(
            spark, input_dir, model_path, replay.run
        ),
        "score_requests",
    )
    replay.check(
        read_table(spark, replay.run.output),
        """SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS request_count, count(error) AS error_count,
                  count(*) FILTER (p >= 0.5) AS high_risk_count, avg(p) AS mean_probability
           FROM $request_scores WHERE model_version = 3 GROUP BY 1""",
    )


def test_cleaned_orders_reflect_latest_updates(spark, replay):
    shop = Shop.from_folder(spark, replay.folder, date(2018, 7, 1))
    replay(
        lambda input_dir: orders.start_clean_orders(spark, input_dir, shop, replay.run),
        "order_updates",
    )
    replay.check(
        orders.read_clean_orders(spark, replay.run.output),
        "WITH given AS (SELECT *, TIMESTAMP '2018-07-01' AS as_of FROM $updated_orders) FROM $delivery_measures",
    )


def test_features_include_late_arriving_line_items(spark, replay, as_if_large):
    shop = open_shop(spark, replay.folder)
    replay(
        lambda input_dir: orders.start_features(spark, input_dir, shop, replay.run),
        "order_items",
    )
    replay.check(read_table(spark, replay.run.output), "FROM $order_features")


def test_only_affected_orders_are_rewritten_even_if_all_buckets_are_read(
    spark, replay, as_if_large, monkeypatch
):
    monkeypatch.setattr(state, "_DENSE_BATCH_BYTES", 0)
    timestamps = [datetime(2018, 1, day) for day in (1, 1, 2, 12, 10)]
    static_tables = {
        "shop_orders": [
            (order_id, "c", "delivered", *timestamps)
            for order_id in ("early", "late", None)
        ],
        "order_reviews": [
            ("r", order_id, 1, None, None, None, None)
            for order_id in ("early", "late", None)
        ],
        "products": [
            (product_id, "jogos", 1, 30, 2, 100, 1, 1, 1) for product_id in ("p", None)
        ],
        "category_translation": [],
    }
    shop = Shop(
        lambda name: made_up.table(spark, name, static_tables[name]), EXPORT_DATE
    )
    input_dir = replay.inbox("order_items")
    amount = Decimal("2.50")

    def run_batch(*line_items):
        rows = [
            (order_id, 1, product_id, "s", None, price, price)
            for order_id, product_id, price in line_items
        ]
        made_up.table(spark, "order_items", rows).coalesce(1).write.parquet(
            input_dir, "append"
        )
        with session_settings(spark, {"spark.orderlens.stream.bucketBytes": "100"}):
            orders.start_features(spark, input_dir, shop, replay.run).awaitTermination()
        latest_write_df = spark.read.parquet(
            StoredTable(spark, replay.run.output).writes()[-1].path
        )
        return latest_write_df.select(
            "order_id", "items_count", "total_order_value"
        ).collect()

    assert run_batch(
        ("early", "p", amount), *[("late", "p", None)] * 2, (None, "p", amount)
    ) == [("early", 1, 2.5)]
    assert run_batch() == []
    assert run_batch(("late", "p", amount), ("early", None, amount)) == [
        ("late", 3, 2.5)
    ]
    stored_df = read_table(spark, replay.run.output).select("order_id", "items_count")
    assert_same_rows(stored_df.collect(), [("early", 1), ("late", 3)])


def test_statistics_are_published_after_each_batch(spark, replay):
    shop = open_shop(spark, replay.folder)
    replay(
        lambda input_dir: reviews.start_statistics(spark, input_dir, shop, replay.run),
        "order_reviews",
    )
    output_table = StoredTable(spark, replay.run.output)
    assert len(output_table.writes()) == 3
    expected_sql = "FROM (SELECT n_on_time, n_delayed FROM $mann_whitney_u) POSITIONAL JOIN $delivery_review_stats"
    replay.check(output_table.read(), expected_sql)


def test_join_emits_each_match_once_regardless_of_arrival_order(
    spark, replay, as_if_large
):
    checkpoint_dir = Path(ensure_checkpoint_folder(spark).removeprefix("file:"))
    paths_before = set(checkpoint_dir.rglob("orderlens-*"))
    replay(
        lambda *input_dirs: reviews.start_order_review_join(
            spark, *input_dirs, replay.run, EXPORT_DATE
        ),
        "shop_orders",
        "order_reviews",
    )
    assert set(checkpoint_dir.rglob("orderlens-*")) == paths_before
    replay.check(
        read_table(spark, replay.run.output),
        """SELECT order_id, review_id, review_score, actual_delivery_days,
                  if(is_delayed = 1, 'delayed', 'on_time') AS cohort, (review_score <= 2)::INT AS is_low_rating
           FROM $review_sample""",
    )


def test_rejects_mismatched_output_and_progress_directories(spark, replay, tmp_path):
    shop = open_shop(spark, replay.folder)
    input_dir = replay.inbox("order_reviews")
    replay.deliver(["order_reviews"], 0)
    reviews.start_statistics(spark, input_dir, shop, replay.run).awaitTermination()
    for config_field in ("progress", "output"):
        with pytest.raises(ValueError, match="was not written by the stream"):
            reviews.start_statistics(
                spark,
                input_dir,
                shop,
                replace(replay.run, **{config_field: str(tmp_path / "new")}),
            )


def test_small_batch_prunes_most_of_large_history(spark, tmp_path):
    def open_history():
        return ArrivalHistory(
            spark, str(tmp_path), "key", lambda df: merge_partial_sums([df], "key")
        )

    batch_df = create_small_dataframe(
        spark, [("7", 1), ("new", 1)], "key STRING, n BIGINT"
    )
    with session_settings(spark, {"spark.orderlens.stream.bucketBytes": "20000"}):
        open_history().append(
            materialize(
                spark.range(100_000).selectExpr("string(id) AS key", "1L AS n")
            ),
            "batch-0",
        )
        history = open_history()
        pruned_df = history.near(batch_df, before=history.append(batch_df, "batch-1"))
    assert pruned_df.join(batch_df, "key", "left_semi").collect() == [("7", 1)]
    assert estimate_input_bytes(pruned_df) < estimate_input_bytes(history.read()) / 10


def test_dense_batch_skips_bucket_pruning_scan(spark):
    keys_df = materialize(
        spark.range(50_000).selectExpr("md5(string(nullif(id, 0))) AS key")
    )
    with session_settings(spark, {"spark.orderlens.stream.bucketBytes": "500000"}):
        buckets = Buckets.store(keys_df, "key")
    assert len(buckets.folders) > 1
    assert count_rows_read(spark, lambda: buckets.near(keys_df)) == 0
    assert buckets.near(keys_df).count() == 50_000


def test_batch_log_bounds_directories_to_read_over_many_batches(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path))
    for batch_id in range(30):
        batch_df = spark.range(batch_id, batch_id + 1, 1, 1)
        label = f"batch-{batch_id}"
        log.append(batch_df, label)
        if batch_id % 4 == 0:
            log = BatchLog(spark, str(tmp_path))
            log.append(batch_df, label)
        assert len(log.writes()) <= 9
    assert sorted(row.id for row in read_table(spark, str(tmp_path)).collect()) == list(
        range(30)
    )
