"""Data skew tests where all rows share one order, product and customer. A many-to-many join would never finish."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, monotonically_increasing_id, sequence

from orderlens.analytics import audits, customers, delivery
from orderlens.runtime import materialize
from orderlens.shop import Shop
from tests import made_up
from tests.support import EXPORT_DATE

NUM_COPIES = 40_000

ROWS = {
    "shop_orders": (
        "o",
        "c",
        "delivered",
        *(datetime(2018, 1, day) for day in (1, 1, 2, 12, 10)),
    ),
    "order_reviews": ("r", "o", 1, None, None, None, None),
    "order_items": ("o", 1, "p", "s", None, Decimal("2.50"), Decimal("0.25")),
    "products": ("p", "jogos", 1, 30, 2, 100, 1, 1, 1),
    "shop_customers": ("c", "b", "01234", "town", "XA"),
}


@pytest.fixture(scope="module")
def shop(spark):
    def build_skewed_table(name):
        if name not in ROWS:
            return made_up.table(spark, name, [])
        base_df = made_up.table(spark, name, [ROWS[name]])
        return materialize(
            base_df.select("*", explode(sequence(lit(1), lit(NUM_COPIES)))).drop("col")
        )

    return Shop(build_skewed_table, EXPORT_DATE)


def test_features(shop, as_if_large):
    combinations = NUM_COPIES**4
    totals = (2.5 * combinations, 0.25 * combinations)
    assert shop.features.collect() == [
        ("o", 1, 11, 2, 1, combinations, *totals, 100.0, 2.0, 30.0)
    ]


def test_delivery_statistics(shop, as_if_large):
    states = delivery.confidence_interval_by_state(
        shop.review_sample, shop.customers, shop.clean_orders
    )
    assert states.collect() == [("XA", NUM_COPIES**2, 11.0, 0.0, 11.0, 11.0)]
    categories = delivery.effect_by_category(
        shop.review_sample, shop.items, shop.clean_products
    )
    assert categories.collect() == [
        ("jogos", 0, NUM_COPIES**2, None, 1.0, 0.0, None, None)
    ]


def test_join_cardinality_audit(shop, as_if_large):
    assert (
        sorted(
            row.pair_count
            for row in audits.audit_join_cardinality(shop.table).collect()
        )
        == [0] + [NUM_COPIES**2] * 6
    )


def test_one_customer_id_mapped_to_many_buyers(shop, as_if_large):
    buyers = materialize(
        shop.customers.withColumn(
            "customer_unique_id", F.hex(monotonically_increasing_id())
        )
    )
    assert customers.repeat_purchase_rates(
        shop.orders, shop.reviews, buyers
    ).collect() == [(1, 1, NUM_COPIES, 0, 0.0)]
    for estimate in customers.estimate_delayed_buyers(
        shop.clean_orders, buyers
    ).collect():
        assert (
            estimate.approx_buyers
            == estimate.approx_delayed_buyers
            == pytest.approx(NUM_COPIES, rel=0.05)
        )
