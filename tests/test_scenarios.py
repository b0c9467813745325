"""Tests for delivery scenario features, using a small set of synthetic orders."""

from datetime import datetime
from decimal import Decimal

import pytest

from orderlens.analytics.logistics import build_scenario_features
from orderlens.runtime import materialize
from orderlens.shop import Shop
from tests import made_up
from tests.support import assert_same_rows

# Order "a" has an exact duplicate; order "b" has two rows with different delivery dates.
ROWS = {
    "shop_orders": [
        (
            order_id,
            "c",
            "delivered",
            *(datetime(2018, 1, day) for day in (1, 1, 1, delivery_day, 10)),
        )
        for order_id, delivery_day in (("a", 12), ("a", 12), ("b", 3), ("b", 4))
    ],
    "order_reviews": [("r", order_id, 1, None, None, None, None) for order_id in "ab"],
    "order_items": [
        (order_id, 1, "p", "s", None, Decimal(price), Decimal(1))
        for order_id, price in (("a", 10), ("b", 7))
    ],
    "products": [("p", "jogos", 1, 30, 2, 100, 1, 1, 1)],
}


@pytest.fixture
def changed(spark, as_if_large):
    shop = Shop(
        lambda name: materialize(made_up.table(spark, name, ROWS.get(name, [])))
    )
    return build_scenario_features(
        shop.orders, shop.reviews, shop.items, shop.clean_products, [(3, 0)]
    )


def test_scenarios_are_exploded_after_all_joins(changed):
    plan = changed._jdf.queryExecution().executedPlan().toString()
    downstream_plan, _, upstream_plan = plan.partition("Generate inline")
    assert "Join" in upstream_plan
    assert not any(
        operator in downstream_plan
        for operator in ("Join", "Sort", "Aggregate", "Exchange")
    )


def test_order_rows_merge_only_when_identical_within_scenario(changed):
    features_df = changed.select(
        "days_faster",
        "actual_delivery_days",
        "is_delayed",
        "items_count",
        "total_order_value",
    )
    baseline_rows = [(0, 11, 1, 2, 20.0), (0, 2, 0, 1, 7.0), (0, 3, 0, 1, 7.0)]
    assert_same_rows(
        features_df.collect(), [*baseline_rows, (3, 8, 0, 2, 20.0), (3, 0, 0, 2, 14.0)]
    )
