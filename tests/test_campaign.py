"""Tests for the retention campaign job. The orders and buyers defined here are synthetic."""

from datetime import datetime
from decimal import Decimal

import pytest

from orderlens import plans
from orderlens.jobs.campaign import Campaign
from orderlens.plans import sql
from orderlens.shop import Shop
from orderlens.sources.stored import StoredTable
from tests import made_up
from tests.support import EXPORT_DATE, assert_matches_sql, assert_same_rows, data_folder

# (order ID, customer ID, delivery day). All orders were due on the 10th, and any late order is high risk.
ORDERS = [
    ("o2", "c1", 12),
    ("o1", "c2", 12),
    ("o3", "c3", 5),
    ("o4", "c4", 12),
    ("o5", "nobody", 12),
    ("o6", "c6", 5),
]
BUYERS = [
    ("c1", "ann"),
    ("c2", "ann"),
    ("c2", "bo"),
    ("c2", "bo"),
    ("c3", "cy"),
    ("c4", "di"),
    ("c6", "ed"),
]


def test_deduplicates_buyers_across_reruns_and_interruptions(
    spark, tmp_path, monkeypatch
):
    def in_may(day):
        return datetime(2018, 5, day)

    tables = {
        "shop_orders": [
            (
                order,
                customer,
                "delivered",
                in_may(1),
                None,
                None,
                in_may(day),
                in_may(10),
            )
            for order, customer, day in ORDERS
        ],
        "shop_customers": [(*pair, None, None, None) for pair in BUYERS],
        "order_items": [
            (order, 1, "p", "s", None, Decimal(5), Decimal(1)) for order, _, _ in ORDERS
        ],
        "order_reviews": [("r", "o4", None, None, None, None, None)],
        "products": [("p", "jogos", *[1] * 7)],
        "order_updates": [
            (
                update_id,
                in_may(30),
                order,
                customer,
                status,
                "2018-05-01",
                "2018-05-20",
                "2018-05-10",
            )
            for update_id, (order, customer, status) in enumerate(
                [
                    ("o3", "c3", "delivered"),
                    ("o6", "c6", "delivered"),
                    ("o1", "c2", "canceled"),
                    (None, "c1", None),
                ]
            )
        ],
        "review_files": [(1, in_may(30), "order_id,review_score\no6,1\no3,bad")],
    }
    shop = Shop(
        lambda name: made_up.table(spark, name, tables.get(name, [])), EXPORT_DATE
    )
    campaign = Campaign(spark, shop, str(tmp_path))
    model = made_up.make_stump("is_delayed", 1.0, -1.0, 1.0)
    incremental_inputs = (shop.table("order_updates"), shop.table("review_files"))

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    campaign.run(model)
    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(StoredTable, "append", raise_interrupt)
        campaign.run(model, *incremental_inputs)
    campaign.run(model, *incremental_inputs)
    campaign.run(model)

    outbox = campaign.outbox.read().collect()
    assert_same_rows(
        (row[:3] for row in outbox),
        [("ann", 1, "o1"), ("bo", 1, "o1"), ("cy", 2, "o3")],
    )
    assert all(
        row.churn_probability == 0.7311 and "73.11%" in row.prompt for row in outbox
    )
    assert [row.order_id for row in campaign.without_buyer.read().collect()] == ["o5"]
    assert (
        campaign.orders.quarantine.read().count()
        == campaign.late.quarantine.read().count()
        == 1
    )


def test_first_run_selects_buyers_with_high_risk_unreviewed_orders(spark):
    folder = data_folder("sf0.01")
    outbox = plans.model_quality.retention_campaign_run(spark, folder)
    expected_sql = """
        SELECT customer_unique_id, max(churn_probability) AS churn_probability
        FROM $score_unreviewed_orders JOIN $clean_orders USING (order_id) JOIN shop_customers USING (customer_id)
        WHERE is_high_risk AND customer_unique_id IS NOT NULL GROUP BY 1"""
    first_run = outbox.where("run_no = 1").select(
        "customer_unique_id", "churn_probability"
    )
    assert_matches_sql(first_run, folder, sql.expand(expected_sql))
    assert (
        first_run.count()
        < outbox.count()
        == outbox.select("customer_unique_id").distinct().count()
    )
