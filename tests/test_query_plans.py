"""Tests for the physical plan properties that determine how reports scale to large tables."""

import re

import pytest
from pyspark.sql.functions import col

from orderlens import plans
from orderlens.operators import rows as row_operators
from orderlens.plans.inputs import read_logged_requests, open_shop, load_served_model
from orderlens.runtime import session_settings
from orderlens.serving.responses import respond
from tests.support import data_folder


@pytest.fixture
def folder(spark):
    untruncated_plan_settings = {
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.sql.debug.maxToStringFields": "1000",
    }
    with session_settings(spark, untruncated_plan_settings):
        yield data_folder("sf0.001")


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_features_scan_each_source_once_with_pushdown_and_column_pruning(spark, folder):
    plan = get_physical_plan(plans.tables.order_features(spark, folder))
    assert plan.count("FileScan") == 5
    assert re.search(r"PushedFilters: \[[^\]]*\(order_status,delivered\)", plan)
    for unused_column in (
        "review_comment_message",
        "seller_id",
        "customer_id",
        "product_length_cm",
    ):
        assert unused_column not in plan


def test_features_do_not_broadcast_tables_above_threshold(spark, folder, as_if_large):
    plan = get_physical_plan(plans.tables.order_features(spark, folder))
    broadcast_inputs = re.findall(r"BroadcastExchange.*\n(.*)", plan)
    assert broadcast_inputs and all(
        "LocalTableScan [_hot_key" in child for child in broadcast_inputs
    )


def test_large_orders_and_reviews_are_shuffled_once_each(spark, folder, as_if_large):
    plan = get_physical_plan(plans.tables.order_features(spark, folder))
    assert len(re.findall(r"Exchange hashpartitioning\(order_id", plan)) == 3


def test_order_line_facts_execute_joins_once(spark, folder, as_if_large, monkeypatch):
    materialized_plans = []
    materialize = row_operators.materialize
    monkeypatch.setattr(
        row_operators,
        "materialize",
        lambda df: materialized_plans.append(get_physical_plan(df)) or materialize(df),
    )
    assert "Join" not in get_physical_plan(plans.tables.order_line_facts(spark, folder))
    assert [
        (plan.count("FileScan"), plan.count("SortMergeJoin"))
        for plan in materialized_plans
    ] == [(5, 4)]


def test_requests_are_deduplicated_without_shuffling_payloads(spark, folder):
    (exchange,) = re.findall(
        "Exchange.*", get_physical_plan(read_logged_requests(spark, folder))
    )
    assert "payload" not in exchange


def test_request_scoring_avoids_shuffles_and_recomputation(spark, folder):
    responses_df = respond(
        open_shop(spark, folder).table("score_requests"),
        load_served_model(spark, folder),
        str,
    )
    plan = get_physical_plan(responses_df.where(col("error").isNull()))
    assert "Exchange" not in plan and "BatchEvalPython" not in plan
    assert (
        plan.count("from_json"),
        plan.count("tree_margin"),
        plan.count("generate_offers"),
    ) == (2, 1, 1)


def test_top_risk_customers_applies_group_limit_before_shuffle(spark, folder):
    plan = get_physical_plan(plans.model_quality.top_risk_customers(spark, folder))
    assert re.search(r"WindowGroupLimit \[customer_state.*Partial", plan)


@pytest.mark.parametrize(
    "name",
    [
        "score_reviewed_orders",
        "score_unreviewed_orders",
        "risk_threshold_sweep",
        "tree_attributions",
        "high_risk_reasons",
    ],
)
def test_model_is_applied_once(spark, folder, name):
    plan = get_physical_plan(plans.catalog()[name](spark, folder))
    assert plan.count("tree_margin") == 1 and plan.count("shapley_values") <= 1
    assert "Cartesian" not in plan and "NestedLoop" not in plan
