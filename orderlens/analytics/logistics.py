"""Delay attribution, delivery survival analysis and what-if delivery scenarios."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    greatest,
    inline,
    least,
    lit,
    make_dt_interval,
    product,
    sqrt,
    struct,
    try_divide,
    when,
)

from orderlens.analytics.cleaning import (
    as_of_time,
    delivery_columns,
    delivery_measures,
    is_delivered,
)
from orderlens.analytics.features import (
    DELIVERY_FEATURES,
    aggregate_baskets,
    aggregate_products,
    count_reviews,
    with_basket_features,
)
from orderlens.functions.risk import is_high_risk, is_low_rating
from orderlens.functions.times import month_start, whole_days_between
from orderlens.operators.joins import lookup_join
from orderlens.operators.rows import count_duplicates_by_key, union_by_name
from orderlens.runtime import materialize, create_small_dataframe
from orderlens.schemas import FEATURES, ORDER_TIMESTAMP_COLUMNS

IN_PROGRESS_STATUSES = ("created", "invoiced", "processing", "shipped")

SCENARIO_COLUMNS = ("days_faster", "days_promised_later")
BASELINE_SCENARIO = (0, 0)


def seller_delay_causes(
    orders: DataFrame, items: DataFrame, reviews: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Count delivered orders per seller and attribute delays to either a late carrier handover or transit.

    An order counts once per seller. Its handover is late if the earliest one is after that seller's latest deadline.
    """
    delivered_orders = orders.where(is_delivered()).select(
        *delivery_columns(as_of), "order_delivered_carrier_date"
    )
    outcomes = delivered_orders.groupBy("order_id").agg(
        (F.max("is_delayed") == 1).alias("delayed"),
        F.min("order_delivered_carrier_date").alias("handover"),
    )
    low_rated = reviews.where(is_low_rating(col("review_score")) == 1).select(
        "order_id", lit(True).alias("low")
    )
    outcomes = outcomes.join(low_rated.distinct(), "order_id", "left")

    valid_items = items.dropna(subset=["seller_id", "order_id"])
    seller_orders = valid_items.groupBy("seller_id", "order_id").agg(
        F.max("shipping_limit_date").alias("deadline")
    )
    is_delayed = col("delayed")
    is_late_handover = col("handover") > col("deadline")
    return (
        lookup_join(seller_orders, outcomes, "order_id", keys_like=valid_items)
        .groupBy("seller_id")
        .agg(
            count("*").alias("order_count"),
            count_if(is_late_handover).alias("late_handovers"),
            count_if(is_delayed).alias("delayed_orders"),
            count_if(is_delayed & is_late_handover).alias("delayed_at_seller"),
            count_if(is_delayed & ~is_late_handover).alias("delayed_in_transit"),
            count_if(is_delayed & is_late_handover.isNull()).alias("delayed_unknown"),
            count_if(is_delayed & col("low")).alias("delayed_low_rated"),
        )
    )


def survival_curve(orders: DataFrame, as_of: date | None = None) -> DataFrame:
    """Estimate the share of orders still undelivered by purchase month and days elapsed (Kaplan and Meier, 1958).

    Orders in progress at ``as_of`` are right-censored. The standard error uses Greenwood's formula. Orders are first
    aggregated to one row per month and duration, so the date range bounds the size of each window partition.
    """
    purchase_ts = col("order_purchase_timestamp")
    delivery_ts = col("order_delivered_customer_date")
    as_of_ts = as_of_time(as_of)
    has_arrived = (
        is_delivered() & delivery_ts.between(purchase_ts, as_of_ts)
    ).eqNullSafe(True)
    is_pending = col("order_status").isin(*IN_PROGRESS_STATUSES) | (
        is_delivered() & (delivery_ts > as_of_ts)
    )
    duration_days = whole_days_between(
        purchase_ts, when(has_arrived, delivery_ts).otherwise(as_of_ts)
    )
    counts = (
        orders.where((purchase_ts < as_of_ts) & (has_arrived | is_pending))
        .groupBy(
            month_start(purchase_ts).alias("purchase_month"),
            duration_days.alias("duration_days"),
        )
        .agg(
            count_if(has_arrived).alias("arrivals"),
            count_if(~has_arrived).alias("pending"),
        )
    )

    month_window = Window.partitionBy("purchase_month")
    arrivals = col("arrivals")
    at_risk = col("at_risk")
    asc_window = month_window.orderBy("duration_days")
    desc_window = month_window.orderBy(desc("duration_days"))
    counts = counts.withColumn(
        "at_risk", F.sum(arrivals + col("pending")).over(desc_window)
    )
    survival_probability = product(1 - arrivals / at_risk).over(asc_window)
    greenwood_sum = F.sum(try_divide(arrivals / at_risk, at_risk - arrivals)).over(
        asc_window
    )
    return counts.select(
        "purchase_month",
        "duration_days",
        at_risk,
        arrivals,
        "pending",
        survival_probability.alias("undelivered_share"),
        when(arrivals < at_risk, survival_probability * sqrt(greenwood_sum)).alias(
            "standard_error"
        ),
    )


def build_scenario_features(
    orders: DataFrame,
    reviews: DataFrame,
    items: DataFrame,
    products: DataFrame,
    scenarios: Sequence[tuple[int, int]],
) -> DataFrame:
    """Build feature rows for each scenario and the baseline from raw orders and cleaned products.

    A scenario moves delivery earlier by ``days_faster``, but never before the purchase, and postpones the estimate by
    ``days_promised_later``. Line items and reviews are scenario-independent and aggregated once. Orders are exploded
    by scenario after all joins, so no task buffers the exploded rows. Only orders with conflicting timestamps are
    exploded earlier, because a scenario may give their rows identical delivery measures.
    """
    purchase_ts, delivery_ts, estimated_ts = map(col, ORDER_TIMESTAMP_COLUMNS)
    adjusted_delivery_ts = greatest(
        delivery_ts - make_dt_interval("days_faster"), least(purchase_ts, delivery_ts)
    )
    adjusted_measures = delivery_measures(
        purchase_ts,
        adjusted_delivery_ts,
        estimated_ts + make_dt_interval("days_promised_later"),
    )
    scenario_array = array(
        *(
            struct(*map(Column.alias, map(lit, scenario), SCENARIO_COLUMNS))
            for scenario in sorted({BASELINE_SCENARIO, *scenarios})
        )
    )

    delivered_orders = (
        orders.where(is_delivered())
        .select("order_id", *ORDER_TIMESTAMP_COLUMNS)
        .dropna()
    )
    has_conflict = count("*").over(Window.partitionBy("order_id")) > 1
    delivery_counts = materialize(
        count_duplicates_by_key(delivered_orders, "order_id").withColumn(
            "differ", has_conflict
        )
    )
    group_columns = ("order_id", *SCENARIO_COLUMNS, *DELIVERY_FEATURES)
    exploded = (
        delivery_counts.where("differ")
        .select("*", inline(scenario_array))
        .select("*", *adjusted_measures)
        .repartition(*group_columns)
    )
    # Any row's timestamps can represent its group, since they all yield the same measures under that scenario.
    timestamps = F.min(struct(*ORDER_TIMESTAMP_COLUMNS)).alias("times")
    merged = exploded.groupBy(*group_columns).agg(
        timestamps, F.sum("copies").alias("copies")
    )
    merged = merged.select(
        "order_id",
        "times.*",
        "copies",
        array(struct(*SCENARIO_COLUMNS)).alias("only_in"),
    )
    deliveries = union_by_name(
        [delivery_counts.where("NOT differ").drop("differ"), merged]
    )

    reviewed_deliveries = deliveries.join(
        count_reviews(reviews), "order_id"
    ).withColumn("copies", expr("copies * reviews"))
    features = with_basket_features(
        reviewed_deliveries, aggregate_baskets(items, aggregate_products(products))
    )
    features = features.select("*", inline(coalesce("only_in", scenario_array))).select(
        "*", *adjusted_measures
    )
    return features.select(*SCENARIO_COLUMNS, *FEATURES).dropna()


def compare_scenarios(
    predictions: DataFrame, scenarios: Sequence[tuple[int, int]]
) -> DataFrame:
    """Summarize scored ``build_scenario_features`` per scenario, comparing expected low ratings to the baseline."""
    requested_scenarios = create_small_dataframe(
        predictions.sparkSession,
        set(scenarios),
        "days_faster INT, days_promised_later INT",
    )
    probability = col("probability")
    totals = (
        union_by_name([predictions, requested_scenarios.withColumn("asked", lit(True))])
        .groupBy(*SCENARIO_COLUMNS)
        .agg(
            count(probability).alias("row_count"),
            count_if(col("is_delayed") == 1).alias("delayed_rows"),
            count_if(is_high_risk(probability)).alias("high_risk_rows"),
            coalesce(F.sum(probability), lit(0.0)).alias("expected_low_ratings"),
            bool_or("asked").alias("asked"),
        )
    )
    expected = col("expected_low_ratings")
    is_baseline = array(*SCENARIO_COLUMNS) == lit(list(BASELINE_SCENARIO))
    baseline = F.max(when(is_baseline, expected)).over(Window.partitionBy())
    return (
        totals.withColumn("risk_ratio", try_divide(expected, baseline))
        .where("asked")
        .drop("asked")
    )
