"""Buyer-level analytics. Each order gets a new ``customer_id``; ``customer_unique_id`` identifies the buyer."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_format,
    desc,
    exists,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    struct,
    when,
    xxhash64,
)

from orderlens.analytics.cleaning import delivery_columns, is_delivered
from orderlens.analytics.delivery import filter_scored_reviews
from orderlens.functions.risk import is_high_risk
from orderlens.functions.times import month_start
from orderlens.operators.joins import lookup_join, many_to_many_join
from orderlens.operators.rows import top_per_group
from orderlens.runtime import materialize

_BUYER_KEY = "customer_unique_id"

# HyperLogLog sketches with 2^14 registers have a standard error below 1%.
_HLL_LG_CONFIG_K = 14


def _join_buyers(
    df: DataFrame, orders: DataFrame, customers: DataFrame, *extra_columns: str
) -> DataFrame:
    """Replace ``customer_id`` with each distinct matching buyer in a DataFrame derived from ``orders``.

    Both sides are deduplicated first, so duplicate rows cannot cause join fan-out.
    """
    buyers = (
        customers.select("customer_id", _BUYER_KEY, *extra_columns).dropna().distinct()
    )
    return many_to_many_join(
        df.distinct(), buyers, "customer_id", keys_like=(orders, customers)
    ).drop("customer_id")


def repeat_purchase_rates(
    orders: DataFrame,
    reviews: DataFrame,
    customers: DataFrame,
    as_of: date | None = None,
) -> DataFrame:
    """Compute the repeat purchase rate per review score and delay flag, counting later orders of any status.

    A later order exists if and only if one of the buyer's two latest orders is a different, later one. Keeping only
    those two avoids a pairwise comparison of orders, even for high-volume buyers such as resellers.
    """
    delay_flag = when(is_delivered(), col("is_delayed")).alias("is_delayed")
    placed_orders = orders.select(*delivery_columns(as_of)).select(
        "customer_id", "order_id", "purchase_time", delay_flag
    )
    placed_orders = placed_orders.dropna(subset=["order_id", "purchase_time"])
    purchases = materialize(_join_buyers(placed_orders, orders, customers).distinct())

    history = purchases.groupBy(_BUYER_KEY, "order_id").agg(
        F.max("purchase_time").alias("time")
    )
    latest_orders = top_per_group(
        history, [_BUYER_KEY], [desc("time"), asc("order_id")], 2, "recency"
    )
    latest_orders = latest_orders.groupBy(_BUYER_KEY).agg(
        collect_list(struct("order_id", "time")).alias("latest_two")
    )
    has_later_order = exists(
        "latest_two",
        lambda other: (other["order_id"] != col("order_id"))
        & (other["time"] > col("purchase_time")),
    )
    repeat_flags = lookup_join(
        purchases.dropna(subset="is_delayed"), latest_orders, _BUYER_KEY
    )
    repeat_flags = repeat_flags.select(
        "order_id", "is_delayed", has_later_order.alias("returned")
    )

    scores = (
        filter_scored_reviews(reviews).select("order_id", "review_score").distinct()
    )
    return (
        lookup_join(repeat_flags, scores, "order_id", keys_like=purchases)
        .groupBy("review_score", "is_delayed")
        .agg(
            count("*").alias("case_count"), count_if("returned").alias("returned_count")
        )
        .withColumn("return_rate", col("returned_count") / col("case_count"))
    )


def rank_high_risk_buyers(
    predictions: DataFrame, orders: DataFrame, customers: DataFrame, top_n: int = 20
) -> DataFrame:
    """Return each state's top buyers with a high-risk order, ranked by maximum risk with ties broken by buyer id."""
    order_risks = predictions.groupBy("order_id").agg(
        F.max("probability").alias("risk")
    )
    scored_orders = lookup_join(
        orders.select("order_id", "customer_id"), order_risks, "order_id"
    )
    buyers = (
        _join_buyers(scored_orders, orders, customers, "customer_state")
        .distinct()
        .groupBy("customer_state", _BUYER_KEY)
        .agg(
            F.max("risk").alias("max_probability"),
            count("*").alias("order_count"),
            count_if(is_high_risk(col("risk"))).alias("high_risk_orders"),
        )
        .where(col("high_risk_orders") > 0)
    )
    sort_order = [desc("max_probability"), asc(_BUYER_KEY)]
    return top_per_group(
        buyers, ["customer_state"], sort_order, top_n, "risk_rank"
    ).select(
        "customer_state",
        _BUYER_KEY,
        "risk_rank",
        "max_probability",
        "order_count",
        "high_risk_orders",
    )


def estimate_delayed_buyers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Estimate distinct counts of buyers and of buyers with a late delivery, per purchase month and for ``all``.

    HyperLogLog sketches are built once per month and merged to get the overall estimates.
    """
    period = date_format(month_start(col("purchase_time")), "yyyy-MM").alias("period")
    buyer_deliveries = _join_buyers(
        orders.select("customer_id", period, "is_delayed").dropna(), orders, customers
    )
    buyer_hash = xxhash64(_BUYER_KEY)
    sketch_inputs = {
        "approx_buyers": buyer_hash,
        "approx_delayed_buyers": when(col("is_delayed") == 1, buyer_hash),
    }
    monthly_sketches = buyer_deliveries.groupBy("period").agg(
        *(
            hll_sketch_agg(column, _HLL_LG_CONFIG_K).alias(name)
            for name, column in sketch_inputs.items()
        )
    )
    period_sketches = monthly_sketches.rollup("period").agg(
        *(hll_union_agg(name).alias(name) for name in sketch_inputs)
    )
    # An unmerged sketch's estimate depends on update order. Union it with itself to make the estimate deterministic.
    estimates = (
        hll_sketch_estimate(hll_union(name, name)).alias(name) for name in sketch_inputs
    )
    return period_sketches.select(
        coalesce("period", lit("all")).alias("purchase_period"), *estimates
    )
