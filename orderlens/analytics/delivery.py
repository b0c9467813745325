"""Statistics on delivery duration and the effect of late delivery on review scores.

All statistics use the same sample of (delivered order, scored review) pairs, so they are weighted by review rather
than by order. The rank test and confidence interval are computed from a score histogram of that sample.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from orderlens.analytics.cleaning import UNKNOWN
from orderlens.analytics.features import count_reviews
from orderlens.functions.aggregates import total, weighted_mean
from orderlens.functions.risk import is_low_rating
from orderlens.functions.times import month_start
from orderlens.operators.joins import lookup_join
from orderlens.operators.running import running_totals_low_cardinality
from orderlens.operators.statistics import (
    MOMENT_COLUMNS,
    benjamini_hochberg,
    mann_whitney,
    mean_interval,
    midrank,
    moment_sums,
)

CONFIDENCE = 0.95

COHORT_SIZE_COLUMNS = ("n_on_time", "n_delayed")
COHORT_MEAN_COLUMNS = ("avg_score_on_time", "avg_score_delayed")
SUMMARY_COLUMNS = (
    "p_value_mann_whitney",
    "mean_delivery_days",
    "ci_95_lower",
    "ci_95_upper",
    *COHORT_MEAN_COLUMNS,
)

_TEST_RESULT_COLUMNS = ("u_statistic", "z_score", "p_value")
_INTERVAL_ALIASES = {
    "mean": "mean_delivery_days",
    "lower": "ci_95_lower",
    "upper": "ci_95_upper",
}


def filter_scored_reviews(reviews: DataFrame) -> DataFrame:
    """Drop unscored reviews for the statistics. The training table keeps them, labelled as not low-rated."""
    return reviews.where(col("review_score").isNotNull())


def cohort() -> Column:
    return when(col("is_delayed") == 1, "delayed").otherwise("on_time").alias("cohort")


def review_sample(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Join cleaned orders to their distinct review scores, with the ``reviews`` column as the frequency weight."""
    return lookup_join(
        orders, count_reviews(filter_scored_reviews(reviews)), "order_id"
    )


def score_histogram(sample: DataFrame, group_columns: Sequence[str] = ()) -> DataFrame:
    """Aggregate cohort sizes and delivery duration moments per group and score. Histograms are additive."""
    return sample.groupBy(*group_columns, "review_score").agg(
        *_cohort_sizes(), *moment_sums("actual_delivery_days", "reviews")
    )


def _cohort_sizes() -> list[Column]:
    return [
        total("reviews", where=col("is_delayed") == flag).alias(name)
        for flag, name in enumerate(COHORT_SIZE_COLUMNS)
    ]


def score_midranks(sample: DataFrame) -> DataFrame:
    """Return the score distribution by cohort, with each score's midrank (the average rank of its tied rows)."""
    cumulative_counts = running_totals_low_cardinality(
        score_histogram(sample), "review_score", COHORT_SIZE_COLUMNS
    )
    rank = midrank(
        col("n_on_time") + col("n_delayed"),
        col("n_on_time_before") + col("n_delayed_before"),
    )
    return cumulative_counts.select(
        "review_score", *COHORT_SIZE_COLUMNS, rank.alias("midrank")
    )


def run_delay_test(
    histogram: DataFrame,
    group_columns: Sequence[str] = (),
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Compute cohort sizes, mean scores and a one-sided Mann-Whitney U test (on-time > delayed) per group."""
    means = [
        weighted_mean("review_score", size).alias(name)
        for size, name in zip(COHORT_SIZE_COLUMNS, COHORT_MEAN_COLUMNS)
    ]
    cumulative_counts = running_totals_low_cardinality(
        histogram, "review_score", COHORT_SIZE_COLUMNS, group_columns
    )
    return mann_whitney(
        cumulative_counts, *COHORT_SIZE_COLUMNS, group_columns, [*means, *extra_aggs]
    )


def summarize(histogram: DataFrame, group_columns: Sequence[str] = ()) -> DataFrame:
    """Compute cohort sizes and ``SUMMARY_COLUMNS`` per group of a ``score_histogram``; exactly one row if ungrouped."""
    test_results = run_delay_test(
        histogram, group_columns, [F.sum(name).alias(name) for name in MOMENT_COLUMNS]
    )
    stats = mean_interval(test_results, CONFIDENCE).withColumnsRenamed(
        _INTERVAL_ALIASES | {"p_value": SUMMARY_COLUMNS[0]}
    )
    return stats.select(*group_columns, *COHORT_SIZE_COLUMNS, *SUMMARY_COLUMNS)


def review_statistics(sample: DataFrame) -> DataFrame:
    """Return one row: the rank test p-value, mean delivery duration with its interval, and mean score per cohort."""
    return summarize(score_histogram(sample)).select(*SUMMARY_COLUMNS)


def monthly_statistics(sample: DataFrame) -> DataFrame:
    """Compute the summary statistics and share of late deliveries for each purchase month."""
    monthly_sample = sample.dropna(subset="purchase_time").withColumn(
        "purchase_month", month_start(col("purchase_time"))
    )
    stats = summarize(
        score_histogram(monthly_sample, ["purchase_month"]), ["purchase_month"]
    )
    delayed_share = col("n_delayed") / (col("n_on_time") + col("n_delayed"))
    return stats.select(
        "purchase_month",
        *COHORT_SIZE_COLUMNS,
        delayed_share.alias("delayed_share"),
        *SUMMARY_COLUMNS
    )


def delivery_confidence_interval(
    sample: DataFrame, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Compute the mean delivery duration, its standard error and Student's t confidence interval per group."""
    valid_sample = sample.where(col("actual_delivery_days").isNotNull())
    interval = mean_interval(
        valid_sample.groupBy(*group_columns).agg(
            *moment_sums("actual_delivery_days", "reviews")
        ),
        CONFIDENCE,
    )
    stats = interval.select(
        *group_columns,
        col("value_count").alias("row_count"),
        "mean",
        "standard_error",
        "lower",
        "upper"
    )
    return stats.withColumnsRenamed(_INTERVAL_ALIASES)


def confidence_interval_by_state(
    sample: DataFrame, customers: DataFrame, orders: DataFrame
) -> DataFrame:
    """Compute ``delivery_confidence_interval`` for each state a customer is listed in, or ``unknown`` if none."""
    states = customers.select("customer_id", "customer_state").dropna().distinct()
    deliveries = sample.select("customer_id", "actual_delivery_days", "reviews")
    state_deliveries = lookup_join(
        deliveries, states, "customer_id", "left", keys_like=orders
    ).fillna({"customer_state": UNKNOWN})
    return delivery_confidence_interval(state_deliveries, ["customer_state"])


def effect_by_category(
    sample: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Run the rank test per cleaned product category. An order counts once in each category it contains."""
    categories = products.select("product_id", "product_category").distinct()
    order_categories = lookup_join(
        items.select("order_id", "product_id"), categories, "product_id"
    )
    test_results = _run_delay_test_by_group(
        sample, order_categories, "product_category", items
    )
    return test_results.select(
        "product_category",
        *COHORT_SIZE_COLUMNS,
        *COHORT_MEAN_COLUMNS,
        *_TEST_RESULT_COLUMNS
    )


def effect_by_product(sample: DataFrame, items: DataFrame) -> DataFrame:
    """Run the rank test for each testable product and apply the Benjamini-Hochberg correction to the p-values."""
    test_results = _run_delay_test_by_group(
        sample, items.where(col("product_id").isNotNull()), "product_id", items
    )
    valid_results = test_results.where(col("z_score").isNotNull())
    return benjamini_hochberg(
        valid_results.select(
            "product_id", *COHORT_SIZE_COLUMNS, "u_statistic", "p_value"
        )
    )


def _run_delay_test_by_group(
    sample: DataFrame, order_groups: DataFrame, group_column: str, items: DataFrame
) -> DataFrame:
    scores = sample.groupBy("order_id", "review_score", "is_delayed").agg(
        F.sum("reviews").alias("reviews")
    )
    group_scores = lookup_join(
        order_groups.select("order_id", group_column).distinct(),
        scores,
        "order_id",
        keys_like=items,
    )
    return run_delay_test(
        group_scores.groupBy(group_column, "review_score").agg(*_cohort_sizes()),
        [group_column],
    )


def scores_by_lateness(sample: DataFrame) -> DataFrame:
    """Compute the mean score and share of low ratings by number of days early (negative) or late."""
    low_ratings = total("reviews", where=is_low_rating(col("review_score")) == 1)
    return (
        sample.where(col("delivery_diff_days").isNotNull())
        .groupBy("delivery_diff_days", "is_delayed")
        .agg(
            F.sum("reviews").alias("review_count"),
            low_ratings.alias("low_ratings"),
            (low_ratings / F.sum("reviews")).alias("low_rating_share"),
            weighted_mean("review_score", "reviews").alias("avg_score"),
        )
    )
