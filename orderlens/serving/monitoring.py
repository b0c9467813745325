"""Monitoring for live requests: validation errors, feature drift and model version comparisons."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    col,
    count_if,
    explode,
    expr,
    get,
    inline,
    lit,
    log,
    sequence,
    size,
    split,
    struct,
    when,
)

from orderlens.analytics.profiling import cumulative_value_counts
from orderlens.functions.aggregates import total
from orderlens.functions.risk import is_high_risk, sigmoid
from orderlens.functions.times import hour_start
from orderlens.models.ensemble import Ensemble
from orderlens.models.predict import margin
from orderlens.operators.rows import unpivot_features
from orderlens.runtime import create_small_dataframe
from orderlens.schemas import FEATURES

_DRIFT_BINS = 10

_SHIFT_SCHEMA = """
    old_version INT, new_version INT, stay_low BIGINT, become_high BIGINT, become_low BIGINT, stay_high BIGINT,
    mean_abs_change DOUBLE, max_abs_change DOUBLE"""


def _request_date() -> Column:
    return col("received_at").cast("date").alias("request_date")


def hourly_traffic(scored_requests: DataFrame) -> DataFrame:
    """Aggregate scored requests by hour into total, invalid and high-risk counts and the mean probability."""
    return scored_requests.groupBy(
        hour_start(col("received_at")).alias("hour_start")
    ).agg(
        F.count("*").alias("request_count"),
        F.count("error").alias("error_count"),
        count_if(is_high_risk(col("probability"))).alias("high_risk_count"),
        avg("probability").alias("mean_probability"),
    )


def error_report(validated_requests: DataFrame) -> DataFrame:
    """Count failed requests by day and cause. A request with several invalid fields counts once per field."""
    daily_counts = (
        validated_requests.groupBy(_request_date(), "error")
        .agg(F.count("*").alias("requests"), F.min("request_id").alias("first_id"))
        .withColumn(
            "day_requests", expr("sum(requests) OVER (PARTITION BY request_date)")
        )
    )
    return (
        daily_counts.withColumn("cause", explode(split("error", ",")))
        .groupBy("request_date", "cause")
        .agg(
            F.sum("requests").alias("failed_requests"),
            total("requests", where=col("error") == col("cause")).alias(
                "sole_cause_requests"
            ),
            F.max("day_requests").alias("day_requests"),
            (F.sum("requests") / F.max("day_requests")).alias("failure_share"),
            F.min("first_id").alias("first_request_id"),
        )
    )


def feature_drift(valid_requests: DataFrame, features: DataFrame) -> DataFrame:
    """Compute each feature's daily population stability index (PSI) for valid requests against the training table.

    Bin edges are the training table's exact deciles. Adding 0.5 to each bin count keeps the PSI finite for empty bins.
    """
    value = col("value")
    baseline = broadcast(_decile_baseline(features))
    daily_counts = (
        unpivot_features(
            valid_requests.select(_request_date(), *FEATURES),
            FEATURES,
            ["request_date"],
        )
        .join(baseline, "feature")
        .groupBy("request_date", "feature")
        .agg(
            F.count("*").alias("request_count"),
            count_if(~value.between(col("lowest"), col("highest"))).alias(
                "out_of_range_count"
            ),
            array(
                *(count_if(value <= get("bounds", i)) for i in range(_DRIFT_BINS + 1))
            ).alias("requests_up_to"),
        )
    )
    num_bins = size("bounds") - 1

    def psi_term(bin_index: Column) -> Column:
        actual, expected = (
            (get(cum_counts, bin_index) - get(cum_counts, bin_index - 1) + 0.5)
            / (get(cum_counts, num_bins) + 0.5 * num_bins)
            for cum_counts in ("requests_up_to", "rows_up_to")
        )
        return (actual - expected) * log(actual / expected)

    psi = aggregate(
        sequence(lit(1), num_bins),
        lit(0.0),
        lambda acc, bin_index: acc + psi_term(bin_index),
    )
    return daily_counts.join(baseline, "feature").select(
        *daily_counts.columns[:-1], psi.alias("stability_index")
    )


def _decile_baseline(features: DataFrame) -> DataFrame:
    """Return one row per feature with its range, bin ``bounds`` from -inf to +inf, and cumulative row counts."""
    total_rows = col("rows_total")
    cum_count = col("rows_before") + col("rows")
    cutoffs = (
        F.min(
            when(cum_count * _DRIFT_BINS >= total_rows * k, struct("value", cum_count))
        )
        for k in range(1, _DRIFT_BINS)
    )
    stats = (
        cumulative_value_counts(features)
        .groupBy("feature")
        .agg(F.min("value"), F.max("value"), F.max(total_rows), *cutoffs)
    )
    rows = []
    for feature, min_value, max_value, count, *deciles in stats.collect():
        counts_by_bound = {float("-inf"): 0} | dict(deciles) | {float("inf"): count}
        rows.append(
            (
                feature,
                min_value,
                max_value,
                list(counts_by_bound),
                list(counts_by_bound.values()),
            )
        )
    schema = "feature STRING, lowest DOUBLE, highest DOUBLE, bounds ARRAY<DOUBLE>, rows_up_to ARRAY<BIGINT>"
    return create_small_dataframe(features.sparkSession, rows, schema)


def version_shift(valid_requests: DataFrame, models: Sequence[Ensemble]) -> DataFrame:
    """Summarize changes in risk decisions and probabilities on valid requests for each pair of model versions."""
    versions = sorted(model.version for model in models)
    if len(versions) < 2:
        return create_small_dataframe(valid_requests.sparkSession, [], _SHIFT_SCHEMA)

    def compare_versions(old_version: int, new_version: int) -> Column:
        old_prob = col(f"version {old_version}")
        new_prob = col(f"version {new_version}")
        was_high = is_high_risk(old_prob)
        is_high = is_high_risk(new_prob)
        abs_change = F.abs(new_prob - old_prob)
        transitions = (
            ~was_high & ~is_high,
            ~was_high & is_high,
            was_high & ~is_high,
            was_high & is_high,
        )
        return struct(
            lit(old_version),
            lit(new_version),
            *map(count_if, transitions),
            avg(abs_change),
            F.max(abs_change),
        )

    scores = valid_requests.select(
        *(sigmoid(margin(model)).alias(f"version {model.version}") for model in models)
    )
    pairs = array(
        *(
            compare_versions(*pair).cast(f"struct<{_SHIFT_SCHEMA}>")
            for pair in combinations(versions, 2)
        )
    )
    return scores.agg(pairs.alias("pairs")).select(inline("pairs"))
