"""Rank tests, confidence intervals and multiple-testing correction, all computed from counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, sqrt, try_divide

from orderlens.functions.aggregates import total
from orderlens.functions.distributions import normal_tail, t_critical
from orderlens.operators.joins import lookup_join
from orderlens.operators.running import running_minimum, running_totals
from orderlens.runtime import materialize

MOMENT_COLUMNS = ("value_count", "value_sum", "value_square_sum")


def midrank(tie_count: Column, preceding_count: Column) -> Column:
    """Return the average rank of ``tie_count`` tied rows that follow ``preceding_count`` rows with smaller values."""
    return preceding_count + (tie_count + 1) / 2


def u_statistic(x_col: str, y_col: str) -> Column:
    """Return an aggregate for Mann-Whitney U: the number of pairs where sample x exceeds y, counting ties as 0.5."""
    return coalesce(
        F.sum(col(x_col) * (col(f"{y_col}_before") + col(y_col) / 2)), lit(0.0)
    )


def auc(x_col: str, y_col: str) -> Column:
    """Return an aggregate for AUC: ``u_statistic`` divided by the number of pairs, or null if a sample is empty."""
    return try_divide(
        u_statistic(x_col, y_col), F.sum(x_col).cast("double") * F.sum(y_col)
    )


def mann_whitney(
    histogram: DataFrame,
    x_col: str,
    y_col: str,
    by: Sequence[str] = (),
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Run a one-sided Mann-Whitney U test per group of whether sample x tends to have greater values than sample y.

    ``histogram`` holds the two samples' counts, ``x_col`` and ``y_col``, and their running totals. The result has the
    sample sizes, ``u_statistic``, ``z_score``, ``p_value`` and any ``extra_aggs``. Uses the normal approximation with
    tie and continuity corrections; z and p are null if a sample is empty or all values are equal.
    """
    tie_count = (col(x_col) + col(y_col)).cast("double")
    preceding_count = col(f"{x_col}_before") + col(f"{y_col}_before")
    sums_df = histogram.groupBy(*by).agg(
        total(x_col).alias(x_col),
        total(y_col).alias(y_col),
        u_statistic(x_col, y_col).alias("u_statistic"),
        # Equals (N^3 - sum of t^3) / 3, but summing positive terms is numerically stable when nearly all rows tie.
        F.sum(tie_count * preceding_count * (preceding_count + tie_count)).alias(
            "_untied"
        ),
        *extra_aggs,
    )
    pair_count = col(x_col).cast("double") * col(y_col)
    n = col(x_col).cast("double") + col(y_col)
    variance = try_divide(pair_count * col("_untied"), 4 * n * (n - 1))
    z_score = try_divide(col("u_statistic") - pair_count / 2 - 0.5, sqrt(variance))
    return (
        sums_df.withColumn("z_score", z_score)
        .withColumn("p_value", normal_tail(col("z_score")))
        .drop("_untied")
    )


def moment_sums(value_col: str, weight_col: str) -> list[Column]:
    """Return the ``MOMENT_COLUMNS`` aggregates of an integer column. They are exact, so partial sums can be merged."""
    value = col(value_col)
    weight = col(weight_col).cast("decimal(20,0)")
    sums = (
        total(weight_col, where=value.isNotNull()),
        F.sum(weight * value),
        F.sum(weight * (value * value)),
    )
    return [column.alias(name) for column, name in zip(sums, MOMENT_COLUMNS)]


def mean_interval(moments_df: DataFrame, confidence: float) -> DataFrame:
    """Add ``mean``, ``standard_error`` and the Student-t bounds ``lower`` and ``upper``, based on ``MOMENT_COLUMNS``.

    The standard error and bounds are null for fewer than two values.
    """
    count, value_sum, square_sum = (col(name) for name in MOMENT_COLUMNS)
    n = count.cast("double")
    variance_numerator = (count * square_sum - value_sum * value_sum).cast("double")
    estimates_df = moments_df.withColumns(
        {
            "mean": try_divide(value_sum.cast("double"), n),
            "standard_error": sqrt(try_divide(variance_numerator, n * n * (n - 1))),
            "_t": t_critical(count - 1, confidence),
        }
    )
    margin = col("standard_error") * col("_t")
    return estimates_df.withColumns(
        {"lower": col("mean") - margin, "upper": col("mean") + margin}
    ).drop("_t")


def benjamini_hochberg(tests_df: DataFrame) -> DataFrame:
    """Add ``adjusted_p_value``, which controls the false discovery rate across rows with a non-null ``p_value``."""
    tests_df = materialize(tests_df)
    histogram = (
        tests_df.dropna(subset="p_value")
        .groupBy("p_value")
        .agg(F.count("*").alias("tests"))
    )
    scaled_df = running_totals(histogram, "p_value", ["tests"]).select(
        "p_value",
        (
            col("tests_total") * col("p_value") / (col("tests_before") + col("tests"))
        ).alias("adjusted_p_value"),
    )
    adjusted_df = running_minimum(
        scaled_df, "p_value", "adjusted_p_value", descending=True
    )
    return lookup_join(tests_df, adjusted_df, "p_value", "left").select(
        *tests_df.columns, "adjusted_p_value"
    )
