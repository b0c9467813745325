"""Model explainability: exact SHAP attributions in log-odds and the reports derived from them."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    col,
    desc,
    expr,
    floor,
    inline,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
    transform,
)

from orderlens.functions.aggregates import correlation
from orderlens.models.ensemble import Ensemble
from orderlens.models.leaves import Explainer
from orderlens.models.predict import to_numpy_arrays, model_inputs
from orderlens.operators.running import running_totals
from orderlens.operators.sampling import exact_sample

# Smaller attributions are floating-point noise and are reported as 0.
MIN_ATTRIBUTION = 1e-9

POINT_SCHEMA = "position INT, feature STRING, value DOUBLE, attribution DOUBLE"


def attribution_columns(model: Ensemble) -> list[str]:
    return [f"phi_{name}" for name in model.features]


def with_attributions(rows: DataFrame, model: Ensemble) -> DataFrame:
    """Add ``base_value`` and one ``phi_<feature>`` column per feature, which together sum to the row's margin."""
    explainer = Explainer(model)
    output_cols = attribution_columns(model)

    @arrow_udf(", ".join(f"{name} DOUBLE" for name in output_cols))
    def shapley_values(*columns: pa.Array) -> pa.Array:
        inputs = to_numpy_arrays(columns)
        values = explainer.attributions(inputs)
        null_mask = np.isnan(inputs).any(axis=0)
        values[np.abs(values) < MIN_ATTRIBUTION] = 0.0
        return pa.StructArray.from_arrays(
            [pa.array(column, mask=null_mask) for column in values.T], output_cols
        )

    explained = rows.withColumn("_phi", shapley_values(*model_inputs(model)))
    return explained.select(
        *rows.columns, lit(explainer.base_value).alias("base_value"), "_phi.*"
    )


def _attribution_entries(model: Ensemble) -> Column:
    """Build an array with one (``position``, ``feature``, ``value``, ``attribution``) struct per model feature."""
    template = "struct({0} AS position, '{1}' AS feature, double({1}) AS value, phi_{1} AS attribution)"
    return array(
        *(
            expr(template.format(position, name))
            for position, name in enumerate(model.features)
        )
    )


def plot_points(rows: DataFrame, model: Ensemble) -> DataFrame:
    """Return SHAP summary plot data: one point per row and feature, with its value and attribution."""
    return with_attributions(rows, model).select(inline(_attribution_entries(model)))


def _importance_rank(size: str, *by: str) -> Column:
    """Rank features by the ``size`` column, descending, with ties in model order. Expects one row per feature."""
    return (
        row_number()
        .over(Window.partitionBy(*by).orderBy(desc(size), "position"))
        .alias("importance_rank")
    )


def summary(
    rows: DataFrame, model: Ensemble, points: DataFrame | None = None
) -> DataFrame:
    """Rank the features by mean absolute attribution. ``value_correlation`` shows the direction of the effect.

    Pass stored ``plot_points`` output for the same rows and model to avoid recomputing the attributions.
    """
    points = plot_points(rows, model) if points is None else points
    feature_stats = points.groupBy("position", "feature").agg(
        avg(F.abs("attribution")).alias("mean_abs_attribution"),
        F.min("attribution").alias("min_attribution"),
        F.max("attribution").alias("max_attribution"),
        correlation("value", "attribution").alias("value_correlation"),
    )
    return feature_stats.select(
        "feature", _importance_rank("mean_abs_attribution"), *feature_stats.columns[2:]
    )


def summarize_points(points: DataFrame, by: str) -> DataFrame:
    """Rank the features within each group of stored ``plot_points``."""
    feature_stats = points.groupBy(by, "feature", "position").agg(
        F.count("*").alias("point_count"),
        avg("value").alias("mean_feature_value"),
        avg(F.abs("attribution")).alias("mean_abs_attribution"),
    )
    return feature_stats.select("*", _importance_rank("mean_abs_attribution", by)).drop(
        "position"
    )


def estimate_summary(
    rows: DataFrame,
    model: Ensemble,
    sample_size: int = 2000,
    seed: int = 42,
    expected_rows: int | None = None,
) -> DataFrame:
    """Estimate feature importance from a uniform sample, for tables that are too expensive to explain in full."""
    sample, row_count = exact_sample(rows, sample_size, seed, expected_rows)
    # Sum as decimals so that the estimate is independent of aggregation order.
    importance = F.sum(F.abs("attribution").cast("decimal(28,20)")).cast(
        "double"
    ) / F.count("*")
    feature_stats = (
        plot_points(sample, model)
        .groupBy("position", "feature")
        .agg(
            lit(row_count).cast("bigint").alias("row_count"),
            F.count("*").alias("sample_rows"),
            importance.alias("mean_abs_estimate"),
        )
    )
    return feature_stats.select(
        *feature_stats.columns[1:], _importance_rank("mean_abs_estimate")
    )


def dependence_summary(
    rows: DataFrame, model: Ensemble, num_bins: int = 10
) -> DataFrame:
    """Summarise each feature's attributions over equal-frequency bins of its values. Tied values share a bin."""
    histogram = (
        plot_points(rows, model)
        .groupBy("feature", "value")
        .agg(
            F.count("*").alias("rows"),
            F.sum("attribution").alias("sum"),
            F.min("attribution").alias("least"),
            F.max("attribution").alias("most"),
        )
    )
    value_bin = expr(f"int(1 + {num_bins:d} * rows_before DIV rows_total)").alias(
        "value_band"
    )
    return (
        running_totals(histogram, "value", ["rows"], ["feature"])
        .groupBy("feature", value_bin)
        .agg(
            F.sum("rows").alias("row_count"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            (F.sum("sum") / F.sum("rows")).alias("mean_attribution"),
            F.min("least").alias("min_attribution"),
            F.max("most").alias("max_attribution"),
        )
    )


def beeswarm_summary(
    rows: DataFrame,
    model: Ensemble,
    bins_per_unit: int = 50,
    points: DataFrame | None = None,
) -> DataFrame:
    """Aggregate row counts and value statistics per feature and attribution bin, for beeswarm plots at any scale.

    Attributions are rounded to the nearest multiple of ``1 / bins_per_unit`` log-odds. See ``summary`` for ``points``.
    """
    points = plot_points(rows, model) if points is None else points
    bin_centre = floor(col("attribution") * bins_per_unit + 0.5) / bins_per_unit
    return points.groupBy("feature", bin_centre.alias("attribution")).agg(
        F.count("*").alias("row_count"),
        F.min("value").alias("min_value"),
        avg("value").alias("mean_value"),
        F.max("value").alias("max_value"),
    )


def top_reasons(
    rows: DataFrame, model: Ensemble, key: str, count: int = 3
) -> DataFrame:
    """Return up to ``count`` risk-increasing features per row, by descending attribution with ties in model order."""
    positive = F.filter(
        _attribution_entries(model), lambda entry: entry["attribution"] > 0
    )
    ordered = sort_array(
        transform(
            positive, lambda e: struct(-F.round(e["attribution"], 9), e.alias("entry"))
        )
    )
    reasons = with_attributions(rows, model).select(
        key, posexplode(F.slice(ordered, 1, count))
    )
    return reasons.select(
        key,
        (col("pos") + 1).alias("reason_rank"),
        "col.entry.feature",
        col("col.entry.value").alias("feature_value"),
        "col.entry.attribution",
    )
