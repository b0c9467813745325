"""Ranking, calibration and threshold metrics for binary classifiers.

Unless noted otherwise, ``scored`` contains the label and an unrounded ``probability``. Rank-based metrics use counts
per distinct score, which avoids both binning the scores and sorting the whole table in one task.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    percentile,
    percentile_approx,
    rint,
    row_number,
    try_divide,
    when,
)

from orderlens.functions.aggregates import total, weighted_mean
from orderlens.functions.risk import (
    HIGH_RISK_THRESHOLD,
    is_high_risk,
    log_loss,
    sigmoid,
)
from orderlens.models.ensemble import Ensemble
from orderlens.models.leaves import Scorer
from orderlens.models.predict import to_numpy_arrays, model_inputs, with_risk_by_version
from orderlens.operators.bootstrap import resampled_auc
from orderlens.operators.rows import union_by_name
from orderlens.operators.running import running_totals, running_totals_low_cardinality
from orderlens.operators.statistics import auc
from orderlens.runtime import create_small_dataframe
from orderlens.schemas import LABEL

_CLASSES = ("low", "other")

# Number of score quantiles per class. Each has a relative rank error of at most ``1 / _SKETCH_ACCURACY``.
_SKETCH_QUANTILES = 1000
_SKETCH_ACCURACY = 5000


def _class_counts(
    scored: DataFrame, keys: Sequence[Column | str], *extra_aggs: Column
) -> DataFrame:
    counts = (
        count_if(col(LABEL) == 1).alias("low"),
        count_if(col(LABEL) == 0).alias("other"),
    )
    return (
        scored.groupBy(*keys)
        .agg(*counts, *extra_aggs)
        .withColumn("rows", col("low") + col("other"))
    )


def ranked_scores(
    scored: DataFrame, group_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Count ``low`` and ``other`` rows per group and probability, with running totals in probability order."""
    return running_totals(
        _class_counts(scored, [*group_cols, "probability"], *extra_aggs),
        "probability",
        _CLASSES,
        group_cols,
    )


def _pad_model_versions(df: DataFrame, models: Sequence[Ensemble]) -> DataFrame:
    """Add a placeholder row per model version so that versions with no scored rows still appear after grouping."""
    return union_by_name(
        [
            df,
            create_small_dataframe(
                df.sparkSession,
                ([model.version] for model in models),
                "model_version INT",
            ),
        ]
    )


def roc_auc(scored: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute the exact ``roc_auc`` per group. Ties count as half; the result is null if either class is missing."""
    return (
        ranked_scores(scored, group_cols)
        .groupBy(*group_cols)
        .agg(auc(*_CLASSES).alias("roc_auc"))
    )


def compare_versions(features: DataFrame, models: Sequence[Ensemble]) -> DataFrame:
    """Compute each model's exact ROC AUC and log loss on the same labelled rows."""
    loss = F.sum(log_loss(col("margin"), col(LABEL))).alias("loss")
    ranked = ranked_scores(
        with_risk_by_version(features, models), ["model_version"], loss
    )
    return (
        _pad_model_versions(ranked, models)
        .groupBy("model_version")
        .agg(
            total("rows").alias("row_count"),
            total("low").alias("low_ratings"),
            auc(*_CLASSES).alias("roc_auc"),
            (F.sum("loss") / F.sum("rows")).alias("log_loss"),
        )
    )


def estimate_auc(features: DataFrame, models: Sequence[Ensemble]) -> DataFrame:
    """Estimate each model's ROC AUC in one pass using fixed-size quantile sketches, with worst-case error bounds.

    Each class is approximated by evenly spaced quantiles of its scores. Its CDF error is at most half the quantile
    spacing plus the sketch's rank error, and the AUC error is at most the sum over both classes.
    """
    percentiles = ", ".join(
        f"{(i + 0.5) / _SKETCH_QUANTILES}D" for i in range(_SKETCH_QUANTILES)
    )
    sketches = (
        with_risk_by_version(features, models)
        .groupBy("model_version", LABEL)
        .agg(
            count("*").alias("size"),
            percentile_approx(
                "probability", expr(f"array({percentiles})"), _SKETCH_ACCURACY
            ).alias("quantiles"),
        )
    )
    class_sizes = (
        F.max(when(col(LABEL) == label, col("size"))).alias(f"size_{label}")
        for label in (0, 1)
    )
    quantile_scores = sketches.withColumn("probability", explode("quantiles"))
    histogram = _class_counts(
        quantile_scores, ["model_version", "probability"], *class_sizes
    )
    ranked = running_totals_low_cardinality(
        histogram, "probability", _CLASSES, ["model_version"]
    )

    negatives, positives = (
        coalesce(F.max(f"size_{label}"), lit(0)) for label in (0, 1)
    )
    estimate = auc(*_CLASSES)
    error_bound = 2 * (0.5 / _SKETCH_QUANTILES + 2 / _SKETCH_ACCURACY)
    return (
        _pad_model_versions(ranked, models)
        .groupBy("model_version")
        .agg(
            (negatives + positives).alias("row_count"),
            positives.alias("low_ratings"),
            estimate.alias("auc_estimate"),
            when(estimate < error_bound, 0.0)
            .otherwise(estimate - error_bound)
            .alias("auc_lower"),
            when(estimate > 1 - error_bound, 1.0)
            .otherwise(estimate + error_bound)
            .alias("auc_upper"),
        )
    )


def auc_interval(scored: DataFrame, replicates: int = 200, seed: int = 42) -> DataFrame:
    """Return one row with the exact ROC AUC and its 95% bootstrap interval, ignoring single-class resamples."""
    resamples = resampled_auc(
        _class_counts(scored, ["probability"]),
        "probability",
        *_CLASSES,
        replicates,
        seed,
    )
    is_original = col("replicate") == 0
    return resamples.agg(
        F.max(when(is_original, col("auc"))).alias("roc_auc"),
        lit(replicates).alias("replicates"),
        percentile(when(~is_original, col("auc")), 0.025).alias("ci_95_lower"),
        percentile(when(~is_original, col("auc")), 0.975).alias("ci_95_upper"),
    )


def quality_by(scored: DataFrame, group_col: str) -> DataFrame:
    """Compute ranking and calibration metrics grouped by a column, such as the purchase month."""
    row_count = F.sum("rows")
    return (
        ranked_scores(scored, [group_col])
        .groupBy(group_col)
        .agg(
            row_count.alias("row_count"),
            (F.sum("low") / row_count).alias("low_rating_share"),
            (total("rows", where=is_high_risk(col("probability"))) / row_count).alias(
                "high_risk_share"
            ),
            weighted_mean("probability", "rows").alias("mean_probability"),
            auc(*_CLASSES).alias("roc_auc"),
        )
    )


def roc_curve(scored: DataFrame) -> DataFrame:
    """Compute the ROC and precision-recall curves, with one point per distinct ``margin``, numbered highest first."""
    points = _class_counts(scored, ["margin"], lit(1).cast("bigint").alias("points"))
    tp, fp = (col(name) + col(f"{name}_before") for name in _CLASSES)
    return running_totals(
        points, "margin", [*_CLASSES, "points"], descending=True
    ).select(
        (col("points_before") + 1).alias("point_no"),
        sigmoid(col("margin")).alias("threshold"),
        tp.alias("true_positives"),
        fp.alias("false_positives"),
        try_divide(tp, "low_total").alias("true_positive_rate"),
        try_divide(fp, "other_total").alias("false_positive_rate"),
        (tp / (tp + fp)).alias("precision_value"),
    )


def threshold_sweep(scored: DataFrame) -> DataFrame:
    """Compute the confusion matrix, precision, recall and F1 at each threshold from 0% to 100% in 1% steps."""
    # Floating-point error can push 100 * p across an integer, so compare against the nearest threshold directly.
    nearest = rint(col("probability") * 100).cast("int")
    max_threshold = when(col("probability") >= nearest / 100, nearest).otherwise(
        nearest - 1
    )
    all_thresholds = scored.sparkSession.range(0, 101, 1, 1).select(
        col("id").cast("int").alias("threshold_percent")
    )
    padded = union_by_name(
        [scored.select(LABEL, max_threshold.alias("threshold_percent")), all_thresholds]
    )
    ranked = running_totals_low_cardinality(
        _class_counts(padded, ["threshold_percent"]), "threshold_percent", _CLASSES
    )

    tp, fp = (col(f"{name}_total") - col(f"{name}_before") for name in _CLASSES)
    return ranked.select(
        "threshold_percent",
        tp.alias("true_positives"),
        fp.alias("false_positives"),
        col("low_before").alias("false_negatives"),
        col("other_before").alias("true_negatives"),
        try_divide(tp, tp + fp).alias("precision_value"),
        try_divide(tp, "low_total").alias("recall_value"),
        try_divide(2 * tp, tp + fp + col("low_total")).alias("f1_score"),
    )


def decile_lift(scored: DataFrame) -> DataFrame:
    """Compute lift and cumulative gain per decile of orders, by descending ``margin``. Tied rows share a decile."""
    value_cents = F.sum(rint(col("total_order_value") * 100)).alias("cents")
    ranked = running_totals(
        _class_counts(scored, ["margin"], value_cents),
        "margin",
        ["rows"],
        descending=True,
    )
    deciles = ranked.groupBy(
        expr("int(1 + 10 * rows_before DIV rows_total)").alias("decile")
    ).agg(
        F.sum("rows").alias("row_count"),
        F.sum("low").alias("low_ratings"),
        (F.sum("cents") / 100).alias("order_value"),
        sigmoid(F.min("margin")).alias("min_probability"),
    )
    positives = col("low_ratings")
    total_positives = col("low_ratings_total")
    return running_totals_low_cardinality(
        deciles, "decile", ["row_count", "low_ratings"]
    ).select(
        *deciles.columns,
        try_divide(
            positives / col("row_count"), total_positives / col("row_count_total")
        ).alias("lift"),
        try_divide(positives + col("low_ratings_before"), total_positives).alias(
            "cumulative_capture"
        ),
    )


def loss_by_tree(features: DataFrame, model: Ensemble) -> DataFrame:
    """Compute the log loss and high-risk row count after each boosting iteration."""
    scorer = Scorer(model)

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, *inputs = to_numpy_arrays(batch.columns)
            margins = scorer.staged_margins(inputs)
            yield pa.record_batch(
                {
                    "tree_no": scorer.tree_numbers,
                    "rows": np.full(margins.shape[1], len(labels)),
                    "loss": np.logaddexp(
                        0, np.where(labels[:, None] == 1, -margins, margins)
                    ).sum(axis=0),
                    "flagged": (
                        margins
                        >= np.log(HIGH_RISK_THRESHOLD / (1 - HIGH_RISK_THRESHOLD))
                    ).sum(axis=0),
                }
            )

    inputs = features.select(LABEL, *model_inputs(model))
    # Sum as decimals so that a tree with no effect ties exactly with the previous one.
    curve = (
        inputs.mapInArrow(
            aggregate_batches, "tree_no INT, rows LONG, loss DOUBLE, flagged LONG"
        )
        .groupBy("tree_no")
        .agg(
            (
                F.sum(col("loss").cast("decimal(38,22)")).cast("double") / F.sum("rows")
            ).alias("log_loss"),
            F.sum("flagged").alias("high_risk_count"),
        )
    )
    return curve.withColumn(
        "is_best", row_number().over(Window.orderBy("log_loss", "tree_no")) == 1
    )
