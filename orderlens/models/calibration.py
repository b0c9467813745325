"""Probability calibration: reliability curves and Platt scaling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, floor, least, lit, when

from orderlens.functions.aggregates import weighted_mean
from orderlens.functions.risk import log_loss
from orderlens.models.ensemble import Ensemble
from orderlens.models.predict import with_risk_by_version
from orderlens.operators.logistic import fit_logistic
from orderlens.operators.rows import count_duplicates
from orderlens.runtime import run_in_parallel, materialize, create_small_dataframe
from orderlens.schemas import LABEL


def reliability_curve(scored: DataFrame, num_bins: int = 10) -> DataFrame:
    """Compute the observed low-rating rate, mean probability and Brier score per equal-width ``probability`` bin."""
    probability = col("probability")
    return scored.groupBy(
        least(floor(probability * num_bins), lit(num_bins - 1))
        .cast("int")
        .alias("bin_no")
    ).agg(
        count("*").alias("row_count"),
        F.sum(LABEL).alias("low_ratings"),
        avg(LABEL).alias("observed_share"),
        avg(probability).alias("mean_probability"),
        avg((probability - col(LABEL)) ** 2).alias("brier_score"),
    )


def recalibrate(features: DataFrame, models: Sequence[Ensemble]) -> DataFrame:
    """Fit ``intercept + slope * margin`` to minimise each model's log loss (Platt scaling without label smoothing).

    The fit is null unless the classes' margins overlap, since there is no unique finite minimum otherwise. Rows
    are scored once; the fits then read only the counts per margin and label.
    """
    spark = features.sparkSession
    margin = col("margin")
    counts = materialize(
        count_duplicates(
            with_risk_by_version(features, models).select(
                "model_version", "margin", LABEL
            )
        )
    )
    pos_margin, neg_margin = (when(col(LABEL) == label, margin) for label in (1, 0))
    stats_df = counts.groupBy("model_version").agg(
        weighted_mean(log_loss(margin, col(LABEL)), "copies").alias("loss"),
        weighted_mean(margin, "copies").alias("centre"),
        weighted_mean(LABEL, "copies").alias("base_rate"),
        (
            (F.min(pos_margin) < F.max(neg_margin))
            & (F.min(neg_margin) < F.max(pos_margin))
        ).alias("overlap"),
    )
    stats_by_version = {row.model_version: row for row in stats_df.collect()}

    def fit_platt_scaling(model: Ensemble) -> tuple:
        stats = stats_by_version.get(model.version)
        if stats is None or not stats.overlap:
            return model.version, None, None, stats and stats.loss, None
        centred = counts.where(col("model_version") == model.version).withColumn(
            "margin", margin - stats.centre
        )
        fit = fit_logistic(
            centred, ["margin"], LABEL, "copies", base_rate=stats.base_rate
        )
        slope = fit.coefficients[0]
        return (
            model.version,
            fit.intercept - slope * stats.centre,
            slope,
            stats.loss,
            fit.objective,
        )

    schema = "model_version INT, intercept DOUBLE, slope DOUBLE, log_loss_before DOUBLE, log_loss_after DOUBLE"
    return create_small_dataframe(
        spark, run_in_parallel(spark, fit_platt_scaling, models), schema
    )
