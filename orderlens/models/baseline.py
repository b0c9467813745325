"""A linear baseline for low ratings, used to benchmark the tree models and interpret feature effects."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, lit, stddev_samp, struct, when

from orderlens.functions.aggregates import varies
from orderlens.operators.logistic import fit_logistic
from orderlens.runtime import materialize, create_small_dataframe
from orderlens.schemas import FEATURES, LABEL

_SCHEMA = "term STRING, coefficient DOUBLE, odds_ratio DOUBLE"


def logistic_baseline(features: DataFrame, l2_penalty: float = 0.005) -> DataFrame:
    """Fit a ridge logistic regression and return each feature's effect per standard deviation, holding others fixed.

    Constant features get a coefficient of 0. The result is empty if either class is missing.
    """
    spark = features.sparkSession
    train_df = materialize(features.select(LABEL, *FEATURES))
    stats = train_df.agg(
        *(
            when(
                varies(name),
                struct(avg(name).alias("mean"), stddev_samp(name).alias("spread")),
            ).alias(name)
            for name in train_df.columns
        )
    ).first()
    if stats[LABEL] is None:
        return create_small_dataframe(spark, [], _SCHEMA)

    standardized = {
        name: (col(name) - stats[name].mean) / stats[name].spread
        for name in FEATURES
        if stats[name]
    }
    scaled_df = train_df.withColumns({**standardized, "weight": lit(1)})
    model = fit_logistic(
        scaled_df,
        list(standardized),
        LABEL,
        "weight",
        l2_penalty,
        base_rate=stats[LABEL].mean,
    )
    terms = (
        {"intercept": model.intercept}
        | dict.fromkeys(FEATURES, 0.0)
        | dict(zip(standardized, model.coefficients))
    )
    return create_small_dataframe(
        spark, ((term, coef, math.exp(coef)) for term, coef in terms.items()), _SCHEMA
    )
