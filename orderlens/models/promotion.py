"""Test whether a challenger model has a significantly higher AUC than the served (champion) model.

Both are evaluated on the same orders, so their errors are correlated and the paired test of DeLong et al. (1988) has
far more power than comparing two confidence intervals. It uses each row's placement value: the fraction of the
opposite class it is ranked correctly against. These are computed from the score histogram to avoid a cross join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
    var_samp,
    when,
)

from orderlens.functions.distributions import normal_tail
from orderlens.functions.risk import sigmoid
from orderlens.models.ensemble import Ensemble
from orderlens.models.evaluation import ranked_scores
from orderlens.models.predict import margin
from orderlens.operators.joins import lookup_join
from orderlens.runtime import materialize
from orderlens.schemas import LABEL

_COMPARISONS_TYPE = """
    ARRAY<STRUCT<model_version INT, served_version INT, roc_auc DOUBLE, auc_gain DOUBLE, standard_error DOUBLE>>"""


def compare_challengers(
    features: DataFrame, champion: Ensemble, challengers: Sequence[Ensemble]
) -> DataFrame:
    """Return each challenger's exact AUC, its gain over the champion, and a one-sided DeLong test of that gain.

    Metrics are null if a class is missing. The test result is also null if both models have identical placements.
    """
    positive = col(LABEL) == 1

    def compare(index: int, model: Ensemble) -> Column:
        placement = col(f"placement_{index}")
        gain = placement - col("placement_0")
        variance = sum(
            try_divide(var_samp(when(mask, gain)), count_if(mask))
            for mask in (positive, ~positive)
        )
        return struct(
            lit(model.version),
            lit(champion.version),
            avg(placement),
            avg(gain),
            sqrt(variance),
        )

    comparisons = array(
        *(compare(index, model) for index, model in enumerate(challengers, 1))
    )
    agg_df = _placements(features, [champion, *challengers]).agg(
        comparisons.cast(_COMPARISONS_TYPE).alias("comparisons")
    )
    stats_df = agg_df.select(inline("comparisons")).withColumn(
        "z_score", try_divide("auc_gain", "standard_error")
    )
    return stats_df.withColumn("p_value", normal_tail(col("z_score")))


def _placements(features: DataFrame, models: Sequence[Ensemble]) -> DataFrame:
    """Return each row's label and ``placement_<n>`` for the n-th model. The mean within either class is the AUC."""
    scores = {str(index): sigmoid(margin(model)) for index, model in enumerate(models)}
    scored_df = materialize(features.withColumns(scores).select(LABEL, *scores))
    lookups = materialize(
        ranked_scores(
            scored_df.unpivot(LABEL, list(scores), "model", "probability"), ["model"]
        ).select(
            "model",
            "probability",
            try_divide(col("other_before") + col("other") / 2, "other_total").alias(
                "if_low"
            ),
            (1 - try_divide(col("low_before") + col("low") / 2, "low_total")).alias(
                "if_other"
            ),
        )
    )
    df = scored_df
    placement = when(col(LABEL) == 1, col("if_low")).otherwise(col("if_other"))
    for model in scores:
        lookup = lookups.where(col("model") == model).select(
            col("probability").alias(model), "if_low", "if_other"
        )
        joined_df = lookup_join(df, lookup, model, keys_like=scored_df).withColumn(
            f"placement_{model}", placement
        )
        df = joined_df.drop(*lookup.columns)
    return df
