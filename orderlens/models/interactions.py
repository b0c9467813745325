"""Pairwise feature interactions, measured by exact Shapley interaction values (Lundberg et al., 2020)."""

from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.models.ensemble import Ensemble
from orderlens.models.explain import MIN_ATTRIBUTION
from orderlens.models.leaves import Explainer, shapley
from orderlens.models.predict import to_numpy_arrays, model_inputs


def interaction_summary(df: DataFrame, model: Ensemble) -> DataFrame:
    """Return the mean absolute, minimum and maximum interaction per feature pair, ignoring rows with missing features.

    Pairs follow model order. A feature paired with itself gives its main effect: its attribution minus interactions.
    """
    explainer = Explainer(model, _grid_interactions)
    features_a, features_b = zip(
        *combinations_with_replacement(model.features, 2), strict=True
    )

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            interactions = explainer.attributions(to_numpy_arrays(batch.columns))
            interactions[np.abs(interactions) < MIN_ATTRIBUTION] = 0.0
            sums = {
                "rows": [len(batch)] * len(features_a),
                "size": np.abs(interactions).sum(axis=0),
            }
            extremes = {
                "least": interactions.min(axis=0),
                "most": interactions.max(axis=0),
            }
            yield pa.record_batch(
                {"feature_a": features_a, "feature_b": features_b, **sums, **extremes}
            )

    schema = "feature_a STRING, feature_b STRING, rows BIGINT, size DOUBLE, least DOUBLE, most DOUBLE"
    batch_stats_df = (
        df.select(model_inputs(model)).dropna().mapInArrow(summarize, schema)
    )
    return batch_stats_df.groupBy("feature_a", "feature_b").agg(
        (F.sum("size") / F.sum("rows")).alias("mean_abs_interaction"),
        F.min("least").alias("min_interaction"),
        F.max("most").alias("max_interaction"),
    )


def _grid_interactions(
    values: np.ndarray,
    share: np.ndarray,
    admitted: np.ndarray,
    points: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Compute a grid's interactions by feature pair and cell, using the Shapley integral with two factors removed."""
    delta, interactions = admitted - share, 0.0
    for point, weight in zip((points + 1) / 2, weights / 2, strict=True):
        factors = share + delta * point
        ratios = delta / factors
        weighted_values = values[:, None] * factors.prod(axis=0)
        interactions = interactions + weight / 2 * np.einsum(
            "alc,blc->abc", ratios * weighted_values, ratios
        )
    diagonal = np.diag_indices(len(share))
    interactions[diagonal] = 0.0
    interactions[diagonal] = shapley(
        values, share, admitted, points, weights
    ) - interactions.sum(axis=1)
    return interactions[np.triu_indices(len(share))]
