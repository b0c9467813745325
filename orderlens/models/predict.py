"""Score batch or streaming DataFrames with a saved model, without a shuffle.

Trees are evaluated on Arrow batches. A single CASE expression would exceed the JVM's compilation size limit and
make scoring several times slower.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, create_map, explode, lit

from orderlens.functions.risk import sigmoid
from orderlens.models.ensemble import Ensemble
from orderlens.models.leaves import Scorer


def model_inputs(model: Ensemble) -> list[Column]:
    """Return the feature columns, selected by name and cast to double, in the model's feature order."""
    return [col(name).cast("double") for name in model.features]


def to_numpy_arrays(columns: Sequence[pa.Array]) -> list[np.ndarray]:
    return [column.to_numpy(zero_copy_only=False) for column in columns]


def margin(model: Ensemble) -> Column:
    """Return the log-odds of a low rating, or null if any feature is missing."""
    scorer = Scorer(model)

    @arrow_udf("double")
    def tree_margin(*columns: pa.Array) -> pa.Array:
        feature_arrays = to_numpy_arrays(columns)
        return pa.array(
            scorer.margins(feature_arrays), mask=np.isnan(feature_arrays).any(axis=0)
        )

    return tree_margin(*model_inputs(model))


def with_risk(df: DataFrame, model: Ensemble) -> DataFrame:
    """Add ``margin`` and the unrounded ``probability`` of a low rating."""
    return df.withColumn("margin", margin(model)).withColumn(
        "probability", sigmoid(col("margin"))
    )


def with_risk_by_version(df: DataFrame, models: Sequence[Ensemble]) -> DataFrame:
    """Like ``with_risk``, but score several models in one pass, returning a row per input row and ``model_version``."""
    margins = create_map(
        *(column for model in models for column in (lit(model.version), margin(model)))
    )
    scored_df = df.select(
        "*", explode(margins.cast("map<int, double>")).alias("model_version", "margin")
    )
    return scored_df.withColumn("probability", sigmoid(col("margin")))
