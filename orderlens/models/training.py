"""Split the feature table into training and validation sets, and fit gradient-boosted trees."""

import math
from collections.abc import Sequence
from dataclasses import replace

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, when

from orderlens.functions.risk import sigmoid
from orderlens.models.binning import find_thresholds, to_blocks
from orderlens.models.boosting import Hyperparameters, fit_boosted_trees
from orderlens.models.ensemble import Ensemble
from orderlens.models.predict import margin
from orderlens.operators.sampling import exact_split
from orderlens.runtime import materialize
from orderlens.schemas import FEATURES, LABEL

SEED = 42
TRAIN_FRACTION = 0.8
TRAIN, VALIDATION = "train", "validation"

# Each task packs this many rows into a block, so that the block's columns fit in the CPU cache.
_ROWS_PER_TASK = 50_000

SETTINGS_SCHEMA = "n_estimators INT, max_depth INT, learning_rate DOUBLE, subsample DOUBLE, colsample_bytree DOUBLE"


def split(
    features: DataFrame, train_fraction: float = TRAIN_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``split_name``, assigning exactly ``floor(train_fraction * n)`` rows to ``train`` without stratification."""
    df = exact_split(
        materialize(features),
        train_fraction,
        ["order_id", *FEATURES],
        seed,
        "split_name",
    )
    return df.withColumn(
        "split_name", when(col("split_name"), TRAIN).otherwise(VALIDATION)
    )


def filter_split(rows: DataFrame, split_name: str) -> DataFrame:
    return rows.where(col("split_name") == split_name)


def require_both_classes(rows: DataFrame, dataset_name: str) -> int:
    """Return the row count, raising ``ValueError`` unless both classes are present."""
    total, positives = rows.agg(count("*"), count_if(col(LABEL) == 1)).first()
    if not 0 < positives < total:
        raise ValueError(
            f"The {dataset_name} rows must hold both classes, but {positives} of {total} are low ratings."
        )
    return total


def assemble(rows: DataFrame) -> DataFrame:
    """Add ``features``, a vector of the nine inputs in model order, excluding the ID and the label."""
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        rows
    )


class Classifier:
    """A fitted gradient-boosted tree classifier."""

    def __init__(self, model: Ensemble):
        self._model = model

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add the unrounded ``probability`` of a low rating. Requires all nine features."""
        return rows.select("*", sigmoid(margin(self._model)).alias("probability"))

    def to_ensemble(self, version: int = 1) -> Ensemble:
        """Return the model as a versioned ``Ensemble``, the format used for saving, serving and explaining it."""
        return replace(self._model, version=version)


def task_count(rows: int) -> int:
    """Return a task count proportional to the row count. Cluster size is ignored to keep the model reproducible."""
    return max(1, math.ceil(rows / _ROWS_PER_TASK))


class TrainingSet:
    """Labelled training data, prepared once and reused across fits.

    Trees subsample rows by block and position, so the layout is materialized and depends only on row content and count.
    The same data therefore gives the same model regardless of file layout, cluster size or executor loss.
    """

    def __init__(self, rows: DataFrame):
        self.size = require_both_classes(rows, "training")
        self._thresholds = find_thresholds(rows)
        self._blocks = materialize(
            to_blocks(rows, self._thresholds, task_count(self.size))
        )

    def fit(
        self, params: Hyperparameters = Hyperparameters(), seed: int = SEED
    ) -> Classifier:
        return self.fit_all([params], seed)[0]

    def fit_all(
        self, param_sets: Sequence[Hyperparameters], seed: int = SEED
    ) -> list[Classifier]:
        """Fit one model per hyperparameter set, sharing passes over the data. Results match separate ``fit`` calls."""
        return list(
            map(
                Classifier,
                fit_boosted_trees(self._blocks, self._thresholds, param_sets, seed),
            )
        )
