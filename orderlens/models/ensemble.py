"""Boosted-tree models and their storage as a Parquet table with one row per tree.

Models trained by this package and imported models share this format, so both use the same scorer.
"""

import hashlib
from dataclasses import astuple, dataclass, fields
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from orderlens import files
from orderlens.runtime import create_small_dataframe
from orderlens.schemas import FEATURES
from orderlens.sources.stored import StoredTable

MODEL_SCHEMA = """
    model_version INT, feature_names ARRAY<STRING>, tree_no INT, split_feature ARRAY<INT>,
    split_threshold ARRAY<DOUBLE>, left_child ARRAY<INT>, right_child ARRAY<INT>, leaf_value ARRAY<DOUBLE>,
    node_cover ARRAY<DOUBLE>"""

# The model is copied to every scoring task, so larger versions are rejected. 150 trees of depth 7 take 1.4 MB.
MAX_MODEL_BYTES = 32 << 20
_NODE_BYTES = 36

LEAF = -1


class ModelNotFoundError(FileNotFoundError):
    """Raised when a path contains no model or lacks the requested version."""


@dataclass(frozen=True)
class Tree:
    """A decision tree as parallel per-node arrays, root first. Values strictly below a node's threshold go left."""

    tree_no: int
    split_feature: list[int]
    split_threshold: list[float]
    left_child: list[int]
    right_child: list[int]
    leaf_value: list[float]
    node_cover: list[float]


@dataclass(frozen=True)
class Ensemble:
    """Trees in boosting order. A row's margin (log-odds of a low rating) is the sum of its leaf values."""

    trees: tuple[Tree, ...]
    version: int = 1
    features: tuple[str, ...] = FEATURES

    def fingerprint(self) -> int:
        """Return a content hash that distinguishes separately trained models with the same version number."""
        return int.from_bytes(
            hashlib.sha256(repr(self).encode()).digest()[:8], signed=True
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return create_small_dataframe(
            spark,
            ((self.version, self.features, *astuple(tree)) for tree in self.trees),
            MODEL_SCHEMA,
        )


def save_model(spark: SparkSession, model: Ensemble, path: str) -> str:
    """Save a model with its feature order, replacing any previous model, and return the path of this snapshot."""
    return StoredTable(spark, path).replace(model.to_frame(spark).coalesce(1)).path


def check_model_size(size: int) -> None:
    if size > MAX_MODEL_BYTES:
        raise ValueError(
            f"A model of {size} bytes is larger than the {MAX_MODEL_BYTES} that are allowed."
        )


def load_models(spark: SparkSession, path: str) -> list[Ensemble]:
    """Load all versions from a saved model or a Parquet table of trees, in ascending order."""
    table, size_by_version = _read_tree_table(spark, path)
    check_model_size(max(size_by_version.values(), default=0))
    return _collect_models(table)


def load_model(spark: SparkSession, path: str, version: int | None = None) -> Ensemble:
    """Load one model version (the highest by default). The size limit applies only to that version."""
    return _collect_models(read_version_trees(spark, path, version))[0]


def read_version_trees(
    spark: SparkSession, path: str, version: int | None = None
) -> DataFrame:
    """Read the trees of one version (the highest by default), checking that it exists and is within the size limit."""
    table, size_by_version = _read_tree_table(spark, path)
    resolved_version = (
        max(size_by_version, default=None) if version is None else version
    )
    if resolved_version not in size_by_version:
        description = "model" if version is None else f"model of version {version}"
        raise ModelNotFoundError(f"There is no {description} at {path}.")
    check_model_size(size_by_version[resolved_version])
    return table.where(col("model_version") == resolved_version)


def _read_tree_table(
    spark: SparkSession, path: str
) -> tuple[DataFrame, dict[int, int]]:
    """Return all trees stored at ``path`` and the size of each version in bytes."""
    if not files.exists(spark, path):
        raise ModelNotFoundError(f"There is no model at {path}.")
    saved = StoredTable(spark, path, schema=MODEL_SCHEMA)
    table = (
        saved.read()
        if saved.exists()
        else spark.read.schema(MODEL_SCHEMA).parquet(path)
    ).dropna(subset="tree_no")
    return table, dict(
        table.groupBy("model_version")
        .agg(F.sum(F.size("split_feature")) * _NODE_BYTES)
        .collect()
    )


def _collect_models(table: DataFrame) -> list[Ensemble]:
    models = []
    rows = sorted(table.collect(), key=lambda row: (row.model_version, row.tree_no))
    for (version, feature_names), tree_rows in groupby(
        rows, key=lambda row: (row.model_version, row.feature_names)
    ):
        trees = tuple(
            Tree(*(row[field.name] for field in fields(Tree))) for row in tree_rows
        )
        models.append(Ensemble(trees, version, tuple(feature_names or FEATURES)))
    return models
