"""A model registry that keeps numbered, immutable versions of named models on shared storage."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_timestamp, lit, size

from orderlens.models.ensemble import (
    LEAF,
    Ensemble,
    ModelNotFoundError,
    load_model,
    read_version_trees,
)
from orderlens.operators.rows import union_by_name
from orderlens.runtime import create_small_dataframe
from orderlens.sources.stored import StoredTable


@dataclass(frozen=True)
class Registration:
    """A registered model version. Scoring jobs use ``location`` as their model path."""

    name: str
    version: int
    location: str


class Registry:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def register(
        self,
        model_path: str,
        name: str,
        description: str = "",
        version: int | None = None,
    ) -> Registration:
        """Register a copy of a saved model as the next version, even if unchanged. A missing model uses no version."""
        table = self._table(name)
        trees = read_version_trees(self.spark, model_path, version)
        metadata = {
            "description": lit(description),
            "registered_at": current_timestamp(),
        }
        write = table.replace(trees.withColumns(metadata).coalesce(1))
        return Registration(name, write.number, write.path)

    def find(self, name: str, version: int | None = None) -> Registration:
        """Look up a registered version, defaulting to the latest."""
        writes = [
            write
            for write in self._table(name).writes()
            if version in (None, write.number)
        ]
        if not writes:
            requested = name if version is None else f"Version {version} of {name}"
            raise ModelNotFoundError(f"{requested} is not registered in {self.folder}.")
        return Registration(name, writes[-1].number, writes[-1].path)

    def load(self, name: str, version: int | None = None) -> Ensemble:
        return load_model(self.spark, self.find(name, version).location)

    def put_in_service(
        self, name: str, version: int, **metrics: float | int | bool
    ) -> None:
        """Promote a registered version to serving, recording the supporting ``metrics`` in the same write."""
        decision_df = create_small_dataframe(
            self.spark, [[self.find(name, version).version]], "served_version INT"
        )
        metadata = {"decided_at": current_timestamp()} | {
            key: lit(value) for key, value in metrics.items()
        }
        self._decisions(name).replace(decision_df.withColumns(metadata))

    def decision(self, name: str) -> DataFrame:
        """Return one row with ``served_version`` and when and why it was chosen. Earlier decisions stay in storage."""
        if not self._decisions(name).exists():
            raise ModelNotFoundError(
                f"No version of {name} is in service in {self.folder}."
            )
        return self._decisions(name).read()

    def in_service(self, name: str) -> Registration:
        return self.find(name, self.decision(name).first().served_version)

    def describe(self, name: str) -> DataFrame:
        """Return one summary row per registered version, computed from its stored trees."""
        latest_version = self.find(name).version
        table = self._table(name)
        trees = union_by_name(
            table.read_writes(w).withColumn("registry_version", lit(w.number))
            for w in table.writes()
        )
        leaf_count = size(F.filter("split_feature", lambda feature: feature == LEAF))
        return trees.groupBy(lit(name).alias("model_name"), "registry_version").agg(
            F.max("model_version").alias("source_version"),
            count("*").alias("tree_count"),
            F.sum(leaf_count).alias("leaf_count"),
            (col("registry_version") == latest_version).alias("is_latest"),
            F.max("description").alias("description"),
            F.max("registered_at").alias("registered_at"),
        )

    def _decisions(self, name: str) -> StoredTable:
        return StoredTable(self.spark, f"{self._table(name).path}/service")

    def _table(self, name: str) -> StoredTable:
        if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", name):
            raise ValueError(
                f"A model name may hold letters, digits, '_', '.' and '-' only, unlike {name!r}."
            )
        return StoredTable(self.spark, f"{self.folder}/{name}")
