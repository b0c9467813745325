"""Versioned result tables with atomic writes, so an interrupted job cannot expose partial results.

Every write goes into a new numbered folder under the table's path and is committed only once Spark has added the
``_SUCCESS`` marker. Nothing is overwritten or deleted, so readers always see the latest committed state.

    orders/000001-full/           full snapshot of the table
    orders/000002-merge/          upserted rows for the changed keys
    orders/000034-folded/         compaction of all merges since the last snapshot
    pairs/000001-append-batch-0/  appended rows
    pairs/000009-folded-1/        compaction of the appends from write 1 onward
"""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by

from orderlens import files
from orderlens.operators.batches import filter_by_keys, sift
from orderlens.operators.joins import lookup_join
from orderlens.operators.rows import union_by_name
from orderlens.runtime import estimate_input_bytes

DELETED_COLUMN = "is_deleted"
WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    "ignoreNullFields": "false",
}

_COMMITTED_WRITE_PATTERN = re.compile(
    r"(?P<path>.*/(?P<number>\d{6,})-(?P<kind>[a-z]+)(?:-(?P<label>[^/]+))?)/_SUCCESS"
)

# A keyed table is rewritten in full only once its deltas reach this fraction of the snapshot's size.
_COMPACTION_RATIO = 0.1


@dataclass(frozen=True)
class Write:
    """A committed write. Jobs label their writes to make reruns idempotent."""

    number: int
    kind: str
    label: str | None
    path: str


def _writes_since_last(kind: str, writes: list[Write]) -> list[Write]:
    return writes[
        max((i for i, write in enumerate(writes) if write.kind == kind), default=0) :
    ]


class _VersionedTable:
    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        schema: str | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self._format = file_format
        self._schema = schema

    def writes(self) -> list[Write]:
        """Return all committed writes, oldest first."""
        matches = map(
            _COMMITTED_WRITE_PATTERN.fullmatch,
            files.glob_paths(self.spark, f"{self.path}/*/_SUCCESS"),
        )
        writes = [
            Write(int(match["number"]), match["kind"], match["label"], match["path"])
            for match in matches
            if match
        ]
        return sorted(writes, key=lambda write: write.number)

    def exists(self) -> bool:
        return bool(self.writes())

    def superseded(self) -> list[str]:
        """Return the folders the current state no longer needs, for a retention policy to delete once they expire."""
        writes = self.writes()
        active_writes = set(self._current())
        return [write.path for write in writes if write not in active_writes]

    def replace(self, rows: DataFrame, label: str | None = None) -> Write:
        """Replace the table's contents with ``rows``. Like any write, this is a no-op if ``label`` was already used."""
        return self._write(rows, "full", label)

    def read_writes(self, *writes: Write) -> DataFrame:
        """Read only the rows of the given writes."""
        rows = self.spark.read.load(
            [write.path for write in writes], self._format, self._schema
        )
        self._schema = rows.schema
        return rows

    def _current(self) -> list[Write]:
        writes = self.writes()
        if not writes:
            raise FileNotFoundError(f"No table has been written at {self.path}.")
        return _writes_since_last("full", writes)

    def _write(self, rows: DataFrame, kind: str, label: str | None) -> Write:
        def save(path: str) -> None:
            rows.write.save(path, self._format, **WRITE_OPTIONS)
            self._schema = rows.schema

        return self.write_with(save, kind, label)

    def write_with(
        self,
        save: Callable[[str], object],
        kind: str = "full",
        label: str | None = None,
    ) -> Write:
        """Call ``save`` with the next numbered folder. The write is committed once that folder has ``_SUCCESS``."""
        if label is not None and not re.fullmatch(r"[\w.-]+", label):
            raise ValueError(
                f"A label may hold letters, digits, '_', '.' and '-' only, unlike {label!r}."
            )
        writes = self.writes()
        for write in writes:
            if label and write.label == label:
                return write
        version = writes[-1].number + 1 if writes else 1
        while not files.try_create_marker(
            self.spark, f"{self.path}/_numbers/{version}"
        ):
            version += 1
        path = f"{self.path}/{version:06d}-{kind}" + (f"-{label}" if label else "")
        save(path)
        return Write(version, kind, label, path)


class StoredTable(_VersionedTable):
    """A table that supports full replacement and appends."""

    def append(self, rows: DataFrame, label: str | None = None) -> Write:
        return self._write(rows, "append", label)

    def read(self) -> DataFrame:
        return self.read_writes(*self._current())

    def _current(self) -> list[Write]:
        active_writes = []
        for write in super()._current():
            while (
                write.kind == "folded"
                and active_writes
                and active_writes[-1].number >= int(write.label)
            ):
                active_writes.pop()
            active_writes.append(write)
        return active_writes


class KeyedTable(_VersionedTable):
    """A merge-on-read table with upserts by key. Supports one writer at a time.

    A merge writes only the changed keys, and reads apply these deltas to the last snapshot. Every ``compact_after``
    merges are compacted into one to keep reads cheap. Keys need not be unique; rows with a null key never change.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: str, compact_after: int = 32
    ):
        super().__init__(spark, path)
        self.key = key
        self._compact_after = compact_after

    def merge(self, rows: DataFrame, label: str | None = None) -> Write:
        """Upsert ``rows``, replacing all stored rows for their keys. A true ``DELETED_COLUMN`` marks a tombstone."""
        write = self._write(rows.where(col(self.key).isNotNull()), "merge", label)
        self._compact()
        return write

    def replace_keys(
        self, keys: DataFrame, rows: DataFrame, label: str | None = None
    ) -> Write:
        """Upsert ``rows`` and delete any of the ``keys`` that do not appear in them."""
        return self.merge(
            union_by_name(
                [rows, keys.select(self.key, lit(True).alias(DELETED_COLUMN))]
            ),
            label,
        )

    def read(self) -> DataFrame:
        return (
            self._overlay(self._current())
            .where(~col(DELETED_COLUMN))
            .drop(DELETED_COLUMN)
        )

    def last_written(self, keys: DataFrame, only: Column | None = None) -> DataFrame:
        """Return the most recently written row for each of the ``keys``, even if it is a tombstone.

        This is far cheaper than ``read`` for a batch of keys. The ``only`` predicate filters rows during the scan.
        """
        rows = self._numbered(self._current())
        matched = filter_by_keys(
            rows if only is None else rows.where(only), keys, self.key
        )
        value_columns = (
            name
            for name in rows.columns
            if name not in (self.key, DELETED_COLUMN, "_write")
        )
        return matched.groupBy(self.key).agg(
            *(max_by(name, "_write").alias(name) for name in value_columns)
        )

    def _overlay(self, writes: list[Write]) -> DataFrame:
        """Return each key's rows from the latest of the ``writes`` that contains it, including tombstones."""
        if len(writes) == 1:
            return self.read_writes(*writes)
        # Nothing supersedes the latest write, so its rows can skip the join.
        rows = self._numbered(writes)
        is_latest = col("_write") == writes[-1].number
        earlier_rows = rows.where(~is_latest)
        latest_rows = rows.where(is_latest)
        latest_versions = (
            self._numbered(writes[1:])
            .groupBy(self.key)
            .agg(F.max("_write").alias("_newest"))
        )
        candidates, unchanged = sift(earlier_rows, latest_versions, self.key)
        is_current = col("_write") >= coalesce("_newest", lit(0))
        resolved = (
            lookup_join(
                candidates, latest_versions, self.key, "left", keys_like=earlier_rows
            )
            .where(is_current)
            .drop("_newest")
        )
        return union_by_name([unchanged, resolved, latest_rows]).drop("_write")

    def _numbered(self, writes: list[Write]) -> DataFrame:
        return union_by_name(
            self.read_writes(write).withColumn("_write", lit(write.number))
            for write in writes
        )

    def _compact(self) -> None:
        base, *deltas = self._current()
        if len(deltas) < self._compact_after:
            return
        if estimate_input_bytes(
            self.read_writes(*deltas)
        ) < _COMPACTION_RATIO * estimate_input_bytes(self.read_writes(base)):
            self._write(self._overlay(deltas), "folded", None)
        else:
            self.replace(self._overlay([base, *deltas]))

    def _current(self) -> list[Write]:
        base, *deltas = super()._current()
        return [base, *_writes_since_last("folded", deltas)]

    def _write(self, rows: DataFrame, kind: str, label: str | None) -> Write:
        is_deleted = (
            col(DELETED_COLUMN).eqNullSafe(True)
            if DELETED_COLUMN in rows.columns
            else lit(False)
        )
        files.try_create_marker(self.spark, f"{self.path}/_key/{self.key}")
        return super()._write(rows.withColumn(DELETED_COLUMN, is_deleted), kind, label)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current rows of a table written by any job, detecting its key and file format."""
    if key_markers := files.glob_paths(spark, f"{path}/_key/*"):
        return KeyedTable(spark, path, key_markers[0].rpartition("/")[2]).read()
    json_files = files.glob_paths(spark, f"{path}/*-{{full,append}}*/*.json")
    return StoredTable(spark, path, "json" if json_files else "parquet").read()
