"""Streaming state tables, laid out so that per-batch cost scales with batch size rather than total history."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import shiftrightunsigned, xxhash64
from pyspark.sql.types import StructType

from orderlens import files
from orderlens.operators.batches import prefilter_by_keys
from orderlens.runtime import estimate_input_bytes, create_scratch_folder
from orderlens.sources.stored import WRITE_OPTIONS, KeyedTable, StoredTable, Write

BUCKET_BYTES_SETTING = "spark.orderlens.stream.bucketBytes"

_DEFAULT_BUCKET_BYTES = 16 << 20
_MAX_BUCKET_BITS = 18
_COMPACTION_THRESHOLD = 8

# At this many bytes per bucket, a batch has hundreds of rows in each, so attempting bucket pruning would waste a scan.
_DENSE_BATCH_BYTES = 64 << 10


class Buckets:
    """A dataset partitioned into one directory per key hash range, with enough buckets to keep each one small."""

    def __init__(self, spark: SparkSession, path: str, key: str, schema: StructType):
        self.spark = spark
        self.key = key
        self.schema = schema
        self.bits, self.folders = 0, {}
        for folder in files.glob_paths(spark, f"{path}/bucket_*=*"):
            self.bits, bucket_id = map(int, folder.rpartition("/bucket_")[2].split("="))
            self.folders[bucket_id] = folder
        self.folders = self.folders or {0: path}

    @classmethod
    def store(cls, rows: DataFrame, key: str, path: str | None = None) -> "Buckets":
        """Write rows bucketed by key, to a scratch directory by default. The input size must be known."""
        spark = rows.sparkSession
        path = path or f"{create_scratch_folder(spark)}/buckets"
        bits = _bucket_bits(rows)
        if bits:
            # Rebalancing writes one file per bucket, but splits buckets skewed by a hot key.
            bucket_col = f"bucket_{bits}"
            bucketed_df = rows.withColumn(bucket_col, _bucket(key, bits)).hint(
                "rebalance", bucket_col
            )
            bucketed_df.write.options(**WRITE_OPTIONS).parquet(
                path, partitionBy=bucket_col
            )
        else:
            rows.write.options(**WRITE_OPTIONS).parquet(path)
        return cls(spark, path, key, rows.schema)

    def near(self, batch_df: DataFrame) -> DataFrame:
        """Return all rows whose key occurs in the batch, usually with few false positives."""
        return _read_matching_buckets([self], batch_df)


class _SingleWriterMixin:
    """Lists a table's writes once and caches only the active ones. Requires a single stream to be the only writer."""

    def __init__(self, *args):
        super().__init__(*args)
        self._known = super().writes()
        self._known = self._current() if self._known else []

    def writes(self) -> list[Write]:
        return self._known

    def write_with(
        self,
        save: Callable[[str], object],
        kind: str = "full",
        label: str | None = None,
    ) -> Write:
        write = super().write_with(save, kind, label)
        if write not in self._known:
            self._known.append(write)
            self._known = self._current()
        return write


class MergeLog(_SingleWriterMixin, KeyedTable):
    """A table that a single running stream upserts into."""


class BatchLog(_SingleWriterMixin, StoredTable):
    """A table that a single running stream overwrites or appends to.

    Uses size-tiered compaction: recent appends are merged once there are several of similar size, so write
    amplification and the number of directories to read grow only logarithmically with the number of batches.
    """

    def __init__(self, spark: SparkSession, path: str, file_format: str = "parquet"):
        super().__init__(spark, path, file_format)
        self._sizes: dict[Write, int] = {}

    def append(self, rows: DataFrame, label: str | None = None) -> Write:
        """Append rows. Compaction runs first so that the latest batch, which may be replayed, keeps its own write."""
        self._schema = rows.schema
        if not (label and self._known and self._known[-1].label == label) and (
            writes_to_compact := self._due()
        ):
            self._fold(
                self.read_writes(*writes_to_compact), str(writes_to_compact[0].number)
            )
        return super().append(rows, label)

    def _due(self) -> list[Write]:
        """Return the writes to compact.

        Selects the longest suffix that meets the threshold and whose first write is no larger than the rest combined.
        """
        self._sizes = {
            write: self._sizes.get(write)
            or estimate_input_bytes(self.read_writes(write))
            for write in self._known
        }
        sizes = list(self._sizes.values())
        start_indices = range(len(sizes) - _COMPACTION_THRESHOLD + 1)
        return next(
            (self._known[i:] for i in start_indices if sizes[i] <= sum(sizes[i + 1 :])),
            [],
        )

    def _fold(self, rows: DataFrame, label: str) -> None:
        self._write(rows, "folded", label)


class ArrivalHistory(BatchLog):
    """Rows and counts from all batches, looked up by key. ``combine`` may aggregate a key's rows during compaction."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        combine: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(spark, path)
        self._key, self._combine = key, combine
        self._layouts: dict[Write, Buckets] = {}

    def near(self, batch_df: DataFrame, before: Write | None = None) -> DataFrame:
        """Return all rows whose key occurs in the batch, usually with few false positives.

        If ``before`` is given, only earlier writes are read.
        """
        self._layouts = {
            write: self._layouts.get(write)
            or Buckets(self.spark, write.path, self._key, self._schema)
            for write in self._known
        }
        layouts = [
            layout
            for write, layout in self._layouts.items()
            if before is None or write.number < before.number
        ]
        return (
            _read_matching_buckets(layouts, batch_df)
            if layouts
            else self.read_writes(before).limit(0)
        )

    def read_writes(self, *writes: Write) -> DataFrame:
        return _read_parquet(self.spark, [write.path for write in writes], self._schema)

    def _due(self) -> list[Write]:
        """Return the writes to compact, falling back to the latest append alone if it is large enough to bucket."""
        latest_appends = [write for write in self._known[-1:] if write.kind == "append"]
        return super()._due() or [
            write
            for write in latest_appends
            if _bucket_bits(self.read_writes(write)) > 2
        ]

    def _fold(self, rows: DataFrame, label: str) -> None:
        self.write_with(
            lambda path: Buckets.store(self._combine(rows), self._key, path),
            "folded",
            label,
        )


def _bucket_bits(rows: DataFrame) -> int:
    bucket_bytes = int(
        rows.sparkSession.conf.get(BUCKET_BYTES_SETTING, str(_DEFAULT_BUCKET_BYTES))
    )
    return min(
        _MAX_BUCKET_BITS,
        math.ceil(math.log2(max(estimate_input_bytes(rows) / bucket_bytes, 1))),
    )


def _bucket(key: str, bits: int) -> Column:
    return shiftrightunsigned(xxhash64(key), 64 - bits)


def _read_matching_buckets(
    layouts: Sequence[Buckets], batch_df: DataFrame
) -> DataFrame:
    """Read candidate matches, pruning buckets for small batches. The collected IDs are bounded by the bucket count."""
    spark = layouts[0].spark
    key = layouts[0].key
    bits = max(layout.bits for layout in layouts)
    bucket_ids = range(2**bits)
    if bits and estimate_input_bytes(batch_df) < _DENSE_BATCH_BYTES * len(bucket_ids):
        bucket_ids = [
            row[0] for row in batch_df.select(_bucket(key, bits)).distinct().collect()
        ]
    folders = {
        layout.folders.get(bucket_id >> (bits - layout.bits))
        for layout in layouts
        for bucket_id in bucket_ids
    } - {None}
    return prefilter_by_keys(
        _read_parquet(spark, sorted(folders), layouts[0].schema), batch_df, key
    )


def _read_parquet(
    spark: SparkSession, folders: list[str], schema: StructType
) -> DataFrame:
    return spark.read.schema(schema).parquet(*folders, recursiveFileLookup=True)
