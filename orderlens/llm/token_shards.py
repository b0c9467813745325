"""Token ids stored as grammar-compressed shards, with random access to any document or token span.

A token folder holds two Parquet tables, so that Spark's commit protocol covers them on every file system:

``shards``
    One row per group of consecutive, complete documents: their ``doc_ids`` and token counts (``sizes``), the shard's
    ``offset`` within its ``part``, and the binary Re-Pair ``grammar`` of its ids (see ``grammar.Grammar.to_bytes``).
``parts``
    One row per write task, with its offset (``part_start``) in the global token stream. It is written last.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    exists,
    greatest,
    least,
    lit,
    spark_partition_id,
    xxhash64,
)

from orderlens.llm.grammar import Grammar
from orderlens.llm.texts import (
    byte_lengths,
    offsets,
    batch_slices,
    use_small_batches,
    whole_text,
)
from orderlens.llm.vocabularies import ENCODER_SLICE_BYTES, Vocabulary
from orderlens.operators.joins import lookup_join

_SHARD_SCHEMA = (
    "part INT, offset BIGINT, n_tokens BIGINT, first_doc_id BIGINT, last_doc_id BIGINT,"
    " doc_ids ARRAY<BIGINT>, sizes ARRAY<BIGINT>, grammar BINARY"
)

# Rows are large and already compressed. Small row groups keep both memory usage and lookup cost low.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_id: int,
    shard_text_bytes: int = ENCODER_SLICE_BYTES,
) -> None:
    """Write each document's token ids, followed by ``eos_id``, to a new folder in ascending ``doc_id`` order.

    A null or empty text produces only the EOS token. Duplicate rows are kept. Ties on ``doc_id`` are broken by text
    hash, and null ids sort last. Texts are shuffled once, to range-partition them by id, and heavily duplicated rows
    are spread across several partitions.
    """
    if eos_id < 0:
        raise ValueError(f"The end id cannot be negative: {eos_id}.")
    spark = docs.sparkSession
    use_small_batches(spark)
    vocabulary = Vocabulary(spark, tokenizer_path)

    def encode_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for batch in batches:
            for shard_slice in batch_slices(
                byte_lengths(batch["text"]), shard_text_bytes, len(batch)
            ):
                doc_ids = batch["doc_id"][shard_slice]
                encoded = vocabulary.encoder.encode(batch["text"][shard_slice])
                bounds = encoded.offsets.to_numpy().astype(np.int64)
                ids = np.insert(encoded.values.to_numpy(), bounds[1:], eos_id)
                yield pa.record_batch(
                    {
                        "part": pa.array([TaskContext.get().partitionId()], pa.int32()),
                        "offset": [offset],
                        "n_tokens": [len(ids)],
                        "first_doc_id": pa.array([pc.min(doc_ids)]),
                        "last_doc_id": pa.array([pc.max(doc_ids)]),
                        "doc_ids": pa.ListArray.from_arrays([0, len(doc_ids)], doc_ids),
                        "sizes": [np.diff(bounds) + 1],
                        "grammar": [Grammar.compress(ids).to_bytes()],
                    }
                )
                offset += len(ids)

    # Duplicate rows can be written in any order, so the source partition id can serve as a salt to split them up.
    rows = docs.select(
        col("doc_id").cast("bigint"), whole_text(), spark_partition_id().alias("origin")
    )
    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    sorted_rows = (
        rows.repartitionByRange(*sort_keys, "origin")
        .drop("origin")
        .sortWithinPartitions(*sort_keys)
    )
    shards = sorted_rows.mapInArrow(encode_shards, _SHARD_SCHEMA)
    shards.write.options(**_PARQUET_OPTIONS).parquet(f"{folder}/shards")

    # The unpartitioned window sees only one row per task, regardless of corpus size.
    parts = (
        _read_shards(spark, folder).groupBy("part").agg(F.sum("n_tokens").alias("size"))
    )
    part_start = F.sum("size").over(Window.orderBy("part")) - col("size")
    parts.select("part", part_start.alias("part_start")).write.parquet(
        f"{folder}/parts"
    )


def read_documents(
    spark: SparkSession, folder: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read the documents in a token folder, optionally filtered to ``doc_ids``.

    Returns ``doc_id``, its ``start`` offset in the global token stream, ``n_tokens`` including the EOS token, and
    ``ids`` as little-endian unsigned 32-bit integers, ready for ``numpy.frombuffer``.
    """
    shards = _read_shards_with_offsets(spark, folder)
    requested_ids = None if doc_ids is None else pa.array(doc_ids, pa.int64())
    if doc_ids is not None:
        min_id = min(doc_ids, default=0)
        max_id = max(doc_ids, default=0)
        shards = shards.where(
            (col("last_doc_id") >= min_id) & (col("first_doc_id") <= max_id)
        )
        shards = shards.where(
            exists("doc_ids", lambda doc_id: doc_id.isin(requested_ids.to_pylist()))
        )

    def decode_documents(shard: pa.StructScalar, grammar: Grammar) -> pa.RecordBatch:
        shard_doc_ids = shard["doc_ids"].values
        sizes = shard["sizes"].values.to_numpy()
        starts = offsets(sizes)[:-1]
        if requested_ids is None:
            ids = grammar.expand()
        else:
            indices = np.flatnonzero(pc.is_in(shard_doc_ids, requested_ids))
            shard_doc_ids = shard_doc_ids.take(indices)
            starts = starts[indices]
            sizes = sizes[indices]
            ids = np.concatenate(
                [np.empty(0, np.uint32), *map(grammar.expand, starts, starts + sizes)]
            )
        start = shard["start"].as_py() + starts
        return pa.record_batch(
            {
                "doc_id": shard_doc_ids,
                "start": start,
                "n_tokens": sizes,
                "ids": _pack_ids(ids, sizes),
            }
        )

    return _decode(
        shards,
        decode_documents,
        "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY",
    )


def read_span(spark: SparkSession, folder: str, start: int, end: int) -> DataFrame:
    """Read the range ``[start, end)`` of the global token stream, as one row of ``start`` and ``ids`` per shard."""

    def decode_overlap(shard: pa.StructScalar, grammar: Grammar) -> pa.RecordBatch:
        shard_offset = shard["start"].as_py()
        ids = grammar.expand(start - shard_offset, end - shard_offset)
        return pa.record_batch(
            {"start": [max(start, shard_offset)], "ids": _pack_ids(ids, [len(ids)])}
        )

    shard_start = col("start")
    shard_end = col("start") + col("n_tokens")
    overlapping = _read_shards_with_offsets(spark, folder).where(
        greatest(shard_start, lit(start)) < least(shard_end, lit(end))
    )
    # An explicit filter on part lets the scan skip the grammars of all other parts.
    min_part, max_part = overlapping.agg(F.min("part"), F.max("part")).first()
    return _decode(
        overlapping.where(col("part").between(min_part, max_part)),
        decode_overlap,
        "start BIGINT, ids BINARY",
    )


def _read_shards(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_SHARD_SCHEMA).parquet(f"{folder}/shards")


def _read_shards_with_offsets(spark: SparkSession, folder: str) -> DataFrame:
    joined = lookup_join(
        _read_shards(spark, folder), spark.read.parquet(f"{folder}/parts"), "part"
    )
    return joined.withColumn("start", col("part_start") + col("offset"))


def _decode(
    shards: DataFrame,
    decoder: Callable[[pa.StructScalar, Grammar], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_struct_array():
                yield decoder(shard, Grammar.from_bytes(shard["grammar"].as_buffer()))

    return shards.select("start", "doc_ids", "sizes", "grammar").mapInArrow(
        decode_batches, schema
    )


def _pack_ids(ids: np.ndarray, sizes: Sequence[int]) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(4 * offsets(sizes)),
        pa.py_buffer(ids.astype("<u4", copy=False)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers).cast(
        pa.binary()
    )
