"""Utilities for applying vectorised functions to text columns in size-limited Arrow batches."""

import re
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from pyspark.sql.types import StructField, StructType

from orderlens.runtime import get_unset_defaults

SLICE_BYTES = 1 << 19
SLICE_ROWS = 1 << 10

# Unicode has no letters or digits beyond its first four planes.
LETTER_BITS = 18

# Spark defaults to 64 MB, and several copies of a batch are held in memory during transfer from the JVM to Python.
_BATCH_DEFAULTS = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}


def use_small_batches(spark: SparkSession) -> None:
    """Limit the Arrow batch size to suit long texts, unless the session already configures a limit."""
    for name, value in get_unset_defaults(spark, _BATCH_DEFAULTS).items():
        spark.conf.set(name, value)


def whole_text(name: str = "text") -> Column:
    """Return a text column as valid UTF-8, replacing nulls with empty strings."""
    return make_valid_utf8(coalesce(col(name), lit(""))).alias(name)


def batch_slices(
    sizes: np.ndarray, max_bytes: int = SLICE_BYTES, max_rows: int = SLICE_ROWS
) -> Iterator[slice]:
    """Yield consecutive row slices within the byte and row limits. An oversized row gets its own slice."""
    bounds = offsets(sizes)
    start = 0
    while start < len(sizes):
        byte_limit_end = (
            int(np.searchsorted(bounds, bounds[start] + max_bytes, "right")) - 1
        )
        end = min(max(byte_limit_end, start + 1), start + max_rows)
        yield slice(start, end)
        start = end


def split_long_text(text: str) -> list[str]:
    """Split a long text at whitespace into chunks of about ``SLICE_BYTES`` characters."""
    return re.findall(rf"(?s).{{1,{SLICE_BYTES}}}\S*", text)


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).to_numpy().astype(np.int64)


def offsets(sizes: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values in a sorted array."""
    is_run_start = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into a single array."""
    bounds = offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def map_texts(
    df: DataFrame,
    kernel: Callable[..., Sequence[pa.Array]],
    schema: str,
    keep: Sequence[str | Column] = ("doc_id",),
    texts: Sequence[str] = ("text",),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``kernel`` to the ``texts`` columns and return the ``keep`` columns followed by its ``schema`` outputs."""
    use_small_batches(df.sparkSession)
    projected = df.select(*keep, *map(whole_text, texts))
    n_passthrough = len(keep)
    fields = [
        StructField(field.name, field.dataType)
        for field in projected.schema.fields[:n_passthrough]
    ]
    output_schema = StructType(fields + StructType.fromDDL(schema).fields)
    names = output_schema.names

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in batch_slices(
                sum(map(byte_lengths, batch.columns[n_passthrough:])), slice_bytes
            ):
                columns = batch[row_slice].columns
                yield pa.RecordBatch.from_arrays(
                    [*columns[:n_passthrough], *kernel(*columns[n_passthrough:])], names
                )

    return projected.mapInArrow(process_batches, output_schema)


def character_table(character_class: str) -> np.ndarray:
    """Build a code point lookup table for a regex character class. Index it with ``take(..., mode="clip")``."""
    table = np.zeros(1 << LETTER_BITS, bool)
    for match in regex.finditer(
        f"(?V1){character_class}+", "".join(map(chr, range(len(table))))
    ):
        table[match.start() : match.end()] = True
    return table


def code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return all texts as one code point array, with a space around each text, and the offsets of those separators."""
    char_codes = np.frombuffer(" ".join(["", *texts, ""]).encode("utf-32-le"), "<u4")
    return char_codes, offsets([len(text) + 1 for text in texts])
