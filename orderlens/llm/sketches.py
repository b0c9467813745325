"""Document fingerprints as bottom-k sketches (Broder, 1997; Beyer et al., 2007).

A sketch is a sorted array of the ``size`` smallest distinct hashes of a text's word shingles. If the text has fewer,
the sketch holds them all and estimates are exact. Sketches can only be compared or merged if they use the same size
and shingle length. Texts that are null, empty or have no words produce an empty sketch; null sketches propagate null.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_union,
    asc_nulls_last,
    collect_list,
    explode_outer,
    get,
    lit,
    lower,
    lpad,
    sort_array,
    transform,
    try_divide,
    try_element_at,
    when,
)

from orderlens.llm.shingles import HASH_BITS, Shingler
from orderlens.llm.texts import map_texts, offsets, concat_ranges
from orderlens.operators.rows import top_per_group

SKETCH_SIZE = 128
SHINGLE_WORDS = 5


def sketch_texts(
    df: DataFrame,
    text_cols: Sequence[str] = ("text",),
    keep: Sequence[str | Column] = ("doc_id",),
    size: int = SKETCH_SIZE,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return the ``keep`` columns and a ``<name>_sketch`` column for each of ``text_cols``, without a shuffle."""
    if size < 2:
        raise ValueError(f"A sketch needs at least two hashes, not {size}.")
    shingler = Shingler(shingle_words)

    def build_sketches(column: pa.Array) -> pa.Array:
        hashes, bounds = shingler.hashes(column.to_pylist())
        sizes = np.minimum(np.diff(bounds), size)
        return pa.ListArray.from_arrays(
            offsets(sizes).astype(np.int32), hashes[concat_ranges(bounds[:-1], sizes)]
        )

    schema = ", ".join(f"`{name}_sketch` ARRAY<BIGINT>" for name in text_cols)
    return map_texts(
        df, lambda *columns: list(map(build_sketches, columns)), schema, keep, text_cols
    )


def merge(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Return the sketch of the union. Merging chunks that overlap by a shingle gives the full text's sketch."""
    return F.slice(sort_array(array_union(a, b)), 1, size)


def merge_sketches_by_group(
    df: DataFrame, by: Sequence[str], sketch_col: str, size: int = SKETCH_SIZE
) -> DataFrame:
    """Merge the sketches in each group, such as a document's chunks or an entire source. Groups can be any size."""
    hashes = df.select(*by, explode_outer(sketch_col).alias(sketch_col)).distinct()
    bottom_k = top_per_group(
        hashes, by, [asc_nulls_last(sketch_col)], size, f"{sketch_col}_rank"
    )
    return bottom_k.groupBy(*by).agg(
        sort_array(collect_list(sketch_col)).alias(sketch_col)
    )


def estimate_jaccard(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimate Jaccard similarity over the hash range covered by both sketches. Returns 1 if both are empty."""
    n_shared = F.size(array_intersect(a, b))
    n_comparable = _count_comparable_hashes(a, b, size) + _count_comparable_hashes(
        b, a, size
    )
    return when(F.size(a) + F.size(b) == 0, 1.0).otherwise(
        n_shared / (n_comparable - n_shared)
    )


def containment(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimate the fraction of shingles in ``a`` that are also in ``b``, over the hash range covered by ``b``.

    Returns 1 if ``a`` is empty, and null if ``b`` is so much larger that its range covers none of the hashes in ``a``.
    """
    n_shared = F.size(array_intersect(a, b))
    return when(F.size(a) + n_shared == 0, 1.0).otherwise(
        try_divide(n_shared, _count_comparable_hashes(a, b, size))
    )


def estimate_distinct_shingles(sketch: Column, size: int = SKETCH_SIZE) -> Column:
    """Return an unbiased estimate of the distinct shingle count, with a relative error of about ``size ** -0.5``."""
    normalized_kth_hash = try_element_at(sketch, lit(size)) / float(2**HASH_BITS)
    return when(F.size(sketch) < size, F.size(sketch).cast("double")).otherwise(
        (size - 1) / normalized_kth_hash
    )


def to_hex(sketch: Column) -> Column:
    """Format a sketch as a hexadecimal string with 16 digits per hash."""
    return lower(
        array_join(transform(sketch, lambda value: lpad(F.hex(value), 16, "0")), "")
    )


def _count_comparable_hashes(sketch: Column, other: Column, size: int) -> Column:
    """Count the hashes in ``sketch`` within the range covered by ``other``, where membership can be determined."""
    return F.size(
        F.filter(
            sketch,
            lambda value: (F.size(other) < size) | (value <= get(other, size - 1)),
        )
    )
