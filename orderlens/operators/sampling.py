"""Exact-size random splits and samples that depend only on row content, not on row order or file layout."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    least,
    lit,
    sequence,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from orderlens.functions.aggregates import total
from orderlens.operators.rows import count_duplicates, repeat_rows
from orderlens.operators.running import running_totals_low_cardinality
from orderlens.runtime import materialize

_DRAW_BITS = 60
_BITS_PER_PASS = 10
_EDGE_ROWS = 100_000


def exact_split(
    rows: DataFrame, fraction: float, hash_cols: Sequence[str], seed: int, flag_col: str
) -> DataFrame:
    """Add a boolean column that is true for exactly ``floor(fraction * n)`` rows.

    The rows with the lowest hashes of ``hash_cols`` are flagged. Successive counting passes narrow down the
    cutoff, so only the few rows near it are shuffled. The input is scanned several times and should be
    materialized.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"The share must lie between 0 and 1, not {fraction}.")
    row_count = rows.count()
    target_count = math.floor(Fraction(str(fraction)) * row_count)
    if target_count == row_count:
        return rows.withColumn(flag_col, lit(True))

    row_hash = col("_draw")
    hashed_df = rows.withColumn(
        "_draw", shiftrightunsigned(xxhash64(lit(seed), *hash_cols), 64 - _DRAW_BITS)
    )
    low, high, remaining_count = _find_cutoff_range(hashed_df, target_count)

    assigned_df = hashed_df.where(~row_hash.between(low, high)).select(
        *rows.columns, (row_hash < low).alias(flag_col)
    )
    window = Window.orderBy(row_hash, *hash_cols, *rows.columns)
    boundary_df = count_duplicates(
        hashed_df.where(row_hash.between(low, high)), "_copy"
    )
    boundary_df = repeat_rows(
        boundary_df.withColumn("_before", F.sum("_copy").over(window) - col("_copy")),
        "_copy",
    )
    is_selected = col("_before") + col("_copy") <= remaining_count
    return assigned_df.unionByName(
        boundary_df.select(*rows.columns, is_selected.alias(flag_col))
    )


def _find_cutoff_range(hashed_df: DataFrame, target_count: int) -> tuple[int, int, int]:
    """Return the bounds of a narrow hash range containing the cutoff, and how many of its rows are below the cutoff."""
    low, high = 0, (1 << _DRAW_BITS) - 1
    for shift in range(_DRAW_BITS - _BITS_PER_PASS, -1, -_BITS_PER_PASS):
        in_range_df = hashed_df.where(col("_draw").between(low, high))
        buckets_df = in_range_df.groupBy(shiftright("_draw", shift).alias("slot")).agg(
            count("*").alias("size")
        )
        totals_df = running_totals_low_cardinality(buckets_df, "slot", ["size"])
        cutoff_bucket = totals_df.where(
            (target_count - col("size_before")).between(0, col("size") - 1)
        ).first()
        low = cutoff_bucket.slot << shift
        high = ((cutoff_bucket.slot + 1) << shift) - 1
        target_count -= cutoff_bucket.size_before
        if cutoff_bucket.size <= _EDGE_ROWS:
            break
    return low, high, target_count


def exact_sample(
    rows: DataFrame, size: int, seed: int, expected_rows: int | None = None
) -> tuple[DataFrame, int]:
    """Return a uniform sample of ``size`` rows without replacement (all rows if fewer) and the input row count.

    Every row, including each duplicate, gets its own hash, and the lowest hashes are selected. Only rows below a
    threshold expected to pass about twice ``size`` are materialized and sorted; it is raised if too few pass.
    An approximate ``expected_rows`` avoids the initial count and does not affect which rows are sampled.
    """
    population_size = rows.count() if expected_rows is None else expected_rows
    copy_count = col("_copy")
    oversample_size = 2 * size + 100
    while True:
        threshold = oversample_size / max(population_size, 1)
        observation = Observation()
        counts_df = count_duplicates(rows, "_copy").observe(
            observation, total(copy_count).alias("rows")
        )
        chunk_starts = explode(sequence(lit(1), copy_count, lit(_EDGE_ROWS)))
        copy_indices = explode(
            sequence("_first", least(copy_count, col("_first") + _EDGE_ROWS - 1))
        )
        indexed_df = (
            counts_df.withColumn("_first", chunk_starts)
            .withColumn("_copy", copy_indices)
            .drop("_first")
        )
        hashed_df = indexed_df.withColumn(
            "_draw", xxhash64(lit(seed), *indexed_df.columns) / 2.0**64 + 0.5
        )
        candidates_df = materialize(hashed_df.where(col("_draw") <= threshold))
        candidate_count = candidates_df.count()
        if threshold >= 1 or candidate_count >= max(size, 1):
            # The limit already yields one partition; coalesce(1) stops Spark from pushing a caller's UDF below it.
            sample_df = (
                candidates_df.orderBy("_draw", *indexed_df.columns)
                .limit(size)
                .coalesce(1)
            )
            return sample_df.select(rows.columns), (
                candidate_count if threshold >= 1 else observation.get["rows"]
            )
        population_size = min(population_size, (candidate_count + 1) / threshold)
        oversample_size = 2 * oversample_size
