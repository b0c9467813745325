"""Skew-aware equi-joins that broadcast a side known to be small, and otherwise salt hot keys.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle. Here one side has
usually just been aggregated by the join key, so hot keys are detected by sampling and salted explicitly. Sampling
only affects partitioning: the result always matches a plain join.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    grouping,
    lit,
    pmod,
    sequence,
    spark_partition_id,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from orderlens.runtime import (
    estimate_input_bytes,
    shuffle_partitions,
    create_small_dataframe,
)

_SALT_BUCKETS_PER_PARTITION = 4
_SAMPLE_BYTES = 1 << 20
_MIN_SAMPLE_FRACTION = 0.001
_MIN_SAMPLE_OCCURRENCES = 20


def fits_broadcast(df: DataFrame) -> bool:
    """Whether all that these rows are computed from is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_input_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join a possibly skewed fact table to a lookup table with few rows per key.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. The lookup's size is estimated from its inputs,
    so it must not be much larger than them. If ``facts`` is expensive to recompute, pass a cheaper DataFrame with
    the same hot keys as ``keys_like``.
    """
    lookup = lookup.where(col(key).isNotNull())
    if fits_broadcast(lookup):
        return facts.join(broadcast(lookup), key, how)
    if fits_broadcast(facts):
        # Semi-join the large lookup to the small batch's keys so that only matching rows are shuffled.
        return facts.join(
            lookup.join(broadcast(facts.select(key).distinct()), key, "left_semi"),
            key,
            how,
        )
    return _salted_join(
        facts,
        lookup,
        key,
        how,
        find_hot_keys(facts if keys_like is None else keys_like, key),
        {},
    )


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    keys_like: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Inner join two DataFrames, handling hot keys on either or both sides. Pass the smaller side as ``right``."""
    if fits_broadcast(right):
        return left.join(broadcast(right), key)
    left_hot, right_hot = (
        find_hot_keys(df.dropna(subset=key), key) for df in keys_like or (left, right)
    )
    if shared_hot_keys := [value for value in left_hot if value in right_hot]:
        for value, shape in compute_salt_grid_shapes(
            left, right, key, shared_hot_keys
        ).items():
            left_hot[value], right_hot[value] = shape
    return _salted_join(left, right, key, "inner", left_hot, right_hot)


def find_hot_keys(df: DataFrame, key: str) -> dict[object, int]:
    """Return the number of salt buckets for each key that would fill over a quarter of a shuffle partition.

    There are at most four such keys per partition, so the result size does not grow with the data.
    """
    num_buckets = _SALT_BUCKETS_PER_PARTITION * shuffle_partitions(df.sparkSession)
    fraction = min(
        1.0, max(_MIN_SAMPLE_FRACTION, _SAMPLE_BYTES / max(estimate_input_bytes(df), 1))
    )
    counts_df = (
        df.select(key)
        .sample(fraction, seed=0)
        .rollup(key)
        .agg(F.count("*").alias("seen"), grouping(key))
    )
    top_keys = counts_df.orderBy(desc("seen")).take(num_buckets + 1)
    sample_size = top_keys[0].seen if top_keys else 0
    return {
        value: math.ceil(count * num_buckets / sample_size)
        for value, count, is_total in top_keys
        if not is_total
        and count >= _MIN_SAMPLE_OCCURRENCES
        and count * num_buckets > sample_size
    }


def compute_salt_grid_shapes(
    left: DataFrame, right: DataFrame, key: str, values: list
) -> dict[object, tuple[int, int]]:
    """Return the (left, right) salt bucket counts for keys detected as hot on both sides.

    Each side is replicated once per bucket of the other, so buckets are allocated in proportion to exact row counts.
    """
    max_cells = _SALT_BUCKETS_PER_PARTITION * shuffle_partitions(left.sparkSession)
    key_counts = [
        dict(df.where(col(key).isin(values)).groupBy(key).count().collect())
        for df in (left, right)
    ]
    shapes = {}
    for value in values:
        left_count, right_count = (counts.get(value, 1) for counts in key_counts)
        left_buckets = min(
            max_cells,
            left_count,
            math.ceil(math.sqrt(max_cells * left_count / right_count)),
        )
        shapes[value] = left_buckets, min(right_count, max_cells // left_buckets)
    return shapes


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str,
    left_hot: dict[object, int],
    right_hot: dict[object, int],
) -> DataFrame:
    """Join with hot keys salted. Each side is replicated across the other's buckets, so each row pair matches once."""
    if not left_hot and not right_hot:
        return left.join(right, key, how)
    grids_df = create_small_dataframe(
        left.sparkSession,
        [
            (value, left_hot.get(value, 1), right_hot.get(value, 1))
            for value in left_hot | right_hot
        ],
        f"_hot_key {left.schema[key].dataType.simpleString()}, _rows INT, _columns INT",
    )

    def salt(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        return df.join(
            broadcast(grids_df), col(key).eqNullSafe(col("_hot_key")), "left"
        ).select(
            *df.columns,
            coalesce(pmod(_salt(df), col(salt_col)), lit(0)).alias(salt_col),
            explode(sequence(lit(0), coalesce(col(replica_col) - 1, lit(0)))).alias(
                replica_col
            ),
        )

    joined_df = salt(left, "_rows", "_columns").join(
        salt(right, "_columns", "_rows"), [key, "_rows", "_columns"], how
    )
    return joined_df.drop("_rows", "_columns")


def _salt(df: DataFrame) -> Column:
    """Hash each row with its partition ID to spread duplicates. Independent of row order, so stable on task retry."""
    return F.hash(
        spark_partition_id(),
        *(field.name for field in df.schema if _is_hashable(field.dataType)),
    )


def _is_hashable(data_type: DataType) -> bool:
    """Return whether Spark can hash this type. Maps and variants are unsupported at any nesting depth."""
    if isinstance(data_type, StructType):
        return all(_is_hashable(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return _is_hashable(data_type.elementType)
    return not isinstance(data_type, MapType | VariantType)
