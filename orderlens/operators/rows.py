"""Reshaping operators: union, unpivot, duplicate counting, row repetition and top N per group."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, least, lit, pmod, sequence

from orderlens.operators.joins import fits_broadcast, find_hot_keys
from orderlens.runtime import materialize, shuffle_partitions

_COPIES_PER_CHUNK = 1000


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def merge_partial_sums(dfs: Iterable[DataFrame], *key: str) -> DataFrame:
    """Merge partial sums into one row per key, summing all non-key columns."""
    df = union_by_name(dfs)
    return df.groupBy(*key).agg(
        *(F.sum(name).alias(name) for name in df.columns if name not in key)
    )


def unpivot_features(
    rows: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns into ``feature`` and ``value`` (as a double), retaining the ``keep`` columns."""
    cast_df = rows.select(*keep, *(col(name).cast("double") for name in columns))
    return cast_df.unpivot(list(keep), list(columns), "feature", "value")


def count_duplicates(rows: DataFrame, count_col: str = "copies") -> DataFrame:
    """Return distinct rows with their counts. Map-side aggregation keeps this cheap for any number of duplicates."""
    return rows.groupBy(*rows.columns).agg(F.count("*").alias(count_col))


def count_duplicates_by_key(
    rows: DataFrame, key: str, count_col: str = "copies"
) -> DataFrame:
    """Like ``count_duplicates``, but avoid a second shuffle in a downstream join on the non-null ``key``.

    Hot keys are detected by sampling. Only their rows are pre-aggregated in a separate shuffle, to limit skew.
    """
    if fits_broadcast(rows):
        return count_duplicates(rows, count_col)
    counts_df = rows.withColumn(count_col, lit(1))
    if hot_keys := list(find_hot_keys(rows, key)):
        is_hot_key = col(key).isin(hot_keys)
        counts_df = counts_df.where(~is_hot_key).unionByName(
            count_duplicates(rows.where(is_hot_key), count_col)
        )
    return merge_partial_sums([counts_df.repartition(key)], *rows.columns)


def repeat_rows(counts_df: DataFrame, count_col: str = "copies") -> DataFrame:
    """Repeat each row ``count_col`` times, replacing the count with a 1-based copy index.

    Rows with small counts are exploded without a shuffle. Rows with large counts are split into chunks and
    repartitioned first. The input is materialized so that it is not recomputed for each of the two branches.
    """
    counts_df = materialize(counts_df)
    data_cols = [name for name in counts_df.columns if name != count_col]
    count = col(count_col).cast("bigint")
    low_count_df = counts_df.where(count.between(1, _COPIES_PER_CHUNK)).withColumn(
        "_first", lit(1)
    )
    high_count_df = (
        counts_df.where(count > _COPIES_PER_CHUNK)
        .withColumn("_first", explode(sequence(lit(1), count, lit(_COPIES_PER_CHUNK))))
        .repartition(shuffle_partitions(counts_df.sparkSession), "_first", *data_cols)
    )
    copy_indices = sequence(
        "_first", least(count, col("_first") + _COPIES_PER_CHUNK - 1)
    )
    return (
        low_count_df.unionByName(high_count_df)
        .withColumn(count_col, explode(copy_indices))
        .drop("_first")
    )


def top_per_group(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    count: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``count`` rows of each group, ranked from 1. ``order`` must break all ties.

    Up to a count of ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark applies the limit before the shuffle.
    Above it, groups are salted and ranked in two stages. Either way, only local top rows reach the final ranking.
    """
    spark = rows.sparkSession
    has_limit_pushdown = count <= int(
        spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    salt = pmod(F.hash(*rows.columns), lit(shuffle_partitions(spark)))
    for partition_cols in [by] if has_limit_pushdown else [[*by, salt], by]:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        rows = rows.withColumn(rank_col, row_number).where(col(rank_col) <= count)
    return rows
