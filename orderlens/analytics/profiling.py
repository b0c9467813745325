"""Profiling of the training table: feature distributions, ranks and correlations.

Ranks are exact. They are computed from per-feature value counts, which collapse tied values into a single row.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    expr,
    lit,
    map_from_arrays,
    percentile_approx,
    sqrt,
    try_divide,
    when,
)

from orderlens.functions.aggregates import total, varies, weighted_mean
from orderlens.operators.joins import lookup_join
from orderlens.operators.rows import count_duplicates, unpivot_features, union_by_name
from orderlens.operators.running import running_totals
from orderlens.operators.statistics import auc, mann_whitney, midrank
from orderlens.runtime import materialize, create_scratch_folder, create_small_dataframe
from orderlens.schemas import FEATURES, LABEL

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# The relative rank error of an approximate percentile is at most 1 / accuracy.
_SKETCH_ACCURACY = 5000


def shape(df: DataFrame) -> DataFrame:
    return df.agg(
        F.count("*").alias("row_count"), lit(len(df.columns)).alias("column_count")
    )


def cumulative_value_counts(
    df: DataFrame, columns: tuple[str, ...] = FEATURES, group_cols: tuple[str, ...] = ()
) -> DataFrame:
    """Count ``rows`` per group, ``feature`` and ``value``, adding the cumulative ``rows_before`` and ``rows_total``."""
    return running_totals(
        count_duplicates(unpivot_features(df, columns, group_cols), "rows"),
        "value",
        ["rows"],
        [*group_cols, "feature"],
    )


def value_at(position: Column) -> Column:
    """Aggregate ``cumulative_value_counts`` output to the value at a 1-based position in ascending order."""
    return F.min(when(col("rows_before") + col("rows") >= position, col("value")))


def profile_features(features_df: DataFrame) -> DataFrame:
    """Compute the row count, zero count, range, mean, standard deviation and exact median per feature and class."""
    value = col("value")
    count = col("rows")
    class_size = col("rows_total")
    histogram_df = count_duplicates(
        unpivot_features(features_df, FEATURES, [LABEL]), "rows"
    ).withColumn("mass", value * count)
    cumulative_df = running_totals(
        histogram_df, "value", ["rows", "mass"], ["feature", LABEL]
    )
    mean = col("mass_total") / class_size
    sum_squared_deviations = when(
        varies(value), F.sum(count * (value - mean) ** 2)
    ).otherwise(0.0)
    stats_df = cumulative_df.groupBy("feature", LABEL).agg(
        F.sum(count).alias("row_count"),
        total(count, where=value == 0).alias("zero_count"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        F.max(mean).alias("mean_value"),
        sqrt(try_divide(sum_squared_deviations, F.sum(count) - 1)).alias(
            "stddev_value"
        ),
        ((value_at(class_size / 2) + value_at((class_size + 1) / 2)) / 2).alias(
            "median_value"
        ),
    )
    class_share = expr("row_count / sum(row_count) OVER (PARTITION BY feature)")
    return stats_df.select(
        *stats_df.columns[:3], class_share.alias("class_share"), *stats_df.columns[3:]
    )


def run_rank_tests(features_df: DataFrame) -> DataFrame:
    """Run a Mann-Whitney U test per feature for whether low-rated orders have greater values than other orders."""
    histogram_df = (
        unpivot_features(features_df, FEATURES, [LABEL])
        .groupBy("feature", "value")
        .agg(
            count_if(col(LABEL) == 1).alias("n_low"),
            count_if(col(LABEL) == 0).alias("n_other"),
        )
    )
    cumulative_df = running_totals(
        histogram_df, "value", ["n_low", "n_other"], ["feature"]
    )
    # Add a placeholder row per feature so that every feature is reported even when the input is empty.
    feature_names_df = create_small_dataframe(
        features_df.sparkSession, zip(FEATURES), "feature STRING"
    )
    cumulative_df = cumulative_df.unionByName(
        feature_names_df, allowMissingColumns=True
    )
    return mann_whitney(
        cumulative_df,
        "n_low",
        "n_other",
        ["feature"],
        [auc("n_low", "n_other").alias("feature_auc")],
    )


def compute_correlations(features_df: DataFrame) -> DataFrame:
    """Compute pairwise Pearson and Spearman correlations of the label and features; null for a constant column."""
    columns = (LABEL, *FEATURES)
    materialized_df = materialize(
        features_df.select(*(col(name).cast("double") for name in columns))
    )
    centred_dfs = dict(
        zip(
            ("pearson", "spearman"),
            _centred_values_and_ranks(materialized_df),
            strict=True,
        )
    )
    # Add a placeholder row per pair so that every pair is reported even when the input is empty.
    pairs_df = create_small_dataframe(
        features_df.sparkSession,
        combinations(columns, 2),
        "column_a STRING, column_b STRING",
    )
    products_df = union_by_name(
        [
            pairs_df,
            *(
                _cross_products(centred_dfs[method]).withColumn("kind", lit(method))
                for method in centred_dfs
            ),
        ]
    )

    def cosine_similarity(method: str) -> Column:
        ab, aa, bb = (
            total(name, where=col("kind") == method) for name in ("ab", "aa", "bb")
        )
        return try_divide(ab, sqrt(aa * bb)).alias(method)

    row_count = total("rows", where=col("kind") == "pearson").alias("row_count")
    return products_df.groupBy(*pairs_df.columns).agg(
        row_count, *map(cosine_similarity, centred_dfs)
    )


def _cross_products(df: DataFrame) -> DataFrame:
    """Compute the sums of products and sums of squares for each Arrow batch and column pair."""
    column_names, (a, b) = np.array(df.columns), np.triu_indices(len(df.columns), 1)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = np.array([column.to_numpy() for column in batch.columns])
            sums = np.einsum("ar,br->ab", matrix, matrix)
            pair_columns = {
                "column_a": column_names[a],
                "column_b": column_names[b],
                "rows": np.full(len(a), len(batch)),
            }
            yield pa.record_batch(
                {**pair_columns, "ab": sums[a, b], "aa": sums[a, a], "bb": sums[b, b]}
            )

    return df.mapInArrow(
        compute_partial_sums,
        "column_a STRING, column_b STRING, rows BIGINT, ab DOUBLE, aa DOUBLE, bb DOUBLE",
    )


def _centred_values_and_ranks(
    materialized_df: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Return the mean-centred values and the mean-centred ranks. A constant column becomes exactly 0."""
    spark = materialized_df.sparkSession
    value = col("value")
    count = col("rows")
    centred_rank = midrank(count, col("rows_before")) - (col("rows_total") + 1) / 2
    ranks_df = cumulative_value_counts(
        materialized_df, tuple(materialized_df.columns)
    ).select(value, count, centred_rank.alias("rank"), "feature")

    # Partition by feature so that each rank lookup gets its own size estimate: low-cardinality features can be
    # broadcast even when monetary features are too large.
    ranks_path = f"{create_scratch_folder(spark)}/ranks"
    ranks_df.write.partitionBy("feature").parquet(ranks_path)
    read_ranks = spark.read.schema(ranks_df.schema).parquet
    mean = when(varies(value), weighted_mean(value, "rows")).otherwise(F.min(value))
    means = dict(read_ranks(ranks_path).groupBy("feature").agg(mean).collect())
    if not means:
        return materialized_df, materialized_df

    # Replace each value column with its rank to avoid widening the rows.
    ranked_df = materialized_df
    for name in materialized_df.columns:
        lookup_df = read_ranks(f"{ranks_path}/feature={name}").select(
            value.alias(name), "rank"
        )
        ranked_df = (
            lookup_join(ranked_df, lookup_df, name, keys_like=materialized_df)
            .drop(name)
            .withColumnRenamed("rank", name)
        )
    centred_df = materialized_df.withColumns(
        {name: col(name) - column_mean for name, column_mean in means.items()}
    )
    return centred_df, ranked_df.select(materialized_df.columns)


def estimate_percentiles(
    features_df: DataFrame, percentiles: tuple[int, ...] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of the other features grouped by ``is_delayed``, in one pass using mergeable sketches."""
    other_features = [name for name in FEATURES if name != "is_delayed"]
    estimates = percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], _SKETCH_ACCURACY
    )
    return (
        unpivot_features(features_df, other_features, ["is_delayed"])
        .groupBy("is_delayed", "feature")
        .agg(
            F.count("*").alias("row_count"),
            map_from_arrays(lit(list(percentiles)), estimates).alias("found"),
        )
        .select("*", explode("found").alias("percentile_no", "approx_value"))
        .select("is_delayed", "feature", "percentile_no", "row_count", "approx_value")
    )
