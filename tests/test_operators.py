import math
import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    expr,
    lit,
    row_number,
    spark_partition_id,
    when,
)

from orderlens.operators import sampling
from orderlens.operators.batches import filter_by_keys, sift
from orderlens.operators.joins import (
    fits_broadcast,
    compute_salt_grid_shapes,
    find_hot_keys,
    lookup_join,
    many_to_many_join,
)
from orderlens.operators.logistic import fit_logistic
from orderlens.operators.rows import repeat_rows, top_per_group
from orderlens.operators.running import running_minimum, running_totals
from orderlens.runtime import materialize, session_settings, create_small_dataframe
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def facts(spark):
    """Skewed fact table: a third of the rows have key "0" and a third have a null key."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 3 == 1, col("id"))
    return materialize(
        spark.range(0, 6000, 1, 8).select(key.cast("string").alias("key"), "id")
    )


@pytest.fixture
def fixed_partitions(spark):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        yield


def largest_partition_fraction(df):
    sizes = Counter(
        partition_id
        for partition_id, *_ in df.select(spark_partition_id(), "*").collect()
    )
    return max(sizes.values()) / sizes.total()


def test_find_hot_keys_returns_only_skewed_keys(facts):
    assert find_hot_keys(facts, "key") == {"0": 11, None: 11}
    assert find_hot_keys(facts, "id") == {}
    assert find_hot_keys(facts.where("id < 0"), "key") == {}


def test_broadcast_requires_known_small_size(spark, facts):
    assert fits_broadcast(facts)
    assert not fits_broadcast(spark.range(10**9).distinct())
    assert not fits_broadcast(spark.createDataFrame([("unknown size",)], "key string"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_unsalted_join(spark, facts, how, as_if_large):
    lookup_df = create_small_dataframe(
        spark,
        [("0", 1), ("0", 2), ("0", 2), ("4", 3), (None, 4), ("absent", 5)],
        "key STRING, v INT",
    )
    joined_df = lookup_join(facts, lookup_df, "key", how)
    expected_df = facts.join(lookup_df, "key", how)
    assert joined_df.columns == expected_df.columns
    assert_same_rows(joined_df.collect(), expected_df.collect())


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_small_batch_with_large_lookup_matches_regular_join(spark, facts, how):
    batch_df = create_small_dataframe(spark, [(4,), (4,), (None,), (-1,)], "id LONG")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert_same_rows(
            lookup_join(batch_df, facts, "id", how).collect(),
            batch_df.join(facts, "id", how).collect(),
        )


def test_key_prefilter_keeps_all_matches_with_few_false_positives(
    spark, facts, as_if_large
):
    batch_df = materialize(facts.where("id < 150").select("key").coalesce(1))
    expected = facts.join(batch_df, "key", "left_semi").collect()
    candidates, unmatched = (df.collect() for df in sift(facts, batch_df, "key"))
    assert_same_rows(candidates + unmatched, facts.collect())
    assert set(expected) <= set(candidates) and len(candidates) < len(expected) + 200
    assert_same_rows(filter_by_keys(facts, batch_df, "key").collect(), expected)


def test_salting_reduces_skew_from_hot_and_null_keys(
    spark, facts, as_if_large, fixed_partitions
):
    lookup_df = create_small_dataframe(spark, [("0", 1)], "key STRING, v INT")
    assert largest_partition_fraction(facts.join(lookup_df, "key", "left")) > 1 / 3
    assert (
        largest_partition_fraction(lookup_join(facts, lookup_df, "key", "left")) < 1 / 4
    )


@pytest.mark.parametrize(
    "extra", ["map('id', id)", "struct(array(map('id', id)))", "parse_json(string(id))"]
)
def test_salting_supports_unhashable_columns(
    spark, facts, extra, as_if_large, fixed_partitions
):
    lookup_df = create_small_dataframe(spark, [("0", 1)], "key STRING, v INT")
    joined_df = lookup_join(
        facts.withColumn("extra", expr(extra)), lookup_df, "key", "left"
    )
    assert joined_df.where("extra IS NOT NULL").count() == facts.count()
    assert largest_partition_fraction(joined_df) < 1 / 4


def test_many_to_many_join_salts_keys_skewed_on_both_sides(
    facts, as_if_large, fixed_partitions
):
    left_df = facts.where("id < 600")
    right_df = facts.where("id < 300").withColumnRenamed("id", "other")
    joined_df = many_to_many_join(left_df, right_df, "key")
    assert_same_rows(joined_df.collect(), left_df.join(right_df, "key").collect())
    assert largest_partition_fraction(joined_df) < 1 / 4


def test_salt_grid_does_not_split_deduplicated_side(facts):
    distinct_keys_df = facts.select("key").distinct()
    assert compute_salt_grid_shapes(facts, distinct_keys_df, "key", ["0"]) == {
        "0": (32, 1)
    }
    assert compute_salt_grid_shapes(distinct_keys_df, facts, "key", ["0"]) == {
        "0": (1, 32)
    }
    assert compute_salt_grid_shapes(facts, facts, "key", ["0", "absent"]) == {
        "0": (6, 5),
        "absent": (1, 1),
    }


@pytest.mark.parametrize("descending", [False, True])
def test_running_totals_match_brute_force(spark, descending, as_if_large):
    rng = random.Random(1)
    values = [-1e300, -2.5, 0.0, 5e-324, 1e300] + [1 + i * 1e-12 for i in range(200)]
    rows = [
        (group, value, rng.randrange(5))
        for group in ("a", "b", None)
        for value in rng.sample(values, 150)
    ]
    histogram_df = create_small_dataframe(
        spark, rows, "part STRING, value DOUBLE, n LONG"
    )
    expected = [
        (
            *row,
            sum(
                n
                for g, v, n in rows
                if g == row[0] and (v > row[1] if descending else v < row[1])
            ),
            sum(n for g, _, n in rows if g == row[0]),
        )
        for row in rows
    ]
    result_df = running_totals(histogram_df, "value", ["n"], ["part"], descending)
    assert Counter(map(tuple, result_df.collect())) == Counter(expected)


def test_running_minimum(spark, as_if_large):
    rng = random.Random(2)
    rows = [(value, value + rng.uniform(0, 60)) for value in range(200)]
    result_df = running_minimum(
        create_small_dataframe(spark, rows, "value INT, x DOUBLE"),
        "value",
        "x",
        descending=True,
    )
    assert_same_rows(
        result_df.collect(),
        [(value, min(x for _, x in rows[value:])) for value, _ in rows],
    )


def test_repeated_rows_are_numbered_and_distributed_across_partitions(spark):
    counts = {"none": 0, "one": 1, "edge": 1000, "over": 1001, "many": 40_000}
    repeated_df = repeat_rows(
        create_small_dataframe(spark, counts.items(), "name STRING, copies LONG")
    )
    assert_same_rows(
        repeated_df.collect(),
        [(name, i + 1) for name, count in counts.items() for i in range(count)],
    )
    assert largest_partition_fraction(repeated_df) < 1 / 3


@pytest.mark.parametrize("count", [3, 1500])
def test_top_per_group_matches_row_number_window(facts, count):
    ranked_df = facts.withColumn(
        "place", row_number().over(Window.partitionBy("key").orderBy(desc("id")))
    )
    top_df = top_per_group(facts, ["key"], [desc("id")], count, "place")
    assert_same_rows(
        top_df.collect(), ranked_df.where(ranked_df.place <= count).collect()
    )


@pytest.mark.parametrize(
    "size, share", [(0, 0.8), (1, 0.8), (5, 0.8), (100, 0.29), (7, 0.0), (7, 1.0)]
)
def test_split_sizes_are_exact(spark, size, share):
    flags = [
        row.chosen
        for row in sampling.exact_split(
            spark.range(size), share, ["id"], 1, "chosen"
        ).collect()
    ]
    assert (len(flags), sum(flags)) == (size, size * round(share * 100) // 100)


def test_split_is_independent_of_partitioning_and_pass_count(spark, monkeypatch):
    df = spark.range(5000)
    expected = sampling.exact_split(df, 0.8, ["id"], 1, "chosen").collect()
    monkeypatch.setattr(sampling, "_EDGE_ROWS", 1)
    assert_same_rows(
        sampling.exact_split(df.repartition(3), 0.8, ["id"], 1, "chosen").collect(),
        expected,
    )


def test_split_sizes_are_exact_with_duplicate_rows(spark):
    df = spark.range(3000).select(lit(None).cast("string").alias("id"))
    split_counts_df = (
        sampling.exact_split(df, 0.8, ["id"], 1, "chosen").groupBy("chosen").count()
    )
    assert dict(split_counts_df.collect()) == {True: 2400, False: 600}


def test_duplicate_rows_are_sampled_independently(facts):
    def count_sampled_keys(df, size):
        sample_df, population_size = sampling.exact_sample(
            df.select("key"), size, seed=3
        )
        assert population_size == 6000
        return Counter(row.key for row in sample_df.collect())

    key_counts = count_sampled_keys(facts, 600)
    assert (
        key_counts.total() == 600
        and 150 < key_counts["0"] < 250
        and 150 < key_counts[None] < 250
    )
    assert count_sampled_keys(facts.repartition(5), 600) == key_counts
    assert count_sampled_keys(facts, 10_000).total() == 6000


def test_sample_is_independent_of_row_count_estimate(facts):
    results = [
        sampling.exact_sample(facts, 50, 3, expected_rows)
        for expected_rows in (0, 6000, 10**7)
    ]
    assert (
        len(
            {
                (frozenset(sample_df.collect()), population_size)
                for sample_df, population_size in results
            }
        )
        == 1
    )


def test_udf_is_evaluated_only_on_sampled_rows(spark, facts):
    evaluated_rows = spark.sparkContext.accumulator(0)

    @arrow_udf("boolean")
    def is_not_null(keys):
        evaluated_rows.add(len(keys))
        return keys.is_valid()

    sample_df, _ = sampling.exact_sample(facts, 50, seed=3)
    assert (
        len(sample_df.select(is_not_null("key")).collect())
        == evaluated_rows.value
        == 50
    )


def test_logistic_fit_recovers_known_log_odds(spark):
    counts_df = create_small_dataframe(
        spark,
        [(0.0, 1, 1), (0.0, 0, 999), (1.0, 1, 30), (1.0, 0, 10)],
        "x DOUBLE, y INT, n INT",
    )
    fit = fit_logistic(counts_df, ["x"], "y", "n")
    assert (fit.intercept, *fit.coefficients) == pytest.approx(
        (-math.log(999), math.log(3 * 999)), rel=1e-10
    )
