"""Tests for stored tables and the jobs that update them. The malformed timestamp strings are synthetic."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col, raise_error, when

from orderlens import plans
from orderlens.jobs.orders import OrderStore
from orderlens.jobs.refresh import refresh_features
from orderlens.plans import sql
from orderlens.plans.inputs import open_shop
from orderlens.runtime import create_small_dataframe
from orderlens.sources.order_updates import validate_updates
from orderlens.sources.stored import KeyedTable, StoredTable
from tests import brute_force, made_up
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    data_folder,
    connect_duckdb,
    count_rows_read,
)


def pairs(spark, *rows):
    return create_small_dataframe(spark, rows, "key STRING, value INT")


def test_failed_write_preserves_last_committed_version(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(pairs(spark, ("a", 1)))
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            spark.range(8).select(
                when(col("id") == 7, raise_error("stopped")).otherwise("x")
            )
        )
    assert StoredTable(spark, str(tmp_path)).read().collect() == [("a", 1)]
    table.replace(pairs(spark, ("b", 2)))
    assert table.read().collect() == [("b", 2)]
    assert [Path(path).name for path in table.superseded()] == ["000001-full"]


def test_labelled_append_is_idempotent(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    for label, value in (("batch-0", 1), ("batch-1", 2), ("batch-1", 3)):
        table.append(pairs(spark, ("a", value)), label)
    assert_same_rows(table.read().collect(), [("a", 1), ("a", 2)])


@pytest.mark.parametrize("compact_after", [2, 32])
def test_merge_replaces_all_rows_for_matching_keys(
    spark, tmp_path, compact_after, as_if_large
):
    table = KeyedTable(spark, str(tmp_path), "key", compact_after)
    table.replace(
        pairs(
            spark,
            ("a", 1),
            ("a", 1),
            ("b", 1),
            ("c", 1),
            ("c", 1),
            ("e", 1),
            *[(None, 1)] * 30,
        )
    )
    table.merge(pairs(spark, ("a", 2), ("d", 2), ("d", 2)))
    table.replace_keys(
        pairs(spark, ("b", 0), ("d", 0), ("e", 0)), pairs(spark, ("d", 3))
    )
    table.merge(pairs(spark, ("e", 4)))
    assert_same_rows(
        table.read().collect(),
        [("a", 2), ("c", 1), ("c", 1), ("d", 3), ("e", 4), *[(None, 1)] * 30],
    )
    assert len(table.superseded()) == (3 if compact_after == 2 else 0)


def test_latest_merge_is_scanned_once_for_keys_and_once_for_rows(
    spark, tmp_path, as_if_large
):
    table = KeyedTable(spark, str(tmp_path), "key")
    unchanged = [("kept", 1), (None, 1)] * 2
    changes = [(str(i), 2) for i in range(500)] * 2
    table.replace(pairs(spark, ("7", 1), *unchanged))
    table.merge(pairs(spark, (None, 2), *changes))
    assert (
        count_rows_read(
            spark, lambda: assert_same_rows(table.read().collect(), unchanged + changes)
        )
        // len(changes)
        == 2
    )
    table.merge(pairs(spark))
    assert_same_rows(table.read().collect(), unchanged + changes)


def test_small_merges_are_compacted_without_rewriting_large_table(
    spark, tmp_path, as_if_large
):
    table = KeyedTable(spark, str(tmp_path), "key", compact_after=2)
    expected = {str(i): i for i in range(30_000)}
    table.replace(pairs(spark, *expected.items()))
    table.replace_keys(pairs(spark, ("5", expected.pop("5"))), pairs(spark))
    for change in ({"7": -1, "new": -1}, {"7": -2}):
        table.merge(pairs(spark, *change.items()))
        expected |= change

    assert [write.kind for write in table.writes()] == [
        "full",
        "merge",
        "merge",
        "folded",
        "merge",
        "folded",
    ]
    assert len(table.superseded()) == 4
    assert_same_rows(table.read().collect(), expected.items())
    lookup_keys_df = pairs(spark, ("7", 0), ("8", 0), ("absent", 0))
    assert_same_rows(
        table.last_written(lookup_keys_df).collect(), [("7", -2), ("8", 8)]
    )


def update(update_id, order="o1", purchase=None, export_day=1, status="delivered"):
    return (
        update_id,
        datetime(2018, 6, export_day),
        order,
        "c1",
        status,
        purchase,
        "2018-06-02",
        None,
    )


def test_validation_handles_valid_missing_and_malformed_timestamps(spark):
    valid = {
        " 2016-02-29 ": datetime(2016, 2, 29),
        "2017-10-15T00:30:00": datetime(2017, 10, 15, 0, 30),
        "0001-01-01 23:59:59": datetime(1, 1, 1, 23, 59, 59),
        **dict.fromkeys([None, "", "  "]),
    }
    malformed = [
        "2018-02-30",
        "0000-01-01",
        "01/06/2018",
        "2018-6-1",
        "2018",
        "2018-06-01\n",
        "\t2018-06-01",
        "n/a",
    ]
    malformed += [
        f"2018-06-01{suffix}"
        for suffix in (
            " 24:00:00",
            " 10:00:60",
            " 10:00",
            " 10:00:00Z",
            " 10:00:00.5",
            "T",
        )
    ]
    updates_df = made_up.table(
        spark,
        "order_updates",
        [update(i, purchase=text) for i, text in enumerate([*valid, *malformed])],
    )
    validated = validate_updates(updates_df).collect()
    actual = {
        row.order_purchase_timestamp: (row.purchase_time, row.error)
        for row in validated
    }
    expected = {text: (timestamp, None) for text, timestamp in valid.items()}
    assert actual == expected | dict.fromkeys(
        malformed, (None, "order_purchase_timestamp")
    )


def test_strict_mode_raises_only_on_malformed_timestamps(spark):
    updates_df = made_up.table(
        spark, "order_updates", [update(1, order=None), update(2, purchase="soon")]
    )
    assert (
        validate_updates(updates_df.where("update_id = 1"), strict=True).first().error
        == "order_id"
    )
    with pytest.raises(
        Exception, match="Update 2 has bad time text in order_purchase_timestamp"
    ):
        validate_updates(updates_df, strict=True).count()


def test_order_store_handles_out_of_order_and_duplicate_updates(
    spark, messy_folder, tmp_path
):
    shop = open_shop(spark, messy_folder)
    store = OrderStore(spark, str(tmp_path))
    updates_df = shop.table("order_updates")
    newer_df = updates_df.where("day(exported_at) > 2")
    older_df = updates_df.where("day(exported_at) <= 3")
    for batch_df in (newer_df, older_df, older_df):
        store.start_from(shop.orders)
        store.apply(batch_df)
    assert_matches_sql(store.read(), messy_folder, sql.statement("updated_orders"))
    rejected_sql = (
        "SELECT * EXCLUDE (given, times) FROM $checked_updates WHERE error IS NOT NULL"
    )
    assert_matches_sql(store.quarantine.read(), messy_folder, sql.expand(rejected_sql))


def expected_final_features(data_dir):
    with connect_duckdb(data_dir) as conn:
        conn.sql(f"CREATE TABLE final_orders AS {sql.statement('updated_orders')}")
        conn.sql(
            "CREATE TABLE final_reviews AS SELECT order_id, review_score FROM order_reviews"
        )
        for review_file in conn.sql(
            "SELECT file_id, csv_text FROM review_files"
        ).fetchall():
            for record in brute_force.parse_review_records(*review_file):
                conn.execute("INSERT INTO final_reviews VALUES (?, ?)", record[2:4])
        features_sql = "WITH shop_orders AS (FROM final_orders), order_reviews AS (FROM final_reviews) FROM $order_features"
        return conn.sql(sql.expand(features_sql)).fetchall()


def test_incremental_refresh_matches_full_rebuild(spark):
    data_dir = data_folder("sf0.01")
    refreshed_df = plans.tables.refresh_order_features(spark, data_dir)
    assert_same_rows(refreshed_df.collect(), expected_final_features(data_dir))


def test_refresh_is_incremental_and_recovers_from_interruption(
    spark, messy_folder, tmp_path, monkeypatch
):
    shop = open_shop(spark, messy_folder)
    updates_df = shop.table("order_updates")
    review_files_df = shop.table("review_files")
    first_batch_df = updates_df.where("update_id < 30")
    second_batch_df = updates_df.where("update_id >= 30")

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(KeyedTable, "replace_keys", raise_interrupt)
        refresh_features(spark, shop, first_batch_df, review_files_df, str(tmp_path))
    refresh_features(spark, shop, first_batch_df, review_files_df, str(tmp_path))
    feature_table = refresh_features(
        spark, shop, second_batch_df, review_files_df.limit(0), str(tmp_path)
    )

    assert_same_rows(
        feature_table.read().collect(), expected_final_features(messy_folder)
    )
    rewritten_ids = {
        row.order_id
        for row in feature_table.read_writes(feature_table.writes()[-1]).collect()
    }
    assert rewritten_ids <= {row.order_id for row in second_batch_df.collect()}
