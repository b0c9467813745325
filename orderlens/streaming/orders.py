"""Incrementally maintain cleaned orders and per-order features from streams of updates and order items."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderlens.analytics.features import (
    aggregate_baskets,
    build_labelled_features,
    aggregate_products,
    count_reviewed_deliveries,
)
from orderlens.jobs.orders import CleanOrderStore
from orderlens.operators.rows import merge_partial_sums
from orderlens.runtime import run_in_parallel
from orderlens.shop import Shop
from orderlens.streaming.feeds import StreamConfig
from orderlens.streaming.state import Buckets, ArrivalHistory, MergeLog


def start_clean_orders(
    spark: SparkSession, updates_folder: str, shop: Shop, config: StreamConfig
) -> StreamingQuery:
    """Insert, update and delete cleaned orders as updates arrive, starting from the shop's exported orders."""
    store = CleanOrderStore(spark, config.output, shop.as_of)
    store.start_from(shop.orders)
    return config.for_each_batch(
        config.read(spark, updates_folder, "order_updates"),
        lambda batch_df, _: store.apply(batch_df),
    )


def read_clean_orders(spark: SparkSession, output_path: str) -> DataFrame:
    return CleanOrderStore(spark, output_path).read()


def start_features(
    spark: SparkSession, items_folder: str, shop: Shop, config: StreamConfig
) -> StreamingQuery:
    """Update the feature table incrementally as order items arrive. The shop's other tables are static.

    Each batch's partial basket sums are stored, so late items are added without rereading earlier ones. A batch reads
    only the buckets that match its keys from the partial sums, the catalogue and the reviewed orders.
    """
    static_tables = {
        "product_id": aggregate_products(shop.clean_products),
        "order_id": count_reviewed_deliveries(shop.clean_orders, shop.reviews),
    }
    catalogue, reviewed_orders = run_in_parallel(
        spark, lambda key: Buckets.store(static_tables[key], key), static_tables
    )
    baskets = ArrivalHistory(
        spark,
        f"{config.progress}/baskets",
        "order_id",
        lambda sums: merge_partial_sums([sums], "order_id"),
    )
    features = MergeLog(spark, config.output, "order_id")

    def upsert_features(items: DataFrame, label: str) -> None:
        write = baskets.append(aggregate_baskets(items, catalogue.near(items)), label)
        batch_sums = baskets.read_writes(write)
        updated_baskets = merge_partial_sums(
            [
                batch_sums,
                baskets.near(batch_sums, before=write).join(
                    batch_sums, "order_id", "left_semi"
                ),
            ],
            "order_id",
        )
        features.merge(
            build_labelled_features(reviewed_orders.near(batch_sums), updated_baskets),
            label,
        )

    return config.for_each_batch(
        config.read(spark, items_folder, "order_items"), upsert_features
    )
