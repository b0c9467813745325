"""Incrementally refresh the feature table from order updates and late-arriving reviews."""

from pyspark.sql import DataFrame, SparkSession

from orderlens.analytics.cleaning import clean_orders
from orderlens.analytics.features import order_features
from orderlens.jobs.ingest import ReviewStore
from orderlens.jobs.orders import OrderStore
from orderlens.operators.batches import filter_by_keys
from orderlens.operators.rows import union_by_name
from orderlens.runtime import run_in_parallel, materialize
from orderlens.shop import Shop
from orderlens.sources.stored import KeyedTable


def refresh_features(
    spark: SparkSession,
    export: Shop,
    updates: DataFrame,
    review_files: DataFrame,
    folder: str,
) -> KeyedTable:
    """Apply a batch of updates and review files, then recompute features for the affected orders.

    The first run initializes the tables in ``folder`` from the export. Updates and reviews are also persisted there,
    so batches are cumulative. Every step is idempotent, so an interrupted batch can simply be rerun.
    """
    order_store = OrderStore(spark, folder)
    review_store = ReviewStore(spark, folder)
    features = KeyedTable(spark, f"{folder}/features", "order_id")

    def initialize_features() -> None:
        if not features.exists():
            features.replace(export.features)

    def update_orders() -> DataFrame:
        order_store.start_from(export.orders)
        return order_store.apply(updates)

    _, updated_ids, new_reviews = run_in_parallel(
        spark,
        lambda step: step(),
        [initialize_features, update_orders, lambda: review_store.load(review_files)],
    )
    affected_ids = materialize(
        updated_ids.union(new_reviews.select("order_id")).dropna().distinct()
    )

    reviews = union_by_name(
        df.select("order_id", "review_score")
        for df in (export.reviews, review_store.reviews.read())
    )
    order_items = export.items.select(
        "order_id", "product_id", "price", "freight_value"
    )
    delivered_orders = clean_orders(order_store.read(), export.as_of)
    sources = (
        filter_by_keys(df, affected_ids, "order_id")
        for df in (delivered_orders, reviews, order_items)
    )
    features.replace_keys(affected_ids, order_features(*sources, export.clean_products))
    return features
