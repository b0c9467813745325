"""Cleaned source tables, the training table and its profiling reports."""

from pyspark.sql import DataFrame, SparkSession

from orderlens.analytics import features, profiling
from orderlens.jobs.ingest import ReviewStore
from orderlens.jobs.orders import OrderStore
from orderlens.jobs.refresh import refresh_features
from orderlens.plans.inputs import open_shop
from orderlens.runtime import create_scratch_folder
from orderlens.schemas import ORDER_TIMESTAMP_COLUMNS
from orderlens.shop import VIEW_PREFIX


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with English categories where available and imputed measurements, and register a temp view."""
    products = open_shop(spark, data_dir).clean_products
    products.createOrReplaceTempView(f"{VIEW_PREFIX}v_cleaned_products")
    return products


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivered orders with delivery time, deviation from estimate and delay flag, and register a temp view."""
    orders = open_shop(spark, data_dir).clean_orders
    orders.createOrReplaceTempView(f"{VIEW_PREFIX}v_cleaned_orders")
    return orders


def register_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the source and cleaned tables as temp views, re-register them, and return row and column counts."""
    shop = open_shop(spark, data_dir)
    shop.publish_views()
    count_queries = [
        f"SELECT '{name}' AS view_name, count(*) AS row_count,"
        f" {len(spark.table(VIEW_PREFIX + name).columns)} AS column_count FROM {VIEW_PREFIX}{name}"
        for name in shop.publish_views()
    ]
    return spark.sql(" UNION ALL ".join(count_queries))


def parse_review_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the incoming review files into typed rows, with a reason for each rejected record."""
    return ReviewStore(spark, create_scratch_folder(spark)).load(
        open_shop(spark, data_dir).table("review_files")
    )


def validate_order_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each order update's timestamps, reporting malformed values instead of treating them as missing."""
    validated = OrderStore(spark, create_scratch_folder(spark)).screen(
        open_shop(spark, data_dir).table("order_updates")
    )
    return validated.select(
        "update_id",
        "order_id",
        "order_status",
        *ORDER_TIMESTAMP_COLUMNS.values(),
        "error",
    )


def order_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training table: a low-rating label and nine features per reviewed, delivered order."""
    return open_shop(spark, data_dir).features


def order_line_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join delivered orders to reviews, line items and products to build the fact table used for the features."""
    shop = open_shop(spark, data_dir)
    return features.join_order_lines(
        shop.clean_orders, shop.reviews, shop.items, shop.clean_products
    )


def refresh_order_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored training table from order updates and review files, recomputing only affected orders."""
    shop = open_shop(spark, data_dir)
    feeds = (shop.table("order_updates"), shop.table("review_files"))
    return refresh_features(spark, shop, *feeds, create_scratch_folder(spark)).read()


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the training table's class balance and each feature's distribution per class."""
    return profiling.profile_features(open_shop(spark, data_dir).features)


def feature_rank_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run exact rank tests to find the features that separate low-rated orders from the rest."""
    return profiling.run_rank_tests(open_shop(spark, data_dir).features)


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute linear and rank correlations among the features and the label to identify redundant inputs."""
    return profiling.compute_correlations(open_shop(spark, data_dir).features)


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate feature percentiles separately for on-time and delayed orders."""
    return profiling.estimate_percentiles(open_shop(spark, data_dir).features)
