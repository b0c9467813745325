"""Data quality reports for the six source tables."""

from pyspark.sql import DataFrame, SparkSession

from orderlens.analytics import audits
from orderlens.plans.inputs import open_shop


def source_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null, duplicate and conflicting keys in each source table."""
    return audits.audit_keys(open_shop(spark, data_dir).table)


def source_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows with no match and with multiple matches for each join between source tables."""
    return audits.audit_join_cardinality(open_shop(spark, data_dir).table)


def feature_row_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the orders excluded from the training table, by the first step that drops them."""
    shop = open_shop(spark, data_dir)
    return audits.audit_row_attrition(
        shop.orders, shop.reviews, shop.items, shop.products
    )


def review_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders where join fan-out from multiple reviews inflates features or produces conflicting labels."""
    shop = open_shop(spark, data_dir)
    return audits.audit_review_fanout(shop.clean_orders, shop.reviews)


def product_catalog_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing translations and measures per category, and the order lines imputed with zeros."""
    shop = open_shop(spark, data_dir)
    return audits.audit_catalog_completeness(
        shop.products, shop.translation, shop.items
    )
