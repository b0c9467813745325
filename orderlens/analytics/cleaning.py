"""Product and order cleaning. Rows are not deduplicated, and string comparisons are exact."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, current_date, lit, when

from orderlens.functions.times import whole_days_between
from orderlens.operators.joins import lookup_join
from orderlens.schemas import ORDER_TIMESTAMP_COLUMNS

DELIVERED = "delivered"
UNKNOWN = "unknown"

# Maps the source column of each product measure to its cleaned name. Two are misspelled in the source schema.
PRODUCT_MEASURES = {
    "product_name_lenght": "product_name_length",
    "product_description_lenght": "product_description_length",
    "product_photos_qty": "product_photos_qty",
    "product_weight_g": "product_weight_g",
    "product_length_cm": "product_length_cm",
    "product_height_cm": "product_height_cm",
    "product_width_cm": "product_width_cm",
}


def translate_categories(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Add the English category name. Untranslated products are kept; duplicate translations duplicate product rows."""
    return lookup_join(products, translation, "product_category_name", "left")


def product_category() -> Column:
    """Return the English category name, falling back to the source-language name and then ``unknown``."""
    candidates = (
        "product_category_name_english",
        "product_category_name",
        lit(UNKNOWN),
    )
    return coalesce(*candidates).alias("product_category")


def imputed_measures() -> list[Column]:
    return [
        coalesce(source, lit(0)).alias(name)
        for source, name in PRODUCT_MEASURES.items()
    ]


def clean_products(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Give every product a non-null category and fill missing measures with 0."""
    return translate_categories(products, translation).select(
        "product_id", product_category(), *imputed_measures()
    )


def is_delivered() -> Column:
    return col("order_status").eqNullSafe(DELIVERED)


def as_of_time(as_of: date | None = None) -> Column:
    """Return the start-of-day timestamp for ``as_of`` (default: today)."""
    return (current_date() if as_of is None else lit(as_of.isoformat())).cast(
        "timestamp_ntz"
    )


def delivery_measures(
    purchase_ts: Column,
    delivery_ts: Column,
    estimated_ts: Column,
    as_of: date | None = None,
) -> list[Column]:
    """Return columns for the delivery duration, delay flag and deviation from the estimate.

    ``is_delayed`` compares full timestamps, so an order one hour late is delayed although its difference is 0
    days. An order with no delivery timestamp is delayed if its estimate is before ``as_of`` (default: today).
    """
    return [
        whole_days_between(purchase_ts, delivery_ts).alias("actual_delivery_days"),
        when(coalesce(delivery_ts, as_of_time(as_of)) > estimated_ts, 1)
        .otherwise(0)
        .alias("is_delayed"),
        whole_days_between(estimated_ts, delivery_ts).alias("delivery_diff_days"),
    ]


def delivery_columns(as_of: date | None = None) -> list[Column]:
    """Return the column expressions that turn a raw order into a cleaned order."""
    timestamps = [
        col(source).cast("timestamp_ntz") for source in ORDER_TIMESTAMP_COLUMNS
    ]
    return [
        col("order_id"),
        col("customer_id"),
        col("order_status"),
        *(
            timestamp.alias(name)
            for timestamp, name in zip(timestamps, ORDER_TIMESTAMP_COLUMNS.values())
        ),
        *delivery_measures(*timestamps, as_of),
    ]


def clean_orders(orders: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return delivered orders with their delivery duration, deviation from the estimate and delay flag."""
    return orders.where(is_delivered()).select(*delivery_columns(as_of))
