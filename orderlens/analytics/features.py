"""Build the training table: a label and nine features per delivered order and review score.

The features are defined over the join of orders, reviews, line items and products, so duplicates in any source fan
out. That join is never materialized. Each source is pre-aggregated by its join key and the row counts are
multiplied instead, so a hot order key costs no more to join than any other.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, rint

from orderlens.functions.risk import is_low_rating
from orderlens.functions.times import month_start
from orderlens.operators.joins import lookup_join, many_to_many_join
from orderlens.operators.rows import (
    count_duplicates,
    count_duplicates_by_key,
    repeat_rows,
)
from orderlens.schemas import FEATURES, LABEL

DELIVERY_FEATURES = ("actual_delivery_days", "delivery_diff_days", "is_delayed")

# Maps each basket feature to its source line item or product column.
SUM_FEATURES = {"total_order_value": "price", "total_freight_value": "freight_value"}
AVG_FEATURES = {
    "avg_product_weight": "product_weight_g",
    "avg_photos_qty": "product_photos_qty",
    "avg_description_length": "product_description_length",
}


def order_features(
    orders: DataFrame, reviews: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Build labelled feature rows from cleaned orders and cleaned products, dropping rows with nulls.

    An order with two different scores has two rows; two equal scores double its item count and totals.
    """
    return build_labelled_features(
        count_reviewed_deliveries(orders, reviews),
        aggregate_baskets(items, aggregate_products(products)),
    )


def build_unreviewed_features(
    orders: DataFrame, reviews: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Build features for unreviewed orders as if each had exactly one review, dropping rows with nulls."""
    unreviewed = count_deliveries(orders).join(
        reviews.select("order_id").distinct(), "order_id", "left_anti"
    )
    return (
        with_basket_features(
            unreviewed, aggregate_baskets(items, aggregate_products(products))
        )
        .select("order_id", *FEATURES)
        .dropna()
    )


def count_deliveries(orders: DataFrame) -> DataFrame:
    """Return each order's distinct delivery measures, with their row count in ``copies``."""
    return count_duplicates_by_key(
        orders.where(col("order_id").isNotNull()).select(
            "order_id", *DELIVERY_FEATURES
        ),
        "order_id",
    )


def count_reviews(reviews: DataFrame) -> DataFrame:
    """Count ``reviews`` per order and score, treating null as a separate score."""
    scores = reviews.where(col("order_id").isNotNull()).select(
        "order_id", "review_score"
    )
    return count_duplicates_by_key(scores, "order_id", "reviews")


def count_reviewed_deliveries(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return one row per delivery and review score, with the number of order-review pairs in ``copies``."""
    pairs = count_deliveries(orders).join(count_reviews(reviews), "order_id")
    return pairs.withColumn("copies", col("copies") * col("reviews")).drop("reviews")


def aggregate_products(products: DataFrame) -> DataFrame:
    """Return the row count (``listings``) and summed measures for each product id."""
    measure_sums = (F.sum(name).alias(name) for name in AVG_FEATURES.values())
    return products.groupBy("product_id").agg(
        count("*").alias("listings"), *measure_sums
    )


def aggregate_baskets(items: DataFrame, product_totals: DataFrame) -> DataFrame:
    """Sum each order's line items that match a product from ``aggregate_products``. Amounts are in cents.

    Integer sums are exact, so they are independent of partitioning and additive across batches of line items.
    """
    line_items = items.where(col("order_id").isNotNull()).select(
        "order_id",
        "product_id",
        *(_to_cents(name).alias(name) for name in SUM_FEATURES.values()),
    )
    return (
        lookup_join(line_items, product_totals, "product_id")
        .groupBy("order_id")
        .agg(
            F.sum("listings").alias("lines"),
            *(
                F.sum(col(name) * col("listings")).alias(name)
                for name in SUM_FEATURES.values()
            ),
            *(F.sum(name).alias(name) for name in AVG_FEATURES.values()),
        )
    )


def _to_cents(amount_column: str) -> Column:
    """Convert to integer cents. Exact for amounts of up to twelve digits, and much cheaper than decimal arithmetic."""
    return rint(col(amount_column).cast("double") * 100).cast("bigint")


def with_basket_features(delivery_counts: DataFrame, baskets: DataFrame) -> DataFrame:
    """Add the six basket features to deliveries weighted by ``copies``. A total is null if all its amounts are null."""
    copies = col("copies")
    return delivery_counts.join(baskets, "order_id").select(
        *(name for name in delivery_counts.columns if name != "copies"),
        (col("lines") * copies).alias("items_count"),
        *(
            (col(source).cast("double") * copies / 100).alias(name)
            for name, source in SUM_FEATURES.items()
        ),
        *(
            (col(source) / col("lines")).alias(name)
            for name, source in AVG_FEATURES.items()
        ),
    )


def build_labelled_features(
    reviewed_deliveries: DataFrame, baskets: DataFrame
) -> DataFrame:
    """Build labelled features from ``count_reviewed_deliveries`` and ``aggregate_baskets``; drop rows with nulls."""
    label = is_low_rating(col("review_score")).alias(LABEL)
    return (
        with_basket_features(reviewed_deliveries, baskets)
        .select("order_id", label, *FEATURES)
        .dropna()
    )


def join_order_lines(
    orders: DataFrame, reviews: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Join cleaned orders, reviews, items and cleaned products into the rows ``order_features`` aggregates."""
    listings = count_duplicates(
        products.select("product_id", "product_category", *AVG_FEATURES.values()),
        "listings",
    )
    items = items.select("order_id", "product_id", *SUM_FEATURES.values())
    line_items = many_to_many_join(
        items, listings, "product_id", keys_like=(items, products)
    )
    weighted_lines = many_to_many_join(
        line_items,
        count_reviewed_deliveries(orders, reviews),
        "order_id",
        (items, orders),
    ).select(
        "order_id",
        "review_score",
        *DELIVERY_FEATURES,
        "product_id",
        "product_category",
        *SUM_FEATURES.values(),
        *AVG_FEATURES.values(),
        (col("copies") * col("listings")).alias("copies"),
    )
    return repeat_rows(weighted_lines).drop("copies")


def with_purchase_month(features: DataFrame, orders: DataFrame) -> DataFrame:
    """Add ``purchase_month`` to feature rows, using each order's earliest purchase time to avoid join fan-out."""
    order_months = orders.groupBy("order_id").agg(
        month_start(F.min("purchase_time")).alias("purchase_month")
    )
    return features.join(order_months, "order_id")
