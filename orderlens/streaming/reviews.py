"""Streaming delivery statistics and labelled order-review pairs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from orderlens.analytics.cleaning import clean_orders
from orderlens.analytics.delivery import (
    cohort,
    review_sample,
    score_histogram,
    filter_scored_reviews,
    summarize,
)
from orderlens.functions.risk import is_low_rating
from orderlens.operators.joins import many_to_many_join
from orderlens.operators.rows import (
    merge_partial_sums,
    count_duplicates,
    repeat_rows,
    union_by_name,
)
from orderlens.schemas import LABEL
from orderlens.shop import Shop
from orderlens.streaming.feeds import StreamConfig
from orderlens.streaming.state import BatchLog, Buckets, ArrivalHistory

_ORDER_COLUMNS = ("order_id", "actual_delivery_days", "is_delayed")
_REVIEW_COLUMNS = ("order_id", "review_id", "review_score")


def start_statistics(
    spark: SparkSession, reviews_path: str, shop: Shop, config: StreamConfig
) -> StreamingQuery:
    """Publish the late-delivery test and the delivery interval after each micro-batch of reviews. Orders are static.

    The only state kept between batches is the score histogram, with one row per score. Each batch reads only the order
    buckets that match its reviews.
    """
    order_buckets = Buckets.store(shop.clean_orders.select(*_ORDER_COLUMNS), "order_id")
    histogram_log = BatchLog(spark, f"{config.progress}/histogram")
    summary_log = BatchLog(spark, config.output)

    def update_statistics(reviews_df: DataFrame, batch_label: str) -> None:
        histogram_df = score_histogram(
            review_sample(order_buckets.near(reviews_df), reviews_df)
        )
        if histogram_log.exists():
            histogram_df = merge_partial_sums(
                [histogram_df, histogram_log.read()], "review_score"
            )
        summary_log.replace(
            summarize(
                histogram_log.read_writes(
                    histogram_log.replace(histogram_df, batch_label)
                )
            ),
            batch_label,
        )

    return config.for_each_batch(
        config.read(spark, reviews_path, "order_reviews"), update_statistics
    )


def start_order_review_join(
    spark: SparkSession,
    orders_path: str,
    reviews_path: str,
    config: StreamConfig,
    as_of: date | None = None,
) -> StreamingQuery:
    """Join delivered orders to scored reviews, appending each pair once both sides have arrived, in either order.

    A match can arrive arbitrarily late, so state can never be evicted, and Spark's stream-stream join would keep all
    rows for a hot key in one task indefinitely. Both inputs are instead stored in tables as rows with duplicate counts.
    Each batch reads only the buckets for its order IDs and shuffles at most the candidate matches.
    """
    events_df = union_by_name(
        [
            clean_orders(config.read(spark, orders_path, "shop_orders"), as_of).select(
                *_ORDER_COLUMNS
            ),
            filter_scored_reviews(
                config.read(spark, reviews_path, "order_reviews")
            ).select(*_REVIEW_COLUMNS),
        ]
    ).where(col("order_id").isNotNull())
    order_history = ArrivalHistory(
        spark,
        f"{config.progress}/orders",
        "order_id",
        lambda df: merge_partial_sums([df], *_ORDER_COLUMNS),
    )
    review_history = ArrivalHistory(
        spark,
        f"{config.progress}/reviews",
        "order_id",
        lambda df: merge_partial_sums([df], *_REVIEW_COLUMNS),
    )
    output_log = BatchLog(spark, config.output)

    def join_batch(batch_df: DataFrame, batch_label: str) -> None:
        is_order = col("review_score").isNull()
        orders_write = order_history.append(
            count_duplicates(
                batch_df.where(is_order).select(*_ORDER_COLUMNS), "orders"
            ),
            batch_label,
        )
        new_orders_df = order_history.read_writes(orders_write)
        new_reviews_df = review_history.read_writes(
            review_history.append(
                count_duplicates(
                    batch_df.where(~is_order).select(*_REVIEW_COLUMNS), "reviews"
                ),
                batch_label,
            )
        )

        joined_dfs = [
            many_to_many_join(
                review_history.near(new_orders_df), new_orders_df, "order_id"
            ),
            many_to_many_join(
                order_history.near(new_reviews_df, before=orders_write),
                new_reviews_df,
                "order_id",
            ),
        ]
        pair_counts_df = union_by_name(joined_dfs).select(
            *_REVIEW_COLUMNS,
            "actual_delivery_days",
            cohort(),
            is_low_rating(col("review_score")).alias(LABEL),
            (col("orders") * col("reviews")).alias("copies"),
        )
        output_log.append(repeat_rows(pair_counts_df).drop("copies"), batch_label)

    return config.for_each_batch(events_df, join_batch)
