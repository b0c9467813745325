"""Data quality audits for join fan-out and row loss in the source tables, which have no key constraints.

The audits compare row counts per key, so they never materialize the joins they report on.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from orderlens.analytics.cleaning import UNKNOWN, is_delivered
from orderlens.analytics.features import count_reviews
from orderlens.functions.aggregates import total, varies
from orderlens.functions.risk import is_low_rating
from orderlens.operators.joins import lookup_join
from orderlens.operators.rows import count_duplicates, union_by_name
from orderlens.schemas import ORDER_TIMESTAMP_COLUMNS

# The expected primary key of each table.
TABLE_KEYS = {
    "shop_orders": ("order_id",),
    "order_reviews": ("order_id",),
    "order_items": ("order_id", "order_item_id"),
    "products": ("product_id",),
    "category_translation": ("product_category_name",),
    "shop_customers": ("customer_id",),
}

# Maps each join key to the (from, to) table pairs joined on it.
JOIN_RELATIONSHIPS = {
    "order_id": (
        ("order_items", "shop_orders"),
        ("order_reviews", "shop_orders"),
        ("shop_orders", "order_items"),
        ("shop_orders", "order_reviews"),
    ),
    "product_id": (("order_items", "products"),),
    "product_category_name": (("products", "category_translation"),),
    "customer_id": (("shop_orders", "shop_customers"),),
}

# Sequential checks an order must pass to reach the training table, as failure outcome -> required flags.
_ATTRITION_CHECKS = {
    "not_delivered": ("delivered",),
    "no_review": ("reviewed",),
    "no_lines": ("has_line",),
    "no_known_product": ("has_product",),
    "incomplete": ("timed", "has_price", "has_freight"),
}


def _all_not_null(*columns: str) -> Column:
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def audit_keys(load_table: Callable[[str], DataFrame]) -> DataFrame:
    """Count null keys, duplicate keys, keys with conflicting rows and exact duplicate rows per source table."""

    def audit_table(name: str, key_columns: tuple[str, ...]) -> DataFrame:
        key_counts = (
            count_duplicates(load_table(name))
            .groupBy(*key_columns)
            .agg(F.sum("copies").alias("rows"), count("*").alias("forms"))
        )
        has_key = _all_not_null(*key_columns)
        row_count = col("rows")
        distinct_count = col("forms")
        return key_counts.agg(
            lit(name).alias("source_table"),
            total(row_count).alias("row_count"),
            total(row_count, where=~has_key).alias("null_key_rows"),
            count_if(has_key).alias("distinct_keys"),
            count_if(has_key & (row_count > 1)).alias("repeated_keys"),
            count_if(has_key & (distinct_count > 1)).alias("conflicting_keys"),
            coalesce(F.max(when(has_key, row_count)), lit(0)).alias("max_rows_per_key"),
            total(row_count - distinct_count).alias("surplus_copies"),
        )

    return union_by_name(
        audit_table(name, key_columns) for name, key_columns in TABLE_KEYS.items()
    )


def audit_join_cardinality(load_table: Callable[[str], DataFrame]) -> DataFrame:
    """For each join relationship, count the rows with zero, one or multiple matches, and the inner join's size."""

    def cardinality_metrics(join_key: str, source: str, target: str) -> Column:
        has_key = _all_not_null(join_key)
        row_count = col(source)
        match_count = col(target)
        return struct(
            lit(source).alias("from_table"),
            lit(target).alias("to_table"),
            total(row_count).alias("row_count"),
            total(row_count, where=~has_key).alias("null_key_rows"),
            total(row_count, where=has_key & (match_count == 0)).alias(
                "unmatched_rows"
            ),
            total(row_count, where=has_key & (match_count == 1)).alias(
                "single_match_rows"
            ),
            total(row_count, where=has_key & (match_count > 1)).alias(
                "multi_match_rows"
            ),
            total(row_count * match_count, where=has_key).alias("pair_count"),
        )

    def audit_join_key(
        join_key: str, table_pairs: tuple[tuple[str, str], ...]
    ) -> DataFrame:
        table_names = sorted({name for pair in table_pairs for name in pair})
        tagged_keys = union_by_name(
            load_table(name).select(join_key, lit(True).alias(name))
            for name in table_names
        )
        key_counts = tagged_keys.groupBy(join_key).agg(
            *(count(name).alias(name) for name in table_names)
        )
        metrics = key_counts.agg(
            array(
                *(cardinality_metrics(join_key, *pair) for pair in table_pairs)
            ).alias("links")
        )
        return metrics.select(inline("links"))

    return union_by_name(
        audit_join_key(join_key, table_pairs)
        for join_key, table_pairs in JOIN_RELATIONSHIPS.items()
    )


def audit_row_attrition(
    orders: DataFrame, reviews: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Count source order ids by the first check that excludes them from the training table, or as ``kept``."""
    catalog = products.select("product_id", lit(True).alias("known")).distinct()
    line_items = lookup_join(items, catalog, "product_id", "left")
    in_catalog = col("known")
    delivered = is_delivered()
    flag_sources = [
        (
            orders,
            {
                "ordered": lit(True),
                "delivered": delivered,
                "timed": delivered & _all_not_null(*ORDER_TIMESTAMP_COLUMNS),
            },
        ),
        (reviews, {"reviewed": lit(True)}),
        (
            line_items,
            {
                "has_line": lit(True),
                "has_product": in_catalog,
                "has_price": in_catalog & _all_not_null("price"),
                "has_freight": in_catalog & _all_not_null("freight_value"),
            },
        ),
    ]
    flags = union_by_name(
        df.withColumns(flag_exprs).select("order_id", *flag_exprs)
        for df, flag_exprs in flag_sources
    )
    order_flags = (
        flags.where(_all_not_null("order_id"))
        .groupBy("order_id")
        .agg(
            *(bool_or(name).eqNullSafe(True).alias(name) for name in flags.columns[1:])
        )
    )

    outcomes = [*_ATTRITION_CHECKS, "kept"]
    failures = [
        when(~expr(" AND ".join(required_flags)), step)
        for step, required_flags in enumerate(_ATTRITION_CHECKS.values(), 1)
    ]
    order_steps = order_flags.where("ordered").select(
        coalesce(*failures, lit(len(outcomes))).alias("step")
    )
    step_metrics = [
        struct(
            lit(step).alias("step_no"),
            lit(outcome).alias("outcome"),
            count_if(col("step") == step).alias("order_count"),
            try_divide(count_if(col("step") == step), count("*")).alias("order_share"),
        )
        for step, outcome in enumerate(outcomes, 1)
    ]
    return order_steps.agg(array(*step_metrics).alias("steps")).select(inline("steps"))


def audit_review_fanout(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Report feature inflation and label conflicts for cleaned orders with multiple reviews."""
    multi_review_orders = (
        count_reviews(reviews)
        .groupBy("order_id")
        .agg(
            F.sum("reviews").alias("review_count"),
            count("*").alias("distinct_scores"),
            F.max("reviews").alias("max_inflation"),
            varies(is_low_rating(col("review_score"))).alias("labels_conflict"),
        )
        .where(col("review_count") > 1)
    )
    return multi_review_orders.join(orders.select("order_id").distinct(), "order_id")


def audit_catalog_completeness(
    products: DataFrame, translation: DataFrame, items: DataFrame
) -> DataFrame:
    """Count translations, products with missing measures and affected line items per source-language category."""
    listings = products.select(
        "product_id",
        coalesce("product_category_name", lit(UNKNOWN)).alias("category_name"),
        (
            ~_all_not_null(
                "product_weight_g", "product_photos_qty", "product_description_lenght"
            )
        ).alias("incomplete"),
    )
    categories = (
        lookup_join(
            listings,
            count_duplicates(items.select("product_id"), "sold"),
            "product_id",
            "left",
        )
        .groupBy("category_name")
        .agg(
            count("*").alias("product_rows"),
            count_if("incomplete").alias("incomplete_product_rows"),
            total("sold").alias("sold_lines"),
            total("sold", where=col("incomplete")).alias("incomplete_sold_lines"),
        )
    )
    translation_counts = translation.groupBy(
        col("product_category_name").alias("category_name")
    ).agg(count_distinct("product_category_name_english").alias("names"))
    return categories.join(translation_counts, "category_name", "left").select(
        "category_name",
        coalesce("names", lit(0)).alias("translation_count"),
        *categories.columns[1:],
    )
