"""Intermediate steps of the larger reports, for tracing an unexpected value to the transformation that produced it."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orderlens.analytics import cleaning, delivery, features, profiling
from orderlens.functions.risk import is_high_risk, is_low_rating, reported_probability
from orderlens.jobs.scoring import read_request_log
from orderlens.models import evaluation
from orderlens.models.training import assemble
from orderlens.operators.joins import lookup_join
from orderlens.operators.rows import repeat_rows
from orderlens.plans import tables
from orderlens.plans.inputs import (
    read_logged_requests,
    open_shop,
    requests_path,
    scored_features,
    load_served_model,
)
from orderlens.schemas import FEATURES, LABEL, ORDER_TIMESTAMP_COLUMNS
from orderlens.serving import requests, responses

_GROUP_COLUMNS = ("order_id", "review_score", *features.DELIVERY_FEATURES)


def join_translation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the raw products to every English translation of their category name."""
    shop = open_shop(spark, data_dir)
    translated_df = cleaning.translate_categories(shop.products, shop.translation)
    return translated_df.select(
        "product_id", "product_category_name", "product_category_name_english"
    )


def category_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's resolved category with its original and English category names."""
    return join_translation(spark, data_dir).select("*", cleaning.product_category())


def fill_product_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven measures of each product row, with missing values imputed as 0."""
    return open_shop(spark, data_dir).products.select(
        "product_id", *cleaning.imputed_measures()
    )


def delivered_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw orders whose status is exactly ``delivered``."""
    return open_shop(spark, data_dir).orders.where(cleaning.is_delivered())


def order_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchase, delivery and estimated delivery timestamps of each delivered order."""
    return open_shop(spark, data_dir).clean_orders.select(
        "order_id", *ORDER_TIMESTAMP_COLUMNS.values()
    )


def actual_delivery_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the whole days from purchase to delivery, with both timestamps."""
    orders_df = open_shop(spark, data_dir).clean_orders
    return orders_df.select(
        "order_id",
        "purchase_time",
        "delivered_to_customer_time",
        "actual_delivery_days",
    )


def delivery_diff_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the whole days from estimated to actual delivery, with both timestamps."""
    orders_df = open_shop(spark, data_dir).clean_orders
    return orders_df.select(
        "order_id",
        "estimated_delivery_time",
        "delivered_to_customer_time",
        "delivery_diff_days",
    )


def delay_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivered order's delay flag with its estimated and actual delivery timestamps."""
    orders_df = open_shop(spark, data_dir).clean_orders
    return orders_df.select(
        "order_id",
        "estimated_delivery_time",
        "delivered_to_customer_time",
        "is_delayed",
    )


def join_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per delivered order and review, including reviews without a score."""
    shop = open_shop(spark, data_dir)
    return repeat_rows(
        features.count_reviewed_deliveries(shop.clean_orders, shop.reviews)
    ).select(*_GROUP_COLUMNS)


def scored_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row-level sample used for the delivery statistics."""
    return delivery.filter_scored_reviews(join_reviews(spark, data_dir))


def delay_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review scores compared by the Mann-Whitney U test, each with its cohort."""
    return scored_reviews(spark, data_dir).select(
        "order_id", delivery.cohort(), "review_score"
    )


def cohort_mean_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and mean review score of the on-time and delayed cohorts."""
    result_df = delivery.run_delay_test(
        delivery.score_histogram(open_shop(spark, data_dir).review_sample)
    )
    return result_df.select(
        *delivery.COHORT_SIZE_COLUMNS, *delivery.COHORT_MEAN_COLUMNS
    )


def mean_confidence_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean delivery time with its sample size, standard error and 95% confidence interval."""
    return delivery.delivery_confidence_interval(
        open_shop(spark, data_dir).review_sample
    )


def mean_and_sem(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean delivery time and its standard error, for computing intervals at other confidence levels."""
    return mean_confidence_interval(spark, data_dir).drop("ci_95_lower", "ci_95_upper")


def low_rating_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the training label from each review's score."""
    label = is_low_rating(col("review_score")).alias(LABEL)
    return open_shop(spark, data_dir).reviews.select(
        "review_id", "order_id", "review_score", label
    )


def join_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join reviewed deliveries to their order lines, including lines with unknown products."""
    shop = open_shop(spark, data_dir)
    lines_df = shop.items.select(
        "order_id", "product_id", *features.SUM_FEATURES.values()
    )
    joined_df = lookup_join(
        lines_df,
        features.count_reviewed_deliveries(shop.clean_orders, shop.reviews),
        "order_id",
    )
    return repeat_rows(joined_df).select(*_GROUP_COLUMNS, *lines_df.columns[1:])


def join_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product measures for each line of a reviewed delivery, before they are averaged per order."""
    lines_df = tables.order_line_facts(spark, data_dir)
    return lines_df.select(
        "order_id", "review_score", "product_id", *features.AVG_FEATURES.values()
    )


def _feature_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = open_shop(spark, data_dir)
    baskets = features.aggregate_baskets(
        shop.items, features.aggregate_products(shop.clean_products)
    )
    return features.with_basket_features(
        features.count_reviewed_deliveries(shop.clean_orders, shop.reviews), baskets
    )


def order_item_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line count per order and review score, before incomplete rows are dropped."""
    return _feature_groups(spark, data_dir).select(*_GROUP_COLUMNS, "items_count")


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price and freight totals per order and review score, or null where no line has an amount."""
    return _feature_groups(spark, data_dir).select(
        *_GROUP_COLUMNS, *features.SUM_FEATURES
    )


def order_product_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean product weight, photo count and description length per order and review score."""
    return _feature_groups(spark, data_dir).select(
        *_GROUP_COLUMNS, *features.AVG_FEATURES
    )


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop rows with missing features, returning the training rows with the review score in place of the label."""
    return (
        _feature_groups(spark, data_dir)
        .select("order_id", "review_score", *FEATURES)
        .dropna(subset=FEATURES)
    )


def dataset_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of the training table."""
    return profiling.shape(open_shop(spark, data_dir).features)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the booster's feature matrix as columns ``x0`` to ``x8``, with the order ID and label."""
    feature_cols = (
        vector_to_array(col("features"))[i].alias(f"x{i}") for i in range(len(FEATURES))
    )
    return assemble(open_shop(spark, data_dir).features).select(
        "order_id", LABEL, *feature_cols
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute only the exact ROC AUC of the served model."""
    return evaluation.roc_auc(scored_features(spark, data_dir))


def parse_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw string values of each request's nine features, before validation."""
    return (
        requests.parse_requests(read_request_log(spark, requests_path(spark, data_dir)))
        .drop("received_at")
        .distinct()
    )


def predict_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unrounded probability for each valid request."""
    model = load_served_model(spark, data_dir)
    scored_df = responses.score_requests(read_logged_requests(spark, data_dir), model)
    return scored_df.where(col("error").isNull()).select("request_id", "probability")


def round_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid request's probability, both unrounded and rounded to four decimal places as in responses."""
    scored_df = predict_probability(spark, data_dir)
    return scored_df.withColumn(
        "churn_probability", reported_probability(scored_df.probability)
    )


def high_risk_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid request's probability and high-risk flag."""
    scored_df = predict_probability(spark, data_dir)
    return scored_df.withColumn("is_high_risk", is_high_risk(scored_df.probability))


def route_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid request's probability and the retention text used when no generator is configured."""
    scored_df = predict_probability(spark, data_dir)
    return scored_df.select("*", responses.retention_strategy(scored_df.probability))
