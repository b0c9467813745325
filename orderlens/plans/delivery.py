"""Reports on delivery times and the effect of delays on reviews and buyers."""

from pyspark.sql import DataFrame, SparkSession

from orderlens.analytics import customers, delivery, logistics
from orderlens.plans.inputs import open_shop


def delivery_review_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether late deliveries get worse reviews, and report mean delivery time with a 95% confidence interval."""
    return delivery.review_statistics(open_shop(spark, data_dir).review_sample)


def score_midranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review scores of on-time and delayed orders, with the midranks used by the Mann-Whitney U test."""
    return delivery.score_midranks(open_shop(spark, data_dir).review_sample)


def mann_whitney_u(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full late-delivery Mann-Whitney U test result. U and z stay informative if the p-value underflows."""
    result_df = delivery.run_delay_test(
        delivery.score_histogram(open_shop(spark, data_dir).review_sample)
    )
    return result_df.drop(*delivery.COHORT_MEAN_COLUMNS)


def monthly_delivery_review_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivery time, the late-delivery rate and the effect of delays on reviews by month."""
    return delivery.monthly_statistics(open_shop(spark, data_dir).review_sample)


def delivery_interval_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean delivery time per customer state, with its standard error and 95% confidence interval."""
    shop = open_shop(spark, data_dir)
    return delivery.confidence_interval_by_state(
        shop.review_sample, shop.customers, shop.clean_orders
    )


def delay_effect_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the late-delivery Mann-Whitney U test per product category to show where delays lower scores the most."""
    shop = open_shop(spark, data_dir)
    return delivery.effect_by_category(
        shop.review_sample, shop.items, shop.clean_products
    )


def delay_effect_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the late-delivery Mann-Whitney U test per product, with multiple-testing correction."""
    shop = open_shop(spark, data_dir)
    return delivery.effect_by_product(shop.review_sample, shop.items)


def low_rating_by_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report review scores and the low-rating rate by the number of days a delivery was early or late."""
    return delivery.scores_by_lateness(open_shop(spark, data_dir).review_sample)


def repeat_purchase_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the repeat purchase rate by review score, to check whether low ratings signal churn."""
    shop = open_shop(spark, data_dir)
    return customers.repeat_purchase_rates(
        shop.orders, shop.reviews, shop.customers, shop.as_of
    )


def approx_delayed_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many distinct buyers were served and how many had a late delivery, per month and overall."""
    shop = open_shop(spark, data_dir)
    return customers.estimate_delayed_buyers(shop.clean_orders, shop.customers)


def seller_delay_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each seller's late deliveries by cause (missed shipping deadline or transit), and their low ratings."""
    shop = open_shop(spark, data_dir)
    return logistics.seller_delay_causes(
        shop.orders, shop.items, shop.reviews, shop.as_of
    )


def delivery_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delivery time survival curve for each month, treating open orders as right-censored."""
    shop = open_shop(spark, data_dir)
    return logistics.survival_curve(shop.orders, shop.as_of)
