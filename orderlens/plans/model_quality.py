"""Reports that apply the saved models to the shop's orders: scoring, evaluation and explainability."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orderlens.analytics import logistics
from orderlens.analytics.customers import rank_high_risk_buyers
from orderlens.analytics.features import build_unreviewed_features, with_purchase_month
from orderlens.functions.risk import decision, is_high_risk
from orderlens.jobs.analysis import MODEL_METRICS, log_saved_models
from orderlens.jobs.campaign import Campaign
from orderlens.models import calibration, evaluation, explain, interactions, promotion
from orderlens.models.experiments import Experiment
from orderlens.models.predict import with_risk
from orderlens.plans.inputs import (
    open_shop,
    load_saved_models,
    scored_features,
    load_served_model,
)
from orderlens.runtime import create_scratch_folder
from orderlens.schemas import FEATURES, LABEL

# Each scenario is (days delivered earlier, days added to the estimated delivery date).
SCENARIOS = tuple(product((0, 1, 3, 7), (0, 3, 7)))


def score_reviewed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the served model's margin, low-rating probability and risk flag for each labelled order."""
    risk_flag = is_high_risk(col("probability")).alias("is_high_risk")
    return scored_features(spark, data_dir).select(
        "order_id", LABEL, "margin", "probability", risk_flag
    )


def score_unreviewed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score delivered orders that have no review yet, so that retention offers can go out before a low rating."""
    model = load_served_model(spark, data_dir)
    shop = open_shop(spark, data_dir)
    unreviewed_df = build_unreviewed_features(
        shop.clean_orders, shop.reviews, shop.items, shop.clean_products
    )
    return with_risk(unreviewed_df, model).select(
        "order_id", *FEATURES, *decision(col("probability"))
    )


def top_risk_customers(
    spark: SparkSession, data_dir: str, per_state: int = 20
) -> DataFrame:
    """Return the highest-risk buyers in each state, for a campaign with a limited budget."""
    scored_df = scored_features(spark, data_dir)
    shop = open_shop(spark, data_dir)
    return rank_high_risk_buyers(
        scored_df, shop.clean_orders, shop.customers, per_state
    )


def model_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC and log loss of every saved model version on all labelled orders."""
    return evaluation.compare_versions(
        open_shop(spark, data_dir).features, load_saved_models(spark, data_dir)
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate every saved version's ROC AUC from fixed-size sketches, with guaranteed error bounds."""
    return evaluation.estimate_auc(
        open_shop(spark, data_dir).features, load_saved_models(spark, data_dir)
    )


def model_promotion_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether any other saved version ranks low ratings significantly better than the served model."""
    champion = load_served_model(spark, data_dir)
    challengers = [
        model
        for model in load_saved_models(spark, data_dir)
        if model.version != champion.version
    ]
    return promotion.compare_challengers(
        open_shop(spark, data_dir).features, champion, challengers
    )


def bootstrap_auc_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for the served model's ROC AUC."""
    return evaluation.auc_interval(scored_features(spark, data_dir))


def monthly_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the served model's ranking quality and calibration by purchase month."""
    scored_df = with_purchase_month(
        scored_features(spark, data_dir), open_shop(spark, data_dir).clean_orders
    )
    return evaluation.quality_by(scored_df, "purchase_month")


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the served model's full ROC and precision-recall curves."""
    return evaluation.roc_curve(scored_features(spark, data_dir))


def risk_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the offers sent, true positives and false positives at each candidate high-risk threshold."""
    return evaluation.threshold_sweep(scored_features(spark, data_dir))


def risk_decile_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cumulative low ratings and order value that a campaign reaches by risk decile, highest risk first."""
    return evaluation.decile_lift(scored_features(spark, data_dir))


def boosting_round_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the served model's log loss after each boosting round, to help choose the number of trees."""
    return evaluation.loss_by_tree(
        open_shop(spark, data_dir).features, load_served_model(spark, data_dir)
    )


def probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the served model's predicted probabilities with the observed low-rating rates."""
    return calibration.reliability_curve(scored_features(spark, data_dir))


def recalibrate_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a correction for each saved version that calibrates its probabilities to the observed rates."""
    return calibration.recalibrate(
        open_shop(spark, data_dir).features, load_saved_models(spark, data_dir)
    )


def tree_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the served model's score for each order into exact per-feature Shapley values."""
    model = load_served_model(spark, data_dir)
    attributions_df = explain.with_attributions(
        with_risk(open_shop(spark, data_dir).features, model), model
    )
    return attributions_df.select(
        "order_id", LABEL, "base_value", "margin", *explain.attribution_columns(model)
    )


def attribution_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features by mean absolute attribution under the served model."""
    return explain.summary(
        open_shop(spark, data_dir).features, load_served_model(spark, data_dir)
    )


def approx_attribution_summary(
    spark: SparkSession, data_dir: str, sample_rows: int = 2000
) -> DataFrame:
    """Estimate the ``attribution_summary`` ranking from a random sample of orders."""
    model = load_served_model(spark, data_dir)
    shop = open_shop(spark, data_dir)
    return explain.estimate_summary(
        shop.features, model, sample_rows, expected_rows=shop.reviews.count()
    )


def attribution_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each feature's attribution varies with its value."""
    return explain.dependence_summary(
        open_shop(spark, data_dir).features, load_served_model(spark, data_dir)
    )


def attribution_swarm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each feature's attribution distribution and the corresponding feature values for a beeswarm plot."""
    return explain.beeswarm_summary(
        open_shop(spark, data_dir).features, load_served_model(spark, data_dir)
    )


def feature_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the served model's attributions into main effects and exact pairwise interactions."""
    model = load_served_model(spark, data_dir)
    return interactions.interaction_summary(open_shop(spark, data_dir).features, model)


def delivery_what_if(
    spark: SparkSession, data_dir: str, scenarios: Sequence[tuple[int, int]] = SCENARIOS
) -> DataFrame:
    """Simulate how faster delivery or a later estimated date affects late deliveries and predicted low ratings."""
    model = load_served_model(spark, data_dir)
    shop = open_shop(spark, data_dir)
    features = logistics.build_scenario_features(
        shop.orders, shop.reviews, shop.items, shop.clean_products, scenarios
    )
    return logistics.compare_scenarios(with_risk(features, model), scenarios)


def track_model_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log an experiment run for every saved model, then compare metrics and feature rankings using only the log."""
    experiment_dir = f"{create_scratch_folder(spark)}/saved_models"
    log_saved_models(
        open_shop(spark, data_dir),
        load_saved_models(spark, data_dir),
        Experiment(spark, experiment_dir),
    )
    return Experiment(spark, experiment_dir).compare(MODEL_METRICS)


def retention_campaign_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the campaign on the export, then on order updates and late-arriving reviews; return the buyers to contact."""
    model = load_served_model(spark, data_dir)
    shop = open_shop(spark, data_dir)
    campaign = Campaign(spark, shop, create_scratch_folder(spark))
    campaign.run(model)
    campaign.run(model, shop.table("order_updates"), shop.table("review_files"))
    return campaign.outbox.read()
