"""Reports on the scoring request log: responses, retention offers and monitoring."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from orderlens.jobs.scoring import score_request_log, rescore
from orderlens.models.ensemble import load_model
from orderlens.models.explain import top_reasons
from orderlens.plans.inputs import (
    SWITCH_DATE_SETTING,
    get_date_setting,
    read_logged_requests,
    models_path,
    open_shop,
    requests_path,
    load_saved_models,
    load_served_model,
    served_version,
)
from orderlens.runtime import create_scratch_folder
from orderlens.serving import monitoring, offers, requests
from orderlens.serving.generators import ChatGenerator
from orderlens.serving.responses import high_risk_requests


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's nine typed features, or the fields that failed validation."""
    return read_logged_requests(spark, data_dir).drop("received_at")


def score_with_retention(
    spark: SparkSession, data_dir: str, generator: offers.TextGenerator | None = None
) -> DataFrame:
    """Return the response to each request: probability, risk flag and retention text, or the rejection reason."""
    paths = (
        requests_path(spark, data_dir),
        models_path(spark, data_dir),
        create_scratch_folder(spark),
    )
    return score_request_log(spark, *paths, served_version(spark), generator).read()


def language_model_offers(
    spark: SparkSession, data_dir: str, generator: ChatGenerator | None = None
) -> DataFrame:
    """Generate offers for high-risk requests with the session's hosted LLM, or a notice if none is configured."""
    responses_df = score_with_retention(
        spark, data_dir, generator or ChatGenerator.from_settings(spark)
    )
    return responses_df.where("is_high_risk").select(
        "request_id", "churn_probability", "retention_strategy"
    )


def retention_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the prompt used to generate a personalized offer for each high-risk request."""
    model = load_served_model(spark, data_dir)
    probability = col("probability")
    return high_risk_requests(read_logged_requests(spark, data_dir), model).select(
        "request_id",
        offers.probability_text(probability).alias("probability_text"),
        offers.retention_prompt(probability).alias("prompt"),
    )


def high_risk_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three features that increase risk the most for each high-risk request."""
    model = load_served_model(spark, data_dir)
    return top_reasons(
        high_risk_requests(read_logged_requests(spark, data_dir), model),
        model,
        "request_id",
    )


def rescore_responses(
    spark: SparkSession, data_dir: str, switch_date: date | None = None
) -> DataFrame:
    """Rescore the previous version's stored responses with the served model, showing who newly merits an offer."""
    switch_date = (
        switch_date or get_date_setting(spark, SWITCH_DATE_SETTING) or date.today()
    )
    served_model = load_served_model(spark, data_dir)
    previous_model = load_model(
        spark, models_path(spark, data_dir), served_model.version - 1
    )
    log_df = read_logged_requests(spark, data_dir)
    path = create_scratch_folder(spark)
    rescore(
        log_df.where(col("received_at") < lit(str(switch_date)).cast("timestamp_ntz")),
        previous_model,
        path,
    )
    return rescore(log_df, served_model, path).read().drop("model_fingerprint")


def request_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report request validation errors by day and field, to help fix the calling clients."""
    return monitoring.error_report(read_logged_requests(spark, data_dir))


def request_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-feature drift between each day's valid requests and the training data."""
    valid_df = requests.filter_valid_requests(read_logged_requests(spark, data_dir))
    return monitoring.feature_drift(valid_df, open_shop(spark, data_dir).features)


def model_version_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the risk decisions on live requests that would change when switching between two saved versions."""
    models = load_saved_models(spark, data_dir)
    return monitoring.version_shift(
        requests.filter_valid_requests(read_logged_requests(spark, data_dir)), models
    )
