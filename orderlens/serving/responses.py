"""Build responses to scoring requests. No step requires a shuffle, so batch and streaming jobs share this code."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from orderlens.functions.risk import decision, is_high_risk
from orderlens.models.ensemble import Ensemble
from orderlens.models.predict import with_risk
from orderlens.serving.offers import (
    TextGenerator,
    offer_or_failure_message,
    offer_outcome,
)
from orderlens.serving.requests import validate_requests

RESPONSE_SCHEMA = """
    request_id BIGINT, churn_probability DOUBLE, is_high_risk BOOLEAN, retention_strategy STRING,
    status STRING, error STRING"""

LOW_RISK_TEXT = "Low risk: no retention action needed."
NO_GENERATOR_TEXT = "No text generator is configured."


def score_requests(requests: DataFrame, model: Ensemble) -> DataFrame:
    """Validate requests and add ``margin`` and unrounded ``probability``. Both are null for invalid requests."""
    return with_risk(validate_requests(requests), model)


def high_risk_requests(requests: DataFrame, model: Ensemble) -> DataFrame:
    return score_requests(requests, model).where(is_high_risk(col("probability")))


def retention_strategy(probability: Column, outcome: Column | None = None) -> Column:
    """Return ``LOW_RISK_TEXT`` for low risk, and the offer, failure message or ``NO_GENERATOR_TEXT`` for high risk."""
    high_risk = is_high_risk(probability)
    offer = (
        lit(NO_GENERATOR_TEXT) if outcome is None else offer_or_failure_message(outcome)
    )
    return (
        when(high_risk, offer)
        .when(~high_risk, LOW_RISK_TEXT)
        .alias("retention_strategy")
    )


def response_columns(outcome: Column | None = None) -> list[Column]:
    """Build a scored request's response columns. Status is ``error`` only for invalid requests, not failed offers."""
    probability = col("probability")
    status = when(col("error").isNull(), "success").otherwise("error").alias("status")
    return [
        *decision(probability),
        retention_strategy(probability, outcome),
        status,
        col("error"),
    ]


def respond(
    requests: DataFrame,
    model: Ensemble,
    generator: TextGenerator | None = None,
    calls_per_task: int = 4,
) -> DataFrame:
    """Return one response per request row, with at most ``calls_per_task`` concurrent generator calls per task."""
    probability = col("probability")
    outcome = generator and offer_outcome(
        is_high_risk(probability), probability, generator, calls_per_task
    )
    return score_requests(requests, model).select(
        "request_id", *response_columns(outcome)
    )
