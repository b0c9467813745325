"""Low-rating and high-risk thresholds, and conversions from log-odds to probability and log loss."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, exp, greatest, lit, log1p, when

# Business rules: the maximum score for a low rating, the high-risk threshold, and the reported precision.
LOW_RATING_MAX_SCORE = 2
HIGH_RISK_THRESHOLD = 0.5
REPORTED_DECIMALS = 4


def is_low_rating(score: Column) -> Column:
    """Return 1 for a low score and 0 otherwise. A null score is not a low rating."""
    return when(score <= LOW_RATING_MAX_SCORE, 1).otherwise(0)


def is_high_risk(probability: Column, threshold: float = HIGH_RISK_THRESHOLD) -> Column:
    """Compare the unrounded probability to the threshold: 0.49996 is reported as 0.5 but is still low risk."""
    return probability >= threshold


def reported_probability(probability: Column) -> Column:
    return bround(probability, REPORTED_DECIMALS)


def decision(probability: Column) -> list[Column]:
    """Return the ``churn_probability`` and ``is_high_risk`` output columns."""
    return [
        reported_probability(probability).alias("churn_probability"),
        is_high_risk(probability).alias("is_high_risk"),
    ]


def sigmoid(margin: Column) -> Column:
    return 1 / (1 + exp(-margin))


def log_loss(margin: Column, label: Column) -> Column:
    """Return the negative log-likelihood of the true label. Stays finite even if its probability underflows to 0.0."""
    wrong_class_margin = when(label == 1, -margin).otherwise(margin)
    return greatest(wrong_class_margin, lit(0.0)) + log1p(exp(-F.abs(margin)))
