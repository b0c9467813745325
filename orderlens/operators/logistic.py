"""Logistic regression on a few columns, converging to full precision in about six passes over the data."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from orderlens.functions.risk import log_loss, sigmoid

_MAX_ITERATIONS = 100

# Newton's method converges quadratically, so the remaining error is about the square of the last step.
_STEP_TOLERANCE = 1e-6


@dataclass(frozen=True)
class LogisticFit:
    intercept: float
    coefficients: tuple[float, ...]
    objective: float


def fit_logistic(
    df: DataFrame,
    features: Sequence[str],
    label_col: str,
    weight_col: str,
    l2: float = 0.0,
    base_rate: float = 0.5,
) -> LogisticFit:
    """Minimise the weighted mean log loss plus ``l2`` times the sum of squared coefficients, excluding the intercept.

    Each Newton step runs one aggregation. Features should be centred, and a finite minimum must exist. Passing the
    mean label as ``base_rate`` saves one or two iterations.
    """
    ridge = np.diag([0.0] + [2 * l2] * len(features))
    best_params = np.zeros(len(ridge))
    step = np.zeros(len(ridge))
    best_objective = np.inf
    best_params[0] = np.log(base_rate / (1 - base_rate))
    for _ in range(_MAX_ITERATIONS):
        params = best_params + step
        loss, gradient, hessian = _log_loss_and_derivatives(
            df, features, label_col, weight_col, params
        )
        objective = loss + params @ ridge @ params / 2
        if objective > best_objective * (1 + 1e-10):
            step /= 2
            continue
        best_params, best_objective = params, objective
        gradient = gradient + ridge @ params
        step = -np.linalg.solve(hessian + ridge, gradient)
        if np.all(np.abs(step) <= _STEP_TOLERANCE * (1 + np.abs(params))):
            intercept, *coefficients = (params + step).tolist()
            return LogisticFit(
                intercept, tuple(coefficients), float(objective + gradient @ step / 2)
            )
    raise ArithmeticError(
        f"The logistic fit did not converge in {_MAX_ITERATIONS} passes."
    )


def _log_loss_and_derivatives(
    df: DataFrame,
    features: Sequence[str],
    label_col: str,
    weight_col: str,
    params: np.ndarray,
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the weighted mean log loss, its gradient and its Hessian at ``params``."""
    terms = ["1", *features]
    margin = expr(
        " + ".join(
            f"{value!r}D * {term}" for value, term in zip(params.tolist(), terms)
        )
    )
    probability = sigmoid(col("_margin"))
    loss_df = df.withColumn("_margin", margin).withColumns(
        {
            "_loss": col(weight_col) * log_loss(col("_margin"), col(label_col)),
            "_slope": col(weight_col) * (probability - col(label_col)),
            "_curve": col(weight_col) * probability * (1 - probability),
        }
    )
    upper_triangle = np.triu_indices(len(terms))
    sums = loss_df.selectExpr(
        f"sum({weight_col})",
        "sum(_loss)",
        *(f"sum(_slope * {term})" for term in terms),
        *(f"sum(_curve * {terms[i]} * {terms[j]})" for i, j in zip(*upper_triangle)),
    ).first()
    means = np.array(sums[1:]) / sums[0]
    hessian = np.empty((len(terms), len(terms)))
    hessian[upper_triangle] = hessian.T[upper_triangle] = means[1 + len(terms) :]
    return means[0], means[1 : 1 + len(terms)], hessian
