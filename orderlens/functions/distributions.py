"""Normal tail probability and Student's t quantile expressions, for testing any number of groups in one query."""

import math
from functools import cache
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, element_at, exp, expr, lit, sequence, when

MIN_P_VALUE = 1e-300

_TAIL_TERMS = 60
_T_TABLE_MAX_DOF = 200


def normal_tail(z: Column) -> Column:
    """Return the standard normal P(Z > z) to about 13 significant digits, or 0 if it is below ``MIN_P_VALUE``.

    Uses a power series near the centre and Laplace's continued fraction in the tails, where the series would suffer
    from catastrophic cancellation.
    """
    abs_z = F.abs(z)
    density = exp(-z * z / 2) / math.sqrt(2 * math.pi)
    term_indices = sequence(lit(_TAIL_TERMS), lit(1))
    series = aggregate(
        term_indices, lit(1.0), lambda acc, k: 1 + acc * z * z / (2 * k + 1)
    )
    continued_fraction = aggregate(term_indices, abs_z, lambda acc, k: abs_z + k / acc)
    tail_probability = density / continued_fraction
    return (
        when(abs_z < 3, 0.5 - density * z * series)
        .when(z < 0, 1 - tail_probability)
        .when(tail_probability < MIN_P_VALUE, 0.0)
        .otherwise(tail_probability)
    )


def t_critical(dof: Column, confidence: float) -> Column:
    """Return the two-sided Student's t critical value for ``confidence``, or null if ``dof`` is not positive.

    Small degrees of freedom use an exact lookup table. Larger ones use Fisher's expansion, accurate to about 1e-11.
    """
    if not 0 < confidence < 1:
        raise ValueError(f"The confidence must lie between 0 and 1, not {confidence}.")
    z = NormalDist().inv_cdf((1 + confidence) / 2)
    corrections = (
        (z**3 + z) / 4,
        (5 * z**5 + 16 * z**3 + 3 * z) / 96,
        (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / 384,
        (79 * z**9 + 776 * z**7 + 1482 * z**5 - 1920 * z**3 - 945 * z) / 92160,
    )
    expansion = sum(
        (term / F.pow(dof, power) for power, term in enumerate(corrections, 1)), lit(z)
    )
    lookup_table = expr(f"array({', '.join(f'{t!r}D' for t in _t_table(confidence))})")
    return when(dof > _T_TABLE_MAX_DOF, expansion).when(
        dof > 0, element_at(lookup_table, dof.cast("int"))
    )


@cache
def _t_table(confidence: float) -> tuple[float, ...]:
    return tuple(_solve_t(dof, confidence) for dof in range(1, _T_TABLE_MAX_DOF + 1))


def _solve_t(dof: int, confidence: float) -> float:
    """Solve for t using Newton's method on the angle atan(t / sqrt(dof)), whose density is a power of the cosine."""
    power = dof - 1
    target_integral = confidence * _cosine_integral(power, math.pi / 2)
    angle, step = 0.0, 1.0
    while step > 1e-14:
        step = (target_integral - _cosine_integral(power, angle)) / math.cos(
            angle
        ) ** power
        angle += step
    return math.sqrt(dof) * math.tan(angle)


def _cosine_integral(power: int, angle: float) -> float:
    """Integrate cos(x) ** power from 0 to ``angle``."""
    sine, cosine = math.sin(angle), math.cos(angle)
    integral = sine if power % 2 else angle
    for k in range(2 + power % 2, power + 1, 2):
        integral = (cosine ** (k - 1) * sine + (k - 1) * integral) / k
    return integral
