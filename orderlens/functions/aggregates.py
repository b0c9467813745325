"""Aggregate expressions with well-defined results for empty and constant groups."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    covar_pop,
    lit,
    stddev_pop,
    try_divide,
    when,
)


def total(count: Column | str, where: Column | None = None) -> Column:
    """Sum a count column, optionally filtered by ``where``. Return 0 instead of null when no rows match."""
    count = col(count) if isinstance(count, str) else count
    return coalesce(F.sum(count if where is None else when(where, count)), lit(0))


def weighted_mean(value: Column | str, weight_col: str) -> Column:
    """Return the mean weighted by the frequencies in ``weight_col``, or null if the weights sum to zero."""
    value = col(value) if isinstance(value, str) else value
    return try_divide(F.sum(value.cast("double") * col(weight_col)), F.sum(weight_col))


def varies(value: Column | str) -> Column:
    return F.min(value) < F.max(value)


def correlation(x_col: str, y_col: str) -> Column:
    """Return the Pearson correlation, or null if either column is constant."""
    stddev_product = stddev_pop(x_col) * stddev_pop(y_col)
    return when(
        varies(x_col) & varies(y_col),
        try_divide(covar_pop(x_col, y_col), stddev_product),
    )
