"""Helpers for ``timestamp_ntz`` columns, independent of the session time zone and its daylight-saving gaps."""

from pyspark.sql import Column
from pyspark.sql.functions import extract, hour, lit, make_dt_interval, trunc, when

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"

# Accepted formats, from the strictest to the most permissive.
TIMESTAMP_PATTERN = rf"{_DATE_PATTERN} {_TIME_PATTERN}"
DATE_OR_TIMESTAMP_PATTERN = rf"{_DATE_PATTERN}(?:[ T]{_TIME_PATTERN})?"
DATE_OR_TIMESTAMP_MICROS_PATTERN = (
    rf"{_DATE_PATTERN}(?:[ T]{_TIME_PATTERN}(?:\.[0-9]{{1,6}})?)?"
)


def parse_time(text: Column, pattern: str = TIMESTAMP_PATTERN) -> Column:
    """Parse a string as a timestamp. Return null if it does not match ``pattern`` or the date is invalid."""
    return when(text.rlike(rf"\A{pattern}\z"), text.try_cast("timestamp_ntz"))


def whole_days_between(start: Column, end: Column) -> Column:
    """Count full 24-hour periods from start to end, truncated toward zero: 23:00 to 01:00 is 0, -2.5 days is -2."""
    return extract(lit("DAY"), end - start).cast("bigint")


def month_start(timestamp: Column) -> Column:
    return trunc(timestamp.cast("date"), "month")


def hour_start(timestamp: Column) -> Column:
    return timestamp.cast("date").cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )
