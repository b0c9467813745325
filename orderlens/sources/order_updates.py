"""Validate and deduplicate the change feed of new and updated orders, whose timestamps arrive as strings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, format_string, lit, struct, trim

from orderlens.functions.text import failed_check_names
from orderlens.functions.times import DATE_OR_TIMESTAMP_PATTERN, parse_time
from orderlens.schemas import ORDER_TIMESTAMP_COLUMNS

ORDER_STATE_COLUMNS = (
    "order_id",
    "customer_id",
    "order_status",
    *ORDER_TIMESTAMP_COLUMNS,
)

# Sort key for the states of an order: the state with the greater values is newer.
VERSION_COLUMNS = ("exported_at", "update_id")


def validate_updates(updates: DataFrame, strict: bool = False) -> DataFrame:
    """Deduplicate the raw updates and add three parsed timestamps and an ``error`` column listing failed checks.

    Null or blank timestamps are treated as missing and are allowed. An unparseable timestamp or a missing order ID
    is an error. With ``strict``, an unparseable timestamp fails the job instead.
    """
    trimmed = {source: trim(source) for source in ORDER_TIMESTAMP_COLUMNS}
    parsed = updates.distinct().withColumns(
        {
            name: parse_time(trimmed[source], DATE_OR_TIMESTAMP_PATTERN)
            for source, name in ORDER_TIMESTAMP_COLUMNS.items()
        }
    )
    parse_failures = {
        source: (trimmed[source] != "") & col(name).isNull()
        for source, name in ORDER_TIMESTAMP_COLUMNS.items()
    }
    if strict:
        error_message = format_string(
            "Update %d has bad time text in %s",
            "update_id",
            failed_check_names(parse_failures),
        )
        parsed = parsed.where(
            assert_true(
                failed_check_names(parse_failures).isNull(), error_message
            ).isNull()
        )
    return parsed.withColumn(
        "error",
        failed_check_names({"order_id": col("order_id").isNull(), **parse_failures}),
    )


def get_rejected_updates(validated: DataFrame) -> DataFrame:
    """Return the invalid updates with their raw values and rejection reason."""
    return validated.where(col("error").isNotNull()).drop(
        *ORDER_TIMESTAMP_COLUMNS.values()
    )


def get_latest_states(validated: DataFrame) -> DataFrame:
    """Return the latest valid update for each order, with ``ORDER_STATE_COLUMNS`` and ``VERSION_COLUMNS``."""
    timestamps = (
        col(name).alias(source) for source, name in ORDER_TIMESTAMP_COLUMNS.items()
    )
    latest_state = F.max(
        struct(*VERSION_COLUMNS, "customer_id", "order_status", *timestamps)
    )
    states = (
        validated.where(col("error").isNull())
        .groupBy("order_id")
        .agg(latest_state.alias("state"))
    )
    return states.select("order_id", "state.*").select(
        *ORDER_STATE_COLUMNS, *VERSION_COLUMNS
    )


def filter_newer_states(states: DataFrame, applied: DataFrame) -> DataFrame:
    """Keep states newer than their order's last applied update, if any. Both inputs must have one row per order."""
    joined = states.join(
        applied.select("order_id", struct(*VERSION_COLUMNS).alias("applied")),
        "order_id",
        "left",
    )
    return joined.where(
        col("applied").isNull() | (struct(*VERSION_COLUMNS) > col("applied"))
    ).drop("applied")


def null_version_columns() -> dict[str, Column]:
    """Return null ``VERSION_COLUMNS`` for rows that come from an export."""
    return {
        "exported_at": lit(None).cast("timestamp_ntz"),
        "update_id": lit(None).cast("bigint"),
    }
