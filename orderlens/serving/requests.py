"""Parse JSON request bodies into the nine typed features. An invalid request does not fail the batch."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when

from orderlens.functions.large_json import prune_large_json
from orderlens.functions.text import (
    failed_check_names,
    finite_number,
    parse_json_object,
    evaluate_once,
    quote_numbers,
    whole_number,
)
from orderlens.schemas import FEATURES

INTEGER_FEATURES = ("is_delayed", "items_count")
BODY_ERROR = "body"

_FEATURE_TYPES = {
    name: "BIGINT" if name in INTEGER_FEATURES else "DOUBLE" for name in FEATURES
}


def parse_requests(requests: DataFrame) -> DataFrame:
    """Replace ``payload`` with ``is_object`` and the nine features as strings (null unless it is a JSON object)."""
    parsed = _trim_payloads(requests).withColumn("payload", _extract_feature_strings())
    feature_cols = (f"payload.{name}" for name in FEATURES)
    return parsed.select(
        "*", col("payload").isNotNull().alias("is_object"), *feature_cols
    ).drop("payload")


def validate_requests(requests: DataFrame) -> DataFrame:
    """Replace ``payload`` with typed features and an ``error`` column. Features are null for invalid requests.

    The error is ``body`` unless the payload is a single, strictly valid JSON object. Otherwise it lists the invalid
    features: each must be a finite number or a string containing one, and ``INTEGER_FEATURES`` must be whole numbers.
    Ranges are not checked. Already validated requests are returned unchanged.
    """
    if "payload" not in requests.columns and "error" in requests.columns:
        return requests
    # Parsing and validating fields as strings costs three times as much, so it is only a fallback for unusual payloads.
    result = coalesce(
        evaluate_once(
            parse_json_object(col("payload"), _FEATURE_TYPES), _validate_plain_numbers
        ),
        evaluate_once(_extract_feature_strings(), _judge),
    )
    # The inline generator blocks predicate pushdown. Each pushed-down filter would otherwise parse the payload again.
    passthrough_cols = (name for name in requests.columns if name != "payload")
    return _trim_payloads(requests).select(*passthrough_cols, inline(array(result)))


def filter_valid_requests(requests: DataFrame) -> DataFrame:
    """Return only the valid requests, with their typed features."""
    return validate_requests(requests).where(col("error").isNull()).drop("error")


def _trim_payloads(requests: DataFrame) -> DataFrame:
    return requests.withColumn(
        "payload", coalesce(prune_large_json(col("payload"), FEATURES), "payload")
    )


def _extract_feature_strings() -> Column:
    return parse_json_object(
        quote_numbers(col("payload")), dict.fromkeys(FEATURES, "STRING")
    )


def _validate_plain_numbers(numbers: Column) -> Column:
    """Return the result for a valid payload of unquoted numbers (integer literals for integer features), else null."""
    abs_sum = sum(F.abs(numbers[name].cast("double")) for name in FEATURES)
    no_error = lit(None).cast("string").alias("error")
    return when(
        abs_sum < float("inf"),
        struct(*(numbers[name].alias(name) for name in FEATURES), no_error),
    )


def _judge(texts: Column) -> Column:
    """Return the validation result for any payload, given its fields as strings."""

    def build_result(values: Column) -> Column:
        invalid_fields = failed_check_names(
            {name: values[name].isNull() for name in FEATURES}
        )
        return evaluate_once(
            when(texts.isNull(), BODY_ERROR).otherwise(invalid_fields),
            lambda error: _validation_result(error, values),
        )

    parsers = {
        name: whole_number if name in INTEGER_FEATURES else finite_number
        for name in FEATURES
    }
    return evaluate_once(
        struct(*(parse(texts[name]).alias(name) for name, parse in parsers.items())),
        build_result,
    )


def _validation_result(error: Column, values: Column) -> Column:
    return struct(
        *(when(error.isNull(), values[name]).alias(name) for name in FEATURES),
        error.alias("error"),
    )
