"""Strict JSON and CSV parsing for string columns."""

import secrets
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    from_json,
    get,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    replace,
    rtrim,
    substring,
    transform,
    when,
)

_JSON_NUMBER = r"\A *(-?)(0|[1-9][0-9]*)(?:\.([0-9]+))?(?:[eE]([+-]?[0-9]+))? *\z"
_JSON_ZERO = r"\A *-?0(?:\.0+)?(?:[eE][+-]?[0-9]+)? *\z"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}

# A random field name that clients cannot guess or forge.
_SENTINEL = f"m{secrets.token_hex(8)}"

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_CSV_FIELD = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_CSV_RECORD = rf"(?!\r?\n|\z){_CSV_FIELD}(?:,{_CSV_FIELD})*+"


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating an expensive ``value`` only once however often ``func`` references it."""
    return transform(array(value), func)[0]


def quoted_col(name: str) -> Column:
    """Reference a column by its exact name, even if the name contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def failed_check_names(failure_conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the failed checks, or null if none failed."""
    names = concat_ws(
        ",", *(when(condition, name) for name, condition in failure_conditions.items())
    )
    return nullif(names, lit(""))


def parse_json_object(body: Column, field_types: Mapping[str, str]) -> Column:
    """Parse the given top-level fields; null unless the body is exactly one strict JSON object with matching types.

    ``from_json`` alone ignores trailing content after the first object. To detect it, the body is wrapped in an array
    with a sentinel after it, and is accepted only if the second parsed element is that sentinel.
    """
    wrapped = concat(
        lit(f'{{"{_SENTINEL}": ['), body, lit(f', {{"{_SENTINEL}": true}}]}}')
    )
    item_schema = ", ".join(
        [
            f"{_SENTINEL} BOOLEAN",
            *(f"{name} {data_type}" for name, data_type in field_types.items()),
        ]
    )
    parsed = from_json(
        wrapped,
        f"{_SENTINEL} ARRAY<STRUCT<{item_schema}>>, broken STRING",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap_if_valid(wrapper: Column) -> Column:
        items = wrapper[_SENTINEL]
        return when(
            wrapper["broken"].isNull() & get(items, 1)[_SENTINEL], get(items, 0)
        )

    return evaluate_once(parsed, unwrap_if_valid)


def finite_number(text: Column) -> Column:
    """Parse a JSON number as a double, allowing surrounding spaces. Return null on invalid input or overflow."""
    number = text.try_cast("double")
    return when(text.rlike(_JSON_NUMBER) & (F.abs(number) < float("inf")), number)


def whole_number(text: Column) -> Column:
    """Parse a JSON number in any notation as an exact 64-bit integer; null if invalid, fractional or out of range.

    The digits are checked as a string, because any numeric type would round away a sufficiently long fraction.
    """
    sign, integer_part, fractional_part, exponent = (
        regexp_extract(text, _JSON_NUMBER, group) for group in range(1, 5)
    )
    digits = rtrim(concat(integer_part, fractional_part), lit("0"))
    power = when(exponent == "", 0).otherwise(exponent.try_cast("int")).cast("bigint")
    trailing_zeros = power + length(integer_part) - length(digits)
    expanded = when(
        trailing_zeros.between(0, 18),
        concat(sign, digits, repeat(lit("0"), trailing_zeros.cast("int"))),
    )
    return when(text.rlike(_JSON_ZERO), 0).otherwise(expanded.try_cast("bigint"))


def quote_numbers(body: Column) -> Column:
    """Quote the numeric literals in a JSON string so that parsing preserves their exact digits."""
    skip_pattern = r"""(?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+"""
    number_pattern = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
    return regexp_replace(
        body, rf"\G({skip_pattern})({number_pattern})(?=[ \t\r\n]*+[,}}\]])", '$1"$2"'
    )


def split_csv_records(text: Column) -> Column:
    """Split CSV text into records, including the header. Drop the byte-order mark, line endings and empty lines."""
    return regexp_extract_all(
        regexp_replace(text, r"\A\x{FEFF}", ""), lit(_CSV_RECORD), 0
    )


def split_csv_fields(record: Column) -> Column:
    """Split a CSV record into fields, preserving their quotes."""
    return regexp_extract_all(concat(lit(","), record), lit(f",({_CSV_FIELD})"), 1)


def csv_value(field: Column) -> Column:
    """Return the unquoted value of a CSV field, or null if it is empty."""
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"') & field.endswith('"'), unquoted)
        .otherwise(field)
    )
