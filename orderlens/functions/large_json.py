"""Pruning of JSON objects that exceed Spark's parser limits, such as 1,000 nesting levels or 50,000-character keys."""

import json
import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_count,
    when,
)

# Input below these thresholds can only hit the parser's number length limit, which is avoided by quoting numbers.
_LENGTH_THRESHOLD = 45_000
_BRACKET_THRESHOLD = 900

_TOKEN_PATTERN = re.compile(
    r"""[ \t\r\n]*+(?: (?P<string> "(?: [^"\\\x00-\x1f]++ | \\["\\/bfnrt] | \\u[0-9a-fA-F]{4} )*+" )
                    | (?P<scalar> -?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)? | true | false | null )
                    | (?P<mark> . ) )""",
    re.VERBOSE | re.DOTALL,
)
_VALUE_START_TOKENS = frozenset({"string", "scalar", "{", "["})


def prune_large_json(body: Column, field_names: Sequence[str]) -> Column:
    """Prune a body that may be too deep or too long for Spark to the given top-level fields; null for other bodies.

    An oversized body that is not exactly one strictly valid JSON object becomes an empty string.
    """
    selected_keys = frozenset(field_names)

    @arrow_udf("string")
    def trim_large_json(bodies: pa.Array) -> pa.Array:
        return pa.array(
            [
                text and _prune_json(text, selected_keys)
                for text in bodies.to_numpy(zero_copy_only=False)
            ],
            pa.string(),
        )

    size_bytes = octet_length(body)
    is_deep = (size_bytes >= _BRACKET_THRESHOLD) & (
        regexp_count(body, lit(r"[\[{]")) >= _BRACKET_THRESHOLD
    )
    return trim_large_json(
        when((size_bytes >= _LENGTH_THRESHOLD) | is_deep, make_valid_utf8(body))
    )


def _prune_json(text: str, selected_keys: frozenset[str]) -> str:
    """Validate JSON without recursion and keep the selected top-level keys. Array and object values become null."""
    bracket_stack = []
    expected_types = {"{"}
    key = None
    fields = {}
    for match in _TOKEN_PATTERN.finditer(text.rstrip(" \t\r\n")):
        token = match[match.lastgroup]
        token_type = token if match.lastgroup == "mark" else match.lastgroup
        if token_type == "string" and "name" in expected_types:
            key, expected_types = json.loads(token), {":"}
            continue
        if token_type not in expected_types:
            return ""
        if (
            token_type in _VALUE_START_TOKENS
            and len(bracket_stack) == 1
            and key in selected_keys
        ):
            fields[key] = token if match.lastgroup != "mark" else "null"

        if token_type in ("{", "["):
            bracket_stack.append("}" if token_type == "{" else "]")
            expected_types = (
                {"name", "}"} if token_type == "{" else _VALUE_START_TOKENS | {"]"}
            )
        elif token_type in (":", ","):
            expected_types = (
                {"name"}
                if (token_type, bracket_stack[-1]) == (",", "}")
                else _VALUE_START_TOKENS
            )
        else:
            if token_type == bracket_stack[-1]:
                bracket_stack.pop()
            expected_types = {",", bracket_stack[-1]} if bracket_stack else set()
    return (
        ""
        if expected_types
        else "{" + ",".join(f'"{name}":{value}' for name, value in fields.items()) + "}"
    )
