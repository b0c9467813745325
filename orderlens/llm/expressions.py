"""Column expression helpers for operators that use only built-in Spark SQL functions."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    call_function,
    coalesce,
    from_json,
    get,
    length,
    lit,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    substr,
    transform,
)

_BLOCK_BITS = 8


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark does no subexpression elimination inside lambdas."""
    return transform(array(value), lambda bound: body(bound))[0]


def nested_literal(value: object, data_type: str) -> Column:
    """Convert a nested Python value to a single literal column."""
    return from_json(lit(json.dumps(value)), data_type)


def prefix_sums(numbers: Column) -> Column:
    """Compute the inclusive prefix sums of an integer array with an O(n log n) stride-doubling scan."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc, lambda value, i: value + coalesce(get(acc, i - stride), lit(0))
        )

    def scan(values: Column) -> Column:
        steps = sequence(lit(0), length(F.bin(size(values))) - 1)
        strides = transform(
            steps, lambda step: call_function("shiftleft", lit(1), step)
        )
        return aggregate(strides, values, scan_step)

    return let(numbers.cast("array<int>"), scan)


def extract_substrings(text: Column, spans: Column) -> Column:
    """Extract the substring for each ``[start, end)`` span of code points. ``end`` may exceed the text length.

    A substring call takes time linear in its offset, so the text is split into short blocks once and each substring is
    read from only the blocks it overlaps.
    """

    def extract_span(blocks: Column, span: Column) -> Column:
        first = shiftright(span.start, _BLOCK_BITS)
        last = shiftright(span.end, _BLOCK_BITS)
        covering_text = array_join(F.slice(blocks, first + 1, last - first + 1), "")
        return substr(
            covering_text, span.start % 2**_BLOCK_BITS + 1, span.end - span.start
        )

    text_blocks = regexp_extract_all(text, lit(f"(?s).{{1,{2**_BLOCK_BITS}}}"), 0)
    return let(
        text_blocks,
        lambda blocks: transform(spans, lambda span: extract_span(blocks, span)),
    )
