"""Derive the trigrams that a text must contain to match a regular expression (based on Cox, 2012).

Trigrams are lowercase printable ASCII, so a query is valid whether or not the regex is case-sensitive. The analysis
is conservative: it may produce false positives, but never false negatives.
"""

import re
import warnings
from collections.abc import Iterable
from dataclasses import dataclass
from re import _constants as codes
from re import _parser

# An expression is expanded into literals only if it matches at most this many strings.
_MAX_STRINGS = 16

_REPEATS = (codes.MAX_REPEAT, codes.MIN_REPEAT, codes.POSSESSIVE_REPEAT)
_ZERO_WIDTH = (codes.AT, codes.ASSERT, codes.ASSERT_NOT)

# Java can nest and intersect character classes and ignore whitespace in them, where Python sees literal characters.
_INCOMPATIBLE_SYNTAX = re.compile(r"\[(?:[^\]\\]|\\.)*(?:\[|&&)|\[\^?\]|\(\?[a-z]*x")


@dataclass(frozen=True)
class AllOf:
    terms: frozenset


@dataclass(frozen=True)
class AnyOf:
    terms: frozenset


Query = str | AllOf | AnyOf

# This query matches every text, so a rule that compiles to it cannot use the index.
MATCH_ALL = AllOf(frozenset())


def trigram_query(pattern: str) -> Query:
    """Build the query for a Java regex. Returns ``MATCH_ALL`` for syntax that Python lacks or parses differently."""
    if _INCOMPATIBLE_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        with warnings.catch_warnings(action="error"):
            return _query_for_sequence(_parser.parse(pattern))
    except (re.error, FutureWarning):
        return MATCH_ALL


def trigrams_of(query: Query) -> set[str]:
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(trigrams_of, query.terms))
    )


def _query_for_sequence(items: Iterable[tuple]) -> Query:
    """Greedily expand consecutive items into small sets of strings, and require one string from each set."""
    terms, prefixes = [], {""}
    for item in items:
        strings = _expand_item(item)
        extended = _cross_concat(prefixes, strings)
        if extended is None:
            terms += [_query_for_strings(prefixes), _query_for_item(item)]
        prefixes = extended or strings or {""}
    return _combine(AllOf, [*terms, _query_for_strings(prefixes)])


def _query_for_item(item: tuple) -> Query:
    opcode, value = item
    if opcode is codes.SUBPATTERN:
        return _query_for_sequence(value[-1])
    if opcode is codes.BRANCH:
        return _combine(AnyOf, map(_query_for_sequence, value[1]))
    if opcode in _REPEATS:
        return _query_for_sequence(list(value[2]) * min(value[0], 3))
    return MATCH_ALL


def _expand_item(item: tuple) -> set[str] | None:
    """Return all strings an item matches, or ``None`` if they are too many or not printable ASCII literals."""
    opcode, value = item
    if opcode in _ZERO_WIDTH:
        return {""}
    if opcode is codes.LITERAL:
        return {chr(value).lower()} if 0x20 <= value < 0x7F else None
    if opcode is codes.RANGE:
        return _union(
            _expand_item((codes.LITERAL, code_point))
            for code_point in range(value[0], value[1] + 1)
        )
    if opcode is codes.IN:
        return _union(map(_expand_item, value))
    if opcode is codes.SUBPATTERN:
        return _expand_sequence(value[-1])
    if opcode is codes.BRANCH:
        return _union(map(_expand_sequence, value[1]))
    if opcode in _REPEATS and value[1] <= _MAX_STRINGS:
        return _union(
            _expand_sequence(list(value[2]) * count)
            for count in range(value[0], value[1] + 1)
        )
    return None


def _expand_sequence(items: Iterable[tuple]) -> set[str] | None:
    strings = {""}
    for item in items:
        strings = _cross_concat(strings, _expand_item(item))
    return strings


def _cross_concat(
    prefixes: set[str] | None, suffixes: set[str] | None
) -> set[str] | None:
    if (
        prefixes is None
        or suffixes is None
        or len(prefixes) * len(suffixes) > _MAX_STRINGS
    ):
        return None
    return {prefix + suffix for prefix in prefixes for suffix in suffixes}


def _union(alternatives: Iterable[set[str] | None]) -> set[str] | None:
    strings = set()
    for alternative in alternatives:
        if alternative is None or len(strings := strings | alternative) > _MAX_STRINGS:
            return None
    return strings


def _query_for_strings(strings: set[str]) -> Query:
    """Build a query requiring all trigrams of at least one string. A string that contains another is redundant."""
    minimal = [
        text for text in strings if not any(other in text for other in strings - {text})
    ]
    return _combine(
        AnyOf,
        (
            _combine(AllOf, (text[i : i + 3] for i in range(len(text) - 2)))
            for text in minimal
        ),
    )


def _combine(operator: type, queries: Iterable[Query]) -> Query:
    terms = frozenset(
        term
        for query in queries
        for term in (query.terms if isinstance(query, operator) else [query])
    )
    if MATCH_ALL in terms:
        return MATCH_ALL
    return next(iter(terms)) if len(terms) == 1 else operator(terms)
