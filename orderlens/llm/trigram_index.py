"""An inverted index from trigrams to documents, built and queried using only Spark SQL functions.

Posting lists are stored as bitmaps, one per ``block`` of 64 consecutive ids. A trigram that occurs in every document
is thus spread over all blocks instead of being a hot key, and lists are intersected 64 documents at a time.
"""

from collections.abc import Collection, Mapping
from functools import reduce
from itertools import groupby, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_get,
    coalesce,
    col,
    collate,
    collect_list,
    explode,
    explode_outer,
    expr,
    lit,
    lower,
    map_from_entries,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    struct,
)

from orderlens.llm.trigram_queries import AllOf, Query, trigrams_of

_NUM_BANDS = 6


def build_index(docs: DataFrame, trigrams: Collection[str] | None = None) -> DataFrame:
    """Build postings (``trigram``, ``block``, ``bits``) from the lowercased texts. Rows with a null id are skipped.

    A full index can be stored to serve any later query. An index restricted to the ``trigrams`` of known queries
    returns the same results for those queries at a small fraction of the size.
    """
    pattern = (
        "..."
        if trigrams is None
        else _build_trigram_pattern(sorted(trigrams)) or "(?!)"
    )
    # Without a collation, Spark lowercases using the JVM locale, and a Turkish locale maps I to a dotless i.
    lowercased = collate(lower(collate("text", "UNICODE")), "UTF8_BINARY")
    doc_trigrams = array_distinct(
        regexp_extract_all(lowercased, lit(f"(?s)(?=({pattern}))"), 1)
    )
    docs_with_id = docs.where(col("doc_id").isNotNull())
    postings = docs_with_id.select(
        col("doc_id").cast("bigint"), explode_outer(doc_trigrams).alias("trigram")
    )
    blocks = postings.dropna().groupBy(
        "trigram", shiftright("doc_id", 6).alias("block")
    )
    return blocks.agg(expr("bit_or(shiftleft(1L, int(doc_id & 63)))").alias("bits"))


def find_candidates(index: DataFrame, queries: Mapping[str, Query]) -> DataFrame:
    """Return each matching ``doc_id`` and the ``names`` of the queries it satisfies. Queries must require a trigram."""
    query_trigrams = sorted(set().union(*map(trigrams_of, queries.values())))
    postings = map_from_entries(collect_list(struct("trigram", "bits")))
    blocks = (
        index.where(col("trigram").isin(query_trigrams))
        .groupBy("block")
        .agg(postings.alias("postings"))
    )

    results = array(
        *(struct(lit(name), _bitmap(query)) for name, query in queries.items())
    )
    blocks = blocks.select(
        "block",
        results.cast("array<struct<name: string, bits: bigint>>").alias("answers"),
    )
    slots = blocks.withColumn("slot", explode(sequence(lit(0), lit(63))))
    matches = F.filter("answers", lambda result: bit_get(result["bits"], "slot") == 1)
    docs = slots.select(
        (shiftleft("block", 6) + col("slot")).alias("doc_id"),
        matches["name"].alias("names"),
    )
    return docs.where(size("names") > 0)


def _bitmap(query: Query) -> Column:
    if isinstance(query, str):
        return coalesce(col("postings")[query], lit(0))
    combine = Column.bitwiseAND if isinstance(query, AllOf) else Column.bitwiseOR
    return reduce(
        combine,
        map(_bitmap, sorted(query.terms, key=lambda term: sorted(trigrams_of(term)))),
    )


def _build_trigram_pattern(trigrams: list[str]) -> str:
    """Build a regex for sorted trigrams that fails fast at non-matching positions.

    Java tries alternatives sequentially, so the trigrams are split into a few bands. Each band is prefiltered by three
    character classes, one per trigram position, and its alternatives are tried only if all three match.
    """
    bounds = [len(trigrams) * i // _NUM_BANDS for i in range(_NUM_BANDS + 1)]
    branches = []
    for band in (trigrams[start:end] for start, end in pairwise(bounds) if start < end):
        classes = "".join(
            f"[{''.join(map(_escape_char, sorted(set(chars))))}]"
            for chars in zip(*band, strict=True)
        )
        branches.append(f"{classes}(?<={_build_trie_pattern(band)})")
    return "|".join(branches)


def _build_trie_pattern(words: list[str]) -> str:
    """Build a regex for sorted, equal-length words that tests each common prefix only once."""
    branches = [
        _escape_char(first_char) + _build_trie_pattern([word[1:] for word in group])
        for first_char, group in groupby(filter(None, words), key=lambda word: word[0])
    ]
    return f"(?:{'|'.join(branches)})" if len(branches) > 1 else "".join(branches)


def _escape_char(character: str) -> str:
    """Escape ASCII only, as Java measures a lookbehind in code points only if it sees a literal non-BMP character."""
    return rf"\x{ord(character):02x}" if character.isascii() else character
