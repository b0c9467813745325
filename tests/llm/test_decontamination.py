import re
from types import SimpleNamespace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Row

from orderlens.llm import decontamination, queries
from orderlens.llm.decontamination import Search
from orderlens.llm.shingles import HASH_BITS, Shingler
from tests.llm.corpus import sort_rows, documents, make_edge_case_rows, generate_text
from tests.support import data_folder

BENCHMARK_ITEMS = [(n, generate_text(1000 + n, 6 + 7 * n)) for n in range(30)]

# The shared instruction prefix makes up between a quarter and nearly all of each item.
INSTRUCTIONS = generate_text(2000, 25)
ITEMS_WITH_INSTRUCTIONS = [
    (n, f"{INSTRUCTIONS} {generate_text(2001 + n, 1 + n)}") for n in range(80)
]


def reference_shingles(text: str | None) -> set:
    words = re.findall(r"[^\W_]+", (text or "").casefold())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def reference_matches(text: str | None, items, threshold: float = 0.8) -> list[tuple]:
    doc_shingles = reference_shingles(text)
    containment_scores = [
        (item_id, len(shingles & doc_shingles) / len(shingles))
        for item_id, item in set(items)
        if (shingles := reference_shingles(item))
    ]
    return sorted(
        (match for match in containment_scores if match[1] >= threshold),
        key=lambda match: (-match[1], match[0]),
    )


def make_contaminated_rows() -> list[tuple]:
    """Build documents of widely varying size containing verbatim, reformatted, truncated or multiple items."""
    rows = []
    for item_id, item in BENCHMARK_ITEMS:
        words = item.split()
        filler = generate_text(item_id, 10 ** (1 + item_id % 4))
        for variant, passage in enumerate(
            [item, " -- ".join(words).upper(), " ".join(words[: len(words) * 6 // 7])]
        ):
            rows.append(
                (1000 + 10 * item_id + variant, f"{filler} {passage} {filler[:99]}")
            )
        rows.append(
            (1009 + 10 * item_id, f"{filler} {' '.join(words[: len(words) // 2])}")
        )
    return [
        *rows,
        rows[0],
        (None, BENCHMARK_ITEMS[3][1]),
        (3, " ".join(item for _, item in BENCHMARK_ITEMS)),
    ]


def benchmark(spark, items):
    return documents(spark, items, "item_id BIGINT, text STRING")


@pytest.mark.parametrize("search", [Search(), Search(threshold=0.4, block_bytes=9000)])
def test_find_leaks_matches_brute_force(spark, search):
    rows = make_edge_case_rows() + make_contaminated_rows()
    items = [
        *BENCHMARK_ITEMS,
        BENCHMARK_ITEMS[0],
        (77, BENCHMARK_ITEMS[1][1]),
        (78, None),
        (79, ""),
        (None, "two words"),
        (81, "th"),
    ]
    result = decontamination.find_leaks(
        documents(spark, rows), benchmark(spark, items), search
    ).collect()
    expected = [
        (doc_id, reference_matches(text, items, search.threshold))
        for doc_id, text in rows
    ]
    assert sort_rows(
        (*row[:3], list(map(tuple, row.matches))) for row in result
    ) == sort_rows(
        (doc_id, matches[0][1], matches[0][0], matches)
        for doc_id, matches in expected
        if matches
    )


@pytest.mark.parametrize("large", [False, True])
def test_removes_only_contaminated_rows(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    docs_df = documents(spark, make_edge_case_rows() + make_contaminated_rows())
    clean_df = decontamination.decontaminate(docs_df, benchmark(spark, BENCHMARK_ITEMS))
    assert clean_df.columns == docs_df.columns
    assert sort_rows(clean_df.collect()) == sort_rows(
        row
        for row in docs_df.collect()
        if not reference_matches(row.text, BENCHMARK_ITEMS)
    )


def test_detects_items_with_shared_instructions_at_threshold(spark):
    rows = [
        (
            100 * item_id + num_dropped,
            f"{generate_text(item_id, 10 ** (item_id % 4))} {' '.join(item.split()[: len(item.split()) - num_dropped])} the end",
        )
        for item_id, item in ITEMS_WITH_INSTRUCTIONS
        for num_dropped in ((len(item.split()) - 4) // 5 + offset for offset in (0, 1))
    ]
    result = decontamination.find_leaks(
        documents(spark, rows), benchmark(spark, ITEMS_WITH_INSTRUCTIONS)
    ).collect()
    expected = {
        doc_id: matches
        for doc_id, text in rows
        if (matches := reference_matches(text, ITEMS_WITH_INSTRUCTIONS))
    }
    assert any(
        containment == 0.8
        for matches in expected.values()
        for _, containment in matches
    )
    assert {row.doc_id: list(map(tuple, row.matches)) for row in result} == expected


def test_shared_instructions_produce_no_false_positive_candidates():
    shingler = Shingler(5)
    text = f"{generate_text(1, 200)} {INSTRUCTIONS} the end"
    index = decontamination._build_index(
        [Row(item_id=item_id, text=item) for item_id, item in ITEMS_WITH_INSTRUCTIONS],
        shingler,
        Search(),
    )
    candidates = decontamination._Matcher(
        SimpleNamespace(value=index), shingler, Search()
    )._candidates([text])
    assert candidates == {
        0: {item_id for item_id, _ in reference_matches(text, ITEMS_WITH_INSTRUCTIONS)}
    }


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        decontamination.find_leaks(
            documents(spark, []), benchmark(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
    assert decontamination.decontaminate(
        documents(spark, BENCHMARK_ITEMS), benchmark(spark, [])
    ).count() == len(BENCHMARK_ITEMS)


def test_signature_level_increases_with_document_size_and_decreases_with_item_size():
    assert Search().level(4, 8) + 6 == Search().level(4, 14)
    assert Search().level(8, 14) < 14 < Search().level(1, 14)


@given(st.sets(st.integers(0, 2**HASH_BITS - 1), min_size=1), st.integers(0, HASH_BITS))
@settings(deadline=None, database=None)
def test_first_levels_identifies_bin_minima_at_every_level(values, level):
    hashes = np.array(sorted(values))
    shift = HASH_BITS - level
    minima = {
        min(other for other in values if other >> shift == value >> shift)
        for value in values
    }
    assert (
        set(
            hashes[
                decontamination._first_levels(hashes, np.array([0, len(hashes)]))
                <= level
            ].tolist()
        )
        == minima
    )


def test_leak_report_matches_brute_force(spark):
    folder = data_folder("sf0.01")
    items = list(map(tuple, queries.read_table(spark, folder, "benchmark").collect()))
    expected = [
        (doc.doc_id, reference_matches(doc.text, items))
        for doc in queries.read_table(spark, folder).collect()
    ]
    result = (
        queries.benchmark_leaks(spark, folder).select("doc_id", "item_ids").collect()
    )
    assert result
    assert sort_rows(result) == sort_rows(
        (doc_id, ",".join(str(item_id) for item_id, _ in matches))
        for doc_id, matches in expected
        if matches
    )
