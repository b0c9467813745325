import random
import re
from itertools import combinations

import pytest
import xxhash

from orderlens.llm import queries, simhash
from orderlens.llm.components import connected_components
from orderlens.runtime import materialize, create_small_dataframe
from tests.llm.corpus import sort_rows, documents, make_edge_case_rows, generate_text
from tests.support import data_folder

ALL_BITS = 2**64 - 1


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(hash_value >> bit & 1 for hash_value in hashes) > len(hashes)
    )


def reference_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(
                    components[a] | components[b], components[a] | components[b]
                )
            )
    return components


def reference_pairs(fingerprints, max_distance: int) -> set:
    return {
        (a, b)
        for a, b in combinations(sorted(set(fingerprints)), 2)
        if ((a ^ b) & ALL_BITS).bit_count() <= max_distance
    }


def reference_groups(rows) -> list[tuple]:
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    components = reference_components(fingerprints, reference_pairs(fingerprints, 2))
    member_ids = [
        [
            doc_id
            for (doc_id, _), other in zip(rows, fingerprints, strict=True)
            if other in components[fingerprint]
        ]
        for fingerprint in fingerprints
    ]
    return [
        (
            doc_id,
            fingerprint,
            min(
                (member_id for member_id in ids if member_id is not None), default=None
            ),
            len(ids),
        )
        for (doc_id, _), fingerprint, ids in zip(
            rows, fingerprints, member_ids, strict=True
        )
    ]


def make_corpus_with_duplicates() -> list[tuple]:
    original = generate_text(7, 900)
    rows = (
        make_edge_case_rows()
        + [(100 + n, generate_text(100 + n, 40)) for n in range(150)]
        + [(None, generate_text(9, 30))]
    )
    rows += [(300 + n, original) for n in range(120)]
    return rows + [(500 + n, f"{original} {generate_text(n, 6)}") for n in range(80)]


@pytest.mark.parametrize(
    ("distance", "bucket_limit"),
    [(0, 64), (1, 2), (2, 64), (2, 3), (2, 0), (3, 5), (4, 20)],
)
def test_finds_exactly_the_pairs_within_hamming_distance(
    spark, as_if_large, distance, bucket_limit
):
    rng = random.Random(distance)
    centres = [0, ALL_BITS, *(rng.getrandbits(64) for _ in range(4))]
    fingerprints = {
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 3)))
        for centre in centres * 60
    }
    # These fingerprints collide on one segment, but most have a large Hamming distance in the other.
    fingerprints |= {rng.getrandbits(14) << 50 | 12345 for _ in range(200)}
    fingerprints = [value - (value >> 63 << 64) for value in fingerprints]
    fingerprints_df = materialize(
        create_small_dataframe(spark, zip(fingerprints), "fingerprint BIGINT")
    )
    actual = {
        tuple(sorted(pair))
        for pair in simhash.find_near_duplicate_pairs(
            fingerprints_df, distance, bucket_limit
        ).collect()
    }
    assert actual == reference_pairs(fingerprints, distance)


def test_connected_components_of_long_chain_star_and_isolated_pairs(spark, as_if_large):
    edges = [(n, n + 1) for n in range(200)] + [(-1, 1000 + n) for n in range(500)]
    edges += [(5000, 5001), (5001, 5000), (7, 7)]
    labels = dict(
        connected_components(
            create_small_dataframe(spark, edges, "a BIGINT, b BIGINT")
        ).collect()
    )
    expected = reference_components({node for edge in edges for node in edge}, edges)
    assert {
        node: {other for other in labels if labels[other] == label}
        for node, label in labels.items()
    } == expected


def test_near_duplicate_groups_match_brute_force_comparison(spark, as_if_large):
    rows = make_corpus_with_duplicates()
    actual = simhash.near_duplicate_groups(documents(spark, rows)).collect()
    assert sort_rows(
        (doc_id, fingerprint & ALL_BITS, *rest) for doc_id, fingerprint, *rest in actual
    ) == sort_rows(reference_groups(rows))
    assert len({row.fingerprint for row in actual if row.component_id == 300}) > 10


@pytest.mark.parametrize("large", [False, True])
def test_deduplicate_keeps_one_row_per_group_and_preserves_columns(
    spark, request, large
):
    if large:
        request.getfixturevalue("as_if_large")
    rows = make_corpus_with_duplicates()
    docs = documents(spark, rows)
    deduplicated_df = simhash.deduplicate(docs)
    representatives = {
        row
        for row, (doc_id, _, min_doc_id, _) in zip(
            rows, reference_groups(rows), strict=True
        )
        if doc_id == min_doc_id
    }
    assert deduplicated_df.columns == docs.columns
    assert sort_rows(deduplicated_df.collect()) == sort_rows(
        {row for row in docs.collect() if row[:2] in representatives}
    )


def test_empty_corpus_returns_no_groups(spark):
    assert simhash.near_duplicate_groups(documents(spark, [])).collect() == []


def test_report_matches_brute_force_comparison(spark):
    data_dir = data_folder("sf0.001")
    expected = reference_groups(
        queries.read_table(spark, data_dir).select("doc_id", "text").collect()
    )
    actual = queries.near_duplicate_groups(spark, data_dir).collect()
    assert sort_rows(actual) == sort_rows(
        (doc_id, f"{fingerprint:016x}", *rest)
        for doc_id, fingerprint, *rest in expected
    )
