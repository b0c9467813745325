import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from orderlens.llm import sketches
from orderlens.llm.shingles import Shingler
from orderlens.llm.texts import split_long_text
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sort_rows,
    documents,
    make_edge_case_rows,
    generate_text,
)

SHINGLER = Shingler(sketches.SHINGLE_WORDS)


def estimate_overlap(spark, pairs, size=sketches.SKETCH_SIZE):
    pairs_df = documents(
        spark,
        [(n, *pair) for n, pair in enumerate(pairs)],
        "doc_id INT, left STRING, right STRING",
    )
    a, b = col("left_sketch"), col("right_sketch")
    metrics = [
        sketches.estimate_jaccard(a, b, size),
        sketches.containment(a, b, size),
        sketches.estimate_distinct_shingles(a, size),
    ]
    return (
        sketches.sketch_texts(pairs_df, ["left", "right"], size=size)
        .orderBy("doc_id")
        .select(metrics)
        .collect()
    )


def exact_overlap(left, right):
    a = SHINGLER.shingles(left or "")
    b = SHINGLER.shingles(right or "")
    return (
        len(a & b) / len(a | b) if a | b else 1.0,
        len(a & b) / len(a) if a else 1.0,
        len(a),
    )


@given(
    st.lists(st.text("ab A,\né字😀", max_size=40) | st.text(), min_size=1, max_size=5)
)
@settings(max_examples=300, deadline=None, database=None)
def test_hashes_map_one_to_one_to_shingles_regardless_of_batch_position(texts):
    hashes, offsets = SHINGLER.hashes(texts)
    hashes_per_text = [part.tolist() for part in np.split(hashes, offsets[1:-1])]
    for text, text_hashes in zip(texts, hashes_per_text, strict=True):
        assert (
            text_hashes
            == sorted(set(text_hashes))
            == SHINGLER.hashes([text])[0].tolist()
        )
        assert len(text_hashes) == len(SHINGLER.shingles(text))
        assert len(set(text_hashes) & set(hashes_per_text[0])) == len(
            SHINGLER.shingles(text) & SHINGLER.shingles(texts[0])
        )


def test_sketch_contains_bottom_k_hashes_of_full_text(spark):
    sketches_df = sketches.sketch_texts(documents(spark, make_edge_case_rows())).select(
        "doc_id", sketches.to_hex(col("text_sketch"))
    )
    bottom_k = [
        (doc_id, SHINGLER.hashes([text or ""])[0][: sketches.SKETCH_SIZE].tolist())
        for doc_id, text in make_edge_case_rows()
    ]
    assert sort_rows(sketches_df.collect()) == sort_rows(
        (doc_id, "".join(f"{hash_value:016x}" for hash_value in hashes))
        for doc_id, hashes in bottom_k
    )


def test_segmented_hashing_preserves_shingles_across_segment_boundaries():
    text = generate_text(4, 250_000)
    assert len(split_long_text(text)) > 2
    assert np.array_equal(SHINGLER.hashes([text])[0], SHINGLER.hashes([text, ""])[0])


def test_estimates_are_exact_for_short_texts(spark):
    text = generate_text(0, 50)
    pairs = [
        (None, ""),
        (None, text),
        (text, None),
        (text, text.upper()),
        (text, f"{text} {generate_text(1, 30)}"),
    ]
    pairs += list(zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS, strict=True))
    assert list(map(tuple, estimate_overlap(spark, pairs))) == [
        exact_overlap(*pair) for pair in pairs
    ]


def test_estimates_are_accurate_and_unbiased_for_long_texts(spark):
    shared_texts = [generate_text(n, 100 * n) for n in range(60)]
    pairs = [
        (
            f"{text} {generate_text(100 + n, 1500)}",
            f"{generate_text(200 + n, 3000)} {text}",
        )
        for n, text in enumerate(shared_texts)
    ]
    estimates = np.array(estimate_overlap(spark, pairs, size=256))
    exact = np.array([exact_overlap(*pair) for pair in pairs])
    errors = np.column_stack(
        (estimates[:, :2] - exact[:, :2], estimates[:, 2] / exact[:, 2] - 1)
    )
    assert (abs(errors[:, 1:]).max(axis=0) < [0.16, 0.22]).all()
    assert errors.mean(axis=0) == pytest.approx([0, 0, 0], abs=0.025)
    # Upper bound on the standard error of a proportion estimated from 256 samples.
    assert np.sqrt(np.mean(errors[:, 0] ** 2)) < 0.5 / np.sqrt(256)

    for pair, estimate in zip(pairs, estimates[:, 0], strict=True):
        a, b = (SHINGLER.hashes([text])[0] for text in pair)
        a, b = (set(hashes[hashes <= min(a[255], b[255])]) for hashes in (a, b))
        assert estimate == len(a & b) / len(a | b)


def test_merged_partial_sketches_match_full_text_sketch(spark, as_if_large):
    words = generate_text(3, 5000).split()
    parts = [(1, " ".join(words[start : start + 54])) for start in range(0, 4990, 50)]
    partial_sketches_df = sketches.sketch_texts(
        documents(spark, [*parts, *parts, (2, None), (None, "a text without an id")])
    )
    expected_df = sketches.sketch_texts(
        documents(
            spark, [(1, " ".join(words)), (2, ""), (None, "a text without an id")]
        )
    )
    assert sort_rows(
        sketches.merge_sketches_by_group(
            partial_sketches_df, ["doc_id"], "text_sketch"
        ).collect()
    ) == sort_rows(expected_df.collect())

    halves_df = documents(
        spark,
        [(" ".join(words[:2004]), " ".join(words[2000:]))],
        "left STRING, right STRING",
    )
    sketches_df = sketches.sketch_texts(halves_df, ["left", "right"], keep=[])
    assert (
        sketches_df.select(sketches.merge(sketches_df[0], sketches_df[1])).first()[0]
        == expected_df.where("doc_id = 1").first().text_sketch
    )


def test_handles_null_sketches_and_empty_tables(spark):
    null_sketch = lit(None).cast("array<bigint>")
    sketch = lit([1, 2]).cast("array<bigint>")
    metrics = [
        sketches.estimate_jaccard(null_sketch, sketch),
        sketches.containment(sketch, null_sketch),
    ]
    assert tuple(
        spark.range(1)
        .select(*metrics, sketches.estimate_distinct_shingles(null_sketch))
        .first()
    ) == (None, None, None)
    assert sketches.sketch_texts(documents(spark, [])).collect() == []
