import base64
import json
import math
from fractions import Fraction
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from orderlens.llm import queries, token_counts, word_cache
from orderlens.llm.vocabularies import (
    RANK_FILE_PATTERN,
    Vocabulary,
    resolve_tokenizer_path,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sort_rows,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import data_folder

TRICKY_TEXT = (
    st.text(" \n\r\t,.-~'sSa1é\u0301\xa0\u2003\u3000\x85\x1c字😀▁")
    | st.text()
    | st.sampled_from(EDGE_CASE_TEXTS[1:])
)


def load_reference_encoder(path: str):
    if path.endswith(".json"):
        tokenizer = Tokenizer.from_file(path)
        return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, Path(path).read_bytes().splitlines())
    }
    encoding = tiktoken.Encoding(
        "plain", pat_str=RANK_FILE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "byte_bpe_50k.tiktoken", "word_bpe_49k.json"]
)
def test_per_word_encoding_matches_reference_tokenizer(spark, name):
    encoder = Vocabulary(spark, resolve_tokenizer_path(name)).encoder
    reference_encode = load_reference_encoder(resolve_tokenizer_path(name))

    @given(st.lists(TRICKY_TEXT))
    @settings(max_examples=200, deadline=None, database=None)
    def assert_matches_reference(texts):
        assert encoder.encode(pa.array(["sliced off", *texts])[1:]).to_pylist() == list(
            map(reference_encode, texts)
        )

    assert_matches_reference()
    edge_cases = [
        "a ~ b ~~ ~",
        "x <|ENDOFTEXT|> <|endoftext|>\nWord 'S J\u030c",
        generate_text(0, 3000).title(),
    ]
    assert encoder.encode(pa.array(edge_cases)).to_pylist() == list(
        map(reference_encode, edge_cases)
    )


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding(spark, tmp_path):
    config = json.loads(Path(resolve_tokenizer_path("byte_bpe_50k.json")).read_text())
    config["pre_tokenizer"] = {
        "type": "ByteLevel",
        "add_prefix_space": True,
        "trim_offsets": True,
        "use_regex": True,
    }
    path = tmp_path / "prefixed.json"
    path.write_text(json.dumps(config))
    encoded = Vocabulary(spark, path.as_uri()).encoder.encode(
        pa.array(EDGE_CASE_TEXTS[1:])
    )
    assert encoded.to_pylist() == list(
        map(load_reference_encoder(str(path)), EDGE_CASE_TEXTS[1:])
    )


def test_word_cache_size_is_bounded(monkeypatch):
    monkeypatch.setattr(word_cache, "_WORDS_PER_CALL", 10)
    cache = word_cache.WordCache(
        lambda words: [list(word.encode()) for word in words], word_cache.cut_words, 200
    )
    for text in (generate_text(seed, 2000) for seed in range(3)):
        assert bytes(cache.encode(pa.array([text])).to_pylist()[0]).decode() == text
    assert len(cache._known) <= 210


def test_grouping_columns_do_not_collide_with_intermediate_columns(spark):
    rows = [(1, "one", "a"), (2, None, "a"), (3, "one", None)]
    docs = documents(spark, rows, "doc_id BIGINT, text STRING, tokens STRING")
    group_cols = ["tokens", "text"]
    lengths_df = token_counts.length_table(
        docs, resolve_tokenizer_path(queries.COUNTING_TOKENIZER), group_cols
    )
    expected = [("a", "one", 1, 1, 1), ("a", None, 1, 0, 0), (None, "one", 1, 1, 1)]
    assert sort_rows(
        token_counts.length_totals(lengths_df, group_cols).collect()
    ) == sort_rows(expected)


def test_computes_totals_quantiles_and_truncated_totals_from_suffix_sums(spark):
    rows = [
        (doc_id, text, (None, "web", "web")[i % 3])
        for i, (doc_id, text) in enumerate(make_edge_case_rows())
    ]
    rows += [(i, "a " * i, "even") for i in range(100)]
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    group_cols = ["source"]
    encode = load_reference_encoder(path)
    lengths_by_source = {
        source: sorted(len(encode(row[1])) for row in rows if row[2] == source)
        for source in (None, "web", "even")
    }
    lengths_df = token_counts.length_table(
        documents(spark, rows, "doc_id BIGINT, text STRING, source STRING"),
        path,
        group_cols,
    )

    assert sort_rows(
        lengths_df.select(
            *group_cols, "n_tokens", "documents", "truncated_tokens"
        ).collect()
    ) == sort_rows(
        (source, n, lengths.count(n), sum(min(length, n) for length in lengths))
        for source, lengths in lengths_by_source.items()
        for n in set(lengths)
    )
    assert sort_rows(
        token_counts.length_totals(lengths_df, group_cols).collect()
    ) == sort_rows(
        (source, len(lengths), sum(lengths), lengths[-1])
        for source, lengths in lengths_by_source.items()
    )
    quantiles = [0.0, 0.07, 0.5, 0.99, 1.0]
    limits = [0, 1, 7, 64, 10**10]
    assert sort_rows(
        token_counts.length_quantiles(lengths_df, quantiles, group_cols).collect()
    ) == sort_rows(
        (
            source,
            quantile,
            lengths[max(math.ceil(Fraction(str(quantile)) * len(lengths)), 1) - 1],
        )
        for source, lengths in lengths_by_source.items()
        for quantile in quantiles
    )
    assert sort_rows(
        token_counts.truncated_totals(lengths_df, limits, group_cols).collect()
    ) == sort_rows(
        (
            source,
            limit,
            sum(n > limit for n in lengths),
            sum(min(n, limit) for n in lengths),
            sum(max(n - limit, 0) for n in lengths),
        )
        for source, lengths in lengths_by_source.items()
        for limit in limits
    )


def test_empty_corpus_returns_no_lengths(spark):
    lengths_df = token_counts.length_table(
        documents(spark, []), resolve_tokenizer_path("byte_bpe_50k.json")
    )
    assert (
        lengths_df.collect()
        == token_counts.truncated_totals(lengths_df, [8]).collect()
        == []
    )


def test_report_token_counts_match_reference_tokenizer(spark):
    encode = load_reference_encoder(resolve_tokenizer_path(queries.COUNTING_TOKENIZER))
    docs = queries.read_table(spark, data_folder("sf0.001")).collect()
    histogram = queries.token_length_histogram(spark, data_folder("sf0.001")).collect()
    lengths = [row.n_tokens for row in histogram for _ in range(row.documents)]
    assert sorted(lengths) == sorted(len(encode(doc.text)) for doc in docs)
