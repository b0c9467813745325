import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from orderlens.llm import queries, token_shards
from orderlens.llm.grammar import Grammar
from orderlens.llm.vocabularies import resolve_tokenizer_path
from tests.llm.corpus import sort_rows, documents, make_edge_case_rows, generate_text
from tests.support import data_folder


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.SHARD_TOKENIZER))
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        queries.END_ID,
    ]


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()


@given(
    st.lists(st.sampled_from([0, 0, 0, 1, 1, 2, 200_000]), max_size=80),
    st.integers(1, 9),
    st.data(),
)
@settings(max_examples=300, deadline=None, database=None)
def test_deserialized_grammar_expands_any_span_to_original_ids(motif, repeats, data):
    ids = motif * repeats
    grammar = Grammar.from_bytes(Grammar.compress(np.array(ids, np.int32)).to_bytes())
    start, end = (data.draw(st.integers(0, len(ids) + 2)) for _ in range(2))
    assert grammar.expand().tolist() == ids
    assert grammar.expand(start, end).tolist() == ids[start:end]


def test_compression_replaces_more_frequent_of_two_overlapping_pairs():
    ids = [token_id for n in range(6) for token_id in (1, 2, 3, 10 + n)] + [
        token_id for n in range(6) for token_id in (2, 3, 20 + n)
    ]
    grammar = Grammar.compress(np.array(ids))
    assert grammar.alphabet[grammar.rules[0]].tolist() == [2, 3]
    assert grammar.rules[1].tolist() == [0, len(grammar.alphabet)]
    assert grammar.lengths.tolist() == [2, 3]


@pytest.mark.parametrize("motif", [[7], list(range(500))])
def test_repetitive_sequences_compress_well(motif):
    ids = np.resize(motif, 100_000)
    grammar = Grammar.compress(ids)
    assert len(grammar.to_bytes()) < 10_000
    assert (grammar.expand() == ids).all()


def test_grammar_supports_symbols_beyond_16_bit_range():
    ids = np.tile(np.random.default_rng(0).permutation(70_000), 5)
    grammar = Grammar.from_bytes(Grammar.compress(ids).to_bytes())
    assert len(grammar.sequence) < len(ids) / 2
    assert (grammar.expand() == ids).all()


@pytest.mark.usefixtures("as_if_large")
def test_documents_and_spans_round_trip_in_doc_id_order(spark, tmp_path, encode):
    rows = make_edge_case_rows() + [(100 + n, generate_text(n, 50)) for n in range(200)]
    output_dir = str(tmp_path / "tokens")
    docs = documents(spark, rows)
    tokenizer_path = resolve_tokenizer_path(queries.SHARD_TOKENIZER)
    token_shards.write_tokens(
        docs, output_dir, tokenizer_path, queries.END_ID, shard_text_bytes=2000
    )

    stored_rows = sorted(
        token_shards.read_documents(spark, output_dir).collect(),
        key=lambda row: row.start,
    )
    assert sort_rows(
        (row.doc_id, unpack_token_ids(row.ids)) for row in stored_rows
    ) == sort_rows((doc_id, encode(text)) for doc_id, text in rows)
    assert [row.doc_id for row in stored_rows] == sorted(
        (doc_id for doc_id, _ in rows), key=lambda doc_id: (doc_id is None, doc_id)
    )
    assert [row.start + row.n_tokens for row in stored_rows] == np.cumsum(
        [len(row.ids) // 4 for row in stored_rows]
    ).tolist()

    selected_rows = token_shards.read_documents(
        spark, output_dir, [3, 150, 299, 777]
    ).collect()
    assert sort_rows(selected_rows) == sort_rows(
        row for row in stored_rows if row.doc_id in (3, 150, 299)
    )
    token_stream = unpack_token_ids(b"".join(row.ids for row in stored_rows))
    for start, end in [
        (0, 1),
        (len(token_stream) - 5000, len(token_stream) + 9),
        (40, 40),
    ]:
        parts = sorted(token_shards.read_span(spark, output_dir, start, end).collect())
        assert (
            unpack_token_ids(b"".join(part.ids for part in parts))
            == token_stream[start:end]
        )
    with pytest.raises(AnalysisException, match="already exists"):
        token_shards.write_tokens(docs, output_dir, tokenizer_path, queries.END_ID)


@pytest.mark.usefixtures("as_if_large")
def test_heavily_duplicated_row_is_distributed_across_write_tasks(
    spark, tmp_path, encode
):
    rows = sorted(
        [(n, generate_text(n, 9)) for n in range(300)]
        + [(150, generate_text(150, 9))] * 300
    )
    output_dir = str(tmp_path)
    token_shards.write_tokens(
        documents(spark, rows),
        output_dir,
        resolve_tokenizer_path(queries.SHARD_TOKENIZER),
        queries.END_ID,
    )
    stored_rows = (
        token_shards.read_documents(spark, output_dir).orderBy("start").collect()
    )
    assert [(row.doc_id, unpack_token_ids(row.ids)) for row in stored_rows] == [
        (doc_id, encode(text)) for doc_id, text in rows
    ]
    shards_df = spark.read.parquet(f"{output_dir}/shards").selectExpr(
        "part", "size(doc_ids) AS size"
    )
    assert (
        max(size for _, size in shards_df.groupBy("part").sum("size").collect())
        < len(rows) / 3
    )


@pytest.mark.parametrize("rows", [[], [(None, None)]])
def test_writes_empty_corpus_and_single_null_row(spark, tmp_path, rows):
    token_shards.write_tokens(
        documents(spark, rows),
        str(tmp_path),
        resolve_tokenizer_path(queries.SHARD_TOKENIZER),
        9,
    )
    assert sort_rows(token_shards.read_documents(spark, str(tmp_path)).collect()) == [
        (None, 0, 1, b"\x09\0\0\0")
    ] * len(rows)


def test_report_checksums_match_reference_tokenizer(spark, encode):
    data_dir = data_folder("sf0.001")
    expected = []
    start = 0
    for doc in queries.read_table(spark, data_dir).orderBy("doc_id").collect():
        ids = encode(doc.text)
        expected.append(
            (doc.doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        )
        start += len(ids)
    assert sort_rows(
        queries.stored_token_checksums(spark, data_dir).collect()
    ) == sort_rows(expected)
