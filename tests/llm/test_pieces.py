import hashlib
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from orderlens.llm import pieces, prefix_table, queries
from orderlens.llm.vocabularies import Vocabulary, resolve_tokenizer_path
from orderlens.runtime import create_small_dataframe
from tests.llm.corpus import sort_rows, documents, make_edge_case_rows
from tests.support import data_folder


@pytest.fixture(scope="module")
def model():
    return resolve_tokenizer_path(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_file=model)


@pytest.fixture(scope="module")
def encoder(spark, model):
    return Vocabulary(spark, model).encoder


@given(
    texts=st.lists(st.text(" \n\r\t,.-=*/;)aelnst1é\xa0字😀▁", max_size=60) | st.text())
)
@settings(max_examples=300, deadline=None, database=None)
def test_prefix_table_encoding_matches_sentencepiece(encoder, library, texts):
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == [
        library.encode(text) for text in texts
    ]


def test_repeated_characters_use_leftmost_tie_breaking(encoder, library):
    texts = [
        template.format(char * n)
        for char in " .-=a\r"
        for n in range(70)
        for template in ("{}", "x{}", "{}y", "x{}y")
    ]
    assert encoder.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_encoding_of_concatenated_pieces_matches_sentencepiece(
    encoder, library, monkeypatch
):
    monkeypatch.setattr(prefix_table, "_MOST_VERDICTS", 20_000)
    rng = random.Random(0)
    vocabulary = [library.id_to_piece(piece_id) for piece_id in range(len(library))]
    texts = [piece + "".join(rng.choices(vocabulary, k=2)) for piece in vocabulary]
    assert encoder.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_encodes_and_decodes_edge_case_rows(spark, model, library):
    docs = documents(spark, make_edge_case_rows())
    encoded = [
        (doc_id, library.encode(text or "")) for doc_id, text in make_edge_case_rows()
    ]
    assert sort_rows(pieces.round_trip(docs, model).collect()) == sort_rows(
        (doc_id, ids, library.decode(ids)) for doc_id, ids in encoded
    )
    decoded_df = pieces.decode(pieces.encode(docs, model), model)
    assert sort_rows(decoded_df.collect()) == sort_rows(
        (doc_id, library.decode(ids)) for doc_id, ids in encoded
    )


def test_invalid_token_ids_decode_to_null(spark, model, library):
    rows = [
        (0, None),
        (1, [5, None]),
        (2, [len(library)]),
        (3, [-1]),
        (4, []),
        (5, [1, 264, 200, 2]),
    ]
    decoded = dict(
        pieces.decode(
            create_small_dataframe(spark, rows, "doc_id INT, ids ARRAY<INT>"), model
        ).collect()
    )
    assert decoded == {
        0: None,
        1: None,
        2: None,
        3: None,
        4: "",
        5: library.decode(rows[5][1]),
    }


def test_empty_corpus_returns_no_rows(spark, model):
    assert pieces.round_trip(documents(spark, []), model).collect() == []


def test_report_checksums_match_sentencepiece(spark, library):
    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    data_dir = data_folder("sf0.01")
    encoded = [
        (doc.doc_id, library.encode(doc.text))
        for doc in queries.read_table(spark, data_dir).collect()
    ]
    assert sort_rows(queries.piece_checksums(spark, data_dir).collect()) == sort_rows(
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(library.decode(ids)))
        for doc_id, ids in encoded
    )
