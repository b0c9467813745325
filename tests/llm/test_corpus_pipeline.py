import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from orderlens.llm.queries import PIECE_MODEL
from orderlens.llm.vocabularies import resolve_tokenizer_path
from orderlens.runtime import materialize, create_small_dataframe
from tests.llm.corpus import documents, make_edge_case_rows, generate_text

DOCUMENT_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
BENCHMARK_ITEM = generate_text(500, 30)
CLEAN_TEXTS = {100 + n: generate_text(100 + n, 20 + 40 * n) for n in range(30)}


def make_corpus(spark, rows):
    return documents(
        spark,
        [(doc_id, text, text and "aa", None, len(text or "")) for doc_id, text in rows],
        DOCUMENT_SCHEMA,
    )


@pytest.fixture
def folder(spark, tmp_path):
    create_small_dataframe(
        spark, [(1, BENCHMARK_ITEM)], "item_id BIGINT, text STRING"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_pipeline_applies_all_stages_and_preserves_clean_documents(spark, folder):
    # The password is a dummy test value.
    dirty_texts = {
        1: "12 34 %%",
        200: CLEAN_TEXTS[120].upper(),
        201: f"{generate_text(7, 300)} {BENCHMARK_ITEM}",
    }
    dirty_texts[202] = f"{generate_text(8, 90)} passwd=madeUp.madeUp"
    make_corpus(spark, (CLEAN_TEXTS | dirty_texts).items()).write.parquet(
        f"{folder}/documents.parquet"
    )
    tokenizer = SentencePieceProcessor(model_file=resolve_tokenizer_path(PIECE_MODEL))
    result = {
        row.doc_id: tokenizer.decode(row.ids)
        for row in corpus_pipeline.run(spark, folder).collect()
    }
    assert result == CLEAN_TEXTS | {202: f"{generate_text(8, 90)} passwd=[SECRET]"}


def test_stages_handle_edge_case_rows_and_preserve_schema(spark, folder, as_if_large):
    docs_df = input_df = make_corpus(
        spark,
        [
            *make_edge_case_rows(),
            *CLEAN_TEXTS.items(),
            (300, f"{generate_text(9, 50)} {'ab12' * 5}"),
        ],
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, folder))
        assert docs_df.schema == input_df.schema
    result = docs_df.collect()
    hex_doc_ids = {
        row.doc_id for row in input_df.where("text RLIKE '[0-9a-f]{16}'").collect()
    }
    assert {row.doc_id for row in set(result) - set(input_df.collect())} == hex_doc_ids
    assert len(result) == len(set(result)) and all(
        row.n_chars == len(row.text) for row in result
    )
    assert {None, *CLEAN_TEXTS} <= {row.doc_id for row in result}
    assert corpus_pipeline.STAGES[-1][1](spark, docs_df, folder).count() == len(result)


@pytest.mark.parametrize(("number", "copies_kept"), [(0, 60), (1, 1), (2, 0), (3, 60)])
def test_stages_handle_heavily_duplicated_row_with_map_column(
    spark, folder, as_if_large, number, copies_kept
):
    # The password is a dummy test value.
    rows = [*CLEAN_TEXTS.items(), *[(7, f"{BENCHMARK_ITEM} passwd=madeUp.madeUp")] * 60]
    docs_df = materialize(
        make_corpus(spark, rows).selectExpr("*", "map('id', doc_id) AS details")
    )
    result = corpus_pipeline.STAGES[number][1](spark, docs_df, folder).collect()
    assert sorted(row.details["id"] for row in result) == [7] * copies_kept + list(
        CLEAN_TEXTS
    )


def test_pipeline_handles_empty_corpus(spark, folder):
    make_corpus(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
