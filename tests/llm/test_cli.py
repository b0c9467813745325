import numpy as np
import pytest
from tokenizers import Tokenizer

from orderlens.llm import cli
from orderlens.llm.queries import PIECE_MODEL, SHARD_TOKENIZER
from orderlens.llm.vocabularies import resolve_tokenizer_path
from orderlens.runtime import create_small_dataframe
from tests.llm.corpus import generate_text

BENCHMARK_ITEM = generate_text(500, 30)

# The password is a dummy test value.
TEXTS = {
    1: generate_text(1, 80),
    2: generate_text(1, 80),
    3: f"{generate_text(3, 80)} {BENCHMARK_ITEM}",
    4: f"{generate_text(4, 80)} passwd=madeUp.madeUp",
    5: generate_text(5, 80, "é eau ai ou ment ç que le"),
    6: f"{generate_text(6, 80)}.\nThis work is licensed under the GNU General Public License, version 3.",
}


@pytest.fixture
def store(spark, tmp_path):
    def write_table(name: str, rows, schema: str) -> str:
        create_small_dataframe(spark, rows, schema).coalesce(1).write.parquet(
            f"{tmp_path}/{name}"
        )
        return f"{tmp_path}/{name}"

    return write_table


@pytest.fixture
def run(spark, tmp_path, store):
    """Provide a helper that runs a CLI command on the documents or an earlier output and returns its output path."""
    rows = [
        (doc_id, text, "bb" if doc_id == 5 else "aa") for doc_id, text in TEXTS.items()
    ]
    store("docs", rows, "doc_id BIGINT, text STRING, lang STRING")

    def run_command(name: str, *options: str, source: str = "docs") -> str:
        cli.main(
            [
                name,
                "--input",
                f"{tmp_path}/{source}",
                "--output",
                f"{tmp_path}/{name}",
                *options,
            ]
        )
        return f"{tmp_path}/{name}"

    return run_command


def test_filters_can_be_chained(spark, run, store):
    benchmark_path = store(
        "items", [(1, BENCHMARK_ITEM)], "item_id BIGINT, text STRING"
    )
    run("keep-languages", "--languages", "aa")
    run("deduplicate", source="keep-languages")
    run("decontaminate", "--benchmark", benchmark_path, source="deduplicate")
    result_df = spark.read.parquet(run("redact", source="decontaminate")).select(
        "doc_id", "text"
    )
    assert sorted(result_df.collect()) == [
        (1, TEXTS[1]),
        (4, f"{generate_text(4, 80)} passwd=[SECRET]"),
        (6, TEXTS[6]),
    ]


def test_report_commands(spark, run):
    assert [
        row.doc_id
        for row in spark.read.parquet(run("scan-secrets")).collect()
        if row.spans
    ] == [4]
    assert [
        row.doc_id
        for row in spark.read.parquet(run("scan-licenses")).collect()
        if row.families
    ] == [6]
    assert {
        len(row.text_sketch)
        for row in spark.read.parquet(run("sketch", "--size", "9")).collect()
    } == {9}
    token_stats_df = spark.read.parquet(
        run(
            "count-tokens",
            "--tokenizer",
            resolve_tokenizer_path(SHARD_TOKENIZER),
            "--by",
            "lang",
        )
    )
    assert dict(token_stats_df.select("lang", "total_documents").collect()) == {
        "aa": 5,
        "bb": 1,
    }


def test_tokenization_round_trip(spark, run):
    model_path = resolve_tokenizer_path(PIECE_MODEL)
    tokenizer_path = resolve_tokenizer_path(SHARD_TOKENIZER)
    run("encode-pieces", "--model", model_path)
    assert (
        dict(
            spark.read.parquet(
                run("decode-pieces", "--model", model_path, source="encode-pieces")
            ).collect()
        )
        == TEXTS
    )

    run("write-tokens", "--tokenizer", tokenizer_path, "--end-id", "7")
    (row,) = spark.read.parquet(
        run("read-tokens", "--doc-ids", "3", "99", source="write-tokens")
    ).collect()
    expected = (
        Tokenizer.from_file(tokenizer_path)
        .encode(TEXTS[3], add_special_tokens=False)
        .ids
    )
    assert np.frombuffer(row.ids, "<u4").tolist() == [*expected, 7]


def test_archive_round_trip(spark, run, store):
    store(
        "pages",
        [(1, "http://example.com/", "<p>é</p>")],
        "page_id BIGINT, url STRING, html STRING",
    )
    run("write-archives", source="pages")
    (chunk,) = spark.read.parquet(
        run("read-archives", source="write-archives")
    ).collect()
    assert (chunk.page_id, chunk.data.decode()) == (1, "<p>é</p>")


def test_rejects_existing_output_path(spark, tmp_path, capsys):
    with pytest.raises(SystemExit):
        cli.main(
            ["deduplicate", "--input", f"{tmp_path}/absent", "--output", str(tmp_path)]
        )
    assert "exists already" in capsys.readouterr().err
