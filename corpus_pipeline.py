"""Convert raw documents to token ids: filter by language, deduplicate, decontaminate, redact secrets and tokenize.

Usage: ``python corpus_pipeline.py <directory with documents.parquet and benchmark.parquet> <new output directory>``,
with ``TOKENIZER_DIR`` set to the directory containing the SentencePiece model.

Every stage takes the Spark session, the previous stage's output and the data directory. All stages accept empty
input, and all but the last pass extra columns through unchanged.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2, size

from orderlens.llm import decontamination, languages, pieces, secret_scan, simhash
from orderlens.llm.queries import PIECE_MODEL, read_table
from orderlens.llm.vocabularies import resolve_tokenizer_path
from orderlens.runtime import build_session, materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Learn language profiles from labelled documents and drop texts that are null, have no letters or match none."""
    return languages.filter_by_language(docs, languages.learn_profiles(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest document id per group."""
    return simhash.deduplicate(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return decontamination.decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and update ``n_chars``. All rows are kept; clean rows are unchanged."""
    return secret_scan.redact(docs, length="n_chars")


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids (none for null or empty text), token count and checksum of the decoded text."""
    return pieces.round_trip(docs, resolve_tokenizer_path(PIECE_MODEL)).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        "ids",
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each to shared storage to limit recomputation after executor loss."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data")
    parser.add_argument("output")
    arguments = parser.parse_args()
    run(build_session(), arguments.data).write.parquet(arguments.output)
