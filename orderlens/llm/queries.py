"""Predefined corpus reports. Each takes a SparkSession and a folder with ``documents``, ``benchmark`` or ``pages``."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from orderlens.llm import (
    decontamination,
    languages,
    licenses,
    pieces,
    secret_scan,
    simhash,
    token_counts,
    token_shards,
    warc,
)
from orderlens.llm.vocabularies import resolve_tokenizer_path
from orderlens.runtime import create_scratch_folder

COUNTING_TOKENIZER = "byte_bpe_50k.tiktoken"
SHARD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_ID = 1


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def token_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Return each token length in the corpus, with the documents that fit and the tokens retained at that limit."""
    return token_counts.length_table(
        read_table(spark, folder), resolve_tokenizer_path(COUNTING_TOKENIZER)
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licence families detected in each document's licence notices."""
    docs = read_table(spark, folder)
    return licenses.scan(docs, licenses.train(docs)).withColumn(
        "families", array_join("families", ",")
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, folder))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return contaminated documents with their highest-containment benchmark item and all matching item ids."""
    leaks = decontamination.find_leaks(
        read_table(spark, folder), read_table(spark, folder, "benchmark")
    )
    return leaks.withColumn(
        "item_ids", _to_comma_separated(col("matches.item_id"))
    ).drop("matches")


def stored_token_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token shards, read them back, and return each document's location, length and checksum."""
    path = f"{create_scratch_folder(spark)}/tokens"
    token_shards.write_tokens(
        read_table(spark, folder), path, resolve_tokenizer_path(SHARD_TOKENIZER), END_ID
    )
    return (
        token_shards.read_documents(spark, path)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out of training to measure accuracy."""
    docs = read_table(spark, folder)
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))
    predictions = languages.identify_languages(
        docs, languages.learn_profiles(docs.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a checksum of the base-rule matches.

    Base-rule spans cover the whole match, so an assignment's span starts at the variable name.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return _to_comma_separated(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            )
        )

    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    rules = [
        replace(rule, whole_match=rule.kind in base_kinds) for rule in secret_scan.RULES
    ]
    return secret_scan.find_secrets(read_table(spark, folder), rules).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and return each page's record."""
    path = f"{create_scratch_folder(spark)}/archives"
    warc.write_archives(read_table(spark, folder, "pages"), path)
    return warc.page_records(warc.read_chunks(spark, path))


def piece_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SentencePiece token count, with checksums of the token ids and the decoded text."""
    return pieces.round_trip(
        read_table(spark, folder), resolve_tokenizer_path(PIECE_MODEL)
    ).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(_to_comma_separated(col("ids")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def _to_comma_separated(values: Column) -> Column:
    return array_join(values.cast("array<string>"), ",")
