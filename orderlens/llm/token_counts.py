"""Exact token statistics for a corpus, derived from a single histogram of document lengths in tokens.

The histogram has one row per distinct length, so at most about ``sqrt(2 * total_tokens)`` rows.
Build it once with ``length_table``; the summary functions read only that table.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, when

from orderlens.llm.texts import map_texts
from orderlens.llm.vocabularies import ENCODER_SLICE_BYTES, Vocabulary
from orderlens.operators.running import running_totals


def encoded_lengths(
    docs: DataFrame, tokenizer: str, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each row's ``keep`` columns and ``n_tokens``, excluding BOS and EOS. Null and empty texts count as 0."""
    vocabulary = Vocabulary(docs.sparkSession, tokenizer)

    def count_tokens(texts: pa.Array) -> list[pa.Array]:
        return [vocabulary.encoder.encode(texts).value_lengths().cast(pa.int64())]

    return map_texts(
        docs, count_tokens, "n_tokens BIGINT", keep, slice_bytes=ENCODER_SLICE_BYTES
    )


def length_table(docs: DataFrame, tokenizer: str, by: Sequence[str] = ()) -> DataFrame:
    """Build the length histogram and its suffix sums, with one row per group and distinct ``n_tokens``.

    ``documents`` counts documents of this length; ``longer_documents`` and ``longer_tokens`` count longer ones and
    their tokens. With this length as the context limit, ``truncated_tokens`` is the number of tokens retained and
    ``share_within`` is the fraction of documents that fit. Up to the next length, raising the limit by one retains
    ``longer_documents`` more tokens.

    Duplicate rows are all counted, null keys form their own group, and an empty corpus returns no rows. The ``by``
    columns keep their names, which must not collide with the output columns.
    """
    length = col("n_tokens")
    group_cols = [f"group_{i}" for i in range(len(by))]
    lengths = encoded_lengths(
        docs.select("text", *by).toDF("text", *group_cols), tokenizer, group_cols
    )
    histogram = lengths.groupBy(*group_cols, length).agg(count("*").alias("documents"))
    histogram = histogram.withColumn("tokens", length * col("documents"))
    suffix_sums = running_totals(
        histogram, "n_tokens", ["documents", "tokens"], group_cols, descending=True
    ).select(
        *(
            col(group_col).alias(name)
            for group_col, name in zip(group_cols, by, strict=True)
        ),
        length,
        "documents",
        col("documents_before").alias("longer_documents"),
        col("tokens_before").alias("longer_tokens"),
        col("documents_total").alias("total_documents"),
        col("tokens_total").alias("total_tokens"),
    )
    return suffix_sums.withColumns(
        {
            "truncated_tokens": _tokens_after_truncation(length),
            "share_within": _cumulative_documents() / col("total_documents"),
        }
    )


def length_totals(histogram: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``total_documents``, ``total_tokens`` and the maximum length (``longest``) for each group."""
    max_length_rows = histogram.where(col("longer_documents") == 0)
    return max_length_rows.select(
        *by, "total_documents", "total_tokens", col("n_tokens").alias("longest")
    )


def length_quantiles(
    histogram: DataFrame, quantiles: Sequence[float], by: Sequence[str] = ()
) -> DataFrame:
    """For each group and quantile (``share``), return the smallest ``n_tokens`` covering that fraction of documents."""
    if not all(0 <= quantile <= 1 for quantile in quantiles):
        raise ValueError(f"Shares must lie between 0 and 1, not {list(quantiles)}.")
    exploded = histogram.withColumn(
        "share", explode(lit([float(quantile) for quantile in quantiles]))
    )
    # Use decimals to avoid floating-point error: 7% of 100 documents must be exactly 7.
    meets_quantile = _cumulative_documents() >= col("share").cast(
        "decimal(16,15)"
    ) * col("total_documents")
    return (
        exploded.where(meets_quantile)
        .groupBy(*by, "share")
        .agg(F.min("n_tokens").alias("n_tokens"))
    )


def truncated_totals(
    histogram: DataFrame, limits: Sequence[int], by: Sequence[str] = ()
) -> DataFrame:
    """Count truncated documents, retained tokens and dropped tokens for each group and ``context_limit``."""
    if any(limit < 0 for limit in limits):
        raise ValueError(f"Context limits cannot be negative: {list(limits)}.")
    limit = col("context_limit")
    exploded = histogram.withColumn(
        "context_limit", explode(lit(list(limits)).cast("array<bigint>"))
    )
    # Suffix sums decrease with length, so the minimum over lengths within the limit is the value at the limit.
    suffix_sums = [
        F.min(
            when(col("n_tokens") <= limit, col(f"longer_{unit}")).otherwise(
                col(f"total_{unit}")
            )
        )
        for unit in ("documents", "tokens")
    ]
    sums_at_limit = exploded.groupBy(*by, limit, "total_tokens").agg(
        suffix_sums[0].alias("longer_documents"), suffix_sums[1].alias("longer_tokens")
    )
    return sums_at_limit.select(
        *by,
        limit,
        col("longer_documents").alias("cut_documents"),
        _tokens_after_truncation(limit).alias("truncated_tokens"),
        (col("total_tokens") - _tokens_after_truncation(limit)).alias("lost_tokens"),
    )


def _tokens_after_truncation(limit: Column) -> Column:
    return col("total_tokens") - col("longer_tokens") + limit * col("longer_documents")


def _cumulative_documents() -> Column:
    return col("total_documents") - col("longer_documents")
