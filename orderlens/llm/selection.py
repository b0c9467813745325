"""Helpers for filtering a small subset of a corpus by key without shuffling the text of unaffected rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, concat_ws, struct, xxhash64

from orderlens.operators.batches import sift
from orderlens.operators.joins import fits_broadcast, lookup_join


def row_key() -> Column:
    """Build a key from ``doc_id`` and a hash of the text, to distinguish documents with null or duplicate ids."""
    return concat_ws(":", "doc_id", xxhash64("text")).alias("row_key")


def with_row_key(docs: DataFrame) -> DataFrame:
    """Return each document's ``row_key``, with its columns in a ``row`` struct to avoid name collisions in joins."""
    return docs.select(row_key(), struct("*").alias("row"))


def split_by_candidate_keys(
    df: DataFrame, candidate_keys: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches against a materialized key table, without a shuffle."""
    if not fits_broadcast(candidate_keys):
        return sift(df, candidate_keys, key)
    keys = broadcast(candidate_keys.select(key))
    return df.join(keys, key, "left_semi"), df.join(keys, key, "left_anti")


def exclude_by_row_key(docs: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Return the documents whose ``row_key`` is not in the materialized ``exclusions`` table."""
    keys = exclusions.select("row_key").distinct()
    candidates, non_candidates = sift(with_row_key(docs), exclusions, "row_key")
    return non_candidates.unionByName(
        lookup_join(candidates, keys, "row_key", "left_anti", exclusions)
    ).select("row.*")
