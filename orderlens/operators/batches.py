"""Join a batch to a much larger table without shuffling the whole table.

If the batch is too large to broadcast, a bounded-size Bloom filter is built from its keys. The large table is
prefiltered during the scan, so only the few candidate rows reach the exact join.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr

from orderlens.operators.joins import fits_broadcast, lookup_join
from orderlens.runtime import estimate_input_bytes, materialize

# The Bloom filter has one 64-bit word per this many batch bytes, capped at a size suited to about 20 million keys.
_BYTES_PER_WORD = 128
_MAX_WORDS = 1 << 21

# Prefiltering is only worthwhile if the table is at least this many times the size of the batch.
_MIN_PREFILTER_RATIO = 4


def sift(df: DataFrame, batch: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key may be in the batch and rows whose key definitely is not."""
    batch_bytes = estimate_input_bytes(batch)
    if (
        fits_broadcast(batch)
        or estimate_input_bytes(df) < _MIN_PREFILTER_RATIO * batch_bytes
    ):
        return df, df.limit(0)

    num_words = min(_MAX_WORDS, 1 + batch_bytes // _BYTES_PER_WORD)
    key_hash = f"xxhash64(string(`{key}`))"
    word_index = expr(f"pmod(shiftright({key_hash}, 18), {num_words})")
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    bloom = broadcast(
        batch.dropna(subset=key)
        .groupBy(word_index.alias("_word"))
        .agg(bit_or(mask).alias("_bits"))
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(mask) == mask
    )
    return df.join(bloom, might_contain, "left_semi"), df.join(
        bloom, might_contain, "left_anti"
    )


def prefilter_by_keys(df: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return rows whose key is in the batch, plus false positives. Materialize if filtered, to avoid a rescan."""
    candidates_df, _ = sift(df, batch, key)
    return df if candidates_df is df else materialize(candidates_df)


def filter_by_keys(df: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return exactly the rows whose key is in the batch."""
    return lookup_join(
        prefilter_by_keys(df, batch, key),
        batch.select(key).distinct(),
        key,
        "left_semi",
    )
