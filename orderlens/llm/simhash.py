"""SimHash near-duplicate detection (Charikar, 2002) with exact search by multi-index hashing (Norouzi et al., 2012)."""

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    explode,
    from_json,
    isnull,
    lit,
    posexplode,
    shiftrightunsigned,
    struct,
)
from xxhash import xxh64_digest

from orderlens.llm.components import connected_components
from orderlens.llm.selection import with_row_key, row_key, split_by_candidate_keys
from orderlens.llm.texts import map_texts
from orderlens.operators.joins import lookup_join
from orderlens.runtime import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

# With 32-bit segments, buckets hold only a few fingerprints each, even at tens of billions of documents.
_NUM_SEGMENTS = 2
_SEGMENT_BITS = 64 // _NUM_SEGMENTS
_SHINGLE_BATCH_SIZE = 60_000


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed 64-bit SimHash of UTF-8 text: the bits that are set in over half of its XXH64 shingle hashes.

    Text is ASCII-lowercased and split on ASCII whitespace, and every occurrence of a shingle counts. A text shorter
    than ``shingle_words`` is treated as one shingle, and a text with no words returns 0.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    count = len(words) - width + 1 if words else 0
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, count, _SHINGLE_BATCH_SIZE):
        columns = (
            words[start + shift : min(start + _SHINGLE_BATCH_SIZE, count) + shift]
            for shift in range(width)
        )
        hashes = b"".join(
            [
                xxh64_digest(b" ".join(shingle), HASH_SEED)
                for shingle in zip(*columns, strict=True)
            ]
        )
        bit_counts += (
            np.unpackbits(np.frombuffer(hashes, np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > count).tobytes(), "big", signed=True
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``group_size`` for each row.

    Groups are the connected components formed by linking fingerprints within Hamming distance ``max_distance``.
    A group's id is its smallest non-null ``doc_id``, and its size includes duplicate rows. Null texts and texts with
    no words have fingerprint 0 and are grouped like any other.
    """
    return _assign_groups(docs, shingle_words, max_distance).select(
        "doc_id", "fingerprint", "component_id", "group_size"
    )


def deduplicate(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the smallest id in each near-duplicate group, preserving all columns.

    Null ids sort last and ties are broken by a hash of the text. If both id and text are equal, an arbitrary row is
    kept. Documents with no near duplicates are not shuffled.
    """
    members = _assign_groups(docs, shingle_words, max_distance).where(
        col("group_size") > 1
    )
    keep_flags = materialize(
        members.select(
            "row_key", (col("row_key") == col("keeper")).alias("stays")
        ).distinct()
    )
    candidates, non_candidates = split_by_candidate_keys(
        with_row_key(docs), keep_flags, "row_key"
    )
    flagged = lookup_join(candidates, keep_flags, "row_key", "left", keys_like=members)
    deduplicated = (
        flagged.where(coalesce("stays", lit(True)))
        .drop("stays")
        .dropDuplicates(["row_key"])
    )
    return non_candidates.unionByName(deduplicated).select("row.*")


def find_near_duplicate_pairs(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE, bucket_limit: int = 64
) -> DataFrame:
    """Return every fingerprint pair ``a``, ``b`` within Hamming distance ``max_distance``, at least once.

    ``fingerprints`` must be materialized and distinct. Each fingerprint is bucketed once per segment. Near duplicates
    are close in at least one segment, so each fingerprint probes the buckets in a small Hamming ball around its
    segments, and candidates are verified against the full distance.

    Hot buckets, with more than ``bucket_limit`` members, are excluded from the lookup side. Their members still probe
    other buckets, and are matched to each other by a meet-in-the-middle join on 64-bit Hamming balls of half the
    distance. This bounds the work per fingerprint regardless of skew, without missing any pairs.
    """
    if not 0 <= max_distance <= 6:
        raise ValueError(
            f"The distance must lie between 0 and 6 bits, not {max_distance}."
        )
    entries = fingerprints.select(
        "fingerprint", posexplode(array(*map(_bucket_key, range(_NUM_SEGMENTS))))
    )
    entries = entries.toDF("a", "segment", "bucket")
    bucket_flags = entries.groupBy("bucket").agg(
        (F.count("*") > bucket_limit).alias("crowded")
    )
    hot_buckets = materialize(bucket_flags.where("crowded"))
    entries = lookup_join(entries, hot_buckets, "bucket", "left").fillna(
        {"crowded": False}
    )

    # The sum of (radius + 1) exceeds max_distance, so by the pigeonhole principle every close pair is in some ball.
    probe_masks = array(
        *(
            _hamming_ball_masks(
                _SEGMENT_BITS, (max_distance - segment) // _NUM_SEGMENTS
            )
            for segment in range(_NUM_SEGMENTS)
        )
    )
    source = col("bucket")
    target = source.bitwiseXOR(col("flips"))
    probes = entries.withColumn("flips", explode(probe_masks[col("segment")]))
    # When neither bucket is hot, only the higher one probes the lower one.
    probes = probes.where(col("crowded") | (target <= source)).select(
        "a", "crowded", target.alias("bucket")
    )
    lookup_table = entries.where(~col("crowded")).select(col("a").alias("b"), "bucket")
    probe_pairs = lookup_join(
        probes, lookup_table, "bucket", keys_like=probes.where("crowded")
    ).select("a", "b")

    hot_members = entries.where("crowded").select("a").distinct()
    left_neighbors, right_neighbors = (
        hot_members.withColumn(
            "flips", explode(_hamming_ball_masks(64, radius))
        ).selectExpr(f"a AS {name}", "a ^ flips AS halfway")
        for name, radius in (
            ("a", max_distance // 2),
            ("b", max_distance - max_distance // 2),
        )
    )
    hot_pairs = (
        left_neighbors.join(right_neighbors, "halfway")
        .where(col("a") < col("b"))
        .select("a", "b")
    )
    return probe_pairs.unionByName(hot_pairs).where(
        bit_count(col("a").bitwiseXOR(col("b"))).between(1, max_distance)
    )


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each row's fingerprint and group. Exact duplicates share a fingerprint, which is searched only once."""
    if shingle_words < 1:
        raise ValueError(f"A shingle needs at least one word, not {shingle_words}.")

    def compute_fingerprints(texts: pa.Array) -> list[pa.Array]:
        return [
            pa.array(
                [
                    fingerprint(text, shingle_words)
                    for text in texts.cast(pa.binary()).to_pylist()
                ],
                "int64",
            )
        ]

    rows = materialize(
        map_texts(
            docs, compute_fingerprints, "fingerprint BIGINT", keep=("doc_id", row_key())
        )
    )
    first_row = F.min(struct(isnull("doc_id").alias("unnamed"), "doc_id", "row_key"))
    fingerprints = materialize(
        rows.groupBy("fingerprint").agg(
            first_row.alias("first"), F.count("*").alias("size")
        )
    )

    labels = connected_components(
        find_near_duplicate_pairs(fingerprints, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    members = (
        fingerprints.where(col("size") > 1)
        .select("fingerprint")
        .join(labels, "fingerprint", "full")
    )
    members = materialize(
        members.join(fingerprints, "fingerprint").withColumn(
            "label", coalesce("label", "fingerprint")
        )
    )
    groups = members.groupBy("label").agg(
        F.min("first").alias("first"), F.sum("size").alias("size")
    )
    groups_by_fingerprint = materialize(
        lookup_join(members.select("fingerprint", "label"), groups, "label")
    )
    return lookup_join(rows, groups_by_fingerprint, "fingerprint", "left").select(
        *rows.columns,
        coalesce("first.doc_id", "doc_id").alias("component_id"),
        coalesce("size", lit(1)).alias("group_size"),
        coalesce("first.row_key", "row_key").alias("keeper"),
    )


def _bucket_key(segment: int) -> Column:
    """Build a bucket key with the segment's value in the low bits and its index in the high bits."""
    bits = shiftrightunsigned("fingerprint", segment * _SEGMENT_BITS).bitwiseAND(
        (1 << _SEGMENT_BITS) - 1
    )
    return bits.bitwiseOR(segment << _SEGMENT_BITS)


def _hamming_ball_masks(bits: int, radius: int) -> Column:
    """Return all XOR masks that flip at most ``radius`` of the lowest ``bits`` bits."""
    masks = [
        sum(1 << bit for bit in flips)
        for size in range(radius + 1)
        for flips in combinations(range(bits), size)
    ]
    return from_json(
        lit(str(np.array(masks, np.uint64).view(np.int64).tolist())), "array<bigint>"
    )
