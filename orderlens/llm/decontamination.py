"""Benchmark contamination detection using size-partitioned MinHash (based on Zhu et al., 2016).

A short item has low Jaccard similarity to a long document that contains it, so a fixed-length signature would miss it.
Items and documents are therefore partitioned by shingle count, and the signature length is chosen per pair of
partitions. Signatures use one-permutation hashing (Li et al., 2012): the hash range is split into ``2 ** level`` bins,
and each bin's minimum is an LSH band. An item and a document that collide in a band form a candidate pair, which is
then verified by computing exact shingle containment.

Benchmarks often wrap all their items in the same instructions. These boilerplate shingles are excluded from the index,
and the signatures lengthened to compensate, so a document that quotes them is not a candidate for every item.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    count,
    explode,
    first,
    flatten,
    lit,
    octet_length,
    sequence,
    struct,
    transform,
)

from orderlens.llm.selection import row_key, exclude_by_row_key
from orderlens.llm.shingles import HASH_BITS, Shingler
from orderlens.llm.texts import (
    map_texts,
    offsets,
    concat_ranges,
    batch_slices,
    whole_text,
)
from orderlens.operators.rows import union_by_name
from orderlens.runtime import materialize

# Per-item overhead in a block, in addition to the item's text.
_BYTES_PER_ITEM = 100

# A shingle is boilerplate if it occurs in more than this many distinct items of a block.
_MAX_SHINGLE_FREQUENCY = 16


@dataclass(frozen=True)
class Search:
    """Settings for the contamination search.

    A document is contaminated if it contains at least a ``threshold`` fraction of an item's distinct word shingles.
    ``miss_rate`` bounds the false negative probability for a pair exactly at the threshold. The benchmark is indexed in
    blocks of at most ``block_bytes`` of text, which limits broadcast size; each block costs one pass over the corpus.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_rate: float = 1e-6
    block_bytes: int = 16 << 20

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.miss_rate < 1):
            raise ValueError(
                "The threshold must lie in (0, 1] and the miss rate in (0, 1)."
            )

    def needed(self, sizes: np.ndarray | int) -> np.ndarray:
        """Return the minimum shingle overlap for items of these sizes, guarding against floating-point round-up."""
        return np.ceil(self.threshold * sizes * (1 - 1e-12)).astype(np.int64)

    def level(
        self,
        item_partition: int,
        document_partition: int,
        min_overlap: int | None = None,
    ) -> int:
        """Return the fewest bin bits that meet ``miss_rate`` for the partitions' smallest item and largest document.

        With ``n`` shingles in ``b`` bins, a given shingle is its bin's minimum with probability at least
        ``(1 - exp(-n/b)) / (n/b)``. A pair is missed only if none of its ``min_overlap`` shared, indexed shingles is a
        minimum. ``min_overlap`` defaults to the overlap required for the smallest item.
        """
        min_overlap = min_overlap or int(self.needed(2 ** (item_partition - 1)))
        max_union_size = 2**document_partition + 2**item_partition
        for level in range(HASH_BITS):
            load_factor = max_union_size / 2**level
            if (
                1 + math.expm1(-load_factor) / load_factor
            ) ** min_overlap <= self.miss_rate:
                return level
        return HASH_BITS


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: Search = Search()
) -> DataFrame:
    """Return one row per contaminated input row. ``benchmark`` must have an integer ``item_id`` and a ``text``.

    The output has ``doc_id``, the highest ``containment``, its ``item_id`` (the smallest on ties), and all ``matches``,
    best first. Matching ignores case, punctuation and layout. Texts without words match nothing, an item shorter than
    one shingle matches only documents with exactly the same words, and duplicate items count once.
    """
    block_matches = _scan_corpus(docs, benchmark, config)
    # Each row appears once per matching block, so the count within any one block restores duplicate input rows.
    deduplicated = block_matches.groupBy("row_key", "block").agg(
        first("doc_id").alias("doc_id"),
        first("matches").alias("matches"),
        count("*").alias("copies"),
    )
    merged = deduplicated.groupBy("row_key", "doc_id").agg(
        flatten(collect_list("matches")).alias("matches"),
        F.max("copies").alias("copies"),
    )
    ranked = array_sort(
        transform(
            "matches", lambda match: struct(-match.containment, match.alias("match"))
        )
    )
    merged = merged.select(
        "doc_id", ranked["match"].alias("matches"), explode(sequence(lit(1), "copies"))
    )
    best = col("matches")[0]
    return merged.select(
        "doc_id",
        best.containment.alias("containment"),
        best.item_id.alias("item_id"),
        "matches",
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, config: Search = Search()
) -> DataFrame:
    """Drop the rows that ``find_leaks`` reports, preserving all columns."""
    return exclude_by_row_key(docs, _scan_corpus(docs, benchmark, config))


def _scan_corpus(docs: DataFrame, benchmark: DataFrame, config: Search) -> DataFrame:
    """Materialize each row's non-empty ``matches`` per benchmark ``block``, without shuffling the corpus."""
    shingler = Shingler(config.shingle_words)
    results = []
    for block_id, items in enumerate(_blocks(benchmark, config.block_bytes)):
        broadcast_index = docs.sparkSession.sparkContext.broadcast(
            _build_index(items, shingler, config)
        )
        schema = "matches ARRAY<STRUCT<item_id: BIGINT, containment: DOUBLE>>"
        matched = map_texts(
            docs,
            _Matcher(broadcast_index, shingler, config),
            schema,
            keep=("doc_id", row_key()),
        )
        results.append(
            materialize(
                matched.where(F.size("matches") > 0).withColumn("block", lit(block_id))
            )
        )
        broadcast_index.destroy()
    return union_by_name(results)


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[list[Row]]:
    """Yield the distinct items in blocks, fetching one partition at a time. Always yields at least one block."""
    items = benchmark.select(col("item_id").cast("bigint"), whole_text()).distinct()
    block, size = [], 0
    for item in items.withColumn(
        "size", octet_length("text") + _BYTES_PER_ITEM
    ).toLocalIterator():
        if block and size + item.size > block_bytes:
            yield block
            block, size = [], 0
        block.append(item)
        size += item.size
    yield block


def _build_index(items: Sequence[Row], shingler: Shingler, config: Search) -> dict:
    """Build an index of the distinct ``texts``, their item ``ids``, and lookup ``tables`` of their shingle hashes.

    Tables are keyed by size partition and the number of indexed shingles a contaminated document is guaranteed to
    share. Each holds sorted hashes, along with each hash's text index and the first level at which it is a bin minimum.
    """
    ids_by_text = {}
    for item in items:
        ids_by_text.setdefault(item.text, []).append(item.item_id)
    texts = list(ids_by_text)
    hash_batches = [
        shingler.hashes(texts[chunk])
        for chunk in batch_slices(np.array([len(text) for text in texts]))
    ]
    hashes = np.concatenate(
        [np.empty(0, np.int64), *(hashes for hashes, _ in hash_batches)]
    )
    sizes = np.concatenate(
        [np.empty(0, np.int64), *(np.diff(bounds) for _, bounds in hash_batches)]
    )
    text_ids = np.repeat(np.arange(len(texts), dtype=np.int32), sizes)
    levels = _first_levels(hashes, offsets(sizes))
    required_overlap = config.needed(sizes)

    is_boilerplate = _boilerplate_mask(hashes, text_ids, sizes, required_overlap - 1)
    overlap = required_overlap - np.bincount(
        text_ids[is_boilerplate], minlength=len(texts)
    )
    default = config.needed(2 ** _size_partition(sizes) // 2)
    keys = np.column_stack(
        (
            _size_partition(sizes),
            np.where(overlap < default, 2 ** _size_partition(overlap) // 2, default),
        )
    )
    tables = {}
    for key in np.unique(keys[sizes > 0], axis=0).tolist():
        entries = np.flatnonzero((keys == key).all(axis=1)[text_ids] & ~is_boilerplate)
        entries = entries[np.argsort(hashes[entries])]
        tables[tuple(key)] = (hashes[entries], text_ids[entries], levels[entries])
    return {"ids": list(ids_by_text.values()), "texts": texts, "tables": tables}


def _boilerplate_mask(
    hashes: np.ndarray, text_ids: np.ndarray, sizes: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Flag hashes that occur in many texts, most frequent first, up to the per-text ``limits``."""
    _, inverse, frequencies = np.unique(hashes, return_inverse=True, return_counts=True)
    ranks = np.empty(len(hashes), np.int64)
    ranks[np.lexsort((-frequencies[inverse], text_ids))] = concat_ranges(
        np.zeros_like(sizes), sizes
    )
    return (frequencies[inverse] > _MAX_SHINGLE_FREQUENCY) & (ranks < limits[text_ids])


class _Matcher:
    """Matches documents against the broadcast index of one benchmark block."""

    def __init__(self, broadcast_index, shingler: Shingler, config: Search):
        self._shared = broadcast_index
        self._shingler = shingler
        self._search = config

    def __call__(self, texts: pa.Array) -> list[pa.Array]:
        index, texts = self._shared.value, texts.to_pylist()
        matches = [[] for _ in texts]
        for doc_idx, item_indices in self._candidates(texts).items():
            doc_shingles = self._shingler.shingles(texts[doc_idx])
            for item_idx in item_indices:
                item_shingles = self._shingler.shingles(index["texts"][item_idx])
                containment = len(item_shingles & doc_shingles) / len(item_shingles)
                if containment >= self._search.threshold:
                    matches[doc_idx] += [
                        (item_id, containment) for item_id in index["ids"][item_idx]
                    ]
        return [
            pa.array(
                matches,
                pa.list_(
                    pa.struct({"item_id": pa.int64(), "containment": pa.float64()})
                ),
            )
        ]

    def _candidates(self, texts: list[str]) -> dict[int, set[int]]:
        hashes, bounds = self._shingler.hashes(texts)
        sizes = np.diff(bounds)
        first_levels = _first_levels(hashes, bounds)
        doc_partitions, partition_indices = np.unique(
            _size_partition(sizes), return_inverse=True
        )
        candidates = {}
        for (partition, overlap), (
            item_hashes,
            item_indices,
            item_levels,
        ) in self._shared.value["tables"].items():
            levels = np.array(
                [
                    self._search.level(partition, p, overlap)
                    for p in doc_partitions.tolist()
                ],
                np.int8,
            )
            # Skip the signature for documents too small to contain any item in this partition.
            levels = np.where(
                sizes >= self._search.threshold * 2 ** (partition - 1),
                levels[partition_indices],
                -1,
            )
            minima = np.flatnonzero(first_levels <= np.repeat(levels, sizes))
            starts = np.searchsorted(item_hashes, hashes[minima])
            is_indexed = item_hashes.take(starts, mode="clip") == hashes[minima]
            minima = minima[is_indexed]
            starts = starts[is_indexed]
            counts = np.searchsorted(item_hashes, hashes[minima], "right") - starts
            doc_indices = np.searchsorted(bounds, minima, "right") - 1
            for doc_idx in np.unique(doc_indices).tolist():
                entries = concat_ranges(
                    starts[doc_indices == doc_idx], counts[doc_indices == doc_idx]
                )
                colliding_items = item_indices[
                    entries[item_levels[entries] <= levels[doc_idx]]
                ]
                candidates.setdefault(doc_idx, set()).update(colliding_items.tolist())
        return candidates


def _size_partition(sizes: np.ndarray) -> np.ndarray:
    """Return each size's partition ``p``, such that ``2 ** (p - 1) <= size < 2 ** p``."""
    return np.frexp(sizes)[1]


def _first_levels(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the first level at which each of a text's sorted hashes is the minimum of its bin.

    This is where its leading bits first differ from the previous hash's, so one array encodes every signature length.
    """
    levels = np.zeros(len(hashes) + 1, np.int8)
    diff_bits = hashes[1:] ^ hashes[:-1]
    # Clear the bit below each set bit so that the conversion to floating point cannot round up.
    levels[1:-1] = HASH_BITS + 1 - np.frexp(diff_bits & ~(diff_bits >> 1))[1]
    levels[bounds] = 0
    return levels[:-1]
