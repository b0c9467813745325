"""Re-Pair grammar compression (Larsson and Moffat, 2000) of token ids, with random access via expansion lengths."""

import struct
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from orderlens.llm.texts import offsets, run_starts

# A rule stores two symbols and a length, so a pair must occur this many times to break even.
_MIN_PAIR_COUNT = 4
# Stop after the first round that shortens the sequence by less than this fraction.
_MIN_GAIN = 0.01

_MAGIC = b"RPG1"
_HEADER_FORMAT = "<4sIIQ"


@dataclass(frozen=True)
class Grammar:
    """A grammar-compressed sequence of token ids.

    A terminal symbol ``s`` encodes the id ``alphabet[s]``; a nonterminal expands to ``rules[s - len(alphabet)]``.
    ``lengths`` holds each rule's expansion length, and ``sequence`` expands to the original ids.
    """

    alphabet: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    @classmethod
    def compress(cls, token_ids: np.ndarray) -> "Grammar":
        """Build a grammar by iteratively replacing frequent pairs with new symbols.

        Each round replaces every pair that is more frequent than the two it overlaps, since those replacements cannot
        conflict. This takes a few vectorised rounds instead of one pass per rule.
        """
        is_present = np.zeros(int(token_ids.max(initial=0)) + 1, bool)
        is_present[token_ids] = True
        alphabet = np.flatnonzero(is_present)
        sequence = (np.cumsum(is_present) - 1).astype(np.uint32).take(token_ids)
        rules = [np.empty((0, 2), np.uint32)]
        lengths = np.ones(len(alphabet), np.uint32)

        while len(sequence) >= 2 * _MIN_PAIR_COUNT:
            pairs, positions, pair_indices = _choose_pairs(sequence, len(lengths))
            sequence[positions] = len(lengths) + pair_indices
            keep_mask = np.ones(len(sequence), bool)
            keep_mask[1:][positions] = False
            sequence = sequence.compress(keep_mask)
            rules.append(pairs)
            lengths = np.concatenate(
                (lengths, lengths[pairs[:, 0]] + lengths[pairs[:, 1]])
            )
            if len(positions) < _MIN_GAIN * len(keep_mask):
                break
        return cls(alphabet, np.concatenate(rules), lengths[len(alphabet) :], sequence)

    @cached_property
    def _tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Each symbol's expansion length, left child and right child, and the token offsets of the sequence."""
        num_terminals = len(self.alphabet)
        lengths = np.concatenate((np.ones(num_terminals, np.int64), self.lengths))
        lefts, rights = (
            np.concatenate((np.zeros((num_terminals, 2), np.intp), self.rules))
            .astype(np.intp)
            .T.copy()
        )
        return lengths, lefts, rights, offsets(lengths.take(self.sequence))

    def expand(self, start: int = 0, end: int | None = None) -> np.ndarray:
        """Decompress the token ids in ``[start, end)``, expanding only the symbols that overlap this range."""
        num_terminals = len(self.alphabet)
        lengths, lefts, rights, bounds = self._tables
        start = max(start, 0)
        end = int(bounds[-1] if end is None else min(end, bounds[-1]))
        if start >= end:
            return np.empty(0, np.uint32)

        first = np.searchsorted(bounds, start, "right") - 1
        last = np.searchsorted(bounds, end)
        symbols = self.sequence[first:last].astype(np.intp)
        positions = bounds[first:last] - bounds[first]
        expanded = np.empty(bounds[last] - bounds[first], np.intp)
        while len(symbols):
            expanded[positions] = symbols
            nonterminal_indices = np.flatnonzero(symbols >= num_terminals)
            symbols = symbols.take(nonterminal_indices)
            positions = positions.take(nonterminal_indices)
            left = lefts.take(symbols)
            symbols = np.concatenate((left, rights.take(symbols)))
            positions = np.concatenate((positions, positions + lengths.take(left)))
        return self.alphabet[
            expanded[start - bounds[first] : end - bounds[first]]
        ].astype(np.uint32, copy=False)

    def to_bytes(self) -> bytes:
        """Serialize a header with three counts, then alphabet, lengths, rules and sequence, all little-endian."""
        sym_dtype = _symbol_dtype(len(self.alphabet) + len(self.rules))
        header = struct.pack(
            _HEADER_FORMAT,
            _MAGIC,
            len(self.alphabet),
            len(self.rules),
            len(self.sequence),
        )
        arrays = (
            (self.alphabet, "<u4"),
            (self.lengths, "<u4"),
            (self.rules, sym_dtype),
            (self.sequence, sym_dtype),
        )
        return header + b"".join(
            values.astype(dtype).tobytes() for values, dtype in arrays
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "Grammar":
        magic, num_terminals, num_rules, seq_len = struct.unpack_from(
            _HEADER_FORMAT, data
        )
        if magic != _MAGIC:
            raise ValueError("These bytes are not a token grammar.")
        header_size = struct.calcsize(_HEADER_FORMAT)
        meta = np.frombuffer(data, "<u4", num_terminals + num_rules, header_size)
        body = np.frombuffer(
            data,
            _symbol_dtype(num_terminals + num_rules),
            2 * num_rules + seq_len,
            header_size + meta.nbytes,
        )
        return cls(
            meta[:num_terminals],
            body[: 2 * num_rules].reshape(-1, 2),
            meta[num_terminals:],
            body[2 * num_rules :],
        )


def _symbol_dtype(num_symbols: int) -> str:
    return "<u2" if num_symbols <= 1 << 16 else "<u4"


def _choose_pairs(
    sequence: np.ndarray, num_symbols: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the pairs to replace in this round, the replacement positions, and the pair index at each position."""
    key_type, shift = (np.uint32, 16) if num_symbols <= 1 << 16 else (np.uint64, 32)
    keys = sequence[:-1].astype(key_type) << shift | sequence[1:]
    ordered = np.sort(keys)
    # A sorted key is frequent if it recurs _MIN_PAIR_COUNT - 1 positions later. This avoids listing the many rare keys.
    ordered = ordered.compress(
        ordered[: 1 - _MIN_PAIR_COUNT] == ordered[_MIN_PAIR_COUNT - 1 :]
    )
    starts = run_starts(ordered)
    # Break ties by hash. With a natural ordering, a repeated passage might shrink by only one pair per round.
    frequent_keys = ordered[
        starts[
            np.lexsort(
                (_hash(ordered[starts], 16), np.diff(starts, append=len(ordered)))
            )
        ]
    ]
    ranks = _ranks(keys, frequent_keys)

    # All pairs in a run of the same symbol tie, so select every other one.
    priority = np.ones(len(keys) + 2, np.int32)
    np.multiply(ranks, 2, out=priority[1:-1])
    priority[1:-1:2] += 1
    current = priority[1:-1]
    positions = np.flatnonzero(
        (current > 1) & (current > priority[:-2]) & (current > priority[2:])
    )

    ranks = ranks.take(positions).astype(np.intp)
    meets_min_count = (
        np.bincount(ranks, minlength=len(frequent_keys) + 1) >= _MIN_PAIR_COUNT
    )
    selected_keys = frequent_keys[meets_min_count[1:]]
    selected_indices = np.flatnonzero(meets_min_count.take(ranks))
    pairs = np.stack(
        (selected_keys >> shift, selected_keys & key_type((1 << shift) - 1)), axis=1
    ).astype(np.uint32)
    return (
        pairs,
        positions.take(selected_indices),
        (np.cumsum(meets_min_count) - 1).take(ranks.take(selected_indices)),
    )


def _ranks(keys: np.ndarray, frequent_keys: np.ndarray) -> np.ndarray:
    """Return each key's 1-based position in ``frequent_keys``, or 0 if absent.

    On a hash collision, the less frequent key is deferred to a later round.
    """
    slot_bits = len(frequent_keys).bit_length() + 3
    table = np.zeros(1 << slot_bits, np.int32)
    table[_hash(frequent_keys, slot_bits)] = np.arange(1, len(frequent_keys) + 1)
    ranks = table.take(_hash(keys, slot_bits))
    ranks *= np.insert(frequent_keys, 0, 0).take(ranks) == keys
    return ranks


def _hash(keys: np.ndarray, bits: int) -> np.ndarray:
    """Hash keys to ``bits`` bits using Fibonacci (golden ratio multiplicative) hashing."""
    width = 8 * keys.itemsize
    return keys * keys.dtype.type(0x9E3779B97F4A7C15 >> (64 - width)) >> (width - bits)
