"""Word shingling that ignores case, punctuation and whitespace."""

from collections.abc import Sequence

import numpy as np
import regex

from orderlens.llm.texts import (
    character_table,
    code_points,
    offsets,
    concat_ranges,
    split_long_text,
)

_WORD_CHAR_CLASS = r"[\p{L}\p{M}\p{N}]"
# These scripts do not separate words with spaces, so each character is treated as a word.
_CJK_CHAR_CLASS = rf"[{_WORD_CHAR_CLASS}&&[\p{{Han}}\p{{Hiragana}}\p{{Katakana}}]]"
_WORD_PATTERN = rf"(?V1){_CJK_CHAR_CLASS}|[{_WORD_CHAR_CLASS}--{_CJK_CHAR_CLASS}--[\U00040000-\U0010FFFF]]+"

# The increment and the two multipliers of the SplitMix64 generator.
_HASH_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

HASH_BITS = 63


class Shingler:
    """Splits texts into shingles of ``width`` words. Shorter texts yield one shingle, or none if they have no words."""

    def __init__(self, width: int):
        if width < 1:
            raise ValueError(f"A shingle needs at least one word, not {width}.")
        self.width = width
        self._kinds = character_table(_WORD_CHAR_CLASS).astype(
            np.uint8
        ) + character_table(_CJK_CHAR_CLASS)

    def shingles(self, text: str) -> set[tuple[str, ...]]:
        """Return the distinct shingles as word tuples, for exact comparisons."""
        words = regex.findall(_WORD_PATTERN, text.casefold())
        return set(
            zip(
                *(words[shift:] for shift in range(min(self.width, len(words)))),
                strict=False,
            )
        )

    def hashes(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of each text's sorted, distinct 63-bit shingle hashes, and the per-text offsets."""
        word_hashes, word_offsets = self._word_hashes(texts)
        word_counts = np.diff(word_offsets)
        shingle_counts = np.maximum(word_counts - self.width + 1, word_counts > 0)

        # Zero-pad each text so that a short text's only shingle does not extend into the next text.
        padding = self.width - 1
        word_hashes = np.insert(word_hashes, np.repeat(word_offsets[1:], padding), 0)
        windows = np.zeros(max(len(word_hashes) - padding, 0), np.uint64)
        for shift in range(self.width):
            windows *= np.uint64(_HASH_BASE)
            windows += word_hashes[shift : shift + len(windows)]
        hashes = (
            _mix(
                windows[
                    concat_ranges(
                        word_offsets[:-1] + padding * np.arange(len(texts)),
                        shingle_counts,
                    )
                ]
            )
            >> 1
        ).view(np.int64)

        bounds = offsets(shingle_counts)
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            hashes[start:end].sort()
        duplicate_indices = np.setdiff1d(
            np.flatnonzero(hashes[1:] == hashes[:-1]) + 1, bounds
        )
        return np.delete(hashes, duplicate_indices), bounds - np.searchsorted(
            duplicate_indices, bounds
        )

    def _word_hashes(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array with the polynomial hash of each word, and the per-text offsets."""
        if len(texts) == 1 and len(chunks := split_long_text(texts[0])) > 1:
            word_hashes = np.concatenate(
                [self._word_hashes([chunk])[0] for chunk in chunks]
            )
            return word_hashes, np.array([0, len(word_hashes)])
        char_codes, bounds = code_points([text.casefold() for text in texts])
        char_classes = self._kinds.take(char_codes, mode="clip")
        starts = (
            np.flatnonzero(
                (char_classes[1:] == 2)
                | ((char_classes[1:] == 1) & (char_classes[:-1] != 1))
            )
            + 1
        )
        powers = np.cumprod(np.full(len(char_codes), _HASH_BASE, np.uint64))
        sums = np.add.reduceat(powers * (char_codes * (char_classes > 0)), starts)
        # Make hashes position-independent: scale every word to the same power, then multiply by its modular inverse.
        inverse_power = np.uint64(pow(_HASH_BASE, -len(char_codes), 1 << 64))
        return _mix(
            sums * powers[len(char_codes) - 1 - starts] * inverse_power
        ), np.searchsorted(starts, bounds)


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 30)) * np.uint64(_MIX_MULTIPLIERS[0])
    values = (values ^ (values >> 27)) * np.uint64(_MIX_MULTIPLIERS[1])
    return values ^ (values >> 31)
