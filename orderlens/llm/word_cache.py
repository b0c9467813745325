"""A word-level tokenization cache that avoids re-encoding repeated words.

Subword tokenizers never merge across certain boundaries, such as between a word and the following space. Texts are
split at these boundaries, and only cache misses are sent to the tokenizer: a small fraction of words in natural text.
"""

from collections.abc import Callable, Iterable, Sequence
from struct import pack

import numpy as np
import pyarrow as pa

from orderlens.llm.texts import offsets

BatchEncoder = Callable[[list[str]], Iterable[Sequence[int]]]
TextSplitter = Callable[[pa.Array], tuple[pa.Array, np.ndarray]]

# Each cache entry takes about 150 bytes.
MAX_CACHED_WORDS = 690_000
_MAX_WORD_LENGTH = 40

_WORDS_PER_CALL = 2000


def cut_words(texts: pa.Array, fold: bool = False) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, keeping delimiters, and return the words and each text's offset into them.

    Splits occur before a space or line feed that follows a visible character, and before any of ``!"#$%&()*+,-./``
    that follows an ASCII letter. With ``fold``, line feeds become spaces, and an ASCII letter that follows a space or
    line feed is lowercased.
    """
    texts = texts.cast(pa.large_binary())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]

    is_visible = data > ord(" ")
    # In UTF-8, all non-ASCII whitespace starts with the byte C2, E1, E2 or E3.
    is_visible[1:] &= data[:-1] != 0xC2
    is_visible[2:] &= data[:-2] - np.uint8(0xE1) > 2
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_space = (data == ord(" ")) | (data == ord("\n"))
    is_punctuation = (data - np.uint8(ord("!")) <= ord("/") - ord("!")) & (
        data != ord("'")
    )
    if fold:
        data = data + (data == ord("\n")) * np.uint8(ord(" ") - ord("\n"))
        # Don't lowercase a letter before a combining mark, as some such pairs compose in only one letter case.
        data[1:-1] |= (is_space[:-2] & is_letter[1:-1] & (data[2:] < 0x80)) * np.uint8(
            0x20
        )

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (is_space[1:] & is_visible[:-1]) | (
        is_punctuation[1:] & is_letter[:-1]
    )
    is_boundary[bounds] = True
    splits = np.flatnonzero(is_boundary)
    words = pa.Array.from_buffers(
        pa.large_binary(),
        len(splits) - 1,
        [None, pa.py_buffer(splits), pa.py_buffer(data)],
    )
    return words, np.searchsorted(splits, bounds)


def keep_whole(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    return texts.cast(pa.binary()), np.arange(len(texts) + 1)


class WordCache:
    """Encodes texts word by word with ``encode_batch`` and caches the ids. ``splitter`` must preserve tokenization."""

    def __init__(
        self,
        encode_batch: BatchEncoder,
        splitter: TextSplitter,
        max_words: int = MAX_CACHED_WORDS,
    ):
        self._encode_all = encode_batch
        self._cut = splitter
        self._most_words = max_words
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words, text_offsets = self._cut(texts)
        dict_encoded = words.dictionary_encode()
        packed = self._look_up(
            dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        bounds = offsets(np.fromiter(map(len, packed), np.int64, len(packed))) // 4
        unique_word_ids = pa.ListArray.from_arrays(
            bounds.astype(np.int32), np.frombuffer(b"".join(packed), np.int32)
        )
        ids_by_word = unique_word_ids.take(dict_encoded.indices)
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(text_offsets), ids_by_word.values
        )

    def _look_up(self, words: list[bytes]) -> list[bytes]:
        """Return each word's token ids as packed 32-bit integers, encoding any cache misses."""
        cache = self._known
        packed = list(map(cache.get, words))
        miss_indices = [i for i, ids in enumerate(packed) if ids is None]
        for start in range(0, len(miss_indices), _WORDS_PER_CALL):
            if len(cache) > self._most_words:
                # Evict the newest entries (LIFO), since frequent words tend to be cached early.
                for _ in range(self._most_words // 8):
                    cache.popitem()
            indices = miss_indices[start : start + _WORDS_PER_CALL]
            for i, ids in zip(
                indices,
                self._encode_all([words[i].decode() for i in indices]),
                strict=True,
            ):
                packed[i] = pack(f"{len(ids)}i", *ids)
                if len(words[i]) <= _MAX_WORD_LENGTH:
                    cache[words[i]] = packed[i]
        return packed
