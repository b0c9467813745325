"""Load tokenizer files and broadcast them to the executors."""

import base64
import os
from collections.abc import Sequence
from functools import partial
from itertools import chain, pairwise, product
from typing import Protocol

import pyarrow as pa
import tiktoken
from pyspark.sql import SparkSession
from pyspark.sql.functions import substring
from tokenizers import Tokenizer

from orderlens.llm.prefix_table import PrefixTableEncoder
from orderlens.llm.word_cache import BatchEncoder, WordCache, cut_words, keep_whole

MAX_FILE_BYTES = 64 << 20

# Encoding cost scales with the number of distinct words, and larger text slices have fewer of them per byte.
ENCODER_SLICE_BYTES = 3 << 20

# Pre-tokenization pattern for GPT-2 style rank files.
RANK_FILE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# One sample of each kind of text that pre-tokenizers treat differently, and the characters that text is split before.
_PROBE_CONTEXTS = (
    "",
    "the",
    "U",
    "it's",
    "é",
    "e\u0301",
    "字",
    "12",
    ".",
    ",",
    ")",
    "'",
    " ",
    "  ",
    "\n",
    "\r\n",
    "\xa0",
)
_BLANKS, _STOPS = " \n", '!"#$%&()*+,-./'

# A rare word used as the separator when words are concatenated for encoding, and the word count per concatenated text.
_SEPARATOR = " ~"
_WORDS_PER_TEXT = 100


class Encoder(Protocol):
    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, without BOS or EOS tokens."""


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return f"{folder.rstrip('/')}/{name}"


class Vocabulary:
    """A ``.json`` (tokenizers), ``.tiktoken`` or ``.model`` (SentencePiece) tokenizer file for use in Spark tasks.

    The file can be local to the driver or at any path that Spark can read. It is broadcast, and each Python worker
    builds its encoder once and reuses it, along with its word cache, for all tasks of the job.
    """

    def __init__(self, spark: SparkSession, path: str):
        builders = {
            ".json": _load_json_encoder,
            ".tiktoken": _load_tiktoken_encoder,
            ".model": _load_sentencepiece_encoder,
        }
        extension = os.path.splitext(path)[1]
        if extension not in builders:
            raise ValueError(f"{path} is none of {', '.join(builders)}.")
        self._build = builders[extension]
        self._shared = spark.sparkContext.broadcast(
            {"file": _read_file_bytes(spark, path)}
        )

    @property
    def encoder(self) -> Encoder:
        state = self._shared.value
        if "encoder" not in state:
            state["encoder"] = self._build(state["file"])
        return state["encoder"]


def _read_file_bytes(spark: SparkSession, path: str) -> bytes:
    if os.path.isfile(path):
        with open(path, "rb") as file:
            content = file.read(MAX_FILE_BYTES + 1)
    else:
        content = (
            spark.read.format("binaryFile")
            .load(path)
            .select(substring("content", 1, MAX_FILE_BYTES + 1))
        )
        content = bytes(content.first()[0])
    if len(content) > MAX_FILE_BYTES:
        raise ValueError(
            f"{path} is larger than {MAX_FILE_BYTES} bytes, too large to broadcast."
        )
    return content


def _load_json_encoder(content: bytes) -> Encoder:
    # Disable tokenizer parallelism by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_batch(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    return _build_cached_encoder(
        encode_batch, [_make_concatenating_encoder(encode_batch)], added_tokens
    )


def _load_tiktoken_encoder(content: bytes) -> Encoder:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }
    encoding = tiktoken.Encoding(
        "ranks", pat_str=RANK_FILE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return _build_cached_encoder(lambda texts: map(encoding.encode_ordinary, texts))


def _load_sentencepiece_encoder(content: bytes) -> Encoder:
    encoder = PrefixTableEncoder(content)
    processor = encoder.processor
    # Probe with concatenated adjacent pieces, which split differently with unigram models or user-defined symbols.
    samples = _build_probe_texts() + [
        processor.decode(list(pair))
        for pair in pairwise(range(min(len(processor), 2000)))
    ]
    if encoder.encode(pa.array(samples)).to_pylist() != processor.encode(
        samples, num_threads=1
    ):
        raise ValueError(
            "Only merge-type (BPE) SentencePiece models without user-defined symbols are supported."
        )
    return encoder


def _build_cached_encoder(
    encode_batch: BatchEncoder,
    fast_encoders: Sequence[BatchEncoder] = (),
    added_tokens: Sequence[str] = (),
) -> WordCache:
    """Pick the fastest word-level encoder that preserves token ids on all boundary probes, or else encode whole texts."""
    probes = _build_probe_texts() + [
        f"a {token} {token.upper()}\n{token}" for token in added_tokens
    ]
    expected_ids = list(encode_batch(probes))
    for splitter, encode_words in product(
        (partial(cut_words, fold=True), cut_words), (*fast_encoders, encode_batch)
    ):
        if (cache := WordCache(encode_words, splitter)).encode(
            pa.array(probes)
        ).to_pylist() == expected_ids:
            return cache
    return WordCache(encode_batch, keep_whole)


def _make_concatenating_encoder(encode_batch: BatchEncoder) -> BatchEncoder:
    """Build an encoder that joins many words into one delimited text, for tokenizers with high per-text overhead."""
    (separator_ids,) = encode_batch([_SEPARATOR])

    def encode_joined(words: list[str]) -> list[list[int]]:
        (ids,) = encode_batch([_SEPARATOR.join(words)])
        if len(separator_ids) != 1 or ids.count(separator_ids[0]) != len(words) - 1:
            return encode_batch(words)
        bounds = [
            -1,
            *(i for i, token_id in enumerate(ids) if token_id == separator_ids[0]),
            len(ids),
        ]
        return [ids[start + 1 : end] for start, end in pairwise(bounds)]

    def encode_words(words: list[str]) -> list[list[int]]:
        # A word can go between two separators only if it forms a word boundary with both.
        joinable = [
            word
            for word in words
            if word[0] in " \n" and word[-1] > " " and not word[-1].isspace()
        ]
        batches = (
            joinable[start : start + _WORDS_PER_TEXT]
            for start in range(0, len(joinable), _WORDS_PER_TEXT)
        )
        ids_by_word = dict(
            zip(joinable, chain.from_iterable(map(encode_joined, batches)), strict=True)
        )
        remaining = [word for word in words if word not in ids_by_word]
        ids_by_word.update(zip(remaining, encode_batch(remaining), strict=True))
        return [ids_by_word[word] for word in words]

    return encode_words


def _build_probe_texts() -> list[str]:
    whitespace_probes = product(_PROBE_CONTEXTS, _BLANKS, _PROBE_CONTEXTS)
    return [
        "".join(parts)
        for parts in chain(
            whitespace_probes, product(("the", " U"), _STOPS, _PROBE_CONTEXTS)
        )
    ]
