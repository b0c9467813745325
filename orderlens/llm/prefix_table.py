"""Byte-pair encoding for SentencePiece models, using a prefix table instead of a priority queue of merges.

A sequence of pieces is the encoding of its text if and only if every adjacent pair is compatible, meaning that it
re-encodes to itself (van Antwerpen and Neubeck, 2024). Each prefix of a text therefore has a unique last piece: of the
pieces ending at that position, the one that is compatible with the last piece of the preceding prefix.
"""

import math

import ahocorasick
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from orderlens.llm.word_cache import MAX_CACHED_WORDS, WordCache, cut_words, keep_whole

_SPACE_MARK = "▁"
_NO_PIECE = -1

# Pair compatibility results are also cached, so the word cache gets half its default capacity.
_MOST_VERDICTS = 1 << 19
_MAX_CACHED_WORDS = MAX_CACHED_WORDS // 2

# The score of a piece's next merge, and its leftmost and rightmost parts before that merge.
_Step = tuple[float, str, str]


class PrefixTableEncoder:
    """Encoder for BPE models. ``processor`` provides the vocabulary, normalisation and decoding."""

    def __init__(self, model: bytes):
        self.processor = processor = SentencePieceProcessor(model_proto=model)
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        piece_to_id = {
            processor.id_to_piece(piece_id).replace(_SPACE_MARK, " "): piece_id
            for piece_id in range(len(processor))
            if not any(check(piece_id) for check in special_checks)
        }
        self._scores = {
            piece: processor.get_score(piece_id)
            for piece, piece_id in piece_to_id.items()
        }
        self._byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        if not all(map(processor.is_byte, self._byte_ids)):
            raise ValueError(
                "Only SentencePiece models with byte fallback are supported."
            )
        if not set("".join(piece_to_id)) <= piece_to_id.keys():
            raise ValueError(
                "The model has pieces made of characters that are not pieces themselves."
            )

        self._steps: dict[int, list[_Step]] = {}
        self._automaton = ahocorasick.Automaton()
        for piece, piece_id in piece_to_id.items():
            if steps := self._merge_steps(piece):
                self._steps[piece_id] = steps
                self._automaton.add_word(piece, (piece_id, len(piece) - 1, {}))
        self._automaton.make_automaton()
        self._verdicts = 0

        can_split_words = len(cut_words(pa.array(list(piece_to_id)))[0]) == len(
            piece_to_id
        )
        splitter = cut_words if can_split_words else keep_whole
        self._words = WordCache(
            lambda words: map(self.encode_normalized, words),
            splitter,
            _MAX_CACHED_WORDS,
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        normalized = [
            self.processor.normalize(text).replace(_SPACE_MARK, " ")
            for text in texts.to_pylist()
        ]
        return self._words.encode(pa.array(normalized, pa.string()))

    def encode_normalized(self, text: str) -> list[int]:
        """Find the last piece of each prefix from left to right, then backtrack to recover the token ids."""
        last_ids = [_NO_PIECE] * (len(text) + 1)
        last_starts = last_ids.copy()
        resolved_pos = -1
        for pos, (piece_id, lookback, compatibility_cache) in self._automaton.iter(
            text
        ):
            if pos != resolved_pos:
                prev_id = last_ids[pos - lookback]
                is_compatible = compatibility_cache.get(prev_id)
                if is_compatible is None:
                    is_compatible = compatibility_cache[prev_id] = self._judge(
                        prev_id, piece_id
                    )
                if is_compatible:
                    resolved_pos = pos
                    last_ids[pos + 1] = piece_id
                    last_starts[pos + 1] = pos - lookback

        ids = []
        end = len(text)
        while end:
            if last_ids[end] == _NO_PIECE:
                end -= 1
                ids.extend(
                    self._byte_ids[byte] for byte in reversed(text[end].encode())
                )
            else:
                ids.append(last_ids[end])
                end = last_starts[end]
        return ids[::-1]

    def _judge(self, before: int, piece_id: int) -> bool:
        """Return whether ``piece_id`` can follow ``before``, clearing the caller's result caches when they are full."""
        self._verdicts += 1
        if self._verdicts > _MOST_VERDICTS:
            self._verdicts = 0
            for _, _, compatibility_cache in self._automaton.values():
                compatibility_cache.clear()
        return before == _NO_PIECE or self.compatible(before, piece_id)

    def compatible(self, left_id: int, right_id: int) -> bool:
        """Replay both pieces' merges (highest score first, leftmost on ties) and check none crosses the boundary."""
        left_steps = iter(self._steps[left_id])
        right_steps = iter(self._steps[right_id])
        (left_score, _, left_edge), (right_score, right_edge, _) = next(
            left_steps
        ), next(right_steps)
        while True:
            boundary_score = self._scores.get(left_edge + right_edge, -math.inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -math.inf:
                return True
            if left_score >= right_score:
                left_score, _, left_edge = next(left_steps)
            else:
                right_score, right_edge, _ = next(right_steps)

    def _merge_steps(self, piece: str) -> list[_Step]:
        """Return the merge steps that build a piece from its characters, or an empty list if it is unreachable."""
        parts, steps = list(piece), []
        while len(parts) > 1:
            scores = [
                self._scores.get(parts[i] + parts[i + 1], -math.inf)
                for i in range(len(parts) - 1)
            ]
            best_index = scores.index(max(scores))
            if scores[best_index] == -math.inf:
                return []
            steps.append((scores[best_index], parts[0], parts[-1]))
            parts[best_index : best_index + 2] = [
                parts[best_index] + parts[best_index + 1]
            ]
        return [*steps, (-math.inf, piece, piece)]
