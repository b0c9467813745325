"""Language identification using rank-order profiles of character n-grams (Cavnar and Trenkle, 1994).

A profile lists n-grams by descending frequency, with ties in code point order. N-grams have one to three characters and
are extracted from lower-cased words padded with a space on each side. A document's distance to a language is the sum of
its n-grams' rank differences (the out-of-place measure), with the maximum penalty for n-grams missing from the profile.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, asc, col, desc

from orderlens.llm.texts import (
    LETTER_BITS,
    byte_lengths,
    character_table,
    code_points,
    map_texts,
    concat_ranges,
    run_starts,
    split_long_text,
    batch_slices,
    use_small_batches,
    whole_text,
)
from orderlens.operators.rows import top_per_group

UNDETERMINED = "und"
LANGUAGE_PROFILE_SIZE = 1000
DOCUMENT_PROFILE_SIZE = 300
MIN_SCORE = 0.25

# Profiles are serialized into task closures. This limit allows 250 languages at the default profile size.
MOST_PROFILE_ROWS = 250_000

# An n-gram is packed into the low bits of an integer, and its text's index within the slice into the high bits.
_GRAM_BITS = 3 * LETTER_BITS
_SPACE_CODE_POINT = ord(" ")


def learn_profiles(docs: DataFrame, size: int = LANGUAGE_PROFILE_SIZE) -> DataFrame:
    """Return the most frequent n-grams in each language's ``text`` as ``lang``, packed ``gram`` and 1-based ``rank``.

    Rows with a null ``lang`` or no letters are ignored, and duplicate rows count each time. Counts are pre-aggregated
    within tasks and then grouped by language and n-gram, so a dominant language does not become a hot key.
    """
    use_small_batches(docs.sparkSession)
    counter = _NgramCounter()

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in batch_slices(byte_lengths(batch["text"])):
                languages = batch["lang"][chunk].dictionary_encode()
                lang_ids, ngrams, counts = counter.count(
                    batch["text"][chunk].to_pylist(), languages.indices.to_numpy()
                )
                yield pa.record_batch(
                    {
                        "lang": languages.dictionary.take(lang_ids),
                        "gram": ngrams,
                        "count": counts,
                    }
                )

    labelled = docs.select(col("lang").cast("string"), whole_text()).where(
        col("lang").isNotNull()
    )
    counts = labelled.mapInArrow(count_ngrams, "lang STRING, gram BIGINT, count BIGINT")
    counts = counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    return top_per_group(
        counts, ["lang"], [desc("count"), asc("gram")], size, "rank"
    ).drop("count")


def identify_languages(
    docs: DataFrame, profiles: DataFrame, size: int = DOCUMENT_PROFILE_SIZE
) -> DataFrame:
    """Return each row's ``doc_id``, nearest language ``lang_pred`` (first in sort order on ties), and ``score``.

    The score is ``1 - distance / max_distance``. Null texts and texts without letters get ``und`` with score 0, as do
    all texts if there are no profiles. The prediction depends only on the text.
    """
    return map_texts(
        docs, _LanguageIdentifier(profiles, size), "lang_pred STRING, score DOUBLE"
    )


def filter_by_language(
    docs: DataFrame,
    profiles: DataFrame,
    languages: Sequence[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Keep rows whose predicted language is in ``languages`` (default: any) and scores at least ``min_score``.

    All columns are preserved. Texts without letters are dropped, as are those whose n-grams are mostly missing from
    every profile. If there are no profiles to compare against, all texts with letters are kept.
    """
    use_small_batches(docs.sparkSession)
    identifier = _LanguageIdentifier(profiles, DOCUMENT_PROFILE_SIZE)
    if not identifier.languages:
        return docs.where(col("text").rlike(r"\p{L}"))
    allowed_languages = sorted(
        set(identifier.languages if languages is None else languages) - {UNDETERMINED}
    )

    @arrow_udf("boolean")
    def is_accepted(texts: pa.Array) -> pa.Array:
        keep_mask = np.zeros(len(texts), bool)
        for chunk in batch_slices(byte_lengths(texts)):
            predicted, scores = identifier(texts[chunk])
            keep_mask[chunk] = np.isin(predicted.to_pylist(), allowed_languages) & (
                scores.to_numpy() >= min_score
            )
        return pa.array(keep_mask)

    return docs.where(is_accepted(whole_text()))


class _NgramCounter:
    def __init__(self):
        self._letters = character_table(r"\p{L}")
        self._marks = character_table(r"\p{M}")

    def count(
        self, texts: list[str], groups: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Count n-grams per group in a slice of texts, where ``groups`` holds each text's group id.

        Returns arrays of group ids, n-grams and counts, sorted by group id and n-gram.
        """
        if len(texts) == 1 and len(parts := split_long_text(texts[0])) > 1:
            _, ngrams, counts = map(
                np.concatenate,
                zip(*(self.count([part], groups) for part in parts), strict=True),
            )
            ngrams, inverse = np.unique(ngrams, return_inverse=True)
            return (
                np.full(len(ngrams), groups[0], np.int64),
                ngrams,
                np.bincount(inverse, counts).astype(np.int64),
            )
        chars, bounds = code_points([text.lower() for text in texts])
        in_word = self._letters.take(chars, mode="clip")
        in_word[1:] |= in_word[:-1] & self._marks.take(chars[1:], mode="clip")
        chars = np.where(in_word, chars, _SPACE_CODE_POINT).astype(np.uint64)
        positions = np.flatnonzero(in_word)
        prefix = np.repeat(
            groups.astype(np.uint64) << _GRAM_BITS,
            np.diff(np.searchsorted(positions, bounds)),
        )

        char = chars.take(positions)
        next_char = chars[1:].take(positions)
        bigram = chars.take(positions - 1) << LETTER_BITS | char
        word_ends = np.flatnonzero(next_char == _SPACE_CODE_POINT)
        end_keys = (
            prefix.take(word_ends)
            | char.take(word_ends) << LETTER_BITS
            | _SPACE_CODE_POINT
        )
        keys = np.concatenate(
            (
                prefix | char,
                prefix | bigram,
                end_keys,
                prefix | bigram << LETTER_BITS | next_char,
            )
        )
        keys.sort()

        starts = run_starts(keys)
        counts = np.diff(starts, append=len(keys))
        keys = keys.take(starts)
        return (
            (keys >> _GRAM_BITS).view(np.int64),
            (keys & ((1 << _GRAM_BITS) - 1)).view(np.int64),
            counts,
        )


class _LanguageIdentifier:
    """Scores texts against all profiles, stored as one rank matrix in which 0 marks a missing n-gram."""

    def __init__(self, profiles: DataFrame, size: int):
        table = (
            profiles.select("lang", "gram", "rank")
            .limit(MOST_PROFILE_ROWS + 1)
            .toArrow()
        )
        if len(table) > MOST_PROFILE_ROWS:
            raise ValueError(
                f"The profiles have over {MOST_PROFILE_ROWS} rows; learn fewer or shorter ones."
            )
        languages, language_indices = np.unique(
            table["lang"].to_numpy(), return_inverse=True
        )
        self.languages = languages.tolist()
        self._grams, ngram_indices = np.unique(
            table["gram"].to_numpy(), return_inverse=True
        )
        ranks = table["rank"].to_numpy()
        self._penalty = int(ranks.max(initial=max(size, LANGUAGE_PROFILE_SIZE)))
        self._ranks = np.zeros(
            (len(languages), len(self._grams) + 1), np.min_scalar_type(self._penalty)
        )
        self._ranks[language_indices, ngram_indices] = ranks
        self._size, self._counter = size, _NgramCounter()

    def __call__(self, texts: pa.Array) -> list[pa.Array]:
        if not self.languages:
            return [pa.repeat(UNDETERMINED, len(texts)), pa.repeat(0.0, len(texts))]
        text_ids, ngrams, counts = self._counter.count(
            texts.to_pylist(), np.arange(len(texts))
        )
        bounds = np.searchsorted(text_ids, np.arange(len(texts) + 1))
        sizes = np.minimum(np.diff(bounds), self._size)
        top = np.argsort((text_ids << 32) - counts, kind="stable").take(
            concat_ranges(bounds[:-1], sizes)
        )
        text_ids = text_ids.take(top)
        ngrams = ngrams.take(top)
        doc_ranks = concat_ranges(np.ones_like(sizes), sizes)

        ngram_indices = np.searchsorted(self._grams, ngrams)
        ngram_indices[self._grams.take(ngram_indices, mode="clip") != ngrams] = len(
            self._grams
        )
        distances = np.empty((len(self.languages), len(texts)))
        for distance, profile in zip(distances, self._ranks, strict=True):
            ranks = profile.take(ngram_indices)
            distance[:] = np.bincount(
                text_ids,
                np.where(ranks, abs(ranks - doc_ranks), self._penalty),
                len(texts),
            )

        nearest = np.where(sizes, distances.argmin(axis=0), len(self.languages))
        scores = np.where(
            sizes,
            1 - distances.min(axis=0) / (self._penalty * np.maximum(sizes, 1)),
            0.0,
        )
        return [
            pa.array([*self.languages, UNDETERMINED]).take(nearest),
            pa.array(scores),
        ]
