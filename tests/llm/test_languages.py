import zlib
from collections import Counter

import pytest
import regex
from pyspark.sql.functions import col, when

from orderlens.llm import languages, queries
from tests.llm.corpus import sort_rows, documents, make_edge_case_rows, generate_text
from tests.support import data_folder

LABELLED_SCHEMA = "doc_id BIGINT, text STRING, lang STRING"
SYLLABLES = {
    "aa": "th er an in on re st ou ble tion",
    "bb": "é eau ai ou ment ç que le",
    "cc": "sch ü ein ung ß ver ö",
}
TRAINING_ROWS = [
    (n, generate_text(n, 200, SYLLABLES[lang]), lang)
    for n, lang in enumerate([*SYLLABLES] * 10)
]


def reference_profile(texts, size: int) -> dict[str, int]:
    words = [
        f" {word} "
        for text in texts
        for word in regex.findall(r"(?:\p{L}\p{M}?)+", (text or "").lower())
    ]
    counts = Counter(
        word[i : i + n]
        for word in words
        for n in (1, 2, 3)
        for i in range(len(word) - n + 1)
    )
    ranked_ngrams = sorted(
        counts.keys() - {" "}, key=lambda ngram: (-counts[ngram], len(ngram), ngram)
    )
    return {ngram: rank for rank, ngram in enumerate(ranked_ngrams[:size], 1)}


def reference_prediction(text, profiles) -> tuple[str, float]:
    doc_profile = reference_profile([text], languages.DOCUMENT_PROFILE_SIZE)
    penalty = languages.LANGUAGE_PROFILE_SIZE
    if not doc_profile:
        return "und", 0.0
    distance, lang = min(
        (
            sum(
                abs(profile[ngram] - rank) if ngram in profile else penalty
                for ngram, rank in doc_profile.items()
            ),
            lang,
        )
        for lang, profile in profiles.items()
    )
    return lang, 1 - distance / (penalty * len(doc_profile))


def test_predictions_match_reference_out_of_place_distance(spark):
    relabelled_rows = [
        (doc_id, text, "zz") for doc_id, text, lang in TRAINING_ROWS if lang == "aa"
    ]
    training_rows = [
        *TRAINING_ROWS,
        *relabelled_rows,
        (90, "unlabelled words", None),
        (91, None, "aa"),
        (92, "123", "digits"),
    ]
    profiles = {
        lang: reference_profile(
            [text for _, text, label in training_rows if label == lang],
            languages.LANGUAGE_PROFILE_SIZE,
        )
        for lang in (*SYLLABLES, "zz")
    }
    rows = make_edge_case_rows() + [
        (n, generate_text(n, 1 + n % 9, syllables))
        for n, syllables in enumerate([*SYLLABLES.values()] * 1200)
    ]
    result_df = languages.identify_languages(
        documents(spark, rows),
        languages.learn_profiles(documents(spark, training_rows, LABELLED_SCHEMA)),
    )
    assert sort_rows(result_df.collect()) == sort_rows(
        (doc_id, *reference_prediction(text, profiles)) for doc_id, text in rows
    )


def test_filter_removes_only_rows_matching_no_target_language(spark):
    rejected_rows = [
        (50, None, "aa"),
        (51, "", None),
        (52, "12 %% 34", "bb"),
        (53, "совсем другой язык", None),
    ]
    unlabelled_rows = [(None, generate_text(99, 5), None)] * 2
    docs_df = documents(
        spark, TRAINING_ROWS + rejected_rows + unlabelled_rows, LABELLED_SCHEMA
    )
    profiles = languages.learn_profiles(docs_df)
    filtered_df = languages.filter_by_language(docs_df, profiles)
    assert sort_rows(filtered_df.collect()) == sort_rows(
        row for row in docs_df.collect() if row[:3] not in rejected_rows
    )
    assert [
        row.lang
        for row in languages.filter_by_language(docs_df, profiles, ["bb"]).collect()
    ] == ["bb"] * 10


def test_handles_empty_training_set(spark):
    docs_df = documents(spark, [(1, "words"), (2, "42"), (3, None)])
    empty_df = documents(spark, [], LABELLED_SCHEMA)
    profiles = languages.learn_profiles(empty_df)
    assert {
        row[1:] for row in languages.identify_languages(docs_df, profiles).collect()
    } == {("und", 0.0)}
    assert [
        row.doc_id for row in languages.filter_by_language(docs_df, profiles).collect()
    ] == [1]
    assert languages.identify_languages(empty_df, profiles).collect() == []


def test_rejects_profiles_exceeding_row_limit(spark, monkeypatch):
    monkeypatch.setattr(languages, "MOST_PROFILE_ROWS", 10)
    docs_df = documents(spark, TRAINING_ROWS, LABELLED_SCHEMA)
    with pytest.raises(ValueError, match="over 10 rows"):
        languages.identify_languages(docs_df, languages.learn_profiles(docs_df))


def test_held_out_accuracy_has_no_label_leakage(spark, tmp_path):
    docs_df = queries.read_table(spark, data_folder("sf0.01"))
    labels = dict(docs_df.select("doc_id", "lang").collect())
    held_out_ids = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    corrupted_label = when(col("doc_id").isin(held_out_ids), "xx").otherwise(
        col("lang")
    )
    docs_df.withColumn("lang", corrupted_label).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    result = [
        row
        for row in queries.document_languages(spark, str(tmp_path)).collect()
        if row.held_out
    ]
    assert {row.doc_id for row in result} == held_out_ids
    assert sum(row.lang_pred == labels[row.doc_id] for row in result) >= 0.98 * len(
        result
    )
    assert all(0 <= row.score <= 1 for row in result)
