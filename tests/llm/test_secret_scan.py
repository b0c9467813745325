"""All credentials in this module are fake test data."""

import hashlib
import random
import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderlens.llm import queries, secret_scan, trigram_index
from orderlens.llm.secret_scan import BASE_RULES, RULES, Rule
from orderlens.llm.trigram_queries import (
    MATCH_ALL,
    AllOf,
    AnyOf,
    trigram_query,
    trigrams_of,
)
from tests.llm.corpus import sort_rows, documents, make_edge_case_rows, generate_text
from tests.support import data_folder

# Reference versions of the base rules: match without a length constraint, then filter by minimum length.
REFERENCE_RULES = (
    BASE_RULES[0],
    Rule("access", "AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", "[0-9a-f]+", 0, 16),
    *RULES[3:],
)

SAMPLES = {
    "assign": "Api_Key' :  \"made/up+value_1",
    "access": "AKIA" + "TEST" * 4,
    "hex": "0123456789abcdef",
    "private_key": "-----BEGIN TEST PRIVATE KEY-----\nbWFkZSB1cA==\n-----END TEST PRIVATE KEY-----",
    "github": "ghp_" + "x" * 36,
    "gitlab": "glpat-" + "x" * 20,
    "slack": "xoxb-" + "x" * 12,
    "stripe": "sk_live_" + "x" * 16,
    "google": "AIza" + "x" * 35,
    "jwt": "eyJxxxxxxxx.eyJxxxxxxxx.xxxxxxxx",
    "bearer": "Authorization: Bearer " + "x" * 16,
    "url_password": "db://someone:madeup@example.invalid",
}


def reference_spans(text: str | None, rules=REFERENCE_RULES, whole=()) -> list[tuple]:
    spans = [
        (
            match.start(0 if rule in whole else rule.group),
            rule_index,
            rule.kind,
            match.end(rule.group),
        )
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def make_rows_with_secrets() -> list[tuple]:
    rng = random.Random(0)
    fragments = [
        "token",
        "SECRET",
        "passwd",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "AKIA",
        "ABCDEFG",
        "deadbeef",
        "12",
        "😀",
        "é",
        "K",
    ]
    rows = [
        (100 + n, f"😀 İ {generate_text(n, 20)} {sample} {sample}")
        for n, sample in enumerate(SAMPLES.values())
    ]
    rows += [(200 + n, "".join(rng.choices(fragments, k=120))) for n in range(300)]
    rows += [
        (-70, "token=secret = " + "x" * 20),
        (None, SAMPLES["access"]),
        (3, SAMPLES["slack"]),
        rows[0],
    ]
    return [*make_edge_case_rows(), *rows, (900, "é token=0123456789abcdef " * 20_000)]


def matches_query(query, text: str) -> bool:
    if isinstance(query, str):
        return query in text.lower()
    return (all if isinstance(query, AllOf) else any)(
        matches_query(term, text) for term in query.terms
    )


def test_trigram_query_extracts_required_trigrams():
    assert trigram_query("AKIA[A-Z]+") == AllOf(frozenset({"aki", "kia"}))
    assert trigram_query("(abc|wxyz)+.*") == AnyOf(
        frozenset({"abc", AllOf(frozenset({"wxy", "xyz"}))})
    )
    assert trigram_query("a[bc]d") == AnyOf(frozenset({"abd", "acd"}))
    for pattern in (
        "[0-9a-f]+",
        "abc|x",
        "(abc)?",
        "(abc)*",
        "a[^b]c",
        r"\p{L}abc",
        "[a[b]]cde",
        "[a&&b]cde",
    ):
        assert trigram_query(pattern) == MATCH_ALL
    assert [
        rule.kind for rule in RULES if trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]


PATTERNS = st.recursive(
    st.sampled_from(["a", "bc", "Abc", "[ab]", "[^a]", ".", r"\d", "é"]),
    lambda inner: st.builds("{}{}".format, inner, inner)
    | st.builds("({}|{})".format, inner, inner)
    | st.builds(
        "(?:{}){}".format, inner, st.sampled_from(["?", "*", "+", "{2}", "{2,4}"])
    ),
    max_leaves=7,
)


@given(PATTERNS, st.data())
@settings(max_examples=300, deadline=None, database=None)
def test_trigram_query_has_no_false_negatives(pattern, data):
    assert matches_query(
        trigram_query(pattern), data.draw(st.from_regex(pattern, fullmatch=True))
    )


def test_posting_list_intersection_returns_exactly_the_matching_documents(spark):
    texts_by_id = dict(make_rows_with_secrets()[:-1])
    rule_queries = {
        rule.kind: trigram_query(rule.pattern) for rule in RULES if rule.kind != "hex"
    }
    expected = {
        doc_id: [
            kind
            for kind in rule_queries
            if matches_query(rule_queries[kind], text or "")
        ]
        for doc_id, text in texts_by_id.items()
    }
    for trigrams in (None, set().union(*map(trigrams_of, rule_queries.values()))):
        index = trigram_index.build_index(
            documents(spark, texts_by_id.items()), trigrams
        )
        actual = dict(trigram_index.find_candidates(index, rule_queries).collect())
        assert actual == {
            doc_id: kinds
            for doc_id, kinds in expected.items()
            if kinds and doc_id is not None
        }


@pytest.mark.parametrize("large", [False, True])
def test_spans_match_brute_force_scan(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    actual = secret_scan.find_secrets(
        documents(spark, make_rows_with_secrets())
    ).collect()
    assert sort_rows(
        (doc_id, list(map(tuple, spans))) for doc_id, spans in actual
    ) == sort_rows(
        (doc_id, reference_spans(text)) for doc_id, text in make_rows_with_secrets()
    )
    assert {span.kind for row in actual for span in row.spans} == SAMPLES.keys()


@pytest.mark.parametrize("step", [1, 7, 100, 1000])
def test_partial_index_matches_filtered_full_index(spark, step):
    trigrams = ["".join(characters) for characters in product("ab]^\\\né😀", repeat=3)]
    docs = documents(
        spark, enumerate("".join(trigrams[offset::90]) for offset in range(90))
    )
    selected_trigrams = trigrams[::-step]
    expected = [
        row
        for row in trigram_index.build_index(docs).collect()
        if row.trigram in selected_trigrams
    ]
    assert {row.trigram for row in expected} == set(selected_trigrams)
    assert sort_rows(
        trigram_index.build_index(docs, selected_trigrams).collect()
    ) == sort_rows(expected)


def test_verifies_only_index_candidates(spark):
    docs = documents(
        spark, [(doc_id, f"{SAMPLES['access']} {SAMPLES['hex']}") for doc_id in (1, 2)]
    )
    secrets_df = secret_scan.find_secrets(
        docs, index=trigram_index.build_index(docs.where("doc_id = 1"))
    )
    assert dict(secrets_df.select("doc_id", "spans.kind").collect()) == {
        1: ["access", "hex"],
        2: ["hex"],
    }


def test_redaction_replaces_only_secrets(spark):
    def reference_redact(text):
        secret_offsets = {
            i for _, start, end in reference_spans(text) for i in range(start, end)
        }
        parts = (
            "[SECRET]" * (i - 1 not in secret_offsets) if i in secret_offsets else char
            for i, char in enumerate(text or "")
        )
        return text and "".join(parts)

    docs = documents(spark, make_rows_with_secrets())
    redacted_df = secret_scan.redact(docs)
    assert redacted_df.columns == docs.columns
    assert sort_rows(redacted_df.collect()) == sort_rows(
        (row.doc_id, reference_redact(row.text), *row[2:]) for row in docs.collect()
    )


def test_handles_empty_tables_and_rules_without_trigrams(spark):
    assert secret_scan.find_secrets(documents(spark, [])).collect() == []
    secrets_df = secret_scan.find_secrets(
        documents(spark, [(1, "pin 1234")]), [Rule("pin", r"\d{4}")]
    )
    assert list(map(tuple, secrets_df.first().spans)) == [("pin", 4, 8)]


def test_rejects_rule_whose_capture_group_does_not_end_the_match(spark):
    with pytest.raises(Exception, match="rule quoted does not end its match"):
        secret_scan.find_secrets(
            documents(spark, [(1, "key <abc>")]), [Rule("quoted", r"key <(\w+)>", 1)]
        ).collect()


def test_report_matches_brute_force_scan_and_uses_no_python_udfs(spark):
    def format_spans(spans):
        return ",".join(":".join(map(str, span)) for span in spans)

    data_dir, expected = data_folder("sf0.01"), []
    for doc in queries.read_table(spark, data_dir).collect():
        base_spans = reference_spans(
            doc.text, REFERENCE_RULES[:3], whole=REFERENCE_RULES[:3]
        )
        counts = [
            sum(span[0] == rule.kind for span in base_spans) for rule in BASE_RULES
        ]
        checksum = hashlib.sha256(format_spans(base_spans).encode()).hexdigest()
        expected.append(
            (
                doc.doc_id,
                *counts,
                checksum,
                format_spans(reference_spans(doc.text, whole=REFERENCE_RULES[:3])),
            )
        )
    report_df = queries.document_secrets(spark, data_dir)
    assert sort_rows(report_df.collect()) == sort_rows(expected)
    assert not re.search(
        "Python|Pandas|Arrow|RDD",
        report_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_report_spans_full_assignment_but_applies_min_length_to_value(spark, tmp_path):
    rows = [
        (1, "😀 Token = '0123456789abcdef'"),
        (2, "password=" + "x" * 11),
        (3, "passwd:" + "x" * 12),
        (4, None),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected_spans = {
        (1, 1, 0, 1): "assign:2:27,hex:11:27",
        (2, 0, 0, 0): "",
        (3, 1, 0, 0): "assign:0:19",
        (4, 0, 0, 0): "",
    }
    assert sort_rows(
        queries.document_secrets(spark, str(tmp_path)).collect()
    ) == sort_rows(
        (*id_and_counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
        for id_and_counts, spans in expected_spans.items()
    )


def test_redaction_does_not_truncate_invalid_utf8_text(spark):
    # The password is fake and the invalid UTF-8 bytes are intentional.
    invalid_utf8 = b"\xf0 cut \xf0 off passwd=madeUp.madeUp and the end"
    docs = spark.range(1).selectExpr(
        "id AS doc_id", f"CAST(X'{invalid_utf8.hex()}' AS STRING) AS text"
    )
    assert (
        secret_scan.redact(docs).first().text
        == "� cut � off passwd=[SECRET] and the end"
    )


@pytest.fixture
def turkish_locale(spark):
    """Temporarily set the JVM default locale to Turkish, where "I" lowercases to a dotless i."""
    locale_class = spark._jvm.java.util.Locale
    original_locale = locale_class.getDefault()
    locale_class.setDefault(locale_class.forLanguageTag("tr"))
    yield
    locale_class.setDefault(original_locale)


def test_reports_and_redacts_secrets_with_uppercase_i_in_turkish_locale(
    spark, turkish_locale, tmp_path
):
    # Both keys are fake. Spark only uses the locale for strings that contain non-ASCII characters.
    docs = documents(
        spark, [(1, f"é {SAMPLES['access']}"), (2, "é API_KEY=" + "x" * 12)]
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    expected_spans = {(1, 0, 1, 0): "access:2:22", (2, 1, 0, 0): "assign:2:22"}
    assert sort_rows(
        queries.document_secrets(spark, str(tmp_path)).collect()
    ) == sort_rows(
        (*id_and_counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
        for id_and_counts, spans in expected_spans.items()
    )
    redacted_df = secret_scan.redact(docs).select("doc_id", "text")
    assert dict(redacted_df.collect()) == {1: "é [SECRET]", 2: "é API_KEY=[SECRET]"}
