"""Finding and redacting credentials, with SQL functions alone.

Every rule's pattern gives a Boolean query over trigrams. The inverted index names the documents that satisfy it, and
only those are searched with the pattern. Rules without a mandatory trigram, and rows without an id, are scanned fully.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_join,
    arrays_zip,
    coalesce,
    col,
    concat,
    flatten,
    format_string,
    isnull,
    lit,
    octet_length,
    raise_error,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from orderlens.llm.expressions import extract_substrings, prefix_sums
from orderlens.llm.trigram_index import build_index, find_candidates
from orderlens.llm.trigram_queries import MATCH_ALL, trigram_query, trigrams_of
from orderlens.operators.batches import sift
from orderlens.operators.joins import lookup_join
from orderlens.runtime import materialize


@dataclass(frozen=True)
class Rule:
    """Leftmost, non-overlapping matches of a Java ``pattern`` that cannot match the empty string.

    The secret is the match's ``group``, which must end where the match ends; test what follows with a lookahead.
    A match whose secret is shorter than ``min_length`` is dropped, but still uses up its text. The span is the
    secret's, or with ``whole_match`` that of the match, such as an assignment with its name.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False


# Assigned passwords and keys, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)

# Published formats of common credentials.
RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]*+-----END [A-Z ]{1,31}-----)?",
    ),
    Rule("github", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|github_pat_[A-Za-z0-9_]{22,})"),
    Rule("gitlab", r"\bglpat-[A-Za-z0-9_-]{20,}"),
    Rule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("google", r"\bAIza[A-Za-z0-9_-]{35}"),
    Rule(
        "jwt",
        r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}+\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}",
    ),
    Rule(
        "bearer",
        r"(?i)authorization:\x20*bearer\x20+([A-Za-z0-9._~+/=-]+)",
        group=1,
        min_length=16,
    ),
    Rule(
        "url_password",
        r"://[^\s:/@]{1,128}:([^\s:/@]{1,128})(?=@)",
        group=1,
        min_length=4,
    ),
)

PLACEHOLDER = "[SECRET]"


def find_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """For every row, ``doc_id`` and its ``spans``: ``kind``, ``start`` and ``end``, by start and then in rule order.

    Positions count code points from 0, and the end is exclusive. Spans of different rules may overlap. Null and empty
    texts have none. Pass a stored ``trigram_index.build_index`` of the same documents to save building one.
    """
    return _with_spans(docs.select("doc_id", "text"), rules, index).select(
        "row.doc_id", "spans"
    )


def redact(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    placeholder: str = PLACEHOLDER,
    length: str | None = None,
) -> DataFrame:
    """All rows with all their columns, and with each run of touching or overlapping secrets in ``text`` replaced.

    ``length`` may name a column that holds the text's length, to be corrected. Rows without secrets, such as those with
    a null text, stay as they are.
    """
    text, spans = col("row.text"), col("spans")
    # With starts and ends sorted apart, text lies outside of all spans wherever an end comes before the next start.
    starts = concat(array(lit(0)), sort_array(spans["end"])).alias("start")
    ends = concat(sort_array(spans["start"]), array(octet_length(text))).alias("end")
    gaps = F.filter(
        arrays_zip(starts, ends),
        lambda gap, place: (gap.start < gap.end) | place.isin(0, size(spans)),
    )
    cleaned = when(
        size(spans) > 0, array_join(extract_substrings(text, gaps), placeholder)
    ).otherwise(text)
    rows = _with_spans(docs, rules, None).withColumn("cleaned", cleaned)
    row = col("row").withField("text", col("cleaned"))
    if length:
        row = row.withField(
            length,
            when(size(spans) > 0, F.length("cleaned")).otherwise(col("row")[length]),
        )
    return rows.select(row.alias("row")).select("row.*")


def _with_spans(
    docs: DataFrame, rules: Sequence[Rule], index: DataFrame | None
) -> DataFrame:
    """Each document as a struct ``row`` beside its ``spans``. Only likely candidates are shuffled, hot ids salted."""
    if not rules or len({rule.kind for rule in rules}) < len(rules):
        raise ValueError("Give at least one rule, and each a kind of its own.")
    queries = {
        rule.kind: query
        for rule in rules
        if (query := trigram_query(rule.pattern)) != MATCH_ALL
    }
    if index is None:
        index = build_index(docs, set().union(*map(trigrams_of, queries.values())))
    listed = materialize(find_candidates(index, queries))

    rows = docs.select(col("doc_id").cast("bigint"), struct("*").alias("row"))
    suspects, others = sift(rows, listed, "doc_id")
    rows = lookup_join(suspects, listed, "doc_id", "left").unionByName(
        others, allowMissingColumns=True
    )

    def is_candidate(rule: Rule) -> Column:
        return (
            isnull("doc_id") | array_contains("names", rule.kind)
            if rule.kind in queries
            else lit(True)
        )

    text = col("row.text")
    searches = (
        when(
            coalesce(is_candidate(rule), lit(False)) & text.rlike(rule.pattern),
            _search(text, rule, number),
        )
        for number, rule in enumerate(rules)
    )
    found = sort_array(
        flatten(transform(array_compact(array(*searches)), _locate_spans))
    )
    spans = transform(
        found,
        lambda span: struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    return rows.select("row", spans.alias("spans"))


def _search(text: Column, rule: Rule, number: int) -> Column:
    """A rule's matches and secrets in a text, and the gaps between them, from which their positions follow."""
    return struct(
        lit(number).alias("number"),
        lit(rule.kind).alias("kind"),
        lit(rule.min_length).alias("min_length"),
        lit(rule.whole_match).alias("whole_match"),
        split(text, rule.pattern).alias("gaps"),
        regexp_extract_all(text, lit(rule.pattern), 0).alias("matches"),
        regexp_extract_all(text, lit(rule.pattern), rule.group).alias("secrets"),
    )


def _locate_spans(search: Column) -> Column:
    """Each match ends where the gaps and matches up to it add up to, and so does its secret."""
    misplaced = raise_error(
        format_string("The secret of rule %s does not end its match.", search["kind"])
    )

    def step(match: Column, place: Column) -> Column:
        length = F.length(search["gaps"][place]) + F.length(match)
        return when(match.endswith(search["secrets"][place]), length).otherwise(
            misplaced
        )

    spans = zip_with(
        when(search["whole_match"], search["matches"]).otherwise(search["secrets"]),
        prefix_sums(transform(search["matches"], step)),
        lambda covered, end: struct(
            (end - F.length(covered)).alias("start"),
            search["number"].alias("number"),
            search["kind"].alias("kind"),
            end.alias("end"),
        ),
    )
    return F.filter(
        spans,
        lambda _, place: F.length(search["secrets"][place]) >= search["min_length"],
    )
