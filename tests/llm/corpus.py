"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from orderlens.runtime import materialize, create_small_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "1234 %%% ---",
    "  leading,  doubled   and trailing spaces.  ",
    "line one.\nline two,\r\nline three\n\n\nit's the end's end",
    "ÉCOLE Straße İstanbul ΟΔΟΣ e\u0301 \u0301x",
    "no\xa0break\xa0 space\u2003 em\u3000 wide\x85 next\u2028 line",
    "漢字とかな、そして한글。",
    "emoji 😀😀 and 𝒜stral 𠀀 letters",
    "nul \x00 and \ufffd and \ufeff and ▁ marks▁ ▁▁",
    "<|endoftext|> <s> </s> <unk> <0x41>",
    " " * 77 + "a" * 300 + "." * 41 + "ab" * 90,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row row_key fingerprint component_id score lang_pred spans names ids n_tokens matches label words family content"
    " payload original page stays cleaned text_sketch a.b"
).split()


def generate_text(
    seed: int, num_words: int, syllables: str = "th er an in on re st ou ble tion"
) -> str:
    rng = random.Random(seed)
    separators = [" "] * 12 + [", ", ". ", ".\n"]
    parts = syllables.split()
    return "".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) + rng.choice(separators)
        for _ in range(num_words)
    ).strip()


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Build rows covering edge-case texts, a very long text, a duplicate row, and duplicate, extreme and null IDs."""
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, generate_text(1, 130_000), generate_text(2, 60)])
    )
    boundary_rows = [
        (-(2**63), generate_text(4, 30)),
        (2**63 - 1, generate_text(5, 30)),
    ]
    return [
        *rows,
        rows[-1],
        (3, generate_text(3, 40)),
        *boundary_rows,
        (None, generate_text(6, 30)),
    ]


def documents(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id BIGINT, text STRING",
) -> DataFrame:
    """Materialize the rows as a multi-file table, with extra columns to test for name collisions."""
    extra_cols = [lit(f"extra {name}").alias(name) for name in CONFLICTING_COLUMNS]
    return materialize(
        create_small_dataframe(spark, rows, schema)
        .repartition(3)
        .select("*", *extra_cols)
    )


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows deterministically for comparison, preserving duplicates."""
    return sorted(map(tuple, rows), key=repr)
