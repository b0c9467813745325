from itertools import combinations_with_replacement

from pyspark.sql.functions import col

from orderlens.llm.expressions import extract_substrings
from orderlens.runtime import create_small_dataframe


def test_extract_substrings_matches_python_slicing_at_block_boundaries(spark):
    spans = list(
        combinations_with_replacement(
            [0, 1, 255, 256, 257, 511, 512, 513, 999, 1000, 5000], 2
        )
    )
    texts = ["", "short", "x" * 512, "a😀é\n字" * 200]
    schema = "text STRING, spans ARRAY<STRUCT<start: INT, end: INT>>"
    df = create_small_dataframe(spark, [(text, spans) for text in texts], schema)
    result = df.select("text", extract_substrings(col("text"), col("spans"))).collect()
    assert dict(result) == {
        text: [text[start:end] for start, end in spans] for text in texts
    }
