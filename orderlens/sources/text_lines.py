"""Read text files of any size in parallel, with line numbers."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    left,
    length,
    monotonically_increasing_id,
    when,
)

from orderlens.operators.joins import lookup_join
from orderlens.runtime import materialize


def map_numbered_lines(
    spark: SparkSession, folder: str, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Transform each ``line`` of all files under a folder, and add its ``file`` and 1-based ``line_no``.

    Lines end in LF or CRLF (optional for the last line), and a leading byte-order mark is ignored. ``transform`` must
    preserve every row and all columns except ``line``. Its result is materialized with each row's position in its
    input split. Only the per-split line counts are sorted, so no text is shuffled.
    """
    text = col("value")
    lines = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("_split"),
        monotonically_increasing_id().alias("_place"),
        when(text.endswith("\r"), left(text, length(text) - 1))
        .otherwise(text)
        .alias("line"),
    )
    transformed = materialize(transform(lines)).withColumn(
        "_part", concat_ws(" ", "file", "_split")
    )
    splits = transformed.groupBy("file", "_split", "_part").agg(
        count("*").alias("lines"), F.max("_place").alias("last")
    )
    line_offset = F.sum("lines").over(
        Window.partitionBy("file").orderBy("_split")
    ) - col("last")
    with_offsets = lookup_join(
        transformed,
        materialize(splits.select("_part", line_offset.alias("_shift"))),
        "_part",
    )
    return with_offsets.withColumn("line_no", col("_place") + col("_shift")).drop(
        "_part", "_split", "_place", "_shift"
    )
