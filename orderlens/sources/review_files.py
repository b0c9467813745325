"""Parse reviews delivered as small CSV files, stored one file per table row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    floor,
    get,
    posexplode_outer,
    size,
    transform,
    when,
)

from orderlens.functions.text import split_csv_fields, split_csv_records, csv_value
from orderlens.functions.times import parse_time

_COLUMNS = (
    "review_id",
    "order_id",
    "review_score",
    "review_comment_title",
    "review_comment_message",
    "review_answer_timestamp",
)

# Splitting a file into records is cheap but parsing fields is not, so large files are repartitioned in chunks.
_RECORDS_PER_CHUNK = 1000


def parse_review_files(files: DataFrame) -> DataFrame:
    """Parse each record into a typed row using its file's header. Missing columns and empty fields are null.

    An invalid record has only its file ID, its raw text in ``record``, and an ``error`` naming the first failed
    check: ``field_count``, ``review_score`` or ``review_answer_timestamp``.
    """
    file_records = files.select(
        "file_id", split_csv_records(col("csv_text")).alias("records")
    )
    with_header = file_records.select(
        "file_id",
        transform(split_csv_fields(get("records", 0)), csv_value).alias("header"),
        F.slice("records", 2, size("records")).alias("records"),
    )
    # An inner explode would make Spark split each file a second time to check whether it has any records.
    records = with_header.select(
        "file_id", "header", posexplode_outer("records").alias("number", "record")
    )
    records = records.dropna(subset="record").repartition(
        "file_id", floor(col("number") / _RECORDS_PER_CHUNK)
    )
    raw_reviews = records.withColumn("fields", split_csv_fields(col("record"))).select(
        "file_id",
        "record",
        (size("fields") != size("header")).alias("misshapen"),
        *(
            csv_value(
                get("fields", array_position("header", name).cast("int") - 1)
            ).alias(name)
            for name in _COLUMNS
        ),
    )

    score = col("review_score")
    answered_at = col("review_answer_timestamp")
    typed_columns = {
        "review_score": when(score.rlike(r"\A[0-9]{1,9}\z"), score.try_cast("int")),
        "review_answer_timestamp": parse_time(answered_at),
    }
    error = when(col("misshapen"), "field_count")
    for name, value in typed_columns.items():
        error = error.when(col(name).isNotNull() & value.isNull(), name)
    return raw_reviews.withColumn("error", error).select(
        "file_id",
        *(
            when(col("error").isNull(), typed_columns.get(name, col(name))).alias(name)
            for name in _COLUMNS
        ),
        "error",
        when(col("error").isNotNull(), col("record")).alias("record"),
    )
