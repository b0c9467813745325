"""Ingest CSV files into typed tables."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    isnull,
    length,
    lit,
    stack,
    when,
)
from pyspark.sql.types import StructField

from orderlens import files
from orderlens.functions.aggregates import total
from orderlens.functions.text import quoted_col
from orderlens.operators.rows import count_duplicates, union_by_name
from orderlens.runtime import run_in_parallel, materialize, create_small_dataframe
from orderlens.schemas import EXPORT_SCHEMAS
from orderlens.shop import Shop
from orderlens.sources.exports import read_exports
from orderlens.sources.review_files import parse_review_files
from orderlens.sources.stored import KeyedTable, StoredTable

_TYPE_NAMES = {
    "integer": "integer",
    "long": "integer",
    "decimal": "decimal",
    "timestamp_ntz": "timestamp",
}
_COLUMN_REPORT_SCHEMA = """
    source_table STRING, column_name STRING, origin STRING, stored_type STRING,
    row_count BIGINT, null_count BIGINT, distinct_count BIGINT, max_value STRING"""

# Integers and timestamps keep their types because casting them to string is slow; other values are counted as strings.
# Each value goes in the column for its type. The other two hold a placeholder, so a null always means a null value.
_VALUE_COLUMNS = {
    "text": ("string", ""),
    "integer": ("bigint", 0),
    "timestamp": ("timestamp_ntz", "1970-01-01"),
}


def ingest_export(
    spark: SparkSession, csv_folder: str, output: str, as_of: date | None = None
) -> Shop:
    """Write the six tables of a CSV export under ``output``, atomically replacing the previous run's tables.

    All six inputs are checked for existence and required columns before anything is written. The tables share one
    versioned directory and one success marker, so a failed run leaves the previous tables intact.
    """
    tables = read_exports(spark, csv_folder)

    def write_tables(folder: str) -> None:
        run_in_parallel(
            spark,
            lambda name: tables[name].write.parquet(f"{folder}/{name}.parquet"),
            tables,
        )
        files.try_create_marker(spark, f"{folder}/_SUCCESS")

    return Shop.from_folder(
        spark, StoredTable(spark, output).write_with(write_tables).path, as_of
    )


def describe_stored_columns(spark: SparkSession, output: str) -> DataFrame:
    """Profile each column of the latest ingest: origin (``expected``, ``extra`` or ``absent``), type and statistics."""
    folder = StoredTable(spark, output).writes()[-1].path
    tables = {
        name: spark.read.parquet(f"{folder}/{name}.parquet") for name in EXPORT_SCHEMAS
    }

    # Collect max values as observed metrics in the same scan that computes the counts.
    observations = {name: Observation() for name in tables}
    observed = {
        name: df.observe(observations[name], *map(_max_value_as_string, df.schema))
        for name, df in tables.items()
    }

    def to_report_row(stats: Row) -> tuple:
        table = stats.source_table
        field = tables[stats.source_table].schema[stats.column_name]
        column_info = (table, field.name, field.metadata["origin"], _type_name(field))
        # Spark may prune an empty table from the plan, along with its observation.
        max_value = observations[table].get[field.name] if stats.row_count else None
        return (
            *column_info,
            stats.row_count,
            stats.null_count,
            stats.distinct_count,
            max_value,
        )

    return create_small_dataframe(
        spark,
        map(to_report_row, compute_column_stats(spark, observed).collect()),
        _COLUMN_REPORT_SCHEMA,
    )


def _type_name(field: StructField) -> str:
    return _TYPE_NAMES.get(field.dataType.typeName(), "text")


def _max_value_as_string(field: StructField) -> Column:
    """Return an aggregate for the max of a numeric or timestamp column, cast to string."""
    return (
        F.max(lit(None) if _type_name(field) == "text" else quoted_col(field.name))
        .cast("string")
        .alias(field.name)
    )


def compute_column_stats(
    spark: SparkSession, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Compute row, null and exact distinct counts and total text length per column, for source reconciliation."""
    columns = [(name, field) for name, df in tables.items() for field in df.schema]
    column_index = col("column_number")

    def unpivot(name: str, df: DataFrame) -> DataFrame:
        exprs = (
            expr
            for i, (table, field) in enumerate(columns)
            if table == name
            for expr in _unpivot_fields(i, field)
        )
        return df.select(
            stack(lit(len(df.columns)), *exprs).alias("column_number", *_VALUE_COLUMNS)
        )

    # One metadata row per column flags string types and ensures that empty tables' columns appear in the report.
    is_text = (field.dataType.simpleString() == "string" for _, field in columns)
    column_types = create_small_dataframe(
        spark, enumerate(is_text), "column_number INT, is_text BOOLEAN"
    )
    value_counts = count_duplicates(
        union_by_name(unpivot(name, df) for name, df in tables.items())
    )
    is_null = isnull("text") | isnull("integer") | isnull("timestamp")
    stats = (
        union_by_name([value_counts, column_types])
        .groupBy(column_index)
        .agg(
            total("copies").alias("row_count"),
            total("copies", where=is_null).alias("null_count"),
            count_if(~is_null).alias("distinct_count"),
            when(bool_or("is_text"), total(length("text") * col("copies"))).alias(
                "text_length"
            ),
        )
    )
    return stats.select(
        lit([name for name, _ in columns])[column_index].alias("source_table"),
        lit([field.name for _, field in columns])[column_index].alias("column_name"),
        *stats.columns[1:],
    )


def _unpivot_fields(column_index: int, field: StructField) -> list[Column]:
    """Return the column index (much smaller than its table and column names), followed by the ``_VALUE_COLUMNS``."""
    target_column = _type_name(field) if _type_name(field) in _VALUE_COLUMNS else "text"
    return [lit(column_index)] + [
        (quoted_col(field.name) if name == target_column else lit(placeholder)).cast(
            data_type
        )
        for name, (data_type, placeholder) in _VALUE_COLUMNS.items()
    ]


class ReviewStore:
    """Stores valid records from review files in ``reviews`` and invalid records in ``quarantine``.

    Both tables are keyed by file, so reloading a file is idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.reviews = KeyedTable(spark, f"{folder}/reviews", "file_id")
        self.quarantine = KeyedTable(spark, f"{folder}/rejected_reviews", "file_id")

    def load(self, review_files: DataFrame) -> DataFrame:
        """Upsert the parsed records and return all of them, valid or not, with their ``error`` column."""
        records = materialize(parse_review_files(review_files))
        is_valid = col("error").isNull()
        self.quarantine.merge(
            records.where(~is_valid).select("file_id", "error", "record")
        )
        self.reviews.merge(records.where(is_valid).drop("error", "record"))
        return records.drop("record")
