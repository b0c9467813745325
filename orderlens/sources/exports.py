"""Locate the six CSV files of a full export, cast them to their schemas and infer types for unknown columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    coalesce,
    col,
    concat,
    inline,
    length,
    lit,
    raise_error,
    split_part,
    struct,
    substring_index,
    when,
)
from pyspark.sql.types import (
    DecimalType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from orderlens import files
from orderlens.functions.text import quoted_col
from orderlens.functions.times import DATE_OR_TIMESTAMP_MICROS_PATTERN, parse_time
from orderlens.operators.rows import union_by_name
from orderlens.runtime import run_in_parallel
from orderlens.schemas import EXPORT_SCHEMAS, REQUIRED_COLUMNS
from orderlens.sources.csv_files import CsvFiles, read_csv_as_text

# Each table is looked up as "<table>.csv", falling back to the file name that marketplace exports commonly use.
EXPORT_FILE_PATTERNS = {
    "shop_customers": "*_customers_dataset.csv",
    "shop_orders": "*_orders_dataset.csv",
    "order_items": "*_order_items_dataset.csv",
    "order_reviews": "*_order_reviews_dataset.csv",
    "products": "*_products_dataset.csv",
    "category_translation": "product_category_name_translation.csv",
}

_INTEGER_PATTERN = r"-?(?:0|[1-9][0-9]{0,17})"
_MAX_DECIMAL_PRECISION = 38


def find_exports(spark: SparkSession, folder: str) -> dict[str, list[str]]:
    """Map each table to its CSV files or folder of part files. Raise a single error listing all missing tables."""
    paths, errors = _locate_exports(spark, folder)
    if errors:
        raise FileNotFoundError(*errors)
    return paths


def _locate_exports(
    spark: SparkSession, folder: str
) -> tuple[dict[str, list[str]], list[str]]:
    paths = {
        table: files.glob_paths(spark, f"{folder}/{table}.csv")
        or files.glob_paths(spark, f"{folder}/{pattern}")
        for table, pattern in EXPORT_FILE_PATTERNS.items()
    }
    missing = ", ".join(
        f"{table}.csv" for table, matches in paths.items() if not matches
    )
    errors = [f"Missing from {folder}: {missing}."] if missing else []
    return {table: matches for table, matches in paths.items() if matches}, errors


def read_exports(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read all six tables as in ``read_export``. A single error lists all missing files and required columns."""
    paths, file_errors = _locate_exports(spark, folder)

    def open_files(table: str) -> CsvFiles:
        return CsvFiles(
            spark, paths[table], lambda columns: _extra_column_type_aggs(table, columns)
        )

    sources = dict(zip(paths, run_in_parallel(spark, open_files, paths), strict=True))
    column_errors = [
        error
        for table, source in sources.items()
        for error in source.lacking(REQUIRED_COLUMNS[table])
    ]
    if file_errors or column_errors:
        raise (FileNotFoundError if file_errors else ValueError)(
            " ".join(file_errors + column_errors)
        )
    typed_dfs = run_in_parallel(
        spark,
        lambda table: _cast_to_schema(
            sources[table].fields(), table, sources[table].summary
        ),
        sources,
    )
    return dict(zip(sources, typed_dfs, strict=True))


def read_export(spark: SparkSession, path: str | list[str], table: str) -> DataFrame:
    """Read one export and cast it to its table's schema. A value that cannot be cast losslessly fails the read.

    Missing columns that the analysis does not use are filled with nulls. Extra columns follow the schema's columns,
    with types inferred from all their values as in ``infer_column_types``.
    """
    return _cast_to_schema(
        read_csv_as_text(spark, path, REQUIRED_COLUMNS[table]), table
    )


def _cast_to_schema(
    raw_df: DataFrame, table: str, inferred_types: Sequence[Row] = ()
) -> DataFrame:
    """Cast the columns and set each one's ``origin`` metadata to ``expected``, ``absent`` or ``extra``.

    Extra columns require an additional scan unless ``inferred_types`` is provided.
    """
    schema = StructType.fromDDL(EXPORT_SCHEMAS[table])
    schema_columns = [
        (
            _cast_or_raise(table, field).alias(
                field.name, metadata={"origin": "expected"}
            )
            if field.name in raw_df.columns
            else lit(None)
            .cast(field.dataType)
            .alias(field.name, metadata={"origin": "absent"})
        )
        for field in schema
    ]
    if not inferred_types and (
        aggregates := _extra_column_type_aggs(
            table, {name: quoted_col(name) for name in raw_df.columns}
        )
    ):
        (inferred_types,) = raw_df.agg(array(*aggregates).alias("columns")).first()
    extra_columns = [
        quoted_col(inferred.column_name)
        .cast(_spark_type(inferred))
        .alias(inferred.column_name, metadata={"origin": "extra"})
        for inferred in inferred_types
    ]
    return raw_df.select(*schema_columns, *extra_columns)


def _spark_type(inferred: Row) -> str:
    """Map an inferred type to a Spark type. Decimals above the maximum precision stay strings to keep every digit."""
    if (
        inferred.detected_type == "decimal"
        and inferred.whole_digits + inferred.places <= _MAX_DECIMAL_PRECISION
    ):
        return f"decimal({_MAX_DECIMAL_PRECISION}, {inferred.places})"
    return {"integer": "bigint", "timestamp": "timestamp_ntz"}.get(
        inferred.detected_type, "string"
    )


def _cast_or_raise(table: str, field: StructField) -> Column:
    text = col(field.name)
    data_type = field.dataType
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, TimestampNTZType):
        value = parse_time(text, DATE_OR_TIMESTAMP_MICROS_PATTERN)
    elif isinstance(data_type, DecimalType):
        value = when(
            text.rlike(rf"\A[+-]?[0-9]*(?:\.[0-9]{{0,{data_type.scale}}}0*)?\z"),
            text.try_cast(data_type),
        )
    else:
        value = text.try_cast(data_type)
    error_message = concat(
        lit(f"{table}.{field.name} must be {data_type.simpleString()}, but holds: "),
        text,
    )
    return when(text.isNotNull(), coalesce(value, raise_error(error_message)))


def infer_column_types(
    spark: SparkSession, paths: Mapping[str, str | list[str]]
) -> DataFrame:
    """Infer the narrowest type (integer, decimal, timestamp or text) that fits each CSV column's non-empty values.

    Every value is checked, so one mismatch rules out a type. Numbers with leading zeros, like postal codes, stay text.
    """

    def infer_table_types(table: str) -> DataFrame:
        raw_df = read_csv_as_text(spark, paths[table])
        aggregates = _type_inference_aggs(
            {name: quoted_col(name) for name in raw_df.columns}
        )
        inferred_types = raw_df.agg(array(*aggregates).alias("columns")).select(
            inline("columns")
        )
        return inferred_types.select(
            lit(table).alias("source_table"),
            "column_name",
            "column_position",
            "detected_type",
        )

    return union_by_name(run_in_parallel(spark, infer_table_types, paths))


def _extra_column_type_aggs(table: str, columns: Mapping[str, Column]) -> list[Column]:
    schema_columns = StructType.fromDDL(EXPORT_SCHEMAS[table]).names
    return _type_inference_aggs(
        {name: text for name, text in columns.items() if name not in schema_columns}
    )


def _type_inference_aggs(columns: Mapping[str, Column]) -> list[Column]:
    """Build one aggregate per column with its inferred type and maximum lengths before and after the decimal point."""
    return [
        struct(
            lit(name).alias("column_name"),
            lit(position).alias("column_position"),
            _infer_narrowest_type(text).alias("detected_type"),
            F.max(length(substring_index(text, ".", 1))).alias("whole_digits"),
            F.max(length(split_part(text, lit("."), lit(2)))).alias("places"),
        )
        for position, (name, text) in enumerate(columns.items(), 1)
    ]


def _infer_narrowest_type(text: Column) -> Column:
    """Infer a column's type by aggregating each value's bitmask of compatible types with a bitwise AND."""
    integer_bit, decimal_bit, timestamp_bit = 1, 2, 4
    type_mask = bit_and(
        when(text.rlike(rf"\A{_INTEGER_PATTERN}\z"), integer_bit | decimal_bit)
        .when(text.rlike(rf"\A{_INTEGER_PATTERN}\.[0-9]+\z"), decimal_bit)
        .when(parse_time(text).isNotNull(), timestamp_bit)
        .when(text.isNotNull(), 0)
    )
    return (
        when(type_mask == integer_bit | decimal_bit, "integer")
        .when(type_mask == decimal_bit, "decimal")
        .when(type_mask == timestamp_bit, "timestamp")
        .otherwise("text")
    )
