"""Helpers for building small tables and comparing results."""

import math
import os
import uuid
from collections.abc import Callable, Iterable, Sequence
from datetime import date
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from orderlens.schemas import EXPORT_SCHEMAS, SCHEMAS
from orderlens.shop import Shop

TABLES = (*SCHEMAS, "model_trees")

# The sample data's export date and the other settings that the SQL definitions assume.
EXPORT_DATE = date(2018, 6, 1)
SAMPLE_SETTINGS = {
    "spark.orderlens.asOf": str(EXPORT_DATE),
    "spark.orderlens.switchDate": "2018-06-08",
    "spark.orderlens.servedVersion": "3",
}

# Disable broadcast joins and partition coalescing so that small tables get the same query plans as large ones.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def data_folder(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the folder."""
    connection = duckdb.connect()
    for name in TABLES:
        connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
    return connection


def write_csv(
    path: Path,
    header: Sequence[str],
    rows: Iterable[Sequence],
    line_end: str = "\n",
    encoding: str = "utf-8",
) -> str:
    def format_field(value: object) -> str:
        text = "" if value is None else str(value)
        return (
            '"' + text.replace('"', '""') + '"' if set(text) & set(',"\r\n') else text
        )

    path.write_bytes(
        "".join(
            ",".join(map(format_field, row)) + line_end for row in (header, *rows)
        ).encode(encoding)
    )
    return str(path)


def write_export(shop: Shop, folder: Path) -> str:
    """Write the shop's six tables as CSV files, with their columns in reverse order."""
    folder.mkdir()
    for name in EXPORT_SCHEMAS:
        df = shop.table(name)
        write_csv(
            folder / f"{name}.csv",
            df.columns[::-1],
            (row[::-1] for row in df.collect()),
        )
    return str(folder)


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of rows Spark reads from files."""
    job_group = uuid.uuid4().hex
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    context.listenerBus().waitUntilEmpty()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    return sum(
        context.statusStore().lastStageAttempt(stage).inputRecords() for stage in stages
    )


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], tolerance: float = 1e-8
) -> None:
    """Assert that the rows match in any order, including duplicates. Floats use a relative tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            _is_close(*pair, tolerance) for pair in zip(row, expected_row)
        ), (row, expected_row)


def assert_matches_sql(result: DataFrame, folder: str, statement: str) -> None:
    """Assert that column names, types and rows match the statement's output in DuckDB over the folder's tables."""
    with connect_duckdb(folder) as connection:
        expected = connection.sql(statement)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert result.dtypes == list(zip(expected.columns, types)), (
            result.dtypes,
            expected.columns,
            types,
        )
        assert_same_rows(result.collect(), expected.fetchall())


def _sort_key(row: tuple) -> list:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return [
        non_floats,
        [float(f"{value:.6e}") for value in row if isinstance(value, float)],
    ]


def _is_close(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float | int):
        return math.isclose(actual, expected, rel_tol=tolerance) or (
            actual * expected <= 0 and abs(actual - expected) < 1e-12
        )
    return actual == expected
