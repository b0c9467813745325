"""Utilities for Spark sessions, shared scratch storage, size estimation and concurrent jobs."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderlens import files

T = TypeVar("T")
R = TypeVar("R")

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every column expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single report exceeds the default codegen cache size of 100 classes, and most reports reuse those classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Let AQE prefer a shuffled hash join to a sort-merge join when every partition on one side is within this size.
_QUERY_DEFAULTS = {"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m"}

_SCOPED_SCRATCH_FOLDERS: ContextVar[list[str]] = ContextVar("short_lived_folders")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Resource sizing is left to the cluster configuration."""
    builder = SparkSession.builder.appName("orderlens").config(
        map={**_STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for name, value in get_unset_defaults(spark, _QUERY_DEFAULTS).items():
        spark.conf.set(name, value)
    return spark


def get_unset_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> dict[str, str]:
    """Return the defaults whose keys are not set in the session config."""
    return {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings within a ``with`` block and restore them on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def ensure_checkpoint_folder(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        folder = _create_temp_folder(spark, tempfile.gettempdir())
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a temp folder on shared storage, scoped to the application or the enclosing ``short_lived_scratch``."""
    folder = _create_temp_folder(spark, ensure_checkpoint_folder(spark))
    _SCOPED_SCRATCH_FOLDERS.get([]).append(folder)
    return folder


def _create_temp_folder(spark: SparkSession, parent: str) -> str:
    return files.make_temporary_folder(spark, f"{parent}/orderlens-{uuid.uuid4().hex}")


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Clean up scratch folders created in a ``with`` block on exit. Streaming jobs need this for each micro-batch."""
    folders = []
    token = _SCOPED_SCRATCH_FOLDERS.set(folders)
    try:
        yield
    finally:
        _SCOPED_SCRATCH_FOLDERS.reset(token)
        for folder in folders:
            files.release_temporary_folder(spark, folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared scratch storage so it survives executor loss and has a known size."""
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate a DataFrame's total input size without executing it. Inputs of unknown size count as very large."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).computeStats().sizeInBytes()))
        for i in range(leaves.size())
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python rows, with size statistics available to the optimizer."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_in_parallel(
    spark: SparkSession, work: Callable[[T], R], items: Iterable[T], threads: int = 10
) -> list[R]:
    """Run independent Spark jobs concurrently in the caller's job group and return their results in input order."""
    with ThreadPoolExecutor(threads) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(work), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


@contextmanager
def meanwhile(spark: SparkSession, work: Callable[[], R]) -> Iterator[Future[R]]:
    """Run Spark jobs on a background thread in the caller's job group. Exiting the ``with`` block waits for them."""
    with ThreadPoolExecutor(1) as pool:
        yield pool.submit(copy_context().run, inheritable_thread_target(spark)(work))
