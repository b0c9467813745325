"""Path utilities for any Hadoop-compatible file system available to Spark."""

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the scheme of the file system that Spark resolves it to."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def try_create_marker(spark: SparkSession, path: str) -> bool:
    """Create an empty marker file. Return False if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.createNewFile(hadoop_path)


def make_temporary_folder(spark: SparkSession, path: str) -> str:
    """Create a folder that is deleted on application exit. Raise ``FileExistsError`` if the path already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def release_temporary_folder(spark: SparkSession, path: str) -> None:
    """Delete a temporary folder early. No-op unless ``make_temporary_folder`` created it in this application."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.cancelDeleteOnExit(hadoop_path):
        fs.delete(hadoop_path, True)
