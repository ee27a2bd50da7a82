"""File and directory helpers for any Hadoop-compatible file system."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from labourtide.session import new_run_dir


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return the local file system path, or None for remote storage such as HDFS or S3."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's immediate children. The directory must exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory and any missing parents."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Create a unique temporary directory on shared storage, and delete only that directory on exit."""
    temp_dir = new_run_dir(spark)
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    try:
        yield temp_dir
    finally:
        fs.delete(hadoop_path, True)
