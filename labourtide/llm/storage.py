"""Materialize intermediate tables to shared storage, so that they survive executor loss."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from labourtide.session import default_config, new_run_dir
from labourtide.sources.files import scratch_folder

Materializer = Callable[[DataFrame], DataFrame]


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes each write's shuffle files as soon as the write completes."""
    return default_config(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def store(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write a frame to a new folder, by default under ``spark.checkpoint.dir``, and return the stored rows."""
    spark = df.sparkSession
    path = path or new_run_dir(spark)
    with shuffle_cleanup(spark):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a ``store`` function whose tables are deleted when the context exits."""
    with scratch_folder(spark) as scratch_dir:
        yield lambda df: store(df, f"{scratch_dir}/{uuid.uuid4().hex}")
