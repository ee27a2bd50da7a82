"""Spark session setup and helpers for the shared checkpoint directory that stores intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

_STARTUP_CONFIG = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression makes plans much slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs exceed the default codegen cache size of 100 classes and reuse those classes across steps.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With one user per application, per-session class loaders only add overhead to every generated class.
    "spark.sql.artifact.isolation.enabled": "false",
}
_SQL_DEFAULTS = {
    # The feeds are highly compressible, so Spark would otherwise underestimate their size and broadcast large tables.
    "spark.sql.sources.fileCompressionFactor": "10",
    "spark.sql.session.timeZone": "UTC",
}


def create_session(
    app_name: str = "labourtide", config: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings; master and sizing are left to ``spark-submit``."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**_STARTUP_CONFIG, **(config or {})})
        .getOrCreate()
    )
    _set_config_defaults(spark, _SQL_DEFAULTS)
    return spark


def _set_config_defaults(spark: SparkSession, config: Mapping[str, str]) -> list[str]:
    unset_keys = [key for key in config if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, config[key])
    return unset_keys


@contextmanager
def default_config(spark: SparkSession, config: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply defaults for config keys that are not already set."""
    applied_keys = _set_config_defaults(spark, config)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="labourtide-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_run_dir(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/labourtide-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage so that the result survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes for stored data and very large if unknown."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def force_shuffle_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily keep one shuffle partition per core, even for small shuffles.

    AQE coalesces partitions by size alone, which leaves cores idle when rows are expensive to process.
    """
    return default_config(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k"}
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small or empty DataFrame via Arrow, so the optimizer knows its size and no Python worker is needed."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_together(spark: SparkSession, actions: Sequence[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently so that straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
