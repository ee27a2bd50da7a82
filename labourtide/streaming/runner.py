"""Write streams to tables with checkpointing, so that queries can be stopped and resumed at any point."""

import threading
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labourtide.session import default_config, is_local_mode
from labourtide.settings import Settings
from labourtide.sources.keyed_table import KeyedTable
from labourtide.sources.warehouse import Warehouse

# Without a watermark, state is never evicted, so use RocksDB to store it on disk instead of the heap.
STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# A query copies the session config at startup, so two queries must not set and restore it concurrently.
_QUERY_START_LOCK = threading.Lock()


def _state_config(spark: SparkSession) -> dict[str, str]:
    """Return the state store config. State partitions are never coalesced, so local mode uses one per core, not 200."""
    if not is_local_mode(spark):
        return STATE_CONFIG
    return {
        **STATE_CONFIG,
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
    }


def run_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    write_batch: Callable[[DataFrame, int], None],
    settings: Settings,
) -> None:
    """Pass each micro-batch's new or updated rows to ``write_batch`` until caught up, or indefinitely if polling.

    On restart, Spark replays the unfinished batch with the same rows and batch ID. ``write_batch`` must be
    idempotent to guarantee exactly-once semantics.

    A callback that joins should first materialize its batch with ``Warehouse.hold_batch``. This also moves the
    batch back to the caller's session; adaptive query execution is disabled in a stateful query's session.
    """
    spark = warehouse.spark
    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", warehouse.folder(f"_checkpoints/{name}"))
        .foreachBatch(write_batch)
    )
    if settings.poll_seconds:
        writer = writer.trigger(processingTime=f"{settings.poll_seconds} seconds")
    else:
        writer = writer.trigger(availableNow=True)
    with _QUERY_START_LOCK, default_config(spark, _state_config(spark)):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    ``dropDuplicates`` would send every duplicate of a row to the same task, whereas partial aggregation combines
    them before the shuffle. A micro-batch's timestamp is stable across retries, so it identifies the batch.
    """
    grouped = stream_df.withColumn("_batch", F.current_timestamp()).groupBy(
        *stream_df.columns
    )
    return (
        grouped.agg((F.min("_batch") == F.max("_batch")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


def upsert_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    keys: Sequence[str],
    settings: Settings,
) -> DataFrame:
    """Upsert the output of a streaming aggregation into a keyed table and return the table's rows."""
    table = KeyedTable(warehouse, name, keys, stream_df.schema)
    run_stream(
        stream_df,
        warehouse,
        name,
        lambda updates_df, _: table.merge(updates_df),
        settings,
    )
    return table.read()
