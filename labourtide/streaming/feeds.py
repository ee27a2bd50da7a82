"""Streaming ingestion of export files and raw feed rows."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from labourtide.plans import deliveries, panel, staging
from labourtide.session import run_together
from labourtide.settings import DEFAULTS, Settings
from labourtide.sources import archive
from labourtide.sources.keyed_table import KeyedTable
from labourtide.sources.schemas import EXPORT_FILES, FEEDS, Feed, RawFeeds
from labourtide.sources.warehouse import Warehouse
from labourtide.streaming.runner import run_stream, upsert_stream

LANDED_CHUNKS = "landed_chunks"
LIVE_PANEL = "live_panel"
_FILE_SCHEMA = "file_id bigint, feed string, release_date date"
_CHUNK_SCHEMA = f"{_FILE_SCHEMA}, lines_before int, landed_in bigint"


def landed_table_name(feed: Feed) -> str:
    """Return the name of the landing table that holds a feed's rows from all releases."""
    return f"landed_{feed.name}"


def stream_export_landing(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Ingest each incoming export file exactly once and return the totals per release and feed."""
    warehouse = Warehouse(spark, target)
    chunk_log = KeyedTable(
        warehouse, LANDED_CHUNKS, archive.CHUNK_KEY, StructType.fromDDL(_CHUNK_SCHEMA)
    )

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The chunk log is the stream's only state. Check only earlier batches, so a retry doesn't skip its own chunks.
        ingested_df = chunk_log.read().filter(F.col("landed_in") < batch_id)
        incoming_df = archive.deduplicate_chunks(archive.split_into_chunks(batch_df))
        new_df = warehouse.hold_batch(
            LANDED_CHUNKS, incoming_df.join(ingested_df, archive.CHUNK_KEY, "left_anti")
        )
        tables = {
            landed_table_name(feed): deliveries.parse_landed_rows(
                new_df, feed, settings
            )
            for feed in FEEDS
        }
        writes = [
            partial(warehouse.append_once, *table, batch_id) for table in tables.items()
        ]
        run_together(
            spark,
            [
                *writes,
                partial(
                    chunk_log.merge,
                    new_df.withColumn("landed_in", F.lit(batch_id).cast("long")),
                ),
            ],
        )

    exports_df = Warehouse(spark, source).stream(EXPORT_FILES, settings.files_per_batch)
    with archive.large_rows(spark):
        run_stream(exports_df, warehouse, LANDED_CHUNKS, ingest_batch, settings)
    files_df = chunk_log.read().filter(F.col("lines_before") == 0)
    landed_dfs = [
        warehouse.read_appended(
            landed_table_name(feed), f"{_FILE_SCHEMA}, {feed.schema}"
        )
        for feed in FEEDS
    ]
    return deliveries.landing_totals(files_df, landed_dfs)


def stream_labour_panel(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Keep the panel current, one row per region and year, while the three feeds arrive independently.

    The batch plan is a single aggregation over the stacked feeds, so it runs as a stream unchanged. Its state
    is one row of sums per region-year, where joining the streams would have to keep every row.
    """
    inputs = Warehouse(spark, source)
    feeds = RawFeeds(
        *(inputs.stream(feed.table, settings.files_per_batch) for feed in FEEDS)
    )
    panel_df = panel.build_deduplicated_panel(feeds, settings).drop("n_copies")
    return upsert_stream(
        panel_df, Warehouse(spark, target), LIVE_PANEL, staging.PANEL_KEY, settings
    )
