"""Jobs that ingest source files into the raw tables and audit their contents."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labourtide.plans import deliveries
from labourtide.session import materialize, run_together
from labourtide.settings import DEFAULTS, Settings
from labourtide.sources import archive, delimited
from labourtide.sources.delimited import DUMP_LAYOUT, EXPORT_LAYOUT, FileLayout
from labourtide.sources.schemas import EXPORT_FILES, FEEDS, TABLE_DUMPS, Feed
from labourtide.sources.warehouse import Warehouse, WriteResult

LINE_QUARANTINE_TABLE = "export_line_quarantine"
SAMPLE_FOLDER = "sample"
SAMPLE_FRACTION = 0.1


def land_files(
    path: str, layout: FileLayout, warehouse: Warehouse, settings: Settings = DEFAULTS
) -> list[WriteResult]:
    """Step: overwrite the three raw tables with the files in ``<path>/feed=<name>/``."""

    def load_feed(feed: Feed) -> WriteResult:
        return warehouse.replace(
            feed.table,
            delimited.read_feed(warehouse.spark, path, feed, layout, settings),
        )

    with delimited.fixed_input_splits(warehouse.spark):
        return run_together(
            warehouse.spark, [partial(load_feed, feed) for feed in FEEDS]
        )


def ingest_exports(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load the latest export release into the raw tables, skipping preamble and footer lines.

    Each release is a full snapshot, so the tables are overwritten. A file delivered twice is loaded once.
    Returns the loaded rows of all three feeds, untrimmed, with null values for placeholders such as ``-``.
    """
    exports_df = archive.filter_known_feeds(Warehouse(spark, source).read(EXPORT_FILES))
    latest_release_df = exports_df.filter(
        F.col("release_date").isin(archive.release_dates(exports_df)[-1:])
    )
    warehouse = Warehouse(spark, target)
    with archive.unpacked(latest_release_df, "file_id", ["feed"]) as unpacked_dir:
        land_files(unpacked_dir, EXPORT_LAYOUT, warehouse, settings)
    return deliveries.union_feeds(warehouse.feeds())


def ingest_table_dumps(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load plain CSV dumps into the raw tables, keeping every row unchanged.

    A dump is a copy of a raw table, so rows with invalid years are kept and left for staging to filter. Returns the
    loaded rows of all three feeds.
    """
    dumps_df = archive.filter_known_feeds(Warehouse(spark, source).read(TABLE_DUMPS))
    warehouse = Warehouse(spark, target)
    with archive.unpacked(dumps_df, None, ["feed"]) as unpacked_dir:
        land_files(unpacked_dir, DUMP_LAYOUT, warehouse, settings)
    return deliveries.union_feeds(warehouse.feeds())


def _read_archived_lines(exports_df: DataFrame, settings: Settings) -> DataFrame:
    return deliveries.classify_lines(
        archive.deduplicate_chunks(archive.split_into_chunks(exports_df)), settings
    )


def export_file_audit(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Reconcile the line counts of every export file and quarantine rejected lines.

    Ingestion drops these lines silently. Returns one row per file, in which the header, blank, loaded and
    rejected lines sum to the file's total line count.
    """
    exports_df = Warehouse(spark, source).read(EXPORT_FILES)
    with archive.large_rows(spark):
        line_summary_df = materialize(
            deliveries.summarize_lines(_read_archived_lines(exports_df, settings))
        )
    Warehouse(spark, target).replace(
        LINE_QUARANTINE_TABLE, deliveries.rejected_lines(line_summary_df)
    )
    return deliveries.file_audit(line_summary_df)


def release_changes(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the values that each monthly release added, removed or revised.

    A full reload overwrites the previous values, so use this diff to trace why a published score changed.
    """
    exports_df = Warehouse(spark, source).read(EXPORT_FILES)
    changes_df = deliveries.diff_releases(
        _read_archived_lines(exports_df, settings),
        archive.release_dates(exports_df),
        settings,
    )
    with archive.large_rows(spark):
        return materialize(changes_df)


def sample_feeds_by_region(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write all raw rows for a random 10% of regions as CSV dumps, and return row counts per region.

    Row-level sampling would leave regions with missing years and feeds. The sample is deterministic for a given seed.
    """
    sampled_feeds = deliveries.sample_regions(
        Warehouse(spark, source).feeds(), SAMPLE_FRACTION, settings.seed
    )
    output_dir = Warehouse(spark, target).folder(SAMPLE_FOLDER)
    run_together(
        spark,
        [
            partial(delimited.write_dump, df, output_dir, feed)
            for feed, df in zip(FEEDS, sampled_feeds)
        ],
    )
    return deliveries.rows_per_region(sampled_feeds)
