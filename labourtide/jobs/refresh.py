"""Monthly full refresh: load export files, rebuild the marts, and publish the forecast if validation passes."""

import logging
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labourtide.jobs.forecasts import publish_forecast
from labourtide.jobs.ingest import land_files
from labourtide.jobs.marts import publish_marts
from labourtide.jobs.quality import check_marts
from labourtide.session import create_small_dataframe
from labourtide.settings import DEFAULTS, Settings
from labourtide.sources import archive, files
from labourtide.sources.delimited import EXPORT_LAYOUT
from labourtide.sources.schemas import EXPORT_FILES, FEEDS, FORECAST, PANEL, SCORES
from labourtide.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

REFRESH_LOG_TABLE = "refresh_log"
LOG_SCHEMA = (
    "release_date date, total_rows bigint, sector_rows bigint, age_rows bigint, panel_rows bigint, "
    "score_rows bigint, failed_tests int, outcome string, forecast_release date, forecast_rows bigint"
)
_RELEASE_PARTITION_PREFIX = "release_date="


class RefreshLogEntry(NamedTuple):
    """A row of the refresh log. ``forecast_release`` is the release whose forecast is current after the refresh."""

    release_date: date
    total_rows: int
    sector_rows: int
    age_rows: int
    panel_rows: int
    score_rows: int
    failed_tests: int
    outcome: str
    forecast_release: date | None
    forecast_rows: int


def get_last_refresh(warehouse: Warehouse) -> RefreshLogEntry | None:
    """Return the log entry of the latest completed refresh, or None if the log is empty."""
    latest_row = (
        warehouse.read_appended(REFRESH_LOG_TABLE, LOG_SCHEMA)
        .orderBy(F.desc("release_date"))
        .first()
    )
    return RefreshLogEntry(*latest_row) if latest_row else None


def refresh_releases(
    releases_dir: str, warehouse: Warehouse, settings: Settings = DEFAULTS
) -> DataFrame:
    """Step: refresh from each new ``<folder>/release_date=<date>/``, oldest first, and return the log.

    A refresh only replaces tables, and its log row is written last. After a stop at any point, the next run
    therefore repeats the unfinished release from its start and ends with the same tables.
    """
    last_refresh = get_last_refresh(warehouse)
    for name in files.list_names(warehouse.spark, releases_dir):
        if name.startswith(_RELEASE_PARTITION_PREFIX):
            release_date = date.fromisoformat(
                name.removeprefix(_RELEASE_PARTITION_PREFIX)
            )
            if last_refresh is None or release_date > last_refresh.release_date:
                last_refresh = _refresh_release(
                    f"{releases_dir}/{name}",
                    release_date,
                    last_refresh,
                    warehouse,
                    settings,
                )
                warehouse.append_once(
                    REFRESH_LOG_TABLE,
                    create_small_dataframe(warehouse.spark, [last_refresh], LOG_SCHEMA),
                    release_date,
                )
    return warehouse.read_appended(REFRESH_LOG_TABLE, LOG_SCHEMA)


def _refresh_release(
    release_dir: str,
    release_date: date,
    last_refresh: RefreshLogEntry | None,
    warehouse: Warehouse,
    settings: Settings,
) -> RefreshLogEntry:
    land_files(release_dir, EXPORT_LAYOUT, warehouse, settings)
    publish_marts(warehouse, warehouse, settings)
    validation = check_marts(warehouse)
    row_counts = [
        warehouse.written[table].n_rows
        for table in (*(feed.table for feed in FEEDS), PANEL, SCORES)
    ]
    if validation.passed:
        publish_forecast(warehouse, settings)
        return RefreshLogEntry(
            release_date,
            *row_counts,
            0,
            "published",
            release_date,
            warehouse.written[FORECAST].n_rows,
        )
    log.warning(
        "Release %s fails %d schema tests; the forecast stays as it was",
        release_date,
        validation.n_failed,
    )
    previous_forecast = (
        (last_refresh.forecast_release, last_refresh.forecast_rows)
        if last_refresh
        else (None, 0)
    )
    return RefreshLogEntry(
        release_date, *row_counts, validation.n_failed, "blocked", *previous_forecast
    )


def monthly_refresh(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run a full refresh for each unprocessed archived release, publishing a forecast only if the schema tests pass.

    A failing release still overwrites the raw tables and marts, so the failure can be investigated, and it
    does not block later releases. Returns the refresh log, with one row per release.
    """
    exports_df = Warehouse(spark, source).read(EXPORT_FILES)
    warehouse = Warehouse(spark, target)
    if last_refresh := get_last_refresh(warehouse):
        exports_df = exports_df.filter(
            F.col("release_date") > last_refresh.release_date
        )
    with archive.unpacked(
        exports_df, "file_id", ["release_date", "feed"]
    ) as releases_dir:
        return refresh_releases(releases_dir, warehouse, settings)
