"""Streaming jobs for revised totals, which can be late, duplicated or out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labourtide.jobs.revisions import DerivedRegionTable, open_forecast, open_scores
from labourtide.operators.joins import filter_by_batch_keys
from labourtide.plans import revisions
from labourtide.plans.staging import PANEL_KEY
from labourtide.settings import DEFAULTS, Settings
from labourtide.sources.keyed_table import KeyedTable
from labourtide.sources.schemas import KNOWN_REGIONS, REVISIONS, SECTOR
from labourtide.sources.warehouse import Warehouse
from labourtide.streaming.runner import deduplicate_stream, run_stream, upsert_stream

LATEST_REVISIONS = "latest_revisions"
ACTIVITY = "revision_activity"
ACTIVITY_BY_BATCH = "revision_activity_so_far"
ALERTS = "revision_alerts"
SECTOR_FLOORS = "sector_floors"
_ALERT_SCHEMA = (
    "revision_id bigint, year int, region string, total_employed bigint, reason string"
)


def _read_revision_stream(inputs: Warehouse, settings: Settings) -> DataFrame:
    return inputs.stream(REVISIONS, settings.files_per_batch)


def _upsert_revisions(
    table: DerivedRegionTable, inputs: Warehouse, settings: Settings
) -> DataFrame:
    latest_df = revisions.get_latest_revisions(
        _read_revision_stream(inputs, settings), settings
    )
    run_stream(
        latest_df,
        table.warehouse,
        table.name,
        lambda updates_df, _: table.revise(updates_df),
        settings,
    )
    return table.read()


def stream_latest_revisions(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upsert the latest revision of each total. A late-arriving older revision never overwrites it."""
    latest_df = revisions.get_latest_revisions(
        _read_revision_stream(Warehouse(spark, source), settings), settings
    )
    return upsert_stream(
        latest_df, Warehouse(spark, target), LATEST_REVISIONS, PANEL_KEY, settings
    )


def stream_recovery_scores(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Update each region's shock and recovery scores as revised totals arrive."""
    inputs = Warehouse(spark, source)
    warehouse = Warehouse(spark, target)
    scores_df = _upsert_revisions(
        open_scores(inputs, warehouse, settings), inputs, settings
    )
    return scores_df.select(
        "region", *settings.milestones.values(), "shock_magnitude", "recovery_score"
    )


def stream_forecast_refresh(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Refit a region's linear forecast whenever one of its totals is revised."""
    inputs = Warehouse(spark, source)
    warehouse = Warehouse(spark, target)
    return _upsert_revisions(
        open_forecast(inputs, warehouse, settings), inputs, settings
    )


def stream_revision_alerts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Validate incoming revised totals against the panel's rules and emit one alert per invalid revision.

    Superseded revisions are reported too, since they may have been served before they were replaced.
    """
    inputs = Warehouse(spark, source)
    warehouse = Warehouse(spark, target)
    known_regions_df = inputs.read(KNOWN_REGIONS)
    floors_df = warehouse.store(
        SECTOR_FLOORS, revisions.sector_floors(inputs.read(SECTOR.table), settings)
    )

    def write_alerts(batch_df: DataFrame, batch_id: int) -> None:
        revisions_df = warehouse.hold_batch(ALERTS, batch_df)
        alerts_df = revisions.build_alerts(
            revisions_df,
            filter_by_batch_keys(known_regions_df, revisions_df, ["region"]),
            filter_by_batch_keys(floors_df, revisions_df, PANEL_KEY),
        )
        warehouse.append_once(ALERTS, alerts_df, batch_id)

    totals_df = revisions.parse_revisions(
        _read_revision_stream(inputs, settings).filter(~F.col("withdrawn")), settings
    )
    deduplicated_df = deduplicate_stream(
        totals_df.select("revision_id", *PANEL_KEY, "total_employed")
    )
    run_stream(deduplicated_df, warehouse, ALERTS, write_alerts, settings)
    return warehouse.read_appended(ALERTS, _ALERT_SCHEMA)


def stream_revision_activity(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain counts of revisions, withdrawals and late arrivals per publication date."""
    warehouse = Warehouse(spark, target)
    deduplicated_df = deduplicate_stream(
        revisions.revision_activity(
            _read_revision_stream(Warehouse(spark, source), settings)
        )
    )
    daily_table = KeyedTable(
        warehouse,
        ACTIVITY,
        ["published_on"],
        revisions.daily_counts(deduplicated_df).schema,
    )

    def update_counts(batch_df: DataFrame, batch_id: int) -> None:
        # Incrementing the table would double-count a retried batch, so add to the previous batch's totals instead.
        counts_df = revisions.daily_counts(batch_df).union(
            warehouse.read_appended(ACTIVITY_BY_BATCH, daily_table.schema, batch_id - 1)
        )
        warehouse.append_once(
            ACTIVITY_BY_BATCH,
            counts_df.groupBy("published_on").sum().toDF(*counts_df.columns),
            batch_id,
        )
        daily_table.merge(
            warehouse.read_appended(ACTIVITY_BY_BATCH, daily_table.schema, batch_id)
        )

    run_stream(deduplicated_df, warehouse, ACTIVITY, update_counts, settings)
    return daily_table.read()
