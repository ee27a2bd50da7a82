"""Apply revised totals to stored tables incrementally, without a full refresh.

The first run initializes the target from the raw tables, and later runs only apply revisions. If the raw tables'
files have changed, for example after a full refresh, the base data is reloaded while preserving the revisions
already applied, and the derived tables are rebuilt.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labourtide.plans import panel, revisions
from labourtide.plans.staging import PANEL_KEY
from labourtide.session import estimated_bytes, run_together
from labourtide.settings import DEFAULTS, Settings
from labourtide.sources.keyed_table import KeyedTable
from labourtide.sources.schemas import AGE, REVISIONS, SECTOR, TOTAL
from labourtide.sources.warehouse import Warehouse

REVISED_TOTALS_TABLE = "revised_totals"
REVISION_QUARANTINE_TABLE = "revision_quarantine"
BREAKDOWNS_TABLE = "panel_breakdowns"
REVISED_SCORES_TABLE = "revised_scores"
REVISED_FORECAST_TABLE = "revised_forecast"
REVISION_HISTORY_TABLE = "revision_history"


def _open_region_year_table(
    source_warehouse: Warehouse,
    warehouse: Warehouse,
    name: str,
    df: DataFrame,
    settings: Settings,
) -> KeyedTable:
    """Open a table at the grain of the total feed (year and region), bucketed by region."""
    n_buckets = (
        estimated_bytes(source_warehouse.read(TOTAL.table)) // settings.bucket_bytes + 1
    )
    return KeyedTable(warehouse, name, PANEL_KEY, df.schema, buckets=n_buckets)


def open_totals(
    source_warehouse: Warehouse, warehouse: Warehouse, settings: Settings = DEFAULTS
) -> KeyedTable:
    """Open the totals table. Unrevised rows come from the current raw feed in ``source_warehouse``."""
    base_df = revisions.base_totals(source_warehouse.read(TOTAL.table), settings)
    table = _open_region_year_table(
        source_warehouse, warehouse, REVISED_TOTALS_TABLE, base_df, settings
    )
    table.create(
        base_df,
        source_warehouse.fingerprint(TOTAL.table),
        keeping=F.isnotnull("revision_id"),
    )
    return table


def _open_breakdowns(
    source_warehouse: Warehouse, warehouse: Warehouse, settings: Settings
) -> KeyedTable:
    breakdowns_df = panel.build_breakdowns(source_warehouse.feeds(), settings)
    table = _open_region_year_table(
        source_warehouse, warehouse, BREAKDOWNS_TABLE, breakdowns_df, settings
    )
    table.create(breakdowns_df, source_warehouse.fingerprint(SECTOR.table, AGE.table))
    return table


def merge_latest_revisions(totals: KeyedTable, batch_df: DataFrame) -> None:
    """Pipeline step: upsert a stored batch holding the latest revision per key into ``totals``.

    Only revisions newer than the stored rows are applied, so the merge is idempotent and order-independent.
    """
    totals.merge(
        revisions.filter_newer_revisions(batch_df, totals.read_for(batch_df, PANEL_KEY))
    )


class DerivedRegionTable:
    """A stored table in which each region's rows are derived from that region's rows in upstream tables.

    ``derive`` receives a DataFrame for ``totals``, followed by one for each of ``other_sources``.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        derive: Callable[..., DataFrame],
        totals: KeyedTable,
        *other_sources: KeyedTable
    ) -> None:
        self.warehouse = warehouse
        self.name = name
        self._derive = derive
        self._totals = totals
        self._sources = (totals, *other_sources)
        derived_df = derive(*(source.read() for source in self._sources))
        self._table = KeyedTable(warehouse, name, ["region"], derived_df.schema)
        self._table.create(
            derived_df, "-".join(source.origin for source in self._sources)
        )

    def revise(self, latest_revisions_df: DataFrame) -> None:
        """Apply the latest revisions to the totals and recompute the affected regions.

        Every region in the batch is recomputed, even if its totals are unchanged, because a previous run may
        have been interrupted between the two merges.
        """
        batch_df = self.warehouse.hold_batch(self.name, latest_revisions_df)
        merge_latest_revisions(self._totals, batch_df)
        affected_dfs = (
            source.read_for(batch_df, ["region"]) for source in self._sources
        )
        self._table.merge(
            self._derive(*affected_dfs), scope=batch_df.select("region").distinct()
        )

    def read(self) -> DataFrame:
        """Return the table's current rows."""
        return self._table.read()


def open_scores(
    source_warehouse: Warehouse, warehouse: Warehouse, settings: Settings = DEFAULTS
) -> DerivedRegionTable:
    """Open the recovery scores table derived from the stored totals.

    The sector and age feeds are re-aggregated only when they change.
    """
    totals, breakdowns = run_together(
        warehouse.spark,
        [
            lambda: open_totals(source_warehouse, warehouse, settings),
            lambda: _open_breakdowns(source_warehouse, warehouse, settings),
        ],
    )
    derive = partial(revisions.revised_scores, settings=settings)
    return DerivedRegionTable(
        warehouse, REVISED_SCORES_TABLE, derive, totals, breakdowns
    )


def open_forecast(
    source_warehouse: Warehouse, warehouse: Warehouse, settings: Settings = DEFAULTS
) -> DerivedRegionTable:
    """Open the linear forecast table derived from the stored totals."""
    derive = partial(revisions.revised_forecast, settings=settings)
    return DerivedRegionTable(
        warehouse,
        REVISED_FORECAST_TABLE,
        derive,
        open_totals(source_warehouse, warehouse, settings),
    )


def merge_revisions(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upsert revised totals, delete withdrawn totals, and quarantine invalid revisions.

    The most recently published revision per key applies, even if revisions are out of order, duplicated or split
    across runs. Returns the active totals, each with the id of the revision that set it, if any.
    """
    source_warehouse = Warehouse(spark, source)
    warehouse = Warehouse(spark, target)
    revisions_df = source_warehouse.read(REVISIONS)
    rejected_df = revisions.rejected_revisions(revisions_df, settings)
    totals, batch_df, _ = run_together(
        spark,
        [
            lambda: open_totals(source_warehouse, warehouse, settings),
            lambda: warehouse.hold_batch(
                REVISED_TOTALS_TABLE,
                revisions.get_latest_revisions(revisions_df, settings),
            ),
            lambda: KeyedTable(
                warehouse,
                REVISION_QUARANTINE_TABLE,
                ["revision_id"],
                rejected_df.schema,
            ).merge(rejected_df),
        ],
    )
    merge_latest_revisions(totals, batch_df)
    return revisions.active_totals(totals.read())


def rescore_after_revisions(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Update the stored scores incrementally, recomputing only the regions whose totals were revised.

    The result matches a full rebuild from the revised totals. Regions with no remaining panel rows are deleted.
    """
    source_warehouse = Warehouse(spark, source)
    scores = open_scores(source_warehouse, Warehouse(spark, target), settings)
    scores.revise(
        revisions.get_latest_revisions(source_warehouse.read(REVISIONS), settings)
    )
    return scores.read()


def revision_history(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish every version of each revised total with its validity interval."""
    revisions_df = Warehouse(spark, source).read(REVISIONS)
    return Warehouse(spark, target).store(
        REVISION_HISTORY_TABLE, revisions.build_revision_history(revisions_df, settings)
    )
