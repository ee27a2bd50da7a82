"""Jobs that build the staging layer and the panel and scores marts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labourtide.plans import panel, scores, staging
from labourtide.plans.rules import SCHEDULED_RULES, SCRIPT_RULES, TransformRules
from labourtide.session import run_together, create_small_dataframe
from labourtide.settings import DEFAULTS, Settings
from labourtide.sources.schemas import (
    AGE,
    FEEDS,
    PANEL,
    SCORES,
    SECTOR,
    TOTAL,
    RawFeeds,
)
from labourtide.sources.warehouse import Warehouse

SECTOR_CLASSES_TABLE = "sector_classes"
PANEL_EXPORT_TABLE = "panel_export"
PANEL_PREVIEW_TABLE = "panel_preview"
PREVIEW_ROWS = 10


def publish_panel(
    inputs: Warehouse,
    warehouse: Warehouse,
    settings: Settings = DEFAULTS,
    rules: TransformRules = SCHEDULED_RULES,
) -> DataFrame:
    """Step: build the panel from the raw tables in ``inputs`` and overwrite the panel table."""
    return warehouse.store(
        PANEL, panel.build_labour_panel(inputs.feeds(), settings, rules)
    )


def publish_marts(
    inputs: Warehouse, warehouse: Warehouse, settings: Settings = DEFAULTS
) -> DataFrame:
    """Step: overwrite the panel table, then the scores table, and return the scores."""
    panel_df = publish_panel(inputs, warehouse, settings)
    return warehouse.store(SCORES, scores.recovery_scores(panel_df, settings))


def stage_total(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Stage the total employment feed with integer years and headcounts, and region names without codes."""
    return staging.stage_total(Warehouse(spark, source).read(TOTAL.table), settings)


def stage_sector(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Stage manufacturing and healthcare employment per region and year."""
    return staging.stage_sector(Warehouse(spark, source).read(SECTOR.table), settings)


def stage_age(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Stage the child, working-age and older population per region and year."""
    return staging.stage_age(Warehouse(spark, source).read(AGE.table), settings)


def labour_panel(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the region-by-year panel of employment, sector shares and old-age dependency.

    Only region-years present in all three feeds are included; ``join_losses`` lists the rest. Nearly every other
    result depends on this table.
    """
    return publish_panel(Warehouse(spark, source), Warehouse(spark, target), settings)


def recovery_scores(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the panel and each region's shock and recovery scores relative to its baseline.

    Returns the scores table, with one row per region. A region missing a milestone year keeps its row with a
    null score, so that the schema tests catch it.
    """
    return publish_marts(Warehouse(spark, source), Warehouse(spark, target), settings)


def script_panel(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the panel using the manual transformation's rules for trimming, labels and rounding.

    Use this to reproduce manually generated figures. It overwrites the same table as ``labour_panel``.
    """
    return publish_panel(
        Warehouse(spark, source), Warehouse(spark, target), settings, SCRIPT_RULES
    )


def script_scores(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run the manual transformation: publish its panel, then each region's rebound from the shock year.

    This overwrites the same tables as ``recovery_scores`` but defines recovery differently, so use a separate
    target unless downstream consumers should see this definition.
    """
    warehouse = Warehouse(spark, target)
    panel_df = publish_panel(
        Warehouse(spark, source), warehouse, settings, SCRIPT_RULES
    )
    return warehouse.store(
        SCORES, scores.rebound_scores(panel_df, settings, SCRIPT_RULES)
    )


def unique_panel(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the panel deduplicated by region and year, with a duplicate count for each key."""
    return panel.build_deduplicated_panel(Warehouse(spark, source).feeds(), settings)


def build_layers(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Register the staging and intermediate layers as temp views and the two marts as catalog tables.

    The views are session-scoped. Returns each relation's type and row and column counts, read back from the catalog.
    """
    inputs = Warehouse(spark, source)
    warehouse = Warehouse(spark, target)
    for feed in FEEDS:
        inputs.read(feed.table).createOrReplaceTempView(feed.table)
    feeds = RawFeeds(*(spark.table(feed.table) for feed in FEEDS))

    layers = {}
    for name, layer, df in (
        ("stg_total_employment", "staging", staging.stage_total(feeds.total, settings)),
        (
            "stg_sector_employment",
            "staging",
            staging.stage_sector(feeds.sector, settings),
        ),
        ("stg_age_demographics", "staging", staging.stage_age(feeds.age, settings)),
        (
            "int_labour_joined",
            "intermediate",
            panel.build_labour_panel(feeds, settings),
        ),
    ):
        df.createOrReplaceTempView(name)
        layers[name] = layer
    warehouse.replace_in_catalog(PANEL, spark.table("int_labour_joined"))
    warehouse.replace_in_catalog(
        SCORES, scores.recovery_scores(spark.table(PANEL), settings)
    )
    layers.update({PANEL: "marts", SCORES: "marts"})

    relations = {name: spark.table(name) for name in layers}
    row_counts = run_together(
        spark, [relation.count for relation in relations.values()]
    )
    kinds = [
        "view" if spark.catalog.getTable(name).isTemporary else "table"
        for name in layers
    ]
    column_counts = [len(relation.columns) for relation in relations.values()]
    schema = (
        "relation_name string, layer string, kind string, n_rows bigint, n_columns int"
    )
    return create_small_dataframe(
        spark, zip(layers, layers.values(), kinds, row_counts, column_counts), schema
    )


def sector_class_pivot(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish sector employment pivoted on the classes present, and return it with all three class columns."""
    raw_df = Warehouse(spark, source).read(SECTOR.table)
    pivoted_df = Warehouse(spark, target).store(
        SECTOR_CLASSES_TABLE, staging.sector_classes(raw_df, settings, SCRIPT_RULES)
    )
    class_cols = [f"{name}_employed" for name in SCRIPT_RULES.sectors.classes]
    missing_cols = {
        name: F.lit(None).cast("long")
        for name in class_cols
        if name not in pivoted_df.columns
    }
    return pivoted_df.withColumns(missing_cols).select(*staging.PANEL_KEY, *class_cols)


def sorted_panel_export(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the panel with row numbers, sorted by region and year across files, and a preview of its first rows."""
    warehouse = Warehouse(spark, target)
    panel_df = panel.build_labour_panel(Warehouse(spark, source).feeds(), settings)
    export_df = warehouse.store(
        PANEL_EXPORT_TABLE, panel.with_export_row_number(panel_df)
    )
    warehouse.replace(PANEL_PREVIEW_TABLE, panel.preview(export_df, PREVIEW_ROWS))
    return export_df
