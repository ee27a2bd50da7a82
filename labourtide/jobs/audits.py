"""Data profiling and audit reports: distributions, coverage gaps and differences between the two rule sets."""

from pyspark.sql import DataFrame, SparkSession

from labourtide.jobs.marts import unique_panel
from labourtide.operators.quantiles import describe
from labourtide.plans import audits, panel, profile
from labourtide.plans.rules import SCHEDULED_RULES, SCRIPT_RULES
from labourtide.settings import DEFAULTS, Settings
from labourtide.sources.schemas import AGE, KNOWN_REGIONS, SECTOR, TOTAL
from labourtide.sources.warehouse import Warehouse


def panel_summary(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles for every numeric panel column."""
    return describe(
        panel.build_labour_panel(Warehouse(spark, source).feeds(), settings),
        panel.MEASURES,
    )


def approx_panel_quantiles(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute approximate percentiles of employment, sector shares and old-age dependency per year."""
    return profile.yearly_quantiles(
        panel.build_labour_panel(Warehouse(spark, source).feeds(), settings)
    )


def country_rollup(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Roll up the panel to country and overall totals for each year."""
    known_regions_df = Warehouse(spark, source).read(KNOWN_REGIONS)
    return profile.country_rollup(
        unique_panel(spark, source, settings), known_regions_df
    )


def label_audit(spark: SparkSession, source: str) -> DataFrame:
    """List every sector and age label with its class under the scheduled and the manual rules."""
    inputs = Warehouse(spark, source)
    return audits.audit_label_classes(inputs.read(SECTOR.table), inputs.read(AGE.table))


def join_losses(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find region-years that the panel join silently drops because they are missing from a feed."""
    return audits.find_unmatched_region_years(
        Warehouse(spark, source).feeds(), settings
    )


def path_disagreements(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List every value that differs between the scheduled and the manual panel."""
    feeds = Warehouse(spark, source).feeds()
    return audits.diff_panels(
        *(
            panel.build_deduplicated_panel(feeds, settings, rules)
            for rules in (SCHEDULED_RULES, SCRIPT_RULES)
        )
    )


def region_coverage(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the panel's regions with the reference list, reporting each one's year range and missing years."""
    known_regions_df = Warehouse(spark, source).read(KNOWN_REGIONS)
    return audits.region_coverage(
        unique_panel(spark, source, settings), known_regions_df, settings
    )


def suspect_totals(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find outlier totals in each region's time series that suggest a misplaced decimal point."""
    return audits.find_outlier_totals(unique_panel(spark, source, settings))


def approx_feed_coverage(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the number of distinct regions in each raw feed, per year and overall."""
    return audits.feed_coverage(Warehouse(spark, source).feeds(), settings)


def region_lineage(spark: SparkSession, source: str) -> DataFrame:
    """Group region names linked by shared codes, to find time series split by a rename."""
    return audits.resolve_region_lineages(Warehouse(spark, source).read(TOTAL.table))
