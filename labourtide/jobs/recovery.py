"""Regional shock and recovery analyses that supplement the published scores."""

from pyspark.sql import DataFrame, SparkSession

from labourtide.jobs.marts import unique_panel
from labourtide.plans import audits, growth, panel, profile, scores
from labourtide.plans.staging import PANEL_KEY
from labourtide.session import materialize
from labourtide.settings import DEFAULTS, Settings
from labourtide.sources.schemas import KNOWN_REGIONS
from labourtide.sources.warehouse import Warehouse

COMPARABLE_TOTALS_TABLE = "comparable_totals"


def rebound_scores(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each region's rebound from the shock year, with its pre-shock age structure and sector mix."""
    return scores.rebound_scores(unique_panel(spark, source, settings), settings)


def adverse_regions(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag regions that lost employment in the shock and regions that failed to rebound."""
    return scores.flag_adverse_scores(rebound_scores(spark, source, settings))


def score_definitions_compared(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the sign and rank of each region's published score with those of its rebound score."""
    return scores.compare_definitions(rebound_scores(spark, source, settings), settings)


def lineage_scores(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute recovery scores with series merged across renames, so that renamed regions are still scored."""
    inputs = Warehouse(spark, source)
    feeds = inputs.feeds()
    panel_df = materialize(
        panel.build_labour_panel(feeds, settings).select(
            *PANEL_KEY, "total_employed", *panel.RATIOS
        )
    )
    return scores.lineage_scores(
        panel_df,
        audits.resolve_region_lineages(feeds.total),
        inputs.read(KNOWN_REGIONS),
        settings,
    )


def milestone_sweep(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score shock and recovery from every possible baseline year, to compare the shock with normal years."""
    return scores.milestone_sweep(unique_panel(spark, source, settings), settings)


def years_to_recover(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find when each region regained its baseline employment, and its trough before recovery."""
    return scores.recovery_speed(unique_panel(spark, source, settings), settings)


def region_trajectories(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each region's employment and old-age dependency as arrays ordered by year."""
    return profile.trajectories(
        panel.build_labour_panel(Warehouse(spark, source).feeds(), settings)
    )


def survey_break_adjustment(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Estimate the level shift caused by the questionnaire change, publish adjusted totals and recompute scores."""
    totals_df = materialize(
        unique_panel(spark, source, settings).select(*PANEL_KEY, "total_employed")
    )
    break_estimate = growth.estimate_break(totals_df, settings)
    adjusted_df = Warehouse(spark, target).store(
        COMPARABLE_TOTALS_TABLE,
        growth.comparable_totals(totals_df, break_estimate, settings),
    )
    return growth.with_fit_diagnostics(
        growth.rescore_across_break(adjusted_df, settings), break_estimate
    )
