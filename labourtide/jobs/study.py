"""Jobs for the study of whether ageing and sector mix explain recovery, run in full or as individual analyses."""

from pyspark.sql import DataFrame, SparkSession

from labourtide.functions.labels import is_year_in
from labourtide.jobs.marts import publish_panel, unique_panel
from labourtide.jobs.recovery import rebound_scores
from labourtide.plans import (
    event_study,
    panel,
    profile,
    robustness,
    scores,
    segments,
    study,
)
from labourtide.session import materialize, run_together
from labourtide.settings import DEFAULTS, Settings
from labourtide.sources.schemas import KNOWN_REGIONS, PANEL
from labourtide.sources.warehouse import Warehouse

FINDINGS_TABLE = "study_findings"


def publish_study(warehouse: Warehouse, settings: Settings = DEFAULTS) -> DataFrame:
    """Pipeline step: write the chart tables and findings from the stored panel, and return the findings."""
    panel_df = warehouse.read(PANEL)
    baseline_df = materialize(
        panel.deduplicate(panel_df.filter(is_year_in([settings.baseline_year])))
    )
    rebounds_df, medians, *_ = run_together(
        warehouse.spark,
        [
            lambda: warehouse.store(
                "study_scores", scores.rebound_scores(panel_df, settings)
            ),
            lambda: study.baseline_medians(baseline_df, settings),
            lambda: warehouse.replace(
                "study_sector_mix", study.sector_mix(baseline_df, settings)
            ),
            lambda: warehouse.replace(
                "study_trajectories", profile.trajectory_points(panel_df)
            ),
        ],
    )
    warehouse.replace_all(
        {
            "study_adverse_regions": scores.flag_adverse_scores(rebounds_df),
            "study_trend_lines": study.trend_lines(rebounds_df),
            "study_cohorts": study.assign_cohorts(rebounds_df, settings),
            "study_sector_types": study.median_split(
                study.with_sector_type(rebounds_df, medians)
            ),
            FINDINGS_TABLE: study.summarize_findings(rebounds_df, medians, settings),
        }
    )
    return warehouse.read(FINDINGS_TABLE)


def recovery_study(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the panel and run the full study, writing the chart tables and the findings table.

    The study tests whether older regions recovered more slowly, and whether sector mix explains the remaining
    variation. It uses the rebound scores rather than the published scores. Returns one row per finding.
    """
    warehouse = Warehouse(spark, target)
    publish_panel(Warehouse(spark, source), warehouse, settings)
    return publish_study(warehouse, settings)


def _rebounds_with_sector_type(
    spark: SparkSession, source: str, settings: Settings
) -> DataFrame:
    panel_df = unique_panel(spark, source, settings).filter(
        is_year_in(settings.milestones)
    )
    milestones_df = materialize(
        panel_df.select("year", "region", "total_employed", *panel.RATIOS)
    )
    medians = study.baseline_medians(milestones_df, settings)
    return study.with_sector_type(
        scores.rebound_scores(milestones_df, settings), medians
    )


def baseline_sector_mix(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank all regions by pre-shock manufacturing share, and include their healthcare share."""
    return study.sector_mix(unique_panel(spark, source, settings), settings)


def ageing_recovery_fit(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit a linear regression of regional rebound on the pre-shock old-age dependency ratio."""
    return study.ageing_fit(rebound_scores(spark, source, settings))


def sector_recovery_fits(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit a separate linear regression of rebound on each sector's pre-shock share."""
    return study.sector_fits(rebound_scores(spark, source, settings))


def recovery_trend_lines(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Evaluate each regression line at evenly spaced points across its predictor's range, for plotting."""
    return study.trend_lines(rebound_scores(spark, source, settings))


def sector_median_split(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify each region by whether its manufacturing and healthcare shares are above the medians."""
    return study.median_split(_rebounds_with_sector_type(spark, source, settings))


def sector_type_ageing_fits(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit the ageing regression per sector type to test whether sector mix moderates the relationship."""
    return study.ageing_fits_by_type(
        _rebounds_with_sector_type(spark, source, settings)
    )


def manufacturing_cohorts(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the cohorts of regions with the highest and lowest manufacturing shares."""
    return study.assign_cohorts(rebound_scores(spark, source, settings), settings)


def cohort_contrast(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the mean rebounds of the two manufacturing cohorts, with and without the configured outlier."""
    return study.cohort_contrast(
        manufacturing_cohorts(spark, source, settings), settings
    )


def country_study(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the ageing regression and the cohort contrast within each country."""
    known_regions_df = Warehouse(spark, source).read(KNOWN_REGIONS)
    rebounds_with_country_df = materialize(
        study.with_country(rebound_scores(spark, source, settings), known_regions_df)
    )
    return study.country_study(rebounds_with_country_df, settings)


def outlier_influence(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the leave-one-out ageing regression for each region."""
    return robustness.outlier_influence(rebound_scores(spark, source, settings))


def robust_ageing_fit(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit the ageing regression with an estimator that is robust to outlying scores."""
    return robustness.robust_ageing_fit(rebound_scores(spark, source, settings))


def ageing_slope_interval(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the slope of the ageing regression with a 95% bootstrap confidence interval."""
    return robustness.ageing_slope_interval(
        rebound_scores(spark, source, settings), settings
    )


def ageing_event_study(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the yearly employment gap between older and younger regions, relative to the baseline year.

    Effects that begin with the shock suggest a slower recovery. A trend in the pre-shock effects suggests that
    the regions were already diverging.
    """
    return event_study.estimate_ageing_effects(
        unique_panel(spark, source, settings), settings
    )


def recovery_regression(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit a multiple regression of rebound on ageing, sector mix and their interaction."""
    return robustness.recovery_regression(rebound_scores(spark, source, settings))


def recovery_correlations(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the linear and rank correlations of rebound with ageing and with each sector's share."""
    return robustness.correlations(rebound_scores(spark, source, settings))


def shift_share(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Decompose each region's change since the baseline into overall growth, sector mix and regional effects."""
    return study.shift_share(unique_panel(spark, source, settings), settings)


def non_recovery_risk(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict each region's risk of not exceeding its baseline, using features available in the shock year."""
    return segments.predict_non_recovery_risk(
        rebound_scores(spark, source, settings), settings
    )


def region_clusters(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group regions into four clusters by age structure and sector mix."""
    return segments.cluster_regions(_rebounds_with_sector_type(spark, source, settings))
