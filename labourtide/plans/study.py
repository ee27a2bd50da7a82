"""Analysis of rebound scores by ageing and sector mix: regressions, sector types and cohorts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labourtide.functions.labels import is_year_in
from labourtide.operators.lines import (
    fit_per_predictor,
    linear_fit_aggs,
    evaluate_fitted_lines,
)
from labourtide.operators.quantiles import exact_medians
from labourtide.operators.ranking import top_n_rows, add_row_number
from labourtide.operators.reshape import aggregate_rows
from labourtide.plans.panel import DEPENDENCY, RATIOS, SHARES, snapshot
from labourtide.session import materialize
from labourtide.settings import DEFAULTS, Settings

SECTOR_TYPES = ["neither", "manufacturing-heavy", "healthcare-heavy", "both"]
TREND_LINE_STEPS = 100

# Short names for the three ratios, used in findings and model terms.
SHORT_NAMES = dict(zip(RATIOS, ["dependency", "manufacturing", "healthcare"]))

Medians = Mapping[str, float | None]


def ageing_points(rebounds: DataFrame) -> DataFrame:
    """Keep the regions that have both a dependency ratio and a score."""
    return rebounds.dropna(subset=[DEPENDENCY, "recovery_score"])


def _score_fit_aggs(predictor: str) -> list[Column]:
    return linear_fit_aggs(F.col(predictor), F.col("recovery_score"))


def _score_fit_aggs_with_count(predictor: str) -> list[Column]:
    return [
        F.regr_count("recovery_score", predictor).alias("n_regions"),
        *_score_fit_aggs(predictor),
    ]


def ageing_fit(rebounds: DataFrame) -> DataFrame:
    """Fit a least-squares regression of the score on old-age dependency and return one row."""
    return rebounds.agg(*_score_fit_aggs_with_count(DEPENDENCY))


def sector_fits(rebounds: DataFrame) -> DataFrame:
    """Fit a separate linear regression of the score on each sector's share."""
    return aggregate_rows(
        rebounds,
        (
            [F.lit(share).alias("predictor"), *_score_fit_aggs_with_count(share)]
            for share in SHARES
        ),
    )


def trend_lines(rebounds: DataFrame) -> DataFrame:
    """Return the points for plotting each of the three regression lines."""
    return evaluate_fitted_lines(
        fit_per_predictor(rebounds, RATIOS, "recovery_score"), TREND_LINE_STEPS
    )


def sector_mix(deduped_panel: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Rank all regions in the baseline year by descending manufacturing share."""
    shares = snapshot(deduped_panel, settings.baseline_year, SHARES)
    return add_row_number(
        shares, [F.desc_nulls_last("manufacturing_share"), "region"], "place"
    )


def baseline_medians(
    deduped_panel: DataFrame, settings: Settings = DEFAULTS
) -> Medians:
    """Compute the exact median of each share over all regions in the baseline year, including unscored ones."""
    return exact_medians(
        snapshot(deduped_panel, settings.baseline_year, SHARES), SHARES
    )


def _median_columns(share_medians: Medians) -> dict[str, Column]:
    return {
        f"{SHORT_NAMES[share]}_median": F.lit(share_medians[share]).cast("double")
        for share in SHARES
    }


def with_sector_type(rebounds: DataFrame, share_medians: Medians) -> DataFrame:
    """Add both medians and a ``sector_type`` indicating which shares are strictly above their median."""
    is_manufacturing_heavy = F.col("manufacturing_share") > F.col(
        "manufacturing_median"
    )
    is_healthcare_heavy = F.col("healthcare_share") > F.col("healthcare_median")
    sector_type = (
        F.when(is_manufacturing_heavy & is_healthcare_heavy, "both")
        .when(is_manufacturing_heavy, "manufacturing-heavy")
        .when(is_healthcare_heavy, "healthcare-heavy")
        .otherwise("neither")
    )
    return rebounds.withColumns(_median_columns(share_medians)).withColumn(
        "sector_type", sector_type
    )


def median_split(classified: DataFrame) -> DataFrame:
    """Select the published columns from the output of ``with_sector_type``."""
    return classified.select(
        "region",
        *SHARES,
        "recovery_score",
        "manufacturing_median",
        "healthcare_median",
        "sector_type",
    )


def ageing_fits_by_type(classified: DataFrame) -> DataFrame:
    """Compute the ageing regression, mean dependency ratio and mean score per sector type."""
    return (
        ageing_points(classified)
        .groupBy("sector_type")
        .agg(
            F.count("*").alias("n_regions"),
            F.avg(DEPENDENCY).alias("mean_dependency"),
            F.avg("recovery_score").alias("mean_recovery"),
            *_score_fit_aggs(DEPENDENCY),
        )
    )


def assign_cohorts(
    rebounds: DataFrame, settings: Settings = DEFAULTS, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Select ``top`` and ``bottom`` cohorts from one ranking by manufacturing share. With few regions they overlap."""
    eligible = rebounds.dropna(subset=["manufacturing_share"])
    desc_order = [F.desc("manufacturing_share"), F.asc("region")]
    asc_order = [F.asc("manufacturing_share"), F.desc("region")]
    top = top_n_rows(
        eligible, desc_order, settings.cohort_size, partition_by
    ).withColumn("cohort", F.lit("top"))
    bottom = top_n_rows(
        eligible, asc_order, settings.cohort_size, partition_by
    ).withColumn("cohort", F.lit("bottom"))
    rank = F.row_number().over(
        Window.partitionBy(*partition_by, "cohort").orderBy(*desc_order)
    )
    return top.unionByName(bottom).select(
        *partition_by,
        "cohort",
        rank.alias("place"),
        "region",
        *SHARES,
        "recovery_score",
    )


def _mean_score(condition: Column) -> Column:
    return F.avg(F.when(condition, F.col("recovery_score")))


def _contrast_aggs() -> list[Column]:
    top_mean, bottom_mean = (
        _mean_score(F.col("cohort") == name) for name in ("top", "bottom")
    )
    return [
        top_mean.alias("top_mean"),
        bottom_mean.alias("bottom_mean"),
        (bottom_mean - top_mean).alias("gap"),
    ]


def cohort_contrast(cohorts: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return one row with the gap between cohort mean scores, with and without the outlier in the bottom cohort."""
    is_bottom_non_outlier = (F.col("cohort") == "bottom") & ~F.col("region").eqNullSafe(
        settings.outlier
    )
    means = cohorts.agg(
        *_contrast_aggs(),
        F.count_if(is_bottom_non_outlier).cast("int").alias("n_bottom_without"),
        _mean_score(is_bottom_non_outlier).alias("bottom_mean_without"),
    )
    return means.withColumn(
        "gap_without", F.col("bottom_mean_without") - F.col("top_mean")
    )


def with_country(rebounds: DataFrame, known_regions: DataFrame) -> DataFrame:
    """Add ``country_code`` to the scores, dropping regions that are not in ``known_regions``."""
    return rebounds.join(known_regions.select("region", "country_code"), "region")


def country_study(rebounds: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute the ageing regression and cohort contrast per country from the output of ``with_country``."""
    fits = rebounds.groupBy("country_code").agg(
        F.count("*").alias("n_regions"), *_score_fit_aggs(DEPENDENCY)
    )
    contrasts = (
        assign_cohorts(rebounds, settings, ["country_code"])
        .groupBy("country_code")
        .agg(*_contrast_aggs())
    )
    return fits.join(contrasts, "country_code", "left")


def summarize_findings(
    rebounds: DataFrame, share_medians: Medians, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the study's summary statistics, one ``finding`` per row."""
    aggs = [F.count("*").cast("double").alias("n_regions")]
    for ratio, short_name in SHORT_NAMES.items():
        slope, intercept = _score_fit_aggs(ratio)
        aggs += [
            slope.alias(f"{short_name}_slope"),
            intercept.alias(f"{short_name}_intercept"),
        ]
    overall = rebounds.agg(*aggs).withColumns(_median_columns(share_medians))
    contrast = cohort_contrast(assign_cohorts(rebounds, settings), settings)
    return overall.unpivot([], None, "finding", "figure").unionByName(
        contrast.unpivot(
            [], ["top_mean", "bottom_mean", "gap", "gap_without"], "finding", "figure"
        )
    )


def shift_share(deduped_panel: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute the shift-share decomposition of each region's employment change from baseline to recovery year.

    ``overall_effect`` is the change expected at the combined growth rate of all regions. ``mix_effect`` is the
    additional gain or loss from its sectors growing faster or slower overall. ``own_effect`` is the residual.
    Regions need all three employment counts in both years; a sector with zero baseline employment is assigned
    zero growth.
    """
    sector_exprs = {
        "manufacturing": "manufacturing_employed",
        "healthcare": "healthcare_employed",
        "rest": "total_employed - manufacturing_employed - healthcare_employed",
        "total": "total_employed",
    }
    years = {"before": settings.baseline_year, "after": settings.recovery_year}
    counts = [
        F.expr(f"max(if(year = {year}, {count_sql}, NULL)) AS {sector}_{period}")
        for sector, count_sql in sector_exprs.items()
        for period, year in years.items()
    ]
    regions = materialize(
        deduped_panel.filter(is_year_in(years.values()))
        .groupBy("region")
        .agg(*counts)
        .dropna()
    )
    rates = (
        f"coalesce(try_divide(sum({name}_after), sum({name}_before)) - 1, 0) AS {name}"
        for name in sector_exprs
    )
    expected_change_sql = " + ".join(
        f"{name}_before * growth.{name}" for name in sector_exprs if name != "total"
    )
    return regions.withColumn(
        "growth", regions.agg(F.struct(*map(F.expr, rates))).scalar()
    ).selectExpr(
        "region",
        "total_after - total_before AS change",
        "total_before * growth.total AS overall_effect",
        f"{expected_change_sql} - total_before * growth.total AS mix_effect",
        f"total_after - total_before - ({expected_change_sql}) AS own_effect",
    )
