"""Models of yearly employment growth, pooled across all regions."""

from statistics import median
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labourtide.functions.numbers import round_whole
from labourtide.plans.scores import percent_change
from labourtide.settings import DEFAULTS, Settings

# Prior weight of the pooled growth, in years of regional history, used when it cannot be estimated.
_DEFAULT_PRIOR_YEARS = 1.0
_PERSISTENCE_GRID = np.linspace(0.2, 1, 801)
# A fit is poor if its RMSE on the yearly means exceeds both this many standard errors and the rounding tolerance.
_POOR_FIT_ERRORS = 3
_NEGLIGIBLE_MISFIT = 1e-4


def yearly_growth(totals_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute each region's year-over-year log ``growth`` from one total per region and year.

    A value far from the region's median is more likely a misplaced decimal point than real growth, so deviations
    beyond ``plausible_growth`` are increasingly downweighted. Consistently fast growth is preserved. The median
    is padded with two zero-growth years so that a single bad value cannot dominate a short series.
    """
    window = Window.partitionBy("region").orderBy("year")
    log_total = F.log("total_employed")
    growth = F.when(
        F.lag("year").over(window) == F.col("year") - 1,
        log_total - F.lag(log_total).over(window),
    )
    growth_df = totals_df.filter(F.col("total_employed") > 0).select(
        "region", "year", growth.alias("growth")
    )
    sorted_growth = F.sort_array(
        F.concat(
            F.collect_list("growth").over(Window.partitionBy("region")),
            F.lit([0.0, 0.0]),
        )
    )
    median_growth = F.expr(
        "(ordered[size(ordered) div 2] + ordered[(size(ordered) - 1) div 2]) / 2"
    )
    deviation = F.col("growth") - median_growth
    weight = F.least(
        F.try_divide(F.lit(settings.plausible_growth), deviation) ** 2, F.lit(1.0)
    )
    growth_df = growth_df.dropna(subset=["growth"]).withColumn("ordered", sorted_growth)
    return growth_df.select(
        "region", "year", (median_growth + deviation * weight).alias("growth")
    )


def _yearly_means(df: DataFrame, column: str) -> dict[int, float]:
    return dict(df.dropna(subset=[column]).groupBy("year").avg(column).collect())


def pooled_forecast(totals_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Forecast the panel's final years from the earlier ones, alongside the ``actual`` holdout totals.

    Growth is modelled as a shared year effect plus a regional drift plus noise. Year effects absorb shocks,
    and their median represents a typical future year. Each drift is shrunk toward zero by the ratio of noise
    variance to drift variance (Efron and Morris, 1975), so a short series relies more on the pooled growth
    and a region with no history uses it alone. ``totals_df`` is scanned three times.
    """
    cutoff_year = settings.last_year - settings.horizon
    year = F.col("year")
    total = F.col("total_employed")
    growth_df = yearly_growth(totals_df.filter(year <= cutoff_year), settings)
    year_effects = _yearly_means(growth_df, "growth")
    effects_array = F.lit([year_effects.get(y, 0.0) for y in settings.years])
    excess = F.col("growth") - F.get(effects_array, year - settings.first_year)
    drifts_df = growth_df.groupBy("region").agg(
        F.count(excess).alias("n"),
        F.avg(excess).alias("drift"),
        F.var_pop(excess).alias("variance"),
    )
    pooled_growth = median(year_effects.values()) if year_effects else 0.0
    shrunk_drift = (
        F.col("drift") * F.col("n") / (F.col("n") + _estimate_prior_years(drifts_df))
    )

    base_col = f"employed_{cutoff_year}"
    holdout = [
        F.struct(
            F.lit(target_year).alias("year"),
            F.max(F.when(year == target_year, total)).alias("actual"),
        )
        for target_year in range(cutoff_year + 1, settings.last_year + 1)
    ]
    grouped = totals_df.filter(year >= cutoff_year).groupBy("region")
    yhat = F.col(base_col) * F.exp(
        (pooled_growth + F.coalesce(shrunk_drift, F.lit(0.0))) * (year - cutoff_year)
    )
    return (
        grouped.agg(
            F.max(F.when(year == cutoff_year, total)).alias(base_col),
            F.array(*holdout).alias("held_out"),
        )
        .filter(F.col(base_col) > 0)
        .join(drifts_df, "region", "left")
        .select("*", F.inline("held_out"))
        .select("region", "year", base_col, "actual", yhat.alias("yhat"))
    )


def _estimate_prior_years(drifts_df: DataFrame) -> float:
    """Estimate the ratio of noise variance to true drift variance by the method of moments."""
    n = F.col("n")
    within = F.try_divide(F.sum(n * F.col("variance")), F.sum(n - 1))
    between = F.avg(F.col("drift") ** 2) - within * F.avg(1 / n)
    noise_variance, drift_variance = drifts_df.agg(within, between).first()
    if noise_variance is None:
        return _DEFAULT_PRIOR_YEARS
    return noise_variance / drift_variance if drift_variance > 0 else float("inf")


class StructuralBreak(NamedTuple):
    """Estimated deviation of employment from its trend, on a log scale.

    Attributes:
        shock: Deviation from the trend in the shock year.
        persistence: Ratio of each year's recovery to the previous year's.
        shift: Permanent level shift in the break year.
        misfit: Root mean square error of the model on the yearly means.
        poor_fit: Whether the misfit exceeds what sampling error explains, making the shift unreliable.
    """

    shock: float
    persistence: float
    shift: float
    misfit: float = 0.0
    poor_fit: bool = False


def estimate_break(
    totals_df: DataFrame, settings: Settings = DEFAULTS
) -> StructuralBreak | None:
    """Separate the level shift caused by the new questionnaire from the recovery in the same year.

    Recovery accumulates yearly at a constant or geometrically decaying rate, whereas the shift happens once. The
    recovery's size is independent of the shock's, so any part of the loss may be permanent. Excess growth is measured
    against each region's pre-shock mean, and all three components are fitted to its yearly means. Returns ``None``
    unless the data covers the shock year, the break year and three other post-shock years.
    """
    pre_shock_growth = F.when(F.col("year") < settings.shock_year, F.col("growth"))
    excess = F.col("growth") - F.avg(pre_shock_growth).over(
        Window.partitionBy("region")
    )
    growth_df = (
        yearly_growth(totals_df, settings)
        .withColumn("excess", excess)
        .dropna(subset=["excess"])
    )
    grouped = growth_df.filter(F.col("year") >= settings.shock_year).groupBy("year")
    rows = sorted(
        grouped.agg(F.avg("excess"), F.var_pop("excess") / F.count("*")).collect()
    )
    if len(rows) < 5 or not {settings.shock_year, settings.break_year} <= {
        row.year for row in rows
    }:
        return None

    years, observed, variances = map(np.array, zip(*rows))
    elapsed = years - settings.shock_year
    tolerance = max(
        _POOR_FIT_ERRORS * float(np.sqrt(np.median(variances))), _NEGLIGIBLE_MISFIT
    )

    def fit(persistence: float) -> StructuralBreak:
        design = np.column_stack(
            [
                elapsed == 0,
                (elapsed > 0) * persistence**elapsed,
                years == settings.break_year,
            ]
        )
        shock, _, shift = coefficients = np.linalg.lstsq(design, observed)[0].tolist()
        misfit = float(
            np.sqrt(np.sum((observed - design @ coefficients) ** 2) / (len(years) - 4))
        )
        return StructuralBreak(shock, persistence, shift, misfit, misfit > tolerance)

    return min(
        map(fit, _PERSISTENCE_GRID.tolist()), key=lambda estimate: estimate.misfit
    )


def comparable_totals(
    totals_df: DataFrame,
    estimate: StructuralBreak | None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Add ``level_shift`` (in percent) and ``adjusted_employed``, the total on the old questionnaire's basis."""
    shift_pct = (
        F.expm1(F.lit(estimate.shift if estimate else None).cast("double")) * 100
    )
    unshifted = round_whole("total_employed / (1 + level_shift / 100)")
    adjusted = F.when(
        F.col("year") < settings.break_year, F.col("total_employed")
    ).otherwise(unshifted)
    return totals_df.withColumn("level_shift", shift_pct).withColumn(
        "adjusted_employed", adjusted
    )


def rescore_across_break(
    adjusted_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each region's published and break-adjusted recovery scores, and flag where only one is positive."""
    reference_totals = [
        F.max(F.when(F.col("year") == year, F.col(f"{kind}_employed"))).alias(
            f"{kind}_{period}"
        )
        for kind in ("total", "adjusted")
        for period, year in (
            ("baseline", settings.baseline_year),
            ("recovery", settings.recovery_year),
        )
    ]
    regions_df = adjusted_df.groupBy("region", "level_shift").agg(*reference_totals)
    return regions_df.select(
        "region",
        "level_shift",
        percent_change("total_recovery", "total_baseline", "total_baseline").alias(
            "recovery_score"
        ),
        percent_change(
            "adjusted_recovery", "adjusted_baseline", "adjusted_baseline"
        ).alias("adjusted_score"),
    ).withColumn(
        "verdict_changed",
        (F.col("recovery_score") > 0) != (F.col("adjusted_score") > 0),
    )


def with_fit_diagnostics(
    scores_df: DataFrame, estimate: StructuralBreak | None
) -> DataFrame:
    """Add the break model's goodness-of-fit columns: ``misfit`` (in percent) and ``poor_fit``."""
    misfit, poor_fit = (
        (estimate.misfit * 100, estimate.poor_fit) if estimate else (None, None)
    )
    return scores_df.withColumns(
        {
            "misfit": F.lit(misfit).cast("double"),
            "poor_fit": F.lit(poor_fit).cast("boolean"),
        }
    )
