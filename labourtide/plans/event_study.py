"""Event study of ageing, with region and year fixed effects and a per-year slope on old-age dependency.

Demeaning within each region removes the region fixed effects. The remaining terms are sums over pairs of years,
so two passes over the regions give the estimates and standard errors, each collecting only one row per pair.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labourtide.plans.panel import DEPENDENCY
from labourtide.session import materialize, create_small_dataframe
from labourtide.settings import DEFAULTS, Settings

_RESULT_SCHEMA = "year int, n_regions bigint, effect double, std_error double"


def estimate_ageing_effects(
    deduplicated_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each year's ``effect``: percent employment change from the baseline, per point of baseline dependency.

    ``std_error`` is clustered by region, without small-sample correction. Regions need a dependency ratio and a
    positive total in the baseline year, and years need two distinct ratios among regions with positive totals.
    """
    exposure = F.max(F.when(F.col("year") == settings.baseline_year, F.col(DEPENDENCY)))
    point = F.struct("year", (100 * F.log("total_employed")).alias("value"))
    grouped = deduplicated_df.filter("total_employed > 0").groupBy("region")
    regions_df = materialize(
        grouped.agg(
            exposure.alias("exposure"), F.collect_list(point).alias("points")
        ).dropna()
    )

    year_stats = regions_df.select("exposure", F.inline("points")).groupBy("year")
    year_stats = year_stats.agg(
        F.count("*"), F.avg("exposure"), F.min("exposure") < F.max("exposure")
    ).collect()
    region_counts = {
        year: n
        for year, n, _, varies in sorted(year_stats)
        if varies and year != settings.baseline_year
    }
    if not region_counts:
        return create_small_dataframe(deduplicated_df.sparkSession, [], _RESULT_SCHEMA)
    years = list(region_counts)
    mean_exposure = next(
        mean for year, _, mean, _ in year_stats if year == settings.baseline_year
    )
    valid_points = F.filter(
        "points", lambda point: point["year"].isin(settings.baseline_year, *years)
    )
    regions_df = regions_df.select(
        (F.col("exposure") - mean_exposure).alias("exposure"),
        valid_points.alias("points"),
    )

    same_year = F.expr("double(one.year = other.year)")
    gram, moments = _pairwise_sum_matrices(
        regions_df, years, same_year - 1 / F.col("n"), same_year * F.col("one.value")
    )
    gram_inv = np.linalg.inv(gram)
    intercepts, slopes = np.split(gram_inv @ moments[:, : len(years)].sum(axis=1), 2)

    def compute_residual(point: Column) -> Column:
        position = F.array_position(F.lit(years), point["year"])
        intercept, slope = (
            F.lit([0.0, *values.tolist()])[position] for values in (intercepts, slopes)
        )
        return point.withField(
            "value", point["value"] - intercept - slope * F.col("exposure")
        )

    residuals_df = regions_df.withColumn(
        "points", F.transform("points", compute_residual)
    )
    (score_cov,) = _pairwise_sum_matrices(
        residuals_df, years, F.expr("one.value * other.value")
    )
    std_errors = np.sqrt(
        np.maximum(np.diag(gram_inv @ score_cov @ gram_inv)[len(years) :], 0)
    )
    return create_small_dataframe(
        deduplicated_df.sparkSession,
        zip(years, region_counts.values(), slopes.tolist(), std_errors.tolist()),
        _RESULT_SCHEMA,
    )


def _pairwise_sum_matrices(
    regions_df: DataFrame, years: list[int], *terms: Column
) -> list[np.ndarray]:
    """Sum each term over pairs of each region's ``n`` points into a block matrix: intercepts first, then slopes.

    The values of ``one`` and ``other`` are demeaned within their region.
    """
    mean = F.expr(
        "aggregate(points, 0D, (so_far, point) -> so_far + point.value) / size(points)"
    )
    pairs_df = regions_df.withColumns({"mean": mean, "n": F.size("points")})
    for side in ("one", "other"):
        pairs_df = pairs_df.withColumn(side, F.explode("points")).filter(
            F.col(side)["year"].isin(years)
        )
        pairs_df = pairs_df.withColumn(
            side, F.col(side).withField("value", F.col(side)["value"] - F.col("mean"))
        )
    weighted_sums = (
        F.array(*(F.sum(term * F.col("exposure") ** power) for power in range(3)))
        for term in terms
    )
    sums = np.zeros((len(terms), 3, len(years), len(years)))
    for row_year, col_year, *values in (
        pairs_df.groupBy("one.year", "other.year").agg(*weighted_sums).collect()
    ):
        sums[:, :, years.index(row_year), years.index(col_year)] = values
    return [
        np.block([[unweighted, linear], [linear, quadratic]])
        for unweighted, linear, quadratic in sums
    ]
