"""Panel profiling: time series per region, totals per country and distributions per year."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labourtide.operators.reshape import aggregate_rows
from labourtide.plans.panel import COUNTS, DEPENDENCY, MEASURES, RATIOS, with_ratios


def trajectory_points(panel: DataFrame) -> DataFrame:
    """Return the data points for the employment and dependency charts, one per panel row."""
    return panel.select("region", "year", "total_employed", DEPENDENCY)


def trajectories(panel: DataFrame) -> DataFrame:
    """Collect each region's years, totals and dependency ratios into parallel arrays sorted by year.

    Duplicate rows are run-length encoded and only expanded in the final arrays, so the shuffle and the
    aggregation buffer hold just the distinct values of each region.
    """
    total = F.col("total_employed")
    runs = panel.groupBy("region", "year", "total_employed", DEPENDENCY).agg(
        F.count("*").alias("length")
    )
    # Negate the year so that a descending sort gives ascending years with null totals last.
    run = F.struct(
        (-F.col("year")).alias("earliness"), total, "year", DEPENDENCY, "length"
    )
    regions = runs.groupBy("region").agg(
        F.sum("length").alias("n_points"),
        F.sort_array(F.collect_list(run), asc=False).alias("runs"),
    )

    def expand_runs(field: str) -> Column:
        return F.flatten(
            F.transform(
                "runs", lambda run: F.array_repeat(run[field], run.length.cast("int"))
            )
        )

    return regions.select(
        "region",
        "n_points",
        expand_runs("year").cast("array<int>").alias("years"),
        expand_runs("total_employed").alias("employed"),
        expand_runs(DEPENDENCY).alias("dependency"),
    )


def country_rollup(deduped_panel: DataFrame, known_regions: DataFrame) -> DataFrame:
    """Sum rows with no null counts per year, by country and overall, and compute the ratios from the sums."""
    sum_aggs = [F.sum(name).alias(name) for name in ["n_regions", *COUNTS]]
    country_totals = (
        deduped_panel.dropna(subset=COUNTS)
        .join(known_regions.select("region", "country_code"), "region", "left")
        .withColumn("n_regions", F.lit(1))
        .groupBy("year", "country_code")
        .agg(*sum_aggs)
    )
    # Roll up the pre-aggregated country totals so the two grouping sets don't duplicate every region row.
    scope = F.when(F.grouping("country_code") == 1, "all").otherwise("country")
    grouped = country_totals.groupingSets(
        [["year", "country_code"], ["year"]], "year", "country_code"
    )
    totals = grouped.agg(scope.alias("scope_name"), *sum_aggs)
    return with_ratios(totals).select(
        "scope_name", "country_code", "year", "n_regions", *MEASURES
    )


def yearly_quantiles(
    panel: DataFrame,
    percents: Sequence[int] = (5, 25, 50, 75, 95),
    accuracy: int = 2000,
) -> DataFrame:
    """Approximate yearly percentiles of employment and the ratios, with relative rank error ``1 / accuracy``."""
    measures = ["total_employed", *RATIOS]
    fractions = [percent / 100 for percent in percents]
    percentile_aggs = [
        (
            F.lit(name).alias("measure"),
            F.count(name).alias("n_values"),
            F.percentile_approx(F.col(name).cast("double"), fractions, accuracy).alias(
                "estimates"
            ),
        )
        for name in measures
    ]
    return (
        aggregate_rows(panel, percentile_aggs, by=["year"])
        .select("*", F.posexplode("estimates").alias("index", "estimate"))
        .select(
            "year",
            "measure",
            F.lit(list(percents))[F.col("index")].alias("pct"),
            "n_values",
            "estimate",
        )
    )
