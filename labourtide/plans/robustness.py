"""Robustness checks for the link between ageing and rebound: outliers, resampling and other predictors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labourtide.operators.lines import bootstrap_slopes, correlation, leave_one_out
from labourtide.operators.ranking import rank_descending
from labourtide.operators.regression import fit_huber_line, fit_least_squares
from labourtide.operators.reshape import aggregate_rows
from labourtide.plans.panel import DEPENDENCY, RATIOS
from labourtide.plans.study import ageing_fit, ageing_points
from labourtide.session import materialize, create_small_dataframe
from labourtide.settings import DEFAULTS, Settings


def _materialize_points(rebounds: DataFrame) -> DataFrame:
    return materialize(
        ageing_points(rebounds).select("region", DEPENDENCY, "recovery_score")
    )


def outlier_influence(rebounds: DataFrame) -> DataFrame:
    """Compute the leave-one-out ageing regression and mean score for each region."""
    return leave_one_out(
        _materialize_points(rebounds), DEPENDENCY, "recovery_score"
    ).select(
        "region",
        "slope_all",
        "slope_without",
        "intercept_without",
        F.col("mean_without").alias("mean_recovery_without"),
    )


def robust_ageing_fit(rebounds: DataFrame, threshold: float = 2.0) -> DataFrame:
    """Fit the ageing regression with Huber loss (linear beyond ``threshold`` score points) and return one row."""
    points = _materialize_points(rebounds)
    coefficients = fit_huber_line(points, DEPENDENCY, "recovery_score", threshold) or (
        None,
        None,
    )
    schema = "n_regions bigint, slope double, intercept double"
    return create_small_dataframe(
        rebounds.sparkSession, [(points.count(), *coefficients)], schema
    )


def ageing_slope_interval(
    rebounds: DataFrame, settings: Settings = DEFAULTS, replicates: int = 1000
) -> DataFrame:
    """Return one row with the ageing regression slope and its 95% percentile bootstrap confidence interval."""
    points = _materialize_points(rebounds)
    scaled = points.withColumns(
        {name: F.rint(F.col(name) * 100) for name in (DEPENDENCY, "recovery_score")}
    )
    slopes = bootstrap_slopes(
        scaled, "region", DEPENDENCY, "recovery_score", replicates, settings.seed
    )
    interval = slopes.agg(F.percentile("slope", [0.025, 0.975])).scalar()
    return (
        ageing_fit(points)
        .withColumn("interval", interval)
        .select(
            "n_regions",
            "slope",
            F.col("interval")[0].alias("slope_lower"),
            F.col("interval")[1].alias("slope_upper"),
        )
    )


def recovery_regression(rebounds: DataFrame) -> DataFrame:
    """Regress the score on ageing, both sector shares and ageing-share interactions; return the coefficients."""
    dependency, manufacturing, healthcare = map(F.col, RATIOS)
    terms = {
        "intercept": F.lit(1.0),
        "dependency": dependency,
        "manufacturing": manufacturing,
        "healthcare": healthcare,
        "dependency_x_manufacturing": dependency * manufacturing,
        "dependency_x_healthcare": dependency * healthcare,
    }
    points = rebounds.dropna(subset=[*RATIOS, "recovery_score"])
    n_regions, coefficients = fit_least_squares(
        points, list(terms.values()), F.col("recovery_score")
    )
    rows = [
        (term, value, n_regions)
        for term, value in zip(terms, coefficients or [None] * len(terms))
    ]
    return create_small_dataframe(
        rebounds.sparkSession, rows, "term string, coefficient double, n_regions bigint"
    )


def correlations(rebounds: DataFrame) -> DataFrame:
    """Compute each ratio's Pearson and Spearman correlation with the score, over regions with all four values.

    A few outliers can mask a relationship in the Pearson correlation; Spearman's is rank-based and robust to them.
    """
    columns = [*RATIOS, "recovery_score"]
    points = materialize(rebounds.select(*columns).dropna())
    ranked = rank_descending(
        points, {name: f"{name}_rank" for name in columns}, average_ties=True
    )
    correlation_aggs = [
        (
            F.lit(ratio).alias("predictor"),
            F.count("*").alias("n_regions"),
            correlation(ratio, "recovery_score").alias("pearson"),
            correlation(f"{ratio}_rank", "recovery_score_rank").alias("spearman"),
        )
        for ratio in RATIOS
    ]
    return aggregate_rows(ranked, correlation_aggs)
