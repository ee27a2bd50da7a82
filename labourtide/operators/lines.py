"""Simple least-squares linear regression, with leave-one-out and bootstrap diagnostics."""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labourtide.functions.numbers import uniform_hash

# P(K <= k) for a Poisson count with mean 1. The tail beyond the last entry is below 1e-9.
_POISSON_CDF = list(accumulate(math.exp(-1) / math.factorial(k) for k in range(12)))


def linear_fit_aggs(x: Column, y: Column) -> list[Column]:
    """Return ``slope`` and ``intercept`` aggregates of ``y`` on ``x``; null with fewer than two distinct ``x`` values.

    The check compares min and max because rounding error can give a constant column a tiny nonzero variance.
    """
    paired_x = F.when(y.isNotNull(), x)
    x_varies = F.min(paired_x) < F.max(paired_x)
    return [
        F.when(x_varies, F.regr_slope(y, x)).alias("slope"),
        F.when(x_varies, F.regr_intercept(y, x)).alias("intercept"),
    ]


def correlation(x: str, y: str) -> Column:
    """Return an aggregate for the Pearson correlation of two non-null columns; null if either is constant."""
    both_vary = f"min({x}) < max({x}) AND min({y}) < max({y})"
    return F.expr(
        f"if({both_vary}, covar_pop({x}, {y}) / (stddev_pop({x}) * stddev_pop({y})), NULL)"
    )


def fit_per_predictor(
    df: DataFrame, predictors: Sequence[str], outcome: str
) -> DataFrame:
    """Fit one regression per predictor in a single pass, including ``n_points`` and the predictor's range."""
    x, y = F.col("x"), F.col(outcome)
    return (
        df.unpivot(outcome, list(predictors), "predictor", "x")
        .groupBy("predictor")
        .agg(
            F.regr_count(y, x).alias("n_points"),
            *linear_fit_aggs(x, y),
            F.min(x).alias("x_min"),
            F.max(x).alias("x_max"),
        )
    )


def evaluate_fitted_lines(fits: DataFrame, n_steps: int) -> DataFrame:
    """Evaluate ``fit_per_predictor`` fits at evenly spaced points over each predictor's range, endpoints included."""
    x = F.col("x_min") + F.col("step_no") * (F.col("x_max") - F.col("x_min")) / (
        n_steps - 1
    )
    return (
        fits.filter(F.col("slope").isNotNull())
        .withColumn("step_no", F.explode(F.sequence(F.lit(0), F.lit(n_steps - 1))))
        .select(
            "predictor",
            "step_no",
            x.alias("x"),
            (F.col("intercept") + F.col("slope") * x).alias("y"),
        )
    )


def leave_one_out(points: DataFrame, predictor: str, outcome: str) -> DataFrame:
    """Add ``slope_all`` and the leave-one-out ``slope_without``, ``intercept_without`` and ``mean_without``.

    Each point's contribution is subtracted from the full-sample moments to avoid refitting. This loses precision
    only for a point that accounts for most of the variance, which must be the unique minimum or maximum, so the
    fits excluding those two are computed directly. ``points`` must have no nulls and is read three times.
    """
    x, y = F.col(predictor), F.col(outcome)
    x_min, x_max = (
        F.lit(bound).cast("double") for bound in points.agg(F.min(x), F.max(x)).first()
    )
    summary = F.struct(
        F.count("*").alias("n"),
        F.avg(x).alias("mean_x"),
        F.avg(y).alias("mean_y"),
        F.regr_sxx(y, x).alias("sxx"),
        F.regr_sxy(y, x).alias("sxy"),
        linear_fit_aggs(x, y)[0],
        (F.count_if(x == x_min) == 1).alias("low_is_alone"),
        (F.count_if(x == x_max) == 1).alias("high_is_alone"),
        linear_fit_aggs(F.when(x > x_min, x), y)[0].alias("slope_above_low"),
        linear_fit_aggs(F.when(x < x_max, x), y)[0].alias("slope_below_high"),
    )
    stats = F.col("_whole")
    dx, dy = x - stats.mean_x, y - stats.mean_y
    weight = F.try_divide(F.lit(1.0), stats.n - 1)
    slope = (
        F.when((x == x_min) & stats.low_is_alone, stats.slope_above_low)
        .when((x == x_max) & stats.high_is_alone, stats.slope_below_high)
        .when(
            x_min < x_max,
            F.try_divide(
                stats.sxy - (1 + weight) * dx * dy, stats.sxx - (1 + weight) * dx * dx
            ),
        )
    )
    mean_x = stats.mean_x - weight * dx
    mean_y = stats.mean_y - weight * dy
    return points.withColumn("_whole", points.agg(summary).scalar()).select(
        *points.columns,
        stats.slope.alias("slope_all"),
        slope.alias("slope_without"),
        (mean_y - slope * mean_x).alias("intercept_without"),
        mean_y.alias("mean_without"),
    )


def bootstrap_slopes(
    points: DataFrame,
    key: str,
    predictor: str,
    outcome: str,
    n_replicates: int,
    seed: int,
) -> DataFrame:
    """Return the ``slope`` of each bootstrap ``replicate`` that has at least two distinct predictor values.

    Uses the Poisson bootstrap (Hanley and MacGibbon, 2006): a point's weight in each replicate is drawn from a
    hash of its unique ``key``. Each task pre-aggregates to one row of sums per replicate before they are shuffled.
    Integer-valued columns sum without rounding error, so row order does not affect the result.
    """
    mean_x, mean_y = (
        F.lit(mean).cast("double")
        for mean in points.agg(F.avg(predictor), F.avg(outcome)).first()
    )
    centred = points.select(
        key,
        (F.col(predictor) - F.rint(mean_x)).alias("x"),
        (F.col(outcome) - F.rint(mean_y)).alias("y"),
    )
    covariance = "sum(times) * sum(times * x * y) - sum(times * x) * sum(times * y)"
    variance = "sum(times) * sum(times * x * x) - sum(times * x) * sum(times * x)"
    x_varies = "min(if(times > 0, x, NULL)) < max(if(times > 0, x, NULL))"
    return (
        centred.repartition(points.sparkSession.sparkContext.defaultParallelism, key)
        .withColumn("replicate", F.explode(F.sequence(F.lit(1), F.lit(n_replicates))))
        .withColumn("draw", uniform_hash(str(seed), key, "replicate"))
        .withColumn(
            "times",
            F.expr(
                " + ".join(f"double(draw > {threshold}D)" for threshold in _POISSON_CDF)
            ),
        )
        .groupBy("replicate")
        .agg(
            F.expr(
                f"if({x_varies}, try_divide({covariance}, {variance}), NULL) AS slope"
            )
        )
        .dropna()
    )
