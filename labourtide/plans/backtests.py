"""Rolling-origin backtests of the forecast models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labourtide.operators.changepoint_trend import (
    as_known_at,
    bend_margin,
    fit_trends,
    noise_margin,
    yearly_series,
)
from labourtide.operators.straight_trend import (
    fit_line,
    prediction,
    with_bounds,
    yearly_points,
)
from labourtide.session import (
    materialize,
    create_small_dataframe,
    force_shuffle_parallelism,
)
from labourtide.settings import DEFAULTS, Settings

NUM_CUTOFFS = 5


def cutoff_years(settings: Settings = DEFAULTS) -> list[int]:
    """Return the most recent years that are followed by a fully observed forecast horizon."""
    last_cutoff = settings.last_year - settings.horizon
    return list(range(last_cutoff - NUM_CUTOFFS + 1, last_cutoff + 1))


def straight_hindcasts(
    panel: DataFrame, settings: Settings = DEFAULTS, by_region: bool = False
) -> DataFrame:
    """Return the linear-trend forecast for each cutoff and ``horizon``, alongside the ``actual`` value.

    Set ``by_region`` only if ``build_labour_panel`` built the panel with that option and the same settings.
    """
    actual = F.expr(
        "get(filter(points, point -> point.year = cutoff_year + horizon), 0).largest"
    )
    return (
        yearly_points(
            panel, "region", "total_employed", settings.years if by_region else ()
        )
        .withColumn("cutoff_year", F.explode(F.lit(cutoff_years(settings))))
        .withColumn(
            "line", fit_line("filter(points, point -> point.year <= cutoff_year)")
        )
        .withColumn("horizon", F.explode(F.sequence(F.lit(1), F.lit(settings.horizon))))
        .withColumn("actual", actual)
        .select(
            "region",
            "cutoff_year",
            "horizon",
            *prediction("line", "cutoff_year + horizon"),
            "actual",
        )
    )


def changepoint_hindcasts(
    totals: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backtest the changepoint model like ``straight_hindcasts``, on materialized panel totals with duplicates."""
    with force_shuffle_parallelism(totals.sparkSession):
        series_df = materialize(yearly_series(totals, "region", "total_employed"))
    trials_df = series_df.withColumn(
        "cutoff_year", F.explode(F.lit(cutoff_years(settings)))
    ).select(
        F.struct("region", "cutoff_year").alias("trial"),
        as_known_at("cutoff_year", settings.horizon).alias("points"),
    )
    fitted_df = fit_trends(trials_df, "trial").select(
        "trial.*",
        "year",
        (F.col("year") - F.col("trial.cutoff_year")).alias("horizon"),
        *with_bounds(F.col("trend"), F.hypot(noise_margin(), bend_margin())),
    )
    actuals_df = totals.groupBy("region", "year").agg(
        F.max("total_employed").alias("actual")
    )
    return fitted_df.filter(F.col("horizon") > 0).join(actuals_df, ["region", "year"])


def compare_models(totals: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return both models' ``forecast_accuracy`` on the same cases, from materialized panel totals with duplicates."""
    linear_df, changepoint_df = (
        forecast_accuracy(hindcast_fn(totals, settings), settings).select(
            F.lit(model).alias("model"), "*"
        )
        for model, hindcast_fn in (
            ("straight", straight_hindcasts),
            ("changepoint", changepoint_hindcasts),
        )
    )
    return linear_df.unionByName(changepoint_df)


def forecast_accuracy(
    hindcasts_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute MAE, MAPE and interval coverage for every cutoff and horizon, including those with no cases."""
    actual = F.col("actual")
    abs_error = F.abs(F.col("yhat") - actual)
    # Totals are integer counts, so a bound that rounds to the total still covers it.
    is_covered = actual.between(F.col("yhat_lower") - 0.5, F.col("yhat_upper") + 0.5)
    keys = ["cutoff_year", "horizon"]
    metrics_df = (
        hindcasts_df.filter(F.col("yhat").isNotNull() & (actual > 0))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_cases"),
            F.avg(abs_error).alias("mae"),
            F.avg(abs_error * 100 / actual).alias("mape"),
            F.avg(is_covered.cast("double")).alias("coverage"),
        )
    )
    grid_rows = [
        (cutoff, step + 1)
        for cutoff in cutoff_years(settings)
        for step in range(settings.horizon)
    ]
    grid_df = create_small_dataframe(
        hindcasts_df.sparkSession, grid_rows, "cutoff_year int, horizon int"
    )
    return grid_df.join(metrics_df, keys, "left").fillna(0, ["n_cases"])
