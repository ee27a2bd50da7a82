"""Employment and population ageing forecast jobs."""

from pyspark.sql import DataFrame, SparkSession

from labourtide.jobs.marts import publish_panel, unique_panel
from labourtide.plans import backtests, forecasts, growth, panel
from labourtide.plans.staging import PANEL_KEY
from labourtide.session import materialize
from labourtide.settings import DEFAULTS, Settings
from labourtide.sources.schemas import FORECAST, PANEL
from labourtide.sources.warehouse import Warehouse


def publish_forecast(warehouse: Warehouse, settings: Settings = DEFAULTS) -> DataFrame:
    """Step: overwrite the forecast table with the changepoint forecast of the stored panel."""
    return warehouse.store(
        FORECAST, forecasts.changepoint_forecast(warehouse.read(PANEL), settings)
    )


def publish_linear_forecast(
    inputs: Warehouse, warehouse: Warehouse, settings: Settings = DEFAULTS
) -> DataFrame:
    """Step: overwrite the forecast table with the linear forecast from the raw tables in ``inputs``."""
    panel_df = panel.build_labour_panel(inputs.feeds(), settings)
    return warehouse.store(FORECAST, forecasts.linear_forecast(panel_df, settings))


def _build_panel(
    spark: SparkSession, source: str, settings: Settings, by_region: bool = False
) -> DataFrame:
    return panel.build_labour_panel(
        Warehouse(spark, source).feeds(), settings, by_region=by_region
    )


def _materialize_totals(
    spark: SparkSession, source: str, settings: Settings
) -> DataFrame:
    return materialize(
        unique_panel(spark, source, settings).select(*PANEL_KEY, "total_employed")
    )


def employment_forecast(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the panel, then every region's changepoint trend and forecast with 95% intervals.

    The result covers a region's panel years (fitted values) and its forecast horizon, as integer headcounts.
    A region with fewer than two observed years gets nulls instead of failing the run.
    """
    warehouse = Warehouse(spark, target)
    publish_panel(Warehouse(spark, source), warehouse, settings)
    return publish_forecast(warehouse, settings)


def trend_uncertainty_bounds(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the changepoint forecast's 95% intervals, decomposed into noise and future trend changes."""
    return forecasts.trend_bounds(_build_panel(spark, source, settings), settings)


def trend_changepoints(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the changepoints in each region's employment trend, with the slope change in persons per year."""
    return forecasts.changepoints(unique_panel(spark, source, settings))


def forecast_calendar(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the panel as time series, each extended with the dates to forecast."""
    totals_df = materialize(
        _build_panel(spark, source, settings).select(*PANEL_KEY, "total_employed")
    )
    return forecasts.calendar(totals_df, settings)


def linear_forecast(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute every region's linear employment trend and forecast with 95% intervals.

    The result has the same rows as ``employment_forecast``, unrounded, and serves as its baseline model.
    """
    return forecasts.linear_forecast(_build_panel(spark, source, settings), settings)


def employment_outlook(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the linear forecast's future years with each region's last observed employment."""
    return forecasts.employment_outlook(_build_panel(spark, source, settings), settings)


def forecast_backtest(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backtest the accuracy of the linear forecast and its intervals on past years."""
    panel_df = _build_panel(spark, source, settings, by_region=True)
    return backtests.forecast_accuracy(
        backtests.straight_hindcasts(panel_df, settings, by_region=True), settings
    )


def forecast_model_comparison(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the published changepoint model with the linear model on backtest error and interval coverage."""
    totals_df = materialize(
        _build_panel(spark, source, settings).select(*PANEL_KEY, "total_employed")
    )
    return backtests.compare_models(totals_df, settings)


def ageing_outlook(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Project each region's working-age and older population, and the resulting old-age dependency ratio."""
    return forecasts.ageing_outlook(unique_panel(spark, source, settings), settings)


def pooled_forecast(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast held-out years with one growth model pooled across regions, to compensate for short series."""
    return growth.pooled_forecast(
        _materialize_totals(spark, source, settings), settings
    )
