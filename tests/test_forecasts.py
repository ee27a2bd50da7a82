"""Tests of the changepoint and pooled models against brute-force fits, synthetic data and held-out years."""

import json
import math
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from labourtide import Settings, Warehouse
from labourtide.jobs import forecasts as jobs
from labourtide.jobs.recovery import survey_break_adjustment
from labourtide.plans import growth, panel
from labourtide.plans.rules import SCRIPT_RULES
from labourtide.session import create_small_dataframe
from labourtide.sources.schemas import RawFeeds
from tests.sample_tables import YEARS
from tests.support import assert_same_rows, reference_rows, collect_sorted_rows


def make_totals_df(spark, series):
    """Build a DataFrame of employment totals from each region's (year, total) pairs."""
    rows = [
        (year, region, total)
        for region, points in series.items()
        for year, total in points
    ]
    return create_small_dataframe(
        spark, rows, "year int, region string, total_employed bigint"
    )


def observations(input_dir, panel_name):
    series = {}
    for row in sorted(
        reference_rows(input_dir, panel_name), key=lambda row: row["year"]
    ):
        if row["total_employed"] is not None:
            series.setdefault(row["region"], []).append(
                (row["year"], row["total_employed"])
            )
    return series


def scaled_problem(points):
    """Return the design matrix, scaled targets, L1 penalty and scale factor for one series' sparse fit."""
    years, totals = np.array(points, dtype=float).T
    t = (years - years[0]) / np.ptp(years)
    scale = np.abs(totals).max()
    y = totals / scale
    variance = np.mean((y - np.polyval(np.polyfit(t, y, 1), t)) ** 2)
    hinges = [np.maximum(t - knot, 0) for knot in t[1 : 4 * len(t) // 5]]
    return np.column_stack([np.ones_like(t), t, *hinges]), y, variance / 0.05, scale


def brute_force_trend(points):
    """Return the fitted values with the lowest loss across all sign patterns of the slope changes."""
    design, y, penalty, scale = scaled_problem(points)
    fits = []
    for pattern in product((-1, 0, 1), repeat=design.shape[1] - 2):
        active_mask = np.array([1, 1, *pattern]) != 0
        signs = np.array([0, 0, *pattern])
        active_design = design[:, active_mask]
        weights = np.linalg.solve(
            active_design.T @ active_design,
            active_design.T @ y - penalty * signs[active_mask],
        )
        loss = (
            np.sum((y - active_design @ weights) ** 2) / 2
            + penalty * np.abs(weights[2:]).sum()
        )
        fits.append((loss, (active_design @ weights * scale).tolist()))
    return min(fits)[1]


def test_bounds_widen_with_horizon_and_combine_margins_in_quadrature(spark, data_dir):
    bounds_pdf = (
        jobs.trend_uncertainty_bounds(spark, data_dir)
        .dropna()
        .toPandas()
        .sort_values("year")
    )
    assert np.allclose(
        bounds_pdf.yhat_upper - bounds_pdf.yhat,
        np.hypot(bounds_pdf.noise_margin, bounds_pdf.bend_margin),
    )
    assert not bounds_pdf.bend_margin[bounds_pdf.years_ahead == 0].any()
    future_pdf = bounds_pdf[bounds_pdf.years_ahead > 0]
    assert (future_pdf.bend_margin > 0).mean() > 0.5
    assert (
        (future_pdf.yhat_upper - future_pdf.yhat)
        .groupby(future_pdf.region)
        .diff()
        .dropna()
        > -1e-6
    ).all()


def test_changepoint_model_covers_held_out_years_and_matches_linear_accuracy(
    spark, data_dir
):
    results_pdf = jobs.forecast_model_comparison(spark, data_dir).toPandas()
    by_model = results_pdf.pivot(index=["cutoff_year", "horizon"], columns="model")
    assert (
        len(by_model) == 15
        and (by_model.n_cases.changepoint == by_model.n_cases.straight).all()
    )
    assert by_model.coverage.changepoint[2022].between(0.9, 0.99).all()
    assert (by_model.mape.changepoint < 1.05 * by_model.mape.straight).all()
    linear_pdf = results_pdf[results_pdf.model == "straight"].drop(columns="model")
    assert_same_rows(
        linear_pdf.itertuples(index=False),
        jobs.forecast_backtest(spark, data_dir).collect(),
    )


@pytest.mark.parametrize("folder", ["odd_dir", "empty_dir"])
def test_panel_by_region_matches_default_panel(spark, request, folder):
    duplicated_feeds = RawFeeds(
        *(
            df.union(df)
            for df in Warehouse(spark, request.getfixturevalue(folder)).feeds()
        )
    )
    settings = Settings(first_year=2017, last_year=2024)
    assert collect_sorted_rows(
        panel.build_labour_panel(duplicated_feeds, settings, by_region=True)
    ) == collect_sorted_rows(panel.build_labour_panel(duplicated_feeds, settings))
    with pytest.raises(ValueError, match="covered years"):
        panel.build_labour_panel(duplicated_feeds, rules=SCRIPT_RULES, by_region=True)


def test_pooled_forecast_outperforms_naive_baseline(spark, data_dir):
    forecast_pdf = jobs.pooled_forecast(spark, data_dir).toPandas()
    assert np.isfinite(forecast_pdf.yhat).all()
    holdout_pdf = forecast_pdf[forecast_pdf.actual > 0]
    model_error, naive_error = (
        (predicted / holdout_pdf.actual - 1).abs().median()
        for predicted in (holdout_pdf.yhat, holdout_pdf.employed_2022)
    )
    assert model_error < 0.6 * naive_error


def test_pooled_forecast_applies_pooled_growth_to_new_regions_without_lookahead(spark):
    series = {
        f"r{n}": [
            (year, round(1e6 * math.exp(n / 100 * (year - 2013)))) for year in YEARS
        ]
        for n in (1, 2, 3)
    }
    totals_df = make_totals_df(spark, {**series, "new": [(2022, 1000)]})
    predictions = {
        (row.region, row.year): row.yhat
        for row in growth.pooled_forecast(totals_df).collect()
    }
    assert predictions["new", 2024] == pytest.approx(1000 * math.exp(0.04), rel=1e-5)
    assert predictions["r3", 2025] == pytest.approx(series["r3"][-1][1], rel=1e-5)
    corrupted_df = totals_df.withColumn(
        "total_employed", F.expr("if(year > 2022, 7, total_employed)")
    )
    assert {
        row[:2]: row.yhat for row in growth.pooled_forecast(corrupted_df).collect()
    } == pytest.approx(predictions)


def test_yearly_growth_preserves_sustained_growth_and_damps_outliers(spark):
    series = {
        "boom": [(year, 2 ** (year - 2000)) for year in YEARS],
        "slip": [(2013, 100), (2014, 1000)],
    }
    growth_rows = growth.yearly_growth(make_totals_df(spark, series)).collect()
    assert [row.growth for row in growth_rows if row.region == "boom"] == pytest.approx(
        [math.log(2)] * 12
    )
    assert [0 < row.growth < 0.03 for row in growth_rows if row.region == "slip"] == [
        True
    ]


def make_shocked_totals(spark, gap, shift):
    """Generate regional totals that drop 1-5% in 2020; ``gap(t)`` is the fraction of the drop left after t years."""
    rng = np.random.default_rng(2)
    years = np.array(YEARS)
    series = {}
    for i in range(300):
        deviation = rng.uniform(-0.05, -0.01) * (years >= 2020) * gap(
            years - 2020.0
        ) + shift * (years >= 2021)
        log_level = (
            rng.uniform(-0.01, 0.02) * (years - 2013)
            + deviation
            + rng.normal(0, 0.001, len(years))
        )
        series[f"r{i}"] = list(
            zip(YEARS, (2e5 * np.exp(log_level)).astype(int).tolist())
        )
    series["r0"][8] = (2021, series["r0"][8][1] * 10)
    return make_totals_df(spark, series)


@pytest.mark.parametrize("shift", [-0.012, 0.0, 0.02])
def test_structural_break_is_distinguished_from_recovery(spark, shift):
    estimate = growth.estimate_break(
        make_shocked_totals(spark, lambda t: 0.6**t, shift)
    )
    assert estimate.shift == pytest.approx(shift, abs=0.001)
    assert (
        estimate.persistence == pytest.approx(0.6, abs=0.03) and not estimate.poor_fit
    )


@pytest.mark.parametrize("gap", [lambda t: 0.5 + 0.5 * 0.6**t, lambda t: 1 - t / 5])
def test_no_break_detected_for_permanent_loss_or_linear_recovery(spark, gap):
    estimate = growth.estimate_break(make_shocked_totals(spark, gap, 0))
    assert estimate.shift == pytest.approx(0, abs=0.001) and not estimate.poor_fit


def test_second_dip_is_flagged_as_a_poor_fit(spark):
    assert growth.estimate_break(
        make_shocked_totals(spark, lambda t: 0.6**t + (t == 3) / 2, 0)
    ).poor_fit


def test_rescoring_adjusts_only_post_break_years(spark):
    totals_df = make_totals_df(spark, {"a": [(2019, 1000), (2020, 900), (2023, 1010)]})
    adjusted_df = growth.comparable_totals(
        totals_df, growth.StructuralBreak(-0.1, 0.5, math.log(1.02))
    )
    assert [row.adjusted_employed for row in adjusted_df.collect()] == [1000, 900, 990]
    assert_same_rows(
        growth.rescore_across_break(adjusted_df).collect(),
        [("a", 2.0, 1.0, -1.0, True)],
    )
    assert growth.estimate_break(totals_df) is None
