"""Tests for jobs with no reference SQL query: fitted models, sketches and samples."""

import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from labourtide import Settings, Warehouse
from labourtide.jobs import audits, ingest, study
from labourtide.jobs.recovery import rebound_scores
from labourtide.plans import segments
from labourtide.plans.panel import DEPENDENCY, RATIOS
from labourtide.session import materialize
from labourtide.sources.delimited import DUMP_LAYOUT
from tests.support import assert_same_rows, reference_rows


@pytest.fixture(params=["data_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def table(input_dir, name):
    return pd.DataFrame(reference_rows(input_dir, name))


def ageing_points(input_dir):
    return (
        table(input_dir, "rebound_scores")[[DEPENDENCY, "recovery_score"]]
        .dropna()
        .to_numpy()
        .T
    )


def test_slope_interval_contains_estimate_for_small_sample(spark, odd_dir):
    result = study.ageing_slope_interval(spark, odd_dir).first()
    assert result.slope_lower <= result.slope <= result.slope_upper


def area_under_curve(scores, labels):
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    return (scores.rank()[labels].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )


def test_risk_model_outperforms_ageing_baseline_without_label_leakage(spark, data_dir):
    rebound_df = materialize(rebound_scores(spark, data_dir))
    predictions_pdf = (
        segments.predict_non_recovery_risk(rebound_df)
        .join(rebound_df, "region")
        .toPandas()
    )
    holdout_pdf = predictions_pdf[predictions_pdf.held_out]
    model_auc, ageing_auc = (
        area_under_curve(holdout_pdf[name], holdout_pdf.not_recovered)
        for name in ("risk", DEPENDENCY)
    )
    assert model_auc > max(ageing_auc, 0.7)

    corrupted_col = F.when(
        F.col("region").isin(holdout_pdf.region.tolist()), 1
    ).otherwise(F.col("employed_2023"))
    rerun_df = segments.predict_non_recovery_risk(
        rebound_df.withColumn("employed_2023", corrupted_col)
    ).select("region", "risk")
    assert_same_rows(
        rerun_df.collect(), zip(predictions_pdf.region, predictions_pdf.risk)
    )


def test_approx_feed_coverage_is_within_tolerance(spark, folder):
    rows = [row for row in reference_rows(folder, "scheduled_rows") if row["kept"]]
    regions_by_key = {}
    for row in rows:
        for year in (row["year"], None):
            regions_by_key.setdefault((row["feed"], year), []).append(row["region"])
    actual = audits.approx_feed_coverage(spark, folder).collect()
    assert {row[:2]: row.n_rows for row in actual} == {
        key: len(regions) for key, regions in regions_by_key.items()
    }
    for row in actual:
        assert row.approx_regions == pytest.approx(
            len(set(regions_by_key[row[:2]]) - {None}), rel=0.02
        )


def test_sample_contains_complete_regions_and_loads_with_dump_layout(
    spark, folder, tmp_path
):
    counts = {
        row.region: row[1:]
        for row in ingest.sample_feeds_by_region(spark, folder, tmp_path).collect()
    }
    all_regions = {
        row["region"] for row in reference_rows(folder, "scheduled_rows")
    } - {None}
    assert counts and abs(len(counts) - len(all_regions) / 10) <= 1 + np.sqrt(
        len(all_regions)
    )

    def parse_region_name(row):
        return row.region_label and row.region_label.partition("<")[0].strip(" ")

    warehouse = Warehouse(spark, tmp_path / "landed")
    ingest.land_files(str(tmp_path / ingest.SAMPLE_FOLDER), DUMP_LAYOUT, warehouse)
    for index, (source_df, loaded_df) in enumerate(
        zip(Warehouse(spark, folder).feeds(), warehouse.feeds())
    ):
        sampled_rows = [
            row for row in source_df.collect() if parse_region_name(row) in counts
        ]
        assert len(sampled_rows) == sum(
            feed_counts[index] for feed_counts in counts.values()
        )
        # CSV does not distinguish empty strings from nulls.
        assert_same_rows(
            loaded_df.collect(),
            [[None if field == "" else field for field in row] for row in sampled_rows],
        )


def test_sample_is_determined_by_seed(spark, data_dir):
    sample, same_seed_sample, other_seed_sample = (
        {
            row.region
            for row in ingest.sample_feeds_by_region(
                spark, data_dir, settings=Settings(seed=seed)
            ).collect()
        }
        for seed in (1, 1, 2)
    )
    assert (
        sample == same_seed_sample and len(sample & other_seed_sample) < len(sample) / 3
    )


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (study.robust_ageing_fit, [(0, None, None)]),
        (study.ageing_slope_interval, [(0, None, None, None)]),
        (study.ageing_event_study, []),
        (study.non_recovery_risk, []),
        (study.region_clusters, []),
        (audits.approx_panel_quantiles, []),
        (audits.approx_feed_coverage, []),
        (ingest.sample_feeds_by_region, []),
    ],
)
def test_jobs_handle_empty_input(spark, empty_dir, job, expected):
    assert_same_rows(job(spark, empty_dir).collect(), expected)


def test_regression_returns_all_terms_for_empty_input(spark, empty_dir):
    assert [
        row[1:] for row in study.recovery_regression(spark, empty_dir).collect()
    ] == [(None, 0)] * 6
