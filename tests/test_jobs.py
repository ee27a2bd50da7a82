"""Tests for batch job outputs and their idempotency across reruns and restarts."""

import json
from datetime import date

import pyarrow.parquet as pq
import pytest

from labourtide import Settings, Warehouse
from labourtide.jobs import ingest, marts, refresh, revisions, study
from labourtide.jobs.recovery import rebound_scores
from labourtide.sources.keyed_table import KeyedTable
from labourtide.sources.schemas import (
    EXPORT_FILES,
    FEEDS,
    FORECAST,
    PANEL,
    REVISIONS,
    SCORES,
    SECTOR,
    TOTAL,
)
from tests.sample_tables import (
    HEALTH,
    FeedRows,
    add_file,
    edge_case_tables,
    release_files,
    make_revision,
    sector,
    write_tables,
)
from tests.support import (
    Stopped,
    assert_matches_reference,
    disable_partition_coalescing,
    collect_sorted_rows,
    stopping,
)


def read_output_lines(output_dir):
    return [
        line
        for path in sorted(output_dir.glob("part-*"))
        for line in path.read_text("utf-8").split("\n")[:-1]
    ]


def test_panel_and_scores_match_worked_example(spark, tmp_path):
    rows = FeedRows().add(
        "Vale <V1>", {2019: 264.9, 2020: 255.7, 2023: 264.7}, 42.5, 30.0, older=39.0
    )
    source = write_tables(tmp_path, rows.tables())
    assert collect_sorted_rows(marts.labour_panel(spark, source))[0] == (
        *(2019, "Vale", 264900, 42500, 30000, 16.04, 11.33),
        *(30000, 130000, 39000, 30.0),
    )
    totals = ("Vale", 264900, 255700, 264700)
    assert collect_sorted_rows(marts.recovery_scores(spark, source)) == [
        (*totals, 30.0, 16.24, 11.46, -3.47, -0.08)
    ]
    assert collect_sorted_rows(rebound_scores(spark, source)) == [
        (*totals, 30.0, 16.04, 11.33, -3.47, 3.4)
    ]


def test_sum_returns_null_on_int64_overflow(spark, tmp_path):
    rows = (
        FeedRows()
        .add("Vale", {2019: 1.0}, older=5e15)
        .add("Vale", {2019: 1.0}, older=5e15)
    )
    staged_df = marts.stage_age(spark, write_tables(tmp_path, rows.tables()))
    assert collect_sorted_rows(staged_df) == [(2019, "Vale", 60_000, 260_000, None)]


def test_analysis_years_are_configurable(spark, tmp_path):
    source = write_tables(
        tmp_path, FeedRows().add("Vale", {2008: 100.0, 2009: 90.0, 2011: 95.0}).tables()
    )
    settings = Settings(
        first_year=2005,
        last_year=2012,
        baseline_year=2008,
        shock_year=2009,
        recovery_year=2011,
    )
    score = marts.recovery_scores(spark, source, settings=settings).first()
    assert (score.employed_2011, score.shock_magnitude, score.recovery_score) == (
        95000,
        -10.0,
        -5.0,
    )
    with pytest.raises(ValueError):
        Settings(shock_year=2019)


def test_pivot_table_includes_only_observed_classes(spark, tmp_path):
    source = write_tables(tmp_path, {SECTOR.table: [sector(2019, "Vale", HEALTH, 2.0)]})
    assert collect_sorted_rows(marts.sector_class_pivot(spark, source, source)) == [
        (2019, "Vale", None, 2000, None)
    ]
    assert Warehouse(spark, source).read(marts.SECTOR_CLASSES_TABLE).columns == [
        "year",
        "region",
        "healthcare_employed",
    ]


def test_export_is_sorted_across_part_files(spark, odd_dir, tmp_path):
    with disable_partition_coalescing(spark):
        n_rows = marts.sorted_panel_export(spark, odd_dir, tmp_path).count()
    part_files = sorted(
        (tmp_path / f"{marts.PANEL_EXPORT_TABLE}.parquet").glob("part-*")
    )
    assert len(part_files) > 1
    assert [
        row_no
        for path in part_files
        for row_no in pq.read_table(path)["row_no"].to_pylist()
    ] == [*range(1, n_rows + 1)]
    assert [
        row.row_no
        for row in Warehouse(spark, tmp_path).read(marts.PANEL_PREVIEW_TABLE).collect()
    ] == [*range(1, 11)]


def test_rejected_lines_are_quarantined_with_file_id_and_line_number(
    spark, odd_dir, tmp_path
):
    audit_df = ingest.export_file_audit(spark, odd_dir, tmp_path)
    rejected_df = Warehouse(spark, tmp_path).read(ingest.LINE_QUARANTINE_TABLE)
    assert rejected_df.count() == sum(row.n_rejected for row in audit_df.collect())
    lines = {
        row.line_no: row.line for row in rejected_df.filter("file_id = 90").collect()
    }
    assert sorted(lines) == [12, 13, 15, 22] and lines[15] == " "


def test_outlier_is_excluded_from_bottom_cohort_and_not_replaced(spark, tmp_path):
    rows = FeedRows()
    for region, share, gain in zip("ABCDEF", range(60, 0, -10), [1, 2, 3, 1, 3, 8]):
        rows.add(
            region,
            {2019: 100.0, 2020: 100.0, 2023: 100.0 + gain},
            manufacturing=float(share),
        )
    contrast_df = study.cohort_contrast(
        spark, write_tables(tmp_path, rows.tables()), Settings(outlier="F")
    )
    assert collect_sorted_rows(contrast_df) == [(2.0, 4.0, 2.0, 2, 2.0, 0.0)]


GOOD_RELEASE = FeedRows().add("Vale", {2019: 100.0, 2020: 101.0, 2023: 104.0})
BAD_RELEASE = FeedRows().add("Vale", {2019: 7.0, 2020: 8.0})


def test_blocked_release_overwrites_marts_but_not_forecast(spark, tmp_path):
    source = write_tables(
        tmp_path / "in", {EXPORT_FILES: release_files(1, GOOD_RELEASE)}
    )
    warehouse = Warehouse(spark, tmp_path / "out")
    refresh.monthly_refresh(spark, source, warehouse.root)
    published_forecast = collect_sorted_rows(warehouse.read(FORECAST))
    add_file(source, EXPORT_FILES, release_files(2, BAD_RELEASE))
    assert_matches_reference(
        refresh.monthly_refresh(spark, source, warehouse.root),
        source,
        "monthly_refresh",
    )
    assert refresh.get_last_refresh(warehouse)[-3:] == ("blocked", date(2026, 1, 1), 6)
    assert collect_sorted_rows(warehouse.read(FORECAST)) == published_forecast
    assert warehouse.read(SCORES).first().employed_2019 == 7000


def test_refresh_is_idempotent_when_restarted_after_each_step(spark, tmp_path):
    files = release_files(1, GOOD_RELEASE) + release_files(2, BAD_RELEASE)
    source = write_tables(tmp_path / "in", {EXPORT_FILES: files})
    baseline_warehouse = Warehouse(spark, tmp_path / "smooth")
    restarted_warehouse = Warehouse(spark, tmp_path / "bumpy")
    refresh.monthly_refresh(spark, source, baseline_warehouse.root)
    for step, n_calls in [
        ("land_files", 1),
        ("publish_marts", 1),
        ("publish_forecast", 1),
        ("check_marts", 2),
    ]:
        with stopping(refresh, step, after_calls=n_calls), pytest.raises(Stopped):
            refresh.monthly_refresh(spark, source, restarted_warehouse.root)
    for _ in range(2):
        refresh.monthly_refresh(spark, source, restarted_warehouse.root)
    for table in [
        *(feed.table for feed in FEEDS),
        PANEL,
        SCORES,
        FORECAST,
        refresh.REFRESH_LOG_TABLE,
    ]:
        assert collect_sorted_rows(
            restarted_warehouse.read(table)
        ) == collect_sorted_rows(baseline_warehouse.read(table))


def test_existing_target_reflects_source_reload_and_preserves_revisions(
    spark, tmp_path
):
    source = write_tables(
        tmp_path / "in",
        {
            **GOOD_RELEASE.tables(),
            REVISIONS: [make_revision(1, 1, 2023, "Vale", 220.0)],
        },
    )
    source_warehouse = Warehouse(spark, source)
    target = tmp_path / "out"
    for _ in range(2):
        assert (
            revisions.rescore_after_revisions(spark, source, target)
            .first()
            .recovery_score
            == 120
        )
    assert len(list(target.glob(f"{revisions.REVISED_TOTALS_TABLE}/*-snapshot"))) == 1

    raw_df = Warehouse(spark).store(TOTAL.table, source_warehouse.read(TOTAL.table))
    source_warehouse.replace(
        TOTAL.table, raw_df.withColumn("thousands", raw_df.thousands * 2)
    )
    source_warehouse.replace(
        REVISIONS,
        Warehouse(spark).store(REVISIONS, source_warehouse.read(REVISIONS).limit(0)),
    )
    totals_df = revisions.merge_revisions(spark, source, target).select(
        "year", "total_employed"
    )
    assert collect_sorted_rows(totals_df) == [
        (2019, 200_000),
        (2020, 202_000),
        (2023, 220_000),
    ]
    assert (
        revisions.rescore_after_revisions(spark, source, target).first().recovery_score
        == 10
    )


def test_invalid_revisions_are_quarantined_once(spark, odd_dir, tmp_path):
    for _ in range(2):
        revisions.merge_revisions(spark, odd_dir, tmp_path)
    quarantine_df = KeyedTable(
        Warehouse(spark, tmp_path), revisions.REVISION_QUARANTINE_TABLE, ["revision_id"]
    ).read()
    reasons = collect_sorted_rows(quarantine_df.select("revision_id", "reason"))
    assert reasons == [(15, "bad_year"), (16, "bad_year"), (17, "no_region")]
