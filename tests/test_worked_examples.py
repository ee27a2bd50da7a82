"""Tests of job output against hand-calculated results. All regions and values are synthetic."""

import json
from datetime import date, timedelta
from math import sqrt

import pytest

from labourtide.jobs import audits, forecasts, ingest, marts, recovery, revisions, study
from labourtide.sources.schemas import (
    EXPORT_FILES,
    KNOWN_REGIONS,
    REQUESTS,
    REVISIONS,
    TABLE_DUMPS,
)
from tests.sample_tables import (
    HEALTH,
    NEW_YEAR,
    FeedRows,
    release_files,
    make_revision,
    sector,
    total,
    write_tables,
)
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def four_regions(tmp_path_factory):
    """Write input tables for four regions with dependency ratios 20, 30, 40 and 50, and rebounds 14, 10, 6 and 3."""
    rows = (
        FeedRows()
        .add("Ash <A>", {2019: 100.0, 2020: 90.0, 2023: 104.0}, 10.0, 20.0, older=26.0)
        .add(
            "Beech <B>", {2019: 100.0, 2020: 96.0, 2023: 106.0}, 20.0, 20.0, older=39.0
        )
        .add("Cedar <C>", {2019: 100.0, 2020: 80.0, 2023: 86.0}, 30.0, 10.0, older=52.0)
        .add(
            "Dell <D>", {2019: 100.0, 2020: 101.0, 2023: 104.0}, 40.0, 10.0, older=65.0
        )
    )
    rows.total.append(total(2021, "Ash <A>", 95.0))
    rows.sector.append(sector(2022, "Dell <D>", HEALTH, 1.0))
    known_regions = [
        ("Ash", "A", "XA"),
        ("Beech", "B", "XA"),
        ("Cedar", "C", "XB"),
        ("Elm", "E", "XB"),
    ]
    requests = [
        (request_id, NEW_YEAR, "recovery", name)
        for request_id, name in enumerate(["aSH", 'A"sh%s', None])
    ]
    return write_tables(
        tmp_path_factory.mktemp("four"),
        {**rows.tables(), KNOWN_REGIONS: known_regions, REQUESTS: requests},
    )


ALL_YEARS = ",".join(map(str, range(2013, 2026)))
MISSING_YEARS = "2013,2014,2015,2016,2017,2018,2021,2022,2024,2025"
ASH_SCORES = ("Ash", 100_000, 90_000, 104_000, 20.0, 10.24, 20.48, -10.0, 4.0)


def test_manual_rules_truncate_and_round_in_binary_floating_point(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        FeedRows()
        .add("Vale", {2019: 160.0, 2020: 64.1, 2023: 100.0}, 23.0, 16.0)
        .tables(),
    )
    assert sorted(marts.script_panel(spark, input_dir).collect())[1][:3] == (
        2020,
        "Vale",
        64_099,
    )
    assert marts.script_scores(spark, input_dir).collect() == [
        ("Vale", 160_000, 64_099, 100_000, 30.77, 14.37, 10.0, -59.94, 22.44)
    ]
    assert sorted(audits.path_disagreements(spark, input_dir).collect()) == [
        (2019, "Vale", "manufacturing_share", 14.38, 14.37),
        (2020, "Vale", "total_employed", 64_100.0, 64_099.0),
    ]


def test_shift_share_decomposes_employment_change(spark, tmp_path):
    rows = (
        FeedRows()
        .add("Ash", {2019: 100.0}, 50.0, 10.0)
        .add("Ash", {2023: 100.0}, 40.0, 20.0)
    )
    rows.add("Beech", {2019: 100.0}, 10.0, 10.0).add("Beech", {2023: 120.0}, 5.0, 20.0)
    # Growth across all regions combined: manufacturing -25%, healthcare +100%, other sectors +12.5%, total +10%.
    expected = [
        ("Ash", 0, 10_000.0, -7500.0, -2500.0),
        ("Beech", 20_000, 10_000.0, 7500.0, 2500.0),
    ]
    assert_same_rows(
        study.shift_share(spark, write_tables(tmp_path, rows.tables())).collect(),
        expected,
    )


def test_renamed_region_is_scored_under_its_current_name(spark, tmp_path):
    rows = (
        FeedRows()
        .add("Vale <V>", {2019: 100.0, 2020: 90.0})
        .add("VALE <V>", {2023: 110.0})
    )
    rows.add("Moor <M1>", {2019: 50.0}).add("Tor <M1>", {2020: 50.0}).add(
        "Tor <M2>", {2023: 45.0}
    )
    input_dir = write_tables(
        tmp_path, {**rows.tables(), KNOWN_REGIONS: [("Vale", "V", "XA")]}
    )
    assert sorted(audits.region_lineage(spark, input_dir).collect()) == [
        *(("Moor", "Moor", 2, 2), ("Tor", "Moor", 2, 2)),
        *(("VALE", "VALE", 2, 1), ("Vale", "VALE", 2, 1)),
    ]
    scores_df = recovery.lineage_scores(spark, input_dir).select(
        "region", "lineage", "recovery_score"
    )
    assert sorted(scores_df.collect()) == [
        ("Tor", "Moor", -10.0),
        ("Vale", "VALE", 10.0),
    ]


def test_misplaced_decimal_point_is_flagged_as_outlier(spark, tmp_path):
    rows = (
        FeedRows()
        .add("Vale", {2019: 99.0, 2020: 1010.0, 2021: 101.0})
        .add("Pair", {2019: 1.0, 2020: 99.0})
    )
    outliers_df = audits.suspect_totals(spark, write_tables(tmp_path, rows.tables()))
    assert outliers_df.collect() == [("Vale", 2020, 1_010_000, 101_000.0, 10.0)]


def test_ageing_outlook_extrapolates_both_linear_trends(spark, tmp_path):
    rows = (
        FeedRows()
        .add("Vale", {2022: 9.0}, older=26.0)
        .add("Vale", {2024: 9.0}, older=52.0)
    )
    expected = [
        ("Vale", 2025 + step, 130_000.0, 65_000.0 + 13_000 * step, 50.0 + 10 * step)
        for step in range(3)
    ]
    assert_same_rows(
        forecasts.ageing_outlook(
            spark, write_tables(tmp_path, rows.tables())
        ).collect(),
        expected,
    )


def test_release_changes_and_revision_history(spark, tmp_path):
    old_release, new_release = FeedRows(), FeedRows()
    old_release.total += [
        total(2018, "Vale", 1.0),
        total(2019, "Vale", 2.0),
        total(2020, "Vale", 3.0),
    ]
    new_release.total += [
        total(2019, "Vale", 2.0),
        total(2020, "Vale", 3.5),
        total(2021, "Vale", 4.0),
    ]
    revision_rows = [
        make_revision(7, 2, 2019, "Vale", 5.0, withdrawn=True),
        *[make_revision(8, 1, 2019, "Vale", 6.0)] * 2,
    ]
    files = release_files(1, old_release) + release_files(2, new_release)
    input_dir = write_tables(tmp_path, {EXPORT_FILES: files, REVISIONS: revision_rows})
    assert sorted(ingest.release_changes(spark, input_dir).collect()) == [
        (date(2026, 2, 1), "total", 2018, "Vale", None, "removed", 1000, None),
        (date(2026, 2, 1), "total", 2020, "Vale", None, "revised", 3000, 3500),
        (date(2026, 2, 1), "total", 2021, "Vale", None, "added", None, 4000),
    ]
    revised_at, withdrawn_at = (NEW_YEAR + timedelta(hours=hours) for hours in (1, 2))
    history = (
        row.values()
        for row in revisions.revision_history(spark, input_dir).toArrow().to_pylist()
    )
    assert_same_rows(
        history,
        [
            (8, 2019, "Vale", 1, 6000, False, revised_at, withdrawn_at, False),
            (7, 2019, "Vale", 2, None, True, withdrawn_at, None, True),
        ],
    )


def test_release_changes_with_gaps_nulls_and_duplicates(spark, tmp_path):
    january, february, march, april = releases = [FeedRows() for _ in range(4)]
    january.total += [
        total(2019, "Gap", 1.0),
        total(2019, "Blank", None),
        total(2019, None, 5.0),
    ]
    february.total += [
        total(2019, "Blank", None),
        total(2020, "Blank", None),
        total(2012, "Early", 1.0),
    ]
    march.total += [total(2019, "Gap", 1.0), total(2019, "Blank", 0.0)]
    january.sector += [
        sector(2019, "Vale", None, 2.0),
        sector(2019, "Vast", HEALTH, 1.0),
    ]
    february.sector += [
        sector(2019, "Vale", None, 1.0),
        sector(2019, "Vast", HEALTH, 9e15),
    ] * 2
    march.sector += [sector(2019, "Vale", None, 3.0), sector(2019, "Vale", None, None)]
    files = [
        file
        for month, rows in enumerate(releases, 1)
        for file in release_files(month, rows)
    ]
    input_dir = write_tables(
        tmp_path / "all", {EXPORT_FILES: files + release_files(2, february)}
    )
    changes = [
        (row.release_date.month, *row[1:])
        for row in ingest.release_changes(spark, input_dir).collect()
    ]
    expected = [
        (2, "total", 2019, "Gap", None, "removed", 1000, None),
        (2, "total", 2020, "Blank", None, "added", None, None),
        (2, "sector", 2019, "Vast", HEALTH, "revised", 1000, None),
        (3, "total", 2019, "Gap", None, "added", None, 1000),
        (3, "total", 2019, "Blank", None, "revised", None, 0),
        (3, "total", 2020, "Blank", None, "removed", None, None),
        (3, "sector", 2019, "Vale", None, "revised", 2000, 3000),
        (3, "sector", 2019, "Vast", HEALTH, "removed", None, None),
        (4, "total", 2019, "Gap", None, "removed", 1000, None),
        (4, "total", 2019, "Blank", None, "removed", 0, None),
        (4, "sector", 2019, "Vale", None, "removed", 3000, None),
    ]
    assert_same_rows(changes, expected)
    for name, rows in (("full", march), ("bare", april)):
        single_release_dir = write_tables(
            tmp_path / name, {EXPORT_FILES: release_files(1, rows)}
        )
        assert ingest.release_changes(spark, single_release_dir).isEmpty()


def test_dump_ingestion_preserves_raw_records(spark, tmp_path):
    dump = 'header\r\nu,2019p,"Łęż, ""Old""",65+,-,,\r\n\r\nu,, Vale,,1.5,late'.encode()
    ingested_df = ingest.ingest_table_dumps(
        spark, write_tables(tmp_path, {TABLE_DUMPS: [(1, "a.csv", "age", dump)]})
    )
    expected = [
        ("u", "2019p", 'Łęż, "Old"', None, "65+", None, None),
        ("u", None, " Vale", None, None, 1.5, "late"),
    ]
    assert_same_rows(ingested_df.collect(), [("age", *row) for row in expected])
