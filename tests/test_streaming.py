"""Tests that streaming results match batch results regardless of micro-batch boundaries or restarts."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from labourtide import Settings, Warehouse
from labourtide.sources.keyed_table import KeyedTable
from labourtide.sources.schemas import EXPORT_FILES, REQUESTS, REVISIONS
from labourtide.streaming import feeds, revisions
from labourtide.streaming.runner import STATE_CONFIG, deduplicate_stream, run_stream
from tests.sample_tables import add_file, edge_case_tables, make_revision, write_tables
from tests.support import assert_matches_reference, configured, stopping

ONE_FILE_PER_BATCH = Settings(files_per_batch=1)
MERGE = (KeyedTable, "merge")
APPEND = (Warehouse, "append_once")


def test_replayed_batch_does_not_skip_its_files_as_already_ingested(spark, tmp_path):
    files = edge_case_tables()[EXPORT_FILES]
    input_dir = write_tables(tmp_path / "in", {EXPORT_FILES: files[:8]})
    add_file(input_dir, EXPORT_FILES, files[5:])
    with stopping(feeds, "run_together", after_calls=2), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        feeds.stream_export_landing(
            spark, input_dir, tmp_path / "out", ONE_FILE_PER_BATCH
        )
    ingested_df = feeds.stream_export_landing(
        spark, input_dir, tmp_path / "out", ONE_FILE_PER_BATCH
    )
    assert_matches_reference(ingested_df, input_dir, "stream_export_landing")


@pytest.mark.parametrize(
    "job",
    [
        feeds.stream_export_landing,
        revisions.stream_latest_revisions,
        revisions.stream_revision_activity,
    ],
)
def test_stream_without_input_files_returns_empty_table(spark, tmp_path, job):
    for table in (EXPORT_FILES, REVISIONS):
        (tmp_path / f"{table}.parquet").mkdir()
    assert job(spark, str(tmp_path)).isEmpty()


def test_revision_activity_reads_only_previous_batch(spark, tmp_path, monkeypatch):
    input_dir = write_tables(
        tmp_path / "in", {REVISIONS: [make_revision(0, 0, 2019, "Vale", 1.0)]}
    )
    for revision_id in range(1, 4):
        add_file(
            input_dir, REVISIONS, [make_revision(revision_id, 0, 2019, "Vale", 1.0)]
        )
    original_append_once = Warehouse.append_once
    input_dir_counts = []

    def spy_append_once(self, table, df, batch_id):
        input_dir_counts.append(
            len({file.rpartition("/")[0] for file in df.inputFiles()})
        )
        original_append_once(self, table, df, batch_id)

    monkeypatch.setattr(Warehouse, "append_once", spy_append_once)
    assert (
        revisions.stream_revision_activity(
            spark, input_dir, settings=ONE_FILE_PER_BATCH
        )
        .first()
        .n_revisions
        == 4
    )
    assert input_dir_counts == [0, 1, 1, 1]


def test_stream_raises_on_missing_source_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        revisions.stream_latest_revisions(spark, str(tmp_path))


def test_revision_activity_uses_utc_dates_regardless_of_session_time_zone(
    spark, odd_dir
):
    with configured(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        activity_df = revisions.stream_revision_activity(spark, odd_dir)
        assert_matches_reference(activity_df, odd_dir, "stream_revision_activity")


def test_materialized_batches_use_aqe_and_state_config_does_not_leak(
    spark, odd_dir, tmp_path
):
    warehouse = Warehouse(spark, tmp_path)
    observed = []

    def record_count_and_aqe_setting(batch_df, _):
        materialized_df = warehouse.hold_batch("probe", batch_df)
        observed.append(
            (
                materialized_df.count(),
                materialized_df.sparkSession.conf.get("spark.sql.adaptive.enabled"),
            )
        )

    deduplicated_df = deduplicate_stream(Warehouse(spark, odd_dir).stream(REVISIONS, 1))
    run_stream(
        deduplicated_df,
        warehouse,
        "probe",
        record_count_and_aqe_setting,
        ONE_FILE_PER_BATCH,
    )
    assert observed == [(18, "true")]
    assert [spark.conf.get(key, None) for key in STATE_CONFIG] == [None] * len(
        STATE_CONFIG
    )


def test_polling_stream_processes_file_added_after_start(spark, tmp_path):
    rows = edge_case_tables()[REQUESTS]
    input_dir = write_tables(tmp_path, {REQUESTS: rows[:5]})
    batch_sizes = []

    def add_file_then_stop(batch_df, batch_id):
        batch_sizes.append(batch_df.count())
        if batch_id:
            raise InterruptedError
        add_file(input_dir, REQUESTS, rows[5:7])

    stream_df = Warehouse(spark, input_dir).stream(REQUESTS, 1)
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        run_stream(
            stream_df,
            Warehouse(spark),
            "probe",
            add_file_then_stop,
            Settings(poll_seconds=1),
        )
    assert batch_sizes == [5, 2]
