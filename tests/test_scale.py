"""Scalability tests for query plans: shuffle counts, scan pruning and data skew handling."""

import re
from collections import Counter
from unittest import mock

import pytest
from pyspark.sql import functions as F

from labourtide import Warehouse
from labourtide.jobs import forecasts, marts, recovery, study
from labourtide.operators import joins
from labourtide.operators.joins import join_lookup, filter_by_batch_keys
from labourtide.operators.ranking import add_row_number, running_total
from labourtide.plans import deliveries, panel
from labourtide.session import materialize, new_run_dir
from labourtide.sources import archive, delimited
from labourtide.sources.schemas import EXPORT_FILES, TOTAL, RawFeeds
from tests.sample_tables import (
    YEARS,
    FeedRows,
    export_content,
    release_files,
    total,
    write_tables,
)
from tests.support import configured, executed_plan

# Simulate tables too large to broadcast, and disable AQE so that it cannot mitigate skew.
LARGE_SCALE_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.enabled": "false",
}


def max_partition_share(df):
    """Return the fraction of a DataFrame's rows in its largest partition."""
    partition_counts_df = materialize(df).groupBy(F.spark_partition_id()).count()
    return partition_counts_df.agg(F.max("count") / F.sum("count")).first()[0]


def count_shuffles(plan):
    return len(re.findall(r"(?<![A-Za-z])Exchange ", plan))


def shuffle_row_counts(df):
    """Execute a DataFrame and return the number of rows written by each shuffle. AQE must be disabled."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    counts = []
    for node in nodes:
        nodes += [
            node.children().apply(index) for index in range(node.children().size())
        ]
        if node.nodeName() == "Exchange":
            counts.append(node.metrics().apply("shuffleRecordsWritten").value())
    return counts


@pytest.fixture(scope="module")
def skewed_feeds(spark):
    """Return feeds backed by a single 150,000-row file in which a third of the rows are identical."""
    skewed_df = spark.range(0, 150_000, numPartitions=1).selectExpr(
        "'2019' AS year_text",
        "if(id % 3 = 0, 'Capital', string(id)) AS region_label",
        "12.5D AS thousands",
        "'Health' AS sector_label",
        "'Under 15 years' AS age_label",
    )
    return RawFeeds(*[Warehouse(spark).store("raw", skewed_df)] * 3)


def test_panel_distributes_duplicate_totals_across_partitions(spark, skewed_feeds):
    with configured(spark, LARGE_SCALE_CONFIG):
        panel_df = panel.build_labour_panel(skewed_feeds)
        assert panel_df.count() == 150_000
        assert max_partition_share(panel_df) < 0.1


def test_panel_by_region_distributes_skewed_region_across_partitions(
    spark, skewed_feeds
):
    with configured(spark, LARGE_SCALE_CONFIG):
        panel_df = panel.build_labour_panel(skewed_feeds, by_region=True).select(
            "region", "total_employed"
        )
        assert panel_df.count() == 150_000
        assert max_partition_share(panel_df) < 0.1


def test_salted_join_is_correct_after_shuffle_output_loss(spark, skewed_feeds):
    sc = spark.sparkContext
    spark_env = sc._jsc.sc().env()
    with configured(spark, LARGE_SCALE_CONFIG):
        rdd = panel.build_labour_panel(skewed_feeds).select("region").rdd
        rows = sc.runJob(rdd, list, range(32))
        # Unregister the map outputs, as Spark does on executor loss, to force the map tasks to rerun.
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        rows += sc.runJob(rdd, list, range(32, 64))
    assert Counter(Counter(rows).values()) == {50_000: 1, 1: 100_000}


def test_uniform_keys_are_not_salted_and_small_lookup_is_broadcast(spark):
    facts_df = spark.range(1_000_000).selectExpr("id % 100 AS key")
    lookup_df = spark.range(100).toDF("key")
    assert "BroadcastHashJoin" in executed_plan(
        join_lookup(facts_df, lookup_df, ["key"]).groupBy().count()
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "_salt" not in executed_plan(
            join_lookup(facts_df, lookup_df, ["key"]).groupBy().count()
        )


def test_salt_bucket_count_scales_with_hot_key_frequency(spark):
    facts_df = spark.range(3_000_000).selectExpr("if(id % 2 = 0, -1, id % 300) AS key")
    with configured(spark, {"spark.sql.shuffle.partitions": "500"}):
        *other_bucket_counts, max_bucket_count = sorted(
            n_buckets for _, n_buckets in joins._find_hot_keys(facts_df, ["key"])
        )
    assert (
        len(other_bucket_counts) == 150
        and max(other_bucket_counts) <= 5
        and 450 < max_bucket_count < 550
    )


def test_ranking_distributes_ties_and_skewed_groups_across_partitions(spark):
    skewed_df = spark.range(0, 90_000, numPartitions=32).selectExpr(
        "if(id % 3 > 0, -1, id) AS key", "id"
    )
    with configured(spark, LARGE_SCALE_CONFIG):
        assert (
            max_partition_share(
                add_row_number(skewed_df.select("key"), ["key"], "place")
            )
            < 0.1
        )
        assert (
            max_partition_share(
                running_total(skewed_df, ["key"], ["id"], F.lit(1), "number")
            )
            < 0.1
        )


def test_small_stored_batch_is_broadcast_to_avoid_table_shuffle(spark):
    batch_df = Warehouse(spark).hold_batch("probe", spark.range(5))
    plan = executed_plan(
        filter_by_batch_keys(spark.range(50_000_000), batch_df, ["id"])
    )
    table_plan = plan[
        plan.index("BroadcastHashJoin") : plan.index("BroadcastQueryStage")
    ]
    assert "Range" in table_plan and count_shuffles(table_plan) == 0


def test_unique_panel_uses_one_shuffle_and_pruned_scans(spark, data_dir):
    plan = executed_plan(marts.unique_panel(spark, data_dir))
    assert (
        count_shuffles(plan) == 1 and "Join" not in plan and "partial_try_sum" in plan
    )
    assert "note#" not in plan and "unit#" not in plan
    assert (
        plan.count("PushedFilters: [IsNotNull(region_label)]")
        == plan.count("substring_index")
        == 3
    )


def test_rebound_scores_filter_years_before_shuffle(spark, data_dir):
    plan = executed_plan(recovery.rebound_scores(spark, data_dir))
    assert count_shuffles(plan) == 2 and "SortAggregate" not in plan
    assert plan.rpartition("Exchange")[2].count("IN (2019,2020,2023)") == 3


def test_backtest_shuffles_totals_once_and_one_row_per_region_for_other_feeds(
    spark, tmp_path
):
    rows = FeedRows()
    for i in range(20):
        rows.add(f"Vale {i}", dict.fromkeys(YEARS, 100.0))
    with configured(spark, {**LARGE_SCALE_CONFIG, "spark.sql.shuffle.partitions": "2"}):
        counts = shuffle_row_counts(
            forecasts.forecast_backtest(spark, write_tables(tmp_path, rows.tables()))
        )
    *summary_counts, breakdown_count, totals_count = sorted(counts)
    assert (breakdown_count, totals_count) == (2 * 20, len(rows.total)) and max(
        summary_counts
    ) <= 2 * 15


def test_country_cohorts_apply_window_group_limit_before_shuffle(spark, data_dir):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        executed_plan(study.country_study(spark, data_dir)),
    )


@pytest.mark.parametrize(
    "job",
    [
        forecasts.linear_forecast,
        forecasts.forecast_backtest,
        recovery.score_definitions_compared,
        study.baseline_sector_mix,
        study.outlier_influence,
        study.ageing_slope_interval,
    ],
)
def test_plans_avoid_python_udfs_cross_joins_and_global_windows(spark, odd_dir, job):
    plan = executed_plan(job(spark, odd_dir))
    assert not re.search("Cartesian|NestedLoop|EvalPython|InArrow|InPandas", plan)
    assert not re.search(r"Window .*\n(.*\n){1,3}.*Exchange SinglePartition", plan)


def test_exports_are_parsed_once_and_only_line_counts_are_shuffled(spark, tmp_path):
    (tmp_path / "feed=total").mkdir()
    (tmp_path / "feed=total" / "export.csv").write_bytes(
        export_content(['"u","2019","Vale"'])
    )
    plan = executed_plan(
        delimited.read_feed(spark, str(tmp_path), TOTAL, delimited.EXPORT_LAYOUT)
    )
    lines_plan, _, counts_plan = plan.partition("BroadcastQueryStage")
    assert (
        "FileScan text" in lines_plan
        and count_shuffles(lines_plan) == 0
        and plan.count("from_csv") == 1
    )
    assert "value#" not in counts_plan


def test_file_deduplication_shuffles_content_only_for_redelivered_files(spark, odd_dir):
    deduplicated_df = archive.deduplicate_files(
        Warehouse(spark, odd_dir).read(EXPORT_FILES), "file_id", Warehouse(spark)
    )
    plan = executed_plan(deduplicated_df)
    assert count_shuffles(plan) == 1 and plan.index("LeftAnti") < plan.index(
        " Exchange "
    ) < plan.index("LeftSemi")


@pytest.mark.parametrize("n_files", [400, 1600])
def test_partition_size_stays_bounded_as_archive_grows(spark, monkeypatch, n_files):
    monkeypatch.setattr(archive, "_TASK_TEXT_BYTES", 20_000, raising=False)
    exports_df = spark.range(n_files).selectExpr(
        "id AS file_id",
        "'age' AS feed",
        "DATE '2026-01-01' AS release_date",
        r"binary(repeat('x\n', 500)) AS content",
    )
    chunks_df = archive.deduplicate_chunks(archive.split_into_chunks(exports_df))
    assert max_partition_share(chunks_df) * n_files <= 40
    plan = executed_plan(chunks_df)
    assert count_shuffles(plan) == 1 and "Sort" not in plan.partition("Exchange")[2]


def test_release_diff_shuffles_one_row_per_series_despite_hot_key(spark, tmp_path):
    rows = FeedRows()
    rows.total += [total(year, f"Vale {i}", 1.0) for year in YEARS for i in range(20)]
    rows.total += [total(2019, "Vale 0", 1.0)] * 1000
    files = [file for month in (1, 2, 3) for file in release_files(month, rows)]
    exports_df = Warehouse(spark, write_tables(tmp_path, {EXPORT_FILES: files})).read(
        EXPORT_FILES
    )
    lines_df = materialize(
        deliveries.classify_lines(archive.split_into_chunks(exports_df))
    )
    with configured(spark, LARGE_SCALE_CONFIG):
        assert (
            shuffle_row_counts(
                deliveries.diff_releases(lines_df, archive.release_dates(exports_df))
            )
            == [3 * 20] * 2
        )


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert (
        Warehouse(spark).root.startswith(checkpoint_dir)
        and Warehouse(spark).root != Warehouse(spark).root
    )
    checkpointed_rdd = (
        materialize(spark.range(3))._jdf.queryExecution().analyzed().rdd()
    )
    assert checkpoint_dir in checkpointed_rdd.getCheckpointFile().get()


def test_new_run_dir_requires_checkpoint_dir_on_cluster():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "local-cluster[2,1,1024]"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_run_dir(mock_spark)
