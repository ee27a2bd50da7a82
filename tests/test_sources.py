"""Tests for reading CSV files and writing tables to the file system and a database."""

import gzip
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from labourtide import Warehouse
from labourtide.session import create_small_dataframe
from labourtide.sources import archive, delimited
from labourtide.sources.database import JDBC_URL_KEY, Database
from labourtide.sources.keyed_table import KeyedTable
from labourtide.sources.schemas import AGE, EXPORT_FILES, PANEL, TOTAL
from tests.sample_tables import csv_line, export_content, total
from tests.support import configured, collect_sorted_rows


def write_export(base_dir, content, filename="export.csv"):
    (base_dir / "feed=total").mkdir(exist_ok=True)
    (base_dir / "feed=total" / filename).write_bytes(content)


def test_read_feed_strips_only_header_and_footer(spark, tmp_path):
    # Synthetic lines, some deliberately malformed.
    lines = [
        '"u","2019"," Dörf \x96 ""Old"", East <X>","",1.5,,',
        '"u","2020","Cut"',
        '"u","2026","Late",,2.0,,',
    ]
    write_export(tmp_path, export_content(lines, "\r\n"))
    assert collect_sorted_rows(
        delimited.read_feed(spark, str(tmp_path), TOTAL, delimited.EXPORT_LAYOUT)
    ) == [
        ("u", "2019", ' Dörf \x96 "Old", East <X>', None, 1.5, None, None),
        ("u", "2020", "Cut", None, None, None, None),
    ]


def test_malformed_line_does_not_corrupt_next_record(spark, tmp_path):
    # Synthetic lines: one truncated inside quotes, one with an unescaped quote, and one with a 3 MB note.
    note = "x" * 3_000_000
    malformed_lines = [
        '"u","2013","Cut, off',
        '"u","2015","Stray"quote","",1.0,,',
        f'"u","2017","Long",,1.0,"{note}",',
    ]
    lines = [
        line
        for bad_line in malformed_lines
        for line in (bad_line, '"u","2024","Sound","In work",2.5,,')
    ]
    write_export(tmp_path, export_content(lines))
    rows = delimited.read_feed(
        spark, str(tmp_path), TOTAL, delimited.EXPORT_LAYOUT
    ).collect()
    assert [row.year_text for row in rows] == [
        "2013",
        "2024",
        "2015",
        "2024",
        "2017",
        "2024",
    ]
    assert rows[1::2] == [("u", "2024", "Sound", "In work", 2.5, None, None)] * 3
    assert (rows[0].region_label, len(rows[4].note)) == ("Cut, off", 3_000_000)


def test_read_feed_is_empty_without_files_and_raises_on_missing_directory(
    spark, tmp_path
):
    assert delimited.read_feed(
        spark, str(tmp_path), AGE, delimited.EXPORT_LAYOUT
    ).isEmpty()
    with pytest.raises(FileNotFoundError):
        delimited.read_feed(
            spark, str(tmp_path / "mistyped"), AGE, delimited.EXPORT_LAYOUT
        )


@pytest.mark.parametrize("block_size", ["4k", "128m"])
def test_read_lines_handles_mixed_file_sizes_long_headers_and_gzip(
    spark, tmp_path, block_size
):
    lines = [csv_line(total(2019, f"Dörf\r{i}", 1.0)) for i in range(600)]
    write_export(tmp_path, export_content(lines, "\r\n"))
    write_export(tmp_path, export_content(lines[:3]), "small.csv")
    write_export(
        tmp_path,
        export_content(lines[:100]).replace(b"Remark", b"Remark" * 700),
        "long heading.csv",
    )
    write_export(tmp_path, gzip.compress(export_content(lines)), "packed.csv.gz")
    write_export(tmp_path, b"", "empty.csv")
    footers = ["", '"(x)","withheld, too few answers"'] * 4
    with configured(spark, {"spark.sql.files.maxPartitionBytes": block_size}):
        actual = delimited.read_lines(
            spark, str(tmp_path / "feed=total"), delimited.EXPORT_LAYOUT
        ).collect()
    assert sorted(row.line for row in actual) == sorted(
        lines * 2 + lines[:3] + lines[:100] + footers
    )


def test_chunk_size_does_not_change_line_numbers(spark, odd_dir):
    exports_df = Warehouse(spark, odd_dir).read(EXPORT_FILES)
    small_chunks_df, large_chunks_df = (
        archive.deduplicate_chunks(archive.split_into_chunks(exports_df, size))
        for size in (3, 10_000)
    )
    assert small_chunks_df.count() > large_chunks_df.count()
    assert collect_sorted_rows(
        archive.explode_chunk_lines(small_chunks_df)
    ) == collect_sorted_rows(archive.explode_chunk_lines(large_chunks_df))


def test_unpacking_preserves_bytes_and_removes_temp_directory(spark):
    rows = [
        (1, "age", b"\xd6\x96\r\n"),
        (1, "age", b"\xd6\x96\r\n"),
        (2, "age", b"no line end"),
    ]
    with archive.unpacked(
        create_small_dataframe(spark, rows, "id int, feed string, content binary"),
        "id",
        ["feed"],
    ) as temp_dir:
        contents = sorted(
            path.read_bytes() for path in Path(temp_dir).glob("feed=age/part-*")
        )
    assert contents == [b"no line end\n", b"\xd6\x96\r\n"]
    assert not Path(temp_dir).exists() and Path(temp_dir).parent.exists()


@pytest.mark.parametrize("is_mounted", [True, False])
def test_unpacking_writes_same_files_on_mounted_and_unmounted_storage(
    spark, monkeypatch, is_mounted
):
    if not is_mounted:
        monkeypatch.setattr(archive.files, "mounted_path", lambda *_: None)
    rows = [
        ("age", b"same\n"),
        ("age", b"same\n"),
        ("age", b""),
        ("age", None),
        ("../up", b"\xd6"),
        (None, b"x"),
    ]
    with archive.unpacked(
        create_small_dataframe(spark, rows, "feed string, content binary").coalesce(1),
        None,
        ["feed"],
    ) as temp_dir:
        actual = sorted(
            (path.parent.name, path.read_bytes())
            for path in Path(temp_dir).glob("*/part-*")
        )
        n_entries = len(list(Path(temp_dir).glob("*/*")))
    edge_case_files = [
        ("feed=..%2Fup", b"\xd6\n"),
        ("feed=__HIVE_DEFAULT_PARTITION__", b"x\n"),
    ]
    assert (
        actual
        == edge_case_files + [("feed=age", b"\n")] * 2 + [("feed=age", b"same\n")] * 2
    )
    assert not is_mounted or n_entries == len(rows)


def test_small_files_are_packed_into_even_partitions(spark, tmp_path):
    for i in range(300):
        write_export(tmp_path, export_content(['"u","2019","Vale"']), f"{i}.csv")
    with configured(
        spark, {"spark.sql.files.minPartitionNum": "2"}
    ), delimited.fixed_input_splits(spark):
        df = delimited.read_feed(spark, str(tmp_path), TOTAL, delimited.EXPORT_LAYOUT)
        assert [
            n_rows for _, n_rows in df.groupBy(F.spark_partition_id()).count().collect()
        ] == [150, 150]


def test_write_dump_replaces_embedded_newlines_with_spaces(spark, tmp_path):
    df = create_small_dataframe(
        spark, [("u", "2019", "A", None, 1.25e8, "two\nlines", None)], TOTAL.schema
    )
    delimited.write_dump(df, str(tmp_path), TOTAL)
    restored_df = delimited.read_feed(
        spark, str(tmp_path), TOTAL, delimited.DUMP_LAYOUT
    )
    assert collect_sorted_rows(restored_df) == [
        ("u", "2019", "A", None, 1.25e8, "two lines", None)
    ]


def test_replace_overwrites_rows_and_schema_and_preserves_sibling_files(
    spark, tmp_path
):
    (tmp_path / "notes.txt").write_text("kept")
    warehouse = Warehouse(spark, tmp_path)
    assert warehouse.replace("t", spark.range(5)) == ("t", 5, 1)
    assert warehouse.replace("t", spark.range(2).selectExpr("'x' AS a", "id AS b")) == (
        "t",
        2,
        2,
    )
    assert collect_sorted_rows(Warehouse(spark, tmp_path).read("t")) == [
        ("x", 0),
        ("x", 1),
    ]
    assert (tmp_path / "notes.txt").read_text() == "kept"


def test_replace_counts_rows_without_rereading_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        Warehouse, "read", lambda *_: pytest.fail("The table was read back")
    )
    assert Warehouse(spark, tmp_path).replace("t", spark.range(5)) == ("t", 5, 1)


@pytest.mark.parametrize("table", ["t", PANEL])
def test_replace_row_count_handles_nulls_duplicates_sorting_and_empty_input(
    spark, tmp_path, table
):
    df = create_small_dataframe(
        spark,
        [(2019, "Vale"), (2019, "Vale"), (2020, None), (None, None)],
        "year int, region string",
    )
    empty_join_df = df.join(
        df.groupBy("year").count().filter("count > 9"), "year", "left_semi"
    )
    warehouse = Warehouse(spark, tmp_path)
    for input_df, expected_count in [
        (df, 4),
        (df.orderBy("region"), 4),
        (df.limit(0), 0),
        (empty_join_df, 0),
    ]:
        assert (
            warehouse.replace(table, input_df).n_rows
            == warehouse.read(table).count()
            == expected_count
        )


def test_append_once_is_idempotent_per_batch(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    assert warehouse.read_appended("t", "id bigint").isEmpty()
    for batch_id in (0, 1, 1):
        warehouse.append_once("t", spark.range(batch_id, batch_id + 1), batch_id)
    assert collect_sorted_rows(warehouse.read_appended("t", "id bigint")) == [
        (0,),
        (1,),
    ]


@pytest.mark.parametrize("max_changes", [2, 16])
def test_keyed_table_upserts_and_deletes(spark, tmp_path, max_changes):
    def make_df(*pairs):
        return create_small_dataframe(spark, pairs, "value int, key string")

    table = KeyedTable(
        Warehouse(spark, tmp_path), "t", ["key"], make_df().schema, max_changes
    )
    assert table.read().isEmpty()
    table.create(make_df((1, "a"), (2, "b"), (3, "b"), (4, "c")))
    table.create(make_df((9, "ignored")))
    initial_df = table.read()
    table.merge(
        make_df((5, "b"), (6, "d"), (7, "d")), scope=make_df((0, "a"), (0, "b"))
    )
    assert collect_sorted_rows(table.read()) == [(4, "c"), (5, "b"), (6, "d"), (7, "d")]
    table.merge(make_df((8, "a")))
    table.merge(make_df(), scope=make_df((0, "d")))
    assert collect_sorted_rows(table.read()) == [(4, "c"), (5, "b"), (8, "a")]
    assert collect_sorted_rows(initial_df) == [(1, "a"), (2, "b"), (3, "b"), (4, "c")]


def test_keyed_table_rewrites_snapshot_only_when_changes_are_large(spark, tmp_path):
    def make_df(pairs):
        return create_small_dataframe(spark, pairs, "key int, value int")

    rng = random.Random(1)
    expected = dict.fromkeys(range(100), 0)
    table = KeyedTable(
        Warehouse(spark, tmp_path), "t", ["key"], make_df([]).schema, max_changes=3
    )
    table.create(make_df(expected.items()))
    for step in range(1, 9):
        updated_key, deleted_key = rng.sample(range(4), 2)
        updates = dict.fromkeys(
            [updated_key, *(range(90, 120) if step == 6 else [])], step
        )
        table.merge(make_df(updates.items()), scope=make_df([(deleted_key, 0)]))
        expected.update(updates)
        expected.pop(deleted_key, None)
        assert sorted(map(tuple, table.read().collect())) == sorted(expected.items())
    version_types = [
        path.name.partition("-")[2] for path in sorted((tmp_path / "t").iterdir())
    ]
    assert [kind for kind in version_types if kind != "changes"] == [
        "snapshot",
        "folded",
        "folded",
        "snapshot",
    ]


def test_single_region_lookup_prunes_other_buckets(spark, tmp_path):
    df = spark.range(400).selectExpr("id % 4 AS year", "string(id div 4) AS region")
    warehouse = Warehouse(spark, tmp_path)
    KeyedTable(warehouse, "t", ["year", "region"], df.schema, buckets=8).create(df)
    matched_df = KeyedTable(warehouse, "t", ["year", "region"]).read_for(
        df.filter("region = '7'"), ["region"]
    )
    assert collect_sorted_rows(matched_df.select("year", "region")) == [
        (year, "7") for year in range(4)
    ]
    assert (
        len(matched_df.inputFiles()) == 1
        and len(list(tmp_path.glob("t/*/bucket*"))) == 8
    )
    KeyedTable(warehouse, "none", ["region"], df.schema, buckets=8).create(df.limit(0))
    assert KeyedTable(warehouse, "none", ["region"]).read_for(df, ["region"]).isEmpty()


def test_failed_merge_leaves_keyed_table_unchanged(spark, tmp_path):
    table = KeyedTable(Warehouse(spark, tmp_path), "t", ["id"], spark.range(1).schema)
    table.create(spark.range(2))
    with pytest.raises(Exception, match="stopped"):
        table.merge(
            spark.range(2, 9).filter(F.assert_true(F.col("id") < 8, "stopped").isNull())
        )
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]
    table.merge(spark.range(2, 3))
    assert collect_sorted_rows(table.read()) == [(0,), (1,), (2,)]


def test_database_table_round_trips_after_overwrite(spark):
    database = Database.of_session(spark)
    rows = [
        ("Łęż ", -100),
        ("łęż", None),
        ("x" * 50_000, 2**63 - 1),
        (None, 0),
        ("", 700),
    ]
    df = create_small_dataframe(spark, rows, "region string, size bigint")
    database.replace("regions", spark.range(3))
    assert database.replace("regions", df) == ("regions", 5, 2)
    assert collect_sorted_rows(
        database.read(spark, "regions", "size")
    ) == collect_sorted_rows(df)


def test_raw_table_read_balances_range_partitions_on_skewed_values(spark):
    database = Database.of_session(spark)
    df = spark.range(900).selectExpr(
        "string(id) AS note", "if(id < 100, NULL, exp(id / 10) / 7) AS thousands"
    )
    database.replace(TOTAL.table, df)
    stored_df = database.read(spark, TOTAL.table)
    assert collect_sorted_rows(stored_df) == collect_sorted_rows(df)
    assert (
        max(
            n_rows
            for _, n_rows in stored_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 120
    )


def test_database_replace_retries_after_duplicate_task_insert(spark, monkeypatch):
    database = Database.of_session(spark)
    df = spark.range(4)
    original_count = Database.count
    pending_duplicates = [spark.range(2)]

    def insert_duplicates_then_count(self, session, table):
        if pending_duplicates:
            pending_duplicates.pop().write.jdbc(self.url, table, "append")
        return original_count(self, session, table)

    monkeypatch.setattr(Database, "count", insert_duplicates_then_count)
    database.replace("numbers", df)
    assert collect_sorted_rows(
        database.read(spark, "numbers", "id")
    ) == collect_sorted_rows(df)


def test_cluster_requires_explicit_jdbc_url(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match=JDBC_URL_KEY):
        Database.of_session(spark)
    # Dummy URL; no connection is opened.
    with configured(spark, {JDBC_URL_KEY: "jdbc:postgresql://db.invalid/labour"}):
        assert Database.of_session(spark).url == "jdbc:postgresql://db.invalid/labour"
