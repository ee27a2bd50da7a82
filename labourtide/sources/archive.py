"""Readers for file archives: tables with one row per delivery and the file's bytes in ``content``."""

import uuid
from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from pathlib import Path
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labourtide.session import (
    default_config,
    estimated_bytes,
    force_shuffle_parallelism,
)
from labourtide.sources import delimited, files
from labourtide.sources.schemas import FEEDS
from labourtide.sources.warehouse import Warehouse

CHUNK_KEY = ["file_id", "feed", "release_date", "lines_before"]
CHUNK_LINES = 5000
_SINGLE_TASK_MAX_BYTES = 128 << 20
# Target bytes of uncompressed text for each task to sort, parse and aggregate.
_TASK_TEXT_BYTES = 32 << 20


@contextmanager
def large_rows(spark: SparkSession) -> Iterator[None]:
    """Temporarily tune Spark for rows that hold whole files; by default each task decodes thousands per batch."""
    with force_shuffle_parallelism(spark), default_config(
        spark, {"spark.sql.parquet.columnarReaderBatchSize": "32"}
    ):
        yield


def filter_known_feeds(archive: DataFrame) -> DataFrame:
    """Return the deliveries that belong to one of the three known feeds."""
    return archive.filter(F.col("feed").isin([feed.name for feed in FEEDS]))


def release_dates(exports: DataFrame) -> list[date]:
    """Return the distinct release dates in an export archive, oldest first. Releases are monthly."""
    return sorted(
        row.release_date for row in exports.select("release_date").distinct().collect()
    )


@contextmanager
def unpacked(
    archive: DataFrame, file_key: str | None, folders: Sequence[str]
) -> Iterator[str]:
    """Extract the archive to a shared temporary directory, partitioned by the ``folders`` columns, and yield its path.

    Content is not decoded; the only change is a trailing newline added where missing. If ``file_key`` is given,
    deliveries are first deduplicated on that column.
    """
    spark = archive.sparkSession
    with files.scratch_folder(spark) as output_dir:
        with files.scratch_folder(spark) as staging_dir, large_rows(spark):
            deduplicated = (
                deduplicate_files(archive, file_key, Warehouse(spark, staging_dir))
                if file_key
                else archive
            )
            files_df = deduplicated.select(
                *folders,
                delimited.strip_trailing_newline(F.col("content")).alias("body"),
            )
            if mount_path := files.mounted_path(spark, output_dir):
                _write_to_shared_mount(files_df, folders, mount_path)
            else:
                if estimated_bytes(archive) <= _SINGLE_TASK_MAX_BYTES:
                    # Without repartitioning, one task would read the whole archive and write the files sequentially.
                    files_df = files_df.repartition(
                        spark.sparkContext.defaultParallelism
                    )
                writer = files_df.withColumn(
                    "body", F.col("body").cast("string")
                ).write.mode("append")
                writer.option("maxRecordsPerFile", 1).partitionBy(*folders).text(
                    output_dir
                )
        yield output_dir


def _write_to_shared_mount(
    files_df: DataFrame, folders: Sequence[str], root: str
) -> None:
    """Write each ``body`` as a newline-terminated file from the executors to a directory mounted on all nodes.

    On such mounts, Spark's writer adds a checksum file and up to two ``chmod`` processes per file, and commits all
    files from a single thread. This writer uses atomic renames and deterministic names, so task retries are idempotent.
    """

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        temp_name = f".{uuid.uuid4().hex}"
        name_counts = Counter()
        partition_dirs = {}
        for batch in batches:
            for name, values, body in zip(
                batch["name"].to_pylist(), batch["values"].to_pylist(), batch["body"]
            ):
                if (values := tuple(values)) not in partition_dirs:
                    escaped = (
                        quote(value or "__HIVE_DEFAULT_PARTITION__", safe="")
                        for value in values
                    )
                    partition_dirs[values] = Path(
                        root, *map("=".join, zip(folders, escaped))
                    )
                    partition_dirs[values].mkdir(parents=True, exist_ok=True)
                name_counts[name] += 1
                temp_path = partition_dirs[values] / temp_name
                temp_path.write_bytes((body.as_py() or b"") + b"\n")
                temp_path.replace(
                    partition_dirs[values] / f"{name}-{name_counts[name]}.txt"
                )
        yield pa.record_batch({"n_files": [name_counts.total()]})

    name = F.format_string(
        "part-%05d-%016x", F.spark_partition_id(), F.xxhash64(*folders, "body")
    )
    values = F.array(*(F.col(column).cast("string") for column in folders))
    files_df.select(name.alias("name"), values.alias("values"), "body").mapInArrow(
        write_files, "n_files bigint"
    ).collect()


def deduplicate_files(
    archive: DataFrame, file_key: str, staging: Warehouse
) -> DataFrame:
    """Deduplicate deliveries on ``file_key``.

    Duplicates are detected from the key column alone. As long as there are few, only those rows are shuffled.
    """
    duplicate_keys = staging.hold_batch(
        "repeated",
        archive.groupBy(file_key).count().filter("count > 1").select(file_key),
    )
    duplicates = archive.join(duplicate_keys, file_key, "left_semi")
    return archive.join(duplicate_keys, file_key, "left_anti").unionByName(
        duplicates.dropDuplicates([file_key])
    )


def split_into_chunks(exports: DataFrame, size: int = CHUNK_LINES) -> DataFrame:
    """Split each delivery into chunks of up to ``size`` lines; an empty file produces one empty chunk.

    A single shuffle serves the later deduplication on ``CHUNK_KEY`` and spreads the parsing of large files across
    tasks. Exports are highly compressible and Spark sizes tasks by compressed bytes, which would give each task far
    too many lines. The partition count is therefore based on the uncompressed size, measured in an initial scan.
    """
    spark = exports.sparkSession
    known_exports = filter_known_feeds(exports)
    with large_rows(spark):
        n_bytes = known_exports.agg(F.sum(F.length("content"))).first()[0] or 0
    n_partitions = max(
        n_bytes // _TASK_TEXT_BYTES + 1, spark.sparkContext.defaultParallelism
    )
    lines = delimited.split_lines(F.col("content"), delimited.EXPORT_LAYOUT)
    chunk_offsets = F.sequence(
        F.lit(0), F.greatest(F.size("lines") - 1, F.lit(0)), F.lit(size)
    )
    return (
        known_exports.withColumn("lines", lines)
        .withColumn("lines_before", F.explode(chunk_offsets))
        .select(
            *CHUNK_KEY, F.slice("lines", F.col("lines_before") + 1, size).alias("lines")
        )
        .repartition(n_partitions, "file_id", "lines_before")
    )


def deduplicate_chunks(chunks: DataFrame) -> DataFrame:
    """Deduplicate chunks on ``CHUNK_KEY``, recording each file's delivery count in ``n_deliveries``."""
    return chunks.groupBy(*CHUNK_KEY).agg(
        F.first("lines").alias("lines"), F.count("*").alias("n_deliveries")
    )


def explode_chunk_lines(chunks: DataFrame) -> DataFrame:
    """Explode chunks to one row per ``line`` with a 1-based ``line_no``. Empty files keep one row, with both null."""
    lines = chunks.select("*", F.posexplode_outer("lines").alias("index", "line"))
    return lines.withColumns(
        {
            "line": delimited.strip_carriage_return(F.col("line")),
            "line_no": (F.col("lines_before") + F.col("index") + 1).cast("long"),
        }
    ).drop("lines", "lines_before", "index")
