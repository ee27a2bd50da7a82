"""Read and write named Parquet tables under a root directory."""

import logging
from collections.abc import Mapping
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from labourtide.session import new_run_dir, run_together, create_small_dataframe
from labourtide.sources import files
from labourtide.sources.schemas import (
    FEEDS,
    INPUT_SCHEMAS,
    PANEL,
    PANEL_SCHEMA,
    PARTITION_COLUMNS,
    RawFeeds,
)

log = logging.getLogger(__name__)


class WriteResult(NamedTuple):
    """Row and column counts of a newly written table."""

    table: str
    n_rows: int
    n_columns: int


class Warehouse:
    """Parquet tables stored at ``<root>/<name>.parquet``, each as a single file or a directory.

    Inputs and outputs share this layout, so one job's target can be the next job's source.
    ``root`` defaults to a new directory under the shared checkpoint directory.
    ``written`` holds the ``WriteResult`` of every table that this instance has overwritten.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_run_dir(spark)
        self.written: dict[str, WriteResult] = {}
        self._schemas: dict[str, StructType | str] = {
            **INPUT_SCHEMAS,
            PANEL: PANEL_SCHEMA,
        }

    def folder(self, name: str) -> str:
        """Return the path of an output that is not a plain Parquet table."""
        return f"{self.root}/{name}"

    def path(self, table: str) -> str:
        """Return the path of a Parquet table."""
        return self.folder(f"{table}.parquet")

    def read(self, table: str) -> DataFrame:
        """Read a table, inferring the schema only if it is neither declared nor cached from an earlier write."""
        if table not in self._schemas:
            return self.spark.read.parquet(self.path(table))
        schema = self._schemas[table]
        df = self.spark.read.schema(schema).parquet(self.path(table))
        if table in PARTITION_COLUMNS:
            # Spark puts the partition column last, so restore the schema's column order.
            df = df.select(
                (
                    StructType.fromDDL(schema) if isinstance(schema, str) else schema
                ).names
            )
        return df

    def fingerprint(self, *tables: str) -> str:
        """Hash the paths, sizes and modification times of the tables' files without opening them."""
        files_df = self.spark.read.load(
            [self.path(table) for table in tables],
            "binaryFile",
            recursiveFileLookup=True,
        )
        return files_df.agg(
            F.hex(
                F.zeroifnull(
                    F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
                )
            )
        ).first()[0]

    def feeds(self) -> RawFeeds:
        """Read the three raw feed tables."""
        return RawFeeds(*(self.read(feed.table) for feed in FEEDS))

    def stream(self, table: str, files_per_batch: int) -> DataFrame:
        """Read an input table as a streaming file source."""
        if not files.exists(self.spark, self.path(table)):
            raise FileNotFoundError(f"No table at {self.path(table)}")
        reader = self.spark.readStream.schema(INPUT_SCHEMAS[table])
        # The file source accepts a single file only through a glob pattern, hence the braces.
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(
            self.path("{" + table + "}")
        )

    def replace(self, table: str, df: DataFrame) -> WriteResult:
        """Overwrite a table's data and schema."""
        partition_col = PARTITION_COLUMNS.get(table)
        # Without rebalancing, every task would write a small file to every partition directory.
        output_df = df.hint("rebalance", partition_col) if partition_col else df
        # Count rows after the last shuffle, where task retries are not double-counted.
        observation = Observation()
        output_df.observe(observation, F.count("*").alias("n_rows")).write.parquet(
            self.path(table), "overwrite", partition_col
        )
        return self._report(table, df.schema, observation.get["n_rows"])

    def replace_in_catalog(self, table: str, df: DataFrame) -> WriteResult:
        """Overwrite a table and register it in the session catalog, so that SQL can query it by name."""
        df.write.mode("overwrite").saveAsTable(table, "parquet", path=self.path(table))
        return self._report(table, df.schema)

    def replace_lines(self, name: str, lines_df: DataFrame) -> None:
        """Overwrite a directory of text files with one line per row of a single-column DataFrame."""
        lines_df.write.mode("overwrite").text(self.folder(name))

    def replace_all(self, tables: Mapping[str, DataFrame]) -> list[WriteResult]:
        """Overwrite several independent tables concurrently."""
        return run_together(
            self.spark, [partial(self.replace, *table) for table in tables.items()]
        )

    def store(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and read it back."""
        self.replace(table, df)
        return self.read(table)

    def hold_batch(self, name: str, df: DataFrame) -> DataFrame:
        """Materialize a batch as ``<name>_batch``, overwriting the previous one, and read it back.

        This avoids recomputing the batch and gives the optimizer size statistics for planning joins.
        """
        path = self.path(f"{name}_batch")
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def append_once(self, table: str, df: DataFrame, batch_id: int | date) -> None:
        """Append a batch to a table idempotently. A retried batch overwrites its own partition."""
        df.write.mode("overwrite").parquet(f"{self.path(table)}/batch={batch_id}")

    def read_appended(
        self, table: str, schema: StructType | str, batch_id: int | None = None
    ) -> DataFrame:
        """Read all batches written by ``append_once``, or only ``batch_id``. The result is empty if none exist."""
        path = (
            self.path(table)
            if batch_id is None
            else f"{self.path(table)}/batch={batch_id}"
        )
        if not files.exists(self.spark, path):
            return create_small_dataframe(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(path).drop("batch")

    def _report(
        self, table: str, schema: StructType, n_rows: int | None = None
    ) -> WriteResult:
        """Cache the schema, then record and log the write result. Without ``n_rows``, counting opens every file."""
        self._schemas[table] = schema
        self.written[table] = WriteResult(
            table, self.read(table).count() if n_rows is None else n_rows, len(schema)
        )
        log.info("Replaced %s: %d rows, %d columns", *self.written[table])
        return self.written[table]
