"""JDBC access to tables in the serving database or in a source database that holds the raw feeds."""

import logging
import math
import uuid
from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labourtide.session import materialize, is_local_mode, run_together
from labourtide.sources.schemas import FEEDS, FORECAST, PANEL, SCORES, RawFeeds
from labourtide.sources.warehouse import WriteResult

log = logging.getLogger(__name__)

JDBC_URL_KEY = "spark.labourtide.jdbc.url"

# Numeric column used to range-partition parallel reads of each table.
JDBC_PARTITION_COLUMNS = {
    **{feed.table: "thousands" for feed in FEEDS},
    PANEL: "total_employed",
    SCORES: "recovery_score",
    FORECAST: "yhat",
}


@dataclass(frozen=True)
class Database:
    """A JDBC database that every executor can connect to.

    Attributes:
        url: The JDBC URL.
        properties: Additional connection properties, such as user and password.
        connections: Maximum number of concurrent connections for reads and writes.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def of_session(
        cls, spark: SparkSession, allow_throwaway: bool = True
    ) -> "Database":
        """Return the database configured by ``spark.labourtide.jdbc.url``.

        If the URL is unset in local mode, ``allow_throwaway`` enables a fallback to an in-memory Derby database.
        It is not visible to other processes, so it is only suitable for trial runs.
        """
        url = spark.conf.get(JDBC_URL_KEY, None)
        if url:
            return cls(url)
        if not (allow_throwaway and is_local_mode(spark)):
            raise RuntimeError(
                f"Set {JDBC_URL_KEY} to a database that all executors can reach."
            )
        log.warning(
            "%s is not set; using a throwaway database that ends with this process",
            JDBC_URL_KEY,
        )
        return cls(f"jdbc:derby:memory:labourtide-{uuid.uuid4().hex};create=true")

    def replace(self, table: str, df: DataFrame, max_attempts: int = 3) -> WriteResult:
        """Overwrite a table's data and schema with a materialized DataFrame, using parallel batched inserts.

        If an executor is lost just after a task commits, the retried task inserts duplicate rows. The row count
        is therefore verified after each write, and the overwrite is retried on a mismatch. Tables listed in
        ``JDBC_PARTITION_COLUMNS`` get an index on their partition column.
        """
        options = {
            "numPartitions": str(self.connections),
            "batchsize": "10000",
            **self.properties,
        }
        result = WriteResult(table, df.count(), len(df.columns))
        for _ in range(max_attempts):
            df.write.jdbc(self.url, table, "overwrite", options)
            if self.count(df.sparkSession, table) == result.n_rows:
                if (
                    partition_column := JDBC_PARTITION_COLUMNS.get(table)
                ) in df.columns:
                    self._execute(
                        df.sparkSession,
                        f'CREATE INDEX {table}_split ON {table} ("{partition_column}")',
                    )
                log.info("Replaced database table %s: %d rows, %d columns", *result)
                return result
        raise RuntimeError(
            f"Table {table} does not hold the rows written to it, after {max_attempts} attempts"
        )

    def count(self, spark: SparkSession, table: str) -> int:
        """Return a table's row count, computed in the database."""
        return int(
            self._query(
                spark, f"SELECT CAST(COUNT(*) AS DECIMAL(19)) AS n_rows FROM {table}"
            ).first()[0]
        )

    def read(
        self, spark: SparkSession, table: str, partition_column: str | None = None
    ) -> DataFrame:
        """Read a table over parallel connections, range-partitioned on a numeric column.

        The bounds are the column's quantiles, and the predicates cover every value, including null. If the column is
        indexed, each connection scans only its own rows. The default column comes from ``JDBC_PARTITION_COLUMNS``.
        """
        column = f'"{partition_column or JDBC_PARTITION_COLUMNS[table]}"'
        n_rows = self.count(spark, table)
        sorted_sql = (
            f"SELECT {column} FROM {table} WHERE {column} IS NOT NULL ORDER BY {column}"
        )
        quantiles_sql = " UNION ALL ".join(
            f"SELECT * FROM ({sorted_sql} OFFSET {n_rows * i // self.connections} ROWS FETCH FIRST 1 ROWS ONLY) cut"
            for i in range(self.connections)
        )
        bounds = sorted(
            {
                q
                for (q,) in self._query(spark, quantiles_sql).collect()
                if math.isfinite(q)
            }
        )[1:] or [0]
        bounds = [
            f"{bound:.16E}" if isinstance(bound, float) else bound for bound in bounds
        ]
        ranges = [
            f"{column} >= {lower} AND {column} < {upper}"
            for lower, upper in pairwise(bounds)
        ]
        predicates = [
            f"{column} IS NULL",
            f"{column} < {bounds[0]}",
            *ranges,
            f"{column} >= {bounds[-1]}",
        ]
        options = {"fetchsize": "10000", **self.properties}
        return spark.read.jdbc(
            self.url, table, predicates=predicates, properties=options
        )

    def _query(self, spark: SparkSession, query: str) -> DataFrame:
        return spark.read.jdbc(
            self.url, f"({query}) answer", properties=dict(self.properties)
        )

    def _execute(self, spark: SparkSession, statement: str) -> None:
        properties = spark._jvm.java.util.Properties()
        properties.update(self.properties)
        with closing(
            spark._jvm.java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.createStatement().executeUpdate(statement)


class DatabaseTables:
    """A database-backed alternative to ``Warehouse`` for reading and writing raw tables and marts.

    Each table is fetched once and checkpointed. This avoids repeated database scans and gives retried tasks
    the same rows in the same order. ``written`` records the row and column counts of each overwritten table.
    """

    def __init__(self, spark: SparkSession, database: Database) -> None:
        self.spark = spark
        self.database = database
        self.written: dict[str, WriteResult] = {}
        self._fetched: dict[str, DataFrame] = {}

    def read(self, table: str) -> DataFrame:
        """Read a table, checkpointing it on first access."""
        if table not in self._fetched:
            self._fetched[table] = materialize(self.database.read(self.spark, table))
        return self._fetched[table]

    def feeds(self) -> RawFeeds:
        """Read the three raw tables concurrently."""
        return RawFeeds(
            *run_together(
                self.spark, [partial(self.read, feed.table) for feed in FEEDS]
            )
        )

    def replace(self, table: str, df: DataFrame) -> WriteResult:
        """Overwrite a table with a materialized DataFrame.

        NaN and infinity are written as null because not every database supports them.
        """
        double_columns = [name for name, dtype in df.dtypes if dtype == "double"]
        finite_df = df.withColumns(
            {
                name: F.when(F.abs(name) < math.inf, F.col(name))
                for name in double_columns
            }
        )
        self._fetched.pop(table, None)
        self.written[table] = self.database.replace(table, finite_df)
        return self.written[table]

    def store(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and read it back from the database."""
        self.replace(table, materialize(df))
        return self.read(table)
