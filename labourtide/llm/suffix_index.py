"""An incremental index of sparse suffix arrays, maintained with the logarithmic method (Bentley and Saxe, 1980).

Each new batch of documents gets its own suffix array, which is merge-scanned against the existing levels.
Levels with the same number of batches are merged, so ``n`` batches occupy about ``log2(n)`` levels, and a suffix
is rewritten that many times. All arrays use the same bucketing and are sorted within each bucket, so a scan is a
sort-merge join with no shuffle.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labourtide.llm.batches import batch_by_size, limit_arrow_batch_size, to_utf8_bytes
from labourtide.llm.identity import KEY_TYPE, document_key
from labourtide.llm.storage import shuffle_cleanup, scratch_tables
from labourtide.llm.suffix_sampling import head_bytes, is_periodic, sample_suffixes
from labourtide.session import create_small_dataframe
from labourtide.sources import files

SUFFIX_COLUMNS = ["head", "digest", "key", "start", "end"]
_SUFFIX_SCHEMA = f"head binary, digest bigint, key {KEY_TYPE}, start int, end int"
# ``leads`` flags the first suffix per head. ``shared`` flags heads that are known to occur more than once.
_SUFFIX_ARRAY_SCHEMA = f"{_SUFFIX_SCHEMA}, leads boolean, shared boolean"
_SUFFIXES_PER_RUN = 200_000


class IndexLevel(NamedTuple):
    """Identifies the suffix array covering ``size`` consecutive batches, starting at batch ``first``."""

    first: int
    size: int


class SuffixIndex:
    """A persistent index for matches of ``length`` bytes, stored in a directory accessible to all executors.

    Reopening the directory resumes the index and requires the same ``length`` and ``buckets``. Aim for about
    1 GB of text per bucket; the default is one bucket per shuffle partition. A batch is committed once its
    matches are written, so an interrupted ``add`` is safe to retry. Cleanup of levels superseded by a merge
    is left to the directory's retention policy.
    """

    def __init__(
        self,
        spark: SparkSession,
        index_dir: str,
        length: int = 200,
        buckets: int | None = None,
    ) -> None:
        head_bytes(length)
        self.spark, self.length = spark, length
        layouts = (
            files.list_names(spark, index_dir) if files.exists(spark, index_dir) else []
        )
        existing = [
            match
            for name in layouts
            if (match := re.fullmatch(r"length-(\d+)-buckets-(\d+)", name))
        ]
        self.buckets = buckets or int(
            existing[0][2]
            if existing
            else spark.conf.get("spark.sql.shuffle.partitions")
        )
        layout = f"length-{length}-buckets-{self.buckets}"
        if existing and existing[0][0] != layout:
            raise ValueError(f"The index in {index_dir} was made with {existing[0][0]}")
        self._folder = f"{index_dir}/{layout}"
        self.n_batches = 0
        while self._is_complete(self._matches_path(self.n_batches)):
            self.n_batches += 1

    def add(self, docs: DataFrame) -> None:
        """Index a batch and record every new or existing suffix whose head now occurs more than once."""
        level_dfs = [self._array(level) for level in self.levels()]
        limit_arrow_batch_size(self.spark)
        with scratch_tables(self.spark) as write_scratch, shuffle_cleanup(self.spark):
            texts = docs.select(
                document_key().alias("key"), to_utf8_bytes().alias("text")
            )
            runs = write_scratch(
                texts.mapInArrow(
                    partial(_sorted_runs, length=self.length), _SUFFIX_ARRAY_SCHEMA
                )
            )
            new_suffixes = self._write(
                runs.filter("leads"), IndexLevel(self.n_batches, 1)
            )
            match_dfs = [runs.filter("not leads"), new_suffixes.filter("shared")]
            if level_dfs:
                match_dfs.append(_merge_scan(new_suffixes, level_dfs))
            matches = reduce(
                DataFrame.union, (df.select(SUFFIX_COLUMNS) for df in match_dfs)
            )
            matches.write.parquet(
                self._matches_path(self.n_batches), mode="overwrite", compression="zstd"
            )
        self.n_batches += 1

    def levels(self) -> list[IndexLevel]:
        """Return the levels to scan the next batch against, one per set bit in the batch count."""
        sizes = [
            1 << bit
            for bit in reversed(range(self.n_batches.bit_length()))
            if self.n_batches >> bit & 1
        ]
        return [IndexLevel(sum(sizes[:i]), size) for i, size in enumerate(sizes)]

    def matches(self) -> DataFrame:
        """Return all sampled suffixes with a duplicate head and all periodic spans, each exactly once."""
        paths = [self._matches_path(batch_id) for batch_id in range(self.n_batches)]
        return (
            self.spark.read.schema(_SUFFIX_SCHEMA).parquet(*paths)
            if paths
            else create_small_dataframe(self.spark, [], _SUFFIX_SCHEMA)
        )

    def _array(self, level: IndexLevel) -> DataFrame:
        """Load a level's suffixes, one per head, merging its two halves on first access."""
        if level.size > 1 and not self._is_complete(self._level_path(level)):
            half = level.size // 2
            older, newer = (
                self._array(IndexLevel(first, half))
                for first in (level.first, level.first + half)
            )
            return self._write(older.union(newer), level).filter("leads")
        with self._table_name() as name:
            bucket_spec = (
                f"CLUSTERED BY (head) SORTED BY (head) INTO {self.buckets} BUCKETS"
            )
            location = self._level_path(level).replace("\\", "\\\\").replace("'", "\\'")
            self.spark.sql(
                f"CREATE TABLE {name} ({_SUFFIX_ARRAY_SCHEMA}) USING parquet {bucket_spec} LOCATION '{location}'"
            )
            return self.spark.table(name).filter("leads")

    def _write(self, suffixes: DataFrame, level: IndexLevel) -> DataFrame:
        """Write a level as a bucketed, sorted table, comparing adjacent rows to flag duplicate heads."""
        head_window = Window.partitionBy("head").orderBy("digest")
        is_first = F.lag("start").over(head_window).isNull()
        is_shared = (
            F.col("shared") | ~is_first | F.lead("start").over(head_window).isNotNull()
        )
        flagged_df = suffixes.repartition(self.buckets, "head").withColumns(
            {"leads": is_first, "shared": is_shared}
        )
        with self._table_name() as name:
            writer = flagged_df.write.bucketBy(self.buckets, "head").sortBy("head")
            writer.saveAsTable(
                name,
                "parquet",
                "overwrite",
                path=self._level_path(level),
                compression="zstd",
            )
            return self.spark.table(name)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark reads bucketing metadata only from the catalog. Dropping the entry leaves files and DataFrames intact.
        """
        name = f"suffix_array_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")

    def _level_path(self, level: IndexLevel) -> str:
        return f"{self._folder}/level-{level.size}-from-{level.first}"

    def _matches_path(self, batch_id: int) -> str:
        return f"{self._folder}/matches-{batch_id}"

    def _is_complete(self, path: str) -> bool:
        return files.exists(self.spark, f"{path}/_SUCCESS")


def is_run_start(values: pa.Array) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values. ``values`` must not be empty."""
    return np.append(
        True, pc.not_equal(values[1:], values[:-1]).to_numpy(zero_copy_only=False)
    )


def _sorted_runs(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield a task's suffixes in sorted runs, flagging the first per head. Only those are shuffled, to avoid skew."""
    sampled = (
        part
        for batch in batches
        for part in sample_suffixes(batch["key"], batch["text"], length)
        if len(part)
    )
    for run_batches in batch_by_size(sampled, _SUFFIXES_PER_RUN):
        run = pa.concat_batches(run_batches).sort_by("head")
        is_first = is_run_start(run["head"])
        is_shared = ~(is_first & np.append(is_first[1:], True)) | is_periodic(
            run["head"]
        )
        yield run.append_column("leads", pa.array(is_first)).append_column(
            "shared", pa.array(is_shared)
        )


def _merge_scan(new_suffixes: DataFrame, level_dfs: list[DataFrame]) -> DataFrame:
    """Join new suffixes to the existing levels on ``head`` and return unrecorded matches from both sides.

    An existing suffix is already recorded if it is flagged ``shared`` or if a second level contains its head.
    """

    def pack_struct(suffixes: DataFrame, name: str) -> DataFrame:
        return suffixes.select("head", F.struct(*SUFFIX_COLUMNS, "shared").alias(name))

    def filter_unrecorded(suffixes: Column) -> Column:
        return F.filter(suffixes, lambda suffix: ~suffix["shared"])

    level_cols = [f"level_{i}" for i in range(len(level_dfs))]
    joined = pack_struct(new_suffixes.filter("leads"), "new")
    for level_df, name in zip(level_dfs, level_cols):
        joined = joined.join(pack_struct(level_df, name).hint("merge"), "head", "left")
    matched = joined.filter(F.coalesce(*level_cols).isNotNull()).select(
        "new", F.array_compact(F.array(*level_cols)).alias("old")
    )
    single_old_match = F.when(F.size("old") == 1, F.col("old")[0])
    return matched.select(F.inline(filter_unrecorded(F.array("new", single_old_match))))
