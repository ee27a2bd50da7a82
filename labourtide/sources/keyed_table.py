"""Upserts and deletes on plain Parquet, with cost proportional to the size of the change."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from labourtide.operators.joins import filter_by_batch_keys
from labourtide.operators.reshape import union_by_name
from labourtide.session import create_small_dataframe
from labourtide.sources import files
from labourtide.sources.warehouse import Warehouse

_SNAPSHOT = "snapshot"
_CHANGES = "changes"
_COMPACTED = "folded"
_DELETED = "_deleted"
_BUCKET_PREFIX = "bucket_of_"
_ORIGINS = "_origins"
_SNAPSHOT_THRESHOLD_RATIO = 0.1


class KeyedTable:
    """A merge-on-read table stored as a snapshot plus subsequent change batches.

    Each write goes to a new version directory, which becomes visible only once it has a ``_SUCCESS`` marker. An
    interrupted write therefore leaves the table unchanged, and merges are idempotent. Once there are ``max_changes``
    batches, they are compacted into one, or into a new snapshot if they have reached 10% of the snapshot's row
    count. Versions older than the latest snapshot can be expired by a retention policy.

    Each key maps to one or a few rows, and only one writer is supported at a time. The schema can be omitted
    for an existing table. With multiple ``buckets``, snapshots and compacted batches are partitioned by a hash
    of the last key column, and ``read_for`` scans only the buckets that a batch touches.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        keys: Sequence[str],
        schema: StructType | None = None,
        max_changes: int = 16,
        buckets: int = 1,
    ) -> None:
        self.spark = warehouse.spark
        self.folder = warehouse.folder(name)
        self.keys = list(keys)
        self.schema = schema or self._stored_schema()
        self.max_changes = max_changes
        self.buckets = buckets

    @property
    def origin(self) -> str:
        """Identifier of the source that the table was last created from."""
        markers = self._names_in(f"{self.folder}/{_ORIGINS}")
        return markers[-1].partition("-")[2] if markers else ""

    def create(
        self, df: DataFrame, origin: str = "", keeping: Column | None = None
    ) -> None:
        """Write the initial snapshot, unless the table was already created from the same ``origin``.

        A different origin overwrites the table, retaining only the existing rows that match ``keeping``.
        """
        if self._versions():
            if self.origin == origin:
                return
            self._note_origin("unfinished")
            if keeping is not None:
                retained = self.read().filter(keeping)
                df = retained.unionByName(df.join(retained, self.keys, "left_anti"))
        self._write(df, _SNAPSHOT)
        if self.origin != origin:
            self._note_origin(origin)

    def merge(self, updates: DataFrame, scope: DataFrame | None = None) -> None:
        """Upsert ``updates``, replacing all existing rows for their keys, and delete any other keys in ``scope``."""
        changes = updates.select(*self.schema.names).withColumn(_DELETED, F.lit(False))
        if scope is not None:
            changes = union_by_name(
                [changes, scope.select(*self.keys).withColumn(_DELETED, F.lit(True))]
            )
        self._write(changes, _CHANGES)
        if (
            sum(not version.endswith(_SNAPSHOT) for version in self._versions())
            >= self.max_changes
        ):
            self._fold()

    def read(self) -> DataFrame:
        """Read the current rows. Later merges don't affect the returned DataFrame."""
        return self._overlay(*self._parts())

    def read_for(self, batch: DataFrame, join_keys: Sequence[str]) -> DataFrame:
        """Read the current rows that match a materialized batch on ``join_keys``.

        The join keys must include the table's last key column.
        """
        return filter_by_batch_keys(
            self._overlay(*self._parts(batch)), batch, join_keys
        )

    def _overlay(self, snapshot: DataFrame, changes: DataFrame | None) -> DataFrame:
        if changes is None:
            return snapshot
        unchanged = snapshot.join(changes, self.keys, "left_anti").select(
            *self.schema.names
        )
        return unchanged.unionByName(
            changes.filter(~F.col(_DELETED)).select(*self.schema.names)
        )

    def _fold(self) -> None:
        snapshot, changes = self._parts()
        if changes.count() >= snapshot.count() * _SNAPSHOT_THRESHOLD_RATIO:
            self._write(self.read(), _SNAPSHOT)
        else:
            self._write(changes.select(*self.schema.names, _DELETED), _COMPACTED)

    def _parts(
        self, batch: DataFrame | None = None
    ) -> tuple[DataFrame, DataFrame | None]:
        """Return the snapshot and the latest subsequent changes per key (None if there are no change batches)."""
        versions = self._versions()
        if versions and versions[0].endswith(_SNAPSHOT):
            snapshot = self._scan(versions.pop(0), self.schema, batch)
        else:
            snapshot = create_small_dataframe(self.spark, [], self.schema)
        return snapshot, self._newest_changes(versions, batch) if versions else None

    def _newest_changes(
        self, versions: Sequence[str], batch: DataFrame | None
    ) -> DataFrame:
        schema = StructType(list(self.schema.fields)).add(_DELETED, "boolean")
        batches = [
            self._scan(version, schema, batch).withColumn("_version", F.lit(version))
            for version in versions
        ]
        if len(batches) == 1:
            return batches[0]
        version_rank = F.rank().over(
            Window.partitionBy(*self.keys).orderBy(F.desc("_version"))
        )
        return (
            union_by_name(batches)
            .withColumn("_age", version_rank)
            .filter(F.col("_age") == 1)
        )

    def _versions(self) -> list[str]:
        """List the committed versions not superseded by a later snapshot or compaction, oldest first."""
        versions = []
        suffixes = (_SNAPSHOT, _COMPACTED, _CHANGES)
        for name in reversed(self._names_in(self.folder)):
            if name.endswith(suffixes) and files.exists(
                self.spark, f"{self.folder}/{name}/_SUCCESS"
            ):
                versions.insert(0, name)
                if name.endswith(_SNAPSHOT):
                    break
                if name.endswith(_COMPACTED):
                    suffixes = (_SNAPSHOT,)
        return versions

    def _stored_schema(self) -> StructType:
        versions = self._versions()
        if not versions:
            raise FileNotFoundError(f"No keyed table at {self.folder}")
        return (
            self.spark.read.parquet(
                f"{self.folder}/{versions[-1]}", recursiveFileLookup=True
            )
            .drop(_DELETED)
            .schema
        )

    def _names_in(self, folder: str) -> list[str]:
        return (
            files.list_names(self.spark, folder)
            if files.exists(self.spark, folder)
            else []
        )

    def _note_origin(self, origin: str) -> None:
        marker_dir = f"{self.folder}/{_ORIGINS}"
        files.make_folder(
            self.spark, f"{marker_dir}/{len(self._names_in(marker_dir)):010d}-{origin}"
        )

    def _bucket(self, buckets: int) -> Column:
        return F.pmod(F.xxhash64(self.keys[-1]), F.lit(buckets))

    def _scan(
        self, version: str, schema: StructType, batch: DataFrame | None
    ) -> DataFrame:
        """Read a version, pruned to the buckets in ``batch`` if given. The bucket count comes from directory names."""
        paths = [f"{self.folder}/{version}"]
        bucket_dirs = (
            []
            if batch is None
            else [
                name
                for name in self._names_in(paths[0])
                if name.startswith(_BUCKET_PREFIX)
            ]
        )
        if bucket_dirs:
            column = bucket_dirs[0].partition("=")[0]
            bucket_ids = (
                batch.select(self._bucket(int(column.removeprefix(_BUCKET_PREFIX))))
                .distinct()
                .collect()
            )
            paths = [
                f"{paths[0]}/{name}"
                for name in {f"{column}={bucket}" for (bucket,) in bucket_ids}
                & set(bucket_dirs)
            ]
        if not paths:
            return create_small_dataframe(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def _write(self, df: DataFrame, version_type: str) -> None:
        versions = self._versions()
        next_version = int(versions[-1].partition("-")[0]) + 1 if versions else 0
        path = f"{self.folder}/{next_version:010d}-{version_type}"
        column = f"{_BUCKET_PREFIX}{self.buckets}"
        if self.buckets == 1 or version_type == _CHANGES:
            _write_parquet(df, path)
            return
        _write_parquet(
            df.withColumn(column, self._bucket(self.buckets)).repartition(
                self.buckets, column
            ),
            path,
            column,
        )
        if not any(name.startswith(_BUCKET_PREFIX) for name in self._names_in(path)):
            # An empty partitioned write produces no data files, so write an empty file to preserve the schema.
            _write_parquet(df.limit(0), path)


def _write_parquet(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
        path, "overwrite", partition_by
    )
