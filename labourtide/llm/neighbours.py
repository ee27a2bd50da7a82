"""Approximate nearest neighbour search using a permutation index (Amato and Savino, 2008).

Nearby vectors produce similar rankings of a set of pivots by distance. Each vector is therefore indexed under its
nearest pivots, along with their ranks. A search reads the posting lists of the query's nearest pivots, ranks
candidates by Spearman's footrule distance, and computes exact distances only for the top candidates.

The inverted index is sharded by vector id, so shards stay balanced regardless of how the vectors cluster. A search
shuffles only each task's top results.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labourtide.llm.batches import (
    sizes_to_bounds,
    limit_arrow_batch_size,
    to_list_array,
)
from labourtide.llm.storage import shuffle_cleanup, store
from labourtide.llm.words import concat_ranges
from labourtide.session import new_run_dir, create_small_dataframe

_SHARD_SCHEMA = "ids array<bigint>, vectors array<double>, bounds array<bigint>, rows array<int>, places array<smallint>"
_CANDIDATE_SCHEMA = "query_id bigint, vec_id bigint, score double, depth double"
_SETTINGS_SCHEMA = "pivots array<array<double>>, probed int, rerank_share double"
_RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"
# Each shard is a single row of several megabytes, so Parquet must check the row group size after every row.
_SHARD_WRITE_OPTIONS = {
    "parquet.block.size": 32 << 20,
    "parquet.page.size.row.check.min": 1,
    "compression": "zstd",
}
_MIN_CANDIDATES_PER_RESULT = 12
_FEWEST_PIVOTS, _MOST_PIVOTS = 1024, 8192


@dataclass(frozen=True)
class PermutationIndex:
    """An index of pivots and a stored table with one row per shard, holding its vectors and posting lists.

    Both indexing and search skip rows whose ``vec_id`` is null, or whose ``embedding`` is null, is all zeros, has
    null or non-finite components, or differs from the most common dimension. Rows with the same id are treated as
    one item, scored by their minimum distance. Other columns are ignored.

    A search reads the posting lists of the query's ``probed`` nearest pivots, ranks each shard by footrule distance,
    and reranks the top ``rerank_share`` fraction by exact distance.
    """

    pivots: np.ndarray
    probed: int
    rerank_share: float
    shards: DataFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        index_dir: str | None = None,
        pivots_per_vector: int = 64,
        probed: int = 128,
        shard_size: int = 8192,
        target_recall: float = 0.98,
        n_calibration_queries: int = 100,
    ) -> "PermutationIndex":
        """Index each row under its ``pivots_per_vector`` nearest pivots and write the index to a new directory.

        Uses 4 * sqrt(n) pivots, clamped to between 1,024 and 8,192, so larger indexes have shorter posting lists.
        Pivots are distinct vectors from a sample twice that size, selected by id hash. A brute-force search for
        ``n_calibration_queries`` sampled rows then calibrates ``rerank_share`` so recall@10 meets ``target_recall``.
        """
        spark = vectors.sparkSession
        valid_vectors = _filter_valid_vectors(vectors)
        index_dir = index_dir or new_run_dir(spark)
        dimension_counts = valid_vectors.groupBy(
            F.size("embedding").alias("length")
        ).count()
        dimension, count = dimension_counts.orderBy(
            F.desc("count"), "length"
        ).first() or (0, 0)
        valid_vectors = valid_vectors.filter(F.size("embedding") == dimension)
        n_pivots = min(max(4 * math.isqrt(count), _FEWEST_PIVOTS), _MOST_PIVOTS)
        sample = (
            valid_vectors.orderBy(F.xxhash64("vec_id"), "embedding")
            .limit(2 * n_pivots)
            .toArrow()
        )
        sample_matrix = _to_embedding_matrix(sample, dimension)
        pivots = sample_matrix[
            np.sort(np.unique(sample_matrix, axis=0, return_index=True)[1])[:n_pivots]
        ]

        shard_id = F.pmod(F.hash("vec_id"), F.lit(count // shard_size + 1))
        shards = valid_vectors.groupBy(shard_id).applyInArrow(
            lambda table: _build_inverted_index(pivots, pivots_per_vector, table),
            _SHARD_SCHEMA,
        )
        with shuffle_cleanup(spark):
            shards.write.options(**_SHARD_WRITE_OPTIONS).parquet(f"{index_dir}/shards")

        exact_index = cls(pivots, probed, 1.0, _read_shards(spark, index_dir))
        with exact_index._searching(sample[-n_calibration_queries:], k=10) as results:
            depths = [row.depth for row in results.collect()]
        index = replace(
            exact_index,
            rerank_share=float(
                np.quantile(depths or [1], target_recall, method="higher")
            ),
        )
        store(
            create_small_dataframe(
                spark, [(list(pivots), probed, index.rerank_share)], _SETTINGS_SCHEMA
            ),
            f"{index_dir}/settings",
        )
        return index

    @classmethod
    def open(cls, spark: SparkSession, index_dir: str) -> "PermutationIndex":
        """Load an existing index from ``index_dir``."""
        pivots, probed, rerank_share = spark.read.parquet(
            f"{index_dir}/settings"
        ).first()
        return cls(
            np.array(pivots, ndmin=2),
            probed,
            rerank_share,
            _read_shards(spark, index_dir),
        )

    def exact(self) -> "PermutationIndex":
        """Return a copy of the index that performs exact, brute-force search."""
        return replace(self, rerank_share=1.0)

    def search(
        self, queries: DataFrame, k: int = 10, block_bytes: int = 32 << 20
    ) -> DataFrame:
        """Find each query's ``k`` approximate nearest neighbours, excluding its own id.

        Returns ``query_id``, ``rank``, ``vec_id`` and ``score``, the exact Euclidean distance. Ties go to the smaller
        id. Queries are broadcast in blocks of about ``block_bytes``, and each block requires one scan of the index.
        """
        spark = queries.sparkSession
        dimension = self.pivots.shape[1]
        queries = store(
            _filter_valid_vectors(queries)
            .filter(F.size("embedding") == dimension)
            .distinct()
        )
        n_blocks = (
            queries.count() * (8 * dimension + 4 * self.probed) // block_bytes + 1
        )
        output_dir = new_run_dir(spark)
        for block_id in range(n_blocks):
            block = queries.filter(
                F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)) == block_id
            )
            with self._searching(block.toArrow(), k) as results:
                store(results.drop("depth"), f"{output_dir}/{block_id}")
        return spark.read.schema(_RESULT_SCHEMA).parquet(
            output_dir, recursiveFileLookup=True
        )

    @contextmanager
    def _searching(self, queries: pa.Table, k: int) -> Iterator[DataFrame]:
        """Yield ranked results for one block of queries. The broadcast they depend on is destroyed on exit."""
        spark = self.shards.sparkSession
        limit_arrow_batch_size(spark)
        ids = queries["vec_id"].to_numpy()
        vectors = _to_embedding_matrix(queries, self.pivots.shape[1])
        block = spark.sparkContext.broadcast((ids, vectors, self.pivots))
        candidates = self.shards.mapInArrow(
            partial(_search_shards, block, k, self.probed, self.rerank_share),
            _CANDIDATE_SCHEMA,
        )
        grouped = candidates.repartition("query_id").groupBy("query_id", "vec_id")
        deduplicated = grouped.agg(
            F.min("score").alias("score"), F.min("depth").alias("depth")
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        try:
            yield deduplicated.withColumn("rank", rank).filter(F.col("rank") <= k)
        finally:
            block.destroy()


def recall(results: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of exact ``ground_truth`` neighbours found in ``results``, or 1 if there are none to find."""
    n_expected = ground_truth.count()
    return (
        ground_truth.join(results, ["query_id", "vec_id"], "left_semi").count()
        / n_expected
        if n_expected
        else 1.0
    )


def _read_shards(spark: SparkSession, index_dir: str) -> DataFrame:
    return spark.read.schema(_SHARD_SCHEMA).parquet(f"{index_dir}/shards")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda component: F.abs(component) < math.inf)
    is_nonzero = F.exists("embedding", lambda component: component != 0)
    return vectors.select(F.col("vec_id").cast("long"), "embedding").filter(
        F.isnotnull("vec_id") & is_finite & is_nonzero
    )


def _to_embedding_matrix(table: pa.Table, dimension: int) -> np.ndarray:
    return (
        table["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(float)
        .reshape(len(table), dimension)
    )


def _nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, count: int) -> np.ndarray:
    """Return the indices of each vector's ``count`` nearest pivots, in ascending order of distance."""
    centroid = pivots.mean(axis=0)
    pivots = pivots - centroid
    half_squared_norms = (pivots**2).sum(axis=1) / 2
    blocks = np.array_split(vectors, len(vectors) // 512 + 1)
    rankings = (
        np.argsort(half_squared_norms - (block - centroid) @ pivots.T)
        for block in blocks
    )
    return np.vstack([ranking[:, :count].astype(np.int32) for ranking in rankings])


def _build_inverted_index(
    pivots: np.ndarray, pivots_per_vector: int, table: pa.Table
) -> pa.Table:
    """Build one shard. The postings (row index and pivot rank) for pivot ``p`` are at ``bounds[p]:bounds[p + 1]``."""
    table = table.sort_by("vec_id")
    vectors = _to_embedding_matrix(table, pivots.shape[1])
    permutations = _nearest_pivots(vectors, pivots, pivots_per_vector)
    row_indices, pivot_ranks = np.divmod(
        np.argsort(permutations, axis=None, kind="stable"), permutations.shape[1]
    )
    fields = {
        "ids": table["vec_id"].to_numpy(),
        "vectors": vectors.ravel(),
        "bounds": sizes_to_bounds(
            np.bincount(permutations.ravel(), minlength=len(pivots))
        ),
        "rows": row_indices.astype(np.int32),
        "places": pivot_ranks.astype(np.int16),
    }
    return pa.table(
        {
            name: to_list_array(values, np.array([0, len(values)]))
            for name, values in fields.items()
        }
    )


def _search_shards(
    block: Broadcast,
    k: int,
    probed: int,
    rerank_share: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top ``k`` results across all shards in a partition.

    ``depth`` is the fraction of its shard that must be reranked to find a result.
    """
    query_ids, queries, pivots = block.value
    permutations = None
    top_k = [(np.empty(0, np.int64), np.empty(0), np.empty(0))] * len(query_ids)
    for row in (row for batch in batches for row in batch.to_struct_array()):
        shard = {name: values.values.to_numpy() for name, values in row.items()}
        ids, vectors = shard["ids"], shard["vectors"].reshape(-1, queries.shape[1])
        if permutations is None:
            permutations = _nearest_pivots(queries, pivots, probed)
        n_candidates = max(
            _MIN_CANDIDATES_PER_RESULT * k, math.ceil(rerank_share * len(ids))
        )
        for i, (query_id, query, permutation) in enumerate(
            zip(query_ids, queries, permutations)
        ):
            other_rows = np.flatnonzero(ids != query_id)
            candidates = np.sort(
                _footrule_distances(shard, permutation)[other_rows] * len(ids)
                + other_rows
            )[:n_candidates] % len(ids)
            depths = np.arange(1, len(candidates) + 1) / len(ids)
            scored = (
                ids[candidates],
                np.linalg.norm(vectors[candidates] - query, axis=1),
                depths,
            )
            top_k[i] = _select_top_k(*map(np.append, top_k[i], scored), k)
    if top_k:
        columns = [
            np.repeat(query_ids, [len(ids) for ids, *_ in top_k]),
            *map(np.concatenate, zip(*top_k)),
        ]
        yield pa.record_batch(columns, names=["query_id", "vec_id", "score", "depth"])


def _footrule_distances(
    shard: dict[str, np.ndarray], permutation: np.ndarray
) -> np.ndarray:
    """Compute each row's footrule distance to the query, offset so that a row with no shared pivots scores 0.

    A pivot missing from either ranking is assigned the first rank past the end of the longer one.
    """
    n_rows = len(shard["ids"])
    missing_rank = max(len(permutation), len(shard["rows"]) // n_rows)
    starts = shard["bounds"][permutation]
    sizes = shard["bounds"][permutation + 1] - starts
    postings = concat_ranges(starts, sizes)
    max_ranks = np.maximum(
        shard["places"][postings],
        np.repeat(np.arange(len(permutation), dtype=np.int16), sizes),
    )
    return -2 * np.bincount(
        shard["rows"][postings], missing_rank - max_ranks, n_rows
    ).astype(np.int64)


def _select_top_k(
    ids: np.ndarray, scores: np.ndarray, depths: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return the ``k`` distinct ids with the lowest scores, along with their scores and depths."""
    index_by_id: dict[int, int] = {}
    for i in np.lexsort((ids, scores)):
        if len(index_by_id) == k:
            break
        index_by_id.setdefault(ids[i], i)
    top_indices = list(index_by_id.values())
    return ids[top_indices], scores[top_indices], depths[top_indices]
