import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from labourtide.llm import jobs, neighbours
from labourtide.llm.neighbours import PermutationIndex, recall
from labourtide.session import create_small_dataframe

SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_neighbours(vectors, query_ids, k=10):
    results = []
    for query_id in query_ids:
        candidates = sorted(
            (math.dist(vectors[query_id], vector), vec_id)
            for vec_id, vector in enumerate(vectors)
        )
        nearest = [pair for pair in candidates if pair[1] != query_id][:k]
        results += [
            (query_id, rank, vec_id, pytest.approx(score))
            for rank, (score, vec_id) in enumerate(nearest, 1)
        ]
    return results


def test_inverted_index_yields_footrule_distance_of_truncated_permutations():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(30, 4))
    pivots = rng.normal(size=(12, 4))
    query = rng.normal(size=4)
    table = neighbours._build_inverted_index(
        pivots, 4, pa.table({"vec_id": range(30), "embedding": vectors.tolist()})
    )
    shard = {name: np.array(values[0]) for name, values in table.to_pydict().items()}

    def rank_pivots(vector, prefix_length):
        ranks = np.argsort(np.argsort(np.linalg.norm(pivots - vector, axis=1)))
        return np.where(ranks < prefix_length, ranks, 6)

    disjoint_distance = sum(
        6 - rank for prefix_length in (4, 6) for rank in range(prefix_length)
    )
    expected = [
        np.abs(rank_pivots(vector, 4) - rank_pivots(query, 6)).sum() - disjoint_distance
        for vector in vectors
    ]
    assert (
        neighbours._footrule_distances(
            shard, np.argsort(rank_pivots(query, 6))[:6]
        ).tolist()
        == expected
    )


def test_recall_across_multiple_shards_and_query_blocks(spark, tmp_path):
    vectors = np.random.default_rng(1).normal(size=(6000, 48))
    vectors[::3] = vectors[0]
    vectors_df = create_small_dataframe(spark, enumerate(vectors.tolist()), SCHEMA)
    PermutationIndex.build(vectors_df, f"{tmp_path}/index", shard_size=2500)
    index = PermutationIndex.open(spark, f"{tmp_path}/index")
    queries_df = vectors_df.filter("vec_id % 100 = 0")
    exact_df = index.exact().search(queries_df)
    assert sorted(map(tuple, exact_df.collect())) == brute_force_neighbours(
        vectors.tolist(), range(0, 6000, 100)
    )
    assert recall(index.search(queries_df, block_bytes=20_000), exact_df) >= 0.9
    assert index.rerank_share < 0.2


def test_ignores_invalid_rows_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        (0, [1.0, 1.0]),
        (0, [1.0, 1.0]),
        (2, [1.0, 4.0]),
        (1, [4.0, 1.0]),
        (1, [9.0, 9.0]),
        (None, [1.0, 1.0]),
    ]
    vectors_df = create_small_dataframe(
        spark, [*rows, *enumerate(invalid_vectors, start=3)], SCHEMA
    ).withColumn("score", F.lit("mine"))
    neighbours_df = PermutationIndex.build(vectors_df).search(
        vectors_df.filter("vec_id not in (1, 2)")
    )
    assert sorted(map(tuple, neighbours_df.collect())) == [
        (0, 1, 1, 3.0),
        (0, 2, 2, 3.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [2.0])]])
def test_search_is_empty_without_vectors_candidates_or_queries(spark, rows):
    vectors_df = create_small_dataframe(spark, rows, SCHEMA)
    assert (
        PermutationIndex.build(vectors_df)
        .search(vectors_df.filter("vec_id = 0"))
        .collect()
        == []
    )


def test_job_meets_recall_target_with_exact_scores(spark, data_dir):
    vectors = (
        pq.read_table(f"{data_dir}/embeddings.parquet")
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    expected = brute_force_neighbours(vectors, range(0, len(vectors), 100))
    actual = {
        (row.query_id, row.vec_id): row.score
        for row in jobs.nearest_neighbours(spark, data_dir).collect()
    }
    assert len(actual) == len(expected)
    assert sum(
        actual.get((query_id, vec_id)) == score
        for query_id, _, vec_id, score in expected
    ) >= 0.9 * len(expected)
