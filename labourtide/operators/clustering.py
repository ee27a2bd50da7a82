"""K-means clustering initialised from existing cluster assignments."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Centroids = dict[int, list[float]]


def refine_clusters(
    points: DataFrame,
    features: Sequence[str],
    cluster_col: str,
    tolerance: float = 0.01,
    max_iterations: int = 300,
) -> DataFrame:
    """Refine the cluster ids in ``cluster_col`` with Lloyd's algorithm on standardised features.

    The sum of squared distances never increases, so the result is no worse than the initial assignment, which
    ``pyspark.ml`` cannot accept. Each iteration scans ``points`` once, so it should be materialized. Only the
    centroids are collected, and the number of clusters should be small. Converges once at most a ``tolerance``
    fraction of the points is closer to another cluster's centroid.
    """
    scaled_exprs = _standardise_features(points, features)
    centroids, _ = _update_centroids(
        points, scaled_exprs, F.col(cluster_col), F.col(cluster_col)
    )
    if not centroids:
        return points
    current = _nearest_centroid(scaled_exprs, centroids)
    centroids, _ = _update_centroids(points, scaled_exprs, current, current)
    for _ in range(max_iterations):
        proposed = _nearest_centroid(scaled_exprs, centroids)
        centroids, reassigned_fraction = _update_centroids(
            points, scaled_exprs, current, proposed
        )
        if reassigned_fraction <= tolerance:
            return points.withColumn(cluster_col, current)
        current = proposed
    raise RuntimeError(f"The groups did not settle in {max_iterations} passes")


def _standardise_features(points: DataFrame, features: Sequence[str]) -> list[str]:
    """Return a SQL expression for each feature's z-score. Constant features become 0."""
    stat_aggs = (
        F.when(F.min(name) < F.max(name), F.array(F.avg(name), F.stddev_pop(name)))
        for name in features
    )
    return [
        f"(({name} - {stats[0]}D) / {stats[1]}D)" if stats else "0D"
        for name, stats in zip(features, points.agg(*stat_aggs).first())
    ]


def _centroid_agg(scaled_exprs: Sequence[str]) -> Column:
    return F.array(*(F.expr(f"avg({expr})") for expr in scaled_exprs)).alias("mean")


def _nearest_centroid(scaled_exprs: Sequence[str], centroids: Centroids) -> Column:
    def squared_distance(centroid: Sequence[float]) -> str:
        return " + ".join(
            f"({expr} - {coord}D) * ({expr} - {coord}D)"
            for expr, coord in zip(scaled_exprs, centroid)
        )

    candidates = (
        f"struct({squared_distance(centroid)} AS square, {cluster_id} AS number)"
        for cluster_id, centroid in centroids.items()
    )
    return F.expr(f"array_min(array({', '.join(candidates)})).number")


def _update_centroids(
    points: DataFrame, scaled_exprs: Sequence[str], current: Column, proposed: Column
) -> tuple[Centroids, float]:
    """Return the centroids of the proposed clusters and the fraction of points reassigned."""
    cluster_stats = points.groupBy(proposed.alias("number")).agg(
        _centroid_agg(scaled_exprs),
        F.count("*").alias("n_points"),
        F.count_if(current != proposed).alias("n_moved"),
    )
    rows = sorted(cluster_stats.collect())
    reassigned_fraction = sum(row.n_moved for row in rows) / max(
        sum(row.n_points for row in rows), 1
    )
    return {row.number: row["mean"] for row in rows}, reassigned_fraction
