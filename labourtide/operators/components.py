"""Connected components for graphs of arbitrary topology."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labourtide.operators.joins import join_lookup
from labourtide.session import materialize


def connected_components(edges: DataFrame, max_iterations: int = 100) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    Root nodes have no row of their own. Alternating large-star and small-star steps (Kiveris et al., 2014) flatten
    a chain in a logarithmic number of iterations without increasing the edge count. High-degree nodes are handled
    with partial aggregation and a salted join, so their neighbours are never collected into one task.
    """
    endpoint_cols = edges.columns
    directed_edges = edges.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )
    for _ in range(max_iterations):
        directed_edges = materialize(
            directed_edges.filter(F.col("node") != F.col("root")).distinct()
        )
        if _is_star_forest(directed_edges):
            return directed_edges
        directed_edges = _small_star(materialize(_large_star(directed_edges)))
    raise RuntimeError(f"The components did not settle in {max_iterations} passes")


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its root's smallest neighbour, if that is smaller than the root."""
    min_roots = _min_root_per_node(edges).withColumnRenamed("node", "root")
    joined = join_lookup(edges, min_roots, ["root"], "left")
    return joined.select("node", F.coalesce("smallest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its roots to the smallest of those roots."""
    min_roots = _min_root_per_node(edges)
    root_edges = join_lookup(edges, min_roots, ["node"]).select("root", "smallest")
    return min_roots.union(root_edges).toDF("node", "root")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root also appears in the ``node`` column."""
    endpoints = edges.unpivot([], ["node", "root"], "end", "name")
    is_violation = (F.count_if(F.col("end") == "node") > 0) & (F.count("*") > 1)
    return (
        endpoints.groupBy("name")
        .agg(is_violation.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )
