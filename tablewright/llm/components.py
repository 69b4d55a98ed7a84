"""Connected components of an edge list, using alternating large-star and small-star steps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.steps import skew_join_aggregate, materialize_step


def find_connected_components(pairs: DataFrame) -> DataFrame:
    """Map each connected non-root ``node`` to its ``root``, the minimum node in its component.

    ``pairs`` has two columns of the same orderable type. Each step computes a per-node minimum,
    which is partially aggregated before the shuffle, followed by a join that Spark can split. No
    task therefore collects all neighbours of a high-degree node, and the number of iterations is
    logarithmic in the component size.
    """
    edges = materialize_step(_canonicalize_edges(pairs))
    while not _is_star_forest(edges):
        edges = materialize_step(_small_star(_large_star(edges)), replacing=edges)
    return edges.toDF("node", "root")


def _canonicalize_edges(pairs: DataFrame) -> DataFrame:
    """Orient edges from ``high`` to ``low``, dropping self-loops and duplicates."""
    edges = pairs.toDF("a", "b").where("a != b")
    return (
        edges.select(F.greatest("a", "b"), F.least("a", "b"))
        .toDF("high", "low")
        .distinct()
    )


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = skew_join_aggregate(
        edges, _get_min_neighbours(edges).toDF("low", "lowest"), "low", "left"
    )
    return joined.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = _get_min_neighbours(edges)
    rewired_edges = skew_join_aggregate(edges, min_neighbours, "high").select(
        "low", "lowest"
    )
    return _canonicalize_edges(rewired_edges.union(min_neighbours))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node has at most one parent and that no node is both child and parent."""
    endpoints = edges.select(F.col("high").alias("node"), F.lit(1).alias("hangs"))
    endpoints = endpoints.union(edges.select("low", F.lit(0)))
    degrees = endpoints.groupBy("node").agg(
        F.max("hangs").alias("hangs"), F.count("*").alias("n")
    )
    return degrees.where("hangs = 1 AND n > 1").isEmpty()
