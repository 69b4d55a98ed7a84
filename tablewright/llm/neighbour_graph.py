"""Build an approximate k-nearest-neighbour graph with NN-descent.

NN-descent assumes that a neighbour of a neighbour is likely to be a neighbour. Starting from
random edges, each pass joins every node's forward and reverse neighbours with their vectors and
compares them pairwise (the local join). Each node keeps its nearest candidates so far. A pair is
only compared if one of its edges is new since the last pass, and iteration stops once few edges
change.

Neighbourhoods are processed in blocks of bounded size, and each vector is shuffled once per block
that needs it.
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.cluster import get_task_slots
from tablewright.llm.steps import materialize_step

DEGREE = 24
MAX_PASSES = 12
CONVERGENCE_THRESHOLD = 0.2

_EDGE_SCHEMA = (
    "node long, neighbour long, distance double, is_new boolean, is_furthest boolean"
)
_BLOCK_BYTES = 64 << 20
_RING_SIZE = 64
_RING_STRIDES = (1, 2, 4, 8, 16, 32)
_CANDIDATES_PER_LOCAL_JOIN = 6
_PIVOTS_PER_BATCH = 128


def build_graph(nodes: DataFrame, degree: int = DEGREE, seed: int = 0) -> DataFrame:
    """Build adjacency lists from a materialized DataFrame of ``node`` and ``vector``.

    A node's ``neighbours`` are the ``degree`` nearest nodes found, up to ``degree`` reverse
    neighbours, and two random nodes that keep clusters from becoming disconnected.
    """
    n_nodes, n_dimensions = nodes.agg(
        F.count("*"), F.zeroifnull(F.max(F.size("vector")))
    ).first()
    neighbourhood_bytes = (2 * degree + 1) * (
        4 * n_dimensions + 16 * _CANDIDATES_PER_LOCAL_JOIN
    )
    task_slots = get_task_slots(nodes.sparkSession)
    n_blocks = max(ceil(n_nodes * neighbourhood_bytes / _BLOCK_BYTES), task_slots)

    rounds = range(ceil(degree / len(_RING_STRIDES)))
    edges = _build_random_edges(
        nodes, n_nodes, seed, rounds, _RING_STRIDES
    ).withColumns(
        {
            "distance": F.lit(None).cast("double"),
            "is_new": F.lit(True),
            "is_furthest": F.lit(False),
        }
    )
    edges = materialize_step(edges)
    for _ in range(MAX_PASSES):
        edges = materialize_step(
            _refine_edges(edges, nodes, degree, n_blocks), replacing=edges
        )
        if edges.where("is_new").count() <= CONVERGENCE_THRESHOLD * degree * n_nodes:
            break

    all_edges = edges.select("node", "neighbour")
    all_edges = all_edges.union(
        _reverse_edges(edges, degree, F.col("distance")).drop("is_new")
    )
    all_edges = all_edges.union(
        _build_random_edges(nodes, n_nodes, seed, range(2), _RING_STRIDES[:1])
    )
    return materialize_step(
        all_edges.groupBy("node").agg(F.collect_set("neighbour").alias("neighbours"))
    )


def to_padded_matrix(vectors: pa.ListArray, min_width: int = 0) -> np.ndarray:
    """Stack vectors as rows, zero-padded to the longest vector and to at least ``min_width``."""
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=min_width)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _build_random_edges(
    nodes: DataFrame, n_nodes: int, seed: int, rounds: range, strides: tuple[int, ...]
) -> DataFrame:
    """In each round, hash nodes into small rings and link each to its successors at ``strides``."""
    node_hash = F.xxhash64(F.lit(seed), "dealing", "node").alias("draw")
    ring = F.col("ring")
    return (
        nodes.select("node", F.explode(F.lit(list(rounds))).alias("dealing"))
        .groupBy("dealing", F.pmod(node_hash, F.lit(n_nodes // _RING_SIZE + 1)))
        .agg(
            F.sort_array(F.collect_list(F.struct(node_hash, "node")))["node"].alias(
                "ring"
            )
        )
        .select("ring", F.posexplode(ring).alias("place", "node"))
        .withColumn("stride", F.explode(F.lit(list(strides))))
        .select(
            "node",
            ring[(F.col("place") + F.col("stride")) % F.size(ring)].alias("neighbour"),
        )
        .where("node != neighbour")
    )


def _reverse_edges(edges: DataFrame, degree: int, sort_key: Column) -> DataFrame:
    """Return up to ``degree`` reverse edges per node. The limit also applies before the shuffle."""
    rank = F.row_number().over(
        Window.partitionBy("neighbour").orderBy(sort_key, "node")
    )
    top_edges = edges.withColumn("rank", rank).where(F.col("rank") <= degree)
    return top_edges.select("neighbour", "node", "is_new").toDF(
        "node", "neighbour", "is_new"
    )


def _refine_edges(
    edges: DataFrame, nodes: DataFrame, degree: int, n_blocks: int
) -> DataFrame:
    """Run one NN-descent pass and return the updated edges."""
    block_id = F.pmod(F.xxhash64("node"), F.lit(n_blocks)).cast("int")
    neighbourhoods = (
        edges.select("node", "neighbour", "is_new")
        .union(_reverse_edges(edges, degree, F.xxhash64("node", "neighbour")))
        .union(nodes.select("node", "node", F.lit(False)))
        .withColumn("block", block_id)
    )
    radii = edges.where("is_furthest").select("node", F.col("distance").alias("radius"))
    block_nodes = (
        neighbourhoods.select("block", "neighbour").distinct().toDF("needed_in", "node")
    )
    vectors = block_nodes.join(nodes.join(radii, "node", "left"), "node")
    candidate_edges = (
        neighbourhoods.repartitionById(n_blocks, "block")
        .groupBy("block")
        .cogroup(vectors.repartitionById(n_blocks, "needed_in").groupBy("needed_in"))
        .applyInArrow(
            lambda left, right: _local_join(left, right, degree), _EDGE_SCHEMA
        )
    )
    scored_edges = edges.where("distance IS NOT NULL").withColumn(
        "is_new", F.lit(False)
    )
    return (
        scored_edges.union(candidate_edges)
        .withColumn("block", block_id)
        .repartitionById(n_blocks, "block")
        .groupBy("block")
        .applyInArrow(
            lambda candidates: _keep_nearest(candidates, degree), _EDGE_SCHEMA
        )
    )


def _local_join(edges: pa.Table, vectors: pa.Table, degree: int) -> pa.Table:
    """Compare the nodes in each neighbourhood and return each node's nearest candidate edges.

    A candidate must be closer than the node's current furthest neighbour.
    """
    vectors = vectors.sort_by("node")
    ids = vectors["node"].to_numpy()
    matrix = to_padded_matrix(vectors["vector"].combine_chunks())
    radius = vectors["radius"].fill_null(np.inf).to_numpy()

    _, pivot = np.unique(edges["node"].to_numpy(), return_inverse=True)
    member = ids.searchsorted(edges["neighbour"].to_numpy())
    pair_keys, pair_index = np.unique(pivot * len(ids) + member, return_inverse=True)
    pivot, member = np.divmod(pair_keys, len(ids))
    column = _rank_within_groups(pivot)
    members = np.full((pivot[-1] + 1, column.max() + 1), -1)
    is_new = np.zeros(members.shape, bool)
    members[pivot, column] = member
    is_new[pivot, column] = np.bincount(pair_index, edges["is_new"].to_numpy()) > 0

    batch_starts = range(0, len(members), _PIVOTS_PER_BATCH)
    batches = [slice(start, start + _PIVOTS_PER_BATCH) for start in batch_starts]
    candidates = [
        _generate_candidates(members[batch], is_new[batch], matrix, radius)
        for batch in batches
    ]
    node, neighbour, distance = map(np.concatenate, zip(*candidates))
    return _select_nearest_edges(
        ids, node, neighbour, distance, np.ones(len(node), bool), degree
    )


def _generate_candidates(
    members: np.ndarray, is_new: np.ndarray, matrix: np.ndarray, radius: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return candidate edges as node, neighbour and squared distance arrays.

    ``members`` has one row per pivot, padded with -1.
    """
    points = matrix[members].astype(np.float64)
    points -= points[:, :1].copy()
    products = points @ points.transpose(0, 2, 1)
    norms = products.diagonal(axis1=1, axis2=2)
    distances = (
        norms[:, :, None]
        + np.where(members >= 0, norms, np.inf)[:, None]
        - 2 * products
    )
    is_new_pair = (is_new[:, :, None] | is_new[:, None]) & ~np.eye(
        members.shape[1], dtype=bool
    )
    distances[~is_new_pair] = np.inf
    kth_distance = np.sort(distances, axis=2)[:, :, :_CANDIDATES_PER_LOCAL_JOIN][
        :, :, -1
    ]
    member_radius = np.where(members >= 0, radius[members], -np.inf)
    threshold = np.minimum(np.nextafter(kth_distance, np.inf), member_radius)
    pivot, src, dst = np.nonzero(distances < threshold[:, :, None])
    return members[pivot, src], members[pivot, dst], distances[pivot, src, dst]


def _keep_nearest(edges: pa.Table, degree: int) -> pa.Table:
    endpoints = np.stack([edges["node"].to_numpy(), edges["neighbour"].to_numpy()])
    ids, (node, neighbour) = np.unique(endpoints, return_inverse=True)
    distance = edges["distance"].to_numpy()
    is_new = edges["is_new"].to_numpy()
    return _select_nearest_edges(ids, node, neighbour, distance, is_new, degree)


def _select_nearest_edges(
    ids: np.ndarray,
    node: np.ndarray,
    neighbour: np.ndarray,
    distance: np.ndarray,
    is_new: np.ndarray,
    degree: int,
) -> pa.Table:
    """Deduplicate edges and keep the ``degree`` nearest per node.

    An existing edge that reappears as a candidate is not marked as new.
    """
    pair_keys = node * len(ids) + neighbour
    indices = np.argsort(2 * pair_keys + is_new)
    indices = indices[np.diff(pair_keys[indices], prepend=-1) != 0]
    indices = indices[np.argsort(distance[indices])]
    indices = indices[
        np.argsort(node[indices] * len(indices) + np.arange(len(indices)))
    ]
    rank = _rank_within_groups(node[indices])
    indices = indices[rank < degree]
    rank = rank[rank < degree]
    return pa.table(
        {
            "node": ids[node[indices]],
            "neighbour": ids[neighbour[indices]],
            "distance": distance[indices],
            "is_new": is_new[indices],
            "is_furthest": rank == degree - 1,
        }
    )


def _rank_within_groups(group_ids: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position in its group. ``group_ids`` must be sorted."""
    return np.arange(len(group_ids)) - group_ids.searchsorted(group_ids)
