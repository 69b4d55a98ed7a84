"""Find approximate nearest neighbours with greedy beam search on an NN-descent graph.

Each query maintains a beam of the nearest nodes seen so far. Each hop joins the best unvisited
nodes of all beams with the graph, computes distances to their neighbours and keeps the nearest.
Neither the graph nor the vectors are ever collected on a single machine.

Recall is estimated against brute-force results for a small sample of the queries. If it is too
low, the search continues with a wider beam. Candidates just outside the beam are retained for this
purpose, so no node has to be revisited.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.catalog import read_table
from tablewright.llm.neighbour_graph import DEGREE, to_padded_matrix, build_graph
from tablewright.llm.steps import materialize_lookup, materialize_step

BEAM_WIDTH = 256
MIN_RECALL = 0.93
N_PROBES = 100

_N_ENTRY_NODES = 32
# Each hop expands up to _EXPANSION_FRACTION of a beam. The search stops to check recall once at
# most _STOP_FRACTION of the beam is left to expand, averaged over the queries.
_EXPANSION_FRACTION = 0.25
_STOP_FRACTION = 0.05
_BEAM_GROWTH_FACTOR = 1.5

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class NeighbourIndex:
    """One ``node`` per distinct ``vector``, the neighbour graph, and the node-to-id mapping."""

    nodes: DataFrame
    graph: DataFrame
    members: DataFrame


def select_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``vector`` for rows whose ``embedding`` can be indexed or queried.

    Drops null ids and vectors that are null, empty, all zero, or contain a null or non-finite
    component. Rows are deduplicated by id, keeping the lexicographically smallest vector. Other
    columns are ignored, and shorter vectors are treated as zero-padded when compared.
    """
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    valid_rows = embeddings.select(F.col("vec_id").cast("long"), vector).where(
        F.col("vec_id").isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    )
    return valid_rows.groupBy("vec_id").agg(F.min(vector).alias("vector"))


def build_index(
    embeddings: DataFrame, degree: int = DEGREE, seed: int = 0
) -> NeighbourIndex:
    """Index the output of :func:`select_valid_vectors`. Duplicate vectors share a single node."""
    vectors = select_valid_vectors(embeddings)
    nodes = materialize_step(
        vectors.groupBy("vector").agg(F.min("vec_id").alias("node"))
    )
    members = materialize_step(vectors.join(nodes, "vector").select("node", "vec_id"))
    return NeighbourIndex(nodes, build_graph(nodes, degree, seed), members)


def search(
    index: NeighbourIndex,
    queries: DataFrame,
    k: int = 10,
    beam_width: int = BEAM_WIDTH,
    min_recall: float = MIN_RECALL,
) -> DataFrame:
    """Find up to ``k`` approximate nearest neighbours per valid query, excluding its own id.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the Euclidean distance in
    double precision. Ties are broken by ascending id.
    """
    queries = materialize_lookup(
        select_valid_vectors(queries).toDF("query_id", "query")
    )
    probes = queries.orderBy(F.xxhash64("query_id")).limit(N_PROBES).toArrow()
    ground_truth = materialize_step(_exact_knn(index.nodes, probes, k))
    n_nodes = index.nodes.count()
    n_queries = queries.count()

    width = max(beam_width, k + 1)
    beams = materialize_step(
        _prune_beams(_measured(_entries(index, queries), index, queries), width)
    )
    while True:
        # Disable early stopping when the beam is wide enough to hold every node.
        stop_threshold = _STOP_FRACTION * width * n_queries if width < n_nodes else 0
        beams = materialize_step(
            _expand_beams(beams, index, queries, width), replacing=beams
        )
        if beams.where("is_next").count() > stop_threshold:
            continue
        recall = _compute_recall(beams, ground_truth)
        _log.info(
            "recall %.3f on %d queries with a beam of %d", recall, len(probes), width
        )
        if recall >= min_recall or width >= n_nodes:
            return _rank_neighbour_ids(beams, index, k)
        width = ceil(width * _BEAM_GROWTH_FACTOR)
        beams = _prune_beams(beams, width)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return search(build_index(embeddings), embeddings.where(F.col("vec_id") % 100 == 0))


def _rank(*order_by: str, among: tuple[str, ...] = ("query_id",)) -> Column:
    return F.row_number().over(Window.partitionBy(*among).orderBy(*order_by))


def _filter_top_n(df: DataFrame, n: int, rank: Column) -> DataFrame:
    return df.withColumn("rank", rank).where(F.col("rank") <= n)


def _entries(index: NeighbourIndex, queries: DataFrame) -> DataFrame:
    """Return each query's entry points: a fixed node sample, plus its own vector if indexed."""
    sampled_nodes = (
        index.nodes.select("node").orderBy(F.xxhash64("node")).take(_N_ENTRY_NODES)
    )
    entry_nodes = F.lit([row.node for row in sampled_nodes]).cast("array<long>")
    exact_matches = queries.join(index.nodes, F.col("query") == F.col("vector")).select(
        "query_id", "node"
    )
    return exact_matches.union(queries.select("query_id", F.explode(entry_nodes)))


def _measured(
    candidates: DataFrame, index: NeighbourIndex, queries: DataFrame
) -> DataFrame:
    """Add the query-to-node ``distance`` and mark each candidate as unvisited (``is_open``)."""
    differences = F.zip_with(
        "query",
        "vector",
        lambda a, b: F.coalesce(a.cast("double") - b.cast("double"), a, b),
    )
    distance = F.sqrt(F.aggregate(differences, F.lit(0.0), lambda acc, x: acc + x * x))
    joined = candidates.join(index.nodes, "node").join(queries, "query_id")
    return joined.select(
        *candidates.columns, distance.alias("distance"), F.lit(True).alias("is_open")
    )


def _prune_beams(candidates: DataFrame, width: int) -> DataFrame:
    """Keep each query's beam plus spare candidates for widening, and flag nodes to expand next.

    Once a beam is full, ``radius`` is the largest retained distance. Expansion discards candidates
    beyond it.
    """
    max_candidates = ceil(width * _BEAM_GROWTH_FACTOR)
    deduplicated = (
        candidates.repartition("query_id")
        .groupBy("query_id", "node")
        .agg(F.min("distance").alias("distance"), F.min("is_open").alias("is_open"))
    )
    tail_distance = F.when(F.col("rank") >= width, F.col("distance"))
    open_rank = F.count_if("is_open").over(
        Window.partitionBy("query_id").orderBy("distance", "node")
    )
    is_expandable = (F.col("rank") <= width) & (
        open_rank <= ceil(_EXPANSION_FRACTION * width)
    )
    return _filter_top_n(
        deduplicated, max_candidates, _rank("distance", "node")
    ).withColumns(
        {
            "radius": F.max(tail_distance).over(Window.partitionBy("query_id")),
            "is_next": F.col("is_open") & is_expandable,
        }
    )


def _expand_beams(
    beams: DataFrame, index: NeighbourIndex, queries: DataFrame, width: int
) -> DataFrame:
    neighbours = (
        beams.where("is_next")
        .join(index.graph, "node")
        .select("query_id", "radius", F.explode("neighbours").alias("node"))
        .distinct()
    )
    candidates = _measured(neighbours, index, queries).where(
        "radius IS NULL OR distance <= radius"
    )
    updated_beams = beams.withColumn("is_open", F.col("is_open") & ~F.col("is_next"))
    return _prune_beams(
        candidates.unionByName(updated_beams.select(candidates.columns)), width
    )


def _exact_knn(nodes: DataFrame, probes: pa.Table, k: int) -> DataFrame:
    """Scan all nodes in batches for the ``k`` nearest to each probe, excluding exact matches."""
    query_ids = probes["query_id"].to_numpy()
    queries = probes["query"].combine_chunks()

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = to_padded_matrix(
                batch["vector"], to_padded_matrix(queries).shape[1]
            ).astype(np.float64)
            for query_id, query in zip(
                query_ids, to_padded_matrix(queries, points.shape[1])
            ):
                distance = np.linalg.norm(points - query, axis=1)
                top_indices = np.lexsort([batch["node"].to_numpy(), distance])[: k + 1]
                columns = [
                    np.full(len(top_indices), query_id),
                    batch["node"].take(top_indices),
                    distance[top_indices],
                ]
                yield pa.record_batch(columns, names=["query_id", "node", "distance"])

    candidates = nodes.mapInArrow(
        scan_batches, "query_id long, node long, distance double"
    )
    return _filter_top_n(candidates.where("distance > 0"), k, _rank("distance", "node"))


def _compute_recall(beams: DataFrame, ground_truth: DataFrame) -> float:
    n_found = beams.join(
        F.broadcast(ground_truth), ["query_id", "node"], "left_semi"
    ).count()
    n_expected = ground_truth.count()
    return n_found / n_expected if n_expected else 1.0


def _rank_neighbour_ids(beams: DataFrame, index: NeighbourIndex, k: int) -> DataFrame:
    """Map beam nodes to vector ids and return the top ``k`` per query.

    Only the nearest ``k + 1`` nodes and the smallest ``k + 1`` ids per node can qualify. The extra
    one allows for excluding the query's own id.
    """
    ids = _filter_top_n(index.members, k + 1, _rank("vec_id", among=("node",))).drop(
        "rank"
    )
    candidates = (
        beams.where(F.col("rank") <= k + 1)
        .join(ids, "node")
        .where("vec_id != query_id")
    )
    ranked = _filter_top_n(candidates, k, _rank("distance", "vec_id"))
    return ranked.select("query_id", "rank", "vec_id", F.col("distance").alias("score"))
