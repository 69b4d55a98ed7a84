"""Exact Jaccard similarity self-join on word shingles, using prefix trees.

1. Count shingle frequencies in a fixed-size table to define a global order, rarest first.
2. Group documents with identical shingle sets into one equivalence class. Two classes can only
   match if their prefixes in the global order overlap, so classes that share a prefix shingle are
   assigned to the same cell of candidates.
3. Index each cell's sets in a :class:`SetTrie` to find the similar pairs.

A large cell is partitioned into blocks, each joined with itself and with the cell's leader. For a
cluster of near duplicates, this connects almost every set. Only sets still disconnected from their
leader then probe the other blocks, so no connection is missed and no task holds a whole cluster.

Shingles are compared by their 64-bit hashes.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tablewright.catalog import read_table
from tablewright.cluster import spread
from tablewright.functions.classify import where
from tablewright.llm.components import find_connected_components
from tablewright.llm.rows import row_digest, unnest_columns, nest_columns
from tablewright.llm.set_trie import SetTrie
from tablewright.llm.shingles import compute_shingle_set
from tablewright.llm.steps import (
    skew_join_aggregate,
    materialize_lookup,
    materialize_step,
)
from tablewright.llm.texts import document_key, text_bytes

MAX_BLOCK_COST = 1_000_000

# A set costs its shingle count plus this overhead, which also bounds the number of sets per block.
_COST_PER_SET = 1_000
_COUNTER_BITS = 21
_COUNTERS_PER_ROW = 1 << 13
_TEXTS_PER_COUNT_BATCH = 1_000


@dataclass(frozen=True)
class SimilarityConfig:
    """The shingle ``width`` in words and the minimum Jaccard similarity ``percent`` for a match.

    ASCII letters are lowercased and words are split on ASCII whitespace. Text with fewer than
    ``width`` words is one shingle. Text without words, including null, has an empty set and never
    matches.
    """

    width: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be positive and percent from 1 to 100")


def cluster_similar_documents(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    max_block_cost: int = MAX_BLOCK_COST,
) -> DataFrame:
    """Cluster documents, returning only ``doc_id``, ``n_shingles`` and ``component_id`` per row.

    The component id is the minimum non-null id in the row's connected component, including its
    own. Rows are matched on text alone, even if they share an id.
    """
    grouped = _assign_groups(docs, similarity, max_block_cost)
    min_ids = grouped.groupBy("group").agg(F.min("doc_id").alias("least"))
    component_id = where(F.col("n_shingles") > 0, F.col("least"), F.col("doc_id"))
    return skew_join_aggregate(grouped, min_ids, "group").select(
        "doc_id", "n_shingles", component_id.alias("component_id")
    )


def find_similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    max_block_cost: int = MAX_BLOCK_COST,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs ``(a, b)`` of equivalence classes, and each ``doc_id``'s class."""
    join = _SimilarityJoin(docs, similarity, max_block_cost, spanning=False)
    pairs = join.within_blocks().union(join.across_blocks(join.split_members))
    return pairs.distinct(), join.rows.select("doc_id", "class")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate documents, keeping the row with the minimum id in each cluster unchanged.

    Rows without words are all kept. Null ids sort last. If the selected row has exact duplicates,
    only one copy is kept.
    """
    grouped = _assign_groups(docs, similarity, MAX_BLOCK_COST).where("n_shingles > 0")
    row_counts = materialize_step(
        grouped.groupBy("group", "doc_id", "row_digest").count()
    )
    canonical_digest = F.min(
        F.struct(F.col("doc_id").isNull(), "doc_id", "row_digest")
    )["row_digest"]
    dedup_flags = (
        skew_join_aggregate(
            row_counts,
            row_counts.groupBy("group").agg(canonical_digest.alias("best")),
            "group",
        )
        .withColumn("stays_once", F.col("row_digest") == F.col("best"))
        .where("NOT stays_once OR count > 1")
        .select("row_digest", "stays_once")
    )
    dedup_flags = materialize_lookup(dedup_flags)
    flagged = nest_columns(docs, row_digest=row_digest(docs)).join(
        dedup_flags, "row_digest", "left"
    )
    deduplicated = flagged.where("stays_once IS NULL").select("row")
    if not dedup_flags.where("stays_once").isEmpty():
        deduplicated = deduplicated.union(
            flagged.where("stays_once").dropDuplicates(["row_digest"]).select("row")
        )
    return unnest_columns(deduplicated)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the ``documents`` table using three-word shingles and a 90% Jaccard threshold."""
    docs = read_table(spark, data_dir, "documents")
    return cluster_similar_documents(docs, SimilarityConfig(width=3, percent=90))


def _assign_groups(
    docs: DataFrame, similarity: SimilarityConfig, max_block_cost: int
) -> DataFrame:
    """Return each row's metadata with ``group`` set to the minimum class in its component."""
    join = _SimilarityJoin(docs, similarity, max_block_cost, spanning=True)
    roots = find_connected_components(join.within_blocks())
    if not join.split_members.isEmpty():
        members = _with_component_root(join.split_members, roots, "class", "own_root")
        members = _with_component_root(members, roots, "leader", "leader_root")
        disconnected = materialize_step(
            members.where("own_root != leader_root").select(join.split_members.columns)
        )
        if not disconnected.isEmpty():
            roots = find_connected_components(
                roots.union(join.across_blocks(disconnected))
            )
    return _with_component_root(join.rows.drop("prefix"), roots, "class", "group")


def _with_component_root(
    df: DataFrame, roots: DataFrame, node_col: str, root_col: str
) -> DataFrame:
    joined = df.join(roots.toDF(node_col, root_col), node_col, "left")
    return joined.withColumn(root_col, F.coalesce(root_col, node_col))


class _SimilarityJoin:
    """The materialized state of a join: ``rows`` with their classes, and cell membership."""

    def __init__(
        self,
        docs: DataFrame,
        similarity: SimilarityConfig,
        max_block_cost: int,
        spanning: bool,
    ):
        self._similarity = similarity
        self._spanning = spanning
        self._texts = spread(docs).select(
            "doc_id",
            row_digest(docs).alias("row_digest"),
            document_key().alias("key"),
            text_bytes().alias("content"),
        )
        levels = _compute_frequency_levels(
            self._texts.select("content"), similarity.width
        )
        self._levels = docs.sparkSession.sparkContext.broadcast(levels)
        self.rows = materialize_step(
            _with_set_prefixes(self._texts, self._levels, similarity)
        )
        self._members = materialize_step(
            _assign_blocks(
                materialize_step(_build_cell_members(self.rows)), max_block_cost
            )
        )
        self.split_members = self._members.where("n_blocks > 1 AND class != leader")

    def within_blocks(self) -> DataFrame:
        """Find similar pairs within each block, replicating the cell's leader to all its blocks."""
        blocks = where(
            F.col("class") == F.col("leader"), _all_block_ids(), F.array("block")
        )
        tile = F.struct(
            "leader", F.col("seat").alias("probing"), F.col("seat").alias("stored")
        )
        assignments = self._members.withColumn("seat", F.explode(blocks))
        return self._links(assignments.withColumn("tile", tile))

    def across_blocks(self, probes: DataFrame) -> DataFrame:
        """Find similar pairs between ``probes`` and all other blocks in their cells."""
        probe_side = probes.withColumn("stored", F.explode(_all_block_ids())).where(
            "stored != block"
        )
        tile = F.struct("leader", F.col("block").alias("probing"), "stored")
        probe_side = probe_side.withColumn("tile", tile)
        tiles = probe_side.select(
            "leader", F.col("stored").alias("block"), "tile"
        ).distinct()
        build_side = self.split_members.join(tiles, ["leader", "block"])
        return self._links(build_side.unionByName(probe_side.drop("stored")))

    def _links(self, assignments: DataFrame) -> DataFrame:
        """Shuffle one text per class to its tiles (block pairs) and join the sets in each tile."""
        levels = self._levels
        similarity = self._similarity
        spanning = self._spanning

        def join_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows = (row for batch in batches for row in batch.to_pylist())
            for tile, members in groupby(rows, itemgetter("tile")):
                pairs = _join_tile(tile, members, levels.value, similarity, spanning)
                if pairs:
                    yield pa.record_batch(
                        list(map(pa.array, zip(*pairs))), names=["a", "b"]
                    )

        assignments = materialize_lookup(
            assignments.select("key", "n_rows", "class", "block", "tile")
        )
        tile_texts = self._texts.select("key", "content").join(assignments, "key")
        if not assignments.where("n_rows > 1").isEmpty():
            tile_texts = tile_texts.dropDuplicates(["tile", "class"])
        return (
            tile_texts.select("tile", "class", "block", "content")
            .repartition("tile")
            .sortWithinPartitions("tile", "class")
            .mapInArrow(join_tiles, "a binary, b binary")
        )


def _all_block_ids() -> Column:
    return F.sequence(F.lit(0), F.col("n_blocks") - 1)


def _counter_index(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _COUNTER_BITS)).astype(np.intp)


def _argsort_by_frequency(hashes: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """Return the indices that sort by frequency level, then hash. ``hashes`` must be ascending."""
    return np.argsort(levels[_counter_index(hashes)], kind="stable")


def _compute_frequency_levels(contents: DataFrame, width: int) -> np.ndarray:
    """Compute the log-scaled total document frequency of the shingles in each hash bucket."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << _COUNTER_BITS, np.int64)
        for batch in batches:
            for content in batch["content"]:
                np.add.at(
                    counts,
                    _counter_index(compute_shingle_set(content.as_py(), width)),
                    1,
                )
        if counts.any():
            rows = counts.astype(np.min_scalar_type(counts.max())).reshape(
                -1, _COUNTERS_PER_ROW
            )
            yield pa.record_batch(
                {"part": range(len(rows)), "counts": list(map(bytes, rows))}
            )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_COUNTERS_PER_ROW, np.uint64)
        for batch in batches:
            part = batch["part"][:1]
            for counts in batch["counts"].to_pylist():
                total += np.frombuffer(counts, f"u{len(counts) // _COUNTERS_PER_ROW}")
        part_levels = (np.log2(total + 1.0) * 1024).astype(np.uint16)
        yield pa.record_batch({"part": part, "levels": [part_levels.tobytes()]})

    partial_counts = contents.mapInArrow(count_shingles, "part long, counts binary")
    levels = np.zeros(1 << _COUNTER_BITS, np.uint16).reshape(-1, _COUNTERS_PER_ROW)
    for row in (
        partial_counts.groupBy("part")
        .applyInArrow(merge_counts, "part long, levels binary")
        .collect()
    ):
        levels[row.part] = np.frombuffer(row.levels, np.uint16)
    return levels.ravel()


def _with_set_prefixes(
    texts: DataFrame, levels: Broadcast, similarity: SimilarityConfig
) -> DataFrame:
    """Compute the ``class``, size and ``prefix`` of each row's shingle set.

    Prefixes are extended beyond the length that guarantees one shared shingle between matching
    sets. The prefixes of a match share at least ``spare`` additional shingles, far more than
    unrelated texts share by chance.
    """
    fields = {
        "class": pa.binary(),
        "n_shingles": pa.int64(),
        "spare": pa.int64(),
        "prefix": pa.list_(pa.int64()),
    }

    def min_overlap(size: int) -> int:
        return -(-size * similarity.percent // 100)

    def prefix_extension(size: int) -> int:
        return min(2 + size // 25, min_overlap(size) - 1)

    def compute_set_metadata(content: pa.Scalar) -> tuple:
        hashes = compute_shingle_set(content.as_py(), similarity.width)
        size = len(hashes)
        prefix_length = size - min_overlap(size) + 1 + prefix_extension(size)
        prefix = hashes[
            _argsort_by_frequency(hashes, levels.value)[:prefix_length]
        ].view(np.int64)
        return (
            xxh3_128_digest(hashes),
            size,
            prefix_extension(min_overlap(size)),
            prefix,
        )

    @F.arrow_udf("class binary, n_shingles long, spare long, prefix array<long>")
    def compute_set_metadata_udf(batch: pa.Array) -> pa.Array:
        return pa.array(map(compute_set_metadata, batch), pa.struct(fields))

    with_metadata = texts.withColumn("set", compute_set_metadata_udf("content"))
    return with_metadata.select("doc_id", "row_digest", "key", "set.*")


def _build_cell_members(df: DataFrame) -> DataFrame:
    """Return the classes in each cell, with a representative text's ``key`` and its row count.

    Matching classes only need to be co-located by their first common shingle. At least ``spare``
    more shared shingles follow it, so each class can skip its last ``spare`` shared shingles, and
    most classes are not assigned to any cell. Shingles with the same minimum class map to one
    cell, with that class as its ``leader``.
    """
    class_hash = F.xxhash64("class").alias("handle")
    postings = df.select(class_hash, F.posexplode("prefix").alias("place", "shingle"))
    is_shared = (F.min("handle") != F.max("handle")).alias("is_shared")
    shingle_flags = postings.groupBy("shingle").agg(is_shared)
    shared_by_class = (
        skew_join_aggregate(
            postings, shingle_flags.where("is_shared"), "shingle", "left_semi"
        )
        .groupBy("handle")
        .agg(
            F.sort_array(F.collect_set(F.struct("place", "shingle")))["shingle"].alias(
                "shared"
            )
        )
    )
    classes = (
        df.groupBy("class", "n_shingles", "spare", "key")
        .agg(F.count("*").alias("n_rows"))
        .groupBy("class", "n_shingles", "spare")
        .agg(F.min(F.struct("n_rows", "key")).alias("text"))
        .select(class_hash, "class", "n_shingles", "spare", "text.*")
    )
    n_join_keys = F.size("shared") - F.col("spare")
    candidates = classes.join(shared_by_class, "handle").where(n_join_keys > 0)
    candidates = materialize_step(
        candidates.withColumn("shared", F.slice("shared", 1, n_join_keys.cast("int")))
    )

    join_keys = candidates.select("class", F.explode("shared").alias("shingle"))
    leaders = join_keys.groupBy("shingle").agg(
        F.min("class").alias("leader"), F.count("*").alias("n")
    )
    cells = skew_join_aggregate(join_keys, leaders.where("n > 1"), "shingle").select(
        "leader", "class"
    )
    return cells.distinct().join(
        candidates.select("class", "n_shingles", "n_rows", "key"), "class"
    )


def _assign_blocks(members: DataFrame, max_block_cost: int) -> DataFrame:
    """Hash-partition each cell into blocks, adding the ``n_blocks`` and ``block`` columns."""
    n_blocks = F.ceil(F.sum(F.col("n_shingles") + _COST_PER_SET) / max_block_cost)
    cells = members.groupBy("leader").agg(
        F.least(n_blocks, F.count("*")).alias("n_blocks")
    )
    block = F.pmod(F.xxhash64("class"), "n_blocks")
    return skew_join_aggregate(members, cells, "leader").withColumn("block", block)


def _join_tile(
    tile: dict,
    members: Iterable[dict],
    levels: np.ndarray,
    similarity: SimilarityConfig,
    spanning: bool,
) -> list[tuple[bytes, bytes]]:
    """Find similar pairs within one block, or between the tile's probing and stored blocks."""
    width = similarity.width
    percent = similarity.percent
    rows = [
        (row["class"], row["block"], compute_shingle_set(row["content"], width))
        for row in members
    ]
    classes, blocks, sets = zip(*rows)
    tokens = _rank_shared_shingles(sets, levels)
    sizes = list(map(len, sets))
    candidates = [
        i for i, size in enumerate(sizes) if 100 * len(tokens[i]) >= percent * size
    ]
    # Process stored sets first. Those with the fewest unique shingles lead, as they match the most.
    candidates.sort(
        key=lambda i: (blocks[i] != tile["stored"], sizes[i] - len(tokens[i]))
    )

    trie, pairs = SetTrie(tokens, sizes, percent, spanning), []
    is_self_join = tile["probing"] == tile["stored"]
    for member in candidates:
        if is_self_join or blocks[member] == tile["probing"]:
            pairs += [(classes[member], classes[other]) for other in trie.probe(member)]
        if is_self_join or blocks[member] == tile["stored"]:
            trie.insert(member)
    return [(min(pair), max(pair)) for pair in pairs]


def _rank_shared_shingles(
    sets: Sequence[np.ndarray], levels: np.ndarray
) -> list[np.ndarray]:
    """Return, for each set, the sorted global ranks of the shingles it shares with other sets."""
    hashes, inverse, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    ranks = np.argsort(_argsort_by_frequency(hashes, levels))
    indices_by_set = np.split(inverse, np.cumsum(list(map(len, sets)))[:-1])
    return [np.sort(ranks[indices[counts[indices] > 1]]) for indices in indices_by_set]
