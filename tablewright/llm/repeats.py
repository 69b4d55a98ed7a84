"""Exact substring deduplication across a corpus using suffix arrays.

A window is any ``length`` consecutive bytes of one text. Identical windows are adjacent in a suffix
array, with a common prefix of at least that length. All but the first occurrence are duplicates.

A single suffix array over the corpus would need one iteration per byte of its longest text, so
texts are split into short overlapping fragments. A fragment covers consecutive windows that share
an anchor (minimizer), the substring with the lowest hash. Identical windows have identical anchors,
so fragments can be partitioned by anchor without losing a match, and those with a unique anchor
contain no duplicates. Tasks stream independent batches from Spark's sorted shuffle files and call
:func:`build_suffix_array` on each. Identical texts and fragments are deduplicated beforehand.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.catalog import read_table
from tablewright.cluster import get_shuffle_partitions, spread
from tablewright.llm.collection_bwt import build_suffix_array
from tablewright.llm.rows import digest, unnest_columns, nest_columns
from tablewright.llm.shingles import mix_hashes
from tablewright.llm.steps import (
    skew_join_aggregate,
    materialize_lookup,
    materialize_step,
)
from tablewright.llm.texts import replace_spans, document_key, text_bytes

MIN_REPEAT_LENGTH = 100
MAX_FRAGMENTS_PER_ANCHOR = 20_000

# Small enough for a batch's arrays to fit in the CPU cache.
_FRAGMENTS_PER_BATCH = 2_000


def deduplicate_substrings(
    docs: DataFrame,
    length: int = MIN_REPEAT_LENGTH,
    max_per_anchor: int = MAX_FRAGMENTS_PER_ANCHOR,
) -> DataFrame:
    """Add each text's duplicate byte spans ``(start, end)`` as ``removed``, the rest as ``kept``.

    A byte is removed if it is in a window that also occurs earlier, in the same text or in a row
    with a lower ``doc_id``. This may split a multibyte character. Null ids sort last, different
    texts with the same id are ordered by digest, and rows with the same id and text count as one
    document. Null, empty and short texts have nothing removed. ``max_per_anchor`` only limits batch
    size and does not affect the result.
    """
    if length < 1:
        raise ValueError("length must be positive")
    texts = materialize_step(_deduplicate_texts(spread(docs), length))
    candidates = _find_candidate_fragments(texts, max_per_anchor)
    candidates = materialize_lookup(
        candidates.join(texts.select("node", "key", "origin"), "node")
    )
    fragments = materialize_step(
        _deduplicate_fragments(_extract_fragments(docs, candidates, length))
    )
    first_occurrences = _find_first_occurrences(
        _split_hot_anchors(fragments, length), length
    )

    spans = _compute_duplicate_spans(
        candidates.select("node", F.inline("fragments")), first_occurrences, length
    )
    affected = texts.join(spans, "node", "left").where(
        "spans IS NOT NULL OR n_rows > 1"
    )
    affected = materialize_lookup(
        affected.select("digest", "n_rows", "origin.doc_id", "spans")
    )

    content = F.coalesce("row.text", F.lit("")).cast("binary")
    is_duplicate = (F.col("n_rows") > 1) & ~F.col("doc_id").eqNullSafe(
        F.col("row.doc_id")
    )
    full_span = F.array(
        F.struct(F.lit(0).alias("start"), F.length(content).alias("end"))
    )
    annotated = (
        nest_columns(docs, digest=digest(text_bytes()))
        .join(affected, "digest", "left")
        .withColumn(
            "removed",
            F.when(is_duplicate, full_span).otherwise(F.coalesce("spans", F.array())),
        )
    )
    return unnest_columns(
        annotated, "removed", kept=replace_spans(content, F.col("removed"))
    )


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's removed duplicates (100+ bytes) and hash the remaining bytes."""
    n_bytes = F.length(text_bytes()).cast("long")
    return deduplicate_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def _compute_fragment_anchors(
    content: bytes, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor hashes and bounds: each fragment's start offset, then the window count."""
    anchor_bytes = 1 << (max(length // 3, 1).bit_length() - 1)
    covered = min(anchor_bytes, 8)
    byte_ngrams = np.ndarray(
        len(content) - covered + 1, f"<u{covered}", content, strides=1
    )
    hashes = mix_hashes(byte_ngrams.astype(np.uint64))
    while covered < anchor_bytes:
        hashes = mix_hashes(hashes[:-covered] * np.uint64(31) + hashes[covered:])
        covered *= 2

    # Pack the offset into the low 32 bits so the sliding minimum picks the leftmost lowest hash.
    minimizers = hashes << np.uint64(32) | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    hashes_per_window = length - anchor_bytes + 1
    while covered < hashes_per_window:
        step = min(covered, hashes_per_window - covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered += step
    bounds = np.concatenate(
        [[0], np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1, [len(minimizers)]]
    )
    return hashes[minimizers[bounds[:-1]].astype(np.uint32)].view(
        np.int64
    ), bounds.astype(np.int32)


def _deduplicate_texts(docs: DataFrame, length: int) -> DataFrame:
    """Return a ``node`` id, earliest row and anchors per distinct text of ``length``+ bytes."""
    result_type = pa.struct(
        {"anchors": pa.list_(pa.int64()), "bounds": pa.list_(pa.int32())}
    )

    @F.arrow_udf("anchors array<long>, bounds array<int>")
    def compute_anchors(batch: pa.Array) -> pa.Array:
        return pa.array(
            (_compute_fragment_anchors(content.as_py(), length) for content in batch),
            result_type,
        )

    origin = F.struct(F.col("doc_id").isNull().alias("is_last"), "doc_id", "digest")
    return (
        docs.select(
            "doc_id", document_key().alias("key"), text_bytes().alias("content")
        )
        .where(F.length("content") >= length)
        .withColumns(
            {"digest": digest(F.col("content")), "cut": compute_anchors("content")}
        )
        .groupBy("digest")
        .agg(
            F.min(F.struct(origin.alias("origin"), "key")).alias("earliest"),
            F.first("cut").alias("cut"),
            F.count("*").alias("n_rows"),
        )
        .withColumn("node", F.monotonically_increasing_id())
        .select("node", "digest", "n_rows", "earliest.*", "cut.*")
    )


def _find_candidate_fragments(texts: DataFrame, max_per_anchor: int) -> DataFrame:
    """Return each node's ``fragments`` that share an anchor with another fragment."""
    start = F.col("bounds")[F.col("index")]
    next_start = F.col("bounds")[F.col("index") + 1]
    postings = texts.select(
        "node", "bounds", F.posexplode("anchors").alias("index", "anchor")
    )
    postings = postings.select(
        "node", "anchor", start.alias("start"), (next_start - start).alias("n_windows")
    )
    shared_anchors = postings.groupBy("anchor").count().where("count > 1")
    is_hot_anchor = (F.col("count") > max_per_anchor).alias("is_crowded")
    fragment = F.struct("anchor", "start", "n_windows", is_hot_anchor)
    joined = skew_join_aggregate(postings, shared_anchors, "anchor")
    return joined.groupBy("node").agg(F.collect_list(fragment).alias("fragments"))


def _extract_fragments(
    docs: DataFrame, candidates: DataFrame, length: int
) -> DataFrame:
    """Return one row per candidate fragment, with its bytes as ``content``."""
    # Reference the text in the generator so Spark copies it once per row, not once per fragment.
    fragments = F.inline(F.when(F.length("content") > 0, F.col("fragments")))
    return (
        docs.select(document_key().alias("key"), text_bytes().alias("content"))
        .join(candidates, "key")
        .select("node", "origin", "content", fragments)
        .withColumn(
            "content", _slice_content(F.col("start"), F.col("n_windows") + length - 1)
        )
    )


def _slice_content(offset: Column, n_bytes: Column | int) -> Column:
    return F.substring("content", offset + 1, n_bytes)


def _deduplicate_fragments(fragments: DataFrame) -> DataFrame:
    """Keep each fragment's earliest copy, the only one that can contain a first occurrence."""
    first_position = F.min(F.struct("origin", "start", "node")).alias("place")
    deduplicated = fragments.groupBy("anchor", "content", "is_crowded").agg(
        first_position
    )
    return deduplicated.select("anchor", "content", "is_crowded", "place.*")


def _split_hot_anchors(fragments: DataFrame, length: int) -> DataFrame:
    """Reduce skew by splitting hot anchors' fragments into windows keyed by their own hash."""
    offsets = F.sequence(F.lit(0), F.length("content") - length)
    windows = (
        fragments.where("is_crowded")
        .withColumn("offset", F.explode(offsets))
        .withColumn("start", F.col("start") + F.col("offset"))
        .withColumn("content", _slice_content(F.col("offset"), length))
        .withColumn("anchor", F.xxhash64("content"))
    )
    return fragments.where("NOT is_crowded").unionByName(
        _deduplicate_fragments(windows)
    )


def _find_first_occurrences(fragments: DataFrame, length: int) -> DataFrame:
    """Return the runs ``(start, n_windows)`` of fragment windows that are first occurrences."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_anchor(batches):
            yield _find_first_occurrence_runs(batch, length)

    return (
        fragments.repartition(get_shuffle_partitions(fragments.sparkSession), "anchor")
        .sortWithinPartitions("anchor", "origin", "start")
        .select("anchor", "content", "node", "start")
        .mapInArrow(scan_partition, "node long, start int, n_windows int")
    )


def _rebatch_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch fragments that are sorted by anchor, never splitting an anchor across batches."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        while len(buffer) > _FRAGMENTS_PER_BATCH:
            anchors = buffer["anchor"].to_numpy()
            end = anchors.searchsorted(anchors[_FRAGMENTS_PER_BATCH - 1], "right")
            if end == len(buffer):
                break
            yield buffer[:end]
            buffer = buffer[end:]
    if buffer:
        yield buffer


def _find_first_occurrence_runs(batch: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Return the runs of first-occurrence windows in one batch of fragments.

    Each anchor's fragments arrive in corpus order, so the lowest offset among identical windows is
    the first occurrence. Windows within a fragment are distinct, so an anchor with a single
    fragment needs no suffix sorting.
    """
    lengths = pc.binary_length(batch["content"]).to_numpy()
    data = np.frombuffer(b"".join(batch["content"].to_pylist()), np.uint8)
    _, anchor_counts = np.unique(batch["anchor"].to_numpy(), return_counts=True)
    is_singleton = np.repeat(anchor_counts == 1, anchor_counts)
    is_first = np.repeat(is_singleton, lengths)
    candidate_offsets = np.flatnonzero(~is_first)
    suffixes = build_suffix_array(data[candidate_offsets], lengths[~is_singleton])
    starts, _, lcp = (column[np.count_nonzero(~is_singleton) :] for column in suffixes)
    is_first[
        candidate_offsets[np.minimum.reduceat(starts, np.flatnonzero(lcp < length))]
    ] = True

    n_windows = lengths - length + 1
    fragment_idx = np.repeat(np.arange(len(lengths)), n_windows)
    offset = (
        np.arange(len(fragment_idx)) - (np.cumsum(n_windows) - n_windows)[fragment_idx]
    )
    keep_mask = is_first[(np.cumsum(lengths) - lengths)[fragment_idx] + offset]
    fragment_idx = fragment_idx[keep_mask]
    offset = offset[keep_mask]
    run_starts = np.flatnonzero(
        np.diff(fragment_idx, prepend=-1) | (np.diff(offset, prepend=0) != 1)
    )
    return pa.record_batch(
        {
            "node": batch["node"].take(fragment_idx[run_starts]),
            "start": (batch["start"].to_numpy()[fragment_idx] + offset)[
                run_starts
            ].astype(np.int32),
            "n_windows": np.diff(run_starts, append=len(offset)).astype(np.int32),
        }
    )


def _compute_duplicate_spans(
    candidates: DataFrame, first_occurrences: DataFrame, length: int
) -> DataFrame:
    """Merge each node's candidate windows, excluding first occurrences, into byte ``spans``."""

    def to_boundary_events(runs: DataFrame, sign: int) -> DataFrame:
        end = F.col("start") + F.col("n_windows")
        events = F.stack(F.lit(2), "start", F.lit(sign), end, F.lit(-sign))
        return runs.select("node", events.alias("at", "step"))

    def collect_positions(condition: Column, position: Column) -> Column:
        return F.sort_array(F.collect_list(F.when(condition, position)))

    offset, delta, starts, ends = map(F.col, ["at", "step", "starts", "ends"])
    merged_starts = F.filter(
        starts, lambda start, i: (i == 0) | (start > F.get(ends, i - 1))
    )
    merged_ends = F.filter(
        ends, lambda end, i: (i == F.size(ends) - 1) | (F.get(starts, i + 1) > end)
    )
    return (
        to_boundary_events(candidates, 1)
        .union(to_boundary_events(first_occurrences, -1))
        .groupBy("node", "at")
        .agg(F.sum("step").alias("step"))
        .where(delta != 0)
        .groupBy("node")
        .agg(
            collect_positions(delta > 0, offset).alias("starts"),
            collect_positions(delta < 0, offset + length - 1).alias("ends"),
        )
        .select(
            "node",
            F.arrays_zip(merged_starts.alias("start"), merged_ends.alias("end")).alias(
                "spans"
            ),
        )
    )
