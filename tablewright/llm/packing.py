"""Bin-pack tokenized documents into training sequences to reduce padding.

A sequence holds at most two pieces longer than a third of its capacity, so packing those is a
matching problem: the largest remaining piece is paired with the largest piece that still fits.
Smaller pieces are then placed using best-fit decreasing.

Pieces are hash-partitioned into groups of bounded size that are packed independently. Each group
is a random sample of all lengths, so it packs almost as tightly as the full dataset. The packing
step needs only the lengths, not the tokens.
"""

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Sequence
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.catalog import read_table
from tablewright.cluster import spread
from tablewright.llm.rows import (
    with_duplicate_index,
    row_digest,
    unnest_columns,
    nest_columns,
)
from tablewright.llm.steps import materialize_step
from tablewright.llm.tokens import tokenize_into_pieces

CAPACITY = 2048
PIECES_PER_GROUP = 50_000


def pack_lengths(lengths: Sequence[int], capacity: int) -> tuple[list[int], list[int]]:
    """Return each item's bin index and offset. Lengths must be between 1 and ``capacity``."""
    if not all(length and 0 < length <= capacity for length in lengths):
        raise ValueError(f"every length must be from 1 to {capacity}")
    bins = _FreeSpaceIndex(lengths, capacity)
    sorted_items = sorted(range(len(lengths)), key=lengths.__getitem__)
    n_small = bisect_right(sorted_items, capacity // 3, key=lengths.__getitem__)
    large_items = sorted_items[n_small:]
    while large_items:
        pair = [large_items.pop()]
        n_fitting = bisect_right(
            large_items, capacity - lengths[pair[0]], key=lengths.__getitem__
        )
        if n_fitting:
            pair.append(large_items.pop(n_fitting - 1))
        bins.fill(bins.open(), pair)
    for item in reversed(sorted_items[:n_small]):
        bins.fill(bins.take_tightest(lengths[item]), [item])
    return bins.bin_of, bins.offset_of


def pack_pieces(
    pieces: DataFrame,
    capacity: int = CAPACITY,
    pieces_per_group: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each row based on its ``length``.

    Pieces in a sequence are contiguous from offset 0. Duplicate rows are placed separately, and
    ties are broken by row content, so the result is deterministic. A length outside 1 to
    ``capacity`` raises an error.
    """
    materialized = materialize_step(
        nest_columns(pieces, digest=row_digest(pieces), length=F.col("length"))
    )
    n_groups = max(1, ceil(materialized.count() / pieces_per_group))
    keyed_rows = with_duplicate_index(materialized)

    def pack_group(table: pa.Table) -> pa.Table:
        table = table.sort_by([("digest", "ascending"), ("copy", "ascending")])
        bins, offsets = pack_lengths(table["length"].to_pylist(), capacity)
        group_id = table["group"][0].as_py()
        return (
            table.select(["digest", "copy"])
            .append_column(
                "sequence_id", pa.array([index * n_groups + group_id for index in bins])
            )
            .append_column("offset", pa.array(offsets))
        )

    assignments = (
        keyed_rows.select("digest", "copy", "length")
        .withColumn("group", F.pmod(F.xxhash64("digest", "copy"), F.lit(n_groups)))
        .groupBy("group")
        .applyInArrow(
            pack_group, "digest binary, copy long, sequence_id long, offset long"
        )
    )
    return unnest_columns(
        keyed_rows.join(assignments, ["digest", "copy"]), "sequence_id", "offset"
    )


def pack_documents(
    docs: DataFrame,
    capacity: int = CAPACITY,
    tokenizer_file: str | None = None,
    keep_ids: bool = True,
) -> DataFrame:
    """Pack the output of :func:`tokenize_into_pieces`, adding the token id checksum ``ids_crc32``.

    Only documents longer than a sequence are split. A null or empty text yields a one-token piece,
    and duplicate rows are packed once per occurrence. With ``keep_ids=False`` only the layout is
    returned, and the token ids are neither materialized nor shuffled.
    """
    pieces = tokenize_into_pieces(docs, capacity, tokenizer_file).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    return pack_pieces(pieces if keep_ids else pieces.drop("ids"), capacity)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    token_ids = F.array_join(F.col("pieces.ids").cast("array<string>"), "").cast(
        "binary"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def document_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the packing layout of all document pieces in sequences of 2,048 tokens."""
    return pack_documents(
        spread(read_table(spark, data_dir, "documents")), keep_ids=False
    )


class _FreeSpaceIndex:
    """Index of bins by free space. Bit ``n`` of ``_gaps`` is set if some bin has ``n`` free."""

    def __init__(self, lengths: Sequence[int], capacity: int):
        self.bin_of = [0] * len(lengths)
        self.offset_of = [0] * len(lengths)
        self._lengths, self._capacity = lengths, capacity
        self._used: list[int] = []
        self._with_gap: defaultdict[int, list[int]] = defaultdict(list)
        self._gaps = 0

    def open(self) -> int:
        self._used.append(0)
        return len(self._used) - 1

    def take_tightest(self, length: int) -> int:
        """Pop the best-fit bin for ``length`` from the index, or open a new bin if none fits."""
        fit_mask = self._gaps >> length
        if not fit_mask:
            return self.open()
        free_space = length + (fit_mask & -fit_mask).bit_length() - 1
        if len(self._with_gap[free_space]) == 1:
            self._gaps ^= 1 << free_space
        return self._with_gap[free_space].pop()

    def fill(self, bin_index: int, items: list[int]) -> None:
        """Add items to a bin that is not in the index, then index it by its remaining space."""
        for item in items:
            self.bin_of[item], self.offset_of[item] = bin_index, self._used[bin_index]
            self._used[bin_index] += self._lengths[item]
        free_space = self._capacity - self._used[bin_index]
        self._with_gap[free_space].append(bin_index)
        self._gaps |= 1 << free_space
