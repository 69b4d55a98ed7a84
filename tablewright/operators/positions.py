"""Row positions: numbering, sorting and slicing a table of any size.

An unpartitioned window would move the whole table through one task. Instead, rows are range
partitioned with :class:`KeyRanges`. One scan of the key columns counts the rows per range, and a
row's position is its range's offset plus its rank within the range. Rows are shuffled once.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tablewright.cluster import materialize
from tablewright.functions.missing import nan_to_null
from tablewright.functions.names import col
from tablewright.operators.columns import LABEL, POS, require_columns
from tablewright.operators.ordering import (
    Order,
    SortKey,
    to_sort_columns,
    resolve_sort_keys,
)
from tablewright.operators.ranges import RANGE, KeyRanges, array_literal

# Limits up to this size use Spark's top-k, which merges each partition's top rows in a single task.
MAX_TOP_ROWS = 1_000

_IS_KEPT = "_is_kept"
_RANK = "_rank"
_GROUP = "_group"
_GROUP_START = "_group_start"
_PARTITION_OFFSET_MASK = (1 << 33) - 1


@dataclass(frozen=True)
class RowOrder:
    """The key ranges of a table's sort order and the starting offset of each range.

    The methods accept any DataFrame with the same rows and key columns as the measured one, so
    offsets can be computed from a cheap scan instead of a joined or shuffled version of it.
    """

    ranges: KeyRanges
    starts: Sequence[int]

    @classmethod
    def measure(
        cls, df: DataFrame, order: Order, n_rows: int | None = None
    ) -> "RowOrder":
        """Sample range bounds and compute offsets. The keys of ``df`` must be deterministic."""
        ranges = KeyRanges.sample(df, order, n_rows)
        (offsets,) = _compute_range_offsets(df, ranges, [F.lit(1)])
        return cls(ranges, offsets)

    @property
    def n_rows(self) -> int:
        return self.starts[-1]

    def number(self, df: DataFrame, name: str = POS) -> DataFrame:
        """Add consecutive zero-based row positions."""
        return (
            self.ranges.arrange(df)
            .withColumn(name, _global_position(self.starts))
            .drop(RANGE)
        )

    def number_and_join(self, df: DataFrame, other: DataFrame) -> DataFrame:
        """:meth:`number` the rows and left-join ``other``, whose keys are a subset of ``df``'s.

        ``other`` is co-partitioned with ``df``, so the join does not shuffle the table again.
        """
        numbered_df = self.ranges.arrange(df).withColumn(
            POS, _global_position(self.starts)
        )
        join_keys = [RANGE, *(key.name for key in self.ranges.keys)]
        return numbered_df.join(self.ranges.distribute(other), join_keys, "left").drop(
            RANGE
        )

    def slice(self, df: DataFrame, start: int, stop: int, name: str = POS) -> DataFrame:
        """Return numbered rows ``start`` to ``stop - 1``, shuffling only the overlapping ranges."""
        first_range = bisect_right(self.starts, start) - 1
        stop_range = bisect_left(self.starts, stop)
        numbered_df = self.number(
            self.ranges.between(df, first_range, stop_range), name
        )
        return numbered_df.where(col(name).between(start, stop - 1))


def number_rows(df: DataFrame, order: Order, name: str = POS) -> DataFrame:
    """Add consecutive zero-based row positions according to ``order``."""
    return RowOrder.measure(df, order).number(df, name)


def sort_values(
    df: DataFrame,
    by: str | Sequence[str],
    ascending: bool | Sequence[bool] = True,
    ties: Order = POS,
    name: str = POS,
) -> DataFrame:
    """Sort by one or more columns and add the new positions.

    ``ascending`` is a single flag or one flag per column. Missing values always sort last.
    The sort is stable with respect to the previous row order, given by ``ties``.
    """
    columns = [by] if isinstance(by, str) else list(by)
    flags = ascending if isinstance(ascending, Sequence) else [ascending] * len(columns)
    sort_keys = [
        SortKey(column, bool(flag)) for column, flag in zip(columns, flags, strict=True)
    ]
    return number_rows(df, [*sort_keys, *resolve_sort_keys(df, ties)], name)


def arrange(df: DataFrame, order: Order) -> DataFrame:
    """Range partition and sort the rows so that output file names follow the sort order."""
    return KeyRanges.sample(df, order).arrange(df).drop(RANGE)


def head(df: DataFrame, order: Order = POS, n: int = 5, name: str = POS) -> DataFrame:
    """Return the first ``n`` rows with positions. A negative ``n`` drops the last ``-n`` rows."""
    return slice_rows(df, order, 0, n, name)


def head_per_group(
    df: DataFrame, by: str, order: Order = POS, n: int = 5, name: str = POS
) -> DataFrame:
    """Return the first ``n`` rows per group, with positions in the full table sorted by group.

    A row's position is its group's offset plus its rank within the group. Spark applies a limit of
    up to ``MAX_TOP_ROWS`` before the shuffle, so a large group never ends up in a single task.
    """
    require_columns(df, [by])
    group_key = nan_to_null(df, by)
    rank = F.col(_RANK)
    sizes_df = materialize(df.groupBy(group_key.alias(_GROUP)).count())
    offsets_df = with_running_total(
        sizes_df, _GROUP, F.col("count"), _GROUP_START
    ).drop("count")
    group_window = Window.partitionBy(group_key).orderBy(*to_sort_columns(df, order))
    numbered_df = (
        df.withColumn(_RANK, F.row_number().over(group_window))
        .join(offsets_df, group_key.eqNullSafe(F.col(_GROUP)))
        .withColumn(name, F.col(_GROUP_START) + rank - 1)
    )
    return numbered_df.where(rank <= n).drop(_RANK, _GROUP, _GROUP_START)


def slice_rows(
    df: DataFrame,
    order: Order = POS,
    start: int = 0,
    stop: int | None = None,
    name: str = POS,
) -> DataFrame:
    """Return rows ``start:stop`` with their positions, using Python slice semantics."""
    if start >= 0 and stop is not None and 0 <= stop <= MAX_TOP_ROWS:
        return _get_top_rows(df, order, stop, name).where(col(name) >= start)
    row_order = RowOrder.measure(df, order)
    start, stop, _ = slice(start, stop).indices(row_order.n_rows)
    return row_order.slice(df, start, stop, name)


def find_span(
    df: DataFrame, order: Order, start_mask: Column, end_mask: Column
) -> tuple[RowOrder, int | None, int | None]:
    """Return the row order, the first ``start_mask`` position and the last ``end_mask`` position.

    A position is ``None`` if no row matches its mask. The scan that counts rows per range also
    counts matches, so only the two ranges containing the endpoints are numbered.
    """
    ranges = KeyRanges.sample(df, order)
    weights = [F.lit(1), F.when(start_mask, 1), F.when(end_mask, 1)]
    offsets, start_totals, end_totals = _compute_range_offsets(df, ranges, weights)
    row_order = RowOrder(ranges, offsets)
    boundary_df = ranges.among(
        df,
        [
            bisect_right(start_totals, 0) - 1,
            bisect_left(end_totals, end_totals[-1]) - 1,
        ],
    )
    endpoints = F.min(F.when(start_mask, F.col(_RANK))), F.max(
        F.when(end_mask, F.col(_RANK))
    )
    first, last = row_order.number(boundary_df, _RANK).agg(*endpoints).first()
    return row_order, first, last


def keep_renumbered(df: DataFrame, mask: Column, order: Order) -> DataFrame:
    """Filter rows by ``mask`` and renumber them, keeping the old position as the row label.

    Both numberings use the same sort order, so they share one shuffle. Filtered-out rows only
    need to be counted, so their non-key columns are set to null before the shuffle.
    """
    ranges = KeyRanges.sample(df, order)
    old_offsets, new_offsets = _compute_range_offsets(
        df, ranges, [F.lit(1), F.when(mask, 1)]
    )
    key_names = {key.name for key in ranges.keys}
    is_kept = F.col(_IS_KEPT)
    payload = {
        name: F.when(is_kept, col(name)) for name in df.columns if name not in key_names
    }
    return (
        ranges.arrange(df.withColumn(_IS_KEPT, mask).withColumns(payload))
        .withColumn(LABEL, _global_position(old_offsets))
        .where(is_kept)
        .withColumn(POS, _global_position(new_offsets))
        .drop(RANGE, _IS_KEPT)
    )


def with_running_total(
    df: DataFrame, order: Order, weight: Column, name: str, n_rows: int | None = None
) -> DataFrame:
    """Add the running total of an integer weight, excluding the current row."""
    ranges = KeyRanges.sample(df, order, n_rows)
    (offsets,) = _compute_range_offsets(df, ranges, [weight])
    range_window = Window.partitionBy(RANGE).orderBy(*to_sort_columns(df, order))
    preceding_sum = F.sum(weight).over(
        range_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    total = _range_offset(offsets) + F.zeroifnull(preceding_sum)
    return ranges.distribute(df).withColumn(name, total).drop(RANGE)


def _get_top_rows(df: DataFrame, order: Order, n: int, name: str) -> DataFrame:
    sort_columns = to_sort_columns(df, order)
    leading_key = resolve_sort_keys(df, order)[0]
    if leading_key.clustered:
        value = nan_to_null(df, leading_key.name)
        cutoff_agg = F.max(value) if leading_key.ascending else F.min(value)
        cutoff = df.orderBy(sort_columns[0]).limit(n).agg(cutoff_agg).scalar()
        df = df.where(
            (value <= cutoff if leading_key.ascending else value >= cutoff)
            | value.isNull()
        )
    # The limit runs first, so at most n rows are coalesced into one partition.
    top_df = (
        df.orderBy(*sort_columns)
        .limit(n)
        .coalesce(1)
        .sortWithinPartitions(*sort_columns)
    )
    return top_df.withColumn(name, F.monotonically_increasing_id())


def _compute_range_offsets(
    df: DataFrame, ranges: KeyRanges, weights: list[Column]
) -> list[list[int]]:
    """Return each weight's prefix sums by range, from 0 to the total. Collects a row per range."""
    totals = [[0] * len(ranges) for _ in weights]
    for index, *sums in (
        ranges.assign(df).groupBy(RANGE).agg(*map(F.sum, weights)).collect()
    ):
        for per_range, total in zip(totals, sums):
            per_range[index] = total or 0
    return [list(accumulate(per_range, initial=0)) for per_range in totals]


def _range_offset(offsets: Sequence[int]) -> Column:
    return F.get(array_literal(offsets, LongType()), F.col(RANGE))


def _global_position(offsets: Sequence[int]) -> Column:
    """Return a sorted row's position: its range offset plus its index within the partition.

    The low bits of ``monotonically_increasing_id`` number a partition's rows without the buffering
    a window needs. This is deterministic here, even on task retry, because partition contents and
    sort order depend only on the keys.
    """
    return _range_offset(offsets) + F.monotonically_increasing_id().bitwiseAND(
        _PARTITION_OFFSET_MASK
    )
