"""Exact distributed quantiles that never load a whole column into one task.

Spark's exact ``percentile`` holds all distinct values of a group in one buffer that cannot
spill. This module uses cumulative value counts to find the value at a target index instead.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.cluster import broadcast_if_small, materialize
from tablewright.functions.masks import any_of
from tablewright.functions.names import col
from tablewright.operators.ranges import RANGE, KeyRanges
from tablewright.operators.value_counts import COLUMN_NAME, COUNT, VALUE, value_counts

# Up to this many distinct values in total, one window per group is cheaper than range partitioning.
MAX_WINDOW_VALUES = 250_000

_GROUP_SIZE = "_n"
_PRECEDING_COUNT = "_before"
_GROUP = "_group"


def compute_quantiles(
    counts: DataFrame, probabilities: Mapping[str, float], by: Sequence[str] = ()
) -> DataFrame:
    """Compute named, linearly interpolated quantiles per group and column from value counts.

    Groups with no finite values are omitted.
    """
    indexes, quantile_exprs = [], []
    for name, probability in probabilities.items():
        index = (F.col(_GROUP_SIZE) - 1) * probability
        indexes += [F.floor(index), F.ceil(index)]
        low, high = map(_value_at, indexes[-2:])
        quantile_exprs.append((low + (high - low) * F.max(index % 1)).alias(name))
    group_cols = [*by, COLUMN_NAME]
    return (
        _rank_candidate_values(counts, group_cols, indexes)
        .groupBy(*map(col, group_cols))
        .agg(*quantile_exprs)
    )


def cut_points(df: DataFrame, name: str, n_bands: int) -> list[float]:
    """Return the cut points for roughly equal-frequency bands of a column, without interpolation.

    The list is empty if the column has no finite values.
    """
    if n_bands < 2:
        raise ValueError("at least two bands are needed")
    indexes = [
        F.expr(f"{_GROUP_SIZE} * {band} div {n_bands}") for band in range(1, n_bands)
    ]
    ranked_df = _rank_candidate_values(value_counts(df, [name]), [COLUMN_NAME], indexes)
    return [
        point
        for point in ranked_df.agg(*map(_value_at, indexes)).first()
        if point is not None
    ]


def _rank_candidate_values(
    counts: DataFrame, group_cols: Sequence[str], indexes: Sequence[Column]
) -> DataFrame:
    """Return a superset of the values at ``indexes``, with group size and preceding count.

    Large inputs are split into key ranges. Totals per (group, range) pair identify the few pairs
    that contain a target index, and only their rows are shuffled and sorted.
    """
    n_values = counts.count()
    if n_values <= MAX_WINDOW_VALUES:
        return _add_cumulative_counts(counts, group_cols, VALUE)

    ranged_df = KeyRanges.sample(counts, [*group_cols, VALUE], n_values).assign(counts)
    # Wrap the group columns in a struct to make the join null-safe.
    group_key = F.struct(*map(col, group_cols))
    totals_df = ranged_df.groupBy(*map(col, group_cols), RANGE).agg(
        F.sum(COUNT).alias(COUNT)
    )
    target_ranges_df = materialize(
        _add_cumulative_counts(totals_df, group_cols, RANGE)
        .where(any_of(map(_contains_index, indexes)))
        .select(RANGE, group_key.alias(_GROUP), _PRECEDING_COUNT, _GROUP_SIZE)
    )
    preceding_in_range = F.sum(COUNT).over(
        Window.partitionBy(RANGE, _GROUP).orderBy(VALUE)
    ) - F.col(COUNT)
    return (
        ranged_df.withColumn(_GROUP, group_key)
        .join(broadcast_if_small(target_ranges_df), [RANGE, _GROUP])
        .withColumn(_PRECEDING_COUNT, F.col(_PRECEDING_COUNT) + preceding_in_range)
    )


def _add_cumulative_counts(
    counts: DataFrame, group_cols: Sequence[str], order_col: str
) -> DataFrame:
    running_window = Window.partitionBy(*map(col, group_cols)).orderBy(order_col)
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total = F.sum(COUNT)
    return counts.withColumns(
        {
            _PRECEDING_COUNT: total.over(running_window) - F.col(COUNT),
            _GROUP_SIZE: total.over(group_window),
        }
    )


def _contains_index(index: Column) -> Column:
    preceding_count = F.col(_PRECEDING_COUNT)
    return (preceding_count <= index) & (index < preceding_count + F.col(COUNT))


def _value_at(index: Column) -> Column:
    return F.max(F.when(_contains_index(index), F.col(VALUE)))
