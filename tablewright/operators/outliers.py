"""Outlier detection by iterative sigma clipping."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.classify import first_match
from tablewright.functions.masks import any_of
from tablewright.functions.names import col
from tablewright.operators.value_counts import (
    COLUMN_NAME,
    VALUE,
    compute_stats_from_counts,
    unpivot_finite_values,
    value_counts,
)

Interval = tuple[float, float]


def trim_outliers(
    df: DataFrame, columns: Sequence[str], key_col: str, n_deviations: float = 3.0
) -> DataFrame:
    """Return sigma-clipped outliers as ``key_col``, column name, ``measure`` and ``round_no``.

    Starting from each column's finite values, every round removes those more than
    ``n_deviations`` sample standard deviations from the mean of the remaining values. Clipping
    repeats until nothing is removed.

    The remaining values always form an interval, so the state is two bounds per column. The table
    is scanned twice regardless of the round count: once for value counts and once for the result.
    """
    counts_df = value_counts(df, columns)
    intervals = narrowed_intervals = dict.fromkeys(columns, (-math.inf, math.inf))
    removal_rules, round_no = [], 0
    while narrowed_intervals := _narrow_intervals(
        counts_df, narrowed_intervals, n_deviations
    ):
        round_no += 1
        intervals = intervals | narrowed_intervals
        for name, interval in narrowed_intervals.items():
            removal_rules.append(
                ((F.col(COLUMN_NAME) == name) & ~_is_within(interval), round_no)
            )

    candidates_df = df.where(
        any_of(~col(name).between(*interval) for name, interval in intervals.items())
    )
    return (
        unpivot_finite_values(candidates_df, columns, key_col)
        .withColumn("round_no", first_match(removal_rules, None).cast("int"))
        .where(F.col("round_no").isNotNull())
        .withColumnRenamed(VALUE, "measure")
    )


def _narrow_intervals(
    counts_df: DataFrame, intervals: Mapping[str, Interval], n_deviations: float
) -> dict[str, Interval]:
    """Return the next interval for each column that has outliers. Collects one row per column."""
    is_inlier = any_of(
        (F.col(COLUMN_NAME) == name) & _is_within(intervals[name]) for name in intervals
    )
    narrowed_intervals = {}
    for stats in (
        compute_stats_from_counts(counts_df.where(is_inlier))
        .where(F.col("n") > 1)
        .collect()
    ):
        low = stats.mean - n_deviations * stats.std
        high = stats.mean + n_deviations * stats.std
        if stats.min < low or high < stats.max:
            narrowed_intervals[stats[COLUMN_NAME]] = (
                max(low, stats.min),
                min(high, stats.max),
            )
    return narrowed_intervals


def _is_within(interval: Interval) -> Column:
    return F.col(VALUE).between(*interval)
