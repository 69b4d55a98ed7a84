"""Deterministic range partitioning into contiguous key ranges of similar size, one per task.

``repartitionByRange`` resamples its bounds in every job, so two passes over a table can assign a
row to different partitions unless the whole table is checkpointed in between. Here the bounds are
sampled once and embedded as literals. A row's range is then a pure function of its key, so it is
stable across passes and task retries without materializing anything.

The bounds cover all sort keys, including the tie-breaker, so a skewed value that makes up a third
of the table is spread over a third of the ranges. The sampled bounds only affect partition
balance, never the results.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from math import ceil
from operator import or_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from tablewright.cluster import get_task_slots
from tablewright.functions.missing import nan_to_null
from tablewright.operators.ordering import (
    Order,
    SortKey,
    to_sort_columns,
    resolve_sort_keys,
)

RANGE = "_range"

ROWS_PER_RANGE = 4_000_000
MAX_RANGES = 65_536
SAMPLED_KEYS_PER_RANGE = 100
MAX_SAMPLED_KEYS = 1_000_000
MAX_SAMPLED_BYTES = 64 << 20

_BOUND = "_bound"
_WEIGHT = "_weight"
# Spark adds the partition index to the seed, so independent samples need seeds far apart.
_DOWNSAMPLING_SEED = 1 << 32


@dataclass(frozen=True)
class KeyRanges:
    """``2**depth`` ranges of a sort order, split by ``2**depth - 1`` JSON-encoded bounds.

    The bounds form a complete binary search tree. Each level determines one bit of the range ID.
    """

    keys: tuple[SortKey, ...]
    bound_type: StructType
    bounds: tuple[str, ...]

    @classmethod
    def sample(
        cls, df: DataFrame, order: Order, n_rows: int | None = None
    ) -> "KeyRanges":
        """Compute range bounds from a sample of up to roughly ``MAX_SAMPLED_KEYS`` keys."""
        keys = resolve_sort_keys(df, order)
        n_rows = df.count() if n_rows is None else n_rows
        n_ranges = _choose_range_count(n_rows, get_task_slots(df.sparkSession))
        keys_df = _select_key_columns(df, keys)
        if n_ranges == 1:
            return cls(keys, keys_df.schema, ())

        sample_size = min(n_ranges * SAMPLED_KEYS_PER_RANGE, MAX_SAMPLED_KEYS)
        sample = sample_keys(keys_df, sample_size, n_rows).toArrow()
        if not sample.num_rows:
            return cls(keys, keys_df.schema, ())
        directions = ["ascending" if key.ascending else "descending" for key in keys]
        sorted_sample = sample.sort_by(list(zip(keys_df.columns, directions)))
        cum_weights = np.cumsum(sorted_sample[_WEIGHT].to_numpy())
        bound_indexes = cum_weights.searchsorted(
            cum_weights[-1] * np.arange(1, n_ranges) // n_ranges, "right"
        )
        return cls(
            keys,
            keys_df.schema,
            tuple(sorted_sample[_BOUND].take(bound_indexes).to_pylist()),
        )

    @classmethod
    def restore(cls, df: DataFrame, order: Order, bounds: Sequence[str]) -> "KeyRanges":
        """Rebuild ranges from ``bounds`` previously sampled from a table with the same keys."""
        keys = resolve_sort_keys(df, order)
        return cls(keys, _select_key_columns(df, keys).schema, tuple(bounds))

    def __len__(self) -> int:
        return len(self.bounds) + 1

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the ``RANGE`` column using a binary search, unrolled for Spark code generation."""
        range_id = F.col(RANGE)
        child_id = range_id * 2 + F.when(self._is_past(df, F.col(_BOUND)), 1).otherwise(
            0
        )
        node_index = range_id + 1
        df = df.withColumn(RANGE, F.lit(0))
        for level in self._levels():
            bound = F.element_at(array_literal(level, self.bound_type), node_index)
            df = df.withColumn(_BOUND, bound).withColumn(RANGE, child_id)
        # Each level references the previous one several times. The explode stops the optimizer
        # from inlining them all into a downstream filter or join key at exponential cost.
        return df.drop(_BOUND).withColumn(RANGE, F.explode(F.array(range_id)))

    def distribute(self, df: DataFrame) -> DataFrame:
        """:meth:`assign` the rows, then shuffle range ``i`` to partition ``i``."""
        return self.assign(df).repartitionById(len(self), RANGE)

    def arrange(self, df: DataFrame) -> DataFrame:
        """:meth:`distribute` the rows and sort each partition."""
        return self.distribute(df).sortWithinPartitions(*to_sort_columns(df, self.keys))

    def between(self, df: DataFrame, first: int, stop: int) -> DataFrame:
        """Filter to ranges ``first`` to ``stop - 1`` using key predicates that support pushdown."""
        return df.where(self._reaches(df, first) & ~self._reaches(df, stop))

    def among(self, df: DataFrame, indexes: Sequence[int]) -> DataFrame:
        """Filter to a few individual ranges, using the same predicates as :meth:`between`."""
        masks = [
            self._reaches(df, index) & ~self._reaches(df, index + 1)
            for index in indexes
        ]
        return df.where(reduce(or_, masks))

    def _levels(self) -> list[tuple[str, ...]]:
        strides = [len(self) >> depth for depth in range(len(self.bounds).bit_length())]
        return [self.bounds[stride // 2 - 1 :: stride] for stride in strides]

    def _reaches(self, df: DataFrame, index: int) -> Column:
        """Test whether a row's range is at least ``index``, using the bounds on that leaf's path."""
        if not 0 < index < len(self):
            return F.lit(index <= 0)
        predicate = F.lit(True)
        for level in reversed(self._levels()):
            index, is_right_child = divmod(index, 2)
            is_after = self._is_past(df, _json_literal(level[index], self.bound_type))
            predicate = is_after & predicate if is_right_child else is_after | predicate
        return predicate

    def _is_past(self, df: DataFrame, bound: Column) -> Column:
        """Test whether a row sorts strictly after the bound. The result is never null."""
        is_after = None
        for key, field in reversed(list(zip(self.keys, self.bound_type.names))):
            value = nan_to_null(df, key.name)
            bound_value = bound[field]
            comparison = value > bound_value if key.ascending else value < bound_value
            key_is_after = bound_value.isNotNull() & (value.isNull() | comparison)
            is_after = (
                key_is_after
                if is_after is None
                else key_is_after | (value.eqNullSafe(bound_value) & is_after)
            )
        return is_after


def sample_keys(keys_df: DataFrame, wanted: int, n_rows: int) -> DataFrame:
    """Sample about ``wanted`` keys with their JSON encoding, up to roughly ``MAX_SAMPLED_BYTES``.

    A key that takes ``w`` times the per-key byte budget is downsampled by a factor of ``w`` and
    given weight ``w``, so long keys are still represented proportionally in the ranges.
    """
    sampled_df = keys_df.sample(fraction=min(1.0, wanted / n_rows), seed=0)
    return (
        sampled_df.withColumn(_BOUND, F.to_json(F.struct("*")))
        .withColumn(
            _WEIGHT, F.ceil(F.octet_length(_BOUND) / (MAX_SAMPLED_BYTES / wanted))
        )
        .where(F.rand(_DOWNSAMPLING_SEED) * F.col(_WEIGHT) < 1)
    )


def array_literal(json_items: Sequence[object], item_type: DataType) -> Column:
    """Build an array literal from JSON strings or integers, sent to the JVM in one call."""
    return _json_literal(f"[{','.join(map(str, json_items))}]", ArrayType(item_type))


def _select_key_columns(df: DataFrame, keys: Sequence[SortKey]) -> DataFrame:
    return df.select(
        *(nan_to_null(df, key.name).alias(f"k{i}") for i, key in enumerate(keys))
    )


def _json_literal(text: str, dtype: DataType) -> Column:
    return F.from_json(F.lit(text), dtype.simpleString())


def _choose_range_count(n_rows: int, task_slots: int) -> int:
    """Choose a power of two that fills all task slots and keeps each range small enough to sort."""
    target_count = max(
        ceil(n_rows / ROWS_PER_RANGE),
        min(task_slots, n_rows // SAMPLED_KEYS_PER_RANGE),
        1,
    )
    return min(1 << (target_count - 1).bit_length(), MAX_RANGES)
