"""Sort order specifications.

DataFrames have no inherent row order, so operators that need one take it as an argument: a column
name, a :class:`SortKey` or a list of them. Missing values sort last in both directions and strings
sort by code point. Use a unique key as the final tiebreaker to make results deterministic.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from tablewright.functions.missing import nan_to_null
from tablewright.operators.columns import require_columns


@dataclass(frozen=True)
class SortKey:
    """A sort column and its direction.

    ``clustered`` is a hint that the table is stored roughly in this order. Its first rows can then
    be fetched without reading the other columns of the remaining rows.
    """

    name: str
    ascending: bool = True
    clustered: bool = False


Order = str | SortKey | Sequence[str | SortKey]


def desc(name: str) -> SortKey:
    """Return a descending sort key. A plain column name sorts ascending."""
    return SortKey(name, ascending=False)


def resolve_sort_keys(df: DataFrame, order: Order) -> tuple[SortKey, ...]:
    """Normalize ``order`` to a tuple of sort keys and validate that their columns exist."""
    raw_keys = [order] if isinstance(order, (str, SortKey)) else order
    keys = tuple(SortKey(key) if isinstance(key, str) else key for key in raw_keys)
    if not keys:
        raise ValueError("an order needs at least one column")
    require_columns(df, [key.name for key in keys])
    return keys


def to_sort_columns(df: DataFrame, order: Order) -> list[Column]:
    """Convert ``order`` to sort expressions for ``orderBy``."""
    columns = []
    for key in resolve_sort_keys(df, order):
        value = nan_to_null(df, key.name)
        columns.append(
            value.asc_nulls_last() if key.ascending else value.desc_nulls_last()
        )
    return columns
