"""Table profiling: shape, column types, counts and summary statistics, each in a single scan.

Null and NaN are treated as missing and never counted. Summary statistics also skip infinities.
"""

from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.cluster import create_local_df
from tablewright.functions.missing import finite_or_null, nan_to_null
from tablewright.functions.names import col
from tablewright.operators.columns import data_columns, numeric_columns, require_columns
from tablewright.operators.quantiles import compute_quantiles
from tablewright.operators.value_counts import (
    COLUMN_NAME,
    compute_stats_from_counts,
    value_counts,
)

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
_SUMMARY_COLUMNS = (COLUMN_NAME, "n", "mean", "std", "min", *QUARTILES, "max")

# A HyperLogLog sketch with 2**14 registers has a standard error of 0.8%.
_SKETCH_BITS = 14
# A single task merges all partial sketches, so cap the number of scan tasks for very large tables.
_MAX_SKETCHES = 20_000


def shape(df: DataFrame) -> DataFrame:
    """Return a single row with ``n_rows`` and ``n_columns``."""
    return df.agg(
        F.count("*").alias("n_rows"), F.lit(len(data_columns(df))).alias("n_columns")
    )


def count_non_null(df: DataFrame) -> DataFrame:
    """Count the non-missing values in each column."""
    return _aggregate_per_column(
        df, data_columns(df), lambda name: {"non_null": _count_non_null(df, name)}
    )


def info(df: DataFrame) -> DataFrame:
    """Return each column's ``ordinal``, ``dtype`` and ``non_null`` count, plus the table shape."""
    columns = data_columns(df)
    table_shape = {"n_rows": F.count("*"), "n_columns": F.lit(len(columns))}

    def build_aggregates(name: str) -> dict[str, Column]:
        return {
            "ordinal": F.lit(columns.index(name)),
            "dtype": F.lit(df.schema[name].dataType.simpleString()),
            "non_null": _count_non_null(df, name),
            **table_shape,
        }

    profile_df = _aggregate_per_column(df, columns, build_aggregates)
    return profile_df.select("ordinal", COLUMN_NAME, "dtype", "non_null", *table_shape)


def distinct_counts(df: DataFrame) -> DataFrame:
    """Return each column's exact ``non_null`` count and approximate distinct count.

    A column whose two counts are about equal is a candidate for row labels.
    """

    def build_aggregates(name: str) -> dict[str, Column]:
        value = nan_to_null(df, name)
        sketch = F.hll_sketch_agg(
            F.when(value.isNotNull(), F.xxhash64(value)), _SKETCH_BITS
        )
        non_null = F.count(value)
        estimate = F.least(F.hll_sketch_estimate(sketch), non_null)
        return {"non_null": non_null, "n_distinct": estimate}

    return _aggregate_per_column(
        df.coalesce(_MAX_SKETCHES), data_columns(df), build_aggregates
    )


def frequent_values(df: DataFrame, name: str, one_in: int) -> DataFrame:
    """Return values found in at least ``1 / one_in`` of the non-missing rows, with ``n_rows``."""
    require_columns(df, [name])
    values_df = df.select(nan_to_null(df, name).alias(name)).where(
        col(name).isNotNull()
    )
    counts = values_df.groupBy(col(name)).agg(F.count("*").alias("n_rows"))
    return counts.where(
        F.col("n_rows") * one_in >= counts.agg(F.sum("n_rows")).scalar()
    )


def describe(
    df: DataFrame, columns: Sequence[str] | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Compute count, mean, sample std, min, max and exact quartiles per group and numeric column.

    Quartiles are linearly interpolated. The computation stays distributed regardless of group
    size or cardinality.
    """
    columns = _resolve_numeric_columns(df, columns, by)
    counts = value_counts(df, columns, by)
    summary_df = compute_stats_from_counts(counts, by)
    if not by:
        # Emit a row for every column, even if the table is empty.
        columns_df = create_local_df(
            df.sparkSession, pa.table({COLUMN_NAME: list(columns)})
        )
        summary_df = columns_df.join(summary_df, COLUMN_NAME, "left").fillna(0, ["n"])
    group_key = F.struct(*map(col, by), COLUMN_NAME).alias("_group")
    quartiles_df = compute_quantiles(counts, QUARTILES, by).select(
        group_key, *QUARTILES
    )
    joined_df = summary_df.select(group_key, "*").join(quartiles_df, "_group", "left")
    return joined_df.select(*map(col, by), *_SUMMARY_COLUMNS)


def describe_approx(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    by: Sequence[str] = (),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Like :func:`describe`, but with approximate quartiles so that only sketches are shuffled.

    Each quartile's rank is off by at most ``rank_error`` times the number of values in the group.
    """

    def build_aggregates(name: str) -> dict[str, Column]:
        value = finite_or_null(name)
        quartiles = F.percentile_approx(
            value, list(QUARTILES.values()), round(1 / rank_error)
        )
        return {
            **_build_summary_aggregates(value),
            **{alias: quartiles[i] for i, alias in enumerate(QUARTILES)},
        }

    input_df = df if by else df.coalesce(_MAX_SKETCHES)
    profile_df = _aggregate_per_column(
        input_df, _resolve_numeric_columns(df, columns, by), build_aggregates, by
    )
    return profile_df.select(*map(col, by), *_SUMMARY_COLUMNS)


def compute_summary_stats(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Like :func:`describe`, but with ``n_rows`` and no quartiles. Supports streaming input."""
    columns = _resolve_numeric_columns(df, columns, ())
    return _aggregate_per_column(
        df,
        columns,
        lambda name: {
            "n_rows": F.count("*"),
            **_build_summary_aggregates(finite_or_null(name)),
        },
    )


def _resolve_numeric_columns(
    df: DataFrame, columns: Sequence[str] | None, by: Sequence[str]
) -> Sequence[str]:
    columns = (
        [name for name in numeric_columns(df) if name not in by]
        if columns is None
        else columns
    )
    require_columns(df, [*columns, *by])
    return columns


def _count_non_null(df: DataFrame, name: str) -> Column:
    return F.count(nan_to_null(df, name))


def _build_summary_aggregates(value: Column) -> dict[str, Column]:
    return {
        "n": F.count(value),
        "mean": F.avg(value),
        "std": F.stddev_samp(value),
        "min": F.min(value),
        "max": F.max(value),
    }


def _aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    build_aggregates: Callable[[str], Mapping[str, Column]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate all columns in one pass, then unpivot to one row per group and column."""
    if not columns:
        raise ValueError("there is no column to profile")
    column_structs = [
        F.struct(
            F.lit(name).alias(COLUMN_NAME),
            *(
                aggregate.alias(alias)
                for alias, aggregate in build_aggregates(name).items()
            ),
        )
        for name in columns
    ]
    group_cols = [col(name) for name in by]
    return (
        df.groupBy(*group_cols)
        .agg(F.array(*column_structs).alias("_rows"))
        .select(*group_cols, F.inline("_rows"))
    )
