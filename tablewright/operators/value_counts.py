"""Value counts for numeric columns and the summary statistics derived from them.

These counts are the basis for exact statistics. Partial aggregation before the shuffle keeps skewed
values and groups from overloading a task, and later passes read the counts instead of the table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.cluster import materialize
from tablewright.functions.classify import where
from tablewright.functions.missing import finite_or_null
from tablewright.functions.names import col
from tablewright.operators.columns import require_columns

COLUMN_NAME = "column_name"
VALUE = "_value"
COUNT = "_count"


def unpivot_finite_values(
    df: DataFrame, columns: Sequence[str], *id_cols: str
) -> DataFrame:
    """Unpivot ``columns`` to long format, setting ``VALUE`` to null for non-finite values."""
    if not columns:
        raise ValueError("there is no numeric column to summarise")
    require_columns(df, [*columns, *id_cols])
    stack_args = [
        item for name in columns for item in (F.lit(name), finite_or_null(name))
    ]
    return df.select(
        *map(col, id_cols),
        F.stack(F.lit(len(columns)), *stack_args).alias(COLUMN_NAME, VALUE)
    )


def value_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Materialize the ``COUNT`` of each finite value per group and column.

    Null and non-finite values share one row with a count of 0, so that groups with no finite
    values are preserved.
    """
    grouped = unpivot_finite_values(df, columns, *by).groupBy(
        *map(col, by), COLUMN_NAME, VALUE
    )
    return materialize(grouped.agg(F.count(VALUE).alias(COUNT)))


def compute_stats_from_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n``, ``mean``, sample ``std``, ``min`` and ``max`` per group and column.

    Spark's numerically stable variance does not support weights. Values with the same count need
    none, so statistics are computed per frequency stratum and then pooled.
    """
    group_cols = [*map(col, by), F.col(COLUMN_NAME)]
    strata_df = counts.groupBy(*group_cols, COUNT).agg(
        F.sum(COUNT).alias("_size"),
        F.avg(VALUE).alias("_centre"),
        F.var_pop(VALUE).alias("_variance"),
        F.min(VALUE).alias("_low"),
        F.max(VALUE).alias("_high"),
    )
    size = F.col("_size")
    stratum_mean = F.col("_centre")
    group_window = Window.partitionBy(*group_cols)
    mean = F.try_divide(
        F.sum(size * stratum_mean).over(group_window), F.sum(size).over(group_window)
    )
    sum_of_squares = F.sum(
        size * (F.col("_variance") + (stratum_mean - F.col("_mean")) ** 2)
    )
    n = F.sum(size)
    low = F.min("_low")
    high = F.max("_high")
    # Special-case constant columns so the mean is exact and the std is 0 despite rounding error.
    return (
        strata_df.withColumn("_mean", mean)
        .groupBy(*group_cols)
        .agg(
            n.alias("n"),
            where(low == high, low, F.max("_mean")).alias("mean"),
            F.when(
                n > 1, where(low == high, 0.0, F.sqrt(sum_of_squares / (n - 1)))
            ).alias("std"),
            low.alias("min"),
            high.alias("max"),
        )
    )
