"""Helpers for hashing rows by content and passing input columns through an operator unchanged."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.cluster import get_shuffle_partitions
from tablewright.functions.names import col
from tablewright.llm.steps import materialize_step

COPIES_PER_TASK = 10_000

_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


def digest(value: Column) -> Column:
    """Return the SHA-256 hash of a string or binary column, truncated to 16 bytes."""
    return F.unhex(F.substring(F.sha2(value, 256), 1, 32))


def row_digest(df: DataFrame) -> Column:
    """Return a digest of all columns, regardless of their types."""
    return digest(F.to_json(F.struct(*map(col, df.columns)), _LOSSLESS_JSON_OPTIONS))


def nest_columns(df: DataFrame, **extra_cols: Column) -> DataFrame:
    """Nest all columns in a ``row`` struct and add ``extra_cols`` without name collisions."""
    row_struct = F.struct(*map(col, df.columns)).alias("row")
    return df.select(
        row_struct, *(value.alias(name) for name, value in extra_cols.items())
    )


def unnest_columns(
    nested_df: DataFrame, *names: str, **computed_cols: Column
) -> DataFrame:
    """Flatten the ``row`` struct and append result columns, replacing fields of the same name."""
    result_cols = {name: F.col(name) for name in names} | computed_cols
    passthrough_names = [
        name
        for name in nested_df.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return nested_df.select(
        *(F.col("row")[name].alias(name) for name in passthrough_names),
        *(value.alias(name) for name, value in result_cols.items()),
    )


def with_duplicate_index(df: DataFrame) -> DataFrame:
    """Add ``copy``, a zero-based index among rows with the same ``digest``.

    Rows that share a digest must be identical. ``(digest, copy)`` is then a unique key that does
    not depend on physical layout. Duplicates are counted before the shuffle and expanded again in
    blocks, so no single task has to number all of them.
    """
    if df.groupBy("digest").count().where("count > 1").isEmpty():
        return df.withColumn("copy", F.lit(0).cast("long"))
    first_values = [
        F.first(name).alias(name) for name in df.columns if name != "digest"
    ]
    block_start = F.col("first_copy")
    last_index = F.col("n_copies") - 1
    block_indices = F.sequence(
        block_start, F.least(block_start + COPIES_PER_TASK - 1, last_index)
    )
    return materialize_step(
        df.groupBy("digest")
        .agg(F.count("*").alias("n_copies"), *first_values)
        .withColumn(
            "first_copy",
            F.explode(F.sequence(F.lit(0), last_index, F.lit(COPIES_PER_TASK))),
        )
        .repartition(get_shuffle_partitions(df.sparkSession), "digest", "first_copy")
        .select(*df.columns, F.explode(block_indices).alias("copy"))
    )
