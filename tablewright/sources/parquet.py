"""Parquet reader."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.sources.file_order import (
    ROW_SEQUENCE,
    SPLIT,
    number_rows_in_file_order,
    with_file_split,
)
from tablewright.sources.outputs import Output, resolve_current_paths


def read_parquet(spark: SparkSession, path: str, numbered: bool = False) -> DataFrame:
    """Read a Parquet file, a directory or a job's current output, using the stored schema.

    ``numbered`` adds row positions and default labels in file order, for tables without a key.
    """
    paths = resolve_current_paths(spark, path)
    df = spark.read.parquet(*paths) if paths else Output(spark, path).read_parquet()
    if not numbered:
        return df
    # Parquet's row index is relative to the whole file, so it is independent of file splits.
    order_columns = {SPLIT: F.lit(0), ROW_SEQUENCE: F.col("_metadata.row_index")}
    return number_rows_in_file_order(with_file_split(df).withColumns(order_columns))
