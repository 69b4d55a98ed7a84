"""Sorting and sampling the sales table."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from tablewright.catalog import ROW_ID, SALE_COLUMNS, read_table
from tablewright.operators.columns import select
from tablewright.operators.positions import sort_values
from tablewright.operators.sampling import sample_rows, sample_share

SAMPLE_SEED = 1

_SORTED_SQL_TEMPLATE = (
    "SELECT row_number() OVER (ORDER BY {}, row_id) - 1 AS sort_pos, * FROM coffee"
)


def sales_by_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number all sales by ascending units, using a stable sort with nulls last."""
    return _sorted_sales(spark, data_dir, ["units_sold"], [True])


SALES_BY_UNITS_SQL = _SORTED_SQL_TEMPLATE.format("units_sold NULLS LAST")


def sales_by_units_descending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number all sales by descending units, with nulls last."""
    return _sorted_sales(spark, data_dir, ["units_sold"], [False])


SALES_BY_UNITS_DESCENDING_SQL = _SORTED_SQL_TEMPLATE.format(
    "units_sold DESC NULLS LAST"
)


def sales_by_units_and_drink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number all sales by descending units, breaking ties by ascending coffee type."""
    return _sorted_sales(spark, data_dir, ["units_sold", "coffee_type"], [False, True])


SALES_BY_UNITS_AND_DRINK_SQL = _SORTED_SQL_TEMPLATE.format(
    "units_sold DESC NULLS LAST, coffee_type NULLS LAST"
)


def ten_random_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of ten sales."""
    return sample_rows(read_table(spark, data_dir, "coffee"), 10, ROW_ID, SAMPLE_SEED)


def random_tenth_of_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of exactly 10% of the sales, rounded down."""
    return sample_share(
        read_table(spark, data_dir, "coffee"), Fraction(1, 10), ROW_ID, SAMPLE_SEED
    )


def _sorted_sales(
    spark: SparkSession, data_dir: str, by: Sequence[str], ascending: Sequence[bool]
) -> DataFrame:
    sales = read_table(spark, data_dir, "coffee")
    return select(
        sort_values(sales, by, ascending, ROW_ID, "sort_pos"), "sort_pos", *SALE_COLUMNS
    )
