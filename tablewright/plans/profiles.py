"""Table profiling: shapes, types, counts and summary statistics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tablewright.catalog import ROW_ID, read_table
from tablewright.cluster import spread
from tablewright.operators import profile
from tablewright.operators.columns import drop
from tablewright.plans.athlete_search import (
    ATHLETES_WITHOUT_COMMON_LETTERS_SQL,
    athletes_without_common_letters,
)
from tablewright.plans.sales_columns import PRICED_SALES_SQL, priced_sales
from tablewright.rules import MEASURES

REVENUE_COLUMNS = ("units_sold", "price", "revenue")


def _bios_counts_sql(table: str) -> str:
    return f"""
    UNPIVOT (
        SELECT count(COLUMNS(*)) FROM (
            SELECT * REPLACE (if(isnan(height_cm), NULL, height_cm) AS height_cm,
                              if(isnan(weight_kg), NULL, weight_kg) AS weight_kg) FROM {table})
    ) ON COLUMNS(*) INTO NAME column_name VALUE non_null
    """


def _summary_sql(table: str, columns: Sequence[str], by: Sequence[str] = ()) -> str:
    group_keys = "".join(f"{name}, " for name in by)
    return " UNION ALL ".join(f"""
        SELECT {group_keys}'{name}' AS column_name, count(v) AS n, avg(v) AS mean,
               stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS p25,
               quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
        FROM (SELECT *, CASE WHEN isfinite({name}::DOUBLE) THEN {name}::DOUBLE END AS v
              FROM {table})
        GROUP BY {group_keys}()
        """ for name in columns)


def sales_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of the sales table."""
    return profile.shape(read_table(spark, data_dir, "coffee"))


SALES_SHAPE_SQL = "SELECT count(*) AS n_rows, 6 AS n_columns FROM coffee"


def bios_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and non-null count of each biography column."""
    return profile.info(read_table(spark, data_dir, "bios"))


BIOS_INFO_SQL = f"""
SELECT *, (SELECT count(*) FROM bios) AS n_rows, 9 AS n_columns
FROM (VALUES (0, 'row_id', 'bigint'), (1, 'athlete_id', 'bigint'), (2, 'name', 'string'),
             (3, 'born_date', 'string'), (4, 'born_city', 'string'), (5, 'born_country', 'string'),
             (6, 'height_cm', 'double'), (7, 'weight_kg', 'double'), (8, 'notes', 'string')
     ) listed(ordinal, column_name, dtype)
JOIN ({_bios_counts_sql("bios")}) USING (column_name)
"""


def rare_name_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-null values per column for athletes whose name has none of the common letters."""
    return profile.count_non_null(
        drop(athletes_without_common_letters(spark, data_dir), ROW_ID)
    )


RARE_NAME_COUNTS_SQL = _bios_counts_sql(
    f"(SELECT * EXCLUDE (row_id) FROM ({ATHLETES_WITHOUT_COMMON_LETTERS_SQL}))"
)


def bios_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct count of each biography column."""
    return profile.distinct_counts(read_table(spark, data_dir, "bios"))


def bios_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for every numeric biography column except the row ID."""
    return profile.describe(drop(read_table(spark, data_dir, "bios"), ROW_ID))


BIOS_SUMMARY_SQL = _summary_sql("bios", ["athlete_id", *MEASURES])


def measures_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact height and weight statistics by birth country, including the null group."""
    return profile.describe(
        read_table(spark, data_dir, "bios"), MEASURES, by=["born_country"]
    )


MEASURES_BY_COUNTRY_SQL = _summary_sql("bios", MEASURES, by=["born_country"])


def revenue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact statistics for units, price and revenue over all sales, including refunds."""
    return profile.describe(priced_sales(spark, data_dir), REVENUE_COLUMNS)


REVENUE_SUMMARY_SQL = _summary_sql(f"({PRICED_SALES_SQL})", REVENUE_COLUMNS)


def order_lines_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for numeric order line columns, with approximate quartiles.

    Keys and prices have high cardinality, so exact quartiles would shuffle nearly every value.
    """
    return profile.describe_approx(spread(read_table(spark, data_dir, "lineitem")))
