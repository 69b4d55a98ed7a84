"""CSV exports. Each overwrites its previous output and returns the rows read back from it."""

from pyspark.sql import DataFrame, SparkSession

from tablewright.catalog import ROW_ID, SALE_COLUMN_MAPPING, read_table
from tablewright.cluster import resolve_output_dir, spread
from tablewright.functions.missing import EMPTY_ONLY_TOKENS
from tablewright.operators.columns import POS, present, select
from tablewright.operators.ordering import desc
from tablewright.operators.positions import arrange
from tablewright.plans.sales_columns import PRICED_SALES_SQL, priced_sales
from tablewright.sources.csv_files import read_saved_csv, write_csv


def export_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export long free text to CSV. Values round-trip, except that empty strings become null."""
    documents = select(
        read_table(spark, data_dir, "documents"), "doc_id", "text", "lang"
    )
    return _export_and_read_back(
        spread(documents), resolve_output_dir(spark, output_dir, "documents")
    )


EXPORT_DOCUMENTS_SQL = """
SELECT doc_id, nullif(text, '') AS text, nullif(lang, '') AS lang FROM documents
"""


def export_priced_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all sales with price and revenue to CSV. Numbers and timestamps round-trip exactly."""
    sales = priced_sales(spark, data_dir)
    return _export_and_read_back(
        spread(sales), resolve_output_dir(spark, output_dir, "priced_sales_csv")
    )


EXPORT_PRICED_SALES_SQL = f"""
SELECT * REPLACE (nullif(day_name, '') AS day_name, nullif(coffee_type, '') AS coffee_type)
FROM ({PRICED_SALES_SQL})
"""


def export_sorted_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all sales to CSV, globally sorted by descending units, then coffee type.

    Reading the files in name order preserves the sort. Positions are not written: the returned
    ``pos`` is each record's position across the files.
    """
    sales = select(
        read_table(spark, data_dir, "coffee"), ROW_ID, *SALE_COLUMN_MAPPING.values()
    )
    ordered = arrange(sales, [desc("units_sold"), "coffee_type", ROW_ID])
    numbered = _export_and_read_back(
        ordered, resolve_output_dir(spark, output_dir, "sorted_sales"), numbered=True
    )
    return present(numbered, POS, *sales.columns)


EXPORT_SORTED_SALES_SQL = """
SELECT row_number() OVER (
           ORDER BY units_sold DESC NULLS LAST, coffee.coffee_type NULLS LAST, row_id
       ) - 1 AS pos,
       row_id, nullif(day_name, '') AS day_name, nullif(coffee_type, '') AS coffee_type, units_sold
FROM coffee
"""


def _export_and_read_back(
    df: DataFrame, path: str, numbered: bool = False
) -> DataFrame:
    write_csv(df, path)
    return read_saved_csv(df.sparkSession, path, EMPTY_ONLY_TOKENS, numbered)
