"""Parsing athletes' birth date strings into timestamps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright import rules
from tablewright.catalog import ROW_ID, read_table
from tablewright.functions.dates import date_form, to_datetime, year
from tablewright.operators.date_layouts import guess_layouts
from tablewright.rules import BIRTH_DATETIME_SQL

# Birth date formats known to occur in the source data.
KNOWN_DATE_FORMATS = ("YYYY-MM-DD", "DD.MM.YYYY", "DD/MM/YYYY", "YYYY/MM/DD")


def birth_datetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each birth date with its parsed timestamp, which is null for non-ISO dates."""
    birth_datetime = rules.birth_datetime().alias("birth_datetime")
    return read_table(spark, data_dir, "bios").select(
        ROW_ID, "born_date", birth_datetime
    )


BIRTH_DATETIMES_SQL = (
    f"SELECT row_id, born_date, {BIRTH_DATETIME_SQL} AS birth_datetime FROM bios"
)


def birth_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each athlete's name and birth year, parsed from the ISO birth date."""
    born_year = year(rules.birth_datetime()).alias("born_year")
    return read_table(spark, data_dir, "bios").select(ROW_ID, "name", born_year)


BIRTH_YEARS_SQL = (
    f"SELECT row_id, name, year({BIRTH_DATETIME_SQL})::INTEGER AS born_year FROM bios"
)


def malformed_birth_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each birth date that fails strict parsing, with its row count and first row ID."""
    return (
        read_table(spark, data_dir, "bios")
        .where(rules.has_malformed_birth_date())
        .groupBy("born_date")
        .agg(F.count("*").alias("n_rows"), F.min(ROW_ID).alias("first_row_id"))
    )


MALFORMED_BIRTH_DATES_SQL = f"""
SELECT born_date, count(*) AS n_rows, min(row_id) AS first_row_id FROM bios
WHERE born_date <> '' AND {BIRTH_DATETIME_SQL} IS NULL GROUP BY born_date
"""


def births_in_stated_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse birth dates using ``KNOWN_DATE_FORMATS``, returning the format, timestamp and year."""
    return _parse_birth_dates(read_table(spark, data_dir, "bios"), KNOWN_DATE_FORMATS)


BIRTHS_IN_STATED_LAYOUTS_SQL = """
WITH layouts(layout, shape, y, m, d) AS (
    VALUES ('YYYY-MM-DD', '9999-99-99', 1, 6, 9), ('DD.MM.YYYY', '99.99.9999', 7, 4, 1),
           ('DD/MM/YYYY', '99/99/9999', 7, 4, 1), ('YYYY/MM/DD', '9999/99/99', 1, 6, 9)
), converted AS (
    SELECT row_id, born_date, layout,
           try_strptime(nullif(substr(born_date, y, 4), '0000') || '-' || substr(born_date, m, 2)
                        || '-' || substr(born_date, d, 2), '%Y-%m-%d') AS birth_datetime
    FROM bios LEFT JOIN layouts ON regexp_replace(born_date, '[0-9]', '9', 'g') = shape
)
SELECT row_id, born_date,
       CASE WHEN coalesce(born_date, '') = '' THEN 'missing'
            WHEN birth_datetime IS NULL THEN 'malformed' ELSE layout END AS date_form,
       birth_datetime, year(birth_datetime)::INTEGER AS born_year
FROM converted
"""


def births_in_guessed_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse birth dates using inferred formats, returning the format, timestamp and year."""
    bios_df = read_table(spark, data_dir, "bios")
    return _parse_birth_dates(bios_df, guess_layouts(bios_df, "born_date"))


def _parse_birth_dates(bios_df: DataFrame, date_formats: Sequence[str]) -> DataFrame:
    return bios_df.select(
        ROW_ID,
        "born_date",
        date_form("born_date", date_formats).alias("date_form"),
        to_datetime("born_date", date_formats, strict=False).alias("birth_datetime"),
    ).withColumn("born_year", year("birth_datetime"))
