"""Queries that select and tokenize athlete names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright import rules
from tablewright.catalog import ROW_ID, read_table
from tablewright.functions.text import element, split
from tablewright.operators.columns import select
from tablewright.operators.profile import frequent_values
from tablewright.rules import FIRST_NAME_SQL

# A first name is frequent enough to search for when at least 1 in N athletes has it.
MIN_FREQUENCY_DENOMINATOR = 200


def heights_and_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the raw height and name columns, in that order."""
    return select(read_table(spark, data_dir, "bios"), "height_cm", "name")


HEIGHTS_AND_NAMES_SQL = "SELECT height_cm, name FROM bios"


def name_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each name into one row per token. Joining the tokens with spaces restores the name."""
    tokens = F.posexplode(split("name")).alias("token_no", "token")
    return read_table(spark, data_dir, "bios").select(ROW_ID, tokens)


NAME_TOKENS_SQL = """
SELECT row_id, (generate_subscripts(tokens, 1) - 1)::INTEGER AS token_no, unnest(tokens) AS token
FROM (SELECT row_id, string_split(name, ' ') AS tokens FROM bios)
"""


def name_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first and third tokens of each name, with null for a missing token."""
    tokens = split("name")
    return read_table(spark, data_dir, "bios").select(
        ROW_ID,
        element(tokens, 0).alias("first_name"),
        element(tokens, 2).alias("third_token"),
    )


NAME_PARTS_SQL = f"""
SELECT row_id, {FIRST_NAME_SQL} AS first_name, string_split(name, ' ')[3] AS third_token FROM bios
"""


def frequent_first_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first names that meet the frequency threshold, with their exact counts."""
    names = read_table(spark, data_dir, "bios").select(
        rules.first_name().alias("first_name")
    )
    return frequent_values(
        names.where(names.first_name != ""), "first_name", MIN_FREQUENCY_DENOMINATOR
    )


FREQUENT_FIRST_NAMES_SQL = f"""
SELECT {FIRST_NAME_SQL} AS first_name, count(*) AS n_rows FROM bios WHERE first_name <> ''
GROUP BY first_name QUALIFY count(*) * 200 >= sum(count(*)) OVER ()
"""
