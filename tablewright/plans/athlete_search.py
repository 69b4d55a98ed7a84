"""Filters on the athlete biographies. Matching is case-sensitive and missing values never match."""

from pyspark.sql import Column, DataFrame, SparkSession

from tablewright import rules
from tablewright.catalog import ROW_ID, read_table
from tablewright.functions.masks import compare, contains, excludes_chars, is_in
from tablewright.functions.predicates import parse_predicate
from tablewright.operators.columns import LABEL, assign, drop, present, rename, select
from tablewright.operators.filters import count_matches, keep, query, screen
from tablewright.operators.ordering import desc
from tablewright.operators.positions import RowOrder
from tablewright.rules import FIRST_NAME_SQL

# Criteria for the predefined filters.
NAME_PATTERN = "Mohammad|Jesus"
VOWELS = "AEIOUaeiou"
COMMON_LETTERS = "AaEeKkSsUuIiYyOo"
COUNTRY_BUILD_PREDICATE = 'born_country =="TUR" and height_cm >=180 and weight_kg >= 90'
FIRST_NAME_PREDICATE = 'first_name =="Ahmet"'

_VERY_TALL_FILTER = "height_cm > 220 AND NOT isnan(height_cm)"
_TALL_HEAVY_FILTER = (
    "height_cm > 215 AND weight_kg > 130 AND NOT (isnan(height_cm) OR isnan(weight_kg))"
)
_NAME_PATTERN_FILTER = "(contains(name, 'Mohammad') OR contains(name, 'Jesus'))"
_NO_VOWELS_FILTER = "NOT regexp_matches(name, '[AEIOUaeiou]')"
_NO_COMMON_LETTERS_FILTER = "NOT regexp_matches(name, '[AaEeKkSsUuIiYyOo]')"
_TALL_IN_COUNTRY_FILTER = (
    "born_country = 'TUR' AND height_cm >= 180 AND NOT isnan(height_cm)"
)
_COUNTRY_NAME_FILTER = f"{_TALL_IN_COUNTRY_FILTER} AND contains(name, 'Ahmet')"
_COUNTRY_BUILD_FILTER = (
    f"{_TALL_IN_COUNTRY_FILTER} AND weight_kg >= 90 AND NOT isnan(weight_kg)"
)
_FIRST_NAME_FILTER = f"{FIRST_NAME_SQL} = 'Ahmet'"


def is_very_tall() -> Column:
    return compare("height_cm", ">", 220)


def is_tall_and_heavy() -> Column:
    return compare("height_cm", ">", 215) & compare("weight_kg", ">", 130)


def matches_country_name_and_height() -> Column:
    """Match athletes born in TUR who are at least 180 cm tall and whose name contains "Ahmet"."""
    is_tall = compare("height_cm", ">=", 180)
    return is_in("born_country", ["TUR"]) & contains("name", "Ahmet") & is_tall


def very_tall_athletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name and weight of athletes taller than 220 cm."""
    return keep(
        read_table(spark, data_dir, "bios"), is_very_tall(), ROW_ID, "name", "weight_kg"
    )


VERY_TALL_ATHLETES_SQL = (
    f"SELECT row_id, name, weight_kg FROM bios WHERE {_VERY_TALL_FILTER}"
)


def tall_heavy_athletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return athletes who are both taller than 215 cm and heavier than 130 kg."""
    return keep(read_table(spark, data_dir, "bios"), is_tall_and_heavy())


TALL_HEAVY_ATHLETES_SQL = f"SELECT * FROM bios WHERE {_TALL_HEAVY_FILTER}"


def tall_namesakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return athletes born in TUR who are at least 180 cm tall and whose name contains "Ahmet"."""
    return keep(read_table(spark, data_dir, "bios"), matches_country_name_and_height())


TALL_NAMESAKES_SQL = f"SELECT * FROM bios WHERE {_COUNTRY_NAME_FILTER}"


def athletes_matching_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return athletes whose name contains a match for ``NAME_PATTERN``."""
    return keep(read_table(spark, data_dir, "bios"), contains("name", NAME_PATTERN))


ATHLETES_MATCHING_PATTERN_SQL = f"SELECT * FROM bios WHERE {_NAME_PATTERN_FILTER}"


def athletes_without_vowels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return athletes whose name contains no unaccented Latin vowels."""
    return keep(read_table(spark, data_dir, "bios"), excludes_chars("name", VOWELS))


ATHLETES_WITHOUT_VOWELS_SQL = f"SELECT * FROM bios WHERE {_NO_VOWELS_FILTER}"


def athletes_without_common_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return athletes whose name contains none of the ``COMMON_LETTERS``."""
    return keep(
        read_table(spark, data_dir, "bios"), excludes_chars("name", COMMON_LETTERS)
    )


ATHLETES_WITHOUT_COMMON_LETTERS_SQL = (
    f"SELECT * FROM bios WHERE {_NO_COMMON_LETTERS_FILTER}"
)


def athletes_by_country_and_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return athletes matching ``COUNTRY_BUILD_PREDICATE``."""
    return query(read_table(spark, data_dir, "bios"), COUNTRY_BUILD_PREDICATE)


ATHLETES_BY_COUNTRY_AND_BUILD_SQL = f"SELECT * FROM bios WHERE {_COUNTRY_BUILD_FILTER}"


def athletes_by_first_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return athletes whose derived ``first_name`` column matches ``FIRST_NAME_PREDICATE``."""
    return query(_with_first_name(spark, data_dir), FIRST_NAME_PREDICATE)


ATHLETES_BY_FIRST_NAME_SQL = f"""
SELECT *, {FIRST_NAME_SQL} AS first_name FROM bios WHERE {_FIRST_NAME_FILTER}
"""


def screened_athletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all eight predefined filters in one scan, returning a row per (athlete, filter) match."""
    bios = _with_first_name(spark, data_dir)
    predicates = {
        "very_tall": is_very_tall(),
        "tall_heavy": is_tall_and_heavy(),
        "name_match": contains("name", NAME_PATTERN),
        "no_vowels": excludes_chars("name", VOWELS),
        "no_letters": excludes_chars("name", COMMON_LETTERS),
        "country_name": matches_country_name_and_height(),
        "country_build": parse_predicate(bios, COUNTRY_BUILD_PREDICATE),
        "first_name": parse_predicate(bios, FIRST_NAME_PREDICATE),
    }
    return select(screen(bios, predicates), "screen", ROW_ID, "name")


SCREENED_ATHLETES_SQL = f"""
SELECT 'very_tall' AS screen, row_id, name FROM bios WHERE {_VERY_TALL_FILTER}
UNION ALL SELECT 'tall_heavy', row_id, name FROM bios WHERE {_TALL_HEAVY_FILTER}
UNION ALL SELECT 'name_match', row_id, name FROM bios WHERE {_NAME_PATTERN_FILTER}
UNION ALL SELECT 'no_vowels', row_id, name FROM bios WHERE {_NO_VOWELS_FILTER}
UNION ALL SELECT 'no_letters', row_id, name FROM bios WHERE {_NO_COMMON_LETTERS_FILTER}
UNION ALL SELECT 'country_name', row_id, name FROM bios WHERE {_COUNTRY_NAME_FILTER}
UNION ALL SELECT 'country_build', row_id, name FROM bios WHERE {_COUNTRY_BUILD_FILTER}
UNION ALL SELECT 'first_name', row_id, name FROM bios WHERE {_FIRST_NAME_FILTER}
"""


def saved_filter_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the athletes matching each user-saved predicate, and flag invalid predicates."""
    bios = read_table(spark, data_dir, "bios")
    saved_filters = read_table(spark, data_dir, "saved_filters")
    counts = count_matches(bios, ROW_ID, saved_filters, "filter_text")
    return rename(drop(counts, "filter_text"), {"first_key": "first_row_id"})


def shorter_half(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort by descending height, then name, and return the second half with its original labels."""
    bios = read_table(spark, data_dir, "bios")
    source_order = RowOrder.measure(bios, ROW_ID)
    n_rows = source_order.n_rows
    height_order = RowOrder.measure(bios, [desc("height_cm"), "name", ROW_ID], n_rows)
    second_half = height_order.slice(
        source_order.number(bios, LABEL), n_rows // 2, n_rows, "sort_pos"
    )
    return present(second_half, "sort_pos", LABEL, ROW_ID, "name", "height_cm")


SHORTER_HALF_SQL = """
SELECT row_number() OVER (
           ORDER BY if(isnan(height_cm), NULL, height_cm) DESC NULLS LAST, name NULLS LAST, row_id
       ) - 1 AS sort_pos,
       row_number() OVER (ORDER BY row_id) - 1 AS row_label, row_id, name, height_cm
FROM bios QUALIFY sort_pos >= count(*) OVER () // 2
"""


def _with_first_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return assign(
        read_table(spark, data_dir, "bios"), {"first_name": rules.first_name()}
    )
