"""Classifying athletes by height and weight using fixed thresholds."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright import rules
from tablewright.catalog import ROW_ID, read_table
from tablewright.functions.callbacks import apply_row, apply_value
from tablewright.functions.dates import year
from tablewright.functions.masks import any_of
from tablewright.functions.missing import nan_to_null
from tablewright.operators.columns import assign, select
from tablewright.rules import (
    BIRTH_DATETIME_SQL,
    CATEGORY_SQL,
    CLASS_LABELS,
    CLASS_LIMITS,
    HEIGHT_CATEGORY_SQL,
    HEIGHT_LABELS,
    HEIGHT_LIMITS,
    MEASURES,
)

UNKNOWN = "Unknown"
UNMATCHED = "Unmatched"

_MISSING_HEIGHT_SQL = "coalesce(isnan(height_cm), true)"
_MISSING_MEASUREMENT_SQL = (
    f"({_MISSING_HEIGHT_SQL} OR coalesce(isnan(weight_kg), true))"
)


def height_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each athlete's height band."""
    band = rules.height_category().alias("height_category")
    return read_table(spark, data_dir, "bios").select(ROW_ID, "name", band)


HEIGHT_BANDS_SQL = (
    f"SELECT row_id, name, {HEIGHT_CATEGORY_SQL} AS height_category FROM bios"
)


def weight_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each athlete's weight class."""
    weight_class = rules.category().alias("category")
    return read_table(spark, data_dir, "bios").select(ROW_ID, "name", weight_class)


WEIGHT_CLASSES_SQL = f"SELECT row_id, name, {CATEGORY_SQL} AS category FROM bios"


def height_bands_by_callback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each athlete's height band by applying a Python callback to the height."""

    def classify_height(height: float) -> str:
        matching_labels = (
            label
            for limit, label in zip(HEIGHT_LIMITS, HEIGHT_LABELS)
            if height < limit
        )
        return next(matching_labels, HEIGHT_LABELS[-1])

    band = apply_value("height_cm", classify_height, "string").alias("height_category")
    return read_table(spark, data_dir, "bios").select(ROW_ID, "name", band)


HEIGHT_BANDS_BY_CALLBACK_SQL = HEIGHT_BANDS_SQL


def weight_classes_by_callback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each athlete's weight class by applying a Python callback to the row."""

    def classify_athlete(athlete: Mapping[str, float]) -> str:
        for (height_limit, weight_limit), label in zip(CLASS_LIMITS, CLASS_LABELS):
            if (
                athlete["height_cm"] < height_limit
                and athlete["weight_kg"] < weight_limit
            ):
                return label
        return CLASS_LABELS[-1]

    weight_class = apply_row(MEASURES, classify_athlete, "string").alias("category")
    return read_table(spark, data_dir, "bios").select(ROW_ID, "name", weight_class)


WEIGHT_CLASSES_BY_CALLBACK_SQL = WEIGHT_CLASSES_SQL


def classes_with_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return height band and weight class, using ``UNKNOWN`` for missing measurements.

    Without this label, those athletes would fall into the last category and inflate it.
    """
    classified_df = assign(
        read_table(spark, data_dir, "bios"), rules.build_category_columns(UNKNOWN)
    )
    return select(classified_df, ROW_ID, "height_category", "category")


CLASSES_WITH_UNKNOWN_SQL = f"""
SELECT row_id,
       CASE WHEN {_MISSING_HEIGHT_SQL} THEN 'Unknown' ELSE {HEIGHT_CATEGORY_SQL} END AS height_category,
       CASE WHEN {_MISSING_MEASUREMENT_SQL} THEN 'Unknown' ELSE {CATEGORY_SQL} END AS category
FROM bios
"""


def class_counts_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all athletes and those missing a measurement, per birth year, band and class."""
    bios_df = read_table(spark, data_dir, "bios")
    group_cols = {
        "born_year": year(rules.birth_datetime()),
        **rules.build_category_columns(),
    }
    has_missing_measurement = any_of(
        nan_to_null(bios_df, name).isNull() for name in MEASURES
    )
    return (
        assign(bios_df, group_cols)
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(has_missing_measurement).alias("n_unmeasured"),
        )
    )


CLASS_COUNTS_BY_YEAR_SQL = f"""
SELECT year({BIRTH_DATETIME_SQL})::INTEGER AS born_year, {HEIGHT_CATEGORY_SQL} AS height_category,
       {CATEGORY_SQL} AS category, count(*) AS n_rows,
       count(*) FILTER ({_MISSING_MEASUREMENT_SQL}) AS n_unmeasured
FROM bios GROUP BY ALL
"""


def results_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count starts, athletes and medals per discipline and weight class.

    Athletes are classified by their last biography row, or as ``UNMATCHED`` if they have none.
    Both sides are pre-aggregated by athlete to avoid skew on the join key.
    """
    result_counts_df = (
        read_table(spark, data_dir, "results")
        .groupBy("athlete_id", "discipline")
        .agg(F.count("*").alias("n_starts"), F.count("medal").alias("n_medals"))
    )
    athletes_df = (
        read_table(spark, data_dir, "bios")
        .groupBy("athlete_id")
        .agg(*(F.max_by(name, ROW_ID).alias(name) for name in MEASURES))
        .select("athlete_id", rules.category().alias("category"))
    )
    return (
        result_counts_df.join(athletes_df, "athlete_id", "left")
        .fillna(UNMATCHED, ["category"])
        .groupBy("discipline", "category")
        .agg(
            F.sum("n_starts").alias("n_starts"),
            F.count("athlete_id").alias("n_athletes"),
            F.sum("n_medals").alias("n_medals"),
        )
    )


RESULTS_BY_CATEGORY_SQL = f"""
SELECT discipline, coalesce(class, 'Unmatched') AS category, count(*) AS n_starts,
       count(DISTINCT athlete_id) AS n_athletes, count(medal) AS n_medals
FROM results LEFT JOIN (
    SELECT athlete_id, arg_max({CATEGORY_SQL}, row_id) AS class FROM bios GROUP BY athlete_id
) USING (athlete_id)
GROUP BY ALL
"""
