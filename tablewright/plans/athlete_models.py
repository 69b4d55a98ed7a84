"""Thresholds, clusters and imputed values fitted to athlete heights and weights."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright import rules
from tablewright.catalog import ROW_ID, read_table
from tablewright.functions.classify import band
from tablewright.functions.missing import finite_or_null, nan_to_null
from tablewright.operators.learning import fit_classes, fit_line
from tablewright.operators.outliers import trim_outliers
from tablewright.operators.quantiles import cut_points

# Bounds are inclusive. Values outside them use different units or are data errors.
VALID_HEIGHT_RANGE_CM = (120, 230)
VALID_WEIGHT_RANGE_KG = (30, 200)


def equal_height_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin athletes by height into three quantile bands of roughly equal size."""
    bios = read_table(spark, data_dir, "bios")
    thresholds = cut_points(bios, "height_cm", len(rules.HEIGHT_LABELS))
    low, high = thresholds or (None, None)
    label = band("height_cm", thresholds, rules.HEIGHT_LABELS) if thresholds else None
    return bios.select(
        ROW_ID,
        F.lit(low).cast("double").alias("low_limit"),
        F.lit(high).cast("double").alias("high_limit"),
        F.when(finite_or_null("height_cm").isNotNull(), label)
        .cast("string")
        .alias("height_category"),
    )


EQUAL_HEIGHT_BANDS_SQL = """
WITH ranked AS (
    SELECT height_cm, row_number() OVER (ORDER BY height_cm) - 1 AS place, count(*) OVER () AS n
    FROM bios WHERE isfinite(height_cm)
), limited AS (
    SELECT row_id, height_cm,
           (SELECT height_cm FROM ranked WHERE place = n // 3) AS low_limit,
           (SELECT height_cm FROM ranked WHERE place = 2 * n // 3) AS high_limit
    FROM bios
)
SELECT row_id, low_limit, high_limit,
       CASE WHEN NOT coalesce(isfinite(height_cm), false) THEN NULL
            WHEN height_cm < low_limit THEN 'Short'
            WHEN height_cm < high_limit THEN 'Average' ELSE 'Tall' END AS height_category
FROM limited
"""


def measure_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the height and weight outliers removed by iterative 3-sigma clipping."""
    return trim_outliers(read_table(spark, data_dir, "bios"), rules.MEASURES, ROW_ID)


def filled_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify athletes with a valid height, imputing missing weights by regression on height.

    Without imputation, every athlete with a missing weight falls into the heaviest class.
    """
    athletes = read_table(spark, data_dir, "bios").where(
        F.col("height_cm").between(*VALID_HEIGHT_RANGE_CM)
    )
    training_df = athletes.where(F.col("weight_kg").between(*VALID_WEIGHT_RANGE_KG))
    predicted = fit_line(training_df, "height_cm", "weight_kg").predict("height_cm")
    weight = nan_to_null(athletes, "weight_kg")
    return athletes.select(
        ROW_ID,
        "height_cm",
        weight.isNull().alias("was_filled"),
        predicted.alias("predicted_kg"),
        F.coalesce(weight, predicted).alias("filled_kg"),
    ).withColumn("category", rules.category(weight="filled_kg"))


def learned_body_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign athletes with valid measurements to three k-means clusters, numbered lightest first."""
    is_valid = F.col("height_cm").between(*VALID_HEIGHT_RANGE_CM)
    is_valid &= F.col("weight_kg").between(*VALID_WEIGHT_RANGE_KG)
    athletes = read_table(spark, data_dir, "bios").where(is_valid)
    model = fit_classes(
        athletes, ["weight_kg", "height_cm"], len(rules.CLASS_LABELS), ROW_ID
    )
    centroid_columns = {
        "centre_cm": model.centre("class_no", "height_cm"),
        "centre_kg": model.centre("class_no", "weight_kg"),
    }
    clustered = athletes.select(
        ROW_ID, *rules.MEASURES, model.nearest().alias("class_no")
    )
    return clustered.withColumns(centroid_columns)
