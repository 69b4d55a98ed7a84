"""Streaming jobs for athlete data. Results are independent of arrival order, batching and restarts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright import rules
from tablewright.catalog import ROW_ID, WORKBOOK_FEED
from tablewright.cluster import broadcast_if_small, get_task_slots
from tablewright.functions.dates import year
from tablewright.operators.columns import assign
from tablewright.operators.profile import compute_summary_stats
from tablewright.rules import (
    BIRTH_DATETIME_SQL,
    CATEGORY_SQL,
    FIRST_NAME_SQL,
    HEIGHT_CATEGORY_SQL,
)
from tablewright.sources.feeds import RECORD_KEY_COLUMNS
from tablewright.sources.quarantine import ERROR_COLUMNS, QUARANTINE, REASON
from tablewright.streaming.merged_table import BUCKET, MergedTable
from tablewright.streaming.runner import AVAILABLE_NOW, Pace, StreamJob


def enrich_arriving_bios(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Add first name, birth date and categories to incoming bios, quarantining invalid dates."""
    job = StreamJob(spark, data_dir, output_dir, "enriched_bios", pace)
    birth_datetime = rules.birth_datetime()
    derived_columns = {
        "first_name": rules.first_name(),
        "birth_datetime": birth_datetime,
        "born_year": year(birth_datetime),
        **rules.build_category_columns(),
    }
    validated_df = assign(job.table("bios"), derived_columns).select(
        ROW_ID, *derived_columns, rules.validate_birth_date()
    )
    return job.append(validated_df, [ROW_ID]).records


ENRICH_ARRIVING_BIOS_SQL = f"""
SELECT row_id, {FIRST_NAME_SQL} AS first_name, {BIRTH_DATETIME_SQL} AS birth_datetime,
       year(birth_datetime)::INTEGER AS born_year, {HEIGHT_CATEGORY_SQL} AS height_category,
       {CATEGORY_SQL} AS category
FROM bios WHERE coalesce(born_date, '') = '' OR birth_datetime IS NOT NULL
"""


def running_profile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the running count, mean, standard deviation, min and max of height and weight.

    The streaming state is a single row of statistical moments, regardless of input size.
    """
    job = StreamJob(spark, data_dir, output_dir, "running_profile", pace)
    bios_df, output = job.table("bios"), job.output()
    profile_df = compute_summary_stats(bios_df, rules.MEASURES)
    job.for_each_batch(
        profile_df, lambda batch_df, _: output.replace(batch_df), "complete"
    )
    if not output.state():
        return compute_summary_stats(
            spark.createDataFrame([], bios_df.schema), rules.MEASURES
        )
    return output.read_parquet()


RUNNING_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) AS n_rows, count(v) AS n, avg(v) AS mean,
           stddev_samp(v) AS std, min(v) AS min, max(v) AS max
    FROM (SELECT CASE WHEN isfinite({name}) THEN {name} END AS v FROM bios)
    """ for name in rules.MEASURES)


def current_workbook_results(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest workbooks as they arrive, keeping only the latest version of each file name.

    The latest version is the readable workbook with the highest ``file_id``, even if it arrived
    first or has no records. Invalid workbooks are quarantined and replace nothing. The table is
    hash-bucketed by file name, with two buckets per task slot available on the first run, so a
    workbook rewrites only its own bucket.
    """
    job = StreamJob(spark, data_dir, output_dir, "workbook_results", pace)
    # Each file gets a marker row with a null record_no, so an empty file can replace a non-empty one.
    validated_df = WORKBOOK_FEED.check(
        job.deliveries(WORKBOOK_FEED), "file_name", list_files=True
    )
    n_buckets = job.layout(lambda: 2 * get_task_slots(spark))

    def with_file_name_bucket(rows: DataFrame) -> DataFrame:
        return rows.withColumn(
            BUCKET, F.pmod(F.xxhash64("file_name"), F.lit(n_buckets))
        )

    results = MergedTable(
        job.output(),
        _get_valid_records(validated_df).schema,
        _filter_latest_file_versions,
        with_file_name_bucket,
    )
    quarantine = MergedTable(
        job.output(QUARANTINE), _get_rejected_records(validated_df).schema
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            quarantine.add(_get_rejected_records(batch_df), batch_id)
            results.add(
                _filter_latest_file_versions(_get_valid_records(batch_df)), batch_id
            )
        finally:
            batch_df.unpersist()

    job.for_each_batch(validated_df, process_batch)
    return job.finish(results).where(F.col("record_no").isNotNull())


def _get_valid_records(validated_df: DataFrame) -> DataFrame:
    return validated_df.where(F.col(REASON).isNull()).drop(*ERROR_COLUMNS)


def _get_rejected_records(validated_df: DataFrame) -> DataFrame:
    return validated_df.where(F.col(REASON).isNotNull()).select(
        "file_name", *RECORD_KEY_COLUMNS, *ERROR_COLUMNS
    )


def _filter_latest_file_versions(rows: DataFrame) -> DataFrame:
    """Drop rows of superseded files, which are identified from marker rows and are usually few."""
    files_df = rows.where(F.col("record_no").isNull()).select("file_name", "file_id")
    latest_df = files_df.groupBy("file_name").agg(F.max("file_id").alias("file_id"))
    superseded_df = files_df.join(latest_df, "file_id", "anti").select(
        F.col("file_id").alias("replaced_id")
    )
    is_superseded = F.col("file_id") == F.col("replaced_id")
    return rows.join(broadcast_if_small(superseded_df), is_superseded, "anti")
