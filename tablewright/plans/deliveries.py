"""Record parsing, schema inference and data quality reports for feed files."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.catalog import COFFEE_FEED, CSV_FEEDS, WORKBOOK_FEED, read_feed
from tablewright.cluster import materialize
from tablewright.operators.columns import LABEL, present
from tablewright.operators.labels import default_labels
from tablewright.plans.run import Run
from tablewright.sources.feeds import RECORD_KEY_COLUMNS, Feed
from tablewright.sources.inference import (
    infer_feed_schema,
    infer_file_schemas,
    load_with_inferred_schema,
)
from tablewright.sources.quarantine import REASON


def delivered_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid records directly from the coffee files, keeping the source column names."""
    return COFFEE_FEED.records(read_feed(spark, data_dir, COFFEE_FEED))


def delivered_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid records directly from each workbook's ``results`` sheet."""
    return WORKBOOK_FEED.records(read_feed(spark, data_dir, WORKBOOK_FEED))


def numbered_delivered_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid coffee records with sequential zero-based row labels in file order."""
    sales = materialize(delivered_sales(spark, data_dir))
    return present(default_labels(sales, RECORD_KEY_COLUMNS), LABEL, *sales.columns)


def csv_feed_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV feed's merged schema, giving each column a type that fits all its values."""
    return _union_csv_feed_reports(
        spark, data_dir, lambda feed, files: infer_feed_schema(files, feed.file_format)
    )


def csv_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV file's schema separately to expose schema drift."""
    return _union_csv_feed_reports(
        spark, data_dir, lambda feed, files: infer_file_schemas(files, feed.file_format)
    )


def csv_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write rejected CSV files and records, with their rejection reasons, to ``csv_rejects``."""
    run = Run.start(spark, data_dir, output_dir)
    return run.save(
        "csv_rejects", lambda: _union_csv_feed_reports(spark, data_dir, Feed.rejects)
    )


def workbook_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each workbook's status, sheet count, and valid and invalid record counts.

    The status is ``ok`` or the reason the workbook cannot be loaded.
    """
    files = read_feed(spark, data_dir, WORKBOOK_FEED)
    is_record = F.col("record_no").isNotNull()
    reason = F.col(REASON)
    return (
        WORKBOOK_FEED.check(files, "file_name", "n_sheets", list_files=True)
        .withColumn("status", F.coalesce(F.when(~is_record, reason), F.lit("ok")))
        .groupBy("file_id", "file_name", "status", "n_sheets")
        .agg(
            F.count_if(is_record & reason.isNull()).alias("n_good"),
            F.count_if(is_record & reason.isNotNull()).alias("n_bad"),
        )
    )


def inferred_workbook_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all columns of the ``results`` sheets, inferring their types from the cell values.

    Nothing is rejected: a column with mixed text and numeric values becomes a string column.
    """
    return load_with_inferred_schema(
        read_feed(spark, data_dir, WORKBOOK_FEED), WORKBOOK_FEED.file_format
    )


def _union_csv_feed_reports(
    spark: SparkSession,
    data_dir: str,
    build_report: Callable[[Feed, DataFrame], DataFrame],
) -> DataFrame:
    reports = [
        build_report(feed, read_feed(spark, data_dir, feed)).select(
            F.lit(feed.name).alias("feed"), "*"
        )
        for feed in CSV_FEEDS
    ]
    return reduce(DataFrame.unionByName, reports)
