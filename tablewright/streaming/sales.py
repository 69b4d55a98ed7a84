"""Streaming jobs for coffee sales. Results are independent of arrival order, batching and restarts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright import rules
from tablewright.catalog import (
    COFFEE_FEED,
    ROW_ID,
    SALE_COLUMNS,
    SALE_COLUMN_MAPPING,
    read_table,
)
from tablewright.operators.columns import assign, rename
from tablewright.operators.edits import LAST_EDIT
from tablewright.operators.ranges import RANGE, KeyRanges
from tablewright.rules import LATEST_EDITS_SQL, PRICE_SQL, SALE_EDITS
from tablewright.sources.feeds import RECORD_KEY_COLUMNS
from tablewright.sources.quarantine import QUARANTINE
from tablewright.streaming.merged_table import BUCKET, MergedTable
from tablewright.streaming.runner import AVAILABLE_NOW, Pace, StreamJob

_IS_EDIT = "is_edit"


def price_arriving_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest and price incoming coffee sales. Each record is stored or quarantined exactly once."""
    job = StreamJob(spark, data_dir, output_dir, "priced_sales", pace)
    sales_df = rename(
        COFFEE_FEED.check(job.deliveries(COFFEE_FEED)), SALE_COLUMN_MAPPING
    )
    return job.append(
        assign(sales_df, rules.build_pricing_columns()), RECORD_KEY_COLUMNS
    ).records


def daily_revenue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally aggregate sales count, units and revenue per shop and day.

    Sales arrive weeks late, so no watermark could finalize a day and a streaming aggregation would
    have unbounded state. Instead, each batch is aggregated separately and merged into the table,
    which is partitioned by month. A late-arriving sale rewrites only its own month.
    """
    job = StreamJob(spark, data_dir, output_dir, "daily_revenue", pace)
    sales_df = job.table("coffee")
    totals = MergedTable(
        job.output(),
        _aggregate_daily_totals(sales_df).schema,
        _merge_totals,
        _with_month_bucket,
    )
    job.for_each_batch(
        sales_df,
        lambda batch_df, batch_id: totals.add(
            _aggregate_daily_totals(batch_df), batch_id
        ),
    )
    revenue = rules.total_revenue().cast("double").alias("revenue")
    return job.finish(totals).select(
        "shop_id", "sale_date", "n_sales", "total_units", revenue
    )


DAILY_REVENUE_SQL = f"""
SELECT shop_id, sold_at::DATE AS sale_date, count(*) AS n_sales,
       sum(coalesce(units_sold, 0))::BIGINT AS total_units,
       sum(coalesce(units_sold, 0) * {PRICE_SQL})::DOUBLE AS revenue
FROM coffee GROUP BY ALL
"""


def current_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert a stream of possibly late or duplicate edits into a copy of the sales table.

    Each stored sale tracks its latest edit, so an older, out-of-order edit cannot overwrite it.
    Edits without a row label are quarantined. The copy is range-partitioned by ``row_id``, and an
    incremental run rewrites only the affected ranges.
    """
    job = StreamJob(spark, data_dir, output_dir, "current_sales", pace)
    edits_df = job.table("coffee_edits")
    null_order_columns = {
        name: F.lit(None).cast(edits_df.schema[name].dataType)
        for name in SALE_EDITS.order
    }
    sales_df = assign(
        read_table(spark, data_dir, "coffee"), {**null_order_columns, _IS_EDIT: False}
    )
    bounds = job.layout(lambda: KeyRanges.sample(sales_df, ROW_ID).bounds)
    ranges = KeyRanges.restore(sales_df, ROW_ID, bounds)

    def with_range_bucket(rows: DataFrame) -> DataFrame:
        return ranges.assign(rows).withColumnRenamed(RANGE, BUCKET)

    target = MergedTable(job.output(), sales_df.schema, _apply_edits, with_range_bucket)
    quarantine = MergedTable(
        job.output(QUARANTINE), SALE_EDITS.rejects(edits_df).schema
    )
    target.start_from(sales_df)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        quarantine.add(SALE_EDITS.rejects(batch_df), batch_id)
        latest_edits_df = SALE_EDITS.condense(batch_df).select(ROW_ID, f"{LAST_EDIT}.*")
        target.add(assign(latest_edits_df, {_IS_EDIT: True}), batch_id)

    job.for_each_batch(edits_df, upsert_batch)
    return job.finish(target).select(
        *SALE_COLUMNS, F.col("edit_id").alias("last_edit_id")
    )


CURRENT_SALES_SQL = f"""
SELECT row_id, day_name, coffee_type,
       CASE WHEN edit_id IS NULL THEN coffee.units_sold ELSE edit.units_sold END AS units_sold,
       shop_id, sold_at, edit_id AS last_edit_id
FROM coffee FULL JOIN ({LATEST_EDITS_SQL}) edit USING (row_id)
"""


def _aggregate_daily_totals(sales_df: DataFrame) -> DataFrame:
    sale_date = F.col("sold_at").cast("date").alias("sale_date")
    return sales_df.groupBy("shop_id", sale_date).agg(*rules.build_sales_aggregates())


def _with_month_bucket(totals: DataFrame) -> DataFrame:
    year_month = F.year("sale_date") * 100 + F.month("sale_date")
    return totals.withColumn(BUCKET, F.zeroifnull(year_month))


def _merge_totals(totals: DataFrame) -> DataFrame:
    group_keys = ["shop_id", "sale_date"]
    return totals.groupBy(group_keys).agg(
        *(F.sum(c).alias(c) for c in totals.columns if c not in group_keys)
    )


def _apply_edits(rows: DataFrame) -> DataFrame:
    """Upsert edits into stored sales. An edit with no matching sale stays flagged as an edit."""
    sales_df = rows.where(~F.col(_IS_EDIT))
    edits_df = rows.where(F.col("edit_id").isNotNull())
    merged_df = SALE_EDITS.upsert(sales_df, edits_df)
    order_columns = {name: F.col(LAST_EDIT)[name] for name in SALE_EDITS.order}
    return assign(merged_df, order_columns).fillna(True, [_IS_EDIT]).drop(LAST_EDIT)
