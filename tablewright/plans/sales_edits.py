"""Bulk sales lookups and upserts, supplied as large tables and keyed by ``row_id``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright import rules
from tablewright.catalog import ROW_ID, SALE_COLUMNS, read_table
from tablewright.operators.columns import present, select
from tablewright.operators.edits import LAST_EDIT
from tablewright.operators.labels import FOUND, look_up
from tablewright.operators.positions import RowOrder
from tablewright.operators.prefilter import bloom_prefilter
from tablewright.plans.run import Run
from tablewright.rules import LATEST_EDITS_SQL, PRICE_SQL, SALE_EDITS


def requested_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up sales in request order. Unmatched keys are flagged instead of raising an error."""
    requests = read_table(spark, data_dir, "coffee_lookups")
    lookup_results = look_up(
        requests, read_table(spark, data_dir, "coffee"), ROW_ID, "request_id"
    )
    numbered = RowOrder.measure(requests, "request_id").number(
        lookup_results, "out_pos"
    )
    return select(numbered, "out_pos", "request_id", FOUND, *SALE_COLUMNS)


REQUESTED_SALES_SQL = """
SELECT row_number() OVER (ORDER BY request_id) - 1 AS out_pos, request_id,
       coffee.row_id IS NOT NULL AS found, requests.row_id, coffee.* EXCLUDE (row_id)
FROM coffee_lookups requests LEFT JOIN coffee ON requests.row_id = coffee.row_id
"""


def merge_edits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the edit log into the sales, write the result to ``merged_sales`` and return it.

    Edits with a null key are quarantined. The inputs are not modified, and a rerun overwrites
    both outputs.
    """
    run = Run.start(spark, data_dir, output_dir)
    sales = run.table("coffee")
    edits = run.table("coffee_edits")
    run.save("rejected_edits", lambda: SALE_EDITS.rejects(edits))
    return run.save("merged_sales", lambda: present(SALE_EDITS.merge(sales, edits)))


MERGE_EDITS_SQL = f"""
WITH first_edits AS (
    SELECT row_id, edited_at AS first_at, edit_id AS first_id
    FROM coffee_edits ANTI JOIN coffee USING (row_id)
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY edited_at, edit_id) = 1
)
SELECT row_number() OVER (ORDER BY first_at NULLS FIRST, first_id, row_id) - 1 AS pos,
       row_id, day_name, coffee_type,
       CASE WHEN edit_id IS NULL THEN coffee.units_sold ELSE edit.units_sold END AS units_sold,
       shop_id, sold_at,
       CASE WHEN first_id IS NOT NULL THEN 'appended' WHEN edit_id IS NULL THEN 'kept'
            ELSE 'updated' END AS outcome
FROM coffee FULL JOIN ({LATEST_EDITS_SQL}) edit USING (row_id) LEFT JOIN first_edits USING (row_id)
"""


def corrected_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue delta of each sale the edit log inserts or updates, excluding no-ops."""
    edit_log = read_table(spark, data_dir, "coffee_edits")
    latest_edits = SALE_EDITS.condense(edit_log)
    sales = read_table(spark, data_dir, "coffee").withColumn("is_known", F.lit(True))
    is_new = F.col("is_known").isNull()
    price = rules.price()
    old_units = F.col("units_sold")
    new_units = F.col(LAST_EDIT)["units_sold"]
    # Cast to decimal to avoid overflow: the difference of two 64-bit integers may need 65 bits.
    units_delta = F.zeroifnull(new_units).cast("decimal(20)") - F.zeroifnull(old_units)
    return (
        latest_edits.join(bloom_prefilter(sales, edit_log, ROW_ID), ROW_ID, "left")
        .where(is_new | ~old_units.eqNullSafe(new_units))
        .select(
            ROW_ID,
            is_new.alias("is_new"),
            "coffee_type",
            old_units.alias("old_units"),
            new_units.alias("new_units"),
            price.alias("price"),
            (units_delta * price).alias("revenue_change"),
        )
    )


CORRECTED_REVENUE_SQL = f"""
SELECT edit.row_id, coffee.row_id IS NULL AS is_new, coffee_type, coffee.units_sold AS old_units,
       edit.units_sold AS new_units, {PRICE_SQL}::DOUBLE AS price,
       (coalesce(new_units, 0)::HUGEINT - coalesce(old_units, 0)) * price AS revenue_change
FROM ({LATEST_EDITS_SQL}) edit LEFT JOIN coffee ON edit.row_id = coffee.row_id
WHERE is_new OR old_units IS DISTINCT FROM new_units
"""
