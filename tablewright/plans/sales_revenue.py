"""Sales revenue queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright import rules
from tablewright.catalog import ROW_ID, read_table
from tablewright.operators.columns import select
from tablewright.operators.ordering import desc
from tablewright.operators.positions import head
from tablewright.operators.profile import QUARTILES, describe_approx
from tablewright.plans.sales_columns import PRICED_SALES_SQL, priced_sales
from tablewright.rules import PRICE_SQL


def top_revenue_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten sales by revenue, breaking ties by coffee type, then row order."""
    sales = priced_sales(spark, data_dir)
    top_sales = head(sales, [desc("revenue"), "coffee_type", ROW_ID], 10, "sort_pos")
    return select(top_sales, "sort_pos", *sales.columns)


TOP_REVENUE_SALES_SQL = f"""
SELECT row_number() OVER (ORDER BY revenue DESC NULLS LAST, coffee_type NULLS LAST, row_id) - 1
       AS sort_pos, *
FROM ({PRICED_SALES_SQL}) QUALIFY sort_pos < 10
"""


def price_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each shop's revenue under flat and per-drink pricing, exact to the cent."""
    totals = (
        read_table(spark, data_dir, "coffee")
        .groupBy("shop_id")
        .agg(*rules.build_sales_aggregates())
    )
    flat_revenue = rules.compute_amount("total_units", rules.FLAT_PRICE)
    new_revenue = rules.total_revenue()
    return totals.select(
        "shop_id",
        "n_sales",
        "total_units",
        flat_revenue.cast("double").alias("flat_revenue"),
        new_revenue.cast("double").alias("new_revenue"),
        (new_revenue - flat_revenue).cast("double").alias("revenue_change"),
    )


PRICE_CHANGE_IMPACT_SQL = f"""
SELECT shop_id, count(*) AS n_sales, sum(units)::BIGINT AS total_units,
       sum(units * 4.99)::DOUBLE AS flat_revenue, sum(units * price)::DOUBLE AS new_revenue,
       sum(units * (price - 4.99))::DOUBLE AS revenue_change
FROM (SELECT shop_id, coalesce(units_sold, 0) AS units, {PRICE_SQL} AS price FROM coffee)
GROUP BY shop_id
"""


def revenue_quartiles_by_shop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quartiles of revenue per sale for each shop, rounded to the cent.

    Each task builds a quantile sketch of its own rows, so even the largest shop needs only one
    sketch per task.
    """
    sales = priced_sales(spark, data_dir)
    summary = describe_approx(sales, ["revenue"], by=["shop_id"], rank_error=0.002)
    return summary.select(
        "shop_id", "n", *(F.round(name, 2).alias(name) for name in QUARTILES)
    )
