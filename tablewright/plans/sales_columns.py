"""Queries that select, derive, drop and rename columns of the sales table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright import rules
from tablewright.catalog import ROW_ID, read_table
from tablewright.cluster import broadcast_if_small
from tablewright.operators.columns import LABEL, POS, assign, drop, rename, select
from tablewright.rules import PRICE_SQL
from tablewright.sources.literal import from_rows

# Price by coffee type, in menu order.
MENU = {
    rules.ESPRESSO: rules.ESPRESSO_PRICE,
    "Americano": rules.OTHER_PRICE,
    "Cappuccino": rules.OTHER_PRICE,
    "Flat White": rules.OTHER_PRICE,
    "Latte": rules.OTHER_PRICE,
}


def sale_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the raw day name of each sale."""
    return select(read_table(spark, data_dir, "coffee"), "day_name")


SALE_DAYS_SQL = "SELECT day_name FROM coffee"


def flat_priced_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the legacy flat price to each sale, regardless of coffee type."""
    return assign(read_table(spark, data_dir, "coffee"), {"price": rules.FLAT_PRICE})


FLAT_PRICED_SALES_SQL = "SELECT *, 4.99::DOUBLE AS price FROM coffee"


def priced_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add price and revenue to each sale based on its coffee type."""
    return assign(read_table(spark, data_dir, "coffee"), rules.build_pricing_columns())


PRICED_SALES_SQL = f"""
SELECT *, {PRICE_SQL}::DOUBLE AS price, units_sold * {PRICE_SQL}::DOUBLE AS revenue FROM coffee
"""


def repriced_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue at the flat price, then overwrite ``price`` with the coffee type's price."""
    flat_revenue = F.col("units_sold") * F.col("price")
    with_flat_revenue = assign(
        flat_priced_sales(spark, data_dir), {"flat_revenue": flat_revenue}
    )
    return assign(with_flat_revenue, {"price": rules.price()})


REPRICED_SALES_SQL = f"""
SELECT *, {PRICE_SQL}::DOUBLE AS price, units_sold * 4.99::DOUBLE AS flat_revenue FROM coffee
"""


def sale_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's coffee type and the ``new_price`` derived from it."""
    sales = select(read_table(spark, data_dir, "coffee"), ROW_ID, "coffee_type")
    return assign(sales, {"new_price": rules.price()})


SALE_PRICES_SQL = (
    f"SELECT row_id, coffee_type, {PRICE_SQL}::DOUBLE AS new_price FROM coffee"
)


def sale_revenues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the units sold, price and revenue of each sale."""
    return select(
        priced_sales(spark, data_dir), ROW_ID, "units_sold", "price", "revenue"
    )


SALE_REVENUES_SQL = (
    f"SELECT row_id, units_sold, price, revenue FROM ({PRICED_SALES_SQL})"
)


def sales_without_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sales without the ``shop_id`` and ``sold_at`` columns."""
    return drop(read_table(spark, data_dir, "coffee"), "shop_id", "sold_at")


SALES_WITHOUT_ORIGIN_SQL = (
    "SELECT row_id, day_name, coffee_type, units_sold FROM coffee"
)


def adopted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's coffee type and price, with ``new_price`` renamed to ``price``."""
    return rename(sale_prices(spark, data_dir), {"new_price": "price"})


ADOPTED_PRICES_SQL = (
    f"SELECT row_id, coffee_type, {PRICE_SQL}::DOUBLE AS price FROM coffee"
)


def sales_against_menu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join sales to their menu line and price. Nulls indicate misspelled coffee types."""
    menu = from_rows(
        spark, [[price] for price in MENU.values()], ["menu_price"], labels=list(MENU)
    )
    menu = rename(menu, {LABEL: "coffee_type", POS: "menu_line"})
    sales = read_table(spark, data_dir, "coffee")
    joined = sales.join(broadcast_if_small(menu), "coffee_type", "left")
    return select(joined, ROW_ID, "coffee_type", "menu_line", "menu_price")


SALES_AGAINST_MENU_SQL = """
SELECT row_id, coffee_type, menu_line::BIGINT AS menu_line, menu_price::DOUBLE AS menu_price
FROM coffee LEFT JOIN (
    VALUES (0, 'Espresso', 3.50), (1, 'Americano', 4.89), (2, 'Cappuccino', 4.89),
           (3, 'Flat White', 4.89), (4, 'Latte', 4.89)
) menu(menu_line, coffee_type, menu_price) USING (coffee_type)
"""
