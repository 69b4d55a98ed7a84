"""Position-based and label-based indexing of sales.

A sale's position is its rank by ``row_id``. Its label is either its position (the default) or its day.
"""

from pyspark.sql import DataFrame, SparkSession

from tablewright.catalog import ROW_ID, ROW_ORDER, SALE_COLUMNS, read_table
from tablewright.functions.masks import compare
from tablewright.operators import labels
from tablewright.operators.columns import LABEL, POS, drop, present, select_ordinals
from tablewright.operators.labels import REQUEST_NO
from tablewright.operators.positions import head, keep_renumbered, slice_rows
from tablewright.rules import ESPRESSO

_ROW_POSITION_SQL = "row_number() OVER (ORDER BY row_id) - 1"
_NUMBERED_SALES_SQL = f"(SELECT {_ROW_POSITION_SQL} AS pos, * FROM coffee)"
_LABELLED_SALES_SQL = f"(SELECT {_ROW_POSITION_SQL} AS row_label, * FROM coffee)"


def first_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five sales."""
    return present(
        head(read_table(spark, data_dir, "coffee"), ROW_ORDER), POS, *SALE_COLUMNS
    )


FIRST_SALES_SQL = f"SELECT * FROM {_NUMBERED_SALES_SQL} WHERE pos < 5"


def sales_labelled_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sales labelled by day, retaining the ``day_name`` column."""
    return present(_read_sales_labelled_by_day(spark, data_dir), LABEL, *SALE_COLUMNS)


SALES_LABELLED_BY_DAY_SQL = "SELECT day_name AS row_label, * FROM coffee"


def day_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day label of each sale, with its row position in ``pos``."""
    return present(
        labels.list_labels(
            _read_sales_labelled_by_day(spark, data_dir), ROW_ORDER, ROW_ID
        )
    )


DAY_LABELS_SQL = f"SELECT pos, row_id, day_name AS row_label FROM {_NUMBERED_SALES_SQL}"


def sales_at_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales with default labels 0, 3 and 4. Fails if any label is missing."""
    matched_df = labels.fetch_positions(
        read_table(spark, data_dir, "coffee"), ROW_ORDER, [0, 3, 4]
    )
    return present(matched_df, REQUEST_NO, LABEL, *SALE_COLUMNS)


SALES_AT_LABELS_SQL = f"""
SELECT * FROM (VALUES (0, 0::BIGINT), (1, 3), (2, 4)) requests(request_no, row_label)
JOIN {_LABELLED_SALES_SQL} USING (row_label)
"""


def sales_of_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales for Sunday, Monday and Sunday again, numbered in request order."""
    days = ["Sunday", "Monday", "Sunday"]
    numbered_df = labels.fetch_labels_in_order(
        _read_sales_labelled_by_day(spark, data_dir), days, ROW_ID, "out_pos"
    )
    return present(numbered_df, "out_pos", REQUEST_NO, *SALE_COLUMNS)


SALES_OF_DAYS_SQL = """
SELECT row_number() OVER (ORDER BY request_no, row_id) - 1 AS out_pos, request_no, coffee.*
FROM (VALUES (0, 'Sunday'), (1, 'Monday'), (2, 'Sunday')) requests(request_no, wanted)
JOIN coffee ON day_name = wanted
"""


def sales_in_label_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales with default labels 5 to 12, inclusive."""
    sliced_df = labels.slice_default_labels(
        read_table(spark, data_dir, "coffee"), ROW_ORDER, 5, 12
    )
    return present(sliced_df, LABEL, *SALE_COLUMNS)


SALES_IN_LABEL_RANGE_SQL = (
    f"SELECT * FROM {_LABELLED_SALES_SQL} WHERE row_label BETWEEN 5 AND 12"
)


def sales_in_day_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows from the first Tuesday sale through the last Friday sale, with positions.

    Fails if either day is missing from the table.
    """
    sliced_df = labels.slice_labels_in_order(
        _read_sales_labelled_by_day(spark, data_dir), "Tuesday", "Friday", ROW_ORDER
    )
    return present(sliced_df, POS, LABEL, *SALE_COLUMNS)


SALES_IN_DAY_RANGE_SQL = f"""
SELECT pos, day_name AS row_label, * EXCLUDE (pos) FROM {_NUMBERED_SALES_SQL}
WHERE row_id >= (SELECT min(row_id) FROM coffee WHERE day_name = 'Tuesday')
  AND row_id <= (SELECT max(row_id) FROM coffee WHERE day_name = 'Friday')
"""


def drinks_from_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coffee type of each sale from default label 5 onwards."""
    sliced_df = labels.slice_default_labels(
        read_table(spark, data_dir, "coffee"), ROW_ORDER, first=5
    )
    return present(sliced_df, LABEL, "coffee_type")


DRINKS_FROM_LABEL_SQL = (
    f"SELECT row_label, coffee_type FROM {_LABELLED_SALES_SQL} WHERE row_label >= 5"
)


def sales_in_position_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and third data columns for positions 5 (inclusive) to 12 (exclusive)."""
    sliced_df = slice_rows(read_table(spark, data_dir, "coffee"), ROW_ORDER, 5, 12)
    return present(select_ordinals(drop(sliced_df, ROW_ID), [0, 2]))


SALES_IN_POSITION_RANGE_SQL = f"""
SELECT pos, day_name, units_sold FROM {_NUMBERED_SALES_SQL} WHERE pos >= 5 AND pos < 12
"""


def sales_with_one_cell_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sales, with ``units_sold`` set to 7 at default label 1."""
    sales = read_table(spark, data_dir, "coffee")
    updated_df = labels.set_cell_at(sales, ROW_ORDER, 1, "units_sold", 7)
    return present(updated_df, LABEL, *SALE_COLUMNS)


def _set_units_sql(source_sql: str, label: str) -> str:
    return f"""
    SELECT * REPLACE (CASE WHEN row_label = {label} THEN 7 ELSE units_sold END AS units_sold)
    FROM {source_sql}
    UNION ALL
    SELECT {label}, NULL, NULL, NULL, 7, NULL, NULL
    WHERE NOT EXISTS (SELECT 1 FROM {source_sql} WHERE row_label = {label})
    """


SALES_WITH_ONE_CELL_SET_SQL = _set_units_sql(_LABELLED_SALES_SQL, "1")


def sales_with_monday_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sales labelled by day, with ``units_sold`` set to 7 for every Monday sale."""
    updated_df = labels.set_cells(
        _read_sales_labelled_by_day(spark, data_dir), "Monday", "units_sold", 7
    )
    return present(updated_df, LABEL, *SALE_COLUMNS)


SALES_WITH_MONDAY_SET_SQL = _set_units_sql(f"({SALES_LABELLED_BY_DAY_SQL})", "'Monday'")


def sales_with_new_label_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sales labelled by day after upserting the new label 1, which appends a row."""
    updated_df = labels.set_cells(
        _read_sales_labelled_by_day(spark, data_dir), 1, "units_sold", 7
    )
    return present(updated_df, LABEL, *SALE_COLUMNS)


SALES_WITH_NEW_LABEL_SET_SQL = _set_units_sql(f"({SALES_LABELLED_BY_DAY_SQL})", "'1'")


def espresso_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the espresso sales with their original labels and renumbered positions."""
    sales = read_table(spark, data_dir, "coffee")
    espresso_df = keep_renumbered(
        sales, compare("coffee_type", "==", ESPRESSO), ROW_ORDER
    )
    return present(espresso_df, POS, LABEL, ROW_ID, "units_sold")


ESPRESSO_SALES_SQL = f"""
SELECT {_ROW_POSITION_SQL} AS pos, row_label, row_id, units_sold FROM {_LABELLED_SALES_SQL} WHERE coffee_type = 'Espresso'
"""


def _read_sales_labelled_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.set_labels(read_table(spark, data_dir, "coffee"), "day_name")
