"""Missing value handling.

Spark treats NaN as a regular number that is greater than all others. This library treats it as
missing, exactly like null: it is excluded from counts, fails comparisons and sorts last.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType

from tablewright.functions.names import ColumnOrName, col, quote_identifier, quote_text

# Strings treated as missing values in CSV files and spreadsheets.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)
EMPTY_ONLY_TOKENS = ("",)


def is_floating(dtype: DataType) -> bool:
    """Return whether ``dtype`` is a floating-point type, and so can hold NaN."""
    return isinstance(dtype, (FloatType, DoubleType))


def nan_to_null(df: DataFrame, name: str) -> Column:
    """Replace NaN with null for sorting and aggregation. Non-floating columns are unchanged."""
    dtype = df.schema[name].dataType
    return (
        F.nanvl(col(name), F.lit(None).cast(dtype)) if is_floating(dtype) else col(name)
    )


def finite_or_null(column: ColumnOrName) -> Column:
    """Cast a numeric column to double, returning null for missing or infinite values."""
    value = col(column).cast("double")
    return F.when(F.abs(value) < math.inf, value)


def tokens_to_null(name: str, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """Replace strings that exactly match one of ``tokens`` with null."""
    if not tokens:
        return col(name)
    identifier = quote_identifier(name)
    return F.expr(
        f"CASE WHEN {identifier} NOT IN ({', '.join(map(quote_text, tokens))}) THEN {identifier} END"
    )
