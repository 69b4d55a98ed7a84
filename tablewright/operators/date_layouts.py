"""Infer the date formats used in a string column."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.dates import get_format_shape, to_datetime
from tablewright.functions.names import col
from tablewright.operators.columns import require_columns

# Candidate formats. If two match the same number of values, the earlier one takes precedence.
COMMON_DATE_FORMATS = (
    "YYYY-MM-DD",
    "YYYY-MM-DD hh:mm:ss",
    "YYYY-MM-DDThh:mm:ss",
    "YYYY/MM/DD",
    "YYYYMMDD",
    "DD.MM.YYYY",
    "MM/DD/YYYY",
    "DD/MM/YYYY",
    "MM-DD-YYYY",
    "DD-MM-YYYY",
)


def guess_layouts(
    df: DataFrame, column: str, candidates: Sequence[str] = COMMON_DATE_FORMATS
) -> list[str]:
    """Infer a string column's date formats in one scan, returning the most frequent first.

    Among formats with the same shape, such as ``DD/MM/YYYY`` and ``MM/DD/YYYY``, the one that
    parses the most values is used for the whole column. Unambiguous dates therefore determine how
    ``03/04/1990`` is parsed, and the result does not depend on row order.
    """
    require_columns(df, [column])
    date_str = col(column)
    counts_df = df.agg(
        *(F.count(to_datetime(date_str, fmt, strict=False)) for fmt in candidates)
    )
    match_counts = dict(zip(candidates, counts_df.first()))
    best_by_shape: dict[str, str] = {}
    for fmt in sorted(
        filter(match_counts.get, candidates), key=match_counts.get, reverse=True
    ):
        best_by_shape.setdefault(get_format_shape(fmt), fmt)
    return list(best_by_shape.values())
