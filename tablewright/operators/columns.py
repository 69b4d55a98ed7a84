"""Select, add, drop and rename columns by exact name.

Spark resolves names case-insensitively and ignores some unknown ones. These operators reject
unknown names, as well as results in which two names differ only by case.
"""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tablewright.errors import ColumnError
from tablewright.functions.names import col

# Reserved metadata columns for a row's position and label. Profiles, column ordinals and the
# CSV writer skip them.
POS = "_pos"
LABEL = "_label"


def data_columns(df: DataFrame) -> list[str]:
    """Return all column names except the position and label columns."""
    return [name for name in df.columns if name not in (POS, LABEL)]


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric data columns."""
    schema = df.schema
    return [
        name
        for name in data_columns(df)
        if isinstance(schema[name].dataType, NumericType)
    ]


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise ``ColumnError`` if any of the columns is missing. Matching is case-sensitive."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise ColumnError(f"unknown columns {missing}; the table has {df.columns}")


def require_distinct(columns: Sequence[str]) -> None:
    """Raise ``ColumnError`` if any column names are duplicates, ignoring case."""
    name_counts = Counter(name.lower() for name in columns)
    duplicates = [name for name in columns if name_counts[name.lower()] > 1]
    if duplicates:
        raise ColumnError(f"column names repeat or differ only by case: {duplicates}")


def select(df: DataFrame, *columns: str) -> DataFrame:
    """Select columns in the given order."""
    require_columns(df, columns)
    return df.select(*map(col, columns))


def select_ordinals(df: DataFrame, ordinals: Sequence[int]) -> DataFrame:
    """Select position, label and data columns by 0-based index. Negatives count from the end."""
    columns = data_columns(df)
    out_of_range = [
        ordinal for ordinal in ordinals if not -len(columns) <= ordinal < len(columns)
    ]
    if out_of_range:
        raise ColumnError(
            f"no columns at ordinals {out_of_range}; the table has {columns}"
        )
    reserved = [name for name in (POS, LABEL) if name in df.columns]
    return select(df, *reserved, *(columns[ordinal] for ordinal in ordinals))


def assign(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Set columns to constants or expressions, all evaluated against the input DataFrame.

    New columns are appended. Existing columns are replaced and keep their position.
    """
    require_distinct(
        [*df.columns, *(name for name in values if name not in df.columns)]
    )
    return df.withColumns({name: F.lit(value) for name, value in values.items()})


def drop(df: DataFrame, *columns: str) -> DataFrame:
    """Drop the given columns, all of which must exist."""
    require_columns(df, columns)
    return df.drop(*columns)


def rename(df: DataFrame, name_mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns simultaneously, so names can be swapped. Unknown source names are ignored."""
    new_names = [name_mapping.get(name, name) for name in df.columns]
    require_distinct(new_names)
    return df.toDF(*new_names)


def present(df: DataFrame, *columns: str) -> DataFrame:
    """Select columns (default: all), renaming position and label to ``pos`` and ``row_label``."""
    return rename(
        select(df, *columns) if columns else df, {POS: "pos", LABEL: "row_label"}
    )
