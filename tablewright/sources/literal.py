"""Build small DataFrames from inline data, such as a price list."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tablewright.cluster import create_local_df
from tablewright.operators.columns import LABEL, POS, require_distinct


def from_rows(
    spark: SparkSession,
    rows: Sequence[Sequence[object]],
    columns: Sequence[str],
    labels: Sequence[object] | None = None,
) -> DataFrame:
    """Create a DataFrame from ``rows``, adding position and label columns.

    Labels default to the row positions. Column types are inferred from the values.
    """
    require_distinct([POS, LABEL, *columns])
    if any(len(row) != len(columns) for row in rows):
        raise ValueError(f"every row needs {len(columns)} values")
    if labels is not None and len(labels) != len(rows):
        raise ValueError(f"{len(rows)} rows need {len(rows)} labels, not {len(labels)}")
    positions = pa.array(range(len(rows)), pa.int64())
    data = {POS: positions, LABEL: positions if labels is None else list(labels)}
    data.update({name: [row[i] for row in rows] for i, name in enumerate(columns)})
    return create_local_df(spark, pa.table(data))
