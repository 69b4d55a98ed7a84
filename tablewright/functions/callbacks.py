"""Apply user-defined Python functions to values or rows through Arrow UDFs.

Rows are sent to Python in Arrow batches, which preserve 64-bit integer precision even in columns
with nulls. The function is also called on missing values. Missing numbers are passed as NaN, so
``x < 165`` is false instead of raising; other missing values are passed as ``None``. Returning
either produces null. A result that doesn't fit the declared type, such as 1.5 for a bigint, fails
the job.

Prefer :mod:`tablewright.functions.classify` when it can express the rule, as it avoids a UDF.
"""

import math
from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_type

from tablewright.functions.names import ColumnOrName, col


def apply_value(
    column: ColumnOrName,
    function: Callable[[object], object],
    result_type: DataType | str,
) -> Column:
    """Apply ``function`` to each value in the column."""
    return _make_batch_udf(
        lambda values: map(function, _to_python(values)), result_type
    )(col(column))


def apply_row(
    column_names: Sequence[str],
    function: Callable[[Mapping[str, object]], object],
    result_type: DataType | str,
) -> Column:
    """Apply ``function`` to each row, passed as a mapping from column name to value.

    Only ``column_names`` are read and sent to Python. Pass ``df.columns`` to include all columns.
    """
    column_names = list(column_names)

    def apply_batch(batch: pa.StructArray):
        columns = [_to_python(values) for values in batch.flatten()]
        return (function(dict(zip(column_names, row))) for row in zip(*columns))

    return _make_batch_udf(apply_batch, result_type)(F.struct(*map(col, column_names)))


def _make_batch_udf(
    batch_fn: Callable, result_type: DataType | str
) -> Callable[[Column], Column]:
    if isinstance(result_type, str):
        result_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(result_type)

    def callback(batch: pa.Array) -> pa.Array:
        results = list(batch_fn(batch))
        _reject_fractional_values(results, arrow_type)
        return pa.array(results, type=arrow_type, from_pandas=True)

    return F.arrow_udf(callback, result_type)


def _reject_fractional_values(values: list, dtype: pa.DataType) -> None:
    """Reject fractional values for integer types, even nested ones. Arrow would truncate them."""
    if pa.types.is_integer(dtype):
        for value in values:
            if not isinstance(value, int) and not _is_missing(value) and value % 1:
                raise ValueError(
                    f"the function returned {value} where an integer is declared"
                )
    elif pa.types.is_nested(dtype):
        non_null = [value for value in values if not _is_missing(value)]
        if pa.types.is_struct(dtype):
            for index, field in enumerate(dtype):
                items = [
                    r.get(field.name) if isinstance(r, dict) else r[index]
                    for r in non_null
                ]
                _reject_fractional_values(items, field.type)
        else:
            groups = (
                value.items() if isinstance(value, dict) else value
                for value in non_null
            )
            _reject_fractional_values(
                [item for group in groups for item in group], dtype.field(0).type
            )


def _is_missing(value: object) -> bool:
    return value is None or (isinstance(value, float) and math.isnan(value))


def _to_python(values: pa.Array) -> list:
    if pa.types.is_floating(values.type):
        return values.to_numpy(zero_copy_only=False).tolist()
    if pa.types.is_integer(values.type) or pa.types.is_decimal(values.type):
        return [math.nan if value is None else value for value in values.to_pylist()]
    return values.to_pylist()
