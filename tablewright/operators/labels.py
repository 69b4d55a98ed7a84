"""Set row labels, and look up or update rows by label.

Labels are stored in an ordinary column, ``LABEL`` by default. They need not be unique and, unlike
positions, are preserved through filters and sorts. A table's default labels are its positions,
which :func:`fetch_positions` and ``slice_rows`` can look up without numbering every row.
Requested labels are cast to the label column's type and rejected if the cast is lossy.
"""

import math
from collections.abc import Sequence
from numbers import Number

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, LongType, StringType

from tablewright.cluster import broadcast_if_small, create_local_df
from tablewright.errors import LabelError
from tablewright.functions.classify import where
from tablewright.functions.masks import all_of, compare
from tablewright.functions.names import col
from tablewright.operators.columns import LABEL, POS, assign, require_columns, select
from tablewright.operators.ordering import Order, resolve_sort_keys
from tablewright.operators.positions import RowOrder, find_span, number_rows, slice_rows

REQUEST_NO = "request_no"
FOUND = "found"

# Lookups of up to this many labels also add a filter that can be pushed down to the scan.
MAX_PUSHDOWN_LABELS = 100

# Requests for a single label are salted across up to this many tasks to mitigate skew.
N_SALT_BUCKETS = 4_096

_SALT = "_salt"
_MAX_EXACT_DOUBLE = 2**53


def default_labels(df: DataFrame, order: Order) -> DataFrame:
    """Label each row with its 0-based position in ``order``."""
    return number_rows(df, order, LABEL)


def set_labels(df: DataFrame, name: str) -> DataFrame:
    """Use the values of column ``name`` as row labels, keeping the source column."""
    require_columns(df, [name])
    return assign(df, {LABEL: col(name)})


def list_labels(df: DataFrame, order: Order, *extra_cols: str) -> DataFrame:
    """Return the position, ``extra_cols`` and label of each row."""
    return select(number_rows(df, order), POS, *extra_cols, LABEL)


def slice_labels(
    df: DataFrame, first: object = None, last: object = None, label: str = LABEL
) -> DataFrame:
    """Return rows with labels from ``first`` to ``last``, inclusive. ``None`` means unbounded.

    String labels are rejected because their lexicographic order rarely matches the row order. Use
    :func:`slice_labels_in_order` for those.
    """
    require_columns(df, [label])
    if isinstance(df.schema[label].dataType, StringType):
        raise LabelError(
            "text labels cannot be sliced by value; use slice_labels_in_order"
        )
    bounds = [(">=", first), ("<=", last)]
    return df.where(
        all_of(compare(label, op, bound) for op, bound in bounds if bound is not None)
    )


def slice_labels_in_order(
    df: DataFrame,
    first: object = None,
    last: object = None,
    order: Order = POS,
    name: str = POS,
    label: str = LABEL,
) -> DataFrame:
    """Return rows from the first occurrence of label ``first`` to the last occurrence of ``last``.

    The slice includes both bounds and every row between them in ``order``, regardless of label.
    Positions are relative to the full table. ``None`` means unbounded. The result is empty if the
    end precedes the start, and an unknown label raises ``LabelError``.
    """
    require_columns(df, [label])
    bounds = (first, last)
    _reject_fractional_labels(df.schema[label].dataType, bounds)
    is_start, is_end = (
        (
            F.lit(True)
            if bound is None
            else col(label) == _cast_to_column_type(df, label, bound)
        )
        for bound in bounds
    )
    row_order, *positions = find_span(df, order, is_start, is_end)
    _reject_unknown_labels(
        [
            bound
            for bound, position in zip(bounds, positions)
            if bound is not None and position is None
        ]
    )
    start, end = positions if row_order.n_rows else (0, -1)
    return row_order.slice(df, start, end + 1, name)


def slice_default_labels(
    df: DataFrame, order: Order, first: int = 0, last: int | None = None
) -> DataFrame:
    """Like :func:`slice_labels` on :func:`default_labels`, but number only the required rows."""
    return slice_rows(
        df, order, max(first, 0), None if last is None else max(last + 1, 0), LABEL
    )


def fetch_labels(
    df: DataFrame, labels: Sequence[object], label: str = LABEL
) -> DataFrame:
    """Return the rows for each requested label, with its index in ``labels`` as ``request_no``.

    A label requested twice returns its rows twice. An unknown label raises ``LabelError``.
    """
    matched_df, _ = _lookup_labels_with_count(df, labels, label)
    return matched_df


def fetch_labels_in_order(
    df: DataFrame,
    labels: Sequence[object],
    order: Order,
    name: str = POS,
    label: str = LABEL,
) -> DataFrame:
    """Like :func:`fetch_labels`, but add positions ordered by request and then by ``order``."""
    matched_df, n_rows = _lookup_labels_with_count(df, labels, label)
    row_order = RowOrder.measure(
        matched_df, [REQUEST_NO, *resolve_sort_keys(df, order)], n_rows
    )
    return row_order.number(matched_df, name)


def fetch_positions(df: DataFrame, order: Order, positions: Sequence[int]) -> DataFrame:
    """Like :func:`fetch_labels` on :func:`default_labels`, but number only the requested range."""
    _reject_fractional_labels(LongType(), positions)
    n_rows = df.count()
    _reject_unknown_labels(
        [position for position in positions if not 0 <= position < n_rows]
    )
    sliced_df = slice_default_labels(
        df, order, min(positions, default=0), max(positions, default=-1)
    )
    return _lookup_labels(sliced_df, positions, LABEL)


def look_up(
    requests: DataFrame, lookup_df: DataFrame, label: str, request_key: str
) -> DataFrame:
    """Left join ``requests`` to ``lookup_df`` on ``label`` and add a ``found`` flag.

    Unmatched and null labels are kept, with nulls in the lookup columns. Either side may be large
    and the requests may be heavily skewed, so they are salted by their unique ``request_key``.
    Each lookup row is replicated only to the salt buckets that request it.
    """
    require_columns(requests, [label, request_key])
    require_columns(lookup_df, [label])
    salt = F.pmod(F.xxhash64(col(request_key)), F.lit(N_SALT_BUCKETS))
    salted_requests = requests.withColumn(_SALT, salt)
    salted_keys = salted_requests.select(col(label), _SALT).distinct()
    matched_df = salted_keys.join(assign(lookup_df, {FOUND: True}), label)
    return (
        salted_requests.join(matched_df, [label, _SALT], "left")
        .drop(_SALT)
        .fillna(False, [FOUND])
    )


def set_cells(
    df: DataFrame, key: object, name: str, value: object, label: str = LABEL
) -> DataFrame:
    """Upsert by label: set column ``name`` in rows labelled ``key``, or append a row if none match.

    An appended row has only its label, the value and, in a numbered table, the next position.
    """
    require_columns(df, [label, name])
    _reject_fractional_labels(df.schema[label].dataType, [key])
    if df.where(col(label) == _cast_to_column_type(df, label, key)).isEmpty():
        return _append_row(df, label, key, name, value)
    return _update_rows(df, label, key, name, value)


def set_cells_in_order(
    df: DataFrame,
    order: Order,
    key: object,
    name: str,
    value: object,
    label: str = LABEL,
) -> DataFrame:
    """Like :func:`set_cells`, with positions in ``order``. Lookup and row count share one scan."""
    require_columns(df, [label, name])
    _reject_fractional_labels(df.schema[label].dataType, [key])
    matches_key = col(label) == _cast_to_column_type(df, label, key)
    n_rows, key_exists = df.agg(F.count("*"), F.bool_or(matches_key)).first()
    apply_edit = _update_rows if key_exists else _append_row
    upserted_df = apply_edit(df, label, key, name, value)
    return RowOrder.measure(upserted_df, order, n_rows).number(upserted_df)


def set_cell_at(
    df: DataFrame, order: Order, key: int, name: str, value: object
) -> DataFrame:
    """Like :func:`set_cells` on :func:`default_labels`, checking ``key`` against the row count."""
    require_columns(df, [name])
    _reject_fractional_labels(LongType(), [key])
    row_order = RowOrder.measure(df, order)
    labelled_df = row_order.number(df, LABEL)
    if not 0 <= key < row_order.n_rows:
        return _append_row(labelled_df, LABEL, key, name, value)
    return _update_rows(labelled_df, LABEL, key, name, value)


def _lookup_labels_with_count(
    df: DataFrame, labels: Sequence[object], label: str
) -> tuple[DataFrame, int]:
    """Return the matching rows and their count. The same aggregation detects unknown labels."""
    require_columns(df, [label])
    _reject_fractional_labels(df.schema[label].dataType, labels)
    matched_df = _lookup_labels(df, labels, label)
    match_counts = dict(matched_df.groupBy(REQUEST_NO).count().collect())
    _reject_unknown_labels(
        [
            value
            for request_no, value in enumerate(labels)
            if request_no not in match_counts
        ]
    )
    return matched_df, sum(match_counts.values())


def _lookup_labels(df: DataFrame, labels: Sequence[object], label: str) -> DataFrame:
    if not labels:
        return df.limit(0).select(F.lit(0).alias(REQUEST_NO), "*")
    request_table = pa.table(
        {REQUEST_NO: pa.array(range(len(labels)), "int32"), "wanted": list(labels)}
    )
    requests = broadcast_if_small(
        create_local_df(df.sparkSession, request_table), request_table.nbytes
    )
    if len(labels) <= MAX_PUSHDOWN_LABELS:
        df = df.where(
            col(label).isin(
                [_cast_to_column_type(df, label, value) for value in labels]
            )
        )
    matched_df = df.join(
        requests, col(label) == _cast_to_column_type(df, label, requests.wanted)
    )
    return matched_df.select(requests[REQUEST_NO], df["*"])


def _reject_unknown_labels(labels: Sequence[object]) -> None:
    if labels:
        raise LabelError(f"no row has the labels {list(dict.fromkeys(labels))}")


def _reject_fractional_labels(dtype: DataType, labels: Sequence[object]) -> None:
    if invalid_labels := [value for value in labels if _is_lossy_cast(dtype, value)]:
        raise LabelError(f"the labels are integers, unlike {invalid_labels}")


def _is_lossy_cast(dtype: DataType, value: object) -> bool:
    """Return whether casting a number to ``dtype`` would lose a fractional part, infinity or NaN."""
    return (
        isinstance(dtype, IntegralType) and isinstance(value, Number) and value % 1 != 0
    )


def _cast_to_column_type(df: DataFrame, name: str, value: object) -> Column:
    return F.lit(value).cast(df.schema[name].dataType)


def _widen_column_for_value(
    df: DataFrame, name: str, value: object
) -> tuple[DataFrame, object]:
    """Return the DataFrame and value with compatible types. NaN becomes null in integer columns.

    Only fractional values widen an integer column. The job fails if any row would lose precision.
    """
    dtype = df.schema[name].dataType
    if not _is_lossy_cast(dtype, value):
        return df, value
    if math.isnan(value):
        return df, None
    as_double = col(name).cast("double")
    precision_error = F.raise_error(
        F.concat(F.lit(f"a fraction in {name!r} would round "), col(name))
    )
    loses_precision = ~col(name).between(-_MAX_EXACT_DOUBLE, _MAX_EXACT_DOUBLE)
    return (
        df.withColumn(name, where(loses_precision, precision_error, as_double)),
        value,
    )


def _update_rows(
    df: DataFrame, label: str, key: object, name: str, value: object
) -> DataFrame:
    matches_key = col(label) == _cast_to_column_type(df, label, key)
    df, value = _widen_column_for_value(df, name, value)
    return df.withColumn(
        name, where(matches_key, _cast_to_column_type(df, name, value), col(name))
    )


def _append_row(
    df: DataFrame, label: str, key: object, name: str, value: object
) -> DataFrame:
    df, value = _widen_column_for_value(df, name, value)
    values = {label: key, name: value}
    if POS in df.columns:
        values = {POS: df.agg(F.coalesce(F.max(POS) + 1, F.lit(0))).scalar(), **values}
    row_exprs = [
        _cast_to_column_type(df, column, values.get(column)).alias(column)
        for column in df.columns
    ]
    return df.unionByName(df.sparkSession.range(1, numPartitions=1).select(*row_exprs))
