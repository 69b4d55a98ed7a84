"""Null-safe boolean masks for ``DataFrame.where``, composable with ``&``, ``|`` and ``~``.

A mask is never null. It is false for missing values, so its negation keeps those rows. Null checks
use ``AND`` rather than ``coalesce`` to preserve predicate pushdown.
"""

import operator
from collections.abc import Iterable
from functools import reduce
from numbers import Number

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions.names import ColumnOrName, col
from tablewright.functions.text import escape_regex

_COMPARISONS = {
    "==": operator.eq,
    ">": operator.gt,
    ">=": operator.ge,
    "<": operator.lt,
    "<=": operator.le,
}


def compare(column: ColumnOrName, op: str, value: object) -> Column:
    """Compare a column with a literal using ``==``, ``!=``, ``>``, ``>=``, ``<`` or ``<=``.

    ``!=`` is the negation of ``==``, so it is the only operator that is true for missing values.
    """
    if op == "!=":
        return ~compare(column, "==", value)
    if op not in _COMPARISONS:
        raise ValueError(f"unknown comparison {op!r}")
    if _is_missing(value):
        return F.lit(False)
    column = col(column)
    mask = column.isNotNull() & _COMPARISONS[op](column, value)
    if op.startswith(">") and isinstance(value, Number) and not isinstance(value, bool):
        mask &= ~F.isnan(column)
    return mask


def is_in(column: ColumnOrName, values: Iterable[object]) -> Column:
    """Check whether the column's value is in ``values``."""
    column = col(column)
    return column.isNotNull() & column.isin(
        [value for value in values if not _is_missing(value)]
    )


def contains(text: ColumnOrName, pattern: str) -> Column:
    """Check whether a regular expression matches anywhere in the text (case-sensitive).

    Character classes are Unicode-aware and only ``\\n`` ends a line, as in Python. A pattern of
    literals joined by ``|`` is rewritten as substring searches to bypass the regex engine.
    """
    text = col(text)
    terms = pattern.split("|")
    if all(escape_regex(term) == term for term in terms):
        return text.isNotNull() & any_of(text.contains(term) for term in terms)
    return text.isNotNull() & text.rlike(f"(?Ud){pattern}")


def excludes_chars(text: ColumnOrName, chars: str) -> Column:
    """Check that the text contains none of the code points in ``chars``. True for empty strings."""
    text = col(text)
    if not chars:
        return text.isNotNull()
    return text.isNotNull() & ~text.rlike(f"[{escape_regex(chars)}]")


def all_of(masks: Iterable[Column]) -> Column:
    """Combine any number of masks with logical AND."""
    return reduce(operator.and_, list(masks) or [F.lit(True)])


def any_of(masks: Iterable[Column]) -> Column:
    """Combine any number of masks with logical OR."""
    return reduce(operator.or_, list(masks) or [F.lit(False)])


def _is_missing(value: object) -> bool:
    return value is None or value != value
