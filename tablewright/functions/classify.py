"""Conditional expressions and threshold-based classification."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions.masks import all_of, any_of
from tablewright.functions.names import ColumnOrName, col


def where(condition: Column, value: object, otherwise: object) -> Column:
    """Return ``value`` when the condition is true, and ``otherwise`` when it is false or null."""
    return F.when(condition, value).otherwise(otherwise)


def first_match(rules: Sequence[tuple[Column, object]], otherwise: object) -> Column:
    """Return the value of the first matching ``(condition, value)`` rule, or ``otherwise``."""
    if not rules:
        return F.lit(otherwise)
    case_expr = F.when(*rules[0])
    for condition, value in rules[1:]:
        case_expr = case_expr.when(condition, value)
    return case_expr.otherwise(otherwise)


def classify(
    columns: Sequence[ColumnOrName],
    limits: Sequence[Sequence[float]],
    labels: Sequence[str],
    missing_label: str | None = None,
) -> Column:
    """Return the label of the first entry in ``limits`` that all columns are strictly below.

    Each entry holds one upper bound per column. ``labels`` has one extra, final label for rows
    that match no entry. A missing value never matches, so it gets that fallback label unless
    ``missing_label`` is given.
    """
    if len(labels) != len(limits) + 1:
        raise ValueError(
            f"{len(limits)} limits need {len(limits) + 1} labels, not {len(labels)}"
        )
    values = [col(column) for column in columns]
    rules = [
        (
            all_of(
                value < limit for value, limit in zip(values, upper_bounds, strict=True)
            ),
            label,
        )
        for upper_bounds, label in zip(limits, labels)
    ]
    if missing_label is not None:
        rules.insert(
            0, (any_of(v.isNull() | F.isnan(v) for v in values), missing_label)
        )
    return first_match(rules, labels[-1])


def band(
    column: ColumnOrName,
    limits: Sequence[float],
    labels: Sequence[str],
    missing_label: str | None = None,
) -> Column:
    """Bin a single column by ascending, exclusive upper bounds. See :func:`classify`."""
    if list(limits) != sorted(limits):
        raise ValueError(f"limits must ascend: {list(limits)}")
    return classify([column], [[limit] for limit in limits], labels, missing_label)
