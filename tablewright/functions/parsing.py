"""Parse strings into typed values and infer the data type of a string column.

Spark's casts are too permissive for validation: they accept ``1d`` as a double and ``y`` as a
boolean. Every cast here is therefore guarded by a regex.
"""

from enum import IntFlag

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions.classify import first_match, where

_INTEGER_PATTERN = " *[+-]?[0-9]+ *"
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

# The regex that a string must fully match to be parsed as each supported type.
_TYPE_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "double": r" *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *",
    "boolean": "(?i:true|false)",
    "date": _DATE_PATTERN,
    "timestamp_ntz": _DATE_PATTERN
    + r"(?:[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?)?",
}
PARSEABLE_TYPES = ("string", *_TYPE_PATTERNS)


class ValueKind(IntFlag):
    """The inferred kind of a value. The bitwise OR of a column's kinds determines its type."""

    INTEGER = 1
    FRACTION = 2
    BOOLEAN = 4
    DAY = 8
    MOMENT = 16
    TEXT = 32


# A column gets the first type that allows all of its value kinds, falling back to string.
_TYPE_INFERENCE_RULES = (
    ("double", ValueKind(0)),
    ("bigint", ValueKind.INTEGER),
    ("double", ValueKind.INTEGER | ValueKind.FRACTION),
    ("boolean", ValueKind.BOOLEAN),
    ("date", ValueKind.DAY),
    ("timestamp_ntz", ValueKind.DAY | ValueKind.MOMENT),
)


def parse_text(text: Column, dtype: str) -> Column:
    """Parse ``text`` as ``dtype``, returning null for invalid values."""
    if dtype not in PARSEABLE_TYPES:
        raise ValueError(f"unsupported type {dtype!r}; choose from {PARSEABLE_TYPES}")
    if dtype == "string":
        return text
    return F.when(_matches_type(text, dtype), text.try_cast(dtype))


def infer_value_kind(text: Column) -> Column:
    """Infer the :class:`ValueKind` of a string. Nulls stay null and date strings count as text."""
    # The first character and length rule out numbers and booleans for most text, avoiding a regex.
    has_non_numeric_start = text >= "A"
    is_boolean = (F.octet_length(text) <= len("false")) & _matches_type(text, "boolean")
    rules = [
        (text.isNull(), None),
        (
            has_non_numeric_start,
            where(is_boolean, ValueKind.BOOLEAN.value, ValueKind.TEXT.value),
        ),
        (parse_text(text, "bigint").isNotNull(), ValueKind.INTEGER.value),
        (_matches_type(text, "double"), ValueKind.FRACTION.value),
    ]
    return first_match(rules, ValueKind.TEXT.value)


def infer_type_from_kinds(kinds: Column) -> Column:
    """Return the type name for a ``bit_or`` of kinds. Empty or all-null columns become double."""
    kinds = F.coalesce(kinds, F.lit(0))
    rules = [
        (kinds.bitwiseAND(~allowed.value) == 0, dtype)
        for dtype, allowed in _TYPE_INFERENCE_RULES
    ]
    return first_match(rules, "string")


def _matches_type(text: Column, dtype: str) -> Column:
    return text.rlike(rf"\A{_TYPE_PATTERNS[dtype]}\z")
