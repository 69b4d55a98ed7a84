"""Text tokenization helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions.names import ColumnOrName, col

_REGEX_METACHARACTERS = frozenset("\\.^$*+?()[]{}|&-")


def escape_regex(text: str) -> str:
    """Escape ``text`` so that it matches literally, including inside a regex character class."""
    return "".join(
        f"\\{char}" if char in _REGEX_METACHARACTERS else char for char in text
    )


def split(text: ColumnOrName, separator: str = " ") -> Column:
    """Split ``text`` on a literal separator. Empty tokens are kept, so the split is lossless."""
    return F.split(col(text), escape_regex(_validate_separator(separator)), -1)


def element(tokens: ColumnOrName, position: int) -> Column:
    """Return the element at a 0-based index (from the end if negative), or null if out of range."""
    return F.try_element_at(
        col(tokens), F.lit(position + 1 if position >= 0 else position)
    )


def first_token(text: ColumnOrName, separator: str = " ") -> Column:
    """Return the first token, like ``element(split(text), 0)`` but without building the array."""
    return F.substring_index(col(text), _validate_separator(separator), 1)


def _validate_separator(separator: str) -> str:
    if not separator:
        raise ValueError("the separator must not be empty")
    return separator
