"""Parse strings to ``timestamp_ntz`` using formats such as ``DD.MM.YYYY`` or ``YYYY-MM-DD hh:mm``.

A string must match the format in full, with one ASCII digit per format letter, and be a valid
timestamp in the years 1 to 9999. Input is not trimmed and out-of-range fields do not roll over.
Results are independent of session settings, including time zone, ANSI mode and parser policy.

The default format, ``ISO``, is a date optionally followed by a space or ``T`` and a time: hours
and minutes, then optional seconds with up to six fractional digits.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions.names import ColumnOrName, col
from tablewright.functions.text import escape_regex

ISO = "ISO"
ISO_DATE = "YYYY-MM-DD"
MISSING_FORMAT = "missing"
MALFORMED_FORMAT = "malformed"

# Format tokens, from largest to smallest unit, and the regex for each token's valid values.
_TOKEN_PATTERNS = {
    "YYYY": "(?!0000)[0-9]{4}",
    "MM": "0[1-9]|1[0-2]",
    "DD": "0[1-9]|[12][0-9]|3[01]",
    "hh": "[01][0-9]|2[0-3]",
    "mm": "[0-5][0-9]",
    "ss": "[0-5][0-9]",
    "ffffff": "[0-9]{6}",
    "fff": "[0-9]{3}",
}
_FORMAT_TOKEN_PATTERN = re.compile("|".join(_TOKEN_PATTERNS))
_ISO_TIMESTAMP = "YYYY-MM-DD hh:mm:ss"
_ISO_FORMAT_TEMPLATE = r"YYYY-MM-DD(?:[ T]hh:mm(?::ss(?:\.[0-9]{1,6})?)?)?"

DateFormats = str | Sequence[str]


def to_datetime(
    text: ColumnOrName, formats: DateFormats = ISO, strict: bool = True
) -> Column:
    """Parse a string column to a timestamp using the first matching format.

    Null and empty strings return null. Any other unparseable value fails the job with an error
    that includes the value, or returns null if ``strict`` is false.
    """
    text = col(text)
    candidates = [_read(text, fmt) for fmt in _normalize_formats(formats)]
    fallback = F.lit(None)
    if strict:
        fallback = F.when(
            text != "", F.raise_error(F.concat(F.lit("malformed date: "), text))
        )
    return F.coalesce(*candidates, fallback.cast("timestamp_ntz"))


def date_form(text: ColumnOrName, formats: DateFormats = ISO) -> Column:
    """Return the first matching format, else ``missing`` (null or empty) or ``malformed``."""
    text = col(text)
    detected_format = F.when(text.isNull() | (text == ""), MISSING_FORMAT)
    for fmt in _normalize_formats(formats):
        detected_format = detected_format.when(_read(text, fmt).isNotNull(), fmt)
    return detected_format.otherwise(MALFORMED_FORMAT)


def is_malformed_date(text: ColumnOrName, formats: DateFormats = ISO) -> Column:
    """Return a mask of the values that would fail :func:`to_datetime` in strict mode."""
    text = col(text)
    return (
        text.isNotNull()
        & (text != "")
        & to_datetime(text, formats, strict=False).isNull()
    )


def year(timestamp: ColumnOrName) -> Column:
    """Return the calendar year, or null if the timestamp is null."""
    return F.year(col(timestamp))


def get_format_shape(fmt: str) -> str:
    """Return the format with each digit placeholder replaced by ``9``.

    Two formats can match the same string only if they have the same shape.
    """
    return _FORMAT_TOKEN_PATTERN.sub(lambda match: "9" * len(match[0]), fmt)


def _normalize_formats(formats: DateFormats) -> Sequence[str]:
    return [formats] if isinstance(formats, str) else formats


def _read(text: Column, fmt: str) -> Column:
    template = _ISO_FORMAT_TEMPLATE if fmt == ISO else escape_regex(fmt)
    tokens = _FORMAT_TOKEN_PATTERN.findall(template)
    if not {"YYYY", "MM", "DD"} <= set(tokens) or len(set(tokens)) < len(tokens):
        raise ValueError(f"layout {fmt!r} needs YYYY, MM and DD, and no part twice")
    regex_body = _FORMAT_TOKEN_PATTERN.sub(
        lambda match: f"({_TOKEN_PATTERNS[match[0]]})", template
    )
    pattern, iso_text = rf"\A{regex_body}\z", text
    if fmt not in (ISO, ISO_DATE, _ISO_TIMESTAMP):
        group_refs = {token[0]: f"${index}" for index, token in enumerate(tokens, 1)}
        replacement = _FORMAT_TOKEN_PATTERN.sub(
            lambda match: group_refs.get(match[0][0], "00"), f"{_ISO_TIMESTAMP}.fff"
        )
        iso_text = F.regexp_replace(text, pattern, replacement)
    return F.when(text.rlike(pattern), iso_text.try_cast("timestamp_ntz"))
