"""Shared expressions for operators that process the ``text`` column."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.llm.rows import digest

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the text, replacing null with an empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def text_bytes() -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return text_or_empty().cast("binary")


def word_count() -> Column:
    """Count the words in the text, delimited by ASCII whitespace."""
    return F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")


def document_key() -> Column:
    """Hash the id and text into a non-null join key that duplicate texts do not skew."""
    doc_id = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    return digest(F.concat(doc_id, F.lit(":"), text_or_empty()))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def replace_spans(data: Column, spans: Column, replacement: str = "") -> Column:
    """Replace byte spans ``(start, end)`` with ``replacement``. Spans must be sorted and disjoint."""

    def join_segments(content: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), spans["end"])
        ends = F.concat(spans["start"], F.array(F.length(content)))
        segments = F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(content, start + 1, end - start),
        )
        return F.array_join(segments.cast("array<string>"), replacement).cast("binary")

    return let(data, join_segments)
