"""Helpers for storing rejected records alongside valid ones.

A validated DataFrame contains both: ``reason`` is null for a valid record and otherwise describes
the error. They are written to the ``part=records`` and ``part=quarantine`` partitions of a single
table, so the input is parsed once and both partitions are committed atomically.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.classify import first_match, where
from tablewright.functions.names import col, quote_identifier, quote_text

PART = "part"
RECORDS = "records"
QUARANTINE = "quarantine"
REASON = "reason"
ERROR_COLUMNS = (REASON, "column_name", "raw_value")


def fault(reason: Column | str, column_name: Column | None = None) -> Column:
    """Build a struct of the ``ERROR_COLUMNS`` for a file-level or record-level error."""
    fields = zip(ERROR_COLUMNS, (reason, column_name, None))
    return F.struct(
        *(F.lit(value).cast("string").alias(name) for name, value in fields)
    )


def build_value_error(reason: str, column_name: str, text_column: str) -> Column:
    """Build an error struct (see :func:`fault`) for a value whose raw text is in ``text_column``."""
    values = (
        quote_text(reason),
        quote_text(column_name),
        quote_identifier(text_column),
    )
    fields = ", ".join(
        f"{value} AS {name}" for value, name in zip(values, ERROR_COLUMNS)
    )
    return F.expr(f"struct({fields})")


def get_first_error(rules: Sequence[tuple[Column, Column]]) -> Column:
    """Return the ``ERROR_COLUMNS`` of the first matching ``(condition, error)`` rule, or nulls.

    The columns come from a generator expression, which blocks predicate pushdown. Otherwise Spark
    would duplicate all the upstream parsing expressions into any filter on ``reason``.
    """
    return F.inline(F.array(first_match(rules, None)))


def with_partition_column(validated_df: DataFrame) -> DataFrame:
    """Add the ``PART`` partition column, which separates valid from quarantined rows on write."""
    return validated_df.withColumn(
        PART, where(F.col(REASON).isNull(), RECORDS, QUARANTINE)
    )


@dataclass(frozen=True)
class LoadResult:
    """The valid and quarantined rows of a stored table, keyed by the ``identity`` columns."""

    table: DataFrame
    identity: Sequence[str]

    @property
    def records(self) -> DataFrame:
        return self.table.where(F.col(PART) == RECORDS).drop(PART, *ERROR_COLUMNS)

    @property
    def quarantine(self) -> DataFrame:
        rejected_df = self.table.where(F.col(PART) == QUARANTINE)
        return rejected_df.select(*map(col, self.identity), *ERROR_COLUMNS)
