"""Apply a large log of cell updates to a table with unique labels."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.cluster import materialize
from tablewright.functions.classify import where
from tablewright.functions.names import col
from tablewright.operators.columns import POS, require_columns
from tablewright.operators.positions import RowOrder, number_rows

LAST_EDIT = "last_edit"
FIRST_EDIT = "first_edit"
OUTCOME = "outcome"

_IS_KNOWN = "_is_known"


@dataclass(frozen=True)
class EditLog:
    """Schema of an edit log in which each edit sets ``column`` in the row keyed by ``label``.

    The ``order`` columns must be non-null and sort edits from oldest to newest. Edits that tie on
    them are duplicate deliveries of the same edit.
    """

    label: str
    column: str
    order: Sequence[str]

    def rejects(self, edits: DataFrame) -> DataFrame:
        """Return the edits with a null label, adding a ``reason`` column."""
        return edits.where(col(self.label).isNull()).withColumn(
            "reason", F.lit("missing_label")
        )

    def condense(self, edits: DataFrame) -> DataFrame:
        """Compact the log to one row per label, with ``last_edit`` and ``first_edit`` structs.

        Uses an aggregate instead of a window, so each task reduces a hot key to one row before the
        shuffle. Out-of-order and duplicate deliveries do not affect the result.
        """
        require_columns(edits, [self.label, self.column, *self.order])
        order_cols = [col(name) for name in self.order]
        return (
            edits.where(col(self.label).isNotNull())
            .groupBy(col(self.label))
            .agg(
                F.max(F.struct(*order_cols, col(self.column))).alias(LAST_EDIT),
                F.min(F.struct(*order_cols)).alias(FIRST_EDIT),
            )
        )

    def upsert(self, target_df: DataFrame, edits: DataFrame) -> DataFrame:
        """Upsert the latest value for each label, even if null, and add a ``last_edit`` column.

        Unmatched labels are inserted as new rows with nulls in the other columns.
        """
        latest_edits = self.condense(edits).select(col(self.label), LAST_EDIT)
        upserted_df = self._with_last_value(
            target_df.join(latest_edits, self.label, "full")
        )
        return upserted_df.select(*map(col, target_df.columns), LAST_EDIT)

    def merge(self, target_df: DataFrame, edits: DataFrame) -> DataFrame:
        """Merge the edits into the target table as if they were applied sequentially.

        Adds a position and an ``outcome``: ``kept``, ``updated`` or ``appended``. Existing rows
        come first, ordered by label, followed by appended rows ordered by their first edit.
        """
        label = col(self.label)
        is_existing = F.col(_IS_KNOWN)
        existing_labels = target_df.select(label, F.lit(True).alias(_IS_KNOWN))
        compacted_edits = materialize(
            self.condense(edits).join(existing_labels, self.label, "left")
        )

        row_order = RowOrder.measure(target_df, self.label)
        existing_df = row_order.number_and_join(
            target_df, compacted_edits.where(is_existing).select(label, LAST_EDIT)
        )
        existing_df = existing_df.withColumn(
            OUTCOME, where(F.col(LAST_EDIT).isNull(), "kept", "updated")
        )

        order_cols = {
            f"_rank{i}": F.col(FIRST_EDIT)[name] for i, name in enumerate(self.order)
        }
        appended_df = number_rows(
            compacted_edits.where(is_existing.isNull()).withColumns(order_cols),
            list(order_cols),
        )
        position = (F.col(POS) + row_order.n_rows).alias(POS)
        appended_df = appended_df.select(
            label, LAST_EDIT, position, F.lit("appended").alias(OUTCOME)
        )

        merged_df = self._with_last_value(
            existing_df.unionByName(appended_df, allowMissingColumns=True)
        )
        return merged_df.select(POS, *map(col, target_df.drop(POS).columns), OUTCOME)

    def _with_last_value(self, df: DataFrame) -> DataFrame:
        last_edit = F.col(LAST_EDIT)
        value = where(last_edit.isNotNull(), last_edit[self.column], col(self.column))
        return df.withColumn(self.column, value)
