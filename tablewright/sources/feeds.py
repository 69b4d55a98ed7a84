"""Feed ingestion: load many delivered files of the same kind into one typed table.

Deliveries are a batch or streaming DataFrame with one row per file: ``file_id``, ``file_name`` and
``content``. Columns are resolved against each file's header, so they may appear in any order.
Invalid files and records are reported with a reason and do not fail the rest of the load.

A :class:`FileFormat` only splits files into rows of cells. Header matching, type conversion and
validation use the same Spark expressions for every format.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.missing import tokens_to_null
from tablewright.functions.names import col
from tablewright.operators.columns import require_distinct
from tablewright.sources.quarantine import (
    ERROR_COLUMNS,
    PART,
    REASON,
    fault,
    get_first_error,
    build_value_error,
)

RECORD_KEY_COLUMNS = ("file_id", "record_no")

MISSING_COLUMN = "missing_column"
TOO_MANY_FIELDS = "too_many_fields"
BAD_VALUE = "bad_value"


class FileFormat(ABC):
    """Interface for splitting files into rows of cells and parsing the cell values."""

    @abstractmethod
    def blocks(self, deliveries: DataFrame) -> DataFrame:
        """Split each file into one or more blocks with a bounded number of rows.

        Each block has ``file_id``, ``file_name``, ``header`` (the file's column names), ``rows``
        and ``first_row`` (the index of its first row). Row 0 is the header itself. An unreadable
        file yields one block with no rows and the error reason in ``file_fault``.
        """

    @abstractmethod
    def cells(self, row: Column) -> Column:
        """Split one row of a block into an array of cells."""

    @abstractmethod
    def text(self, cell: Column) -> Column:
        """Return the cell's text."""

    @abstractmethod
    def value(self, cell: Column, text: Column, dtype: str) -> Column:
        """Parse a cell as ``dtype``. Return null if parsing fails or ``text`` is null."""

    @abstractmethod
    def kind(self, cell: Column, text: Column) -> Column:
        """Return the cell's ``ValueKind`` for type inference, or null if ``text`` is null."""

    def display(self, cell: Column, text: Column) -> Column:
        """Format a cell of any kind for a column whose inferred type is string."""
        return text


@dataclass(frozen=True)
class Feed:
    """A named feed and the schema that each of its files must match."""

    name: str
    file_format: FileFormat
    columns: Mapping[str, str]

    def __post_init__(self) -> None:
        require_distinct(
            ["file_name", *RECORD_KEY_COLUMNS, *self.columns, *ERROR_COLUMNS, PART]
        )

    def check(
        self, deliveries: DataFrame, *passthrough_columns: str, list_files: bool = False
    ) -> DataFrame:
        """Parse and validate deliveries, retaining the block columns in ``passthrough_columns``.

        Return one row per record, numbered from 0 within its file. An invalid file instead yields
        one row with a null ``record_no``. With ``list_files``, valid files also get such a row.
        """
        column_names = list(self.columns)
        first_missing_column = F.get(
            F.lit(column_names), F.array_position("_places", -1).cast("int") - 1
        )
        is_bad_file = F.col("file_fault").isNotNull() | F.col("_absent").isNotNull()
        blocks = (
            with_header_indexes(self.file_format.blocks(deliveries), column_names)
            .withColumn("_absent", first_missing_column)
            .withColumn("rows", F.when(~is_bad_file, F.col("rows")))
        )
        records = explode_records(blocks, self.file_format)
        if not list_files:
            records = records.where(F.col("record_no").isNotNull() | is_bad_file)

        records, cell_columns, text_columns = extract_cells(
            records, self.file_format, len(column_names)
        )
        value_columns = {
            f"_value{i}": self.file_format.value(col(cell), col(text), dtype)
            for i, (cell, text, dtype) in enumerate(
                zip(cell_columns, text_columns, self.columns.values())
            )
        }
        error_checks = [
            (F.col("file_fault").isNotNull(), fault(F.col("file_fault"))),
            (F.col("_absent").isNotNull(), fault(MISSING_COLUMN, F.col("_absent"))),
            (has_too_many_fields(), fault(TOO_MANY_FIELDS)),
            *(
                (
                    col(text).isNotNull() & col(value).isNull(),
                    build_value_error(BAD_VALUE, name, text),
                )
                for name, text, value in zip(column_names, text_columns, value_columns)
            ),
        ]
        typed_columns = [
            F.col(value).alias(name) for name, value in zip(column_names, value_columns)
        ]
        return records.withColumns(value_columns).select(
            *passthrough_columns,
            *RECORD_KEY_COLUMNS,
            *typed_columns,
            get_first_error(error_checks),
        )

    def records(self, deliveries: DataFrame) -> DataFrame:
        """Return only the valid records from :meth:`check`."""
        return self.check(deliveries).where(F.col(REASON).isNull()).drop(*ERROR_COLUMNS)

    def rejects(self, deliveries: DataFrame) -> DataFrame:
        """Return only the rejected files and records from :meth:`check`."""
        rejected_df = self.check(deliveries).where(F.col(REASON).isNotNull())
        return rejected_df.select(*RECORD_KEY_COLUMNS, *ERROR_COLUMNS)


def get_file_sizes(deliveries: DataFrame) -> DataFrame:
    """Return each file's ID, name and ``n_bytes``, using ``length`` if present to avoid a read."""
    size = (
        F.col("length") if "length" in deliveries.columns else F.octet_length("content")
    )
    return deliveries.select(
        "file_id", "file_name", size.cast("bigint").alias("n_bytes")
    )


def with_header_indexes(blocks: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Add ``_places``: the first index of each column name in the block's header, or -1 if missing."""
    names_array = F.lit(list(column_names)).cast("array<string>")
    header_indexes = F.transform(
        names_array, lambda name: F.array_position("header", name).cast("int") - 1
    )
    return blocks.withColumn("_places", header_indexes)


def explode_records(blocks: DataFrame, file_format: FileFormat) -> DataFrame:
    """Explode blocks into one row per record, with ``record_no`` and ``cells``.

    Each file also gets one row in which both columns are null.
    """
    passthrough_columns = [
        name for name in blocks.columns if name not in ("rows", "first_row")
    ]
    exploded_df = blocks.select(
        *passthrough_columns,
        "first_row",
        F.posexplode_outer("rows").alias("_index", "_row"),
    )
    row_no = F.col("first_row") + F.col("_index")
    is_record = row_no > 0
    # Explode a single-element array so downstream filters reuse the cells instead of re-parsing.
    cells = F.explode(F.array(F.when(is_record, file_format.cells(F.col("_row")))))
    record_no = F.when(is_record, row_no - 1)
    return exploded_df.select(
        *passthrough_columns, record_no.alias("record_no"), cells.alias("cells")
    )


def extract_cells(
    records: DataFrame, file_format: FileFormat, n_columns: int
) -> tuple[DataFrame, list[str], list[str]]:
    """Add a cell column and a text column for each index in ``_places``.

    Return the DataFrame, the cell column names and the text column names. The text is null for
    missing values, and both columns are null if the index is past the end of the record.
    """
    cell_columns = {
        f"_cell{i}": F.expr(f"get(cells, _places[{i}])") for i in range(n_columns)
    }
    text_columns = {
        f"_text{i}": file_format.text(col(cell)) for i, cell in enumerate(cell_columns)
    }
    normalized_columns = {text: tokens_to_null(text) for text in text_columns}
    extracted_df = (
        records.withColumns(cell_columns)
        .withColumns(text_columns)
        .withColumns(normalized_columns)
    )
    return extracted_df, list(cell_columns), list(text_columns)


def has_too_many_fields() -> Column:
    """Return a mask for :func:`explode_records` rows that have more fields than their header."""
    return F.col("cells").isNotNull() & (F.array_size("cells") > F.array_size("header"))
