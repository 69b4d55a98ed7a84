"""Reader for a named sheet in each input XLSX workbook.

Workbooks are parsed in parallel, each by a single task: ZIP archives are not splittable, and the
format limits a sheet to 2**20 rows. Cells are read as stored, and formulas as their cached value.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, count, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tablewright.cluster import spread
from tablewright.functions.classify import first_match, where
from tablewright.functions.parsing import ValueKind
from tablewright.operators.columns import LABEL, POS, select
from tablewright.operators.positions import number_rows
from tablewright.sources import xlsx
from tablewright.sources.feeds import RECORD_KEY_COLUMNS, FileFormat
from tablewright.sources.folders import read_deliveries
from tablewright.sources.inference import load_with_inferred_schema

UNREADABLE = "unreadable"
NO_SHEET = "no_sheet"

_BLOCK_ROWS = 2_000
_CELL_TYPE = pa.struct([("stored_as", pa.string()), ("text", pa.string())])
_BLOCK_SCHEMA = pa.schema(
    [
        ("file_id", pa.int64()),
        ("file_name", pa.string()),
        ("file_fault", pa.string()),
        ("n_sheets", pa.int32()),
        ("date1904", pa.bool_()),
        ("header", pa.list_(pa.string())),
        ("first_row", pa.int64()),
        ("rows", pa.list_(pa.list_(_CELL_TYPE))),
    ]
)

# Serial 0 of each Excel date system, in days since 1970-01-01. The 1900 system includes the
# nonexistent 29 February 1900 (serial 60), so earlier serials must be shifted one day later.
_EPOCH_1900 = -25_569
_EPOCH_1904 = -24_107
_EXCEL_1900_LEAP_DAY_SERIAL = 60
# 0001-01-01 and 9999-12-31, in days since 1970-01-01.
_MIN_EPOCH_DAY = -719_162
_MAX_EPOCH_DAY = 2_932_896
_MILLIS_PER_DAY = 86_400_000


@dataclass(frozen=True)
class SheetFormat(FileFormat):
    """XLSX file format that reads the sheet whose name exactly matches ``sheet_name``.

    Text converts only to string, whole numbers to int or bigint, any number to double, booleans to
    boolean, and serials to date or timestamp_ntz using the workbook's date system. Absent cells and
    error cells are null. A column with values but no header is named ``Unnamed: <ordinal>``. Blocks
    also include ``n_sheets``.
    """

    sheet_name: str

    def blocks(self, deliveries: DataFrame) -> DataFrame:
        files_df = spread(deliveries.select("file_id", "file_name", "content"))
        return files_df.mapInArrow(
            partial(_parse_workbooks, self.sheet_name), from_arrow_schema(_BLOCK_SCHEMA)
        )

    def cells(self, row: Column) -> Column:
        return row

    def text(self, cell: Column) -> Column:
        return cell["text"]

    def value(self, cell: Column, text: Column, dtype: str) -> Column:
        cell_type = cell["stored_as"]
        if dtype == "string":
            return F.when(cell_type == xlsx.TEXT, text)
        if dtype == "boolean":
            return F.when(cell_type == xlsx.BOOLEAN, text == "true")
        return F.when(
            cell_type.isin(xlsx.NUMBER, xlsx.SERIAL), _cast_numeric_cell(text, dtype)
        )

    def kind(self, cell: Column, text: Column) -> Column:
        cell_type = cell["stored_as"]
        is_integer = _cast_numeric_cell(text, "bigint").isNotNull()
        is_date = (cell_type == xlsx.SERIAL) & _cast_numeric_cell(
            text, "date"
        ).isNotNull()
        rules = [
            (text.isNull(), None),
            (cell_type == xlsx.TEXT, ValueKind.TEXT.value),
            (cell_type == xlsx.BOOLEAN, ValueKind.BOOLEAN.value),
            (is_date, where(is_integer, ValueKind.DAY.value, ValueKind.MOMENT.value)),
            (is_integer, ValueKind.INTEGER.value),
        ]
        return first_match(rules, ValueKind.FRACTION.value)

    def display(self, cell: Column, text: Column) -> Column:
        timestamp = F.when(
            cell["stored_as"] == xlsx.SERIAL, _cast_numeric_cell(text, "timestamp_ntz")
        )
        return F.coalesce(timestamp.cast("string"), text)


def read_excel(
    spark: SparkSession, path: str, sheet_name: str, numbered: bool = False
) -> DataFrame:
    """Read one sheet from a workbook or a directory of workbooks, inferring the schema.

    Rows are keyed by ``file_id`` and ``record_no``, and ``numbered`` adds row positions and default
    labels in that order. A workbook that is unreadable or lacks the sheet raises an error; declare
    a ``Feed`` to quarantine such files instead.
    """
    df = load_with_inferred_schema(
        read_deliveries(spark, path), SheetFormat(sheet_name), strict=True
    )
    if not numbered:
        return df
    numbered_df = number_rows(df, RECORD_KEY_COLUMNS).withColumn(LABEL, F.col(POS))
    return select(numbered_df, POS, LABEL, *df.drop(POS, LABEL).columns)


def _cast_numeric_cell(text: Column, dtype: str) -> Column:
    number = text.try_cast("double")
    match dtype:
        case "double":
            return number
        case "int" | "bigint":
            # Cast digit strings directly, since a double would lose precision for IDs above 2**53.
            integer_value = F.when(
                (number == F.rint(number)) & (F.abs(number) < 2.0**63), number
            )
            return where(
                text.rlike(r"\A-?[0-9]+\z"),
                text.try_cast(dtype),
                integer_value.try_cast(dtype),
            )
        case "date":
            return _serial_to_date(number)
        case "timestamp_ntz":
            millis = F.rint(F.pmod(number, F.lit(1)) * _MILLIS_PER_DAY).try_cast("int")
            return F.timestamp_add(
                "MILLISECOND", millis, _serial_to_date(number).cast(dtype)
            )
    raise ValueError(f"unsupported type {dtype!r}")


def _serial_to_date(serial: Column) -> Column:
    is_before_leap_day = (serial > 0) & (serial < _EXCEL_1900_LEAP_DAY_SERIAL)
    epoch_rules = [
        (F.col("date1904"), _EPOCH_1904),
        (is_before_leap_day, _EPOCH_1900 + 1),
    ]
    days = F.floor(serial + first_match(epoch_rules, _EPOCH_1900))
    return F.date_from_unix_date(
        F.when(days.between(_MIN_EPOCH_DAY, _MAX_EPOCH_DAY), days.try_cast("int"))
    )


def _parse_workbooks(
    sheet_name: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file_id, file_name, content in zip(*batch.columns):
            file_info = {"file_id": file_id.as_py(), "file_name": file_name.as_py()}
            try:
                blocks = _read_sheet_blocks(
                    xlsx.Workbook(content.as_py()), sheet_name, file_info
                )
            except xlsx.CORRUPT_FILE_ERRORS:
                blocks = [_build_block(file_info | {"file_fault": UNREADABLE})]
            yield from blocks


def _read_sheet_blocks(
    workbook: xlsx.Workbook, sheet_name: str, file_info: dict
) -> list[pa.RecordBatch]:
    """Read all blocks eagerly: a truncated sheet must emit none, and any row may widen the header."""
    metadata = file_info | {
        "n_sheets": len(workbook.sheets),
        "date1904": workbook.date1904,
    }
    if sheet_name not in workbook.sheets:
        return [_build_block(metadata | {"file_fault": NO_SHEET})]
    rows = workbook.rows(sheet_name)
    header_row = next(rows, {})
    rows = chain([header_row], rows)
    used_indexes = set()
    block_arrays = []
    while block := list(islice(rows, _BLOCK_ROWS)):
        used_indexes.update(*block)
        dense_rows = [
            list(map(row.get, range(max(row, default=-1) + 1))) for row in block
        ]
        block_arrays.append(pa.array([dense_rows], _BLOCK_SCHEMA.field("rows").type))

    column_names = {index: f"Unnamed: {index}" for index in used_indexes}
    column_names |= {index: text for index, (_, text) in header_row.items() if text}
    metadata["header"] = list(
        map(column_names.get, range(max(column_names, default=-1) + 1))
    )
    return [
        _build_block(metadata | {"first_row": start}, cells)
        for start, cells in zip(count(0, _BLOCK_ROWS), block_arrays)
    ]


def _build_block(metadata: dict, rows: pa.Array | None = None) -> pa.RecordBatch:
    columns = {name: [metadata.get(name)] for name in _BLOCK_SCHEMA.names}
    return pa.RecordBatch.from_pydict(columns | {"rows": rows or [None]}, _BLOCK_SCHEMA)
