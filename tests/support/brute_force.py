"""Pure-Python reference parsers for feed files, sharing no parsing code with the library."""

import csv
import datetime as dt
import io
import zipfile
from dataclasses import dataclass, field
from decimal import Decimal
from functools import cache
from xml.dom import minidom

from tests.support.compare import read_input_rows

INTEGER_BITS = {"int": 32, "bigint": 64}

# Tokens parsed as null, and the required columns of each feed.
MISSING_TOKENS = (
    *(
        "",
        "NA",
        "N/A",
        "n/a",
        "<NA>",
        "#NA",
        "#N/A",
        "#N/A N/A",
        "NULL",
        "null",
        "None",
    ),
    *("NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"),
)
FEED_COLUMNS = {
    "coffee_csv": {"Day": "string", "Coffee Type": "string", "Units Sold": "bigint"},
    "bios_csv": {
        "athlete_id": "bigint",
        **dict.fromkeys(["name", "born_date", "born_city", "born_country"], "string"),
        "height_cm": "double",
        "weight_kg": "double",
        "notes": "string",
    },
    "workbooks": {
        "athlete_id": "bigint",
        "games_year": "int",
        **dict.fromkeys(
            ["season", "discipline", "event_name", "country", "team"], "string"
        ),
        "place": "int",
        "tied": "boolean",
        "medal": "string",
        "held_on": "date",
    },
}


@dataclass
class ParsedFile:
    """A file's parse result: a file-level error, or valid and rejected records by record number."""

    file_id: int
    file_name: str
    fault: tuple[str, str | None] | None = None
    n_sheets: int | None = None
    good: dict[int, tuple] = field(default_factory=dict)
    bad: dict[int, tuple] = field(default_factory=dict)


@cache
def files_of(data_dir: str, feed_name: str) -> list[ParsedFile]:
    """Parse all files in a feed, ordered by file ID."""
    columns = FEED_COLUMNS[feed_name]
    files = []
    for row in sorted(
        read_input_rows(data_dir, feed_name), key=lambda row: row["file_id"]
    ):
        file = ParsedFile(row["file_id"], row["file_name"])
        if "csv_text" in row:
            rows = parse_csv_rows(row["csv_text"])
            file.fault = None if rows else ("empty_file", None)
            _validate_records(file, rows, columns, text_as)
        else:
            _validate_records(
                file, _read_sheet_rows(file, row["xlsx_bytes"]), columns, _cast_cell
            )
        files.append(file)
    return files


def valid_records(data_dir: str, feed_name: str) -> list[tuple]:
    """Return ``(file_id, record_no, *values)`` for each valid record, in file order."""
    files = files_of(data_dir, feed_name)
    return [
        (file.file_id, record_no, *values)
        for file in files
        for record_no, values in file.good.items()
    ]


def rejects(data_dir: str, feed_name: str) -> list[tuple]:
    """Return ``(file_id, record_no, reason, column_name, raw_value)`` per rejected file or record."""
    files = files_of(data_dir, feed_name)
    rejected_files = [
        (file.file_id, None, *file.fault, None) for file in files if file.fault
    ]
    return rejected_files + [
        (file.file_id, record_no, *error)
        for file in files
        for record_no, error in file.bad.items()
    ]


def parse_csv_rows(text: str) -> list[list[str]]:
    """Parse the header and records with ``csv.reader``, skipping a leading BOM and blank lines."""
    csv.field_size_limit(2**30)
    lines = io.StringIO(text.removeprefix("\N{BYTE ORDER MARK}"), newline="")
    return [row for row in csv.reader(lines) if row]


def text_as(text: str, dtype: str) -> object:
    """Cast a CSV field to ``dtype``. Raises ``ValueError`` if it is invalid for that type."""
    if dtype == "string":
        return text
    if dtype == "boolean":
        return bool(["false", "true"].index(text.lower()))
    if not set(text) <= set("0123456789+-.eE "):
        raise ValueError(text)
    return float(text) if dtype == "double" else _check_integer_range(int(text), dtype)


def infer_type(raw_values: list[str]) -> str:
    """Return the first type that all the values can be cast to."""
    for dtype in ("bigint", "double", "boolean") if raw_values else ("double",):
        try:
            for text in raw_values:
                text_as(text, dtype)
        except ValueError:
            continue
        return dtype
    return "string"


def parse_iso_date(text: str | None) -> dt.datetime | None:
    """Parse ``YYYY-MM-DD`` as a midnight datetime. Raises ``ValueError`` for other non-empty text."""
    if not text:
        return None
    parsed_date = dt.date.fromisoformat(text)
    if parsed_date.isoformat() != text:
        raise ValueError(text)
    return dt.datetime.combine(parsed_date, dt.time())


def _validate_records(
    file: ParsedFile, rows: list[list], columns: dict[str, str], convert
) -> None:
    header, *records = rows or [[]]
    missing_columns = [name for name in columns if name not in header]
    if file.fault or missing_columns:
        file.fault = file.fault or ("missing_column", missing_columns[0])
        return
    for record_no, record in enumerate(records):
        if len(record) > len(header):
            file.bad[record_no] = ("too_many_fields", None, None)
            continue
        values = []
        for name, dtype in columns.items():
            cell = (record + [None] * len(header))[header.index(name)]
            try:
                values.append(
                    None
                    if cell is None or cell in MISSING_TOKENS
                    else convert(cell, dtype)
                )
            except ValueError:
                file.bad[record_no] = (
                    "bad_value",
                    name,
                    cell if isinstance(cell, str) else str(cell[0]),
                )
                break
        else:
            file.good[record_no] = tuple(values)


def _check_integer_range(value: int, dtype: str) -> int:
    if not -(2 ** (INTEGER_BITS[dtype] - 1)) <= value < 2 ** (INTEGER_BITS[dtype] - 1):
        raise ValueError(value)
    return value


def _cast_cell(cell: str | tuple, dtype: str) -> object:
    """Cast a cell to ``dtype``. Text cells are strings; others are (value, workbook epoch) pairs."""
    if isinstance(cell, str) != (dtype == "string"):
        raise ValueError(cell)
    if dtype == "string":
        return cell
    value, epoch = cell
    if isinstance(value, bool) != (dtype == "boolean"):
        raise ValueError(cell)
    if dtype == "date":
        return epoch + dt.timedelta(int(value))
    if value != int(value):
        raise ValueError(cell)
    return value if dtype == "boolean" else _check_integer_range(int(value), dtype)


def _read_sheet_rows(file: ParsedFile, content: bytes) -> list[list]:
    def read_elements(part: str, tag: str) -> list:
        path = part.lstrip("/") if part.startswith("/") else f"xl/{part}"
        return minidom.parseString(archive.read(path)).getElementsByTagName(tag)

    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        sheet_rel_ids = {
            s.getAttribute("name"): s.getAttribute("r:id")
            for s in read_elements("workbook.xml", "sheet")
        }
    except (zipfile.BadZipFile, KeyError):
        file.fault = ("unreadable", None)
        return []
    file.n_sheets = len(sheet_rel_ids)
    if "results" not in sheet_rel_ids:
        file.fault = ("no_sheet", None)
        return []

    (properties,) = read_elements("workbook.xml", "workbookPr")
    epoch = (
        dt.date(1904, 1, 1)
        if properties.getAttribute("date1904") == "1"
        else dt.date(1899, 12, 30)
    )
    shared_strings = []
    for rel in read_elements("_rels/workbook.xml.rels", "Relationship"):
        if rel.getAttribute("Id") == sheet_rel_ids["results"]:
            row_elements = read_elements(rel.getAttribute("Target"), "row")
        if rel.getAttribute("Type").endswith("sharedStrings"):
            shared_strings = [
                _extract_text(item, "t")
                for item in read_elements(rel.getAttribute("Target"), "si")
            ]

    rows = []
    for row in row_elements:
        cells = [cell for cell in row.getElementsByTagName("c") if cell.childNodes]
        if cells:
            rows.append(
                {
                    ord(c.getAttribute("r")[0])
                    - ord("A"): _cell(c, shared_strings, epoch)
                    for c in cells
                }
            )
    return [[row.get(index) for index in range(max(rows[0]) + 1)] for row in rows]


def _cell(cell, shared_strings: list[str], epoch: dt.date) -> str | tuple | None:
    value = _extract_text(cell, "v")
    match cell.getAttribute("t"):
        case "s":
            return shared_strings[int(value)]
        case "inlineStr":
            return _extract_text(cell, "t")
        case "str":
            return value
        case "b":
            return value == "1", epoch
        case "e":
            return None
    return Decimal(value), epoch


def _extract_text(element, tag: str) -> str:
    text_elements = [
        node
        for node in element.getElementsByTagName(tag)
        if node.parentNode.tagName != "rPh"
    ]
    return "".join(text.data for node in text_elements for text in node.childNodes)
