"""Low-level parser that extracts raw cells from an XLSX sheet, which Spark cannot read natively.

This runs on executors. Header handling, type conversion, date decoding and validation are left to
the Spark expressions in :mod:`tablewright.sources.workbooks`.
"""

import io
import posixpath
import re
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree
from xml.etree.ElementTree import Element
from zipfile import BadZipFile, ZipFile

# Cell storage types. A serial is a number that the workbook formats as a date or time.
TEXT = "text"
NUMBER = "number"
SERIAL = "serial"
BOOLEAN = "boolean"
ERROR = "error"
Cell = tuple[str, str | None]

# Exceptions raised by a corrupt archive, followed by those raised by malformed XML inside it.
CORRUPT_FILE_ERRORS = (BadZipFile, zlib.error, EOFError, OSError, RuntimeError)
CORRUPT_FILE_ERRORS += (SyntaxError, LookupError, ValueError)

# Built-in date and time format IDs, and a pattern for the non-code parts of a custom format.
_DATE_FORMAT_IDS = {str(format_id) for format_id in (*range(14, 23), 45, 46, 47)}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_ESCAPED_CHARACTER = re.compile("_x(00[01][0-9A-Fa-f]|005[Ff])_")
_CHUNK_BYTES = 1 << 16


class Workbook:
    """An in-memory XLSX file."""

    def __init__(self, content: bytes):
        self._archive = ZipFile(io.BytesIO(content))
        main_part = self._links("")["officeDocument"]
        self._parts = self._links(main_part)
        root = self._parse(main_part)
        if not root.tag.endswith("}workbook"):
            raise ValueError("another kind of document")
        self.sheets = {
            sheet.attrib["name"]: self._parts.get(rel_id)
            for sheet in root.iterfind("{*}sheets/{*}sheet")
            for attribute, rel_id in sheet.items()
            if attribute.endswith("}id")
        }
        settings = root.iterfind("{*}workbookPr")
        self.date1904 = any(
            setting.get("date1904") in ("1", "true") for setting in settings
        )

    def rows(self, sheet_name: str) -> Iterator[dict[int, Cell]]:
        """Yield the cells of each non-empty row, keyed by zero-based column index."""
        strings_part = self._parts.get("sharedStrings")
        shared_strings = (
            [_extract_text(item) for item in self._stream(strings_part, "*")]
            if strings_part
            else []
        )
        date_styles = self._date_styles()
        column_indexes = _ColumnIndexCache()
        for row in self._stream(self.sheets[sheet_name], "*/{*}sheetData"):
            cells, index = {}, -1
            for element in row:
                address = element.get("r")
                index = (
                    column_indexes[address.rstrip("0123456789")]
                    if address
                    else index + 1
                )
                if cell := _cell(element, shared_strings, date_styles):
                    cells[index] = cell
            if cells:
                yield cells

    def _parse(self, part: str) -> Element:
        return ElementTree.fromstring(self._archive.read(part))

    def _stream(self, part: str, parent_path: str) -> Iterator[Element]:
        """Yield the children of ``parent_path``, parsing the part in chunks to bound memory use."""
        builder = ElementTree.TreeBuilder()
        document = builder.start("document", {})
        parser = ElementTree.XMLParser(target=builder)
        with self._archive.open(part) as stream:
            while chunk := stream.read(_CHUNK_BYTES):
                for parent in document.findall(parent_path):
                    yield from parent[:-1]
                    del parent[:-1]
                parser.feed(chunk)
        parser.close()
        yield from document.findall(f"{parent_path}/*")

    def _links(self, part: str) -> dict[str, str]:
        """Return the relationship targets of ``part``, keyed by both relationship ID and type."""
        folder, name = posixpath.split(part)
        targets = {}
        for rel in self._parse(posixpath.join(folder, "_rels", f"{name}.rels")):
            target = posixpath.normpath(
                posixpath.join(folder, rel.attrib["Target"])
            ).lstrip("/")
            targets[rel.attrib["Id"]] = targets[
                posixpath.basename(rel.attrib["Type"])
            ] = target
        return targets

    def _date_styles(self) -> set[str]:
        if "styles" not in self._parts:
            return set()
        styles = self._parse(self._parts["styles"])
        format_ids = _DATE_FORMAT_IDS | {
            custom_format.get("numFmtId")
            for custom_format in styles.iterfind("{*}numFmts/{*}numFmt")
            if re.search(
                "(?i)[ymdhs]",
                _FORMAT_LITERALS.sub("", custom_format.get("formatCode", "")),
            )
        }
        cell_styles = enumerate(styles.iterfind("{*}cellXfs/{*}xf"))
        return {
            str(index)
            for index, style in cell_styles
            if style.get("numFmtId") in format_ids
        }


class _ColumnIndexCache(dict):
    """A memoized mapping from column letters to zero-based column indexes."""

    def __missing__(self, letters: str) -> int:
        if not re.fullmatch("[A-Z]{1,3}", letters):
            raise ValueError(f"no column is called {letters!r}")
        prefix_value = self[letters[:-1]] + 1 if len(letters) > 1 else 0
        return self.setdefault(letters, prefix_value * 26 + ord(letters[-1]) - ord("A"))


def _cell(
    element: Element, shared_strings: list[str], date_styles: set[str]
) -> Cell | None:
    namespace = element.tag[:-1]
    cell_type = element.get("t", "n")
    if cell_type == "inlineStr":
        inline_string = element.find(namespace + "is")
        return None if inline_string is None else (TEXT, _extract_text(inline_string))
    value = element.findtext(namespace + "v")
    if value is None or (not value and cell_type != "str"):
        return None
    if cell_type == "s":
        return TEXT, shared_strings[int(value)]
    if cell_type == "n":
        return SERIAL if element.get("s", "0") in date_styles else NUMBER, value
    if cell_type == "b":
        return BOOLEAN, "true" if value in ("1", "true") else "false"
    return (ERROR, None) if cell_type == "e" else (TEXT, _unescape(value))


def _extract_text(item: Element) -> str:
    """Return the plain text or concatenated rich text runs, excluding phonetic hints."""
    text = ""
    for child in item:
        if child.tag.endswith("}t"):
            text += _unescape(child.text or "")
        elif child.tag.endswith("}r"):
            text += _extract_text(child)
    return text


def _unescape(text: str) -> str:
    if "_x" not in text:
        return text
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
