"""Helpers for building XLSX test files with cell-level control."""

import datetime as dt
import io
import zipfile
from dataclasses import dataclass
from xml.sax.saxutils import escape, quoteattr

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
DOCUMENT_RELS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

# Cell style 1 is a built-in date format, 2 is a custom date format, and 3 is a number format
# containing the literal "days".
STYLES_XML = f"""<styleSheet xmlns="{SPREADSHEET_NS}"><numFmts>
<numFmt numFmtId="164" formatCode="yyyy\\-mm\\-dd hh:mm"/>
<numFmt numFmtId="165" formatCode="[Red]0 &quot;days&quot;"/></numFmts>
<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>
</styleSheet>"""


@dataclass(frozen=True)
class RawCell:
    """A cell defined by its raw XML attributes and content."""

    attributes: str
    content: str = ""


ERROR_CELL = RawCell('t="e"', "<v>#DIV/0!</v>")
STYLED_BLANK = RawCell('s="1"')


def build_workbook(
    sheets: dict[str, list[list] | str], date1904: bool = False
) -> bytes:
    """Build an XLSX file from named sheets, given as rows (``None`` omits a cell) or raw XML."""
    shared_strings: list[str] = []
    epoch = dt.date(1904, 1, 1) if date1904 else dt.date(1899, 12, 30)
    parts, sheets_xml = {}, ""
    relationships = [("styles", "styles.xml"), ("sharedStrings", "/xl/texts.xml")]
    for name, rows in sheets.items():
        # Number parts in reverse sheet order so readers must resolve them through relationships.
        part_name = f"worksheets/sheet{len(sheets) - len(parts)}.xml"
        parts[f"xl/{part_name}"] = (
            rows
            if isinstance(rows, str)
            else _build_sheet_xml(rows, shared_strings, epoch)
        )
        id_attributes = f'sheetId="{len(parts)}" r:id="rId{len(relationships)}"'
        sheets_xml += f"<sheet name={quoteattr(name)} {id_attributes}/>"
        relationships.append(("worksheet", part_name))
    shared_strings_xml = "".join(
        f'<si><t xml:space="preserve">{escape(text)}</t></si>'
        for text in shared_strings
    )
    parts |= {
        "_rels/.rels": build_relationships_xml([("officeDocument", "xl/workbook.xml")]),
        "xl/_rels/workbook.xml.rels": build_relationships_xml(relationships),
        "xl/workbook.xml": (
            f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{DOCUMENT_RELS_NS}"><workbookPr date1904="{int(date1904)}"/>'
            f"<sheets>{sheets_xml}</sheets></workbook>"
        ),
        "xl/styles.xml": STYLES_XML,
        "xl/texts.xml": f'<sst xmlns="{SPREADSHEET_NS}">{shared_strings_xml}</sst>',
    }
    return build_zip(parts)


def build_zip(parts: dict[str, str]) -> bytes:
    """Build a ZIP archive from a mapping of entry names to text content."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def build_relationships_xml(relationships: list[tuple[str, str]]) -> str:
    """Build the XML for a ``.rels`` part from ``(type, target)`` pairs."""
    relationships_xml = "".join(
        f'<Relationship Id="rId{index}" Type="{DOCUMENT_RELS_NS}/{rel_type}" Target="{target}"/>'
        for index, (rel_type, target) in enumerate(relationships)
    )
    return (
        f'<Relationships xmlns="{PACKAGE_RELS_NS}">{relationships_xml}</Relationships>'
    )


def _build_sheet_xml(
    rows: list[list], shared_strings: list[str], epoch: dt.date
) -> str:
    rows_xml = ""
    for row_no, row in enumerate(rows, 1):
        cells = {
            i: _to_raw_cell(value, shared_strings, epoch)
            for i, value in enumerate(row)
            if value is not None
        }
        cell_elements = (
            f'<c r="{_column_letters(i)}{row_no}" {c.attributes}>{c.content}</c>'
            for i, c in cells.items()
        )
        rows_xml += f'<row r="{row_no}">{"".join(cell_elements)}</row>'
    return f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'


def _to_raw_cell(value: object, shared_strings: list[str], epoch: dt.date) -> RawCell:
    if isinstance(value, RawCell):
        return value
    if isinstance(value, bool):
        return RawCell('t="b"', f"<v>{int(value)}</v>")
    if isinstance(value, dt.date):
        return RawCell('s="1"', f"<v>{(value - epoch).days}</v>")
    if isinstance(value, str):
        shared_strings.append(value)
        return RawCell('t="s"', f"<v>{len(shared_strings) - 1}</v>")
    return RawCell("", f"<v>{value}</v>")


def _column_letters(index: int) -> str:
    return (_column_letters(index // 26 - 1) if index >= 26 else "") + chr(
        ord("A") + index % 26
    )
