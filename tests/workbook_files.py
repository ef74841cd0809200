"""Test helpers that build xlsx files from Python values."""

import io
import zipfile
from dataclasses import dataclass
from datetime import datetime, timedelta
from xml.sax.saxutils import escape, quoteattr

_MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_DOCUMENT_RELS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

# Number formats, indexed by cell style.
NUMBER_FORMATS = [0, 22, r"yyyy\-mm\-dd\ hh:mm", '[Red]0.0" days"', "[h]"]
BUILT_IN_DATE = 1
CUSTOM_DATE = 2
CUSTOM_NUMBER = 3
ELAPSED_HOURS = 4


@dataclass
class RawCell:
    """A cell defined by its raw XML attributes and content."""

    attributes: str
    content: str


def build_workbook(rows, from_1904=False, shared=True, extra_strings=""):
    """Build a workbook with `rows` in its first tab (sheet2.xml), skipping None rows and values."""
    shared_strings = []

    def cell_xml(address, value):
        if isinstance(value, int) and float(value) != value:
            # Numeric cells are doubles, so ids that would lose precision are stored as text.
            value = str(value)
        if isinstance(value, datetime):
            epoch = datetime(1904, 1, 1) if from_1904 else datetime(1899, 12, 30)
            value = RawCell(
                f's="{BUILT_IN_DATE}"', f"<v>{(value - epoch) / timedelta(days=1)}</v>"
            )
        elif isinstance(value, str):
            text_xml = f'<t xml:space="preserve">{escape(value)}</t>'
            shared_strings.append(f"<si>{text_xml}</si>")
            index = extra_strings.count("<si>") + len(shared_strings) - 1
            inline_cell = RawCell('t="inlineStr"', f"<is>{text_xml}</is>")
            value = RawCell('t="s"', f"<v>{index}</v>") if shared else inline_cell
        elif not isinstance(value, RawCell):
            value = RawCell("", f"<v>{value}</v>")
        return f'<c r="{address}" {value.attributes}>{value.content}</c>'

    def row_xml(row_number, values):
        cells = (
            cell_xml(f"{_column_letters(i)}{row_number}", v)
            for i, v in enumerate(values)
            if v is not None
        )
        return f'<row r="{row_number}">{"".join(cells)}</row>'

    sheet_data = "".join(
        row_xml(n, values) for n, values in enumerate(rows, 1) if values is not None
    )
    return build_xlsx_package(
        sheet_data, extra_strings + "".join(shared_strings), from_1904
    )


def build_xlsx_package(sheet_data, shared_strings="", from_1904=False):
    custom_formats = {
        164 + index: code
        for index, code in enumerate(NUMBER_FORMATS)
        if isinstance(code, str)
    }
    formats_xml = "".join(
        f'<numFmt numFmtId="{format_id}" formatCode={quoteattr(code)}/>'
        for format_id, code in custom_formats.items()
    )
    format_ids = [
        164 + index if isinstance(code, str) else code
        for index, code in enumerate(NUMBER_FORMATS)
    ]
    styles_xml = "".join(f'<xf numFmtId="{format_id}"/>' for format_id in format_ids)
    parts = {
        "_rels/.rels": _relationships_xml(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": (
            f'<workbook xmlns="{_MAIN_NS}" xmlns:r="{_DOCUMENT_RELS_NS}"><workbookPr date1904="{int(from_1904)}"/>'
            '<sheets><sheet name="Datos" sheetId="2" r:id="rId2"/>'
            '<sheet name="Avisos" sheetId="1" r:id="rId1"/></sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": _relationships_xml(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("styles", "styles.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/worksheets/sheet1.xml": _sheet_xml(
            '<row r="2"><c r="A2"><v>-1</v></c></row>'
        ),
        "xl/worksheets/sheet2.xml": _sheet_xml(sheet_data),
        "xl/styles.xml": (
            f'<styleSheet xmlns="{_MAIN_NS}"><numFmts>{formats_xml}</numFmts>'
            f"<cellXfs>{styles_xml}</cellXfs></styleSheet>"
        ),
        "xl/sharedStrings.xml": f'<sst xmlns="{_MAIN_NS}">{shared_strings}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def _sheet_xml(sheet_data):
    return (
        f'<worksheet xmlns="{_MAIN_NS}"><sheetData>{sheet_data}</sheetData></worksheet>'
    )


def _relationships_xml(*relationships):
    elements = (
        f'<Relationship Id="rId{n}" Type="{_DOCUMENT_RELS_NS}/{rel_type}" Target="{target}"/>'
        for n, (rel_type, target) in enumerate(relationships, 1)
    )
    return (
        f'<Relationships xmlns="{_PACKAGE_RELS_NS}">{"".join(elements)}</Relationships>'
    )


def _column_letters(index):
    return (_column_letters(index // 26 - 1) if index >= 26 else "") + chr(
        ord("A") + index % 26
    )


def save_files(folder, files):
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)
