"""Parse the first worksheet of an XLSX workbook, for which Spark has no built-in reader.

This runs on executors and only extracts cells: a date as its `serial` (days since 1899-12-30), and
any other value as its raw `text`, plus `number` if it is numeric. Casting and validation are left
to column expressions. The module has no package imports, so it can be serialized with a task.
"""

from __future__ import annotations

import hashlib
import io
import lzma
import posixpath
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta
from itertools import islice
from xml.etree import ElementTree
from xml.etree.ElementTree import Element
from zipfile import BadZipFile, ZipFile

import pyarrow as pa

_CELL_TYPE = pa.struct(
    {
        "col_no": pa.int32(),
        "header": pa.string(),
        "text": pa.string(),
        "number": pa.float64(),
        "serial": pa.float64(),
    }
)
ROW_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "src_row": pa.int64(),
        "cells": pa.list_(_CELL_TYPE),
        "error": pa.string(),
        "digest": pa.binary(),
    }
)
_ROWS_PER_BATCH = 10_000
_CHUNK_BYTES = 16_384
_COLUMN_LETTER_OFFSET = ord("A") - 1

_EPOCH = datetime(1899, 12, 30)
_DAY = timedelta(days=1)
_MIN_DATE_SERIAL = (datetime.min - _EPOCH) / _DAY
_MAX_DATE_SERIAL = (datetime.max.replace(microsecond=0) - _EPOCH) / _DAY
_EPOCH_1904_SERIAL = (datetime(1904, 1, 1) - _EPOCH) / _DAY

# Built-in number formats for dates and times (ECMA-376, part 1, 18.8.30).
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
# Parts of a custom format whose letters are not date fields: quotes, escapes, colours and locales.
_FORMAT_LITERAL_PATTERN = re.compile(
    r'"[^"]*"|[\\_*].|\[(?![hms]+\])[^\]]*\]', re.IGNORECASE
)
# Escape sequences for control characters in cell text. Surrogate code units are excluded.
_ESCAPE_PATTERN = re.compile(r"_x(?![dD][89a-fA-F])([0-9a-fA-F]{4})_")
_CORRUPT_FILE_ERRORS = (
    BadZipFile,
    zlib.error,
    lzma.LZMAError,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def decode_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decode (file_path, content) into sheet rows. Row 1 is always emitted and holds any error."""
    for batch in batches:
        for path, content in zip(batch["file_path"].to_pylist(), batch["content"]):
            digests = {1: hashlib.sha256(content.as_buffer()).digest()}
            # Buffer all rows of a file, because corruption may only be detected in its last bytes.
            try:
                rows = _read_first_sheet(ZipFile(io.BytesIO(content.as_py())))
                decoded = list(
                    _to_record_batches(
                        (path, n, row, None, digests.get(n)) for n, row in rows
                    )
                )
            except _CORRUPT_FILE_ERRORS as error:
                reason = f"{type(error).__name__}: {error}"
                decoded = _to_record_batches(iter([(path, 1, [], reason, digests[1])]))
            yield from decoded


def _to_record_batches(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.record_batch(list(zip(*chunk)), schema=ROW_SCHEMA)


def _read_first_sheet(archive: ZipFile) -> Iterator[tuple[int, list[tuple]]]:
    """Yield each non-empty data row, then the header row, even if it is empty."""
    workbook_part = _read_relationships(archive, "")["officeDocument"]
    workbook = ElementTree.fromstring(archive.read(workbook_part))
    namespace = workbook.tag.removesuffix("workbook")
    parts = _read_relationships(archive, workbook_part)
    shared_items = (
        _children(archive, parts["sharedStrings"], "*")
        if "sharedStrings" in parts
        else []
    )
    shared_strings = [_extract_text(item, namespace) for item in shared_items]
    date_systems = (
        _read_date_systems(archive, parts["styles"], workbook)
        if "styles" in parts
        else {}
    )
    first_sheet = workbook.findall("{*}sheets/{*}sheet")[0]
    (rel_id,) = (value for name, value in first_sheet.items() if name.endswith("}id"))

    headers: dict[int, str] = {}
    row_no = 0
    for row in _children(archive, parts[rel_id], "*/{*}sheetData"):
        prev_row_no = row_no
        row_no = int(row.get("r", row_no + 1))
        if row_no <= prev_row_no:
            raise ValueError(f"row {row_no} follows row {prev_row_no}")
        cells, col_no = [], 0
        for cell in row:
            col_no = (
                _column_number(cell.get("r", "").rstrip("0123456789")) or col_no + 1
            )
            if value := _parse_cell(cell, namespace, shared_strings, date_systems):
                cells.append((col_no, headers.get(col_no), *value))
        if row_no == 1:
            headers = {col_no: text for col_no, _, text, _, _ in cells if text}
        elif cells:
            yield row_no, cells
    yield 1, [(col_no, text, text, None, None) for col_no, text in headers.items()]


def _parse_cell(
    cell: Element,
    namespace: str,
    shared_strings: list[str],
    date_systems: dict[str, int],
) -> tuple[str | None, float | None, float | None] | None:
    """Return the cell as (text, number, serial), or None for an empty or error cell."""
    cell_type = cell.get("t", "n")
    raw_value = cell.findtext(namespace + "v")
    if cell_type == "inlineStr":
        raw_value = "".join([_extract_text(item, namespace) for item in cell])
    elif cell_type == "s" and raw_value:
        raw_value = shared_strings[int(raw_value)]
    if not raw_value or cell_type == "e":
        return None
    if cell_type == "b":
        return raw_value, float(raw_value in ("1", "true")), None
    if cell_type == "d":
        return (
            None,
            None,
            (datetime.fromisoformat(raw_value).replace(tzinfo=None) - _EPOCH) / _DAY,
        )
    if cell_type != "n":
        return raw_value, None, None

    number = float(raw_value)
    date_system = date_systems.get(cell.get("s", "0"))
    if (
        date_system
        and _MIN_DATE_SERIAL
        <= (serial := _to_date_serial(number, date_system))
        <= _MAX_DATE_SERIAL
    ):
        return None, None, serial
    return raw_value, number, None


def _to_date_serial(number: float, date_system: int) -> float:
    if date_system == 1904:
        return number + _EPOCH_1904_SERIAL
    # Day 60 in the 1900 system is the nonexistent 29 February 1900, so earlier days are off by one.
    return number + 1 if number < 60 else number


def _column_number(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - _COLUMN_LETTER_OFFSET
    return number


def _extract_text(item: Element, namespace: str) -> str:
    """Extract plain text and rich text runs, excluding any phonetic guides."""
    text = item.findtext(namespace + "t", "")
    for run in item.findall(namespace + "r"):
        text += run.findtext(namespace + "t", "")
    return (
        _ESCAPE_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _read_date_systems(
    archive: ZipFile, part: str, workbook: Element
) -> dict[str, int]:
    """Map the index of each date-formatted style to the workbook's date system."""
    styles = ElementTree.fromstring(archive.read(part))
    is_date_format = dict.fromkeys(map(str, _DATE_FORMAT_IDS), True)
    for custom_format in styles.findall("{*}numFmts/{*}numFmt"):
        fields = _FORMAT_LITERAL_PATTERN.sub(
            "", custom_format.get("formatCode", "")
        ).lower()
        is_date_format[custom_format.get("numFmtId")] = any(
            letter in fields for letter in "ymdhs"
        )
    uses_1904 = any(
        props.get("date1904") in ("1", "true")
        for props in workbook.findall("{*}workbookPr")
    )
    return {
        str(index): 1904 if uses_1904 else 1900
        for index, style in enumerate(styles.findall("{*}cellXfs/{*}xf"))
        if is_date_format.get(style.get("numFmtId"))
    }


def _read_relationships(archive: ZipFile, part: str) -> dict[str, str]:
    """Return the archive members that `part` references, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part)
    targets = {}
    for rel in _children(archive, posixpath.join(folder, "_rels", f"{name}.rels"), "*"):
        member = posixpath.normpath(
            posixpath.join(folder, rel.attrib["Target"])
        ).lstrip("/")
        targets[rel.attrib["Id"]] = targets[posixpath.basename(rel.attrib["Type"])] = (
            member
        )
    return targets


def _children(archive: ZipFile, part: str, path: str) -> Iterator[Element]:
    """Stream the children of the element at `path`, releasing them once they are consumed.

    This leaves tree building to the C parser; `iterparse` would run Python for every element.
    """
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)
    with archive.open(part) as stream:
        while chunk := stream.read(_CHUNK_BYTES):
            parser.feed(chunk)
            for parent in document.findall(path):
                yield from parent[:-1]
                del parent[:-1]
    parser.close()
    for parent in document.findall(path):
        yield from parent
