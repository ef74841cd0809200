"""Test the workbook jobs on the sample files against a plain Python reference implementation."""

import contextlib
import io
import re
import zipfile
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal
from xml.etree import ElementTree

import pytest

from tests.support import to_multiset, query, to_tuples
from wardlake.plans.full_load import load_workbooks
from wardlake.plans.ingest.workbooks import check_workbooks, scan_excel
from wardlake.streaming.ingest import stream_workbook_activities

HEADER_ALIASES = {"fechaHora": "timestamp", "nombre": "habitacion", "estado": "status"}
TIME_FORMATS = ["", " %H:%M", " %H:%M:%S", " %H:%M:%S.%f", " %I:%M %p", " %I:%M:%S %p"]
TIMESTAMP_FORMATS = [
    date_fmt + time_fmt
    for date_fmt in ("%Y-%m-%d", "%m/%d/%Y", "%d/%m/%Y")
    for time_fmt in TIME_FORMATS
]
UNPARSED = object()


def read_cells(content):
    """Map (row, column) to value. Supports only the XLSX parts and two date styles in the samples."""
    archive = zipfile.ZipFile(io.BytesIO(content))
    parts = {
        name: ElementTree.fromstring(archive.read(name)) for name in archive.namelist()
    }
    workbook = parts["xl/workbook.xml"]
    uses_1904_epoch = workbook.find("{*}workbookPr").get("date1904")
    shared_strings = [
        "".join(item.itertext()) for item in parts.get("xl/sharedStrings.xml", [])
    ]
    first_sheet_id = workbook.find(".//{*}sheet").get("sheetId")
    cells = {}
    for cell in parts[f"xl/worksheets/sheet{first_sheet_id}.xml"].findall(".//{*}c"):
        value = cell.findtext("{*}v")
        if cell.get("t") == "inlineStr":
            value = "".join(cell.itertext())
        elif cell.get("t") == "s":
            value = shared_strings[int(value)]
        elif value is None or cell.get("t") == "e":
            continue
        elif cell.get("s") in ("1", "2"):
            value = parse_excel_serial(value) + timedelta(
                days=1462 if uses_1904_epoch else 0
            )
        else:
            value = float(value)
        if value != "":
            cells[int(cell.get("r")[1:]), ord(cell.get("r")[0]) - 64] = value
    return cells


def parse_excel_serial(text):
    return datetime(1899, 12, 30) + timedelta(seconds=round(Decimal(text) * 86_400))


def parse_cell_timestamp(value):
    if not isinstance(value, str):
        return value
    text = value.strip(" ")
    if re.fullmatch(r"\d{5}(\.\d+)?", text):
        return parse_excel_serial(text)
    for fmt in TIMESTAMP_FORMATS:
        with contextlib.suppress(ValueError):
            return datetime.strptime(text.replace("T", " "), fmt)
    return UNPARSED if text else None


def parse_cell_id(value):
    if isinstance(value, float) or re.fullmatch(r" *[+-]?\d+(\.\d+)? *", str(value)):
        return int(Decimal(value))
    return None


@pytest.fixture(scope="module")
def sample(samples):
    """Return the sample directory and the cells of each readable workbook, keyed by path."""
    data_dir = str(samples / "sf0.1")
    cells_by_file = {}
    for path, content in sorted(to_tuples(query(data_dir, "FROM workbooks"))):
        with contextlib.suppress(zipfile.BadZipFile):
            cells_by_file[path] = read_cells(content)
    return data_dir, cells_by_file


def read_workbook_records(cells_by_file, *kinds):
    """Map (file path, row number) to a record keyed by header, in source order."""
    records = defaultdict(lambda: defaultdict(lambda: None))
    for kind in kinds:
        for path in (path for path in cells_by_file if path.endswith(f"/{kind}.xlsx")):
            for (row, column), value in cells_by_file[path].items():
                if row > 1:
                    header = cells_by_file[path][1, column]
                    records[path, row][HEADER_ALIASES.get(header, header)] = value
    return records


def test_scanned_cells_match_reference(spark, sample):
    data_dir, cells_by_file = sample
    expected = [
        (path, row, column, cells[1, column])
        + tuple(
            value if isinstance(value, value_type) else None
            for value_type in (str, float, datetime)
        )
        for path, cells in cells_by_file.items()
        for (row, column), value in cells.items()
        if row > 1
    ]
    assert to_multiset(scan_excel(spark, data_dir)) == to_multiset(expected)


def test_readable_file_row_counts_match_reference(spark, sample):
    data_dir, cells_by_file = sample
    readable_df = check_workbooks(spark, data_dir).filter("verdict != 'unreadable'")
    expected = {
        path: len({row for row, _ in cells} - {1})
        for path, cells in cells_by_file.items()
    }
    assert dict(to_tuples(readable_df.select("file_path", "data_rows"))) == expected


def test_streamed_activities_match_reference(spark, sample):
    data_dir, cells_by_file = sample
    expected = []
    for source_location, row in read_workbook_records(
        cells_by_file, "LogActividades1", "LogActividades2"
    ).items():
        event_ts = parse_cell_timestamp(row["timestamp"])
        ids = parse_cell_id(row["idPaciente"]), parse_cell_id(row["idHabitacion"])
        expected.append(
            (
                *source_location,
                *ids,
                None if event_ts is UNPARSED else event_ts,
                row["actividad"],
            )
        )
    assert to_multiset(stream_workbook_activities(spark, data_dir)) == to_multiset(
        expected
    )


def test_load_summary_matches_reference(spark, sample):
    data_dir, cells_by_file = sample
    expected, delivered_ids, loaded_ids = [], {}, {}
    for table, kind, key, text_column, max_length in (
        ("patients", "Pacientes", "idPaciente", "genero", 20),
        ("rooms", "Habitaciones", "idHabitacion", "habitacion", 100),
    ):
        rows = read_workbook_records(cells_by_file, kind).values()
        delivered_ids[key] = {parse_cell_id(row[key]) for row in rows} - {None}
        loaded_ids[key] = {
            parse_cell_id(row[key])
            for row in rows
            if len(row[text_column] or "") <= max_length
        } | {None}
        rows_written = len(loaded_ids[key]) - 1
        expected.append((table, rows_written, len(rows) - rows_written, 0, None, None))

    def get_timestamp_range(rows):
        timestamps = list(
            filter(None, (parse_cell_timestamp(row["timestamp"]) for row in rows))
        )
        return min(timestamps), max(timestamps)

    for table, collection, key, kinds in (
        (
            "activity_log",
            "patient_docs",
            "idPaciente",
            ["LogActividades1", "LogActividades2"],
        ),
        ("room_log", "room_docs", "idHabitacion", ["LogHabitacion"]),
    ):
        rows = read_workbook_records(cells_by_file, *kinds).values()
        parseable_rows = [
            row
            for row in rows
            if parse_cell_timestamp(row["timestamp"]) is not UNPARSED
        ]
        stored_rows = [
            row
            for row in parseable_rows
            if all(parse_cell_id(row[k]) in ids for k, ids in loaded_ids.items())
        ]
        embedded_rows = [
            row
            for row in parseable_rows
            if parse_cell_id(row[key]) in delivered_ids[key]
        ]
        expected.append(
            (
                table,
                len(stored_rows),
                len(rows) - len(stored_rows),
                0,
                *get_timestamp_range(stored_rows),
            )
        )
        expected.append(
            (
                collection,
                len(delivered_ids[key]),
                0,
                len(embedded_rows),
                *get_timestamp_range(embedded_rows),
            )
        )
    assert to_multiset(load_workbooks(spark, data_dir)) == to_multiset(expected)
