"""Test reading, validating and loading workbooks."""

import json
import random
from pathlib import Path

import pyarrow as pa
import pytest

from tests.clinics import generate_edge_case_clinic
from tests.support import parse_ts, to_multiset, query, to_tuples, write_tables
from tests.workbook_files import (
    BUILT_IN_DATE,
    CUSTOM_DATE,
    CUSTOM_NUMBER,
    ELAPSED_HOURS,
    RawCell,
    build_xlsx_package,
    save_files,
    build_workbook,
)
from wardlake import schemas
from wardlake.jobs import JOBS
from wardlake.plans.full_load import load_workbooks, workbooks_to_reports
from wardlake.plans.ingest.admission import DeliveryRejectedError
from wardlake.plans.ingest.workbooks import check_workbooks, scan_excel
from wardlake.sources.xlsx import decode_files
from wardlake.streaming.ingest import stream_workbook_activities

PATIENT_HEADERS = ["idPaciente", "edad", "genero"]
ACTIVITY_HEADERS = ["idPaciente", "idHabitacion", "timestamp", "actividad"]
DST_GAP_TIMESTAMP = parse_ts("2024-03-10 02:30:00")

# These files are synthetic and intentionally corrupt.
UNREADABLE_FILES = {
    "a/empty.xlsx": b"",
    "b/LogActividades1.xlsx": b"idPaciente;idHabitacion\n1;2\n",
    "c/LogActividades1.xlsx": build_workbook([ACTIVITY_HEADERS, [1, 2]])[:900],
    "d/Pacientes.xlsx": build_xlsx_package(
        '<row r="2"><c r="A2"><v>1</v></c></row><row r="3"><c'
    ),
    "e/Pacientes.xlsx": build_xlsx_package(
        '<row r="2"><c r="A2" t="s"><v>5</v></c></row>'
    ),
}


def as_table(folder, files):
    return write_tables(folder, {schemas.WORKBOOKS: list(files.items())})


def test_scan_resolves_cell_types_and_positions(spark, tmp_path):
    rich_text_xml = "<si><r><rPr><b/></rPr><t>ne</t></r><r><t>grita</t></r><rPh><t>guide</t></rPh></si>"
    cases = [
        (" 007 ", (" 007 ", None, None)),
        ("a_x000D_b <&> 🙂", ("a\rb <&> 🙂", None, None)),
        (RawCell('t="s"', "<v>0</v>"), ("negrita", None, None)),
        (RawCell('t="inlineStr"', "<is><t>45356</t></is>"), ("45356", None, None)),
        (RawCell('t="str"', "<f>A1</f><v>result</v>"), ("result", None, None)),
        (RawCell("", "<f>1+1</f><v>2</v>"), (None, 2.0, None)),
        (RawCell('t="b"', "<v>1</v>"), (None, 1.0, None)),
        (RawCell(f't="b" s="{BUILT_IN_DATE}"', "<v>0</v>"), (None, 0.0, None)),
        (RawCell(f's="{CUSTOM_NUMBER}"', "<v>45356.5</v>"), (None, 45356.5, None)),
        (RawCell(f's="{BUILT_IN_DATE}"', "<v>1E+20</v>"), (None, 1e20, None)),
        (DST_GAP_TIMESTAMP, (None, None, DST_GAP_TIMESTAMP)),
        (
            RawCell(f's="{CUSTOM_DATE}"', "<v>45356.99999999</v>"),
            (None, None, parse_ts("2024-03-06")),
        ),
        (
            RawCell(f's="{ELAPSED_HOURS}"', "<v>1.5</v>"),
            (None, None, parse_ts("1900-01-01 12:00")),
        ),
        (
            RawCell('t="d"', "<v>2024-03-10T02:30:00</v>"),
            (None, None, DST_GAP_TIMESTAMP),
        ),
        ("", None),
        (RawCell('t="e"', "<v>#N/A</v>"), None),
        (RawCell(f's="{BUILT_IN_DATE}"', ""), None),
    ]
    files = {
        "cases": build_workbook(
            [[None, "h"], *([None, cell] for cell, _ in cases)],
            extra_strings=rich_text_xml,
        ),
        "1904": build_workbook(
            [None, None, [None] * 27 + [DST_GAP_TIMESTAMP]], from_1904=True
        ),
        "unplaced": build_xlsx_package("<row/><row><c/><c><v>3</v></c></row>"),
    }
    expected = [
        ("cases", n, 2, "h", *value) for n, (_, value) in enumerate(cases, 2) if value
    ]
    expected.append(("1904", 3, 28, None, None, None, DST_GAP_TIMESTAMP))
    expected.append(("unplaced", 2, 2, None, None, 3.0, None))
    assert to_multiset(scan_excel(spark, as_table(tmp_path, files))) == to_multiset(
        expected
    )


@pytest.mark.parametrize("deliver", [as_table, save_files])
def test_unreadable_files_are_reported_and_yield_no_cells(spark, tmp_path, deliver):
    file_path = "reenvío 1 %41+/Pacientes.xlsx"
    data_dir = deliver(
        tmp_path / "con espacio",
        {**UNREADABLE_FILES, file_path: build_workbook([["edad"], [7]])},
    )
    cells_df = scan_excel(spark, data_dir, str(tmp_path / "out"))
    assert to_tuples(cells_df) == [(file_path, 2, 1, "edad", None, 7.0, None)]
    reported_files = query(
        tmp_path / "out", "SELECT file_path FROM unreadable_files WHERE error <> ''"
    )
    assert sorted(reported_files["file_path"].to_pylist()) == list(UNREADABLE_FILES)


def test_random_corruption_yields_error_or_original_rows():
    def decode_rows(content):
        batch = pa.record_batch({"file_path": ["file"], "content": [bytes(content)]})
        decoded_batches = decode_files(iter([batch]))
        return [
            row
            for decoded_batch in decoded_batches
            for row in decoded_batch.drop_columns("digest").to_pylist()
        ]

    original_bytes = build_workbook(
        [ACTIVITY_HEADERS, [1, 2, DST_GAP_TIMESTAMP, "Llegada"]]
    )
    expected = decode_rows(original_bytes)
    rng = random.Random(6)
    for offset in range(len(original_bytes)):
        # Intentionally corrupt one byte; 12 and 14 are also ZIP compression method IDs (bzip2, LZMA).
        for byte in (12, 14, rng.randrange(256)):
            rows = decode_rows(
                original_bytes[:offset] + bytes([byte]) + original_bytes[offset + 1 :]
            )
            assert rows == expected or (len(rows) == 1 and rows[0]["error"])
        assert decode_rows(original_bytes[:offset])[0]["error"]


def test_check_workbooks_reports_verdicts_and_row_counts(spark, tmp_path):
    blank_row = ["", RawCell('t="e"', "<v>#REF!</v>")]
    cases = {
        "1/Pacientes.xlsx": (
            [["genero", "edad", "idPaciente"], [1], None, blank_row],
            "ok",
            1,
        ),
        "2/Pacientes.xlsx": (
            [["idpaciente", "edad", "genero", "x"]],
            "missing_column",
            0,
        ),
        "3/Pacientes.xlsx": ([None, PATIENT_HEADERS], "missing_column", 1),
        "4/Pacientes.xlsx": (
            [[*PATIENT_HEADERS, "nombre"], [None] * 5 + [1]],
            "extra_column",
            1,
        ),
        "Habitaciones.xlsx": ([["nombre", None, "idHabitacion"]], "ok", 0),
        "1/LogHabitacion.xlsx": ([["idHabitacion", "fechaHora", "estado"]], "ok", 0),
        "1/LogActividades2.xlsx": (
            [[*ACTIVITY_HEADERS, "fechaHora"]],
            "extra_column",
            0,
        ),
    }
    files = {path: build_workbook(rows) for path, (rows, _, _) in cases.items()}
    expected = [
        (path, Path(path).stem, *result) for path, (_, *result) in cases.items()
    ]
    files |= {
        "Copia de Pacientes.xlsx": build_workbook([PATIENT_HEADERS, [1]]),
        "x/Pacientes.xlsx": b"",
    }
    expected += [
        ("Copia de Pacientes.xlsx", None, "unknown_kind", 1),
        ("x/Pacientes.xlsx", "Pacientes", "unreadable", None),
    ]
    assert to_multiset(
        check_workbooks(spark, as_table(tmp_path, files))
    ) == to_multiset(expected)


def test_sample_row_counts_match_between_scan_and_check(spark, samples):
    data_dir = str(samples / "sf0.01")
    scanned_df = scan_excel(spark, data_dir).select("file_path", "src_row").distinct()
    checked_df = (
        check_workbooks(spark, data_dir)
        .filter("data_rows > 0")
        .select("file_path", "data_rows")
    )
    assert (
        to_multiset(scanned_df.groupBy("file_path").count())
        == to_multiset(checked_df)
        != to_multiset([])
    )


@pytest.mark.parametrize("deliver", [as_table, save_files])
def test_stream_casts_types_and_stages_workbooks_exactly_once(spark, tmp_path, deliver):
    initial_rows = [
        ["actividad", "fechaHora", "idHabitacion", "idPaciente"],
        [" a ", DST_GAP_TIMESTAMP, 7.9, " 9007199254740993.5 "],
        None,
        [None, 45356.5, -7.9, 2.0**63],
        ["b", "junk", "s/n", DST_GAP_TIMESTAMP],
    ]
    files = {
        "1/LogActividades2.xlsx": build_workbook(initial_rows),
        "1/Pacientes.xlsx": build_workbook(initial_rows),
    }
    data_dir = deliver(tmp_path / "in", files | UNREADABLE_FILES)
    out_dir = str(tmp_path / "out")
    expected = [
        ("1/LogActividades2.xlsx", 2, 2**53 + 1, 7, DST_GAP_TIMESTAMP, " a "),
        ("1/LogActividades2.xlsx", 4, None, -7, parse_ts("2024-03-05 12:00"), None),
        ("1/LogActividades2.xlsx", 5, None, None, None, "b"),
    ]
    assert to_multiset(
        stream_workbook_activities(spark, data_dir, out_dir)
    ) == to_multiset(expected)

    late_files = {
        "0/LogActividades1.xlsx": build_workbook(
            [["timestamp"], ["3/10/2024 2:30"]], shared=False
        )
    }
    if deliver is as_table:
        write_tables(
            data_dir, {schemas.WORKBOOKS: list(late_files.items())}, part="late"
        )
    else:
        save_files(Path(data_dir), late_files)
    expected.append(("0/LogActividades1.xlsx", 2, None, None, DST_GAP_TIMESTAMP, None))
    assert to_multiset(
        stream_workbook_activities(spark, data_dir, out_dir)
    ) == to_multiset(expected)
    reported_files = query(
        f"{out_dir}/quarantine", "SELECT file_path FROM unreadable_files ORDER BY 1"
    )
    assert to_tuples(reported_files) == [
        ("b/LogActividades1.xlsx",),
        ("c/LogActividades1.xlsx",),
    ]


@pytest.fixture(scope="module")
def twin_deliveries(tmp_path_factory):
    """Write the same edge-case rows as workbooks from two sites and as sheets for an empty store."""
    workbook_specs = {
        schemas.PATIENT_SHEET: ("Pacientes", PATIENT_HEADERS),
        schemas.ROOM_SHEET: ("Habitaciones", ["idHabitacion", "nombre"]),
        schemas.ACTIVITY_SHEET_1: ("LogActividades1", ACTIVITY_HEADERS),
        schemas.ACTIVITY_SHEET_2: (
            "LogActividades2",
            ["idHabitacion", "idPaciente", "actividad", "fechaHora", "nota"],
        ),
        schemas.STATUS_SHEET: (
            "LogHabitacion",
            ["idHabitacion", "timestamp", "status"],
        ),
    }

    def normalize_cell_value(value):
        return (value.replace("\r", "") or None) if isinstance(value, str) else value

    files = dict(UNREADABLE_FILES)
    sheets = dict.fromkeys(schemas.RELATIONAL_TABLES, [])
    for sheet, (kind, headers) in workbook_specs.items():
        rows = sheets[sheet] = sorted(
            list(map(normalize_cell_value, r))
            for r in generate_edge_case_clinic()[sheet]
        )
        midpoint = len(rows) // 2
        files[f"site 2/{kind}.xlsx"] = build_workbook(
            [["n", *headers], *rows[midpoint:]], shared=False
        )
        files[f"site 1/{kind}.xlsx"] = build_workbook(
            [["n", *headers], *rows[:midpoint]]
        )
    files["site 1/Copia de Pacientes.xlsx"] = build_workbook(
        [PATIENT_HEADERS, [77, 7, "Mujer"]]
    )
    base_dir = tmp_path_factory.mktemp("twins")
    return as_table(base_dir / "workbooks", files), write_tables(
        base_dir / "sheets", sheets
    )


def test_valid_delivery_produces_same_reports_in_both_layouts(spark, tmp_path):
    activities = [
        [n % 4, n % 3, parse_ts(f"2024-03-{10 + n // 5}"), "Llegada"] for n in range(7)
    ]
    files = {
        "Pacientes.xlsx": build_workbook(
            [PATIENT_HEADERS, *([n, n * 17, "Mujer"] for n in range(6))]
        ),
        "Habitaciones.xlsx": build_workbook(
            [["idHabitacion", "nombre"], *enumerate("AABC")]
        ),
        "LogActividades1.xlsx": build_workbook([ACTIVITY_HEADERS, *activities]),
    }
    out_dir = tmp_path / "out"
    reports_df = workbooks_to_reports(
        spark, save_files(tmp_path / "in", files), out_dir=str(out_dir)
    )
    relational_rows, document_rows = (
        to_multiset(reports_df.filter(reports_df.layout == layout).drop("layout"))
        for layout in ("relational", "document")
    )
    assert relational_rows == document_rows
    (report_path,) = out_dir.glob("document/busiest_day/*.json")
    assert json.loads(report_path.read_text()) == {
        "visit_date": "2024-03-10",
        "patient_count": 4,
    }


def test_collections_contain_most_recently_loaded_delivery(spark, tmp_path):
    def load_patients(patient_ids, **options):
        files = {
            "Pacientes.xlsx": build_workbook(
                [PATIENT_HEADERS, *([n, 1, "Mujer"] for n in patient_ids)]
            )
        }
        data_dir = tmp_path / f"from {patient_ids[0]}"
        if not data_dir.exists():
            save_files(data_dir, files)
        summary_df = load_workbooks(
            spark, str(data_dir), str(tmp_path / "store"), **options
        )
        rows_written = dict(to_tuples(summary_df.select("target", "rows_written")))
        return rows_written["patients"], rows_written["patient_docs"]

    assert [load_patients(patient_ids) for patient_ids in ([1], [2, 3], [1])] == [
        (1, 1),
        (2, 2),
        (1, 1),
    ]
    assert load_patients(
        [2, 3], documents_dir=str(tmp_path / "elsewhere"), part_entries=5
    ) == (2, 2)
    assert query(tmp_path / "store", "FROM patients").num_rows == 3


def test_directory_stream_reports_empty_files(spark, tmp_path):
    files = {"a,b/c d/LogActividades1.xlsx": b"", "a,b/Pacientes.xlsx": b""}
    data_dir = save_files(tmp_path / "in,box", files)
    out_dir = tmp_path / "out"
    assert JOBS["stream_workbook_activities"](spark, data_dir, str(out_dir)).isEmpty()
    reported_files = query(
        out_dir / "quarantine", "SELECT file_path FROM unreadable_files"
    )
    assert to_tuples(reported_files) == [("a,b/c d/LogActividades1.xlsx",)]


def test_all_or_nothing_rejects_delivery_with_unreadable_files(spark, tmp_path):
    data_dir = as_table(tmp_path, UNREADABLE_FILES)
    store_dir = tmp_path / "store"
    with pytest.raises(DeliveryRejectedError, match="files: 5 unreadable"):
        load_workbooks(spark, data_dir, str(store_dir), all_or_nothing=True)
    assert not store_dir.exists()


def test_empty_input_produces_six_empty_targets(spark, tmp_path):
    summary_df = load_workbooks(spark, as_table(tmp_path, {}))
    assert to_multiset(summary_df.drop("target")) == {(0, 0, 0, None, None): 6}
