"""Tests for report ordering, published output files and query plans."""

import json
import re
from datetime import date, timedelta

import pytest

from tests.support import (
    parse_ts,
    to_multiset,
    configured,
    run_reference_query,
    get_final_plan,
    to_tuples,
    write_tables,
)
from wardlake import schemas
from wardlake.jobs import JOBS
from wardlake.plans.documents.migration import nest_patients
from wardlake.plans.reports.catalog import REPORTS
from wardlake.plans.reports.layouts import DocumentLayout, RelationalLayout
from wardlake.plans.reports.publishing import publish_reports, publish_reports_docs

RANKING_JOBS = [
    name
    for name in JOBS
    if name.startswith(("most_", "least_", "patients_per_room_docs"))
]


def read_published_text(report_dir):
    return "".join(
        file.read_text(encoding="utf-8") for file in sorted(report_dir.glob("*.json"))
    )


def read_published_rows(report_dir):
    return [json.loads(line) for line in read_published_text(report_dir).splitlines()]


@pytest.mark.parametrize("part_entries", [None, 5])
def test_both_layouts_report_expected_totals(spark, tmp_path, part_entries):
    patients_per_age = {4: 27, 8: 18, 17: 11, 18: 9, 45: 9, 60: 5, 61: 3, 90: 3}
    patients_per_room = {1: 25, 2: 20, 3: 15, 4: 10, 10: 63, 12: 35, 15: 4}
    ages = [age for age, count in patients_per_age.items() for _ in range(count)]
    visits = [
        (patient, room)
        for room, count in patients_per_room.items()
        for patient in range(count)
    ] * 2

    def get_visit_ts(patient):
        return parse_ts("2021-07-21 09:00") + timedelta(
            days=0 if patient < 14 else patient // 10
        )

    tables = {
        schemas.PATIENTS: [
            (n, age, "Otro" if n < 5 else "Femenino") for n, age in enumerate(ages)
        ],
        schemas.ROOMS: [(room, "Sala") for room in [*patients_per_room, 99]],
        schemas.ACTIVITY_LOG: [
            (n, p, room, get_visit_ts(p), "") for n, (p, room) in enumerate(visits)
        ],
    }
    data_dir = write_tables(tmp_path, tables)
    nest_patients(spark, data_dir, data_dir, part_entries)

    for layout in RelationalLayout(spark, data_dir), DocumentLayout(spark, data_dir):
        results = {
            name: {row[0]: row[-1] for row in to_tuples(report.on(layout))}
            for name, report in REPORTS.items()
        }
        assert results["age_bands"] == {
            "Pediátrico": 56,
            "Mediana edad": 23,
            "Geriátrico": 6,
        }
        assert results["genders"] == {"Otro": 5, "Femenino": 80}
        assert results["rooms"] == patients_per_room
        assert list(results["top_ages"]) == [4, 8, 17, 18, 45]
        assert list(results["bottom_ages"]) == [61, 90, 60, 18, 45]
        assert list(results["top_rooms"]) == [10, 12, 1, 2, 3]
        assert list(results["bottom_rooms"]) == [15, 4, 3, 2, 1]
        assert results["busiest_day"] in ({date(2021, 7, 21): 14}, {"2021-07-21": 14})


def test_publishes_and_overwrites_single_report(spark, odd_dir, samples, tmp_path):
    publish_reports(spark, str(samples / "sf0.001"), str(tmp_path), report="genders")
    report_df = publish_reports(spark, odd_dir, str(tmp_path), report="genders")
    expected = to_multiset(run_reference_query("patients_by_gender", odd_dir))
    assert {path.name for path in (tmp_path / "relational").iterdir()} == {
        "genders",
        "_replaced",
    }
    assert (
        to_multiset(read_published_rows(tmp_path / "relational" / "genders"))
        == expected
    )
    assert to_multiset(report_df.select("item", "patient_count")) == expected
    with pytest.raises(ValueError, match="Unknown report"):
        publish_reports(spark, odd_dir, report="ages")


@pytest.mark.parametrize("layout", [RelationalLayout, DocumentLayout])
@pytest.mark.parametrize("report", ["top_rooms", "busiest_day"])
def test_rankings_prune_activity_column_and_avoid_global_sort(
    spark, odd_dir, layout, report
):
    with configured(spark, {"spark.sql.maxMetadataStringLength": 1_000}):
        plan = get_final_plan(REPORTS[report].on(layout(spark, odd_dir)))
    assert "TakeOrderedAndProject" in plan
    assert "ReadSchema" in plan and "activity:string" not in plan


def test_embedded_room_counts_use_map_side_hash_aggregation(spark, odd_dir):
    plan = get_final_plan(DocumentLayout(spark, odd_dir).by_room())
    pre_shuffle_plan = plan.rpartition("Exchange")[2]
    assert "Generate explode" in pre_shuffle_plan
    assert "HashAggregate" in pre_shuffle_plan and "Sort" not in pre_shuffle_plan


def write_visits(data_dir, room_ids, visits):
    log_rows = [
        (n, patient, room, None, "") for n, (patient, room) in enumerate(visits)
    ]
    room_rows = [(room, "Sala") for room in room_ids]
    return write_tables(
        data_dir, {schemas.ROOMS: room_rows, schemas.ACTIVITY_LOG: log_rows}
    )


def test_adjacent_room_ids_shuffle_as_one_row_per_patient(spark, tmp_path, capsys):
    room_ids = range(1, 21)
    visits = [(patient, room) for patient in range(30) for room in room_ids]
    counts_df = RelationalLayout(
        spark, write_visits(tmp_path, room_ids, visits)
    ).by_room()
    assert sorted(counts_df.collect()) == [(room, "Sala", 30) for room in room_ids]
    counts_df.explain("formatted")
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage.*rowCount=([^,)]+)", capsys.readouterr().out
    )
    assert max(map(float, shuffle_row_counts)) == 30


def test_room_counts_are_exact_for_edge_case_ids(spark, tmp_path):
    room_ids = [-(2**63), -65, -64, -1, 0, 31, 32, 63, 64, 2**32, 2**32 + 63, 2**63 - 1]
    expected = {room: count for count, room in enumerate(room_ids, 1)}
    visits = [
        (patient, room) for room, count in expected.items() for patient in range(count)
    ] * 2
    null_patient_room = 5
    unused_room = 6
    unknown_room = 7
    visits += [
        (None, null_patient_room),
        (None, 63),
        (99, None),
        (None, None),
        (1, unknown_room),
    ]
    layout = RelationalLayout(
        spark,
        write_visits(tmp_path, [*room_ids, null_patient_room, unused_room], visits),
    )

    def get_room_counts(**options):
        return sorted(
            (room, count) for room, _, count in to_tuples(layout.by_room(**options))
        )

    assert get_room_counts() == sorted([*expected.items(), (null_patient_room, 0)])
    assert get_room_counts(include_unused=True) == sorted(
        [*expected.items(), (null_patient_room, 0), (unused_room, 0)]
    )
