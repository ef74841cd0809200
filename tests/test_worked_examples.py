"""Test each job's edge cases against hand-computed rows and expected schemas."""

from datetime import date

import pytest
from pyspark.sql.types import StructType

from tests.clinics import make_empty_clinic
from tests.support import parse_ts, to_multiset, configured, write_tables
from wardlake import settings
from wardlake.jobs import JOBS

CHILD = "Pediátrico"
ADULT = "Mediana edad"
OLD = "Geriátrico"
MAY_6, MAY_7, MAY_8 = (date(2024, 5, day) for day in (6, 7, 8))
ROOM_COUNTS_SCHEMA = "room_id bigint, room_name string, patient_count bigint"
STATUSES_SCHEMA = "room_id bigint, room_name string, entry_no bigint, event_ts timestamp_ntz, status string"


def make_ts(time, day=6):
    return parse_ts(f"2024-05-{day:02} {time}")


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that runs a job and asserts its schema and rows. Omitted tables are empty."""

    def assert_job_output(job_name, expected_ddl, expected_rows, **tables):
        clinic = {table: tables.pop(table.name, []) for table in make_empty_clinic()}
        assert not tables
        result_df = JOBS[job_name](spark, write_tables(tmp_path, clinic))
        assert (
            result_df.schema.simpleString()
            == StructType.fromDDL(expected_ddl).simpleString()
        )
        assert to_multiset(result_df) == to_multiset(expected_rows)

    return assert_job_output


@pytest.fixture(params=[100_000, 1], ids=["ordinary", "in blocks"])
def either_plan(request, spark):
    with configured(spark, {settings.HOT_GROUP_ROWS: request.param}):
        yield


def test_union_logs_aligns_columns_and_numbers_rows_in_source_order(check):
    check(
        "union_logs",
        "row_no bigint, src_idx int, src_row bigint, patient_id bigint, room_id bigint,"
        " time_text string, activity string, remark string",
        [
            (0, 1, 4, None, 7, " soon ", "a", None),
            (1, 1, 90, None, 7, " soon ", "a", None),
            (2, 2, 1, 5, 8, None, "b", "late"),
        ],
        activity_sheet_1=[(90, None, 7, " soon ", "a"), (4, None, 7, " soon ", "a")],
        activity_sheet_2=[(1, 8, 5, "b", None, "late")],
    )


def test_ages_are_truncated_or_flagged(check):
    valid_ages = {" 7.9 ": 7, "060": 60, "-0.4": 0, "+2147483647": 2**31 - 1}
    cases = [(text, age, "ok") for text, age in valid_ages.items()]
    cases += [(text, None, "blank") for text in (None, "", "  ")]
    cases += [
        (text, None, "invalid")
        for text in ("s/d", "7,5", "1e2", "7.", "2147483648", "٣")
    ]
    check(
        "coerce_types",
        "src_row bigint, patient_id bigint, age int, gender string, outcome string",
        [(n, None, age, " M", outcome) for n, (_, age, outcome) in enumerate(cases)],
        patient_sheet=[(n, None, text, " M") for n, (text, _, _) in enumerate(cases)],
    )


def test_primary_key_check_covers_stored_and_delivered_rows(check):
    check(
        "check_primary_key",
        "target string, key_value bigint, stored_rows bigint, delivered_rows bigint,"
        " first_src_row bigint",
        [("patients", 1, 1, 1, 5), ("patients", 3, 0, 2, 6), ("rooms", None, 0, 1, 2)],
        patients=[(1, 1, "a"), (2, 1, "a")],
        patient_sheet=[(5, 1, "", ""), (9, 3, "", ""), (6, 3, "", ""), (7, 4, "", "")],
        room_sheet=[(2, None, "a"), (3, 1, "b")],
    )


def test_foreign_keys_may_reference_any_stored_or_delivered_row(check):
    check(
        "check_foreign_keys",
        "sheet string, src_row bigint, column_name string, missing_id bigint",
        [
            ("activity_sheet_1", 3, "idpaciente", 7),
            ("activity_sheet_1", 3, "idhabitacion", 1),
            ("activity_sheet_2", 2, "idhabitacion", 2),
            ("status_sheet", 1, "idhabitacion", 9),
            ("status_sheet", 2, "idhabitacion", 9),
        ],
        patients=[(1, 1, "a")],
        patient_sheet=[(1, 2, "", "g" * 50), (2, 2, "", ""), (3, None, "", "")],
        rooms=[(7, "a")],
        activity_sheet_1=[(1, 1, 7, "", ""), (2, 2, None, "", ""), (3, 7, 1, "", "")],
        activity_sheet_2=[(1, 7, None, "", "", ""), (2, 2, 2, "", "", "")],
        status_sheet=[(1, 9, "", ""), (2, 9, "", "")],
    )


def test_not_null_check_reports_each_null_and_allows_blank_strings(check):
    check(
        "check_not_null",
        "table_name string, row_id bigint, column_name string",
        [
            ("patients", 1, "age"),
            ("patients", 1, "gender"),
            ("rooms", 7, "room_name"),
            ("activity_log", 4, "patient_id"),
            ("room_log", 5, "event_ts"),
        ],
        patients=[(1, None, None), (2, 0, "")],
        rooms=[(7, None), (8, " ")],
        activity_log=[(4, None, 7, make_ts("08:00"), "")],
        room_log=[(5, 7, None, "")],
    )


def test_lengths_are_counted_in_code_points(check):
    check(
        "check_lengths",
        "sheet string, src_row bigint, column_name string, char_count int, max_chars int,"
        " strict_only boolean",
        [
            ("patient_sheet", 2, "genero", 22, 20, False),
            ("room_sheet", 1, "habitacion", 101, 100, False),
            ("activity_sheet_2", 1, "actividad", 256, 255, True),
            ("status_sheet", 1, "status", 101, 100, True),
        ],
        patient_sheet=[
            (1, 1, "", "🙂" * 20),
            (2, 1, "", "e\u0301" * 11),
            (3, 1, "", None),
        ],
        room_sheet=[(1, 1, " " * 101)],
        activity_sheet_1=[(1, 1, 1, "", "ñ" * 255)],
        activity_sheet_2=[(1, 1, 1, "a" * 256, "", "n" * 999)],
        status_sheet=[(1, 1, "", "\n" * 101)],
    )


def test_reconcile_stores_matches_duplicates_one_to_one(check):
    noon = make_ts("12:00")
    null_fields = (None, None, None)
    check(
        "reconcile_stores",
        "patient_id bigint, found_in string, same_person boolean, log_rows bigint,"
        " doc_entries bigint, matched bigint, in_sync boolean",
        [
            (1, "both", True, 2, 3, 2, False),
            (2, "both", True, 1, 1, 1, True),
            (3, "both", False, 0, 0, 0, False),
            (4, "relational", None, 0, 0, 0, False),
            (5, "document", None, 1, 1, 0, False),
        ],
        patients=[(1, 9, "a"), (2, None, None), (3, 9, "a"), (4, 9, "a")],
        activity_log=[
            (1, 1, 7, noon, "a"),
            (2, 1, 7, noon, "a"),
            (3, 2, *null_fields),
            (4, 5, 7, noon, "a"),
        ],
        patient_docs=[
            (1, 9, "a", [(make_ts("12:00:00.999"), "a", (7, "any name"))] * 3),
            (2, None, None, [null_fields]),
            (3, 9, "A", None),
            (5, 9, "a", [(noon, "A", (7, ""))]),
        ],
    )


def test_reconcile_reports_compares_relational_and_document_counts(check):
    age_ranking_rows = [
        (report, None, 1, 1, True) for report in ("top_ages", "bottom_ages")
    ]
    check(
        "reconcile_reports",
        "report string, item string, relational_count bigint, document_count bigint,"
        " agrees boolean",
        [
            ("age_bands", OLD, 1, None, False),
            ("age_bands", CHILD, None, 1, False),
            ("genders", "Mujer", 1, 1, True),
            *age_ranking_rows,
        ],
        patients=[(1, None, "Mujer")],
        patient_docs=[(1, None, "Mujer", [])],
    )


def test_load_room_docs_keeps_first_name_and_statuses_in_source_order(check):
    check(
        "load_room_docs",
        STATUSES_SCHEMA,
        [
            (7, None, 1, make_ts("09:00"), "b"),
            (7, None, 2, None, None),
            (7, None, 3, make_ts("08:00"), "a"),
            (8, "Sin uso", 0, None, None),
        ],
        room_sheet=[
            (5, 7, "Later"),
            (2, 7, None),
            (3, 8, "Sin uso"),
            (4, None, "No id"),
        ],
        status_sheet=[
            (9, 7, "2024-05-06 08:00:00", "a"),
            (1, 7, "5/6/2024 9:00", "b"),
            (2, 7, "soon", "unparsed"),
            (3, 7, " ", None),
            (4, 9, "", "unlisted"),
        ],
    )


ROOM_HISTORY = {
    "rooms": [(7, None), (8, "Sin uso")],
    "room_log": [
        (9, 7, parse_ts("2024-05-01 00:00"), "a"),
        (1, 7, parse_ts("2024-05-31 23:59:59.999999"), None),
        (2, 7, parse_ts("2024-06-01 00:00"), "c"),
        (3, 7, None, "d"),
        (4, 9, None, "unknown room"),
        (5, None, None, "no room"),
    ],
}


@pytest.mark.parametrize("name", ["nest_rooms", "scan_room_documents"])
def test_stored_room_statuses_are_ordered_by_log_id(check, name):
    a, b, c, d = (row[2:] for row in ROOM_HISTORY["room_log"][:4])
    status_rows = [
        (7, None, 1, *b),
        (7, None, 2, *c),
        (7, None, 3, *d),
        (7, None, 4, *a),
    ]
    check(
        name,
        STATUSES_SCHEMA,
        [*status_rows, (8, "Sin uso", 0, None, None)],
        **ROOM_HISTORY,
    )


def test_statuses_are_grouped_by_month(check):
    a, b, c, d = (row[2:] for row in ROOM_HISTORY["room_log"][:4])
    check(
        "nest_rooms_by_month",
        "room_id bigint, month_start date, room_name string,"
        " statuses array<struct<event_ts: timestamp_ntz, status: string>>",
        [
            (7, date(2024, 5, 1), None, [b, a]),
            (7, date(2024, 6, 1), None, [c]),
            (7, None, None, [d]),
            (8, None, "Sin uso", []),
        ],
        **ROOM_HISTORY,
    )


def test_history_lookup_deduplicates_patients_and_labels_only_unmatched_rooms_unknown(
    check,
):
    check(
        "lookup_patient_histories",
        "log_id bigint, patient_id bigint, room_id bigint, room_name string,"
        " event_ts timestamp_ntz, activity string",
        [
            (1, 1, 7, None, None, "a"),
            (2, 1, 9, "Desconocida", None, "a"),
            (3, 1, None, "Desconocida", None, "a"),
        ],
        patient_sheet=[
            (n, patient_id, "", "") for n, patient_id in enumerate([1, 1, 3, None])
        ],
        rooms=[(7, None)],
        activity_log=[
            (n, *ids, None, "a")
            for n, ids in enumerate([(1, 7), (1, 9), (1, None), (2, 7)], 1)
        ],
    )


def test_history_summary_handles_unordered_entries(check):
    first_ts = make_ts("08:00")
    last_ts = make_ts("09:00")
    history = [
        (last_ts, "", (9, "")),
        (None, "", None),
        (first_ts, "", (7, "")),
        (last_ts, "", (9, "x")),
    ]
    check(
        "patient_history_summary_docs",
        "patient_id bigint, activity_count bigint, room_ids array<bigint>, room_count bigint,"
        " first_ts timestamp_ntz, last_ts timestamp_ntz",
        [
            (1, 4, [7, 9], 2, first_ts, last_ts),
            (2, 0, [], 0, None, None),
            (3, 0, [], 0, None, None),
        ],
        patient_docs=[(1, 1, "", history), (2, 1, "", []), (3, 1, "", None)],
    )


def test_gender_collation_ignores_only_case_and_accents(check):
    distinct_genders = [None, "", "\u200b", "Mujer ", "a b", "a\u00a0b", "Mª", "Ma"]
    genders = ["mujer", "MUJÉR", "Muje\u0301r", "weiß", "WEISS", *distinct_genders]
    check(
        "patients_by_gender_collated",
        "gender string, patient_count bigint",
        [("MUJÉR", 3), ("WEISS", 2), *((gender, 1) for gender in distinct_genders)],
        patients=[(n, 1, gender) for n, gender in enumerate(genders)],
    )


@pytest.mark.parametrize(
    ("name", "counts"),
    [
        ("most_used_rooms_all", {6: 2, 5: 1, 1: 0, 2: 0, 3: 0}),
        ("least_used_rooms_all", {1: 0, 2: 0, 3: 0, 4: 0, 5: 1}),
    ],
)
def test_room_rankings_include_unused_rooms_with_zero_count(check, name, counts):
    visits = [(1, 5), (1, 5), (1, 5), (1, 6), (2, 6), (None, 4), (3, 99), (3, None)]
    check(
        name,
        ROOM_COUNTS_SCHEMA,
        [(room_id, "Sala", count) for room_id, count in counts.items()],
        rooms=[(room_id, "Sala") for room_id in range(1, 7)],
        activity_log=[(n, *visit, None, "") for n, visit in enumerate(visits)],
    )


def test_patient_counts_as_new_on_first_visit_date(check):
    visits = [
        (1, make_ts("00:00", 8)),
        (2, make_ts("09:00", 8)),
        (None, make_ts("09:00", 7)),
        (3, None),
    ]
    visits += [(1, make_ts("23:59"))] * 2
    check(
        "daily_patient_counts",
        "visit_date date, activity_count bigint, patient_count bigint, new_patient_count bigint",
        [(MAY_6, 2, 1, 1), (MAY_7, 1, 0, 0), (MAY_8, 2, 2, 1)],
        activity_log=[
            (n, patient_id, None, event_ts, "")
            for n, (patient_id, event_ts) in enumerate(visits)
        ],
    )


def test_registered_count_includes_patients_without_activity(check):
    check(
        "attended_vs_registered",
        "age_band string, gender string, registered_count bigint, attended_count bigint,"
        " activity_count bigint, attended_share double",
        [
            (CHILD, "a", 1, 0, 0, 0.0),
            (ADULT, "a", 2, 1, 2, 0.5),
            (OLD, None, 2, 2, 2, 1.0),
        ],
        patients=[
            (1, 17, "a"),
            (2, 18, "a"),
            (3, 60, "a"),
            (4, 61, None),
            (5, None, None),
        ],
        activity_log=[
            (n, patient_id, None, None, "")
            for n, patient_id in enumerate([2, 2, 4, 5, 9, None])
        ],
    )


def test_patient_in_two_rooms_counts_once_in_grand_total(check):
    visits = [(1, 7), (1, 7), (2, 7), (1, 8), (9, 7), (1, 9)]
    check(
        "room_demographics",
        "grain string, room_id bigint, age_band string, gender string, patient_count bigint,"
        " activity_count bigint",
        [
            ("gender", 7, CHILD, None, 1, 2),
            ("gender", 7, CHILD, "a", 1, 1),
            ("gender", 8, CHILD, None, 1, 1),
            ("band", 7, CHILD, None, 2, 3),
            ("band", 8, CHILD, None, 1, 1),
            ("room", 7, None, None, 2, 3),
            ("room", 8, None, None, 1, 1),
            ("all", None, None, None, 2, 4),
        ],
        patients=[(1, 5, None), (2, 6, "a")],
        rooms=[(7, ""), (8, "")],
        activity_log=[(n, *visit, None, "") for n, visit in enumerate(visits)],
    )


def test_monthly_ranking_breaks_ties_by_lowest_room_id(check):
    may = parse_ts("2024-05-31 23:59")
    june = parse_ts("2024-06-01 00:00")
    visits = [(1, room_id, may) for room_id in (1, 1, 2, 3, 4, 5, 6, 99)]
    visits += [(2, 6, may), (None, 5, may), (1, 5, june), (1, 4, None)]
    may_ranking = [
        (1, 6, None, 2),
        *((room_id + 1, room_id, None, 1) for room_id in (1, 2, 3, 4)),
    ]
    check(
        "monthly_top_rooms",
        f"month_start date, room_rank int, {ROOM_COUNTS_SCHEMA}",
        [
            *((date(2024, 5, 1), *row) for row in may_ranking),
            (date(2024, 6, 1), 1, 5, None, 1),
        ],
        rooms=[(room_id, None) for room_id in range(1, 7)],
        activity_log=[(n, *visit, "") for n, visit in enumerate(visits)],
    )


def test_simultaneous_arrival_and_departure_count_as_overlap(check, either_plan):
    times_by_patient = {
        1: ("08:00", "10:00"),
        2: ("10:00", "11:00"),
        3: ("11:00",),
        None: ("10:00",),
    }
    visits = [
        (patient_id, make_ts(time))
        for patient_id in times_by_patient
        for time in times_by_patient[patient_id]
    ]
    visits += [(1, make_ts("09:00", 7)), (2, make_ts("07:00", 7))]
    check(
        "daily_peak_occupancy",
        "visit_date date, peak_patients bigint, peak_ts timestamp_ntz",
        [(MAY_6, 2, make_ts("10:00")), (MAY_7, 1, make_ts("07:00", 7))],
        activity_log=[
            (-n, patient_id, None, event_ts, "")
            for n, (patient_id, event_ts) in enumerate(visits)
        ],
    )


ROUTES = [
    (1, 1, 7, make_ts("08:00"), ""),
    (2, 1, None, make_ts("08:05"), ""),
    (4, 1, 8, make_ts("08:10"), ""),
    (3, 1, 7, make_ts("08:10"), ""),
    (5, 1, 8, make_ts("12:10"), ""),
    (6, 1, 7, make_ts("16:10"), ""),
    (7, 1, 7, make_ts("20:10:01"), ""),
    (8, 1, 8, make_ts("00:10:02", 7), ""),
    (9, 2, 7, make_ts("08:00"), ""),
    (10, 2, 8, make_ts("08:01"), ""),
]


def test_room_transitions_exclude_gaps_over_four_hours(check, either_plan):
    check(
        "room_transitions",
        "from_room_id bigint, to_room_id bigint, move_count bigint, patient_count bigint,"
        " avg_gap_seconds double",
        [(7, 8, 2, 2, 30.0), (8, 7, 1, 1, 14_400.0)],
        activity_log=ROUTES,
    )


def test_gap_over_four_hours_ends_stay(check, either_plan):
    # Room 7 has stays of 600, 0, 0 and 0 seconds; room 8 has stays of 14,400, 0 and 0 seconds.
    check(
        "room_stay_times",
        "room_id bigint, stay_count bigint, avg_seconds double, med_seconds double,"
        " p90_seconds double",
        [(7, 4, 150.0, 0.0, 420.0), (8, 3, 4_800.0, 0.0, 11_520.0)],
        activity_log=ROUTES,
    )


def test_status_durations_split_at_midnight_and_break_ties_by_highest_log_id(
    check, either_plan
):
    check(
        "room_status_durations",
        "room_id bigint, status_date date, status string, seconds double",
        [
            (7, MAY_6, "busy", 3_600.0),
            (7, MAY_7, "busy", 86_400.0),
            (7, MAY_8, "busy", 1_800.0),
            (7, MAY_8, None, 84_600.0),
        ],
        room_log=[
            (2, 7, make_ts("23:00"), "busy"),
            (1, 7, make_ts("23:00"), "overruled"),
            (0, 7, make_ts("00:30", 8), None),
            (3, 7, make_ts("00:00", 9), "last"),
            (4, 7, None, "no time"),
            (5, 8, make_ts("08:00"), "only"),
        ],
    )


def test_asof_join_uses_latest_status_and_breaks_ties_by_highest_log_id(
    check, either_plan
):
    before_eight = make_ts("07:59")
    eight_am = make_ts("08:00")
    nine_am = make_ts("09:00")
    weeks_later = make_ts("07:00", 30)
    activities = [
        (1, 7, before_eight),
        (2, 7, eight_am),
        (3, 7, weeks_later),
        (4, 7, None),
        (5, None, nine_am),
    ]
    expected_matches = {2: (12, eight_am, "wins"), 3: (10, nine_am, None)}
    check(
        "activity_room_status",
        "log_id bigint, room_id bigint, event_ts timestamp_ntz, status_log_id bigint,"
        " status_ts timestamp_ntz, status string",
        [(*row, *expected_matches.get(row[0], (None,) * 3)) for row in activities],
        activity_log=[
            (log_id, None, room_id, event_ts, "")
            for log_id, room_id, event_ts in activities
        ],
        room_log=[
            (12, 7, eight_am, "wins"),
            (11, 7, eight_am, "loses"),
            (10, 7, nine_am, None),
            (13, 7, None, "no time"),
            (14, None, before_eight, "no room"),
            (15, 8, before_eight, "other room"),
        ],
    )
