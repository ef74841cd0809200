"""A small synthetic clinic dataset with edge-case rows and heavily skewed keys."""

import random
from datetime import timedelta

from tests.support import parse_ts
from wardlake import schemas

BIG_ID = 2**53 + 1
HOT_PATIENT, HOT_ROOM = 1, 101

PATIENT_IDS = [HOT_PATIENT, -7, 0, BIG_ID, *range(10, 40)]
ROOM_NAMES = {
    HOT_ROOM: "Admisión",
    -1: "Sótano",
    0: "",
    102: "Triaje",
    103: "Triaje",
    104: None,
    105: "Farmacia",
    BIG_ID: "Anexo",
}
UNUSED_ROOM, EMPTY_ROOM = 900, 901

AGES = [None, -1, 0, 17, 18, 35, 60, 61, 90, 999]
GENDERS = [None, "", "Mujer", "mujer", "MUJÉR", "Mujér", "Mujer ", "Hombre", "🙂" * 20]
TEXTS = [
    None,
    "",
    " ",
    "Llegada",
    'con "comillas"\\ y\r\nlíneas 🙂 ',
    "ñ" * 100,
    "x" * 256,
]
AGE_TEXTS = [
    None,
    "",
    " ",
    "34",
    " 7.9 ",
    "+18",
    "-0.4",
    "060",
    "s/d",
    "7,5",
    "1e2",
    "2147483648",
]
TIME_TEXTS = [
    None,
    "  ",
    "pendiente",
    "2024-02-30",
    "2024-03-10 02:30:00",
    "3/10/2024 2:30 am",
    "45361.104166667",
    " 2024-03-09T23:59:59.5 ",
    "31/05/2024 12:00:01 PM",
    "2024-11-03",
]
# Timestamps around midnight, month end and a DST gap; some are exactly 4 hours apart.
_START = parse_ts("2024-03-09 22:30:00")
_OFFSETS = [
    0,
    0,
    0,
    0.25,
    300,
    301,
    5_400,
    14_400,
    28_800.000001,
    86_400,
    1_906_200,
    1_906_199,
]


def generate_edge_case_clinic(seed=0):
    choice = random.Random(seed).choice

    def random_patient_id():
        return choice([HOT_PATIENT] * 20 + PATIENT_IDS[:-5] + [None, None, 50, 51, 404])

    def random_room_id():
        return choice([HOT_ROOM] * 5 + [*ROOM_NAMES, None, 200, 404])

    def random_timestamp():
        timestamp = _START + timedelta(
            seconds=choice(_OFFSETS), minutes=choice([0, 0, 0, 7, 45])
        )
        return choice([timestamp] * 15 + [None])

    def generate_rows_with_ids(count, make_row):
        rows = [(3 * index + 2, *make_row()) for index in range(count)]
        return random.Random(seed).sample(rows, count)

    def random_activity():
        embedded_room = (
            random_room_id(),
            choice(["Admisión", "Triaje", "Desconocida", None]),
        )
        return choice(
            [(random_timestamp(), choice(TEXTS), choice([embedded_room] * 7 + [None]))]
            * 15
            + [None]
        )

    patients = [
        (patient_id, choice(AGES), choice(GENDERS)) for patient_id in PATIENT_IDS
    ]
    activity_log = generate_rows_with_ids(
        400,
        lambda: (
            random_patient_id(),
            random_room_id(),
            random_timestamp(),
            choice(TEXTS),
        ),
    )
    activity_log += [
        (2_000 + n, HOT_PATIENT, HOT_ROOM, parse_ts("2024-03-10 02:30"), "")
        for n in range(60)
    ]
    activity_log += [(3_000, None, EMPTY_ROOM, _START, "Aseo")]
    patient_docs = [
        (
            *choice([row, (row[0], 5, "Mujer")]),
            [random_activity() for _ in range(choice([0, 1, 4, 30]))],
        )
        for row in [*patients[:20], (60, None, None)]
    ]
    patient_docs += [(*patients[-1], None), (*patients[-2], [])]
    durations = [
        None,
        float("nan"),
        float("inf"),
        0.0,
        0.25,
        0.25,
        *(n / 37 for n in range(40)),
    ]
    return {
        schemas.PATIENTS: patients,
        schemas.ROOMS: [
            *ROOM_NAMES.items(),
            (UNUSED_ROOM, "Cerrada"),
            (EMPTY_ROOM, "Bodega"),
        ],
        schemas.ACTIVITY_LOG: activity_log,
        schemas.ROOM_LOG: generate_rows_with_ids(
            150, lambda: (random_room_id(), random_timestamp(), choice(TEXTS))
        ),
        schemas.PATIENT_DOCS: patient_docs,
        schemas.PATIENT_SHEET: generate_rows_with_ids(
            60,
            lambda: (
                choice([None, HOT_PATIENT, 10, 50, 50, 50, *range(51, 70)]),
                choice(AGE_TEXTS),
                choice([*GENDERS, "x" * 21, "x" * 21]),
            ),
        ),
        schemas.ROOM_SHEET: generate_rows_with_ids(
            20,
            lambda: (choice([None, HOT_ROOM, 102, 200, 201, 202]), choice(TEXTS)),
        ),
        schemas.ACTIVITY_SHEET_1: generate_rows_with_ids(
            150,
            lambda: (
                random_patient_id(),
                random_room_id(),
                choice(TIME_TEXTS),
                choice(TEXTS),
            ),
        ),
        schemas.ACTIVITY_SHEET_2: generate_rows_with_ids(
            120,
            lambda: (
                random_room_id(),
                random_patient_id(),
                choice(TEXTS),
                choice(TIME_TEXTS),
                choice(TEXTS),
            ),
        ),
        schemas.STATUS_SHEET: generate_rows_with_ids(
            90, lambda: (random_room_id(), choice(TIME_TEXTS), choice(TEXTS))
        ),
        schemas.TIMINGS: [
            *(
                (
                    1,
                    choice("aaabc"),
                    choice(["relational", "document", "other"]),
                    n,
                    choice(durations),
                )
                for n in range(400)
            ),
            (1, "half failed", "relational", 1, 0.5),
            (1, "half failed", "document", 1, None),
            (1, "failed", "document", 1, None),
            (1, "tied", "relational", 1, 0.0),
            (1, "tied", "document", 1, 0.0),
            (1, "elsewhere", "other", 1, -2.0),
        ],
    }


def make_empty_clinic():
    return dict.fromkeys([*generate_edge_case_clinic(), schemas.WORKBOOKS], [])
