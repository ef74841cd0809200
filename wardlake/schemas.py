"""Schemas and constraints for all datasets the library reads and writes.

All timestamps are `timestamp_ntz` because clinics record wall-clock time with no time zone.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True, eq=False)
class Table:
    """A table schema. The first column is the primary key; `parents` are foreign key targets."""

    name: str
    columns: dict[str, str]
    parents: tuple[Table, ...] = ()

    @property
    def key(self) -> str:
        return next(iter(self.columns))

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )


# Raw input files.
WORKBOOKS = Table("workbooks", {"file_path": "string", "content": "binary"})

# Delivery sheets already parsed into rows. `src_row` is the row position in the source.
PATIENT_SHEET = Table(
    "patient_sheet",
    {"src_row": "bigint", "idpaciente": "bigint", "edad": "string", "genero": "string"},
)
ROOM_SHEET = Table(
    "room_sheet",
    {"src_row": "bigint", "idhabitacion": "bigint", "habitacion": "string"},
)
ACTIVITY_SHEET_1 = Table(
    "activity_sheet_1",
    {
        "src_row": "bigint",
        "idpaciente": "bigint",
        "idhabitacion": "bigint",
        "timestamp_text": "string",
        "actividad": "string",
    },
)
ACTIVITY_SHEET_2 = Table(
    "activity_sheet_2",
    {
        "src_row": "bigint",
        "idhabitacion": "bigint",
        "idpaciente": "bigint",
        "actividad": "string",
        "fechahora": "string",
        "nota": "string",
    },
)
STATUS_SHEET = Table(
    "status_sheet",
    {
        "src_row": "bigint",
        "idhabitacion": "bigint",
        "timestamp_text": "string",
        "status": "string",
    },
)

# Relational data model.
PATIENTS = Table("patients", {"patient_id": "bigint", "age": "int", "gender": "string"})
ROOMS = Table("rooms", {"room_id": "bigint", "room_name": "string"})
ACTIVITY_LOG = Table(
    "activity_log",
    {
        "log_id": "bigint",
        "patient_id": "bigint",
        "room_id": "bigint",
        "event_ts": "timestamp_ntz",
        "activity": "string",
    },
    parents=(PATIENTS, ROOMS),
)
ROOM_LOG = Table(
    "room_log",
    {
        "log_id": "bigint",
        "room_id": "bigint",
        "event_ts": "timestamp_ntz",
        "status": "string",
    },
    parents=(ROOMS,),
)
PARENT_TABLES = (PATIENTS, ROOMS)
LOG_TABLES = (ACTIVITY_LOG, ROOM_LOG)
RELATIONAL_TABLES = PARENT_TABLES + LOG_TABLES

# Document data model.
ACTIVITY_FIELDS = "event_ts: timestamp_ntz, activity: string, room: struct<room_id: bigint, room_name: string>"
STATUS_FIELDS = "event_ts: timestamp_ntz, status: string"
PATIENT_DOCS = Table(
    "patient_docs",
    {**PATIENTS.columns, "activities": f"array<struct<{ACTIVITY_FIELDS}>>"},
)
ROOM_DOCS = Table(
    "room_docs", {**ROOMS.columns, "statuses": f"array<struct<{STATUS_FIELDS}>>"}
)

# Extra columns for collections whose documents are split into parts; see `operators.nesting`.
PART_NO, FIRST_ENTRY = "part_no", "first_entry"
PART_COLUMNS = {PART_NO: "bigint", FIRST_ENTRY: "bigint"}

# Report execution timings. Null `seconds` marks a failure.
TIMINGS = Table(
    "timings",
    {
        "run_id": "bigint",
        "query_name": "string",
        "backend": "string",
        "repeat_no": "int",
        "seconds": "double",
    },
)

# Maximum string length per column in code points, for all loads and for the strict schema.
MAX_LENGTHS = {"gender": 20, "room_name": 100}
STRICT_MAX_LENGTHS = {**MAX_LENGTHS, "activity": 255, "status": 100}

# Placeholder name for a room missing from the rooms table.
UNKNOWN_ROOM = "Desconocida"

# Table and column name mappings common to all clinic databases.
_DATABASE_NAMES = {
    "patients": "Pacientes",
    "rooms": "Habitaciones",
    "activity_log": "LogActividades",
    "room_log": "LogHabitaciones",
    "patient_id": "idPaciente",
    "age": "edad",
    "gender": "genero",
    "room_id": "idHabitacion",
    "event_ts": "fechaHora",
    "activity": "actividad",
}


@dataclass(frozen=True)
class DatabaseSchema:
    """Database names and constraints for the four tables. `required` makes all columns NOT NULL."""

    own_names: Mapping[Table, Mapping[str, str]]
    max_lengths: Mapping[str, int]
    required: bool = False
    foreign_keys: bool = True

    def name(self, table: Table) -> str:
        return _DATABASE_NAMES[table.name]

    def columns(self, table: Table) -> dict[str, str]:
        name_mapping = {**_DATABASE_NAMES, **self.own_names.get(table, {})}
        return {column: name_mapping[column] for column in table.columns}


LENIENT_SCHEMA = DatabaseSchema(
    {
        ROOMS: {"room_name": "habitacion"},
        ACTIVITY_LOG: {"log_id": "id"},
        ROOM_LOG: {"log_id": "id", "status": "status"},
    },
    MAX_LENGTHS,
)
STRICT_SCHEMA = DatabaseSchema(
    {
        ROOMS: {"room_name": "nombre"},
        ACTIVITY_LOG: {"log_id": "idLogActividad"},
        ROOM_LOG: {"log_id": "idLogHabitacion", "status": "estado"},
    },
    STRICT_MAX_LENGTHS,
    required=True,
)
