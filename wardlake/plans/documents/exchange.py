"""Import and export collections using an external document database's field names."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardlake import files
from wardlake.operators.nesting import assemble_documents, unwind
from wardlake.operators.relational import union_by_name
from wardlake.plans.documents.entries import flatten_statuses
from wardlake.plans.documents.migration import build_room_documents
from wardlake.plans.documents.storage import read_collection
from wardlake.plans.ingest.admission import filter_accepted, filter_rejected
from wardlake.runtime import (
    map_concurrently,
    materialize,
    new_output_dir,
    scratch_scope,
)
from wardlake.schemas import PATIENT_DOCS, ROOM_DOCS, Table
from wardlake.sources.extended_json import parse_documents
from wardlake.sources.json_lines import as_json, overwrite_json
from wardlake.sources.tables import quarantine_dir, overwrite_table

# External document fields, in the same order as each collection's internal columns.
_EXTERNAL_SCHEMAS = {
    PATIENT_DOCS: {
        "_id": "bigint",
        "edad": "int",
        "genero": "string",
        "actividades": "array<struct<fechaHora: timestamp_ntz, actividad: string,"
        " habitacion: struct<idHabitacion: bigint, nombre: string>>>",
    },
    ROOM_DOCS: {
        "_id": "bigint",
        "nombre": "string",
        "estados": "array<struct<fechaHora: timestamp_ntz, estado: string>>",
    },
}

# File-based formats and their file extensions.
_FILE_EXTENSIONS = {"json": "jsonl", "parquet": "parquet", "orc": "orc", "avro": "avro"}


@dataclass(frozen=True)
class DocumentStore:
    """Reader and writer for collections in any Spark `format`.

    File formats use `<location>/<name>.<extension>`; other formats go through a connector.
    `options` are passed to the reader or writer, with `{collection}` replaced by the collection name.
    """

    spark: SparkSession
    location: str
    format: str = "json"
    options: Mapping[str, str] | None = None

    def path(self, name: str) -> str | None:
        extension = _FILE_EXTENSIONS.get(self.format)
        return extension and f"{self.location.rstrip('/')}/{name}.{extension}"

    def lines(self, name: str) -> DataFrame:
        """Read each document as a JSON `line`, so that all formats share the same validation."""
        reader = self.spark.read.options(**self._options(name))
        if self.format == "json":
            return (
                reader.text(self.path(name)).toDF("line").filter(F.trim("line") != "")
            )
        df = reader.load(self.path(name), self.format)
        return df.select(as_json(F.struct("*")).alias("line"))

    def replace(self, name: str, documents: DataFrame) -> DataFrame:
        """Overwrite the collection with `documents`, and return the stored documents."""
        path = self.path(name)
        options = self._options(name)
        writer = documents.write.format(self.format).options(**options)
        if path:
            files.replace_folder(self.spark, path, writer.save)
        else:
            writer.mode("overwrite").save()
        return self.spark.read.options(**options).load(
            path, self.format, documents.schema
        )

    def _options(self, name: str) -> dict[str, str]:
        options = self.options or {}
        return {
            key: value.replace("{collection}", name) for key, value in options.items()
        }


def scan_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the patient collection to `<out_dir>/patient_docs.jsonl`, and return it as read back.

    Lines that fail schema validation are quarantined in `out_dir`.
    """
    documents = assemble_documents(
        read_collection(spark, data_dir, PATIENT_DOCS), "activities"
    )
    return _round_trip(
        documents, PATIENT_DOCS, out_dir or new_output_dir(spark, "export")
    )


def scan_room_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the stored rooms and their statuses to `<out_dir>/room_docs.jsonl`.

    Returns the export as read back, flattened to one row per status.
    """
    out_dir = out_dir or new_output_dir(spark, "export")
    return flatten_statuses(
        _round_trip(build_room_documents(spark, data_dir), ROOM_DOCS, out_dir)
    )


def import_collections(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source_format: str = "json",
    source_options: Mapping[str, str] | None = None,
    target_format: str = "parquet",
    target_options: Mapping[str, str] | None = None,
    patients: str = PATIENT_DOCS.name,
    rooms: str = ROOM_DOCS.name,
) -> DataFrame:
    """Import the collections named by `patients` and `rooms` from a document store for reporting.

    File formats are read from `data_dir`, e.g. `<data_dir>/patient_docs.jsonl`, and written to
    `out_dir`. Any other format is a connector configured by its options, where `{collection}` is a
    placeholder for the collection name. Both collections are overwritten. Documents rejected as
    'malformed', 'missing_id' or 'repeated_id' are quarantined in `out_dir`; deduplication keeps one
    document per id, chosen by content hash. Returns one row per stored entry, or one row with
    `entry_no` 0 for a document with no entries.
    """
    out_dir = out_dir or new_output_dir(spark, "documents")
    source = DocumentStore(spark, data_dir, source_format, source_options)
    target = DocumentStore(spark, out_dir, target_format, target_options)
    source_names = {PATIENT_DOCS: patients, ROOM_DOCS: rooms}
    with scratch_scope(spark):
        validated = map_concurrently(
            spark,
            source_names,
            lambda c: validate_lines(source.lines(source_names[c]), c, out_dir),
        )
        stored = map_concurrently(
            spark, source_names, lambda c: target.replace(c.name, validated[c])
        )

    def flatten_entries(
        collection: Table, array_col: str, text_col: str, *extra_cols: str
    ) -> DataFrame:
        entries = unwind(stored[collection], array_col, keep_empty=True)
        id_exprs = f"'{collection.name}' AS collection", f"{collection.key} AS doc_id"
        return entries.selectExpr(
            *id_exprs,
            "entry_no",
            *extra_cols,
            "entry.event_ts",
            f"{text_col} AS text_value",
        )

    return union_by_name(
        [
            flatten_entries(
                PATIENT_DOCS,
                "activities",
                "entry.activity",
                "age",
                "gender",
                "entry.room.*",
            ),
            flatten_entries(
                ROOM_DOCS, "statuses", "entry.status", "room_id", "room_name"
            ),
        ]
    )


def validate_lines(lines: DataFrame, collection: Table, out_dir: str) -> DataFrame:
    """Parse `lines` into valid documents, deduplicated by id. Quarantine the rest in `out_dir`."""
    external_schema = _EXTERNAL_SCHEMAS[collection]
    parsed_df = parse_documents(
        lines, StructType.fromDDL(Table(collection.name, external_schema).ddl)
    )
    tiebreaker = F.struct(F.xxhash64("line"), F.monotonically_increasing_id()).alias(
        "place"
    )
    parsed_df = materialize(parsed_df.select("line", "fits", tiebreaker, "document.*"))
    id_stats = (
        parsed_df.filter("fits")
        .groupBy("_id")
        .agg(F.min("place").alias("first"), F.count("*"))
    )
    duplicate_ids = materialize(
        id_stats.filter(F.col("count(1)") > 1).select("_id", "first")
    )
    rejection_reason = (
        F.when(~F.col("fits"), "malformed")
        .when(F.col("_id").isNull(), "missing_id")
        .when(F.col("place") != F.col("first"), "repeated_id")
    )
    validated_df = parsed_df.join(duplicate_ids, "_id", "left").withColumn(
        "reason", rejection_reason
    )
    rejected_df = filter_rejected(validated_df).select("line", "reason")
    overwrite_table(rejected_df, quarantine_dir(out_dir), f"{collection.name}_lines")
    return filter_accepted(validated_df).select(
        *_rename_fields(external_schema, collection.columns)
    )


def to_external_schema(documents: DataFrame, collection: Table) -> DataFrame:
    """Map unchunked documents to the document database's field names."""
    return documents.select(
        *_rename_fields(collection.columns, _EXTERNAL_SCHEMAS[collection])
    )


def _round_trip(documents: DataFrame, collection: Table, out_dir: str) -> DataFrame:
    export_store = DocumentStore(documents.sparkSession, out_dir)
    overwrite_json(
        to_external_schema(documents, collection), export_store.path(collection.name)
    )
    return validate_lines(export_store.lines(collection.name), collection, out_dir)


def _rename_fields(
    source_schema: dict[str, str], target_schema: dict[str, str]
) -> list[Column]:
    """Rename fields by position. Casting renames nested fields and preserves null arrays and structs."""
    return [
        F.col(old).cast(target_schema[new]).alias(new)
        for old, new in zip(source_schema, target_schema)
    ]
