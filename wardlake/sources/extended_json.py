"""Parser for Extended JSON exports, in which numbers and timestamps may have type wrappers.

An integer is `7`, `{"$numberInt": "7"}` or `{"$numberLong": "7"}`. A timestamp is an ISO 8601
string, or `{"$date": ...}` holding such a string or epoch milliseconds. Timestamps with an offset
are converted to UTC. Missing fields are read as null, and fields not in the schema are ignored.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VariantType,
)

_CORRUPT_RECORD_COLUMN = "_unparsed"
_ISO_TIMESTAMP_PATTERN = r"\A(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?)(?:Z|([+-](?:0\d|1[0-7]):?[0-5]\d))?\z"

# Epoch milliseconds at the start of year 1 and the end of year 9999.
_EPOCH_MILLIS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)


def parse_documents(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse each `line` into a `document` column, with `fits` flagging whether it matches `schema`."""
    variant_schema = _with_variant_leaves(schema).add(
        _CORRUPT_RECORD_COLUMN, StringType()
    )
    raw = F.from_json(
        "line", variant_schema, {"columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN}
    )
    is_valid = F.col("_raw")[_CORRUPT_RECORD_COLUMN].isNull() & _is_fully_decoded(
        F.col("_raw"), F.col("document"), schema
    )
    return (
        lines_df.withColumn("_raw", raw)
        .withColumn("document", _decode(F.col("_raw"), schema))
        .withColumn("fits", is_valid)
        .drop("_raw")
    )


def _with_variant_leaves(data_type: DataType) -> DataType:
    """Replace every leaf type with `VariantType` so that it accepts any JSON value."""
    if isinstance(data_type, StructType):
        return StructType(
            [StructField(f.name, _with_variant_leaves(f.dataType)) for f in data_type]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_with_variant_leaves(data_type.elementType))
    return VariantType()


def _decode(raw: Column, data_type: DataType) -> Column:
    """Recursively convert `raw` to `data_type`; leaf values of the wrong type become null."""
    if isinstance(data_type, StructType):
        fields = (
            _decode(raw[field.name], field.dataType).alias(field.name)
            for field in data_type
        )
        return F.when(raw.isNotNull(), F.struct(*fields))
    if isinstance(data_type, ArrayType):
        return F.transform(raw, lambda element: _decode(element, data_type.elementType))
    if isinstance(data_type, StringType):
        return F.when(F.schema_of_variant(raw) == "STRING", raw.cast("string"))
    if isinstance(data_type, TimestampNTZType):
        return _parse_timestamp(raw)
    return _extract_number_text(raw).try_cast(data_type)


def _is_fully_decoded(raw: Column, decoded: Column, data_type: DataType) -> Column:
    """Check that every non-null value was decoded successfully."""
    if isinstance(data_type, StructType):
        return reduce(
            and_,
            (
                _is_fully_decoded(raw[f.name], decoded[f.name], f.dataType)
                for f in data_type
            ),
        )
    if isinstance(data_type, ArrayType):
        decoded_flags = F.zip_with(
            raw, decoded, lambda a, b: _is_fully_decoded(a, b, data_type.elementType)
        )
        return F.coalesce(F.array_min(decoded_flags), F.lit(True))
    return decoded.isNotNull() | raw.isNull() | F.is_variant_null(raw)


def _unwrap(raw: Column, wrapper: str, data_type: str) -> Column:
    return F.try_variant_get(raw, f"$['{wrapper}']", data_type)


def _extract_number_text(raw: Column) -> Column:
    candidates = (
        _unwrap(raw, wrapper, "string") for wrapper in ("$numberInt", "$numberLong")
    )
    return F.coalesce(*candidates, F.to_json(raw))


def _parse_timestamp(raw: Column) -> Column:
    text = F.coalesce(_unwrap(raw, "$date", "string"), raw.cast("string"))
    local_ts = F.regexp_extract(text, _ISO_TIMESTAMP_PATTERN, 1).try_cast(
        "timestamp_ntz"
    )
    source_tz = F.concat(
        F.lit("UTC"), F.regexp_extract(text, _ISO_TIMESTAMP_PATTERN, 2)
    )
    epoch_millis = _extract_number_text(_unwrap(raw, "$date", "variant")).try_cast(
        "bigint"
    )
    ts_from_millis = F.timestamp_add(
        "MILLISECOND", epoch_millis, F.expr("TIMESTAMP_NTZ '1970-01-01'")
    )
    return F.coalesce(
        F.convert_timezone(source_tz, F.lit("UTC"), local_ts),
        F.when(epoch_millis.between(*_EPOCH_MILLIS_RANGE), ts_from_millis),
    )
