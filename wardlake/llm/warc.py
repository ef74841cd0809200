"""Write pages as WARC files, read WARC records, and assemble records into captures.

Each page fetch produces a request, a response and a metadata record. They reference each other via
`WARC-Concurrent-To`, in a direction that varies by crawler, and may be stored in different files.
Captures are therefore assembled by joining on record ids, never by relying on record order.
"""

from __future__ import annotations

import hashlib
import string
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wardlake.llm.batches import split_batches
from wardlake.llm.frames import eager_shuffle_cleanup
from wardlake.llm.warc_records import (
    RECORD_SCHEMA,
    base32,
    compress_record,
    format_fields,
    parse_archive,
)
from wardlake.runtime import materialize

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RESPONSE_TYPES = ("response", "revisit", "resource")
_BATCH_BYTES = 8 * 2**20


def write_archives(
    pages_df: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    fetched_at: datetime | None = None,
) -> None:
    """Write request, response and metadata records for each (`page_id`, `url`, `html`) row.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the lowest id
    (nulls first) gets the response, and the others get a revisit record that references it. Null
    html becomes an empty payload, and a null or empty url becomes `about:blank`. Duplicate rows are
    written again with the same record ids.

    `path` must not exist. Each task writes one file, with every record gzipped separately as in a
    `.warc.gz`. Spark's text writer names and commits the files, so failed tasks leave no output.
    """
    date = (fetched_at or datetime.now()).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    url = F.coalesce(
        F.nullif(F.make_valid_utf8("url"), F.lit("")), F.lit("about:blank")
    )
    pages_df = pages_df.select(
        F.struct(F.col("page_id").cast("long").alias("id"), url.alias("url")).alias(
            "page"
        ),
        F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"),
    ).withColumn("digest", F.unhex(F.sha1("payload")))
    digest_groups = pages_df.where(F.length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    digest_groups = digest_groups.agg(
        F.min("page").alias("original"), F.count("*").alias("copies")
    )

    def serialize_captures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "payload"):
            # Drop the trailing zero byte; the text writer restores it as the line separator.
            captures = [
                b"".join(_build_capture_records(date=date, **row))[:-1]
                for row in batch.to_pylist()
            ]
            yield pa.record_batch({"bytes": pa.array(captures, pa.binary())})

    with eager_shuffle_cleanup(pages_df.sparkSession):
        originals_df = materialize(
            digest_groups.where(F.col("copies") > 1).drop("copies")
        )
        captures_df = pages_df.join(originals_df, "digest", "left").mapInArrow(
            serialize_captures, "bytes binary"
        )
        captures_df.select(F.col("bytes").cast("string")).write.text(
            path, "none", lineSep="\0"
        )


def read_records(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read all WARC records under `path` into a DataFrame with `RECORD_SCHEMA`.

    `start_line` and `fields` are parsed from the block's HTTP message or field list. The payload is
    the rest of the block, as stored; its size and digest are computed even if `payloads` is false.
    A corrupt file yields the records before the corruption, followed by a row with `error` set.
    Each task holds one compressed file at a time, which Spark limits to 2 GB.
    """

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for file_path, content in zip(batch["path"].to_pylist(), batch["content"]):
                for record in parse_archive(content.as_py()):
                    payload = record.get("payload") if payloads else None
                    rows.append(record | {"file": file_path, "payload": payload})
                    buffered_bytes += 1024 + len(payload or b"")
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)

    archives_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    )
    return archives_df.select("path", "content").mapInArrow(
        parse_files, from_arrow_schema(RECORD_SCHEMA)
    )


def assemble_captures(records_df: DataFrame) -> DataFrame:
    """Return one row per capture: `capture_id`, `response`, and `requests` and `metadata` arrays.

    A capture takes the id of its response, revisit or resource record. Other records are matched to
    it by a direct reference in either direction or, failing that, through one intermediate record;
    ties go to the lowest id. Unmatched records form a capture with a null `response`, keyed by the
    id they reference, or their own if they reference none. Records are deduplicated by id, and
    other record types are dropped.
    """
    record_types = (*_RESPONSE_TYPES, "request", "metadata")
    records_df = records_df.where(F.col("record_type").isin(*record_types)).drop(
        "error"
    )
    records_df = materialize(records_df)
    is_response = F.col("record_type").isin(*_RESPONSE_TYPES)

    references_df = records_df.select(
        "record_id", F.explode("concurrent_to").alias("peer")
    )
    edges_df = references_df.union(references_df.select("peer", "record_id")).distinct()
    responses_df = records_df.where(is_response).selectExpr(
        "record_id AS peer", "record_id AS answer"
    )
    direct_matches_df = edges_df.join(responses_df, "peer").select(
        "record_id", "answer", F.lit(1).alias("hops")
    )
    peer_responses_df = direct_matches_df.groupBy(F.col("record_id").alias("peer")).agg(
        F.min("answer").alias("answer")
    )
    matches_df = direct_matches_df.union(
        edges_df.join(peer_responses_df, "peer").select("record_id", "answer", F.lit(2))
    )
    nearest_df = matches_df.groupBy("record_id").agg(
        F.min(F.struct("hops", "answer")).alias("nearest")
    )

    linked_capture_id = F.when(
        ~is_response, F.coalesce("nearest.answer", F.array_min("concurrent_to"))
    )
    joined_df = records_df.dropDuplicates(["record_id"]).join(
        nearest_df, "record_id", "left"
    )
    record_struct = F.struct("record_id", *records_df.drop("record_id").columns)

    def collect_sorted_records(condition: Column) -> Column:
        collected = F.collect_list(F.when(condition, record_struct))
        return F.array_sort(
            collected, lambda a, b: F.when(a.record_id < b.record_id, -1).otherwise(1)
        )

    return joined_df.groupBy(
        F.coalesce(linked_capture_id, "record_id").alias("capture_id")
    ).agg(
        F.get(collect_sorted_records(is_response), 0).alias("response"),
        collect_sorted_records(F.col("record_type") == "request").alias("requests"),
        collect_sorted_records(F.col("record_type") == "metadata").alias("metadata"),
    )


def _build_capture_records(
    page: dict, payload: bytes, digest: bytes, original: dict | None, date: str
) -> Iterator[bytes]:
    """Yield the compressed request, response (or revisit) and metadata records for one page."""
    uri = _escape_uri(page)
    response_id = _record_id("response", page, digest)

    def build_record(
        record_type: str, content_type: str, block: bytes, extra_headers: dict
    ) -> bytes:
        record_id = (
            response_id
            if record_type in _RESPONSE_TYPES
            else _record_id(record_type, page, digest)
        )
        headers = {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": date,
        }
        headers |= {
            "WARC-Target-URI": uri,
            **extra_headers,
            "Content-Type": content_type,
        }
        return compress_record(headers, block)

    concurrent_to_header = {"WARC-Concurrent-To": response_id}
    host, _, target = uri.partition("#")[0].partition("://")[2].partition("/")
    request = f"GET /{target} HTTP/1.1\r\nHost: {host}\r\n\r\n"
    yield build_record(
        "request",
        "application/http;msgtype=request",
        request.encode(),
        concurrent_to_header,
    )

    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    response_head = f"HTTP/1.1 200 OK\r\n{format_fields(http_headers)}\r\n".encode()
    warc_headers = {"WARC-Payload-Digest": f"sha1:{base32(digest)}"}
    if original in (None, page):
        yield build_record(
            "response",
            "application/http;msgtype=response",
            response_head + payload,
            warc_headers,
        )
    else:
        warc_headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id("response", original, digest),
            "WARC-Refers-To-Target-URI": _escape_uri(original),
            "WARC-Refers-To-Date": date,
            "WARC-Truncated": "length",
        }
        yield build_record(
            "revisit", "application/http;msgtype=response", response_head, warc_headers
        )

    metadata = format_fields({"page-id": page["id"]}).encode()
    yield build_record(
        "metadata", "application/warc-fields", metadata, concurrent_to_header
    )


def _escape_uri(page: dict) -> str:
    """Percent-encode whitespace and non-ASCII characters so the URL is safe to use in a header."""
    return quote(page["url"], safe=string.punctuation)


def _record_id(record_type: str, page: dict, digest: bytes) -> str:
    """Derive a deterministic id from the content, so tasks can reference each other's records."""
    content_hash = hashlib.sha1(
        f"{record_type} {page['id']} {page['url']} ".encode() + digest
    ).digest()
    return f"<{uuid.UUID(bytes=content_hash[:16], version=5).urn}>"
