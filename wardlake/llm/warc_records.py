"""Serialization and parsing of WARC 1.1 records (ISO 28500)."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import zlib
from collections.abc import Iterator, Mapping

import pyarrow as pa

RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "target_uri": pa.string(),
        "date": pa.string(),
        "concurrent_to": pa.list_(pa.string()),
        "refers_to": pa.string(),
        "stated_digest": pa.string(),
        "start_line": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)

# Columns that map directly to a single WARC header field.
_HEADER_COLUMNS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "target_uri": "warc-target-uri",
    "date": "warc-date",
    "refers_to": "warc-refers-to",
    "stated_digest": "warc-payload-digest",
}


def base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def format_fields(fields: Mapping[str, object]) -> str:
    return "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )


def compress_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Compress one record as a separate gzip member. The result always ends in a zero byte."""
    header_text = (
        f"WARC/1.1\r\n{format_fields(headers)}Content-Length: {len(block)}\r\n\r\n"
    )
    member = zlib.compress(
        b"".join((header_text.encode(), block, b"\r\n\r\n")), level=3, wbits=31
    )
    # A gzip member ends with the high byte of its uncompressed size, which is nonzero from 16 MiB
    # up. In that case, append an empty member to get a trailing zero.
    return member if member[-1] == 0 else member + zlib.compress(b"", wbits=31)


def parse_archive(content: bytes) -> Iterator[dict]:
    """Yield records from a plain or gzipped archive, ending with an `error` record if corrupt."""
    stream = io.BytesIO(content)
    if content.startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        while line := stream.readline():
            if line.strip():
                yield _parse_record(line, stream)
    except (ValueError, EOFError, OSError, zlib.error) as exc:
        yield {"error": str(exc)}


def _parse_record(version_line: bytes, stream: io.BufferedIOBase) -> dict:
    if not version_line.startswith(b"WARC/"):
        raise ValueError("A record does not begin with a WARC version.")
    headers = _read_fields(stream)
    length = headers.get("content-length", "")
    if (
        not length.isdecimal()
        or int(length) >= 2**31
        or "warc-record-id" not in headers
    ):
        raise ValueError("A record lacks its id or a usable length.")
    block = stream.read(int(length))
    if len(block) < int(length):
        raise ValueError("A record is cut off.")

    record = {column: headers.get(name) for column, name in _HEADER_COLUMNS.items()}
    record["concurrent_to"] = (
        headers.get("warc-concurrent-to", "").replace(">,", ">").split()
    )
    body = io.BytesIO(block)
    content_type = headers.get("content-type", "").lower()
    if content_type.startswith("application/http"):
        record["start_line"] = body.readline().decode(errors="replace").strip()
    if content_type.startswith(("application/http", "application/warc-fields")):
        record["fields"] = _read_fields(body)
    payload = body.read()
    if payload or record["record_type"] in ("response", "resource"):
        digest = base32(hashlib.sha1(payload).digest())
        record |= {
            "payload": payload,
            "payload_bytes": len(payload),
            "payload_digest": digest,
        }
    return record


def _read_fields(stream: io.BufferedIOBase) -> dict[str, str]:
    """Read fields up to a blank line, keyed by lowercase name. Repeated fields are comma-joined."""
    fields: dict[str, str] = {}
    name = None
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if name and line[0] in " \t":
            fields[name] = f"{fields[name]} {line.strip()}".strip()
            continue
        name, _, value = line.partition(":")
        name, value = name.strip().lower(), value.strip()
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields
