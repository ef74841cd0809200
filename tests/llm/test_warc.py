"""Tests for lossless WARC round trips and capture assembly from hand-written records."""

import base64
import gzip
import hashlib
import zlib
from collections import Counter

import pyarrow as pa

from tests.llm.corpora import to_multiset, prose, table, with_clashing_columns
from wardlake.llm.jobs import archive_pages
from wardlake.llm.warc import assemble_captures, read_records, write_archives

# Synthetic pages; some mimic WARC syntax or attempt header injection.
PAGES = [
    (5, "https://a.example/five?x=1#top", "<p>same é</p>"),
    (2, "https://a.example/two", "<p>same é</p>"),
    (9, None, "<p>same é</p>"),
    (
        3,
        "https://b.example/\r\nWARC-Type: fake",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 9\r\n\r\n\0",
    ),
    (7, "", None),
    (6, "https://ñ.example/a b", ""),
    (8, "https://b.example/long", prose(8, 50_000)),
]


def make_pages_df(spark, rows):
    return table(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())


def record(record_type, record_id, *concurrent_ids, block="body"):
    concurrent_headers = "".join(
        f"WARC-Concurrent-To: <urn:x:{other_id}>\r\n" for other_id in concurrent_ids
    )
    header = f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Record-ID:\r\n <urn:x:{record_id}>\r\n{concurrent_headers}"
    return (
        f"{header}Content-Length: {len(block.encode())}\r\n\r\n{block}\r\n\r\n".encode()
    )


def test_archives_each_page_as_response_or_revisit(spark, tmp_path):
    pages_df = with_clashing_columns(make_pages_df(spark, [*PAGES, PAGES[0], PAGES[1]]))
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    result_df = archive_pages(spark, str(tmp_path))

    def build_expected_row(page_id, html):
        payload = (html or "").encode()
        original_id = {5: 2, 9: 2, 7: 6}.get(page_id)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        return (
            page_id,
            len(payload),
            digest,
            "revisit" if original_id else "response",
            original_id,
        )

    assert result_df.dtypes[:5] == [
        ("page_id", "bigint"),
        ("payload_bytes", "bigint"),
        ("payload_digest", "string"),
        ("record_type", "string"),
        ("refers_to", "bigint"),
    ]
    assert to_multiset(result_df, *result_df.columns[:5]) == Counter(
        build_expected_row(n, html) for n, _, html in PAGES
    )
    assert (
        result_df.filter("page_id = 5").first().request_line == "GET /five?x=1 HTTP/1.1"
    )


def test_payloads_round_trip_with_one_gzip_member_per_record(spark, tmp_path):
    rows = [*PAGES, (None, "https://c.example/", "x" * 2**24)]
    write_archives(
        make_pages_df(spark, rows), str(tmp_path / "out"), min_revisit_bytes=100
    )
    captures = assemble_captures(read_records(spark, str(tmp_path / "out"))).collect()
    payloads = Counter(bytes(capture.response.payload) for capture in captures)
    assert payloads == Counter((html or "").encode() for _, _, html in rows)
    assert {(len(capture.requests), len(capture.metadata)) for capture in captures} == {
        (1, 1)
    }

    members = []
    for remaining in (file.read_bytes() for file in (tmp_path / "out").glob("part-*")):
        while remaining:
            decompressor = zlib.decompressobj(31)
            members.append(decompressor.decompress(remaining))
            assert decompressor.eof
            remaining = decompressor.unused_data
    assert [(m[:10], m[-4:]) for m in members if m] == [
        (b"WARC/1.1\r\n", b"\r\n\r\n")
    ] * 24


def test_captures_are_joined_across_files_in_either_direction(spark, tmp_path):
    first_records = [
        record("warcinfo", "info"),
        record("request", "q1", "r1"),
        record("response", "r2", "q2", "m2"),
        record("metadata", "m1b", "q1"),
        record("request", "q3", "lost"),
        record("resource", "r4"),
    ]
    second_records = [
        record("metadata", "m1a", "r1"),
        record("metadata", "m2"),
        record("request", "q2"),
        *[record("response", "r1")] * 2,
        record("metadata", "m3", "lost"),
        record("request", "q5"),
    ]
    (tmp_path / "first.warc").write_bytes(b"".join(first_records))
    (tmp_path / "second.warc.gz").write_bytes(gzip.compress(b"".join(second_records)))

    def get_record_ids(*records):
        return [row.record_id[7:-1] for row in records if row]

    captures = assemble_captures(read_records(spark, str(tmp_path))).collect()
    assert {
        c.capture_id[7:-1]: get_record_ids(c.response, *c.requests, *c.metadata)
        for c in captures
    } == {
        "r1": ["r1", "q1", "m1a", "m1b"],
        "r2": ["r2", "q2", "m2"],
        "lost": ["q3", "m3"],
        "r4": ["r4"],
        "q5": ["q5"],
    }


def test_corrupt_archive_yields_preceding_records_and_error_row(spark, tmp_path):
    # These archives are intentionally corrupted.
    valid_record = record("response", "good")
    corrupt_record = record("response", "bad", block=prose(1, 500))
    (tmp_path / "cut").write_bytes(valid_record + corrupt_record[:-50])
    (tmp_path / "junk").write_bytes(valid_record + b"junk\r\n")
    (tmp_path / "cut.gz").write_bytes(
        gzip.compress(valid_record) + gzip.compress(corrupt_record)[:-50]
    )
    result_df = read_records(spark, str(tmp_path)).selectExpr(
        "record_id", "error IS NOT NULL"
    )
    assert to_multiset(result_df) == {("<urn:x:good>", False): 3, (None, True): 3}


def test_archive_pages_handles_empty_input(spark, tmp_path):
    make_pages_df(spark, []).write.parquet(str(tmp_path / "pages.parquet"))
    assert archive_pages(spark, str(tmp_path)).count() == 0
