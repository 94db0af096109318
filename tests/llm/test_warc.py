"""Tests for WARC files: round trips across split sizes, false record boundaries, and corruption."""

import base64
import gzip
import hashlib

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from geoenrich.llm.queries import table, warc_round_trip
from geoenrich.llm.warc import read_warc, resolve_revisits, write_warc
from tests.llm.building import sort_rows, make_prose

# These pages and the hand-built records below are synthetic test data.
PAGES = [
    (5, "http://a.example/5", "<p>twice</p>"),
    (2, "http://a.example/ü\r\nWARC-Type: forged", "<p>twice</p>"),
    (None, "http://a.example/none", "<p>twice</p>"),
    (3, None, None),
    (4, "http://a.example/4", ""),
    (6, "http://a.example/6", "WARC/1.1\r\n\r\n\x1f\x8b\x08 😀\r\n\r\n"),
    (7, "http://a.example/7", "repeated row"),
    (7, "http://a.example/7", "repeated row"),
    (8, "http://a.example/8", make_prose(1, 60_000)),
]
REPORT_COLUMNS = [
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
]


def pages(spark, rows):
    df = spark.createDataFrame(
        rows, "page_id bigint, url string, html string"
    ).coalesce(2)
    return df.withColumns(
        {name: F.lit(0) for name in ("page", "digest", "payload", "count")}
    )


def reference_warc_report(rows, min_revisit_bytes=0):
    for page_id, _, html in rows:
        payload = (html or "").encode()
        canonical_id = min(
            k
            for k, _, other_html in rows
            if k is not None and (other_html or "") == (html or "")
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        is_revisit = page_id != canonical_id and len(payload) >= min_revisit_bytes
        record = ("revisit", canonical_id) if is_revisit else ("response", None)
        yield page_id, len(payload), digest, *record


def make_gzip_member(record_id, block, level=6):
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: {record_id}\r\nWARC-Date: 2020\r\n"
    record = (
        f"{header}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )
    return gzip.compress(record, level)


@pytest.mark.parametrize(("rows", "least"), [(PAGES, 0), (PAGES, 1), ([], 0)])
def test_round_trips_edge_case_pages_and_resolves_revisits(
    spark, as_if_large, tmp_path, rows, least
):
    write_warc(pages(spark, rows), str(tmp_path), min_revisit_bytes=least)
    resolved_df = resolve_revisits(read_warc(spark, str(tmp_path)))
    assert sort_rows(resolved_df.select(REPORT_COLUMNS)) == sort_rows(
        reference_warc_report(rows, least)
    )


def test_reads_each_record_once_regardless_of_split_size(spark, tmp_path):
    write_warc(pages(spark, PAGES), str(tmp_path), min_revisit_bytes=10**9)
    expected = sort_rows((page_id, (html or "").encode()) for page_id, _, html in PAGES)
    for split_bytes in (97, 10_000):
        records = read_warc(spark, str(tmp_path), split_bytes)
        assert sort_rows(records.select("page_id", "payload")) == expected
    decompressed = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("*.warc.gz")
    )
    assert decompressed.count(b"\r\nWARC-Type: ") == len(PAGES)


@pytest.mark.parametrize("split_bytes", [1, 150])
def test_magic_bytes_and_nested_archives_in_payload_are_not_records(
    spark, tmp_path, split_bytes
):
    payload = (
        b"\x1f\x8b\x08"
        + gzip.compress(b"text")
        + make_gzip_member("inner", b"a")
        + make_gzip_member("too", b"b")
    )
    archive = (
        make_gzip_member("first", b"")
        + make_gzip_member("outer", payload, level=0)
        + make_gzip_member("last", b"z")
    )
    (tmp_path / "nested.warc.gz").write_bytes(archive)
    records = read_warc(spark, str(tmp_path), split_bytes).select(
        "record_id", "payload"
    )
    assert sort_rows(records) == sort_rows(
        [("first", b""), ("outer", payload), ("last", b"z")]
    )


def test_corrupt_archive_raises_error(spark, tmp_path):
    # The second record is deliberately truncated.
    archive = (
        make_gzip_member("a", b"a")
        + make_gzip_member("b", b"b")[:-12]
        + make_gzip_member("c", b"c")
    )
    (tmp_path / "torn.warc.gz").write_bytes(archive)
    with pytest.raises(PythonException, match="torn.warc.gz is damaged"):
        read_warc(spark, str(tmp_path), 50).collect()


def test_query_matches_reference_on_sample_data(spark, small_dir):
    rows = sort_rows(table(spark, small_dir, "pages"))
    assert sort_rows(warc_round_trip(spark, small_dir)) == sort_rows(
        reference_warc_report(rows)
    )
