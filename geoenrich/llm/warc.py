"""Read and write splittable web archives (WARC 1.1, ISO 28500) with one gzip member per record."""

import base64
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from string import punctuation
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from geoenrich.llm import files
from geoenrich.llm.arrays import Batches
from geoenrich.llm.corpus import (
    checkpoint_to_scratch,
    skew_shuffle_join,
    sanitize_text,
    with_group_aggregates,
)
from geoenrich.session import get_shuffle_partitions

SUFFIX = ".warc.gz"

# Magic bytes of a gzip member, and the maximum size of a stored (uncompressed) deflate block.
_GZIP_MAGIC = b"\x1f\x8b\x08"
_STORED_BLOCK_BYTES = 65_535
_GZIP_WRAPPER = 16 + zlib.MAX_WBITS
# Version prefix, mandatory headers and identical-payload revisit profile from the WARC spec.
_VERSION = b"WARC/1."
_REQUIRED_HEADERS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"

_READ_BYTES = 1 << 13
_BATCH_BYTES = 1 << 21
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_record": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_warc(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    level: int = 4,
) -> None:
    """Write one WARC record per (page_id, url, html) row to a new or empty folder.

    The payload is the UTF-8 html, or empty if null. Identical payloads of `min_revisit_bytes` or
    more are deduplicated: the lowest `page_id` becomes a response and the rest become revisits of
    it. Null ids sort last and url breaks ties; exact duplicate rows produce identical records. A
    missing url becomes `about:blank`, other columns are ignored, and empty input writes no archive.
    """
    page = F.struct(
        F.col("page_id").isNull().alias("no_id"),
        F.col("page_id").cast("long").alias("page_id"),
        sanitize_text("url").alias("url"),
    )
    payloads = pages.select(
        page.alias("page"), sanitize_text("html").cast("binary").alias("payload")
    )
    payloads = with_group_aggregates(
        payloads.withColumn("digest", F.unhex(F.sha1("payload"))),
        ["digest"],
        F.min("page").alias("original"),
        F.min(F.octet_length("payload")).alias("size"),
        having=f"count > 1 and size >= {min_revisit_bytes:d}",
        how="left",
    )
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Batches, file: BinaryIO) -> None:
        for batch in batches:
            for row in batch.to_pylist():
                file.write(
                    zlib.compress(
                        _serialize_record(**row, date=date), level, _GZIP_WRAPPER
                    )
                )

    records = payloads.select("page", "original", "digest", "payload")
    files.write_partitions(records, folder, SUFFIX, write_partition)


def read_warc(
    spark: SparkSession, folder: str, split_bytes: int = 32 << 20
) -> DataFrame:
    """Read a folder's `.warc.gz` files in splits of `split_bytes`, without an index.

    Each task scans its split for the gzip magic bytes until it finds a valid record, then reads all
    records that start in the split, even if they end beyond it. `payload` is the content block
    without HTTP headers, and `payload_digest` is the declared digest without its algorithm prefix.
    A corrupt archive fails the job with its file name and offset; no record is skipped silently.
    """
    split_starts = F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))
    return (
        files.list_files(spark, folder, SUFFIX)
        .filter(F.col("length") > 0)
        .withColumn("start", F.explode(split_starts))
        .repartition(get_shuffle_partitions(spark), "file", "start")
        .mapInArrow(
            partial(_read_ranges, split_bytes=split_bytes),
            from_arrow_schema(_RECORD_SCHEMA),
        )
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Replace `payload` with `payload_bytes` and add `refers_to`, a revisit's original page id.

    Revisits take their size from the original response. If it is missing, both columns are null.
    """
    metadata_df = checkpoint_to_scratch(
        records.withColumn("own_bytes", F.octet_length("payload")).drop("payload")
    )
    is_revisit = F.col("record_type") == "revisit"
    originals = (
        metadata_df.filter(~is_revisit)
        .groupBy(F.col("record_id").alias("refers_to_record"))
        .agg(
            F.min("own_bytes").alias("payload_bytes"),
            F.min("page_id").alias("refers_to"),
        )
    )
    revisits = skew_shuffle_join(
        metadata_df.filter(is_revisit), originals, ["refers_to_record"], "left"
    )
    non_revisits = metadata_df.filter(~is_revisit).withColumn(
        "payload_bytes", F.col("own_bytes").cast("long")
    )
    return non_revisits.unionByName(revisits, allowMissingColumns=True).drop(
        "own_bytes"
    )


def _serialize_record(
    page: dict, original: dict | None, digest: bytes, payload: bytes, date: str
) -> bytes:
    def build_record_id_and_uri(page: dict) -> tuple[str, str]:
        name = f"{page['page_id']} {digest.hex()} {page['url']}"
        target_uri = quote(page["url"], safe=punctuation) or "about:blank"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>", target_uri

    is_revisit = original not in (None, page)
    fields = {"WARC-Type": "revisit" if is_revisit else "response", "WARC-Date": date}
    fields["WARC-Record-ID"], fields["WARC-Target-URI"] = build_record_id_and_uri(page)
    fields["WARC-Payload-Digest"] = f"sha1:{base64.b32encode(digest).decode()}"
    if not page["no_id"]:
        fields["Page-ID"] = page["page_id"]
    if is_revisit:
        fields["WARC-Refers-To"], fields["WARC-Refers-To-Target-URI"] = (
            build_record_id_and_uri(original)
        )
        fields |= {"WARC-Refers-To-Date": date, "WARC-Profile": _REVISIT_PROFILE}
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _serialize_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else payload
    )
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _serialize_headers("WARC/1.1", fields) + block + _BLANK_LINE


def _serialize_headers(first_line: str, fields: dict) -> bytes:
    lines = [first_line, *(f"{name}: {value}" for name, value in fields.items())]
    return "\r\n".join(lines).encode() + _BLANK_LINE


@dataclass(frozen=True)
class _GzipMember:
    start: int
    end: int
    fields: dict[str, str]
    block: bytes

    def row(self, uri: str) -> dict:
        get_field = self.fields.get
        has_http_headers = get_field("content-type", "").startswith("application/http")
        return {
            "file": uri,
            "offset": self.start,
            "record_type": get_field("warc-type"),
            "record_id": get_field("warc-record-id"),
            "refers_to_record": get_field("warc-refers-to"),
            "page_id": int(get_field("page-id")) if get_field("page-id") else None,
            "url": get_field("warc-target-uri"),
            "date": get_field("warc-date"),
            "payload_digest": get_field("warc-payload-digest", "").rpartition(":")[2]
            or None,
            "payload": (
                self.block.partition(_BLANK_LINE)[2] if has_http_headers else self.block
            ),
        }


@dataclass(frozen=True)
class _WarcReader:
    file: BinaryIO
    uri: str
    length: int

    def members(self, start: int, end: int) -> Iterator[_GzipMember]:
        """Yield the records that start in the byte range [start, end)."""
        offset = (
            0
            if start == 0
            else next(filter(self._leads_on, self._magic(start, end)), None)
        )
        if offset is None:
            return
        while offset < end and (member := self._decode(offset)):
            yield member
            offset = member.end
        # The next split finds its first record with the same check, so none is lost between splits.
        if not self._leads_on(offset):
            raise ValueError(f"{self.uri} is damaged at or soon after byte {offset}")

    def _magic(self, start: int, end: int) -> Iterator[int]:
        for chunk_start in range(start, end, _READ_BYTES):
            self.file.seek(chunk_start)
            chunk = self.file.read(
                min(_READ_BYTES, end - chunk_start) + len(_GZIP_MAGIC) - 1
            )
            position = -1
            while (position := chunk.find(_GZIP_MAGIC, position + 1)) >= 0:
                yield chunk_start + position

    def _leads_on(self, offset: int) -> bool:
        """Check that valid records run from `offset` for more than one stored block, or to EOF.

        An archive stored uncompressed inside a payload also decodes, but its records end sooner.
        """
        lookahead_end = min(offset + _STORED_BLOCK_BYTES + 1, self.length)
        while offset < lookahead_end and (member := self._decode(offset)):
            offset = member.end
        return offset >= lookahead_end

    def _decode(self, offset: int) -> _GzipMember | None:
        """Decode the record at `offset`, or return None for invalid gzip data or WARC headers."""
        self.file.seek(offset)
        decompressor = zlib.decompressobj(_GZIP_WRAPPER)
        content = bytearray()
        while not decompressor.eof:
            try:
                content += decompressor.decompress(chunk := self.file.read(_READ_BYTES))
            except zlib.error:
                return None
            if not chunk or not _VERSION.startswith(content[: len(_VERSION)]):
                return None
        header, _, body = bytes(content).partition(_BLANK_LINE)
        lines = (
            line.partition(":")
            for line in header.decode(errors="replace").split("\r\n")[1:]
        )
        fields = {name.lower(): value.strip() for name, _, value in lines}
        block = body.removesuffix(_BLANK_LINE)
        if not _REQUIRED_HEADERS <= fields.keys() or fields["content-length"] != str(
            len(block)
        ):
            return None
        return _GzipMember(
            offset, self.file.tell() - len(decompressor.unused_data), fields, block
        )


def _read_ranges(batches: Batches, split_bytes: int) -> Batches:
    rows, buffered_bytes = [], 0
    for split in (split for batch in batches for split in batch.to_pylist()):
        uri = split["file"]
        length = split["length"]
        start = split["start"]
        with files.open_file(uri) as file:
            reader = _WarcReader(file, uri, length)
            for member in reader.members(start, min(start + split_bytes, length)):
                rows.append(member.row(uri))
                buffered_bytes += member.end - member.start + len(member.block)
                if buffered_bytes > _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
