"""Read and write indexed web archives (WARC 1.1).

Each record is a separate gzip member, and the index stores its archive, offset, length, URL and
payload digest. Readers filter the index like any other table, then fetch only the byte ranges of
the matching records, coalescing nearby ranges into one request.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterable, Iterator, Mapping
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, octet_length, sha2, struct
from pyspark.sql.pandas.types import from_arrow_schema

from wardlens.llm.frames import with_small_arrow_batches, stage_small_table
from wardlens.operators.joins import broadcast_if_small, estimate_broadcast_size, lookup
from wardlens.sources import files

INDEX_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "url": pa.string(),
        "digest": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "page_id": pa.int64(),
    }
)
RECORD_SCHEMA = INDEX_SCHEMA.append(pa.field("payload", pa.binary()))

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_GZIP_LEVEL = 4
_BUFFER_BYTES = 4 << 20
_SCAN_BYTES = 16 << 10


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
    archive_bytes: int = 1 << 30,
) -> DataFrame:
    """Archive ``page_id``, ``url`` and ``html`` in a new directory and return the index.

    Each row becomes one record regardless of size, with null HTML as an empty payload. Identical
    payloads of at least ``min_revisit_bytes`` are deduplicated: all rows with the highest id are
    response records, and the rest are revisit records with no payload. A page with a null id is
    always a response, a missing URL is written as ``about:blank``, and other columns are ignored.
    Empty input produces an empty index.

    Each task attempt writes uniquely named archives and Spark commits the index, so orphaned files
    from a lost executor are never indexed or read.
    """
    spark = pages.sparkSession
    archive_dir = f"{files.qualify_path(spark, output_dir)}/archives"
    captured_at_utc = (captured_at or datetime.now(timezone.utc)).astimezone(
        timezone.utc
    )
    warc_date = captured_at_utc.strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (_build_page_record(page, warc_date) for page in _iter_rows(batches))
        return _iter_batches(
            _write_records(records, archive_dir, archive_bytes), INDEX_SCHEMA
        )

    prepared_pages = with_small_arrow_batches(
        _with_revisit_targets(pages, min_revisit_bytes)
    )
    prepared_pages.mapInArrow(
        write_partition, from_arrow_schema(INDEX_SCHEMA)
    ).write.parquet(f"{output_dir}/index")
    return read_index(spark, output_dir)


def read_index(spark: SparkSession, directory: str) -> DataFrame:
    """Read the index from a directory written by :func:`write_archives`."""
    return spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(
        f"{directory}/index"
    )


def index_archives(spark: SparkSession, pattern: str) -> DataFrame:
    """Index external ``.warc.gz`` files with a streaming scan. A truncated file fails the job."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (
            entry
            for file in _iter_rows(batches)
            for entry in _scan_archive(file["path"])
        )
        return _iter_batches(entries, INDEX_SCHEMA)

    paths = spark.read.format("binaryFile").load(pattern).select("path")
    return paths.mapInArrow(scan_partition, from_arrow_schema(INDEX_SCHEMA))


def read_records(
    index: DataFrame, max_gap_bytes: int = 64 << 10, request_bytes: int = 4 << 20
) -> DataFrame:
    """Fetch the record for each index row, returning its archived fields and ``payload``.

    Ranges at most ``max_gap_bytes`` apart are coalesced into requests of about ``request_bytes``,
    and many tasks can read the same archive. A revisit has an empty payload and references its
    response in ``refers_to``. Rows without a range are skipped; a corrupt record fails the job.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        requests = coalesce_ranges(_iter_rows(batches), max_gap_bytes, request_bytes)
        return _iter_batches(
            chain.from_iterable(map(_fetch_records, requests)), RECORD_SCHEMA
        )

    return (
        index.select("archive", "offset", "length")
        .dropna()
        .repartition("archive", floor(col("offset") / request_bytes))
        .sortWithinPartitions("archive", "offset")
        .mapInArrow(read_partition, from_arrow_schema(RECORD_SCHEMA))
    )


def coalesce_ranges(
    entries: Iterable[dict], max_gap_bytes: int, request_bytes: int
) -> Iterator[list[dict]]:
    """Group index entries into range requests. Entries must be sorted by archive and offset."""
    request: list[dict] = []
    for entry in entries:
        if request and (
            entry["archive"] != request[0]["archive"]
            or entry["offset"] - _end_offset(request[-1]) > max_gap_bytes
            or _end_offset(entry) - request[0]["offset"] > request_bytes
        ):
            yield request
            request = []
        request.append(entry)
    if request:
        yield request


def _with_revisit_targets(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page with its payload and, for revisits, the id and URL of the original.

    Duplicates are detected by digest only. Payloads are not shuffled if the revisits table is small
    enough to broadcast; otherwise they are shuffled by page, never by content alone.
    """
    payload = coalesce(col("html").cast("binary"), lit(b""))
    hashed_pages = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        payload.alias("payload"),
        sha2(payload, 256).alias("content"),
    )
    large_pages = hashed_pages.where(octet_length("payload") >= min_revisit_bytes).drop(
        "payload"
    )
    originals = large_pages.groupBy("content").agg(
        F.max(struct("page_id", "url")).alias("original")
    )
    revisits = lookup(
        large_pages.select("page_id", "content").distinct(), originals, "content"
    )
    revisits = stage_small_table(
        revisits.where(col("page_id") < col("original.page_id"))
        .select("page_id", "content", "original.*")
        .toDF("page_id", "content", "original_id", "original_url")
    )
    (estimated_size,) = revisits.agg(estimate_broadcast_size(revisits)).first()
    return lookup(
        hashed_pages, broadcast_if_small(revisits, estimated_size), "page_id", "content"
    )


def _build_page_record(page: dict, warc_date: str) -> bytes:
    def make_record_id(page_id: int | None) -> str:
        name = f"{warc_date}/{page_id}/{page['content']}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    def encode_uri(url: str | None) -> str:
        return quote(url or "about:blank", safe=string.punctuation)

    payload = page["payload"]
    is_revisit = page["original_id"] is not None
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else payload
    )
    warc_headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": warc_date,
        "WARC-Target-URI": encode_uri(page["url"]),
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "WARC-Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        warc_headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": make_record_id(page["original_id"]),
            "WARC-Refers-To-Target-URI": encode_uri(page["original_url"]),
            "WARC-Refers-To-Date": warc_date,
        }
    return _format_headers("WARC/1.1", warc_headers) + block + _BLANK_LINE


def _format_headers(first_line: str, headers: Mapping[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _parse_record(record: bytes) -> tuple[dict, bytes]:
    """Parse a WARC record into its index fields and payload."""
    raw_headers, _, body = record.partition(_BLANK_LINE)
    version, *lines = raw_headers.decode(errors="replace").split("\r\n")
    pairs = (line.partition(":") for line in lines)
    headers = {name.lower(): value.strip() for name, _, value in pairs}
    length = int(headers.get("content-length", -1))
    if not version.startswith("WARC/") or body[length:] != _BLANK_LINE:
        raise ValueError(
            f"expected exactly one WARC record per gzip member, got {record[:80]!r}"
        )
    payload = body[:length]
    if headers.get("content-type", "").startswith("application/http"):
        payload = payload.partition(_BLANK_LINE)[2]
    page_id = headers.get("warc-page-id", "")
    entry = {
        "url": headers.get("warc-target-uri"),
        "digest": headers.get("warc-payload-digest"),
        "record_type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id"),
        "refers_to": headers.get("warc-refers-to"),
        "page_id": int(page_id) if page_id.removeprefix("-").isdecimal() else None,
    }
    return entry, payload


def _write_records(
    records: Iterator[bytes], archive_dir: str, archive_bytes: int
) -> Iterator[dict]:
    """Append records to new archives of about ``archive_bytes`` and yield their index entries."""
    file_system, path = _resolve_filesystem(archive_dir)
    for first_record in records:
        filename = f"{uuid.uuid4().hex}.warc.gz"
        file_system.create_dir(path)
        with file_system.open_output_stream(
            f"{path}/{filename}", None, _BUFFER_BYTES
        ) as stream:
            for record in chain([first_record], records):
                member = gzip.compress(record, _GZIP_LEVEL, mtime=0)
                location = {
                    "archive": f"{archive_dir}/{filename}",
                    "offset": stream.tell(),
                }
                stream.write(member)
                yield {**location, "length": len(member), **_parse_record(record)[0]}
                if stream.tell() >= archive_bytes:
                    break


def _scan_archive(archive: str) -> Iterator[dict]:
    """Yield an archive's index entries by decompressing its gzip members sequentially."""
    file_system, path = _resolve_filesystem(archive)
    with file_system.open_input_file(path) as file:
        offset = 0
        buffer = file.read(_SCAN_BYTES)
        while buffer:
            decompressor = zlib.decompressobj(_GZIP_FORMAT)
            parts = [decompressor.decompress(buffer)]
            while not decompressor.eof:
                if not (buffer := file.read(_SCAN_BYTES)):
                    raise EOFError(f"{archive} ends inside the record at byte {offset}")
                parts.append(decompressor.decompress(buffer))
            end = file.tell() - len(decompressor.unused_data)
            location = {"archive": archive, "offset": offset, "length": end - offset}
            yield {**location, **_parse_record(b"".join(parts))[0]}
            offset, buffer = end, decompressor.unused_data or file.read(_SCAN_BYTES)


def _fetch_records(request: list[dict]) -> Iterator[dict]:
    file_system, path = _resolve_filesystem(request[0]["archive"])
    start = request[0]["offset"]
    with file_system.open_input_file(path) as file:
        data = memoryview(file.read_at(_end_offset(request[-1]) - start, start))
    for location in request:
        member = data[location["offset"] - start : _end_offset(location) - start]
        entry, payload = _parse_record(zlib.decompress(member, _GZIP_FORMAT))
        yield {**location, **entry, "payload": payload}


def _end_offset(entry: dict) -> int:
    return entry["offset"] + entry["length"]


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(uri, safe="/:@"))


def _iter_rows(
    batches: Iterable[pa.RecordBatch], chunk_size: int = 256
) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, batch.num_rows, chunk_size):
            yield from batch.slice(start, chunk_size).to_pylist()


def _iter_batches(rows: Iterable[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += row["length"] + len(row.get("payload", b""))
        if buffered_bytes >= _BUFFER_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
