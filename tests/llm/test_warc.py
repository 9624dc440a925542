"""Tests for writing, indexing and reading WARC archives. All pages are synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections import Counter

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col

from tests.llm.support import with_conflicting_columns
from tests.support import (
    assert_same_rows,
    collect_by_key,
    collect_single_row,
    collect_records,
)
from wardlens.llm import warc
from wardlens.sources.literals import from_rows

SCHEMA = "page_id long, url string, html string"
LARGE, SMALL = "é" * 500, "x" * 999
PAGES = [
    (1, "http://a.example/1", LARGE),
    (9, "http://a.example/9", LARGE),
    (9, "http://a.example/9", LARGE),
    (4, None, LARGE),
    (None, "http://a.example/no-id", LARGE),
    (2, "http://a.example/2", SMALL),
    (3, "http://a.example/3", SMALL),
    (5, "http://a.example/a b\r\nWARC-Type: revisit", None),
    (6, "", ""),
    (7, "http://a.example/7", "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"),
    (-8, "http://a.example/8", "<p>long</p>" * 600_000),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("warc") / "my crawl"
    pages_df = with_conflicting_columns(from_rows(spark, PAGES, SCHEMA))
    warc.write_archives(pages_df, str(path), archive_bytes=1500)
    return path


@pytest.fixture
def index(spark, folder):
    return warc.read_index(spark, str(folder))


def test_pages_round_trip_and_only_large_duplicates_are_revisits(index):
    records = collect_records(warc.read_records(index))
    payloads = {
        row["record_id"]: row["payload"] for row in records if not row["refers_to"]
    }
    restored = [
        (row["page_id"], payloads[row["refers_to"] or row["record_id"]])
        for row in records
    ]
    assert Counter(restored) == Counter(
        (page_id, (html or "").encode()) for page_id, _, html in PAGES
    )
    revisits = {
        row["page_id"]: row["payload"]
        for row in records
        if row["record_type"] == "revisit"
    }
    assert revisits == {1: b"", 4: b""}


def test_index_contains_record_location_url_and_digest(index, folder):
    entries = collect_by_key(index.where("page_id IN (1, 4, 5)"), "page_id")
    entry = entries[1]
    archive_data = (
        folder / "archives" / entry["archive"].rpartition("/")[2]
    ).read_bytes()
    record = gzip.decompress(
        archive_data[entry["offset"] : entry["offset"] + entry["length"]]
    )
    assert record.startswith(b"WARC/1.1\r\nWARC-Type: revisit\r\n")
    assert b"WARC-Refers-To-Target-URI: http://a.example/9\r\n" in record
    assert (
        base64.b32decode(entry["digest"][5:]) == hashlib.sha1(LARGE.encode()).digest()
    )
    assert entries[4]["url"] == "about:blank"
    assert entries[5]["url"] == "http://a.example/a%20b%0D%0AWARC-Type:%20revisit"


def test_scanning_the_archives_rebuilds_the_index(spark, index, folder):
    assert index.select("archive").distinct().count() > 1
    assert_same_rows(warc.index_archives(spark, f"{folder}/archives/*.warc.gz"), index)


def test_reads_only_selected_records_and_raises_on_corruption(spark, tmp_path):
    pages_df = from_rows(spark, [(n, "u", f"page {n}") for n in range(3)], SCHEMA)
    index = warc.write_archives(pages_df.coalesce(1), str(tmp_path))
    (archive,) = (tmp_path / "archives").iterdir()
    # Deliberately corrupt the first record.
    archive.write_bytes(b"\0" * 40 + archive.read_bytes()[40:])
    assert warc.read_records(index.where(col("offset") > 0)).count() == 2
    with pytest.raises(PythonException, match="zlib"):
        warc.read_records(index).collect()


def test_indexes_and_reads_third_party_archive(spark, tmp_path):
    record = (
        b"WARC/1.0\r\nwarc-type: resource\r\ncontent-length: 5\r\n\r\nhello\r\n\r\n"
    )
    (tmp_path / "other.warc.gz").write_bytes(gzip.compress(record))
    row = collect_single_row(
        warc.read_records(warc.index_archives(spark, str(tmp_path)))
    )
    assert (row["record_type"], row["payload"], row["page_id"]) == (
        "resource",
        b"hello",
        None,
    )


def test_coalesce_ranges_respects_max_gap_request_size_and_archive_boundaries():
    locations = [
        ("a", 0),
        ("a", 15),
        ("a", 31),
        ("a", 41),
        ("a", 51),
        ("a", 61),
        ("b", 71),
    ]
    entries = [
        {"archive": archive, "offset": offset, "length": 10}
        for archive, offset in locations
    ]
    requests = warc.coalesce_ranges(entries, max_gap_bytes=5, request_bytes=30)
    assert [[e["offset"] for e in r] for r in requests] == [
        [0, 15],
        [31, 41, 51],
        [61],
        [71],
    ]


def test_empty_input_produces_no_records(spark, tmp_path):
    index = warc.write_archives(from_rows(spark, [], SCHEMA), str(tmp_path))
    assert warc.read_records(index).count() == 0
