"""Tests for WARC round trips, deduplication of large payloads and spec compliance."""

import gzip
import hashlib
import zlib
from collections import Counter
from datetime import datetime, timezone

import pytest
from pyspark.errors import PythonException

from ownergraph.llm import warc
from ownergraph.llm.queries import archived_pages
from ownergraph.llm.warc_records import format_record, parse_records
from ownergraph.sql import load_sql
from tests.llm.support import with_conflicting_columns
from tests.support import (
    assert_same_table,
    row_multiset,
    make_df,
    collect_rows,
    run_sql,
    sample_dir,
)

PAGES = "page_id bigint, url string, html string"
CAPTURE_TIME = datetime(2024, 5, 1, tzinfo=timezone.utc)
LARGE, SMALL = "é" * 500, "x" * 999
# Synthetic page content that mimics a boundary between WARC records.
FAKE_WARC_HEADERS = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0" * 40
ROWS = [
    *[(n, f"http://example.com/{n}", LARGE) for n in (1, 9, 9, 4, None)],
    *[(n, None, SMALL) for n in (2, 3)],
    *[
        (n, "http://example.com/a b\r\nWARC-Type: x", FAKE_WARC_HEADERS)
        for n in (-5, 6)
    ],
    (7, "", None),
    (8, "", ""),
    (10, "http://example.com/huge", "z" * (17 << 20)),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("warc") / "archives"
    captures = warc.pages_to_captures(
        with_conflicting_columns(make_df(spark, PAGES, ROWS), "payload"), CAPTURE_TIME
    )
    warc.write_archives(
        with_conflicting_columns(captures, "digest", "serial"), str(path)
    )
    return path


def test_duplicate_large_payloads_become_revisits_of_max_page_id(spark, folder):
    def make_expected_row(page_id, html, refers_to=None):
        record_type = "response" if refers_to is None else "revisit"
        return (
            page_id,
            len(html.encode()),
            hashlib.sha1(html.encode()).hexdigest(),
            record_type,
            refers_to,
        )

    resolved_df = warc.resolve_revisits(warc.read_archives(spark, str(folder)))
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    assert row_multiset(resolved_df.select(columns)) == Counter(
        [
            *[make_expected_row(n, LARGE, 9) for n in (1, 9, 4, None)],
            *[
                make_expected_row(9, LARGE),
                make_expected_row(2, SMALL),
                make_expected_row(3, SMALL),
                make_expected_row(7, ""),
                make_expected_row(8, ""),
            ],
            *[
                make_expected_row(-5, FAKE_WARC_HEADERS, 6),
                make_expected_row(6, FAKE_WARC_HEADERS),
                make_expected_row(10, ROWS[-1][2]),
            ],
        ]
    )


def test_round_trip_restores_every_page(spark, folder):
    restored_df = warc.restore_captures(warc.read_archives(spark, str(folder)))
    expected = Counter((page_id, (html or "").encode()) for page_id, _, html in ROWS)
    assert row_multiset(restored_df.select("page_id", "payload")) == expected


def test_files_have_one_gzip_member_per_record_and_valid_references(folder):
    headers_by_id = {}
    for path in folder.glob("part-*.warc.gz"):
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            if content := decompressor.decompress(remaining):
                ((headers, block),) = parse_records(content)
                assert content.startswith(b"WARC/1.1\r\n") and content.endswith(
                    block + b"\r\n\r\n"
                )
                headers_by_id[headers["warc-record-id"]] = headers
            assert decompressor.eof
            remaining = decompressor.unused_data
    assert len(headers_by_id) == len(ROWS)
    for headers in headers_by_id.values():
        assert headers["warc-date"] == "2024-05-01T00:00:00Z"
        if headers["warc-type"] == "revisit":
            original = headers_by_id[headers["warc-refers-to"]]
            assert (
                original["warc-type"] == "response"
                and int(headers["content-length"]) < 100
            )
            assert original["warc-payload-digest"] == headers["warc-payload-digest"]
            assert original["warc-target-uri"] == headers["warc-refers-to-target-uri"]


def test_reads_third_party_archives_and_rejects_corrupt_records(spark, tmp_path):
    # Synthetic records: a warcinfo, an orphaned revisit and a response with a mismatched digest.
    bad_headers = {
        "WARC-Record-ID": "<urn:x:1>",
        "WARC-Payload-Digest": "sha1:" + "0" * 40,
    }
    warcinfo = format_record({"WARC-Type": "warcinfo"}, b"software: none")
    (tmp_path / "a.warc").write_bytes(
        warcinfo + format_record({"WARC-Type": "revisit", **bad_headers}, b"")
    )
    response = format_record(
        {"WARC-Type": "response", **bad_headers}, b"HTTP/1.1 200 OK\r\n\r\nbody"
    )
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(response))

    orphans_df = warc.resolve_revisits(
        warc.read_archives(spark, str(tmp_path / "a.warc"))
    )
    assert collect_rows(orphans_df.select("record_type", "payload_bytes")) == [
        ("revisit", None)
    ]
    with pytest.raises(PythonException, match="does not match its digest"):
        warc.read_archives(spark, str(tmp_path / "b.warc.gz")).collect()
    with pytest.raises(ValueError, match="cut short"):
        list(parse_records(response[:-6]))


def test_empty_input_returns_no_records(spark, tmp_path):
    make_df(spark, PAGES, []).write.parquet(str(tmp_path / "pages.parquet"))
    assert archived_pages(spark, tmp_path).count() == 0


def test_sample_pages_match_reference_sql(spark):
    expected = run_sql(sample_dir(), load_sql("archived_pages"), ["pages"])
    assert_same_table(archived_pages(spark, sample_dir()), expected)
