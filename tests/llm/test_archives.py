"""Test WARC round trips and compare the capture index with a plain sort."""

from __future__ import annotations

import gzip
import hashlib
import random
from datetime import datetime
from itertools import groupby
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shelftrace.errors import WriteConflictError
from shelftrace.llm.addresses import (
    extract_domain,
    extract_host,
    extract_suffix,
    url_key,
)
from shelftrace.llm.archives import read_archives, write_archives
from shelftrace.llm.capture_index import index_captures, merge_sorted_runs
from shelftrace.llm.warc_format import (
    build_gzip_record,
    ensure_trailing_zero_byte,
    read_records,
)
from shelftrace.operators.frames import create_local_dataframe
from tests.llm.corpora import to_sorted_tuples, pages, generate_text

# Synthetic injection inputs: a payload that mimics a WARC record boundary, and a URL with an embedded
# header.
WARC_INJECTION_TEXT = "\x00\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\né" + "x" * 80
WARC_INJECTION_URL = "http://a.example/ x\r\nWARC-Type: revisit"

PAGES = [
    *(
        (n, "http://www.hot.example/", generate_text(n % 3, 40))
        for n in range(100, 190)
    ),
    *(
        (n, f"https://b.example/{n % 4}", "é" * 50 if n % 2 else "x" * 99)
        for n in range(10, 20)
    ),
    (1, None, None),
    (2, "", ""),
    (3, WARC_INJECTION_URL, WARC_INJECTION_TEXT),
    (3, WARC_INJECTION_URL, WARC_INJECTION_TEXT),
    (None, "no address", WARC_INJECTION_TEXT),
    (4, "http://c.example/long", generate_text("long", 300_000)),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Write ``PAGES`` to WARC files, with capture times inside the session time zone's DST gap."""
    path = str(tmp_path_factory.mktemp("warc") / "archives")
    start_time = F.lit("2026-03-08 02:00:00").cast("timestamp_ntz")
    write_archives(
        pages(spark, PAGES),
        path,
        F.timestamp_add("MINUTE", F.col("page_id") % 7, start_time),
        records_per_file=20,
    )
    return path


@pytest.fixture(scope="module")
def records(spark, folder):
    return read_archives(spark, folder)


def test_round_trip_preserves_pages_and_deduplicates_payloads(records):
    expected = []
    for page_id, url, html in PAGES:
        payload = (html or "").encode()
        canonical_id = min(
            other_id
            for other_id, _, other_html in PAGES
            if other_html == html and other_id is not None
        )
        type_and_ref = (
            ("response", None)
            if len(payload) < 100 or page_id == canonical_id
            else ("revisit", canonical_id)
        )
        captured_at = (
            datetime(1970, 1, 1)
            if page_id is None
            else datetime(2026, 3, 8, 2, page_id % 7)
        )
        expected.append(
            (
                page_id,
                url,
                captured_at,
                payload,
                len(payload),
                hashlib.sha256(payload).hexdigest(),
                *type_and_ref,
            )
        )

    columns = [
        "page_id",
        "url",
        "captured_at",
        "payload",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    ]
    assert to_sorted_tuples(records.select(columns).collect()) == to_sorted_tuples(
        expected
    )


def test_index_is_globally_sorted_with_valid_record_offsets(records):
    index = index_captures(records, captures_per_range=9).orderBy("position").collect()

    assert [row.position for row in index] == list(range(len(PAGES)))
    assert index == sorted(
        index,
        key=lambda row: (
            row.url_key,
            row.captured_at,
            row.page_id,
            row.file,
            row.offset,
        ),
    )
    for url_captures in (
        list(captures) for _, captures in groupby(index, lambda row: row.url_key)
    ):
        assert [(row.capture_no, row.n_captures) for row in url_captures] == [
            (n + 1, len(url_captures)) for n in range(len(url_captures))
        ]
    for row in index:
        record = gzip.decompress(
            Path(row.file.removeprefix("file:")).read_bytes()[
                row.offset : row.offset + row.length
            ]
        )
        assert record.startswith(
            f"WARC/1.1\r\nWARC-Type: {row.record_type}\r\n".encode()
        ) and record.endswith(b"\r\n\r\n")


@pytest.mark.parametrize("count", [0, 1, 2, 3, 7, 8, 33])
def test_loser_tree_merge_matches_full_sort(count):
    rng = random.Random(count)
    runs = [
        sorted((rng.randrange(20),) for _ in range(rng.randrange(9)))
        for _ in range(count)
    ]
    assert list(merge_sorted_runs(runs)) == sorted(item for run in runs for item in run)


@pytest.mark.parametrize("compressed", [True, False])
def test_corrupt_record_does_not_affect_other_records(compressed):
    members = [
        build_gzip_record({"WARC-Type": "resource"}, generate_text(n, 30).encode(), 6)
        for n in range(4)
    ]
    first, second, third, fourth = (
        members if compressed else map(gzip.decompress, members)
    )
    # Deliberately corrupt the input by truncating the start of the second record and the end of the last.
    parsed_records = read_records(first + second[5:] + third + fourth[:-9], compressed)

    assert [
        record.payload.decode() if record.fields else None for record in parsed_records
    ] == [generate_text(0, 30), None, generate_text(2, 30), None]


def test_ensure_trailing_zero_byte_handles_large_record():
    member = ensure_trailing_zero_byte(build_gzip_record({}, bytes(17 << 20), 1))
    assert member[-1] == 0 and [
        len(record.block) for record in read_records(member, True)
    ] == [17 << 20]


def test_empty_input_yields_empty_index_and_overwrite_is_rejected(
    spark, tmp_path, folder
):
    write_archives(pages(spark, []), str(tmp_path / "none"))
    assert index_captures(read_archives(spark, str(tmp_path / "none"))).collect() == []
    with pytest.raises(WriteConflictError):
        write_archives(pages(spark, []), folder)


def test_extracts_url_key_domain_and_suffix(spark):
    expected = [
        (
            "HTTP://WWW.Example.org:80/A?y=2&x=1#top",
            "org,example)/a?x=1&y=2",
            "example.org",
            "org",
        ),
        (
            "https://me@news.paper.co.uk:8443",
            "uk,co,paper,news:8443)/",
            "paper.co.uk",
            "co.uk",
        ),
        ("http://10.0.0.1/?", "1,0,0,10)/", "10.0.0.1", None),
        ("Not an address", "not an address", None, None),
        (None, "", None, None),
    ]
    url = F.col("url")
    url_parts_df = create_local_dataframe(
        spark, [row[:1] for row in expected], "url string"
    ).select(
        url,
        url_key(url),
        extract_domain(extract_host(url)),
        extract_suffix(extract_host(url)),
    )
    assert to_sorted_tuples(url_parts_df.collect()) == to_sorted_tuples(expected)


def test_malformed_hex_uri_falls_back_to_target_uri():
    # The hex value is deliberately invalid.
    fields = {
        "WARC-Target-URI": "https://site.example/a%20b",
        "WARC-Target-URI-Hex": "68zz",
    }
    (record,) = read_records(build_gzip_record(fields, b"", 1), compressed=True)
    assert record.url == "https://site.example/a%20b"
