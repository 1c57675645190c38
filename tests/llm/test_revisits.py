"""Tests for WARC record parsing and revisit resolution, using synthetic crawls."""

from __future__ import annotations

import gzip
import random

import pytest
from pyspark.sql.functions import col, lit

from brewlake.llm import revisits, warc
from tests.support import collect_sorted_rows, table

URL = "http://example.org/"
PROFILE = "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/server-not-modified"


def make_warc_record(
    record_id, record_type, seconds, http_head, body=b"", url=URL, *more
) -> bytes:
    block = "\r\n".join([*http_head, "", ""]).encode() + body if http_head else b""
    date = (
        f"2024-03-10T09:{seconds // 60:02}:{seconds % 60:02}Z"
        if seconds is not None
        else "never"
    )
    fields = [
        f"WARC-Type: {record_type}",
        f"WARC-Record-ID: {record_id}",
        f"warc-date:{date}",
        *more,
    ]
    fields += [f"WARC-Target-URI: <{url}>"] * bool(url) + [
        f"Content-Length: {len(block)}"
    ]
    return "\r\n".join(["WARC/1.1", *fields, "", ""]).encode() + block


def make_response_record(
    record_id, seconds, *headers, status=200, url=URL, more=()
) -> bytes:
    http_head = [f"HTTP/1.1 {status} Any", *headers]
    return make_warc_record(
        record_id,
        "response",
        seconds,
        http_head,
        record_id.encode() + b"\xff\r\n\r\n",
        url,
        *more,
    )


def make_revisit_record(record_id, seconds, *headers, url=URL) -> bytes:
    return make_warc_record(
        record_id,
        "revisit",
        seconds,
        headers and ["HTTP/1.1 304", *headers],
        b"",
        url,
        PROFILE,
    )


def resolved(spark, records):
    parsed_df = warc.parse_records(
        table(spark, "record binary", [(record,) for record in records])
    )
    return revisits.resolve_revisits(
        parsed_df.withColumns(dict.fromkeys(("range", "copy", "own"), lit("x")))
    )


def test_canonical_url_normalises_variants(spark):
    cases = {
        " HTTP://Example.ORG:80#top": URL,
        "https://User@example.org:443/a/./b/../%7euser%2fx/..": "https://User@example.org/a/",
        "https://example.org:80/../%7e%2f%zz//?": "https://example.org:80/~%2F%zz//",
        "http://example.org?b=1&utm_source=x&&a=2&gclid": f"{URL}?a=2&b=1",
        "dns:Example.org": "dns:Example.org",
        None: None,
    }
    urls_df = table(spark, "url string", [(url,) for url in cases])
    assert (
        dict(urls_df.select("url", warc.canonical_url(col("url"))).collect()) == cases
    )


def test_splits_files_into_records(spark):
    records = [
        make_response_record("a", 1),
        make_revisit_record("b", 2),
        make_warc_record("c", "resource", 3, ["WARC/1.1"]),
    ]
    uncompressed = b"".join(record + b"\r\n\r\n" for record in records)
    compressed = b"".join(gzip.compress(record + b"\r\n\r\n") for record in records)
    files_df = table(
        spark,
        "path string; content binary",
        [("p", uncompressed), ("z", compressed), ("e", None)],
    )
    assert collect_sorted_rows(warc.split_files(files_df)) == sorted(
        (record,) for record in records * 2
    )
    truncated_df = table(
        spark, "path string; content binary", [("cut.warc.gz", compressed[:-20])]
    )
    with pytest.raises(Exception, match="cut.warc.gz cannot be unpacked"):
        warc.split_files(truncated_df).collect()


def test_http_validators_determine_revisit_outcome(spark):
    records = [
        make_response_record("strong", 10, 'ETag: "1"', "Last-Modified: Monday"),
        make_revisit_record("same tag", 11, 'etag: "1"'),
        make_revisit_record("weak form", 11, 'ETag: W/"1"'),
        make_revisit_record("same date", 11, "Last-Modified: Monday"),
        make_revisit_record("bare", 11),
        make_revisit_record("other tag", 11, 'ETag: "2"', "Last-Modified: Monday"),
        make_revisit_record("other date", 11, "Last-Modified: Tuesday"),
        make_response_record("weak", 20, 'ETag: W/"3"'),
        make_revisit_record("too strong", 21, 'ETag: "3"'),
        make_revisit_record("too early", 10, 'ETag: "1"'),
        make_revisit_record("undated", None),
        make_revisit_record("nowhere", 30, url=None),
        make_response_record("lost", 1, url=None),
        make_warc_record("other profile", "revisit", 12, None),
        b"not a record",
        None,
    ]
    original_payload = b"strong\xff\r\n\r\n"
    assert collect_sorted_rows(
        resolved(spark, records), "record_id", "outcome", "original_id", "payload"
    ) == [
        ("bare", "unvalidated", "strong", original_payload),
        ("nowhere", "no_original", None, None),
        ("other date", "mismatch", "strong", None),
        ("other tag", "mismatch", "strong", None),
        ("same date", "validated", "strong", original_payload),
        ("same tag", "validated", "strong", original_payload),
        ("too early", "no_original", None, None),
        ("too strong", "mismatch", "weak", None),
        ("undated", "no_original", None, None),
        ("weak form", "validated", "strong", original_payload),
    ]


def test_matches_only_complete_responses_and_merges_only_allowed_headers(spark):
    complete_response = make_response_record(
        "full", 1, "Vary: a", "Content-Length: 9", "Vary: b", "Server: old,", "\tfolded"
    )
    revisit = make_revisit_record(
        "again", 9, "VARY: c", "Content-Length: 0", "Set-Cookie: x", "Date: 09:00:09"
    )
    failures = [
        make_response_record("error", 2, status=503),
        make_response_record("part", 3, status=206),
    ]
    failures += [
        make_response_record("marked", 4, more=["WARC-Truncated: time"]),
        make_response_record("cut", 5)[:-2],
    ]
    resolved_df = resolved(
        spark, [complete_response, complete_response, *failures, revisit, revisit]
    )
    header_names = ["content-length", "server", "vary", "date"]
    header_values = ["9", "old, folded", "c", "09:00:09"]
    actual = collect_sorted_rows(
        resolved_df, "original_id", "headers.name", "headers.value"
    )
    assert actual == [("full", header_names, header_values)] * 2


def test_skewed_url_resolution_matches_brute_force_across_range_partitions(spark):
    session = spark.newSession()
    rng = random.Random(1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 23)
    urls = [URL] * 10 + [f"{URL}{n}" for n in range(9)]
    response_rows = [
        (rng.choice(urls), rng.randrange(0, 100, 25), f"s{n}") for n in range(25)
    ]
    revisit_rows = [
        (rng.choice(urls), rng.randrange(100), f"r{n:03}") for n in range(500)
    ]
    records = [
        make_response_record(record_id, seconds, url=url)
        for url, seconds, record_id in response_rows
    ]
    records += [
        make_revisit_record(record_id, seconds, url=f"{url}#part")
        for url, seconds, record_id in revisit_rows
    ]
    expected = [
        (
            record_id,
            max(
                (row for row in response_rows if row[0] == url and row[1] < seconds),
                default=[None],
            )[-1],
        )
        for url, seconds, record_id in revisit_rows
    ]
    assert (
        collect_sorted_rows(resolved(session, records), "record_id", "original_id")
        == expected
    )


def test_empty_crawl_produces_no_rows(spark):
    assert collect_sorted_rows(resolved(spark, [])) == []
