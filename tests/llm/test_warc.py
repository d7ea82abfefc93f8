"""Tests for WARC parsing and revisit resolution. All archives are synthetic, and some are deliberately corrupt."""

import gzip
import random

from pyspark.sql.functions import col

from namesake.llm.revisits import resolve_revisits
from namesake.llm.urls import canonical_url
from namesake.llm.warc import parse_records, read_warc
from tests.llm.support import with_conflicting_columns
from tests.support import LARGE_DATA_SETTINGS, at, rows, session_settings, table

REVISIT_PROFILE_HEADER = "WARC-Profile: http://netpreserve.org/warc/1.1/revisit"


def build_warc_record(record_type, name, url, second, block, *extra_headers):
    timestamp = (
        "unreadable" if second is None else f"{at(seconds=second):%Y-%m-%dT%H:%M:%SZ}"
    )
    headers = [
        f"WARC-Type: {record_type}",
        f"WARC-Record-ID: {name}",
        f"WARC-Date: {timestamp}",
        f"Content-Length: {len(block)}",
    ]
    lines = [
        "WARC/1.1",
        *headers,
        *([f"WARC-Target-URI: {url}"] if url else []),
        *extra_headers,
        "",
        "",
    ]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def http(status, *headers, body=b""):
    return "\r\n".join([f"HTTP/1.1 {status} X", *headers, "", ""]).encode() + body


def response(name, url, second, *headers, status=200):
    return build_warc_record(
        "response",
        name,
        url,
        second,
        http(status, *headers, body=f"body of {name}".encode()),
    )


def revisit(name, url, second, *headers):
    return build_warc_record(
        "revisit",
        name,
        url,
        second,
        http(304, *headers),
        f"{REVISIT_PROFILE_HEADER}/server-not-modified",
    )


def parse_archives(spark, *archives):
    archive_rows = [(str(i), content) for i, content in enumerate(archives)]
    return parse_records(
        with_conflicting_columns(
            table(spark, "path string, content binary", archive_rows)
        )
    )


def test_reads_plain_and_gzipped_files_by_content_length(spark, tmp_path):
    body = (
        b"\xff\x00\r\n\r\n"
        + response("inner", "http://a.example/", 0)
        + b"x" * 5_000_000
    )
    page = http(200, "ETag:  1 ", "X-A: b\r\n\tc", "x-a:", body=body)
    records = [
        build_warc_record("warcinfo", "info", None, None, b"software: test"),
        build_warc_record("response", "page", "<http://a.example/>", 5, page),
        build_warc_record(
            "response", "bare", "http://a.example/", 6, b"HTTP/1.0 404\n\n"
        ),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    records_df = read_warc(spark, str(tmp_path)).withColumn(
        "headers", col("headers").cast("string")
    )
    expected = [
        (0, None, None, None, None, b"software: test"),
        (
            len(records[0]),
            "http://a.example/",
            at(seconds=5),
            200,
            "[{etag, 1}, {x-a, b c}, {x-a, }]",
            body,
        ),
        (
            len(records[0] + records[1]),
            "http://a.example/",
            at(seconds=6),
            404,
            "[]",
            b"",
        ),
    ]
    columns = "record_offset", "url", "fetched_at", "status", "headers", "payload"
    assert rows(records_df, *columns) == [row for row in expected for _ in range(2)]


def test_reports_corrupt_records_and_continues_parsing(spark):
    valid = response("good", "http://a.example/", 0)
    invalid_length = valid.replace(b"Content-Length: ", b"Content-Length: -")
    records_df = parse_archives(
        spark,
        b"junk\nmore\n" + valid,
        invalid_length + valid,
        valid[:-9],
        gzip.compress(valid)[:-20],
        None,
        b"",
    )
    assert rows(records_df, "archive", "error") == [
        ("0", None),
        ("0", "not a record"),
        ("1", None),
        ("1", "no valid length"),
        ("2", "cut off"),
        ("3", "broken compression"),
    ]


def test_canonicalizes_urls(spark):
    cases = {
        " HTTP://A.Example.:80#top ": "http://a.example/",
        "https://a.example:443/A/?b=2&utm_source=x&a=1&": "https://a.example/A/?a=1&b=2",
        "https://Me@a.example:80/a/./b/../../../c/d/..?fbclid=1": "https://Me@a.example:80/c/",
        "http://[::1]:8080/%7euser%2f%c3%a9%%4?%41=%20": "http://[::1]:8080/~user%2F%C3%A9%%4?A=%20",
        "http://a.example/a//b": "http://a.example/a//b",
        " dns:A.example ": "dns:A.example",
        "": "",
        None: None,
    }
    urls_df = table(spark, "url string", [(url,) for url in cases])
    assert (
        dict(rows(urls_df.select("url", canonical_url(col("url")).alias("canonical"))))
        == cases
    )


def test_revisit_outcomes_and_merged_headers(spark):
    url = "http://a.example/"
    last_modified = "Last-Modified: Wed, 01 Jan 2025 00:00:00 GMT"
    revisit_headers = [
        'ETag: "2"',
        "Vary: c",
        "Content-Length: 0",
        "Connection: close, X-Hop",
        "X-Hop: 1",
        "Age: 3",
    ]
    crawl_records = [
        response("old", url, 10, 'ETag: W/"1"'),
        response(
            "new",
            url,
            20,
            'ETag: "2"',
            last_modified,
            "Vary: a",
            "Vary: b",
            "Content-Length: 11",
        ),
        response("partial", url, 21, status=206),
        build_warc_record(
            "response", "cut", url, 22, http(200), "WARC-Truncated: length"
        ),
        response("timeless", url, None),
        response("nowhere", None, 1),
        build_warc_record(
            "revisit",
            "other profile",
            url,
            30,
            http(200),
            f"{REVISIT_PROFILE_HEADER}/identical-payload-digest",
        ),
    ]
    cases = {
        revisit("a", "HTTP://A.example:80#x", 30, *revisit_headers): (
            "resolved",
            "new",
        ),
        revisit("b", url, 30, 'ETag: W/"2"', "Last-Modified: other"): (
            "resolved",
            "new",
        ),
        revisit("c", url, 30, last_modified): ("resolved", "new"),
        revisit("d", url, 20, 'ETag: W/"1"'): ("resolved", "old"),
        revisit("e", url, 15, 'ETag: "1"'): ("etag_mismatch", "old"),
        revisit("f", url, 30, 'ETag: W/"1"', last_modified): ("etag_mismatch", "new"),
        revisit("g", url, 15, last_modified): ("last_modified_mismatch", "old"),
        revisit("h", url, 10): ("no_earlier_response", None),
        revisit("i", url, None): ("no_earlier_response", None),
        revisit("j", None, 30): ("no_earlier_response", None),
        revisit("k", "https://a.example/", 30): ("no_earlier_response", None),
        build_warc_record(
            "revisit",
            "l",
            url,
            30,
            b"",
            f"{REVISIT_PROFILE_HEADER}/server-not-modified",
        ): ("resolved", "new"),
        response("m", url, 30, status=304): ("resolved", "new"),
    }
    archive = b"".join([*cases, *crawl_records])
    actual = sorted(
        resolve_revisits(
            with_conflicting_columns(parse_archives(spark, archive, archive))
        ).collect()
    )
    assert [(row.outcome, row.original_record_id) for row in actual] == list(
        cases.values()
    )
    for row in actual:
        original_response = (200, f"body of {row.original_record_id}".encode())
        assert (row.status, row.payload) == (
            original_response if row.outcome == "resolved" else (None, None)
        )
    expected_headers = [
        ("last-modified", last_modified[15:]),
        ("content-length", "11"),
        ("etag", '"2"'),
        ("vary", "c"),
        ("age", "3"),
    ]
    assert list(map(tuple, actual[0].headers)) == expected_headers
    assert rows(resolve_revisits(parse_archives(spark))) == []


def test_resolves_skewed_url_across_range_partitions(spark):
    rng = random.Random(0)
    urls = [f"http://{host}.example/" for host in "abmmmmmmyz"]
    visits = [
        (f"{n:04}", rng.choice(urls), rng.randrange(300), rng.random() < 0.02)
        for n in range(900)
    ]
    archives = [
        (response if is_response else revisit)(*visit) for *visit, is_response in visits
    ]
    with session_settings(spark, LARGE_DATA_SETTINGS):
        actual = resolve_revisits(
            parse_archives(spark, *archives), revisits_per_task=30
        ).toArrow()

    def get_latest_response_id(url, before):
        responses = [
            (second, name)
            for name, visit_url, second, is_response in visits
            if is_response and visit_url == url
        ]
        return max(
            (visit for visit in responses if visit[0] < before), default=(0, None)
        )[1]

    expected = [
        (name, get_latest_response_id(url, second))
        for name, url, second, is_response in visits
        if not is_response
    ]
    assert rows(actual, "record_id", "original_record_id") == expected
    for original_id, payload in rows(actual, "original_record_id", "payload"):
        assert payload == (original_id and f"body of {original_id}".encode())
