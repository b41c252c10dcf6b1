"""Tests for WARC metadata and text extraction. All pages and corrupt records are synthetic."""

import gzip
import json
import time

from pyspark.sql import DataFrame, SparkSession

from dockpulse.llm import warc_format
from dockpulse.llm.html_text import parse_page
from dockpulse.llm.warc_derivatives import (
    derive_records,
    read_archives,
    write_derivatives,
)
from tests.llm.corpus import with_clashing_columns

PAGE = (
    '<!DOCTYPE html><title>Caf&eacute;</title><meta name=robots content="a > b">'
    '<script>var end = "</p>";</script><!-- <p>hidden</p> -->'
    "<p>1 < 2 &amp; <b>bo</b>ld<br><A HREF='/x?a=1&amp;b=2'>é\n link</a><img src=i.png>"
)
TEXT = "Café\n1 < 2 & bold\né link"


def _make_record(
    warc_type: str, record_id: int, block: bytes, *extra_headers: str
) -> bytes:
    headers = [
        f"WARC-Type: {warc_type}",
        f"WARC-Record-ID: <urn:test:{record_id}>",
        "WARC-Date: 2024-05-06T07:08:09Z",
        f"WARC-Target-URI: https://example.org/{record_id}",
        f"Content-Length: {len(block)}",
    ]
    return (
        "\r\n".join(["WARC/1.0", *headers, *extra_headers, "", ""]).encode()
        + block
        + b"\r\n\r\n"
    )


def _make_response(
    record_id: int,
    body: bytes,
    http_headers: str = "Content-Type: text/html",
    *warc_headers: str,
) -> bytes:
    return _make_record(
        "response",
        record_id,
        f"HTTP/1.1 200 OK\r\n{http_headers}\r\n\r\n".encode() + body,
        *warc_headers,
    )


def _derive_archive_records(spark: SparkSession, *contents: bytes | None) -> DataFrame:
    rows = [(None, content) for content in contents]
    archives_df = spark.createDataFrame(rows, "archive string, content binary")
    return derive_records(with_clashing_columns(archives_df))


def _parse(record: str) -> warc_format.Message:
    return next(warc_format.read_records(record.encode()))


def test_writes_derivatives_as_linked_warc_records_with_valid_digests(spark, tmp_path):
    payload_digest = warc_format.digest(PAGE.encode())
    http_headers = (
        "Content-Type: text/html\r\nSet-Cookie: a\r\nSet-Cookie: b\r\n  folded"
    )
    page = _make_response(
        1, PAGE.encode(), http_headers, f"WARC-Payload-Digest: {payload_digest}"
    )
    records = [_make_record("request", 0, b"GET /"), page]
    (tmp_path / "crawl").mkdir()
    (tmp_path / "crawl" / "a.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records))
    )
    derived_df = derive_records(read_archives(spark, str(tmp_path / "crawl")))
    sources_df = derived_df.select("position", "source_digest", "source_intact")
    assert set(sources_df.collect()) == {(1, payload_digest, True)}

    write_derivatives(derived_df, str(tmp_path / "out"))
    files = sorted((tmp_path / "out").glob("*/part-*.gz"))
    text, metadata = warc_format.read_records(
        b"".join(file.read_bytes() for file in files)
    )
    for record, warc_type in ((text, "conversion"), (metadata, "metadata")):
        assert record.get("WARC-Type") == warc_type
        assert record.get("WARC-Refers-To") == "<urn:test:1>"
        assert record.get("WARC-Target-URI") == "https://example.org/1"
        assert record.get("WARC-Date") == "2024-05-06T07:08:09Z"
        assert warc_format.digest_matches(record.get("WARC-Block-Digest"), record.body)
    assert metadata.get("WARC-Concurrent-To") == text.get("WARC-Record-ID")
    assert text.body.decode() == TEXT

    envelope = json.loads(metadata.body)["Envelope"]
    assert ["WARC-Payload-Digest", payload_digest] in envelope["WARC-Header-Metadata"]
    response = envelope["HTTP-Response-Metadata"]
    assert response["Headers"][1:] == [["Set-Cookie", "a"], ["Set-Cookie", "b folded"]]
    assert response["HTML-Metadata"] == {
        "Title": "Café",
        "Metas": [{"name": "robots", "content": "a > b"}],
        "Links": [
            {"path": "A@/href", "url": "/x?a=1&b=2"},
            {"path": "IMG@/src", "url": "i.png"},
        ],
    }


def test_handles_encodings_large_pages_and_duplicate_responses(spark):
    compressed = gzip.compress(PAGE.encode())
    chunked = b"5\r\n%b\r\n%x;x\r\n%b\r\n0\r\n\r\n" % (
        compressed[:5],
        len(compressed) - 5,
        compressed[5:],
    )
    encoding_headers = "Transfer-Encoding: chunked\r\nContent-Encoding: gzip"
    warc_like_body = b"WARC/1.0\r\nContent-Length: 0\r\n\r\n"
    records = [
        _make_response(1, chunked, f"content-type: text/html\r\n{encoding_headers}"),
        _make_response(
            2, PAGE.encode("latin-1"), "Content-Type: text/html; charset=ISO-8859-1"
        ),
        _make_response(
            3, PAGE.encode(), "Content-Type: text/html; charset=no-such-set"
        ),
        _make_response(4, warc_like_body, "Content-Type: text/plain"),
        _make_response(5, b""),
        _make_response(6, b"<p>word" * 300_000),
    ]
    rows = (
        _derive_archive_records(spark, b"".join(records), records[0])
        .filter("warc_type = 'conversion'")
        .collect()
    )
    expected = [
        TEXT,
        TEXT,
        TEXT,
        warc_like_body.decode(),
        "",
        "\n".join(["word"] * 300_000),
        TEXT,
    ]
    assert [_parse(row.record).body.decode() for row in rows] == expected
    assert rows[0] == rows[-1]


def test_reports_corruption_without_affecting_other_records(spark):
    parsable_record = _make_response(
        1, b"\x89PNG", "Content-Type: image/png", "WARC-Block-Digest: sha1:WRONG"
    )
    archive_parts = [
        b"junk\nmore junk\n",
        parsable_record,
        _make_record("response", 2, b"no status line"),
        _make_response(
            3, b"not gzip", "Content-Type: text/html\r\nContent-Encoding: gzip"
        ),
        parsable_record[:-8],
    ]
    derived_df = _derive_archive_records(
        spark, b"".join(archive_parts), None, b"", gzip.compress(parsable_record)[:20]
    )
    outcomes_df = derived_df.select("warc_type", "source_intact", "fault")
    assert list(map(tuple, outcomes_df.collect())) == [
        (None, None, "bytes outside a record"),
        ("metadata", False, None),
        ("metadata", None, "not an HTTP response"),
        ("metadata", None, "body cannot be decompressed"),
        (None, None, "record cut off"),
        (None, None, "broken compression"),
    ]


def test_empty_table(spark):
    assert _derive_archive_records(spark).collect() == []


def test_parses_unclosed_markup_in_linear_time():
    start_time = time.process_time()
    for unclosed_markup in (
        "<a ",
        "<!--",
        "<script>",
        '<a b="',
        "<title",
        "<a href= = ",
        "&#1",
    ):
        assert parse_page("start" + unclosed_markup * 100_000).text.startswith("start")
    assert parse_page("&#" + "1" * 5000).text
    assert time.process_time() - start_time < 5
