"""Tests for WARC archives and derived records, using synthetic responses, some deliberately malformed."""

from __future__ import annotations

import gzip
import json
import zlib
from base64 import b32encode
from hashlib import sha1

import pytest
from pyspark.errors import PythonException

from reelhouse.llm.derivatives import build_derivatives
from reelhouse.llm.warc import WARC_RECORD_DDL, read_archives, write_archives
from tests.llm.corpus import assert_same_multiset, with_conflicting_columns
from tests.support import create_df, physical_plan, collect_tuples

PAGE = (
    "<title>A &amp; B</title><script>'<a href=no>'</script>"
    "<p>Café <a href='/x?a&amp;b'>more</a><img src=i.png><p>End"
)


def sha1_digest(content: bytes) -> str:
    return "sha1:" + b32encode(sha1(content).digest()).decode()


def response(
    name: str,
    payload: bytes,
    http_headers: str = "Content-Type: text/html",
    **warc_headers: str,
) -> tuple:
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": name,
        "WARC-Date": "2026-03-02T00:00:00Z",
    }
    headers |= {"WARC-Target-URI": f"https://example.org/{name}", **warc_headers}
    return (
        list(headers.items()),
        f"HTTP/1.1 200 OK\r\n{http_headers}\r\n\r\n".encode() + payload,
    )


def collect_derived_records(spark, records) -> list[tuple[dict, bytes]]:
    derived_df = build_derivatives(
        with_conflicting_columns(create_df(spark, WARC_RECORD_DDL, records))
    )
    assert "Exchange" not in physical_plan(derived_df)
    return [(dict(headers), block) for headers, block in collect_tuples(derived_df)]


def test_derivatives_reference_source_response_and_preserve_headers_and_digests(spark):
    digest_headers = {
        "WARC-Payload-Digest": sha1_digest(PAGE.encode()),
        "WARC-Block-Digest": "sha1:" + "0" * 40,
    }
    source = response(
        "one", PAGE.encode(), "Vary: a\r\nVary: b,\r\n c", **digest_headers
    )
    (text_headers, text), (metadata_headers, metadata) = records = (
        collect_derived_records(spark, [source])
    )
    for headers, block in records:
        assert (headers["WARC-Refers-To"], headers["WARC-Target-URI"]) == (
            "one",
            "https://example.org/one",
        )
        assert (headers["WARC-Block-Digest"], headers["Content-Length"]) == (
            sha1_digest(block),
            str(len(block)),
        )
    assert (text_headers["WARC-Type"], metadata_headers["WARC-Type"]) == (
        "conversion",
        "metadata",
    )
    assert text.decode() == "Café more\nEnd"
    assert (
        metadata_headers["WARC-Concurrent-To"]
        == text_headers["WARC-Record-ID"]
        != metadata_headers["WARC-Record-ID"]
    )
    assert json.loads(metadata) == {
        "warc_headers": dict(source[0]),
        "http_status": 200,
        "http_headers": [["Vary", "a"], ["Vary", "b, c"]],
        "payload_bytes": len(PAGE.encode()),
        "digests": {
            "block": sha1_digest(source[1]),
            "payload": sha1_digest(PAGE.encode()),
        },
        "digests_agree": {"block": False, "payload": True},
        "title": "A & B",
        "links": [
            {"tag": "a", "url": "/x?a&b", "text": "more"},
            {"tag": "img", "url": "i.png", "text": ""},
        ],
    }


def test_decodes_transfer_encoding_compression_and_charset(spark):
    compressed = gzip.compress("<p>é".encode())
    chunks = b"5;x=y\r\n%b\r\n%x\r\n%b\r\n0\r\n\r\n" % (
        compressed[:5],
        len(compressed) - 5,
        compressed[5:],
    )
    records = [
        response(
            "chunked", chunks, "Transfer-Encoding: chunked\r\nContent-Encoding: GZIP"
        ),
        response("header", b"\xe9", "Content-Type: text/plain; charset=ISO-8859-1"),
        response("meta", b"<meta charset='cp1252'>\xe9"),
        response(
            "unknown", "\ufeffé".encode(), "Content-Type: text/html; charset=made-up"
        ),
    ]
    assert [
        block.decode()
        for headers, block in collect_derived_records(spark, records)
        if headers["WARC-Type"] == "conversion"
    ] == ["é"] * 4


def test_text_extraction_handles_server_and_crawler_quirks(spark):
    chunked_headers = "Transfer-Encoding: chunked\r\nContent-Type: text/plain"
    latin1_headers = "Content-Type: text/html; charset=iso-8859-1"
    cases = {
        "two members": (
            gzip.compress(b"<p>a") + gzip.compress(b"<p>b"),
            "Content-Encoding: gzip",
            "a\nb",
        ),
        "deflate": (zlib.compress(b"<p>a"), "Content-Encoding: deflate", "a"),
        "bare deflate": (
            zlib.compress(b"<p>a", wbits=-15),
            "Content-Encoding: deflate",
            "a",
        ),
        "joined chunks": (
            b"Dear reader,\nhello",
            chunked_headers,
            "Dear reader,\nhello",
        ),
        "joined chunks after a number": (
            b"2\nis a number",
            chunked_headers,
            "2\nis a number",
        ),
        "cut-off chunks": (b"2\r\nab\r\n9\r\ncd", chunked_headers, "abcd"),
        "marked UTF-16": ("<p>é".encode("utf-16"), latin1_headers, "é"),
        "marked UTF-8": ("<p>é".encode("utf-8-sig"), latin1_headers, "é"),
        "curly quotes": (b"\x93a\x94", latin1_headers, "“a”"),
        "endless reference": (b"a&#" + b"1" * 5000, latin1_headers, "a\ufffd"),
    }
    derived = collect_derived_records(
        spark,
        [
            response(name, payload, http_headers)
            for name, (payload, http_headers, _) in cases.items()
        ],
    )
    texts = {
        headers["WARC-Refers-To"]: block.decode()
        for headers, block in derived
        if headers["WARC-Type"] == "conversion"
    }
    assert texts == {name: text for name, (*_, text) in cases.items()}


def test_handles_malformed_and_edge_case_records(spark):
    records = [
        (None, None),
        ([("WARC-Type", "request")], b"GET / HTTP/1.1"),
        ([("warc-type", "response"), ("WARC-Date", None)], None),
        response("image", b"\x89PNG", "Content-Type: image/png"),
        response("damaged", b"not gzip", "Content-Encoding: gzip"),
        response("long", b"<p>word" * 200_000),
        *[response("empty", b"")] * 2,
    ]
    derived = collect_derived_records(spark, records)
    problems = [
        json.loads(block).get("problem")
        for headers, block in derived
        if headers["WARC-Type"] == "metadata"
    ]
    assert_same_multiset(
        problems,
        ["not an HTTP response", "not text", "damaged gzip body", None, None, None],
    )
    assert_same_multiset(
        (
            len(block)
            for headers, block in derived
            if headers["WARC-Type"] == "conversion"
        ),
        [999_999, 0, 0],
    )
    assert (
        all(headers["WARC-Refers-To"] for headers, _ in derived)
        and collect_derived_records(spark, []) == []
    )


def test_records_round_trip_through_archive_files(spark, tmp_path):
    blocks = [b"", b"\r\n\r\nWARC/1.1\r\n", bytes(range(256)) * 20_000]
    records = [
        (
            [
                ("WARC-Type", "resource"),
                ("Note", "é: 1"),
                ("Content-Length", str(len(b))),
            ],
            b,
        )
        for b in blocks
    ]
    archive_dir = str(tmp_path / "my archives")
    assert (
        sum(
            count
            for _, count in collect_tuples(
                write_archives(
                    create_df(spark, WARC_RECORD_DDL, records).repartition(5),
                    archive_dir,
                )
            )
        )
        == 3
    )
    assert_same_multiset(collect_tuples(read_archives(spark, archive_dir)), records)
    assert all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n")
        for file in tmp_path.rglob("*.warc.gz")
    )
    with pytest.raises(FileExistsError):
        write_archives(create_df(spark, WARC_RECORD_DDL, records), archive_dir)


def test_truncated_archive_error_includes_file_name(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(b"WARC/1.0\r\ncontent-length: 9\r\n\r\nshort")
    with pytest.raises(PythonException, match="cut.warc ends within a record"):
        read_archives(spark, str(tmp_path)).collect()
