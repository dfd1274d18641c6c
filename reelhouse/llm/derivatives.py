"""Derive metadata and plain-text records from the HTTP responses in a web archive."""

from __future__ import annotations

import codecs
import json
import re
import zlib
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1
from typing import NamedTuple
from uuid import NAMESPACE_URL, uuid5

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, lower

from reelhouse.llm.markup import (
    ATTRIBUTES,
    INLINE_TAGS,
    NON_RENDERED_MARKUP,
    parse_attributes,
    decode_references,
)
from reelhouse.llm.tasks import map_rows
from reelhouse.llm.warc import WARC_RECORD_DDL, Fields, header, parse_fields

# A body that decompresses to more than this is reported as a decompression bomb.
MAX_BODY_BYTES = 256 << 20

_COPIED_FIELDS = ("WARC-Target-URI", "WARC-Date", "WARC-Truncated")
_HTML_TYPES = ("text/html", "application/xhtml+xml")
_HEAD_END = re.compile(rb"\r?\n\r?\n")
_STATUS = re.compile(rb"HTTP/[\d.]+ +(\d{3})")
_CHUNK = re.compile(rb"([0-9a-fA-F]++)[ \t]*+(?:;[^\n]*+|\r)?(?:\n|\Z)")
_CHUNK_END = re.compile(rb"\r?(?:\n|\Z)")
_GZIP_MAGIC = b"\x1f\x8b"
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
_LINK = re.compile(rf"<(a|area|img|link)\s({ATTRIBUTES})>?([^<]*+)", re.IGNORECASE)
_TAG_NAME = re.compile(rf"</?([a-zA-Z][^\s/>]*+){ATTRIBUTES}>?")


class _Response(NamedTuple):
    status: int | None
    headers: Fields
    payload: bytes


def build_derivatives(records: DataFrame) -> DataFrame:
    """Build a ``metadata`` record for every ``response`` record, plus a ``conversion`` record if it contains text.

    Both reference the response in ``WARC-Refers-To``, copy its target URI and date, and have their own block digest.
    The conversion holds all visible text as UTF-8, one line per block element; the metadata references it in
    ``WARC-Concurrent-To``. The metadata is JSON with the response's WARC and HTTP headers, its computed digests,
    whether they match the declared SHA-1 digests, and the page's title and links. Record ids are derived from the
    response, so task retries and reruns produce identical bytes. No shuffle is required.

    Other record types and records with null headers are skipped. A null, empty or unreadable block produces only
    metadata, with the error in ``problem``; an empty body produces an empty conversion. A missing response id is
    derived from the content, and null values are treated as missing. Long bodies are not truncated, duplicate rows
    produce duplicate records, other columns are ignored, and empty input returns no rows.
    """
    responses = records.where(lower(header("WARC-Type")) == "response")
    return map_rows(
        responses.select("headers", coalesce("block", lit(b"")).alias("block")),
        _derive_records,
        WARC_RECORD_DDL,
    )


def digest(content: bytes) -> str:
    """Return the SHA-1 digest in WARC format, ``sha1:<base32>``."""
    return f"sha1:{b32encode(sha1(content).digest()).decode()}"


def _derive_records(headers: Fields, block: bytes) -> Iterator[tuple[Fields, bytes]]:
    source = {name.lower(): value for name, value in headers if value is not None}
    response = _parse_response(block)
    digests = {"block": digest(block), "payload": digest(response.payload)}
    copied_headers = [
        (name, source[name.lower()])
        for name in _COPIED_FIELDS
        if name.lower() in source
    ]
    source_id = source.get("warc-record-id") or _record_id(
        f"{copied_headers} {digests['block']}"
    )

    def build_record(
        kind: str, content_type: str, content: bytes, *links: tuple[str, str]
    ) -> tuple[Fields, bytes]:
        id_headers = [
            ("WARC-Type", kind),
            ("WARC-Record-ID", _record_id(f"{kind} {source_id} {digests['block']}")),
        ]
        block_headers = [
            ("WARC-Block-Digest", digest(content)),
            ("Content-Length", str(len(content))),
        ]
        references = [("WARC-Refers-To", source_id), *links]
        return [
            *id_headers,
            *copied_headers,
            *references,
            ("Content-Type", content_type),
            *block_headers,
        ], content

    metadata = {
        "warc_headers": dict(headers),
        "http_status": response.status,
        "http_headers": response.headers,
        "payload_bytes": len(response.payload),
        "digests": digests,
        "digests_agree": {
            part: _verify_digest(source.get(f"warc-{part}-digest", ""), computed)
            for part, computed in digests.items()
        },
    }
    links = []
    try:
        text, page_metadata = _extract_content(response)
    except ValueError as error:
        metadata["problem"] = str(error)
    else:
        metadata |= page_metadata
        conversion = build_record(
            "conversion", "text/plain; charset=utf-8", text.encode(errors="replace")
        )
        links.append(("WARC-Concurrent-To", dict(conversion[0])["WARC-Record-ID"]))
        yield conversion
    yield build_record(
        "metadata", "application/json", json.dumps(metadata).encode(), *links
    )


def _record_id(name: str) -> str:
    return f"<{uuid5(NAMESPACE_URL, name).urn}>"


def _verify_digest(declared: str, computed: str) -> bool | None:
    """Check a declared SHA-1 digest (base32 or hex) against the computed one. Return None if no SHA-1 was declared."""
    algorithm, _, value = declared.lower().partition(":")
    if re.fullmatch("[0-9a-f]{40}", value):
        value = b32encode(bytes.fromhex(value)).decode()
    return (
        f"sha1:{value.upper()}" == computed if algorithm in ("sha1", "sha-1") else None
    )


def _parse_response(block: bytes) -> _Response:
    if not (status := _STATUS.match(block)):
        return _Response(None, [], block)
    head, *payload = _HEAD_END.split(block, maxsplit=1)
    return _Response(
        int(status[1]),
        parse_fields(head.decode("latin-1").split("\n")[1:]),
        b"".join(payload),
    )


def _extract_content(response: _Response) -> tuple[str, dict]:
    """Extract the plain text and page metadata. Raises ``ValueError`` if the response cannot be read as text."""
    if response.status is None:
        raise ValueError("not an HTTP response")
    headers = {name.lower(): value.lower() for name, value in response.headers}
    content_type = headers.get("content-type", _HTML_TYPES[0])
    if not content_type.startswith(("text/", *_HTML_TYPES)):
        raise ValueError("not text")
    body = (
        _decode_chunked(response.payload)
        if "chunked" in headers.get("transfer-encoding", "")
        else response.payload
    )
    text = _decode_body(
        _decompress_body(body, headers.get("content-encoding") or "identity"),
        content_type,
    )
    return _parse_page(text) if content_type.startswith(_HTML_TYPES) else (text, {})


def _decode_chunked(payload: bytes) -> bytes:
    """Decode chunked transfer encoding, tolerating a truncated payload.

    Some crawlers dechunk the body but keep the header, so a payload without chunk framing is returned unchanged.
    """
    chunks, position = [], 0
    while position < len(payload):
        if not (chunk_header := _CHUNK.match(payload, position)):
            return payload
        if not (size := int(chunk_header[1], 16)):
            return b"".join(chunks)
        data_end = min(chunk_header.end() + size, len(payload))
        if not (terminator := _CHUNK_END.match(payload, data_end)):
            return payload
        chunks.append(payload[chunk_header.end() : data_end])
        position = terminator.end()
    return b"".join(chunks) or payload


def _decompress_body(body: bytes, encoding: str) -> bytes:
    """Decompress all members of a gzip body, or a deflate stream with or without a zlib header."""
    if encoding == "identity":
        return body
    if encoding not in ("gzip", "x-gzip", "deflate"):
        raise ValueError(f"unknown content encoding {encoding}")
    header_bits = int.from_bytes(body[:2])
    has_header = (
        body.startswith(_GZIP_MAGIC)
        or header_bits & 0x8F00 == 0x0800
        and header_bits % 31 == 0
    )
    wbits = (
        -zlib.MAX_WBITS
        if encoding == "deflate" and not has_header
        else zlib.MAX_WBITS | 32
    )
    members, remaining_bytes = [], MAX_BODY_BYTES
    while not members or body.startswith(_GZIP_MAGIC):
        decompressor = zlib.decompressobj(wbits)
        try:
            members.append(decompressor.decompress(body, remaining_bytes + 1))
        except zlib.error as error:
            raise ValueError(f"damaged {encoding} body") from error
        body = decompressor.unused_data
        remaining_bytes = remaining_bytes - len(members[-1])
        if remaining_bytes < 0:
            raise ValueError("decompression bomb")
    return b"".join(members)


def _decode_body(body: bytes, content_type: str) -> str:
    """Decode the body with the charset a browser would choose, falling back to UTF-8 if it is unknown."""
    try:
        text = body.decode(_detect_charset(body, content_type), errors="replace")
    except (LookupError, UnicodeError):
        text = body.decode(errors="replace")
    return text.removeprefix("\ufeff")


def _detect_charset(body: bytes, content_type: str) -> str:
    """Detect the charset from the byte order mark, then the header, then a declaration in the first 1,024 bytes."""
    if body.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        return "utf-16"
    declared = _CHARSET.search(content_type.encode()) or _CHARSET.search(body, 0, 1024)
    if not declared or body.startswith(codecs.BOM_UTF8):
        return "utf-8"
    charset = codecs.lookup(declared[1].decode()).name
    return "cp1252" if charset in ("ascii", "iso8859-1") else charset


def _parse_page(html: str) -> tuple[str, dict]:
    titles = []

    def strip_and_capture_title(match: re.Match) -> str:
        if (match[1] or "").lower() == "title":
            titles.append(_clean_text(_TAG_NAME.sub("", match[0])))
        return ""

    visible_html = NON_RENDERED_MARKUP.sub(strip_and_capture_title, html)
    links = [
        {
            "tag": tag.lower(),
            "url": url,
            "text": _clean_text(text) if tag in "aA" else attributes.get("alt", ""),
        }
        for tag, attribute_text, text in _LINK.findall(visible_html)
        if (
            url := (attributes := parse_attributes(attribute_text)).get("href")
            or attributes.get("src")
        )
    ]
    parts = _TAG_NAME.split(visible_html.replace("\n", " "))
    parts[1::2] = ["" if tag.lower() in INLINE_TAGS else "\n" for tag in parts[1::2]]
    lines = map(_clean_text, filter(None, "".join(parts).split("\n")))
    return "\n".join(filter(None, lines)), {
        "title": next(iter(titles), None),
        "links": links,
    }


def _clean_text(text: str) -> str:
    return " ".join(decode_references(text).split())
