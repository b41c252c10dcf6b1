"""Read and write individual WARC 1.1 records and parse the HTTP responses they contain."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

RECORD_END = "\r\n\r\n"

# Bodies that decompress to more than this size are rejected rather than truncated.
MAX_DECODED_BYTES = 1 << 28

_GZIP_MAGIC = b"\x1f\x8b"
_VERSION_LINE = re.compile(rb"WARC/\d+\.\d+\r?\n")
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_STATUS_LINE = re.compile(rb"HTTP/[\d.]+ +(\d{3})")
_CHUNK_LINE = re.compile(rb"\s*([0-9A-Fa-f]+)[^\n]*\n")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class Message(NamedTuple):
    """A WARC or HTTP message: headers in their original order and case, and the raw body."""

    headers: list[tuple[str, str]]
    body: bytes

    def get(self, name: str, default: str | None = None) -> str | None:
        """Return the value of the first header matching ``name``, ignoring case."""
        name = name.lower()
        return next(
            (value for key, value in self.headers if key.lower() == name), default
        )


class MalformedInputError(ValueError):
    """The input does not conform to its declared format."""


def read_records(archive: bytes) -> Iterator[Message | MalformedInputError]:
    """Yield the records of an uncompressed or gzipped archive.

    An error is yielded in place of malformed data, and reading resumes at the next record, if any.
    """
    stream = io.BytesIO(archive)
    if archive.startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    skipping = False
    try:
        for line in stream:
            if _VERSION_LINE.fullmatch(line):
                record = _read_record(stream)
                skipping = isinstance(record, MalformedInputError)
                yield record
            elif line.strip() and not skipping:
                skipping = True
                yield MalformedInputError("bytes outside a record")
    except (OSError, EOFError, zlib.error):
        yield MalformedInputError("broken compression")


def write_record(headers: dict[str, str | None], block: str) -> str:
    """Serialize a record without its two trailing CRLFs. Headers set to None are omitted."""
    fields = {**headers, "Content-Length": len(block.encode())}
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join(["WARC/1.1", *lines, "", block])


def digest(data: bytes) -> str:
    """Compute the conventional WARC labelled digest: Base32-encoded SHA-1."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def digest_matches(labelled_digest: str | None, data: bytes) -> bool | None:
    """Check ``data`` against a Base32 or hex digest; return None if it is absent or unsupported."""
    algorithm, _, expected = (
        (labelled_digest or "").lower().replace("sha-", "sha").partition(":")
    )
    if algorithm not in _DIGEST_ALGORITHMS:
        return None
    actual = hashlib.new(algorithm, data).digest()
    if expected == actual.hex():
        return True
    return expected.rstrip("=") == base64.b32encode(actual).decode().lower().rstrip("=")


def parse_http_response(block: bytes) -> tuple[int, Message]:
    """Parse an HTTP response into its status code, headers and undecoded payload."""
    status_match = _STATUS_LINE.match(block)
    if not status_match:
        raise MalformedInputError("not an HTTP response")
    head, *payload = _BLANK_LINE.split(block, maxsplit=1)
    return int(status_match[1]), Message(
        _parse_headers(head.splitlines()[1:]), b"".join(payload)
    )


def decode_body(response: Message) -> bytes:
    """Decode any chunked transfer encoding and decompress the payload."""
    body = response.body
    if "chunked" in response.get("Transfer-Encoding", "").lower():
        body = _decode_chunked(body)
    content_encoding = response.get("Content-Encoding", "").lower()
    if content_encoding in ("", "identity"):
        return body
    if content_encoding not in ("gzip", "x-gzip", "deflate"):
        raise MalformedInputError("unsupported content encoding")
    # Servers send deflate both with and without a header.
    for window_bits in (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS):
        decompressor = zlib.decompressobj(window_bits)
        try:
            decoded = decompressor.decompress(body, MAX_DECODED_BYTES)
        except zlib.error:
            continue
        if decompressor.eof:
            return decoded
    raise MalformedInputError("body cannot be decompressed")


def _read_record(stream: BinaryIO) -> Message | MalformedInputError:
    lines = []
    while (line := stream.readline()).strip():
        lines += line.splitlines()
    head = Message(_parse_headers(lines), b"")
    length = head.get("Content-Length", "")
    if not re.fullmatch("[0-9]{1,9}", length):
        return MalformedInputError("record without a usable length")
    block = stream.read(int(length))
    if len(block) < int(length):
        return MalformedInputError("record cut off")
    return Message(head.headers, block)


def _parse_headers(lines: list[bytes]) -> list[tuple[str, str]]:
    headers = []
    for line in (raw.decode(errors="replace") for raw in lines):
        if line.startswith((" ", "\t")) and headers:
            name, value = headers.pop()
            headers.append((name, f"{value} {line.strip()}"))
        elif ":" in line:
            name, _, value = line.partition(":")
            headers.append((name.strip(), value.strip()))
    return headers


def _decode_chunked(body: bytes) -> bytes:
    """Decode a chunked body, returning it unchanged if the crawler has already decoded it."""
    chunks, offset = [], 0
    while chunk_header := _CHUNK_LINE.match(body, offset):
        size = int(chunk_header[1], 16)
        if size == 0:
            return b"".join(chunks)
        offset = min(chunk_header.end() + size, len(body))
        chunks.append(body[chunk_header.end() : offset])
    return body
