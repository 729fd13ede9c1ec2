"""The subset of the WARC 1.1 record format (ISO 28500) needed to write pages and split archives."""

from __future__ import annotations

import hashlib
from base64 import b32encode
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

END_OF_RECORD = b"\r\n\r\n"
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_MAX_HEADER_BYTES = 1 << 24
_READ_SIZE = 1 << 20


class CorruptArchiveError(ValueError):
    """Raised when an archive is truncated or contains a malformed record."""


class Header(NamedTuple):
    """A record header: its raw bytes, including the terminating blank line, and its fields keyed by lowercase name."""

    raw: bytes
    fields: dict[str, str]


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a complete record, omitting fields that are None."""
    lines = [
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    ]
    return (
        f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + END_OF_RECORD
    )


def as_uri(url: str | None) -> str:
    """Percent-encode whitespace, control and non-ASCII characters in a URL, so that it cannot break a header."""
    return quote(url, safe="%/:?#[]@!$&'()*+,;=") if url else "about:blank"


def labelled_digest(payload: bytes) -> str:
    """Return a payload's SHA-1 digest in WARC header format, `sha1:<base32>`."""
    return f"sha1:{b32encode(hashlib.sha1(payload).digest()).decode()}"


def format_http_header(payload: bytes) -> bytes:
    """Build the HTTP status line and response headers for a page."""
    return (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )


def read_header(stream: BinaryIO) -> Header | None:
    """Read the next record header, skipping leading blank lines. Return None at the end of the stream."""
    while (version := stream.readline(_MAX_HEADER_BYTES)) in (b"\r\n", b"\n"):
        pass
    if not version:
        return None
    if not version.startswith(b"WARC/"):
        raise CorruptArchiveError(f"a record starts with {version[:40]!r}")
    raw, fields, name = bytearray(version), {}, ""
    while (line := stream.readline(_MAX_HEADER_BYTES - len(raw))) not in (
        b"\r\n",
        b"\n",
    ):
        if not line:
            raise CorruptArchiveError("a header has no end")
        raw += line
        text = line.decode(errors="replace")
        if text[0] in " \t" and name:
            fields[name] += f" {text.strip()}"
        else:
            name, value = (part.strip() for part in text.partition(":")[::2])
            fields[name := name.lower()] = value
    if not fields.get("content-length", "").isdecimal():
        raise CorruptArchiveError("a record has no Content-Length")
    return Header(bytes(raw + line), fields)


def read_block(stream: BinaryIO, header: Header) -> Iterator[bytes]:
    """Yield the content block that follows a header, in chunks of bounded size."""
    remaining = int(header.fields["content-length"])
    while remaining:
        chunk = stream.read(min(remaining, _READ_SIZE))
        if not chunk:
            raise CorruptArchiveError(f"a record lacks its last {remaining} bytes")
        remaining -= len(chunk)
        yield chunk


def extract_payload(header: Header, block: bytes) -> bytes:
    """Return the undecoded body of an HTTP message, or the entire block for any other content type."""
    is_http = header.fields.get("content-type", "").startswith("application/http")
    return block.partition(b"\r\n\r\n")[2] if is_http else block
