"""Read and write WARC 1.1 (ISO 28500) records: a header, a sized content block, a blank line."""

import base64
import hashlib
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

RECORD_END = b"\r\n\r\n"
CHUNK_BYTES = 1 << 20
MAX_HEADER_BYTES = 16 << 20
FOLDED_LINE = re.compile(r"\r?\n[ \t]+")


class MalformedRecord(ValueError):
    """Raised when the next WARC record in a stream is invalid or truncated."""


class Header(NamedTuple):
    """A record header's raw bytes, fields keyed by lowercase name, and content block size."""

    raw: bytes
    fields: dict[str, str]
    block_bytes: int


def format_record(fields: Mapping[str, str], block: bytes) -> bytes:
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return (
        f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + RECORD_END
    )


def payload_digest(payload: bytes) -> str:
    """Return the payload's Base32-encoded SHA-1 digest, as used in web archives."""
    return base64.b32encode(
        hashlib.sha1(payload, usedforsecurity=False).digest()
    ).decode()


def parse_fields(raw_header: bytes) -> dict[str, str]:
    """Parse the `Name: value` lines that follow the first line of a WARC or HTTP header."""
    lines = FOLDED_LINE.sub(" ", raw_header.decode(errors="replace")).split("\n")[1:]
    parts = (line.partition(":") for line in lines)
    return {name.lower(): value.strip() for name, colon, value in parts if colon}


def read_header(stream: BinaryIO) -> Header | None:
    """Read the next header, skipping leading blank lines. Return None at the end of the stream."""
    while (line := stream.readline(MAX_HEADER_BYTES)) in (b"\r\n", b"\n"):
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise MalformedRecord(f"a record starts with {line[:20]!r}")
    raw = bytearray(line)
    while line not in (b"\r\n", b"\n"):
        if not (line := stream.readline(MAX_HEADER_BYTES - len(raw))):
            raise MalformedRecord("a header does not end")
        raw += line
    fields = parse_fields(raw)
    if not fields.get("content-length", "").isdecimal():
        raise MalformedRecord("a header does not state the length of its block")
    return Header(bytes(raw), fields, int(fields["content-length"]))


def read_block(stream: BinaryIO, header: Header) -> Iterator[bytes]:
    """Yield the content block that follows `header`, in chunks of bounded size."""
    remaining = header.block_bytes
    while remaining:
        if not (chunk := stream.read(min(remaining, CHUNK_BYTES))):
            raise MalformedRecord(f"a block lacks its last {remaining} bytes")
        remaining -= len(chunk)
        yield chunk
