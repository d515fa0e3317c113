"""Encode and decode WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

from __future__ import annotations

import base64
import gzip
import hashlib
import string
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_END_OF_HEADER = b"\r\n\r\n"
_COMPRESSION_LEVEL = 3


class WarcError(ValueError):
    """Raised when an archive is truncated or its content does not match its headers."""


def base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode("ascii")


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase base32, as used in WARC headers."""
    return base32(hashlib.sha1(payload).digest())


def header_uri(url: str) -> str:
    """Percent-encode spaces, line breaks and non-ASCII characters so a URL is safe in a header."""
    return quote(url, safe=string.punctuation)


def http_header(payload_bytes: int) -> bytes:
    return (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % payload_bytes
    )


def http_payload(block: bytes) -> bytes:
    return block.partition(_END_OF_HEADER)[2]


def encode_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize and compress one record, omitting fields whose value is None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
    record = b"".join((header, _END_OF_HEADER, block, _END_OF_HEADER))
    return gzip.compress(record, _COMPRESSION_LEVEL, mtime=0)


def decode_records(archive: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the header fields (with lowercase names) and content block of each record."""
    with gzip.GzipFile(fileobj=archive, mode="rb") as stream:
        while version := stream.readline():
            if not version.startswith(b"WARC/"):
                raise WarcError(
                    f"expected the start of a record, found {version[:40]!r}"
                )
            fields = {}
            while line := stream.readline().rstrip(b"\r\n"):
                name, _, value = line.decode().partition(":")
                fields[name.lower()] = value.strip()
            block = stream.read(int(fields.get("content-length", 0)))
            if stream.read(len(_END_OF_HEADER)) != _END_OF_HEADER:
                raise WarcError(
                    f"record {fields.get('warc-record-id')} has the wrong length"
                )
            yield fields, block
