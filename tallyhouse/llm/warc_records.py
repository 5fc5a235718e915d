"""Serialize and parse WARC 1.1 records (ISO 28500) and the HTTP responses they contain."""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

CRLF = b"\r\n"
GZIP_MAGIC = b"\x1f\x8b"
GZIP_LEVEL = 1
CHUNK_BYTES = 4096
CHUNK_HEADER_PATTERN = re.compile(rb"([0-9a-fA-F]+)[ \t]*(?:;[^\r\n]*)?\r\n")
CHUNKED_ENCODING_PATTERN = re.compile(
    rb"^transfer-encoding:.*\bchunked\b", re.IGNORECASE | re.MULTILINE
)
RESPONSE_HEADERS = (
    b"HTTP/1.1 200 OK\r\n"
    b"Content-Type: text/html; charset=utf-8\r\n"
    b"Transfer-Encoding: chunked\r\n\r\n"
)


class MalformedRecordError(ValueError):
    """Raised when WARC or HTTP data cannot be parsed. The message gives the reason."""


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 digest in uppercase Base32, the usual encoding in WARC files."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def write_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as a standalone gzip member, omitting fields whose value is None."""
    all_fields = {**fields, "Content-Length": len(block)}
    header = "".join(
        f"{name}: {value}\r\n"
        for name, value in all_fields.items()
        if value is not None
    )
    record = b"WARC/1.1\r\n" + header.encode() + CRLF + block + 2 * CRLF
    return gzip.compress(record, GZIP_LEVEL, mtime=0)


def read_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield (fields, block) for each record in a plain or gzipped file, lowercasing field names."""
    stream = io.BytesIO(archive)
    if archive.startswith(GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        for line in stream:
            if line.strip():
                if not line.startswith(b"WARC/"):
                    raise MalformedRecordError("damaged archive")
                fields = _read_fields(stream)
                length = parse_long(fields.get("content-length"))
                if length is None or len(block := _read_block(stream, length)) < length:
                    raise MalformedRecordError("damaged archive")
                yield fields, block
    except (EOFError, gzip.BadGzipFile, zlib.error) as error:
        raise MalformedRecordError("damaged archive") from error


def parse_long(value: str | None) -> int | None:
    """Parse a signed 64-bit integer, returning None if it is missing, invalid or out of range."""
    is_integer = value is not None and re.fullmatch(r"-?[0-9]{1,19}", value)
    return int(value) if is_integer and -(2**63) <= int(value) < 2**63 else None


def build_http_response(payload: bytes) -> bytes:
    """Build an HTTP response containing the payload in chunked transfer encoding."""
    chunks = [
        payload[offset : offset + CHUNK_BYTES]
        for offset in range(0, len(payload), CHUNK_BYTES)
    ]
    return RESPONSE_HEADERS + b"".join(
        b"%x\r\n%b\r\n" % (len(x), x) for x in [*chunks, b""]
    )


def extract_http_payload(message: bytes) -> bytes:
    """Return the message body, decoding chunked transfer encoding but not any content encoding."""
    headers, separator, body = message.partition(2 * CRLF)
    if not separator:
        raise MalformedRecordError("bad HTTP header")
    if not CHUNKED_ENCODING_PATTERN.search(headers):
        return body
    chunks, offset = [], 0
    while chunk_header := CHUNK_HEADER_PATTERN.match(body, offset):
        end = chunk_header.end() + int(chunk_header[1], 16)
        if end == chunk_header.end():
            return b"".join(chunks)
        if body[end : end + len(CRLF)] != CRLF:
            break
        chunks.append(body[chunk_header.end() : end])
        offset = end + len(CRLF)
    raise MalformedRecordError("bad chunk framing")


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    fields, name = {}, None
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name:
            fields[name] += " " + line.strip()
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            fields[name] = value.strip()
    return fields


def _read_block(stream: BinaryIO, length: int) -> bytes:
    """Read up to `length` bytes in chunks, so a corrupt length cannot cause a huge allocation."""
    chunks = []
    while length > 0 and (chunk := stream.read(min(length, 2**24))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)
