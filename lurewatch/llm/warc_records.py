"""Parse and compress WARC records (ISO 28500) from streams, holding only one record in memory at a time."""

import zlib
from collections.abc import Iterator
from typing import BinaryIO

RECORD_END = b"\r\n\r\n"
GZIP_WBITS = 16 + zlib.MAX_WBITS

_MAX_HEADER_BYTES = 2**24
_COPY_BUFFER_BYTES = 2**20


class CorruptArchiveError(ValueError):
    """Raised when the next record in the stream is malformed or truncated."""


def read_header(stream: BinaryIO) -> bytes:
    """Read the next record's header, including its terminating blank line. Return empty bytes at EOF."""
    while (line := stream.readline(_MAX_HEADER_BYTES)) and not line.strip():
        pass
    if line and not line.startswith(b"WARC/"):
        raise CorruptArchiveError(f"a record begins with {line[:20]!r}")
    header = bytearray(line)
    while line.strip():
        header += (line := stream.readline(_MAX_HEADER_BYTES))
        if not line.endswith(b"\n") or len(header) > _MAX_HEADER_BYTES:
            raise CorruptArchiveError("a header has no end")
    return bytes(header)


def parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse a WARC or HTTP header into a dict keyed by lower-case name. Skip the first line and join folded lines."""
    fields, name = {}, ""
    for line in header.decode(errors="replace").split("\n")[1:]:
        if line[:1] in (" ", "\t") and name:
            fields[name] += " " + line.strip(" \t\r")
        elif ":" in line:
            name, _, value = line.partition(":")
            fields[name := name.lower()] = value.strip(" \t\r")
    return fields


def content_length(fields: dict[str, str]) -> int | None:
    value = fields.get("content-length", "")
    return int(value) if value.isdecimal() and len(value) < 19 else None


def compress_record(
    header: bytes, size: int | None, stream: BinaryIO, level: int
) -> Iterator[bytes]:
    """Compress a record (``header`` plus the stream's next ``size`` bytes) into one gzip member, yielded in chunks."""
    if size is None:
        raise CorruptArchiveError("a record has no Content-Length")
    compressor = zlib.compressobj(level, wbits=GZIP_WBITS)
    yield compressor.compress(header)
    while size:
        if not (chunk := stream.read(min(size, _COPY_BUFFER_BYTES))):
            raise CorruptArchiveError("a record is cut off")
        size -= len(chunk)
        yield compressor.compress(chunk)
    yield compressor.compress(RECORD_END) + compressor.flush()
