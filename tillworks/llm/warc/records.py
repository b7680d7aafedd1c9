"""Serialize and parse individual WARC records, either uncompressed or as one gzip member per record."""

import base64
import gzip
import hashlib
import io
import struct
import zlib
from collections.abc import Iterator, Mapping
from functools import cached_property
from typing import BinaryIO

# A gzip header whose "sl" extra field stores the member's compressed and uncompressed sizes, as written by crawlers.
# Standard gzip readers ignore the field; ours uses it to skip a record without decompressing its payload.
_GZIP_HEADER_FORMAT = "<3sB6s6sII"
_GZIP_HEADER_BYTES = struct.calcsize(_GZIP_HEADER_FORMAT)
_GZIP_MAGIC = b"\x1f\x8b\x08"
_HAS_EXTRA = 4
_NO_TIME_OR_SYSTEM = b"\0\0\0\0\0\xff"
_SIZES_FIELD = b"\x0c\0sl\x08\0"
_MAX_HEADER_LINE_BYTES = 1 << 24
_CRLF = b"\r\n"


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, adding its ``Content-Length``. Line breaks in header values are percent-encoded."""
    lines = [
        "WARC/1.1",
        *(
            f"{name}: {value}"
            for name, value in {**headers, "Content-Length": len(block)}.items()
        ),
    ]
    escaped = [
        line.replace("\r", "%0D").replace("\n", "%0A").encode() for line in lines
    ]
    return _CRLF.join([*escaped, b"", block, b"", b""])


def build_gzip_member(record: bytes, level: int) -> bytes:
    body = zlib.compress(record, level, -zlib.MAX_WBITS) + struct.pack(
        "<II", zlib.crc32(record), len(record)
    )
    sizes = _GZIP_HEADER_BYTES + len(body), len(record)
    return (
        struct.pack(
            _GZIP_HEADER_FORMAT,
            _GZIP_MAGIC,
            _HAS_EXTRA,
            _NO_TIME_OR_SYSTEM,
            _SIZES_FIELD,
            *sizes,
        )
        + body
    )


class WarcRecord:
    """A WARC record with lowercase header names and a lazily read content block."""

    def __init__(self, headers: dict[str, str], stream: BinaryIO):
        if not headers.get("content-length", "").isdecimal():
            raise ValueError("a record has no valid Content-Length")
        self.headers = headers
        self._stream = stream
        self._end = stream.tell() + int(headers["content-length"])

    @cached_property
    def content(self) -> tuple[str | None, bytes]:
        """The HTTP status line and headers (None for non-HTTP blocks), and the raw payload."""
        block = self._stream.read(self._end - self._stream.tell())
        if not self.headers.get("content-type", "").startswith("application/http"):
            return None, block
        http_head, _, payload = block.partition(2 * _CRLF)
        return http_head.decode("latin-1"), payload

    def finish(self) -> None:
        """Advance the stream to the next record."""
        self._stream.seek(self._end)
        if self._stream.read(4) != 2 * _CRLF:
            raise ValueError("a record is cut off or longer than its Content-Length")

    @property
    def was_read(self) -> bool:
        return "content" in vars(self)


def read_records(file: BinaryIO) -> Iterator[WarcRecord]:
    """Yield the records of a seekable file. Each record is readable only until the iterator advances."""
    while header := file.read(_GZIP_HEADER_BYTES):
        magic, flags, _, extra_field, size, _ = struct.unpack(
            _GZIP_HEADER_FORMAT, header.ljust(_GZIP_HEADER_BYTES)
        )
        if (magic, flags, extra_field) != (_GZIP_MAGIC, _HAS_EXTRA, _SIZES_FIELD):
            file.seek(-len(header), io.SEEK_CUR)
            yield from _iter_stream_records(
                gzip.GzipFile(fileobj=file, mode="rb") if magic == _GZIP_MAGIC else file
            )
            return
        member = gzip.GzipFile(
            fileobj=io.BytesIO(header + (body := file.read(size - len(header))))
        )
        if len(header) + len(body) < size or not (record := _read_next_record(member)):
            raise ValueError("a gzip member is cut off or empty")
        yield record
        if record.was_read:
            record.finish()
            # Read to EOF so that gzip verifies the member's checksum.
            member.read()


def _iter_stream_records(stream: BinaryIO) -> Iterator[WarcRecord]:
    while record := _read_next_record(stream):
        yield record
        record.finish()


def _read_next_record(stream: BinaryIO) -> WarcRecord | None:
    while (version := stream.readline(_MAX_HEADER_LINE_BYTES)).isspace():
        pass
    if not version:
        return None
    if not version.startswith(b"WARC/"):
        raise ValueError(f"a record starts with {version[:20]!r}")
    headers, name = {}, ""
    while (
        line := stream.readline(_MAX_HEADER_LINE_BYTES)
        .rstrip(_CRLF)
        .decode(errors="replace")
    ):
        if name and line[0] in " \t":
            headers[name] += " " + line.strip(" \t")
        else:
            name, _, value = line.partition(":")
            name, value = name.lower(), value.strip(" \t")
            headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return WarcRecord(headers, stream)
