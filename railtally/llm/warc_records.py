"""Serialization and lazy parsing of WARC records (ISO 28500): headers are read first, the block only on demand.

Compressed files contain one gzip member per record. The gzip extra field `sl`, which common crawlers also
write, stores the member's size, so a record can be skipped without decompressing its block.
"""

import io
import re
import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO
from urllib.parse import quote

WARC_VERSION = b"WARC/1.1"
GZIP_MAGIC = b"\x1f\x8b\x08"

# Magic, flags, mtime, extra flags, OS, then the extra field: its size, ID, data size, member size and record size.
_GZIP_MEMBER_HEADER = struct.Struct("<3sBIBBH2sHII")
_HAS_EXTRA, _UNKNOWN_SYSTEM = 4, 255
_CONTROL_CHARS = re.compile(r"[\x00-\x1f\x7f]")
_HEADER_TERMINATOR = re.compile(rb"\r?\n\r?\n")
_HEADER_READ = 512
_BLOCK_READ = 1 << 20
_LONGEST_LINE = 1 << 24


class CorruptArchiveError(ValueError):
    """Raised when the input is not a sequence of complete WARC records."""


def serialize_record(headers: Iterable[tuple[str, str | None]], block: bytes) -> bytes:
    """Serialize a record, recomputing Content-Length, omitting null headers and percent-encoding control characters."""
    fields = [
        (name, value)
        for name, value in headers
        if value is not None and name.lower() != "content-length"
    ]
    lines = [
        _CONTROL_CHARS.sub(lambda match: quote(match[0]), f"{name}: {value}")
        for name, value in fields
    ]
    return b"\r\n".join(
        [
            WARC_VERSION,
            *map(str.encode, lines),
            b"Content-Length: %d" % len(block),
            b"",
            block,
            b"",
            b"",
        ]
    )


def compress_gzip_member(record: bytes, level: int) -> bytes:
    compressed = zlib.compress(record, level, -zlib.MAX_WBITS)
    trailer = struct.pack("<II", zlib.crc32(record), len(record))
    size = _GZIP_MEMBER_HEADER.size + len(compressed) + len(trailer)
    header = _GZIP_MEMBER_HEADER.pack(
        GZIP_MAGIC, _HAS_EXTRA, 0, 0, _UNKNOWN_SYSTEM, 12, b"sl", 8, size, len(record)
    )
    return b"".join([header, compressed, trailer])


class Record:
    """A WARC record with its file `offset` and `headers` keyed by lowercase name. Repeated headers are comma-joined."""

    def __init__(self, stream: BinaryIO, offset: int):
        self.offset = offset
        self.headers = _read_headers(stream)
        length = self.headers.get("content-length", "")
        if not length.isdecimal():
            raise CorruptArchiveError(
                f"the record at {offset} has no valid Content-Length"
            )
        self._stream, self.unread = stream, int(length)

    def read_content(self) -> tuple[bytes | None, bytes]:
        """Return the HTTP status line and headers, if any, and the payload. Call before reading the next record."""
        block = b"".join(self._portions())
        if not self.headers.get("content-type", "").startswith("application/http"):
            return None, block
        http_head, *payload = _HEADER_TERMINATOR.split(block, 1)
        return http_head, b"".join(payload)

    def skip(self) -> None:
        if self.unread and self._stream.seekable():
            self._stream.seek(self.unread - 1, io.SEEK_CUR)
            self.unread = 1
        for _ in self._portions():
            pass

    def _portions(self) -> Iterator[bytes]:
        while self.unread:
            chunk = self._stream.read(min(self.unread, _BLOCK_READ))
            if not chunk:
                raise CorruptArchiveError(f"the record at {self.offset} is cut off")
            self.unread -= len(chunk)
            yield chunk


def read_records(
    file: BinaryIO, start: int = 0, end: int | None = None
) -> Iterator[Record]:
    """Yield the records of a plain or gzipped file that begin in [start, end). `start` must be a record boundary."""
    file.seek(start)
    while end is None or file.tell() < end:
        offset = file.tell()
        header = file.read(_GZIP_MEMBER_HEADER.size)
        file.seek(offset)
        if header.startswith(GZIP_MAGIC):
            yield from _read_member_records(file, offset, _parse_member_size(header))
        elif record := _read_next_record(file, None):
            yield record
            record.skip()
            _skip_line_ends(file)
        else:
            return


def _read_member_records(
    file: BinaryIO, offset: int, member_size: int | None
) -> Iterator[Record]:
    stream = io.BufferedReader(_GzipMemberReader(file), _HEADER_READ)
    while record := _read_next_record(stream, offset):
        yield record
        if member_size and record.unread:
            file.seek(offset + member_size - 1)
            if not file.read(1):
                raise CorruptArchiveError(f"the record at {offset} is cut off")
            return
        record.skip()


def _parse_member_size(header: bytes) -> int | None:
    if len(header) < _GZIP_MEMBER_HEADER.size:
        return None
    _, flags, _, _, _, _, field_id, field_size, member_size, _ = (
        _GZIP_MEMBER_HEADER.unpack(header)
    )
    return (
        member_size
        if flags & _HAS_EXTRA and (field_id, field_size) == (b"sl", 8)
        else None
    )


def _read_next_record(stream: BinaryIO, offset: int | None) -> Record | None:
    _skip_line_ends(stream)
    offset = stream.tell() if offset is None else offset
    line = stream.readline(_HEADER_READ)
    if line and not line.startswith(b"WARC/"):
        raise CorruptArchiveError(f"no record begins at {offset}")
    return Record(stream, offset) if line else None


def _skip_line_ends(stream: io.BufferedReader) -> None:
    while stream.peek(1)[:1] in (b"\r", b"\n"):
        stream.readline()


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    headers, name = {}, None
    while (line := stream.readline(_LONGEST_LINE).decode(errors="replace")) not in (
        "\r\n",
        "\n",
    ):
        if not line.endswith("\n"):
            raise CorruptArchiveError("a record's headers are cut off")
        if line[0] in " \t" and name:
            headers[name] += f" {line.strip()}"
        else:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            value = value.strip(" \t\r\n")
            headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return headers


class _GzipMemberReader(io.RawIOBase):
    """Decompresses the gzip member at the current file position. At EOF, the file is positioned just after it."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._inflater = zlib.decompressobj(zlib.MAX_WBITS | 16)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        while not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._file.read(len(buffer))
            try:
                content = self._inflater.decompress(compressed, len(buffer))
            except zlib.error as error:
                raise CorruptArchiveError(str(error)) from error
            if self._inflater.eof:
                self._file.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
            elif not compressed and not content:
                raise CorruptArchiveError("a gzip member is cut off")
            if content:
                buffer[: len(content)] = content
                return len(content)
        return 0
