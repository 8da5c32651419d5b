"""Encode and parse WARC records, either uncompressed or as one gzip member per record.

A member may store its length in the gzip extra field ``sl``, as those written by this module do.
This lets the reader seek past an unwanted record after decompressing only its headers.
"""

from __future__ import annotations

import io
import re
import struct
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

VERSION = "WARC/1.1"
RECORD_END = b"\r\n\r\n"

_GZIP_MAGIC = b"\x1f\x8b"
# A gzip header with one extra field, followed by the member length and the record length.
_GZIP_START = b"\x1f\x8b\x08\x04\x00\x00\x00\x00\x00\xff"
_SKIP_FIELD = b"\x0c\x00sl\x08\x00"
_UINT32_PAIR_FORMAT = "<II"
_GZIP_HEADER_BYTES = (
    len(_GZIP_START) + len(_SKIP_FIELD) + struct.calcsize(_UINT32_PAIR_FORMAT)
)

_FIELD_NAME = re.compile(r"[!#-'*+.0-9A-Z^-z|~-]+")
_CONTROL = re.compile(r"[\x00-\x1f\x7f]")
_HEAD_BYTES = 2**10
_CHUNK_BYTES = 2**16


class WarcError(ValueError):
    """Raised when an archive is truncated or is not valid WARC."""


def encode_record(headers: Mapping[str, str], block: bytes, compress: bool) -> bytes:
    """Serialize one record, percent-encoding control characters in header values."""
    lines = [VERSION]
    for name, value in {**headers, "Content-Length": str(len(block))}.items():
        if not _FIELD_NAME.fullmatch(name):
            raise WarcError(f"{name!r} cannot name a header")
        lines.append(
            f"{name}: {_CONTROL.sub(lambda match: f'%{ord(match[0]):02X}', value)}"
        )
    record = b"".join(("\r\n".join(lines).encode(), RECORD_END, block, RECORD_END))
    if not compress:
        return record
    deflated = zlib.compress(record, level=1, wbits=-zlib.MAX_WBITS)
    trailer = struct.pack(_UINT32_PAIR_FORMAT, zlib.crc32(record), len(record))
    member_size = _GZIP_HEADER_BYTES + len(deflated) + len(trailer)
    lengths = struct.pack(_UINT32_PAIR_FORMAT, member_size, len(record))
    return b"".join((_GZIP_START, _SKIP_FIELD, lengths, deflated, trailer))


class Record:
    """A WARC record with parsed headers, keyed by lowercase name, and a lazily read block."""

    def __init__(self, stream: BinaryIO, version_line: bytes, offset: int):
        if not version_line.startswith(b"WARC/"):
            raise WarcError(f"No record starts at byte {offset}")
        self.offset, self._stream = offset, stream
        self.headers: dict[str, str] = {}
        header_bytes, name = len(version_line), ""
        while (line := stream.readline()).strip():
            header_bytes += len(line)
            text = line.decode(errors="replace")
            if text[0] in " \t" and name:
                self.headers[name] += f" {text.strip()}"
                continue
            name, _, value = text.partition(":")
            name = name.strip().lower()
            value = value.strip(" \t\r\n")
            self.headers[name] = (
                f"{self.headers[name]}, {value}" if name in self.headers else value
            )
        if not line or not self.headers.get("content-length", "").isdecimal():
            raise WarcError(f"The record at byte {offset} has incomplete headers")
        self.unread = int(self.headers["content-length"])
        self.size = header_bytes + len(line) + self.unread + len(RECORD_END)

    def read_block(self) -> bytes:
        return self._read(self.unread)

    def skip_block(self) -> None:
        if self.unread > 1 and self._stream.seekable():
            self._stream.seek(self.unread - 1, io.SEEK_CUR)
            self.unread = 1
        while self.unread:
            self._read(min(self.unread, _CHUNK_BYTES))

    def _read(self, size: int) -> bytes:
        content = self._stream.read(size)
        if len(content) < size:
            raise WarcError(f"The record at byte {self.offset} is cut short")
        self.unread -= size
        return content


def scan_records(file: BinaryIO, start: int, end: int) -> Iterator[Record]:
    """Yield the records that begin in the byte range ``[start, end)``.

    ``start`` must be a record boundary. An unread block is skipped when the iterator advances.
    """
    file.seek(start)
    while (offset := file.tell()) < end:
        prefix = file.read(_GZIP_HEADER_BYTES)
        file.seek(offset)
        if prefix.startswith(_GZIP_MAGIC):
            yield from _scan_member_records(file, prefix, end)
        elif not prefix:
            raise WarcError(f"The file ends at byte {offset}, before byte {end}")
        elif (line := file.readline(_HEAD_BYTES)).strip():
            record = Record(file, line, offset)
            yield record
            record.skip_block()


def split_http(block: bytes) -> tuple[str | None, bytes]:
    """Split an HTTP message into its head (status line and headers) and its raw body."""
    separator = re.search(rb"\r?\n\r?\n", block)
    return (
        (block[: separator.start()].decode("latin-1"), block[separator.end() :])
        if separator
        else (None, block)
    )


def _scan_member_records(
    file: BinaryIO, gzip_header: bytes, end: int
) -> Iterator[Record]:
    offset = file.tell()
    member_size = 0
    record_size = None
    has_lengths = (
        gzip_header[3:4] == _GZIP_START[3:4] and gzip_header[10:-8] == _SKIP_FIELD
    )
    if has_lengths:
        member_size, record_size = struct.unpack(_UINT32_PAIR_FORMAT, gzip_header[-8:])
    stream = io.BufferedReader(_GzipMemberReader(file), _HEAD_BYTES)
    while line := stream.readline(_HEAD_BYTES):
        if line.strip():
            record = Record(stream, line, offset)
            yield record
            if (
                record.unread
                and record.size == record_size
                and offset + member_size <= end
            ):
                file.seek(offset + member_size)
                return
            record.skip_block()


class _GzipMemberReader(io.RawIOBase):
    """Lazily decompress one gzip member, leaving the file at the next member once fully read."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        inflater, content = self._inflater, b""
        while not content and not inflater.eof:
            compressed = inflater.unconsumed_tail or self._file.read(
                min(len(buffer), _CHUNK_BYTES)
            )
            try:
                content = inflater.decompress(compressed, len(buffer))
            except zlib.error as error:
                raise WarcError(
                    f"Damaged gzip data before byte {self._file.tell()}"
                ) from error
            if inflater.eof:
                self._file.seek(-len(inflater.unused_data), io.SEEK_CUR)
            elif not compressed and not content:
                raise WarcError("The last gzip member is cut short")
        buffer[: len(content)] = content
        return len(content)
