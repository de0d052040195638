"""WARC record framing (ISO 28500), either uncompressed or with one gzip member per record."""

from __future__ import annotations

import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

_VERSION_PATTERN = re.compile(rb"WARC/1\.[01]\r\n")
_GZIP_MAGIC = re.compile(rb"\x1f\x8b\x08")
_MAGIC_BYTES = 10
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS


def gzip_member(record: bytes, level: int) -> bytes:
    return zlib.compress(record, level, _GZIP_WBITS)


def find_candidate_records(
    stream: BinaryIO, begin: int, end: int, size: int, gzipped: bool
) -> Iterator[tuple[int, int]]:
    """Yield the start and end offsets of each well-formed candidate record that starts in [`begin`, `end`).

    Payload bytes can produce false positives. Only following the chain from the start of the file rules them out.
    """
    stream.seek(begin)
    buffer = stream.read(end - begin + _MAGIC_BYTES)
    for match in (_GZIP_MAGIC if gzipped else _VERSION_PATTERN).finditer(buffer):
        if (offset := begin + match.start()) < end:
            stream.seek(offset)
            try:
                (_skip_member if gzipped else _skip_record)(stream, size)
            except (ValueError, zlib.error):
                continue
            yield offset, stream.tell()


def read_records(
    stream: BinaryIO, offset: int, gzipped: bool
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the header fields, keyed by lowercase name, and the payload of the record at `offset`.

    A gzip member may contain several records, and is fully decompressed in memory.
    """
    stream.seek(offset)
    if not gzipped:
        yield _read_record(stream)
        return
    content = b"".join(_inflate(stream))
    member = io.BytesIO(content)
    while member.tell() < len(content):
        yield _read_record(member)


def _read_record(stream: BinaryIO) -> tuple[dict[str, str], bytes]:
    fields, length = _read_header(stream)
    block = stream.read(length)
    _expect_record_terminator(stream)
    is_http = fields.get("content-type", "").startswith("application/http")
    return fields, block.partition(_BLANK_LINE)[2] if is_http else block


def _skip_record(stream: BinaryIO, size: int) -> None:
    _, length = _read_header(stream)
    stream.seek(min(stream.tell() + length, size))
    _expect_record_terminator(stream)


def _skip_member(stream: BinaryIO, _size: int) -> None:
    prefix = b""
    for chunk in _inflate(stream):
        prefix += chunk[: _MAGIC_BYTES - len(prefix)]
    if not _VERSION_PATTERN.fullmatch(prefix):
        raise ValueError("the member holds no record")


def _read_header(stream: BinaryIO) -> tuple[dict[str, str], int]:
    if not _VERSION_PATTERN.fullmatch(stream.read(_MAGIC_BYTES)):
        raise ValueError("no version line")
    fields, name = {}, None
    while (line := stream.readline().decode(errors="replace")) != "\r\n":
        if name and line.startswith((" ", "\t")):
            fields[name] += " " + line.strip(" \t\r\n")
            continue
        name, colon, value = line.partition(":")
        if not colon:
            raise ValueError("a header line is not a field")
        fields[name := name.lower()] = value.strip(" \t\r\n")
    if not fields.get("content-length", "").isdecimal():
        raise ValueError("no content length")
    return fields, int(fields["content-length"])


def _expect_record_terminator(stream: BinaryIO) -> None:
    if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
        raise ValueError("the record does not end where its length says")


def _inflate(stream: BinaryIO) -> Iterator[bytes]:
    """Decompress one gzip member in chunks, verify its checksum, and leave the stream positioned just after it."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    while not decompressor.eof:
        if not (chunk := stream.read(4096)):
            raise ValueError("the member is cut short")
        yield decompressor.decompress(chunk)
    stream.seek(-len(decompressor.unused_data), io.SEEK_CUR)
