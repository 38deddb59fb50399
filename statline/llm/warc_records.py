"""Encoding and parsing of WARC records (ISO 28500), uncompressed or as one gzip member each."""

from __future__ import annotations

import io
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

PLAIN_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"

_VERSION_LINES = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_BYTES = 8192


class InvalidRecordError(ValueError):
    """Raised when the bytes at an offset are not a complete, valid record."""


class Record(NamedTuple):
    """A record's headers, keyed by lowercase name, and its content block."""

    headers: dict[str, str]
    block: bytes

    def head_and_payload(self) -> tuple[str | None, bytes]:
        """Split the block into its HTTP header section (None if not HTTP) and its payload."""
        if not self.headers.get("content-type", "").startswith("application/http"):
            return None, self.block
        head, _, payload = self.block.partition(_BLANK_LINE)
        return head.decode("latin-1"), payload


def encode_record(headers: Mapping[str, object], block: bytes, compress: bool) -> bytes:
    """Serialize a record, omitting null headers and percent-encoding line breaks in headers."""
    lines = [
        f"{name}: {value}".replace("\r", "%0D").replace("\n", "%0A")
        for name, value in {**headers, "Content-Length": len(block)}.items()
        if value is not None
    ]
    parts = [
        _VERSION_LINES[-1],
        "\r\n".join(lines).encode(),
        _BLANK_LINE,
        block,
        _BLANK_LINE,
    ]
    record = b"".join(parts)
    return zlib.compress(record, level=3, wbits=_GZIP_WBITS) if compress else record


def find_next_record_offset(
    file: BinaryIO, offset: int, file_size: int, compressed: bool
) -> int:
    """Validate the record at `offset` and return the next offset, without buffering the block."""
    file.seek(offset)
    if compressed:
        version_line = b""
        for chunk in _inflate(file):
            version_line += chunk[: len(_VERSION_LINES[0]) - len(version_line)]
        if version_line not in _VERSION_LINES:
            raise InvalidRecordError("no version line")
    else:
        _, length = _read_headers(file, file_size)
        file.seek(length, io.SEEK_CUR)
        _read_record_terminator(file)
    return file.tell()


def read_records(file: BinaryIO, file_size: int, compressed: bool) -> list[Record]:
    """Read the next uncompressed record, or all records in the next gzip member."""
    if not compressed:
        headers, length = _read_headers(file, file_size)
        block = file.read(length)
        _read_record_terminator(file)
        return [Record(headers, block)]
    content = b"".join(_inflate(file))
    member, records = io.BytesIO(content), []
    while not records or member.tell() < len(content):
        records += read_records(member, len(content), compressed=False)
    return records


def _inflate(file: BinaryIO) -> Iterator[bytes]:
    """Decompress the gzip member at the current position, leaving the file just past its end."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    while not decompressor.eof:
        data = file.read(_READ_BYTES)
        if not data:
            raise InvalidRecordError("the gzip member is cut off")
        try:
            yield decompressor.decompress(data)
        except zlib.error as error:
            raise InvalidRecordError(str(error)) from error
    file.seek(-len(decompressor.unused_data), io.SEEK_CUR)


def _read_headers(file: BinaryIO, file_size: int) -> tuple[dict[str, str], int]:
    """Parse the record's headers and return them with the length of its content block."""
    if file.read(len(_VERSION_LINES[0])) not in _VERSION_LINES:
        raise InvalidRecordError("no version line")
    headers, name = {}, None
    while (line := file.readline().decode(errors="replace")) != "\r\n":
        if name and line.startswith((" ", "\t")):
            headers[name] += " " + line.strip(" \t\r\n")
            continue
        name, colon, value = line.partition(":")
        if not colon:
            raise InvalidRecordError("a header line has no name")
        name = name.lower()
        headers[name] = value.strip(" \t\r\n")
    length = headers.get("content-length", "")
    if not (
        length.isdecimal()
        and len(length) < 20
        and file.tell() + int(length) <= file_size
    ):
        raise InvalidRecordError("no length that fits the file")
    return headers, int(length)


def _read_record_terminator(file: BinaryIO) -> None:
    if file.read(len(_BLANK_LINE)) != _BLANK_LINE:
        raise InvalidRecordError("the block does not end where its length says")
