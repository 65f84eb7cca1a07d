"""Encode WARC records (ISO 28500) as gzip members and read them from arbitrary file offsets."""

import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

_GZIP_WBITS = zlib.MAX_WBITS | 16
# A gzip member starts with two magic bytes followed by the compression method (8 for deflate).
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_VERSION_PREFIX = b"WARC/"
_READ_BYTES = 16 << 10
# Deflate stores incompressible data, such as a nested archive, verbatim in blocks up to this size.
_MAX_STORED_BLOCK_BYTES = 65_535


class CorruptArchiveError(ValueError):
    """Raised when an expected WARC record is missing, truncated or malformed."""


@dataclass(frozen=True)
class WarcRecord:
    """A parsed record, with lowercase header field names and its byte range in the file."""

    fields: dict[str, str]
    block: bytes
    start: int
    end: int

    @property
    def payload(self) -> bytes:
        """The content block, with the HTTP headers stripped if it is an HTTP message."""
        is_http = (
            self.fields.get("content-type", "").lower().startswith("application/http")
        )
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block


def build_gzip_member(
    fields: Mapping[str, object], block: bytes, compression_level: int
) -> bytes:
    """Serialize one record as a standalone gzip member, omitting fields whose value is None."""
    headers = {**fields, "Content-Length": len(block)}.items()
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers if value is not None),
    ]
    record = b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE])
    return zlib.compress(record, compression_level, _GZIP_WBITS)


def read_records_in_range(
    file: BinaryIO, file_size: int, start: int, end: int
) -> Iterator[WarcRecord]:
    """Yield the records that start in ``[start, end)``, reading past ``end`` to finish the last.

    Across a file's ranges, every record is read exactly once or ``CorruptArchiveError`` is raised.
    """
    position = _find_first_member(file, file_size, start, end) if start else 0
    if position is None:
        return
    while position < min(end, file_size):
        record = _read_member(file, position)
        yield record
        position = record.end
    # Validate ahead: the next range would skip members just before a corrupt one as false positives.
    _validate_member_chain(file, file_size, position)


def _find_first_member(
    file: BinaryIO, file_size: int, start: int, end: int
) -> int | None:
    for candidate in _find_magic_offsets(file, start, end):
        try:
            _validate_member_chain(file, file_size, candidate)
        except CorruptArchiveError:
            continue
        return candidate
    return None


def _find_magic_offsets(file: BinaryIO, start: int, end: int) -> Iterator[int]:
    for offset in range(start, end, _READ_BYTES):
        file.seek(offset)
        window = file.read(min(_READ_BYTES, end - offset) + len(_GZIP_MAGIC) - 1)
        yield from (
            offset + match.start() for match in re.finditer(_GZIP_MAGIC, window)
        )


def _validate_member_chain(file: BinaryIO, file_size: int, start: int) -> None:
    """Require contiguous valid members up to EOF or for longer than a nested archive could span."""
    position = start
    while position < file_size and position - start <= _MAX_STORED_BLOCK_BYTES:
        position = _read_member(file, position).end


def _read_member(file: BinaryIO, start: int) -> WarcRecord:
    content, end = _inflate(file, start)
    header, _, body = content.partition(_BLANK_LINE)
    unfolded_header = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace"))
    lines = (line.partition(":") for line in unfolded_header.split("\r\n")[1:])
    fields = {name.lower(): value.strip(" \t") for name, _, value in lines}
    block = body.removesuffix(_BLANK_LINE)
    if fields.get("content-length", "?").lstrip("0") != str(len(block)).lstrip("0"):
        raise CorruptArchiveError(
            f"the member at byte {start} is not exactly one record"
        )
    return WarcRecord(fields, block, start, end)


def _inflate(file: BinaryIO, start: int) -> tuple[bytes, int]:
    file.seek(start)
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    content = bytearray()
    position = start
    while not decompressor.eof:
        compressed = file.read(_READ_BYTES)
        if not compressed:
            raise CorruptArchiveError(f"the member at byte {start} is cut off")
        position += len(compressed)
        try:
            content += decompressor.decompress(compressed)
        except zlib.error as error:
            raise CorruptArchiveError(
                f"no sound gzip member at byte {start}"
            ) from error
        if not _VERSION_PREFIX.startswith(content[: len(_VERSION_PREFIX)]):
            raise CorruptArchiveError(f"the member at byte {start} has no WARC header")
    return bytes(content), position - len(decompressor.unused_data)
