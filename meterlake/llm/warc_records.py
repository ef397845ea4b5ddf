"""Encode WARC 1.1 records as individual gzip members and read them from a byte range of a file."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

GZIP_MAGIC = b"\x1f\x8b\x08"
READ_BYTES = 8 << 10
# Maximum size of a stored (uncompressed) deflate block. A nested archive can appear verbatim in such a block,
# where its members look like top-level records. Only top-level members can form a longer contiguous sequence.
MAX_STORED_BYTES = 65_535

_GZIP_WBITS = zlib.MAX_WBITS | 16
_BLANK_LINE = b"\r\n\r\n"
_VERSION_PREFIX = b"WARC/"


class DamagedArchiveError(ValueError):
    """Raised when archive bytes cannot be decoded as a valid WARC record."""


class Record(NamedTuple):
    """A WARC record whose gzip member spans the byte range `[offset, end)`. Header names are lowercase."""

    offset: int
    end: int
    headers: dict[str, str]
    block: bytes

    def payload(self) -> bytes:
        """Return the content block with any HTTP headers stripped."""
        is_http = self.headers.get("content-type", "").startswith("application/http")
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block


def payload_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest, without the `sha1:` prefix."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_record(headers: Mapping[str, object], block: bytes, level: int = 6) -> bytes:
    """Encode a record as a single gzip member, omitting headers whose value is None."""
    fields = (
        f"{name}: {value}" for name, value in headers.items() if value is not None
    )
    header_bytes = "\r\n".join(
        ["WARC/1.1", *fields, f"Content-Length: {len(block)}"]
    ).encode()
    return zlib.compress(
        header_bytes + _BLANK_LINE + block + _BLANK_LINE, level, _GZIP_WBITS
    )


def records_in_range(
    file: BinaryIO, file_size: int, start: int, end: int
) -> Iterator[Record]:
    """Yield the records whose gzip members start in `[start, end)`, reading past `end` if needed.

    Before finishing, run the same boundary check that the next range uses to find its first record.
    This raises an error on corruption that the next range would otherwise silently skip.
    """
    candidates = (
        offset
        for offset in _find_magic_offsets(file, start, end)
        if _is_boundary(file, file_size, offset)
    )
    offset = next(candidates, None) if start else 0
    if offset is None:
        return
    while offset < min(end, file_size):
        record = _read_member(file, offset)
        yield record
        offset = record.end
    _read_ahead(file, file_size, offset)


def _find_magic_offsets(file: BinaryIO, start: int, end: int) -> Iterator[int]:
    for chunk_start in range(start, end, READ_BYTES):
        file.seek(chunk_start)
        chunk = file.read(min(READ_BYTES, end - chunk_start) + len(GZIP_MAGIC) - 1)
        match_index = -1
        while (match_index := chunk.find(GZIP_MAGIC, match_index + 1)) >= 0:
            yield chunk_start + match_index


def _is_boundary(file: BinaryIO, file_size: int, offset: int) -> bool:
    try:
        _read_ahead(file, file_size, offset)
    except DamagedArchiveError:
        return False
    return True


def _read_ahead(file: BinaryIO, file_size: int, offset: int) -> None:
    limit = min(file_size, offset + MAX_STORED_BYTES + 1)
    while offset < limit:
        offset = _read_member(file, offset).end


def _read_member(file: BinaryIO, offset: int) -> Record:
    file.seek(offset)
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    content = bytearray()
    end = offset
    try:
        while not decompressor.eof and _VERSION_PREFIX.startswith(
            content[: len(_VERSION_PREFIX)]
        ):
            if not (chunk := file.read(READ_BYTES)):
                raise DamagedArchiveError(f"the member at byte {offset} is cut off")
            content += decompressor.decompress(chunk)
            end += len(chunk) - len(decompressor.unused_data)
    except zlib.error as error:
        raise DamagedArchiveError(
            f"there is no sound gzip member at byte {offset}"
        ) from error

    header_bytes, _, body = bytes(content).partition(_BLANK_LINE)
    unfolded_headers = (
        header_bytes.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded_headers.split("\r\n")[1:])
    headers = {name.lower(): value.strip() for name, _, value in fields}
    length = headers.get("content-length", "")
    if not (
        header_bytes.startswith(_VERSION_PREFIX)
        and length.isdecimal()
        and body[int(length) :] == _BLANK_LINE
    ):
        raise DamagedArchiveError(f"the member at byte {offset} is not one WARC record")
    return Record(offset, end, headers, body[: int(length)])
