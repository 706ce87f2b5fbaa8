"""List and read the members of a ZIP or ZIP64 file using range reads, following the ZIP specification (APPNOTE)."""

import struct
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa

STORED, DEFLATED = 0, 8
GZIP_WBITS = 16 + zlib.MAX_WBITS

# Signature and fixed-size layout of each record type. Unused fields are skipped as padding.
_EOCD = b"PK\x05\x06", struct.Struct("<4x6xHLLH")
_ZIP64_EOCD_LOCATOR = b"PK\x06\x07", struct.Struct("<4x4xQ4x")
_ZIP64_EOCD = b"PK\x06\x06", struct.Struct("<4x28xQQQ")
_CENTRAL_HEADER = b"PK\x01\x02", struct.Struct("<4x4xHH8xLLHHH8xL")
_LOCAL_HEADER = b"PK\x03\x04", struct.Struct("<4x22xHH")

_MAX_COMMENT_BYTES = 0xFFFF
_ZIP64_SENTINEL = 0xFFFFFFFF
_ZIP64_EXTRA_FIELD_ID = 1
_ENCRYPTED, _UTF8_NAME = 1, 1 << 11
_CHUNK_BYTES = 2**20


class CorruptArchiveError(ValueError):
    """Raised when an archive or record is malformed."""


def read_range(file: pa.NativeFile, offset: int, length: int) -> bytes:
    """Read exactly `length` bytes starting at `offset`."""
    if min(offset, length) < 0 or offset + length > file.size():
        raise CorruptArchiveError(f"{length} bytes at {offset} lie outside the file")
    return file.read_at(length, offset)


def _unpack(
    record: tuple[bytes, struct.Struct], data: bytes, position: int = 0
) -> tuple[int, ...]:
    signature, layout = record
    if not data.startswith(signature, position) or position + layout.size > len(data):
        raise CorruptArchiveError(f"the ZIP record {signature!r} is missing")
    return layout.unpack_from(data, position)


def _read_record(
    record: tuple[bytes, struct.Struct], file: pa.NativeFile, offset: int
) -> tuple[int, ...]:
    return _unpack(record, read_range(file, offset, record[1].size))


def inflate(chunks: Iterable[bytes], wbits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated streams, yielding chunks of bounded size."""
    decompressor = zlib.decompressobj(wbits)
    for data in chunks:
        while data:
            yield decompressor.decompress(data, _CHUNK_BYTES)
            data = decompressor.unconsumed_tail
            if decompressor.eof:
                data = decompressor.unused_data
                decompressor = zlib.decompressobj(wbits)
    yield decompressor.flush()


@dataclass(frozen=True)
class Member:
    """A central directory entry. `size` is the compressed size in bytes."""

    name: str
    method: int
    size: int
    header_offset: int

    def data_offset(self, file: pa.NativeFile) -> int:
        """Return the offset of the member's data. Reads the local header, which can be longer than the central one."""
        return (
            self.header_offset
            + _LOCAL_HEADER[1].size
            + sum(_read_record(_LOCAL_HEADER, file, self.header_offset))
        )

    def content(self, file: pa.NativeFile) -> Iterator[bytes]:
        """Return the member's uncompressed content as an iterator of chunks."""
        if self.method not in (STORED, DEFLATED):
            raise CorruptArchiveError(
                f"{self.name} is compressed by the unknown method {self.method}"
            )
        start = self.data_offset(file)
        offsets = range(0, self.size, _CHUNK_BYTES)
        chunks = (
            read_range(file, start + offset, min(_CHUNK_BYTES, self.size - offset))
            for offset in offsets
        )
        return chunks if self.method == STORED else inflate(chunks, -zlib.MAX_WBITS)


def _find_directory(file: pa.NativeFile) -> tuple[int, ...]:
    """Return the central directory's entry count, size and offset."""
    signature, layout = _EOCD
    tail_size = min(
        file.size(), _ZIP64_EOCD_LOCATOR[1].size + layout.size + _MAX_COMMENT_BYTES
    )
    tail = read_range(file, file.size() - tail_size, tail_size)
    end = max(tail_size - layout.size + len(signature), 0)
    # The archive comment can also contain the signature. The real EOCD record's comment ends exactly at EOF.
    while (end := tail.rfind(signature, 0, end)) >= 0:
        *directory, comment_size = _unpack(_EOCD, tail, end)
        if end + layout.size + comment_size == tail_size:
            locator_offset = end - _ZIP64_EOCD_LOCATOR[1].size
            if locator_offset >= 0 and tail.startswith(
                _ZIP64_EOCD_LOCATOR[0], locator_offset
            ):
                return _read_record(
                    _ZIP64_EOCD,
                    file,
                    *_unpack(_ZIP64_EOCD_LOCATOR, tail, locator_offset),
                )
            return tuple(directory)
    raise CorruptArchiveError("the file has no ZIP directory")


def _apply_zip64_extra(values: list[int], extra: bytes) -> list[int]:
    """Replace overflowed size and offset fields with their 64-bit values from the ZIP64 extra field."""
    if not (count := values.count(_ZIP64_SENTINEL)):
        return values
    while len(extra) >= 4:
        field_id, size = struct.unpack_from("<HH", extra)
        if field_id == _ZIP64_EXTRA_FIELD_ID and 8 * count <= min(size, len(extra) - 4):
            zip64_values = iter(struct.unpack_from(f"<{count}Q", extra, 4))
            return [
                next(zip64_values) if value == _ZIP64_SENTINEL else value
                for value in values
            ]
        extra = extra[4 + size :]
    raise CorruptArchiveError("a ZIP64 extra field is missing")


def read_directory(file: pa.NativeFile) -> list[Member]:
    """List the members of an archive using two or three range reads near the end of the file."""
    num_entries, size, offset = _find_directory(file)
    directory = read_range(file, offset, size)
    members, position = [], 0
    for _ in range(num_entries):
        flags, method, compressed_size, uncompressed_size, *lengths, header_offset = (
            _unpack(_CENTRAL_HEADER, directory, position)
        )
        name_start = position + _CENTRAL_HEADER[1].size
        name_end = name_start + lengths[0]
        name = directory[name_start:name_end].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437", "replace"
        )
        if flags & _ENCRYPTED:
            raise CorruptArchiveError(f"{name} is encrypted")
        extra = directory[name_end : name_end + lengths[1]]
        _, compressed_size, header_offset = _apply_zip64_extra(
            [uncompressed_size, compressed_size, header_offset], extra
        )
        members.append(Member(name, method, compressed_size, header_offset))
        position = name_start + sum(lengths)
    return members
