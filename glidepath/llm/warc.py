"""Parse and serialise WARC 1.1 records."""

import base64
import hashlib
import zlib
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

from glidepath.llm.zip_directory import GZIP_WBITS, CorruptArchiveError

_HEADER_TERMINATOR = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_MAX_HEADER_BYTES = 2**20
_SCAN_BYTES = 2**14


def compute_digest(payload: bytes) -> str:
    """Return the SHA-1 digest in uppercase base32, without an algorithm prefix."""
    return base64.b32encode(
        hashlib.sha1(payload, usedforsecurity=False).digest()
    ).decode()


def _parse_header(data: bytes | bytearray) -> tuple[dict[str, str], int, int]:
    """Return the header fields, keyed by lowercase name, and the start and end offsets of the content block."""
    header_end = data.find(_HEADER_TERMINATOR)
    if not data.startswith(b"WARC/") or header_end < 0:
        raise CorruptArchiveError("no WARC header starts here")
    unfolded = (
        data[:header_end]
        .decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    lines = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    fields = {name.lower(): value.strip() for name, _, value in lines}
    if not fields.get("content-length", "").isdecimal():
        raise CorruptArchiveError("the record has no length")
    block_start = header_end + len(_HEADER_TERMINATOR)
    return fields, block_start, block_start + int(fields["content-length"])


@dataclass(frozen=True)
class Record:
    """A WARC record's header fields and content block. Parsing lowercases the field names."""

    fields: Mapping[str, str]
    block: bytes

    @classmethod
    def parse(cls, raw: bytes) -> "Record":
        """Parse one record from uncompressed bytes or a gzip member."""
        data = zlib.decompress(raw, GZIP_WBITS) if raw.startswith(_GZIP_MAGIC) else raw
        fields, start, end = _parse_header(data)
        if end > len(data):
            raise CorruptArchiveError("the record is cut off")
        return cls(fields, data[start:end])

    def compressed(self, level: int) -> bytes:
        """Serialise the record as a standalone gzip member that can be read independently of other records."""
        lines = [
            "WARC/1.1",
            *map(": ".join, self.fields.items()),
            f"Content-Length: {len(self.block)}",
        ]
        return zlib.compress(
            _HEADER_TERMINATOR.join(["\r\n".join(lines).encode(), self.block, b""]),
            level,
            GZIP_WBITS,
        )

    def http_parts(self) -> tuple[str | None, bytes]:
        """Return the HTTP header (None if the block is not an HTTP message) and the raw, undecoded payload."""
        if not self.fields.get("content-type", "").startswith("application/http"):
            return None, self.block
        header, _, payload = self.block.partition(_HEADER_TERMINATOR)
        return header.decode("latin-1"), payload


def gzip_lengths(chunks: Iterable[bytes]) -> Iterator[int]:
    """Yield the compressed length of each record in a gzipped file that has no index."""
    decompressor = zlib.decompressobj(GZIP_WBITS)
    length = 0
    for data in (
        chunk[start : start + _SCAN_BYTES]
        for chunk in chunks
        for start in range(0, len(chunk), _SCAN_BYTES)
    ):
        while data:
            decompressor.decompress(data)
            length = length + len(data) - len(decompressor.unused_data)
            data = decompressor.unused_data
            if decompressor.eof:
                yield length
                decompressor = zlib.decompressobj(GZIP_WBITS)
                length = 0
    if length:
        raise CorruptArchiveError("the last record is cut off")


def plain_lengths(chunks: Iterable[bytes]) -> Iterator[int]:
    """Yield the length of each record in an uncompressed file that has no index."""
    buffer, bytes_to_skip = bytearray(), 0
    for chunk in chunks:
        buffer += chunk[bytes_to_skip:]
        bytes_to_skip = max(bytes_to_skip - len(chunk), 0)
        while _HEADER_TERMINATOR in buffer or len(buffer) > _MAX_HEADER_BYTES:
            yield (length := _parse_header(buffer)[2] + len(_HEADER_TERMINATOR))
            bytes_to_skip = max(length - len(buffer), 0)
            del buffer[:length]
    if buffer:
        raise CorruptArchiveError("the last record is cut off")
