"""Encode and sequentially read WARC records (ISO 28500), stored as one gzip member per record."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_GZIP_WBITS = zlib.MAX_WBITS | 16
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 1 << 15
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class Record(NamedTuple):
    """A record whose gzip member starts at ``offset``. Header names are lowercase; ``fault`` is None if it is valid."""

    offset: int
    headers: dict[str, str]
    payload: bytes | None
    fault: str | None


def digest(content: bytes) -> str:
    """Return the SHA-1 digest of ``content`` in WARC header format, ``sha1:<base32>``."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def encode_gzip_member(
    headers: Mapping[str, object], block: bytes, compression_level: int
) -> bytes:
    """Encode one WARC record as a gzip member, omitting headers whose value is None."""
    fields = {
        **headers,
        "WARC-Block-Digest": digest(block),
        "Content-Length": len(block),
    }
    raw_header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return zlib.compress(
        b"".join([raw_header.encode(), _BLANK_LINE, block, _BLANK_LINE]),
        compression_level,
        _GZIP_WBITS,
    )


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Stream records from a seekable archive one at a time, continuing past corrupt gzip members."""
    for offset, content in _iter_gzip_members(stream):
        if content is None:
            yield Record(offset, {}, None, "damaged gzip member")
        elif content:
            yield _parse_record(offset, content)


def _iter_gzip_members(stream: BinaryIO) -> Iterator[tuple[int, bytes | None]]:
    pending = b""
    while pending := pending or stream.read(_READ_BYTES):
        offset = stream.tell() - len(pending)
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        parts = []
        try:
            while pending and not decompressor.eof:
                parts.append(decompressor.decompress(pending))
                pending = (
                    decompressor.unused_data
                    if decompressor.eof
                    else stream.read(_READ_BYTES)
                )
        except zlib.error:
            parts.clear()
        yield offset, b"".join(parts) if decompressor.eof else None
        if not decompressor.eof:
            pending = _seek_next_member(stream, offset + 1)


def _seek_next_member(stream: BinaryIO, position: int) -> bytes:
    """Scan for the next gzip header and return the buffered bytes starting at it, or empty bytes at EOF."""
    stream.seek(position)
    buffer = b""
    while chunk := stream.read(_READ_BYTES):
        buffer = buffer[1 - len(_GZIP_MAGIC) :] + chunk
        if _GZIP_MAGIC in buffer:
            return buffer[buffer.index(_GZIP_MAGIC) :]
    return b""


def _parse_record(offset: int, content: bytes) -> Record:
    raw_header, _, body = content.partition(_BLANK_LINE)
    version, *lines = (
        raw_header.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")
    )
    if not version.startswith("WARC/"):
        return Record(offset, {}, None, "not a WARC record")
    headers = {
        name.strip().lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = headers.get("content-length", "")
    if not (
        length.isdecimal() and len(length) < 20 and body[int(length) :] == _BLANK_LINE
    ):
        return Record(offset, headers, None, "wrong content length")
    block = body[: int(length)]
    is_http = headers.get("content-type", "").startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    if not _digest_matches(headers.get("warc-block-digest"), block):
        return Record(offset, headers, payload, "wrong block digest")
    # A revisit record's payload digest refers to a payload stored in another record.
    if headers.get("warc-type") != "revisit" and not _digest_matches(
        headers.get("warc-payload-digest"), payload
    ):
        return Record(offset, headers, payload, "wrong payload digest")
    return Record(offset, headers, payload, None)


def _digest_matches(digest_header: str | None, content: bytes) -> bool:
    """Check ``content`` against a base32 or hex digest. A missing digest or unknown algorithm counts as a match."""
    algorithm, _, expected = (digest_header or "").lower().partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return True
    actual = hashlib.new(algorithm, content).digest()
    return expected.rstrip("=") in (
        base64.b32encode(actual).decode().lower().rstrip("="),
        actual.hex(),
    )
