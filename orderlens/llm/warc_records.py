"""Streaming reads and writes of individual WARC records (ISO 28500), without copying or buffering whole payloads."""

import base64
import hashlib
import zlib
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import chain
from typing import BinaryIO, NamedTuple

_LINE_END = b"\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_LEVEL = 3
_WRITE_BYTES = 1 << 20

# A header block longer than this means that the stream is not at a record boundary.
_MAX_HEADER_BYTES = 16 << 20


class Chunk(NamedTuple):
    """A chunk of a record's payload, with the cumulative payload size and SHA-1 up to the end of the chunk.

    The first chunk also has the ``preamble``: all bytes of the record that precede its payload.
    """

    record_no: int
    headers: Mapping[str, str]
    http_head: str | None
    preamble: bytes | None
    chunk_no: int
    is_last: bool
    data: bytes
    bytes_so_far: int
    digest_so_far: str


def base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def write_record(
    archive: BinaryIO,
    headers: Mapping[str, object],
    block: Sequence[bytes | memoryview],
) -> None:
    """Append a record as a separate gzip member. ``block`` holds its content in parts; null headers are omitted."""
    fields = {**headers, "Content-Length": sum(map(len, block))}
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
        "",
        "",
    ]
    write_parts(archive, ["\r\n".join(lines).encode(), *block])


def write_parts(archive: BinaryIO, parts: Iterable[bytes | memoryview]) -> None:
    """Append a record whose headers and content are given as consecutive parts."""
    compressor = zlib.compressobj(_GZIP_LEVEL, wbits=_GZIP_WBITS)
    for part in chain(parts, [2 * _LINE_END]):
        for start in range(0, len(part), _WRITE_BYTES):
            if compressed := compressor.compress(part[start : start + _WRITE_BYTES]):
                archive.write(compressed)
    archive.write(compressor.flush())


def read_chunks(archive: BinaryIO, chunk_bytes: int) -> Iterator[Chunk]:
    """Yield each record of an uncompressed stream as one or more chunks. Raises ``ValueError`` on a corrupt record.

    Header names are lowercased. For an HTTP message, the payload is the raw message body.
    """
    record_no = 0
    while version := archive.readline(_MAX_HEADER_BYTES):
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"record {record_no} does not begin with a WARC version")
        preamble = version + _read_header_block(archive, _MAX_HEADER_BYTES)
        headers = _fields(preamble)
        if not headers.get("content-length", "").isdecimal():
            raise ValueError(f"record {record_no} has no valid Content-Length")
        payload_size = int(headers["content-length"])
        http_head = None
        if headers.get("content-type", "").lower().startswith("application/http"):
            head = _read_header_block(archive, min(payload_size, _MAX_HEADER_BYTES))
            payload_size = payload_size - len(head)
            http_head = head.decode("latin-1").rstrip()
            preamble = preamble + head

        digest = hashlib.sha1(usedforsecurity=False)
        for chunk_no, start in enumerate(range(0, max(payload_size, 1), chunk_bytes)):
            end = min(start + chunk_bytes, payload_size)
            data = archive.read(end - start)
            if len(data) < end - start or (
                end == payload_size and archive.readline(2) not in (_LINE_END, b"\n")
            ):
                raise ValueError(
                    f"record {record_no} does not end where its Content-Length says"
                )
            digest.update(data)
            metadata = (headers, http_head, None if chunk_no else preamble)
            yield Chunk(
                record_no,
                *metadata,
                chunk_no,
                end == payload_size,
                data,
                end,
                base32(digest.digest()),
            )
        record_no += 1


def _read_header_block(archive: BinaryIO, max_bytes: int) -> bytes:
    """Read lines up to and including the first blank line, limited to ``max_bytes``."""
    lines = []
    while line := archive.readline(max_bytes):
        lines.append(line)
        max_bytes -= len(line)
        if line in (_LINE_END, b"\n"):
            break
    return b"".join(lines)


def _fields(header_block: bytes) -> dict[str, str]:
    """Parse header fields, unfolding continuation lines. For duplicate names, the last value is kept."""
    text = (
        header_block.decode(errors="replace")
        .replace("\r\n", "\n")
        .replace("\n ", " ")
        .replace("\n\t", " ")
    )
    fields = (line.partition(":") for line in text.split("\n"))
    return {
        name.strip().lower(): value.strip() for name, colon, value in fields if colon
    }
