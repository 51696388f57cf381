"""Encode and parse WARC 1.1 records, with one gzip member per record."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

MAX_HEADER_BYTES = 16 << 20
MAX_BLOCK_BYTES = 1 << 30

_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_COMPRESSION_LEVEL = 3
_CHUNK_BYTES = 1 << 15


class WarcError(ValueError):
    """Raised when an archive is truncated, is malformed, or fails digest verification."""


class Record(NamedTuple):
    """A WARC record, with lowercase field names and the file offset of its gzip member."""

    offset: int
    fields: dict[str, str]
    block: bytes

    def message(self) -> tuple[dict[str, str], bytes]:
        """Return the HTTP headers and payload. For non-HTTP records, the whole block is the payload."""
        if not self.fields.get("content-type", "").startswith("application/http"):
            return {}, self.block
        header, _, payload = self.block.partition(_BLANK_LINE)
        return _parse_fields(header), payload


def labelled_digest(sha1: bytes) -> str:
    return "sha1:" + base64.b32encode(sha1).decode()


def encode_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Encode a record as a gzip member, omitting null fields and adding the block's digest and length."""
    all_fields = {
        **fields,
        "WARC-Block-Digest": labelled_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(
            f"{name}: {value}"
            for name, value in all_fields.items()
            if value is not None
        ),
    ]
    return zlib.compress(
        "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE,
        _COMPRESSION_LEVEL,
        _GZIP_WBITS,
    )


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Stream and verify an archive's records in order, keeping one in memory at a time."""
    reader = _GzipMemberReader(stream)
    while reader.advance():
        offset = reader.offset
        try:
            record = Record(offset, *_read_frame(reader))
            _verify_digests(record)
        except (zlib.error, WarcError) as error:
            raise WarcError(f"record at byte {offset}: {error}") from error
        yield record


class _GzipMemberReader:
    """Decompresses consecutive gzip members one chunk at a time."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._pending = b""
        self._consumed = 0
        self._inflater = zlib.decompressobj(_GZIP_WBITS)

    @property
    def offset(self) -> int:
        return self._consumed - len(self._pending)

    def advance(self) -> bool:
        """Start the next member; return False at the end of the stream."""
        self._inflater = zlib.decompressobj(_GZIP_WBITS)
        return self._fill()

    def read(self) -> bytes:
        """Return the next decompressed chunk of the current member, or empty bytes at its end."""
        while not self._inflater.eof:
            if not self._fill():
                raise WarcError("the file ends inside a gzip member")
            data = self._inflater.decompress(self._pending, _CHUNK_BYTES)
            self._pending = (
                self._inflater.unused_data
                if self._inflater.eof
                else self._inflater.unconsumed_tail
            )
            if data:
                return data
        return b""

    def _fill(self) -> bool:
        if not self._pending:
            self._pending = self._stream.read(_CHUNK_BYTES)
            self._consumed += len(self._pending)
        return bool(self._pending)


def _read_frame(reader: _GzipMemberReader) -> tuple[dict[str, str], bytes]:
    """Read the current member's header fields and the ``Content-Length`` bytes that follow them."""
    buffer = bytearray()
    while (header_end := buffer.find(_BLANK_LINE)) < 0:
        chunk = reader.read()
        if not chunk or len(buffer) > MAX_HEADER_BYTES:
            raise WarcError("the header does not end")
        buffer += chunk
    if not buffer.startswith(b"WARC/1."):
        raise WarcError("no WARC version line")
    fields = _parse_fields(buffer[:header_end])
    declared_length = fields.get("content-length", "")
    if not declared_length.isdecimal() or int(declared_length) > MAX_BLOCK_BYTES:
        raise WarcError(f"unusable Content-Length {declared_length!r}")

    del buffer[: header_end + len(_BLANK_LINE)]
    length = int(declared_length)
    while len(buffer) <= length + len(_BLANK_LINE) and (chunk := reader.read()):
        buffer += chunk
    if buffer[length:] != _BLANK_LINE:
        raise WarcError("the gzip member does not end where Content-Length says")
    return fields, bytes(memoryview(buffer)[:length])


def _parse_fields(header: bytes | bytearray) -> dict[str, str]:
    """Parse the header fields after the first line, unfolding continuation lines that start with whitespace."""
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    pairs = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.lower(): value.strip(" \t") for name, _, value in pairs}


def _verify_digests(record: Record) -> None:
    content_by_field = {"warc-block-digest": record.block}
    # Skip the payload digest for revisit and truncated records: it covers bytes that they do not contain.
    if (
        record.fields.get("warc-type") != "revisit"
        and "warc-truncated" not in record.fields
    ):
        content_by_field["warc-payload-digest"] = record.message()[1]
    for field, content in content_by_field.items():
        if field not in record.fields:
            continue
        algorithm, _, expected = (
            record.fields[field].lower().replace("-", "").partition(":")
        )
        if algorithm not in ("md5", "sha1", "sha256", "sha512"):
            raise WarcError(f"unknown algorithm in {field}")
        actual = hashlib.new(algorithm, content).digest()
        if expected.rstrip("=") not in (
            base64.b32encode(actual).decode().lower().rstrip("="),
            actual.hex(),
        ):
            raise WarcError(f"{field} does not match")
