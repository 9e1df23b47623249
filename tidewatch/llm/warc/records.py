"""Read and write individual WARC records, either uncompressed or as one gzip member per record."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Mapping
from dataclasses import dataclass
from io import SEEK_CUR, BytesIO
from typing import BinaryIO

PLAIN_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"

_VERSIONS = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
_LINE_END, _RECORD_END = b"\r\n", b"\r\n\r\n"
_GZIP_WBITS = 31
_READ_BYTES = 1 << 13


@dataclass(frozen=True)
class Record:
    """A WARC record: header fields keyed by lowercase name, and the content block."""

    fields: dict[str, str]
    block: bytes

    def http_message(self) -> tuple[dict[str, str], bytes]:
        """Return the HTTP headers and payload. A non-HTTP block is returned whole as the payload."""
        if self.fields.get("content-type", "").startswith("application/http"):
            message = BytesIO(self.block)
            message.readline()
            if (fields := _read_fields(message)) is not None:
                return fields, message.read()
        return {}, self.block


def compute_payload_digest(payload: bytes) -> str:
    """Return the payload digest in the conventional ``sha1:<base32>`` format."""
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def serialize_record(
    fields: Mapping[str, object], block: bytes, gzip_level: int | None
) -> bytes:
    """Serialize and optionally gzip a WARC record, omitting fields whose value is ``None``."""
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    record = b"".join(
        [
            _VERSIONS[-1],
            f"{header_lines}Content-Length: {len(block)}\r\n\r\n".encode(),
            block,
            _RECORD_END,
        ]
    )
    if gzip_level is None:
        return record
    compressor = zlib.compressobj(gzip_level, wbits=_GZIP_WBITS)
    return compressor.compress(record) + compressor.flush()


def successor(file: BinaryIO, offset: int, file_size: int, is_gzip: bool) -> int | None:
    """Return the offset of the next record, or ``None`` if no complete record starts at ``offset``."""
    file.seek(offset)
    if is_gzip:
        content = _decompress_gzip_member(file)
        is_record = content and successor(
            BytesIO(content), 0, len(content), False
        ) == len(content)
        return file.tell() if is_record else None
    length = (_read_header(file) or {}).get("content-length", "")
    if (
        not length.isdecimal()
        or len(length) > 20
        or file.tell() + int(length) > file_size
    ):
        return None
    file.seek(int(length), SEEK_CUR)
    return file.tell() if file.read(len(_RECORD_END)) == _RECORD_END else None


def read_record(file: BinaryIO, offset: int, is_gzip: bool) -> Record:
    """Read the record at ``offset``, which must be valid according to :func:`successor`."""
    file.seek(offset)
    source = BytesIO(_decompress_gzip_member(file)) if is_gzip else file
    fields = _read_header(source)
    return Record(fields, source.read(int(fields["content-length"])))


def _read_header(file: BinaryIO) -> dict[str, str] | None:
    return _read_fields(file) if file.read(len(_VERSIONS[0])) in _VERSIONS else None


def _read_fields(file: BinaryIO) -> dict[str, str] | None:
    """Parse ``Name: value`` lines up to the first blank line. An indented line continues the previous value."""
    fields, name = {}, None
    while (line := file.readline()) != _LINE_END:
        text = line.decode(errors="replace")
        if name is not None and text.startswith((" ", "\t")):
            fields[name] += " " + text.strip()
            continue
        name, colon, value = text.partition(":")
        if not colon:
            return None
        name = name.lower()
        fields[name] = value.strip()
    return fields


def _decompress_gzip_member(file: BinaryIO) -> bytes | None:
    """Decompress the gzip member at the current position and seek to its end; return ``None`` if it is invalid."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    chunks = []
    try:
        while not decompressor.eof and (compressed := file.read(_READ_BYTES)):
            chunks.append(decompressor.decompress(compressed))
    except zlib.error:
        return None
    file.seek(-len(decompressor.unused_data), SEEK_CUR)
    return b"".join(chunks) if decompressor.eof else None
