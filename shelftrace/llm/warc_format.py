"""Serialize and parse individual WARC 1.1 records (ISO 28500)."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

# Custom header fields. The second holds a hex-encoded URL whose whitespace or control characters are header-unsafe.
PAGE_ID_FIELD = "WARC-Page-ID"
EXACT_URI_FIELD = "WARC-Target-URI-Hex"

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 31
_READ_BYTES = 16 << 10
_UNSAFE_URI_CHARS_RE = re.compile(r"[\x00-\x20\x7f]")


class WarcRecord(NamedTuple):
    """A WARC record and the byte range needed to read it from its file. A corrupt range has empty ``fields``."""

    offset: int
    length: int
    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block with any HTTP header stripped."""
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block

    @property
    def url(self) -> str | None:
        """The URL decoded from ``EXACT_URI_FIELD``, falling back to ``WARC-Target-URI`` if missing or invalid."""
        try:
            return bytes.fromhex(self.fields[EXACT_URI_FIELD.lower()]).decode()
        except (KeyError, ValueError):
            return self.fields.get("warc-target-uri")


def encode_header_uri(url: str | None) -> str | None:
    """Percent-encode whitespace and control characters so the URL stays on one header line."""
    return url and _UNSAFE_URI_CHARS_RE.sub(lambda match: f"%{ord(match[0]):02X}", url)


def build_http_header(content_length: int) -> bytes:
    return (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % content_length
    )


def build_gzip_record(fields: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialize a record as a standalone gzip member, omitting null fields."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
    return zlib.compress(
        b"".join((header, _BLANK_LINE, block, _BLANK_LINE)), level, _GZIP_WBITS
    )


def ensure_trailing_zero_byte(member: bytes) -> bytes:
    """Append an empty gzip member if needed so the last byte is zero. Members under 16 MiB already end in zero."""
    return member if member[-1] == 0 else member + zlib.compress(b"", wbits=_GZIP_WBITS)


def _parse_uncompressed_records(content: bytes) -> Iterator[WarcRecord]:
    position = 0
    while position < len(content):
        header_end = content.find(_BLANK_LINE, position)
        lines = (
            content[position : max(header_end, position)]
            .decode(errors="replace")
            .split("\r\n")
        )
        fields = {
            name.lower(): value.strip(" \t")
            for name, _, value in (line.partition(":") for line in lines[1:])
        }
        content_length = fields.get("content-length", "")
        end = (
            header_end + 4 + int(content_length)
            if content_length.isdecimal()
            else len(content)
        )
        if lines[0].startswith("WARC/") and content[end : end + 4] == _BLANK_LINE:
            record = WarcRecord(
                position, end + 4 - position, fields, content[header_end + 4 : end]
            )
        else:
            record = WarcRecord(
                position,
                _find_next_marker(content, b"WARC/1.", position) - position,
                {},
                b"",
            )
        yield record
        position += record.length


def _find_next_marker(content: bytes, marker: bytes, position: int) -> int:
    index = content.find(marker, position + 1)
    return index if index > 0 else len(content)


def _decompress_member(content: bytes, start: int) -> tuple[bytes, int]:
    """Decompress the gzip member at ``start`` and return its content and end offset."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    chunks = []
    end = start
    while not decompressor.eof:
        if end == len(content):
            raise zlib.error("the member is cut off")
        chunks.append(decompressor.decompress(content[end : end + _READ_BYTES]))
        end = min(end + _READ_BYTES, len(content))
    return b"".join(chunks), end - len(decompressor.unused_data)


def read_records(content: bytes, compressed: bool) -> Iterator[WarcRecord]:
    """Yield the records in a WARC file. After a corrupt byte range, parsing resumes at the next record marker."""
    if not compressed:
        yield from _parse_uncompressed_records(content)
        return
    position = 0
    while position < len(content):
        try:
            member, end = _decompress_member(content, position)
        except zlib.error:
            end = _find_next_marker(content, _GZIP_MAGIC, position)
            yield WarcRecord(position, end - position, {}, b"")
        else:
            yield from (
                record._replace(offset=position, length=end - position)
                for record in _parse_uncompressed_records(member)
            )
        position = end
