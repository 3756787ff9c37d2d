"""Serialize and parse WARC 1.1 records (ISO 28500)."""

import zlib
from base64 import b32encode
from collections.abc import Iterator, Mapping
from hashlib import sha1
from typing import BinaryIO, NamedTuple

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
END_OF_RECORD = b"\r\n\r\n"

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_COPY_BYTES = 1 << 20
_MAX_HEADER_BYTES = 16 << 20


class WarcError(ValueError):
    """Raised when an archive is truncated or malformed."""


class Header(NamedTuple):
    """A record header: its raw bytes and its parsed fields, keyed by lowercase name."""

    raw: bytes
    fields: dict[str, str]

    @property
    def block_bytes(self) -> int:
        """The length in bytes of the content block that follows the header."""
        return int(self.fields["content-length"])


def payload_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 of a payload, the conventional WARC digest format."""
    return b32encode(sha1(payload).digest()).decode()


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a complete record. Fields set to None are omitted; values must not contain line breaks."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return (
        "\r\n".join(
            ["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]
        ).encode()
        + block
        + END_OF_RECORD
    )


def parse_fields(lines: list[bytes]) -> dict[str, str]:
    """Parse WARC or HTTP header lines into fields, treating indented lines as continuations."""
    fields, name = {}, ""
    for line in (raw.decode(errors="replace") for raw in lines):
        if line[:1] in (" ", "\t") and name:
            fields[name] += f" {line.strip()}"
        elif ":" in line:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            fields[name] = value.strip()
    return fields


def read_header(stream: BinaryIO) -> Header | None:
    """Read the next record header, leaving the stream at its content block. Return None at EOF."""
    while (line := stream.readline(_MAX_HEADER_BYTES)).isspace():
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise WarcError(f"Expected a record but found {line[:40]!r}")
    lines, remaining = [line], _MAX_HEADER_BYTES
    while line not in (b"\r\n", b"\n"):
        line = stream.readline(remaining := remaining - len(line))
        if not line:
            raise WarcError("A record's header doesn't end")
        lines.append(line)
    header = Header(b"".join(lines), parse_fields(lines[1:]))
    if not header.fields.get("content-length", "").isdecimal():
        raise WarcError("A record has no valid Content-Length")
    return header


def rewrite_as_members(
    source: BinaryIO, target: BinaryIO, level: int
) -> Iterator[tuple[Header, int]]:
    """Write each record of an uncompressed stream as a separate gzip member, yielding its header and compressed size.

    Content blocks are streamed in chunks, so a record may be larger than memory.
    """
    while header := read_header(source):
        compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
        written = target.write(compressor.compress(header.raw))
        remaining = header.block_bytes
        while remaining:
            chunk = source.read(min(remaining, _COPY_BYTES))
            if not chunk:
                raise WarcError("A record's block is cut short")
            written += target.write(compressor.compress(chunk))
            remaining -= len(chunk)
        yield header, written + target.write(
            compressor.compress(END_OF_RECORD) + compressor.flush()
        )
