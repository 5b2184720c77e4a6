"""WARC 1.1 record serialization and the ``.warc.zst`` format, with one Zstandard frame per record.

Each file starts with a skippable frame containing the dictionary shared by all later frames. This
allows random access to a record given only that frame and the record's offset, with a compression
ratio close to that of compressing the records together.
"""

import io
import struct
from collections.abc import Iterator, Mapping
from typing import BinaryIO

import zstandard

# Magic numbers for the skippable dictionary frame and for a compressed frame.
DICTIONARY_MAGIC = struct.pack("<I", 0x184D2A5D)
_FRAME_MAGIC = struct.pack("<I", 0xFD2FB528)
_BLANK_LINE = b"\r\n\r\n"
_BUFFER_BYTES = 1024**2
_READ_BYTES = 32 * 1024


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a complete WARC record, omitting headers whose value is None."""
    fields = {**headers, "Content-Length": len(block)}
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return b"".join(
        ["\r\n".join(["WARC/1.1", *lines]).encode(), _BLANK_LINE, block, _BLANK_LINE]
    )


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a complete WARC record into its headers (with lowercase names) and content block."""
    raw_headers, _, body = record.partition(_BLANK_LINE)
    version, *lines = raw_headers.decode().split("\r\n")
    fields = (line.partition(":") for line in lines)
    headers = {name.lower(): value.strip(" \t") for name, _, value in fields}
    length = int(headers.get("content-length", 0))
    if not version.startswith("WARC/") or body[length:] != _BLANK_LINE:
        raise ValueError(f"Not one whole WARC record: {record[:80]!r}")
    return headers, body[:length]


def parse_archive(archive: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each parsed record in an archive, holding only one in memory at a time."""
    decompressor = create_decompressor(archive)
    stream = io.BufferedReader(archive, _BUFFER_BYTES)
    pending_bytes = b""
    while pending_bytes or stream.peek(1):
        frame_decoder = decompressor.decompressobj()
        chunks = []
        while not frame_decoder.eof:
            pending_bytes = pending_bytes or stream.read(_READ_BYTES)
            if not pending_bytes:
                raise ValueError("The archive ends in the middle of a record")
            chunks.append(frame_decoder.decompress(pending_bytes))
            pending_bytes = frame_decoder.unused_data
        yield parse_record(b"".join(chunks))


def format_http_headers(content_length: int) -> bytes:
    """Build the HTTP status line and response headers for an HTML payload."""
    lines = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    return f"{lines}Content-Length: {content_length}".encode() + _BLANK_LINE


def extract_payload(headers: Mapping[str, str], block: bytes) -> bytes:
    """Return a record's content block with any HTTP headers stripped."""
    is_http = headers.get("content-type", "").startswith("application/http")
    return block.partition(_BLANK_LINE)[2] if is_http else block


def build_dictionary_frame(dictionary: bytes) -> bytes:
    """Return the leading frame with the compressed dictionary, or empty bytes if there is none."""
    compressed = zstandard.compress(dictionary)
    return (
        DICTIONARY_MAGIC + struct.pack("<I", len(compressed)) + compressed
        if dictionary
        else b""
    )


def create_compressor(dictionary: bytes, level: int) -> zstandard.ZstdCompressor:
    """Create a compressor whose frames include the content size, checksum and dictionary id."""
    compression_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(level, compression_dict, write_checksum=True)


def create_decompressor(archive: BinaryIO) -> zstandard.ZstdDecompressor:
    """Create a decompressor using the archive's dictionary, if it has one.

    Leaves ``archive`` positioned at its first record.
    """
    if archive.read(len(DICTIONARY_MAGIC)) != DICTIONARY_MAGIC:
        archive.seek(0)
        return zstandard.ZstdDecompressor()
    dictionary = archive.read(*struct.unpack("<I", archive.read(4)))
    if dictionary.startswith(_FRAME_MAGIC):
        dictionary = zstandard.decompress(dictionary)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
