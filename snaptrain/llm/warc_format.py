"""Encode and decode WARC records (ISO 28500) in Zstandard frames, per the `.warc.zst` spec.

An archive may start with a skippable frame that holds a dictionary. Each record is then one frame
compressed with that dictionary. Other skippable frames between records are ignored.
"""

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

import zstandard

# Zstandard frame magic numbers and WARC format constants.
_DATA_FRAME_MAGIC = 0xFD2FB528
_SKIPPABLE_FRAME_MAGICS = range(0x184D2A50, 0x184D2A60)
_DICTIONARY_FRAME_MAGIC = 0x184D2A5D
_VERSIONS = ("WARC/1.0", "WARC/1.1")
_MANDATORY_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_BLANK_LINE = b"\r\n\r\n"

EMPTY_FRAME = struct.pack("<II", _SKIPPABLE_FRAME_MAGICS[0], 0)

_RUN_LENGTH_BLOCK = 1
_CHUNK_BYTES = 1 << 16
_FRAME_START = re.compile(
    b"|".join(
        re.escape(struct.pack("<I", magic))
        for magic in (_DATA_FRAME_MAGIC, _DICTIONARY_FRAME_MAGIC)
    )
)
_HEADER_FOLD = re.compile(r"\r\n[ \t]+")
_HTTP_LENGTH = re.compile(rb"\r\ncontent-length:[ \t]*([0-9]{1,18})\b", re.IGNORECASE)


class CorruptArchiveError(ValueError):
    """Raised when archive data does not conform to the WARC or Zstandard format."""


class Record(NamedTuple):
    """The record decoded from the frame at `offset`, or the `error` that prevented decoding it.

    Header names are lowercased. The payload of an HTTP message is its body. A revisit record has no
    payload, but carries the digest of the referenced one, and its size if the HTTP headers give it.
    """

    offset: int
    headers: dict[str, str] | None = None
    payload: bytes | None = None
    payload_bytes: int | None = None
    payload_digest: str | None = None
    error: str | None = None


def compute_digest(content: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest used in WARC headers."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def format_record(headers: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialise a record, omitting `headers` set to None and adding the length of `block`."""
    lines = (
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    header = f"{_VERSIONS[-1]}\r\n{''.join(lines)}Content-Length: {len(block)}"
    return b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE])


def start_archive(
    samples: list[bytes], dictionary_bytes: int, level: int
) -> tuple[bytes, zstandard.ZstdCompressor]:
    """Train a dictionary on `samples` and return its leading frame and a compressor that uses it.

    If there are too few samples to train on, the archive has no dictionary frame.
    """
    try:
        dictionary = zstandard.train_dictionary(
            dictionary_bytes, samples, k=256, d=8, level=level
        )
    except zstandard.ZstdError:
        return b"", zstandard.ZstdCompressor(level, write_checksum=True)
    compressed = zstandard.compress(dictionary.as_bytes())
    frame = struct.pack("<II", _DICTIONARY_FRAME_MAGIC, len(compressed)) + compressed
    return frame, zstandard.ZstdCompressor(level, dictionary, write_checksum=True)


def read_records(stream: BinaryIO, max_record_bytes: int) -> Iterator[Record]:
    """Yield every record of a seekable archive, holding one in memory at a time.

    A corrupt or oversized record is reported as an error and reading continues. If frame boundaries
    are lost, a single error covers all bytes until the reader resynchronises on a frame.
    """
    decompressor = zstandard.ZstdDecompressor()
    is_resyncing = False
    while magic := stream.read(4):
        offset = stream.tell() - len(magic)
        frame_type = int.from_bytes(magic, "little")
        frame = None
        try:
            frame = _read_frame(stream, magic, max_record_bytes)
            if frame_type == _DATA_FRAME_MAGIC:
                yield _decode_record(frame, offset, decompressor, max_record_bytes)
            elif frame_type == _DICTIONARY_FRAME_MAGIC:
                decompressor = _build_dictionary_decompressor(frame, max_record_bytes)
            is_resyncing = False
        except (CorruptArchiveError, zstandard.ZstdError) as error:
            is_complete_frame = frame is not None and _is_at_frame_boundary(stream)
            if is_complete_frame or not is_resyncing:
                yield Record(offset, error=str(error))
            if is_resyncing := not is_complete_frame:
                _seek_frame(stream, offset + 1)


def _is_at_frame_boundary(stream: BinaryIO) -> bool:
    magic = stream.read(4)
    stream.seek(stream.tell() - len(magic))
    frame_type = int.from_bytes(magic, "little")
    return (
        not magic
        or frame_type == _DATA_FRAME_MAGIC
        or frame_type in _SKIPPABLE_FRAME_MAGICS
    )


def _seek_frame(stream: BinaryIO, start: int) -> None:
    """Seek to the first record or dictionary magic number at or after `start`, or to EOF."""
    stream.seek(start)
    window = b""
    while chunk := stream.read(_CHUNK_BYTES):
        window = window[-3:] + chunk
        if match := _FRAME_START.search(window):
            stream.seek(stream.tell() - len(window) + match.start())
            return


def _read_exact(stream: BinaryIO, size: int) -> bytes:
    if len(content := stream.read(size)) < size:
        raise CorruptArchiveError("a frame reaches past the end of the archive")
    return content


def _check_size(size: int, limit: int) -> None:
    if size > limit:
        raise CorruptArchiveError(f"a frame holds more than {limit} bytes")


def _read_frame(stream: BinaryIO, magic: bytes, limit: int) -> bytearray:
    """Consume the rest of a frame and return the frame, truncated once it exceeds `limit`."""
    frame = bytearray(magic)
    for chunk in _iter_frame_chunks(stream, magic):
        if len(frame) <= limit:
            frame += chunk
    return frame


def _iter_frame_chunks(stream: BinaryIO, magic: bytes) -> Iterator[bytes]:
    """Yield the rest of a frame using its declared lengths, even if its content is corrupt."""
    frame_type = int.from_bytes(magic, "little")
    if frame_type in _SKIPPABLE_FRAME_MAGICS:
        yield (size_field := _read_exact(stream, 4))
        for remaining in range(int.from_bytes(size_field, "little"), 0, -_CHUNK_BYTES):
            yield _read_exact(stream, min(remaining, _CHUNK_BYTES))
    elif frame_type == _DATA_FRAME_MAGIC:
        yield (descriptor := _read_exact(stream, 1))
        yield _read_exact(stream, zstandard.frame_header_size(magic + descriptor) - 5)
        has_checksum = descriptor[0] & 0b100
        is_last = False
        while not is_last:
            yield (header := _read_exact(stream, 3))
            fields = int.from_bytes(header, "little")
            is_last = fields & 1
            block_type = fields >> 1 & 3
            size = fields >> 3
            yield _read_exact(stream, 1 if block_type == _RUN_LENGTH_BLOCK else size)
        yield _read_exact(stream, 4 if has_checksum else 0)
    else:
        raise CorruptArchiveError("no Zstandard frame starts here")


def _decompress(
    frame: bytes, decompressor: zstandard.ZstdDecompressor, limit: int
) -> bytes:
    _check_size(max(len(frame), zstandard.frame_content_size(frame)), limit)
    return decompressor.decompress(frame, max_output_size=limit)


def _build_dictionary_decompressor(
    frame: bytes, limit: int
) -> zstandard.ZstdDecompressor:
    _check_size(len(frame), limit)
    content = bytes(frame[len(EMPTY_FRAME) :])
    if int.from_bytes(content[:4], "little") == _DATA_FRAME_MAGIC:
        content = _decompress(content, zstandard.ZstdDecompressor(), limit)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(content))


def _decode_record(
    frame: bytes, offset: int, decompressor: zstandard.ZstdDecompressor, limit: int
) -> Record:
    headers, block = _split_record(_decompress(frame, decompressor, limit))
    if "warc-block-digest" in headers:
        _verify_digest(block, headers["warc-block-digest"])
    http_header, payload = b"", block
    if headers.get("content-type", "").lower().startswith("application/http"):
        http_header, _, payload = block.partition(_BLANK_LINE)
    digest_header = headers.get("warc-payload-digest", "")
    if headers["warc-type"] != "revisit":
        return Record(
            offset,
            headers,
            payload,
            len(payload),
            _verify_digest(payload, digest_header),
        )
    size_match = _HTTP_LENGTH.search(http_header)
    return Record(
        offset,
        headers,
        None,
        size_match and int(size_match[1]),
        _parse_digest_header(digest_header),
    )


def _split_record(record: bytes) -> tuple[dict[str, str], bytes]:
    raw_header, _, rest = record.partition(_BLANK_LINE)
    version, *lines = _HEADER_FOLD.sub(" ", raw_header.decode(errors="replace")).split(
        "\r\n"
    )
    if version not in _VERSIONS:
        raise CorruptArchiveError("the frame does not start with a WARC version")
    headers = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if not (name and colon):
            raise CorruptArchiveError("a header line has no name")
        headers.setdefault(name.lower(), value.strip(" \t"))
    if missing := [name for name in _MANDATORY_HEADERS if not headers.get(name)]:
        raise CorruptArchiveError(f"the record lacks {', '.join(missing)}")
    block = rest.removesuffix(_BLANK_LINE)
    if len(block) == len(rest) or headers["content-length"].lstrip("0") != str(
        len(block) or ""
    ):
        raise CorruptArchiveError(
            "the frame is not one record of the stated Content-Length"
        )
    return headers, block


def _parse_digest_header(header: str) -> str | None:
    """Return a header's SHA-1 as Base32 (some crawlers write hex), or None for other algorithms."""
    algorithm, _, value = header.upper().partition(":")
    if algorithm not in ("SHA1", "SHA-1"):
        return None
    is_hex = re.fullmatch("[0-9A-F]{40}", value)
    return base64.b32encode(bytes.fromhex(value)).decode() if is_hex else value


def _verify_digest(content: bytes, header: str) -> str:
    digest = compute_digest(content)
    if _parse_digest_header(header) not in (None, digest):
        raise CorruptArchiveError("the content does not have the stated digest")
    return digest
