"""Zstandard framing for WARC archives: an optional dictionary in a skippable frame, then one frame per record."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import BinaryIO

import zstandard

# Magic numbers for a data frame (RFC 8878) and for the skippable frame that holds an archive's dictionary.
FRAME_MAGIC = (0xFD2FB528).to_bytes(4, "little")
DICTIONARY_MAGIC = (0x184D2A5D).to_bytes(4, "little")
# A zero-length skippable frame.
EMPTY_FRAME = (0x184D2A50).to_bytes(4, "little") + bytes(4)

DICTIONARY_BYTES = 32 * 2**10
MAX_RECORD_BYTES = 2**30

_RUN_BLOCK, _RESERVED_BLOCK = 1, 3
_READ_BYTES = 2**20


class CorruptArchiveError(ValueError):
    """Raised when data does not conform to the archive format."""


@dataclass(frozen=True)
class Frame:
    """A compressed data frame, or the error message (``fault``) if none could be read at ``offset``."""

    offset: int
    content: bytes = b""
    fault: str | None = None


def _read_exact(stream: BinaryIO, size: int) -> bytes:
    content = stream.read(size)
    if len(content) < size:
        raise CorruptArchiveError("the archive ends inside a frame")
    return content


def _read_skippable_content(stream: BinaryIO) -> bytes:
    size = int.from_bytes(_read_exact(stream, 4), "little")
    if size > MAX_RECORD_BYTES:
        raise CorruptArchiveError(f"a skippable frame claims {size} bytes")
    return _read_exact(stream, size)


def _read_frame(stream: BinaryIO) -> bytes | None:
    """Read one frame using its block headers, without decompressing it. Return ``None`` for a skippable frame."""
    magic = _read_exact(stream, 4)
    if magic[1:] == DICTIONARY_MAGIC[1:] and magic[0] >> 4 == DICTIONARY_MAGIC[0] >> 4:
        _read_skippable_content(stream)
        return None
    if magic != FRAME_MAGIC:
        raise CorruptArchiveError("no frame starts here")
    frame = bytearray(magic + _read_exact(stream, 1))
    has_checksum = bool(frame[4] & 0b100)
    frame += _read_exact(stream, zstandard.frame_header_size(frame) - len(frame))
    is_last = False
    while not is_last:
        frame += _read_exact(stream, 3)
        header = int.from_bytes(frame[-3:], "little")
        is_last = header & 1
        block_type = header >> 1 & 0b11
        block_size = header >> 3
        if block_type == _RESERVED_BLOCK or block_size > zstandard.BLOCKSIZE_MAX:
            raise CorruptArchiveError("a block header is invalid")
        frame += _read_exact(stream, 1 if block_type == _RUN_BLOCK else block_size)
    return bytes(frame + _read_exact(stream, 4 * has_checksum))


def _seek_next_frame(stream: BinaryIO, position: int) -> None:
    """Seek to the next data frame magic number at or after ``position``, or to EOF if there is none."""
    while True:
        stream.seek(position)
        chunk = stream.read(_READ_BYTES)
        if FRAME_MAGIC in chunk:
            stream.seek(position + chunk.index(FRAME_MAGIC))
        if FRAME_MAGIC in chunk or len(chunk) < _READ_BYTES:
            return
        position += len(chunk) - len(FRAME_MAGIC)


def iter_frames(stream: BinaryIO, start: int, end: int) -> Iterator[Frame]:
    """Yield the data frames that begin in ``[start, end)``. After corrupt data, resume at the next frame."""
    stream.seek(start)
    while (offset := stream.tell()) < end:
        try:
            if content := _read_frame(stream):
                yield Frame(offset, content)
        except CorruptArchiveError as exc:
            yield Frame(offset, fault=str(exc))
            _seek_next_frame(stream, offset + 1)


def decode(decoder: zstandard.ZstdDecompressor, frame: Frame) -> bytes:
    """Decompress one frame and verify its checksum."""
    if frame.fault:
        raise CorruptArchiveError(frame.fault)
    content = bytearray()
    try:
        for chunk in decoder.read_to_iter(frame.content):
            content += chunk
            if len(content) > MAX_RECORD_BYTES:
                raise CorruptArchiveError(
                    f"a frame holds more than {MAX_RECORD_BYTES} bytes"
                )
    except zstandard.ZstdError as exc:
        raise CorruptArchiveError(str(exc)) from exc
    return bytes(content)


def open_decoder(stream: BinaryIO) -> zstandard.ZstdDecompressor:
    """Create a decompressor for an archive, using the raw or compressed dictionary in its first frame if present."""
    stream.seek(0)
    if stream.read(4) != DICTIONARY_MAGIC:
        return zstandard.ZstdDecompressor()
    dictionary = _read_skippable_content(stream)
    if dictionary.startswith(FRAME_MAGIC):
        dictionary = decode(zstandard.ZstdDecompressor(), Frame(0, dictionary))
    try:
        return zstandard.ZstdDecompressor(
            dict_data=zstandard.ZstdCompressionDict(dictionary)
        )
    except zstandard.ZstdError as exc:
        raise CorruptArchiveError(f"the dictionary is unusable: {exc}") from exc


def open_encoder(
    samples: Sequence[bytes], level: int
) -> tuple[bytes, zstandard.ZstdCompressor]:
    """Return an archive's dictionary frame and compressor. With too few samples to train on, no dictionary is used."""
    try:
        dictionary = zstandard.train_dictionary(
            DICTIONARY_BYTES, list(samples), k=256, d=8, level=level
        )
    except zstandard.ZstdError:
        return b"", zstandard.ZstdCompressor(level, write_checksum=True)
    compressed_dict = zstandard.ZstdCompressor(level, write_checksum=True).compress(
        dictionary.as_bytes()
    )
    dictionary_frame = (
        DICTIONARY_MAGIC + len(compressed_dict).to_bytes(4, "little") + compressed_dict
    )
    return dictionary_frame, zstandard.ZstdCompressor(
        level, dictionary, write_checksum=True
    )
