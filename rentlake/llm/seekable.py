"""Reader and writer for the Zstandard seekable format: independent frames, then a seek table of sizes and checksums.

The seek table lets a reader locate and decompress a single frame. Both the table and the writer's metadata just before
it are skippable frames, so a standard decompressor reads the file as the concatenated contents of its data frames.
"""

import struct
from typing import BinaryIO

import numpy as np
import zstandard
from xxhash import xxh64_intdigest

# Format constants. A checksum is the low 32 bits of the XXH64 of a frame's uncompressed content.
SEEK_TABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
METADATA_MAGIC = 0x184D2A50
_HEADER, _ENTRY, _FOOTER = "<II", "<III", "<IBI"


class SeekableWriter:
    def __init__(self, sink: BinaryIO, level: int = 3):
        self._sink = sink
        self._compressor = zstandard.ZstdCompressor(level)
        self._entries = []

    def add(self, content: bytes) -> None:
        self._write_frame(self._compressor.compress(content), content)

    def finish(self, metadata: bytes) -> None:
        self._write_frame(
            _skippable_frame(
                METADATA_MAGIC, struct.pack("<I", _checksum(metadata)) + metadata
            ),
            b"",
        )
        footer = struct.pack(_FOOTER, len(self._entries), HAS_CHECKSUMS, SEEKABLE_MAGIC)
        self._sink.write(
            _skippable_frame(SEEK_TABLE_MAGIC, b"".join(self._entries) + footer)
        )

    def _write_frame(self, frame: bytes, content: bytes) -> None:
        self._sink.write(frame)
        self._entries.append(
            struct.pack(_ENTRY, len(frame), len(content), _checksum(content))
        )


class SeekableReader:
    """Reads individual frames from an open file. All reads are validated, and corruption raises ``OSError``."""

    def __init__(self, source: BinaryIO, name: str):
        self._source = source
        self._name = name
        self._decompressor = zstandard.ZstdDecompressor()
        footer_start = source.seek(0, 2) - struct.calcsize(_FOOTER)
        frame_count, flags, magic = struct.unpack(
            _FOOTER, self._read(footer_start, struct.calcsize(_FOOTER))
        )
        self._require((flags, magic) == (HAS_CHECKSUMS, SEEKABLE_MAGIC), "its footer")
        table_size = frame_count * struct.calcsize(_ENTRY)
        self._entries = np.frombuffer(
            self._read(footer_start - table_size, table_size), "<u4"
        ).reshape(-1, 3)
        self._ends = np.cumsum(self._entries[:, 0], dtype=np.int64)
        table_start = footer_start - table_size - struct.calcsize(_HEADER)
        self._require(
            frame_count > 0 and self._ends[-1] == table_start, "its seek table"
        )

    def note(self) -> bytes:
        payload = self._stored(-1)[struct.calcsize(_HEADER) :]
        self._require(
            payload[:4] == struct.pack("<I", _checksum(payload[4:])), "its note"
        )
        return payload[4:]

    def frame(self, index: int) -> bytes:
        _, size, checksum = self._entries[index].tolist()
        try:
            content = self._decompressor.decompressobj().decompress(self._stored(index))
        except zstandard.ZstdError:
            content = None
        self._require(
            content is not None
            and (len(content), _checksum(content)) == (size, checksum),
            f"frame {index}",
        )
        return content

    def _stored(self, index: int) -> bytes:
        size = int(self._entries[index, 0])
        return self._read(int(self._ends[index]) - size, size)

    def _read(self, offset: int, size: int) -> bytes:
        self._require(offset >= 0, "its length")
        self._source.seek(offset)
        return self._source.read(size)

    def _require(self, is_valid: bool, section: str) -> None:
        if not is_valid:
            raise OSError(f"{self._name} is damaged in {section}.")


def _skippable_frame(magic: int, payload: bytes) -> bytes:
    return struct.pack(_HEADER, magic, len(payload)) + payload


def _checksum(content: bytes) -> int:
    return xxh64_intdigest(content) & 0xFFFFFFFF
