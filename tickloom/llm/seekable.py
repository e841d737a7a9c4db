"""Read and write files of independent zstandard frames in the public Zstandard Seekable Format.

Each file ends with a seek table listing every frame's compressed size, decompressed size and checksum. The metadata
and the seek table are stored in skippable frames, so `zstd -d` outputs only the content.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from tickloom.llm.batches import lengths_to_offsets, run_bounds

# The format's magic numbers and checksum flag, and the struct layouts of a skippable frame header,
# a seek table entry and the seek table footer.
METADATA_MAGIC = 0x184D2A50
SEEK_TABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
_HEADER, _ENTRY, _FOOTER = "<II", "<III", "<IBI"


class CorruptFileError(ValueError):
    """Raised when a file is truncated, malformed or fails checksum validation."""


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


class FrameWriter:
    """Appends frames to a stream, keeping only their seek table entries in memory."""

    def __init__(self, stream: BinaryIO, level: int):
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._entries = bytearray()

    def add(self, content: bytes) -> None:
        self._append(self._compressor.compress(content), content)

    def finish(self, metadata: bytes) -> None:
        """Write the metadata frame with its own checksum, followed by the seek table."""
        metadata += struct.pack("<I", _checksum(metadata))
        self._append(
            struct.pack(_HEADER, METADATA_MAGIC, len(metadata)) + metadata, b""
        )
        n_frames = len(self._entries) // struct.calcsize(_ENTRY)
        seek_table = bytes(self._entries) + struct.pack(
            _FOOTER, n_frames, HAS_CHECKSUMS, SEEKABLE_MAGIC
        )
        self._stream.write(
            struct.pack(_HEADER, SEEK_TABLE_MAGIC, len(seek_table)) + seek_table
        )

    def _append(self, frame: bytes, content: bytes) -> None:
        self._stream.write(frame)
        self._entries += struct.pack(
            _ENTRY, len(frame), len(content), _checksum(content)
        )


class FrameReader:
    """Loads the seek table and metadata (`note`) when opened, then reads frames on demand."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        header_size, entry_size, footer_size = map(
            struct.calcsize, (_HEADER, _ENTRY, _FOOTER)
        )
        table_end = file.size() - footer_size
        if table_end < header_size:
            raise CorruptFileError("the file is too short for a seek table")
        n_frames, flags, magic = struct.unpack(
            _FOOTER, file.read_at(footer_size, table_end)
        )
        table_start = table_end - n_frames * entry_size
        if (flags, magic) != (
            HAS_CHECKSUMS,
            SEEKABLE_MAGIC,
        ) or not header_size <= table_start < table_end:
            raise CorruptFileError("the file does not end with a seek table")
        entries = (
            np.frombuffer(file.read_at(n_frames * entry_size, table_start), "<u4")
            .reshape(-1, 3)
            .astype(np.int64)
        )
        self._offsets = lengths_to_offsets(entries[:, 0])
        self.sizes = entries[:-1, 1]
        self._checksums = entries[:, 2]
        if self._offsets[-1] != table_start - header_size:
            raise CorruptFileError("the seek table does not match the file's length")

        [metadata_frame] = self._frames(n_frames - 1, n_frames)
        self.note = metadata_frame[header_size:-4]
        if struct.pack("<I", _checksum(self.note)) != metadata_frame[-4:]:
            raise CorruptFileError("the file's note fails its checksum")

    def read(self, frame_indices: Sequence[int]) -> Iterator[bytes]:
        """Yield the decompressed, verified content of each frame. Consecutive frames are fetched in one request."""
        for first, end in pairwise(
            run_bounds(np.subtract(frame_indices, np.arange(len(frame_indices))))
        ):
            for index, frame in enumerate(
                self._frames(frame_indices[first], frame_indices[end - 1] + 1),
                frame_indices[first],
            ):
                try:
                    content = self._decompressor.decompress(frame)
                except zstandard.ZstdError as error:
                    raise CorruptFileError(
                        f"frame {index} cannot be decompressed"
                    ) from error
                if (
                    len(content) != self.sizes[index]
                    or _checksum(content) != self._checksums[index]
                ):
                    raise CorruptFileError(f"frame {index} fails its checksum")
                yield content

    def _frames(self, first_frame: int, end_frame: int) -> list[bytes]:
        offsets = self._offsets[first_frame : end_frame + 1].tolist()
        buffer = self._file.read_at(offsets[-1] - offsets[0], offsets[0])
        return [
            buffer[start - offsets[0] : stop - offsets[0]]
            for start, stop in pairwise(offsets)
        ]
