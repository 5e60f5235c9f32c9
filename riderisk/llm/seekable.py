"""The seekable Zstandard format: independent frames followed by a seek table of their sizes.

The seek table is a skippable frame, so any Zstandard decoder can read the file as one stream.
"""

import struct
from collections.abc import Sequence
from itertools import accumulate
from typing import BinaryIO

import zstandard

# Magic numbers and struct layouts from the format specification.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HEADER_FORMAT = "<II"
_ENTRY_FORMAT = "<II"
_ENTRY_WITH_CHECKSUM_FORMAT = "<II4x"
_FOOTER_FORMAT = "<IBI"
_FOOTER_BYTES = struct.calcsize(_FOOTER_FORMAT)


def build_seek_table(frame_sizes: Sequence[tuple[int, int]]) -> bytes:
    """Serialize the trailing seek table from each frame's (compressed, uncompressed) sizes."""
    body = b"".join(struct.pack(_ENTRY_FORMAT, *sizes) for sizes in frame_sizes)
    body += struct.pack(_FOOTER_FORMAT, len(frame_sizes), 0, _SEEKABLE_MAGIC)
    return struct.pack(_HEADER_FORMAT, _SKIPPABLE_MAGIC, len(body)) + body


class FrameReader:
    """Random-access reader for an open file. Reads only the seek table and requested frames."""

    def __init__(self, file: BinaryIO):
        file.seek(-_FOOTER_BYTES, 2)
        num_frames, flags, magic = struct.unpack(
            _FOOTER_FORMAT, file.read(_FOOTER_BYTES)
        )
        if magic != _SEEKABLE_MAGIC:
            raise ValueError("The file does not end with a Zstandard seek table.")
        entry_format = _ENTRY_WITH_CHECKSUM_FORMAT if flags & 0x80 else _ENTRY_FORMAT
        table_bytes = num_frames * struct.calcsize(entry_format)
        file.seek(-_FOOTER_BYTES - table_bytes, 2)
        frame_sizes = struct.iter_unpack(entry_format, file.read(table_bytes))
        self._offsets = list(
            accumulate((compressed for compressed, _ in frame_sizes), initial=0)
        )
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()

    def __len__(self) -> int:
        return len(self._offsets) - 1

    def read(self, frame_index: int) -> bytes:
        self._file.seek(self._offsets[frame_index])
        compressed = self._file.read(
            self._offsets[frame_index + 1] - self._offsets[frame_index]
        )
        return self._decompressor.decompress(compressed)
