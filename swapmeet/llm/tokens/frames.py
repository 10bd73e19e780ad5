"""Token id files in the Zstandard seekable format, with one frame per document.

    frame, frame, ...   a document's ids as little-endian unsigned integers, compressed separately
    directory           a skippable frame: bytes per id, null doc_id count, non-null doc_ids
    seek table          a skippable frame: compressed size, decompressed size and checksum per frame

Any Zstandard decoder can decompress the whole file into a flat sequence of ids. The seek table
provides random access, so a reader can fetch and decompress only the documents it needs.
"""

from __future__ import annotations

import struct
from typing import BinaryIO

import numpy as np
import zstandard
from xxhash import xxh64_intdigest

# Magic numbers and checksum flag from the seekable format. DIRECTORY_MAGIC is project-specific.
DIRECTORY_MAGIC = 0x184D2A50
SEEK_TABLE_MAGIC = 0x184D2A5E
FOOTER_MAGIC = 0x8F92EAB1
CHECKSUM_FLAG = 0x80

_PAIR, _PAIR_BYTES = "<II", 8
_FOOTER, _FOOTER_BYTES = "<IBI", 9
_SEEK_ENTRY_DTYPE = np.dtype([("stored", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])


class FrameWriter:
    """Appends documents to an open file. Add null `doc_id`s first, and call `finish` when done."""

    def __init__(self, file: BinaryIO, id_bytes: int, level: int = 3):
        self._file = file
        self._id_bytes = id_bytes
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._entries: list[tuple[int, int, int]] = []
        self.doc_ids: list[int | None] = []
        self.lengths: list[int] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        uncompressed = ids.astype(f"<u{self._id_bytes}").tobytes()
        self._write(self._compressor.compress(uncompressed), uncompressed)
        self.doc_ids.append(doc_id)
        self.lengths.append(len(ids))

    def finish(self) -> None:
        null_count = self.doc_ids.count(None)
        non_null_ids = np.array(self.doc_ids[null_count:], "<i8").tobytes()
        directory = struct.pack(_PAIR, self._id_bytes, null_count) + non_null_ids
        self._write(_pack_skippable_frame(DIRECTORY_MAGIC, directory), b"")
        seek_table = np.array(self._entries, _SEEK_ENTRY_DTYPE).tobytes()
        footer = struct.pack(_FOOTER, len(self._entries), CHECKSUM_FLAG, FOOTER_MAGIC)
        self._file.write(_pack_skippable_frame(SEEK_TABLE_MAGIC, seek_table + footer))

    def _write(self, frame: bytes, uncompressed: bytes) -> None:
        self._file.write(frame)
        self._entries.append((len(frame), len(uncompressed), _checksum(uncompressed)))


class FrameReader:
    """Random-access reader for an open file, exposing `doc_ids` and their token offsets (`starts`).

    Raises `ValueError` if the file is truncated or corrupt.
    """

    def __init__(self, file: BinaryIO):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        footer_offset = file.seek(0, 2) - _FOOTER_BYTES
        n_frames, flags, magic = struct.unpack(
            _FOOTER, self._read(footer_offset, _FOOTER_BYTES)
        )
        if (flags, magic) != (CHECKSUM_FLAG, FOOTER_MAGIC):
            raise ValueError("The file does not end with a seek table")
        table_offset = footer_offset - n_frames * _SEEK_ENTRY_DTYPE.itemsize
        self._entries = np.frombuffer(
            self._read(table_offset, footer_offset - table_offset), _SEEK_ENTRY_DTYPE
        )
        self._places = np.cumsum([0, *self._entries["stored"].tolist()])
        if self._places[-1] + _PAIR_BYTES != table_offset:
            raise ValueError("The seek table does not match the size of the file")

        directory = self._frame(n_frames - 1)[_PAIR_BYTES:]
        self._id_bytes, null_count = struct.unpack_from(_PAIR, directory)
        non_null_ids = np.frombuffer(directory, "<i8", offset=_PAIR_BYTES).tolist()
        self.doc_ids: list[int | None] = [None] * null_count + non_null_ids
        lengths = self._entries["plain"][:-1].astype(np.int64) // self._id_bytes
        self.starts = np.cumsum(lengths) - lengths

    def ids(self, index: int) -> np.ndarray:
        """Return the token ids of the document at the given 0-based index in the file."""
        try:
            uncompressed = self._decompressor.decompress(self._frame(index))
        except zstandard.ZstdError as error:
            raise ValueError(f"Frame {index} is damaged") from error
        if _checksum(uncompressed) != self._entries["checksum"][index]:
            raise ValueError(f"Frame {index} is damaged: its checksum differs")
        return np.frombuffer(uncompressed, f"<u{self._id_bytes}")

    def _frame(self, index: int) -> bytes:
        return self._read(int(self._places[index]), int(self._entries["stored"][index]))

    def _read(self, offset: int, size: int) -> bytes:
        if offset < 0:
            raise ValueError("The file is too short for its seek table")
        self._file.seek(offset)
        return self._file.read(size)


def _pack_skippable_frame(magic: int, payload: bytes) -> bytes:
    return struct.pack(_PAIR, magic, len(payload)) + payload


def _checksum(data: bytes) -> int:
    return xxh64_intdigest(data) & 0xFFFFFFFF
