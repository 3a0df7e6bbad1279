"""Read and write token shard files in the public Zstandard seekable format.

::

    frame 0 | frame 1 | ... | document table | seek table

The frames store token IDs as little-endian integers. Each is compressed independently and ends in
a checksum, which allows random access, while ``zstd -d`` still decompresses the whole stream.
Both tables are skippable frames. The document table stores the token ID width and each document's
ID and length. The seek table stores each frame's compressed size, decompressed size and checksum.
"""

import struct
from collections.abc import Iterable
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

from unitbook.llm.arrays import counts_to_offsets

DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])

# Magic numbers and layouts defined by the seekable format specification.
_SEEK_TABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_SKIPPABLE_HEADER = struct.Struct("<II")
_FOOTER = struct.Struct("<IBI")
_SEEK_ENTRY_DTYPE = np.dtype([("stored", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])

_DOCUMENT_TABLE_MAGIC = 0x184D2A50


class CorruptShardError(OSError):
    """Raised when a shard file is truncated or fails checksum validation."""


def write_shard(
    file: BinaryIO,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    id_bytes: int,
    frame_tokens: int,
    level: int,
) -> np.ndarray:
    """Write ``(documents, token_ids)`` batches as one shard and return its document table."""
    compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
    frame_bytes = frame_tokens * id_bytes
    entries = []
    tables = [np.zeros(0, DOCUMENT_DTYPE)]
    buffer = b""

    def write_frames(data: bytes) -> None:
        for start in range(0, len(data), frame_bytes):
            content = data[start : start + frame_bytes]
            frame = compressor.compress(content)
            file.write(frame)
            entries.append((len(frame), len(content), _checksum(content)))

    for documents, token_ids in batches:
        tables.append(documents)
        buffer += token_ids.astype(f"<u{id_bytes}", copy=False).tobytes()
        aligned_size = len(buffer) - len(buffer) % frame_bytes
        write_frames(buffer[:aligned_size])
        buffer = buffer[aligned_size:]
    write_frames(buffer)

    documents = np.concatenate(tables)
    table = _pack_skippable_frame(
        _DOCUMENT_TABLE_MAGIC, bytes([id_bytes]) + documents.tobytes()
    )
    entries.append((len(table), 0, _checksum(table)))
    footer = _FOOTER.pack(len(entries), _HAS_CHECKSUMS, _SEEKABLE_MAGIC)
    file.write(
        table
        + _pack_skippable_frame(
            _SEEK_TABLE_MAGIC, np.array(entries, _SEEK_ENTRY_DTYPE).tobytes() + footer
        )
    )
    return documents


class ShardReader:
    """Random-access shard reader that fetches and verifies only the frames a document spans.

    ``documents`` is the document table, and ``starts`` holds each one's token offset in the shard.
    """

    def __init__(self, file: BinaryIO, size: int) -> None:
        self._file = file
        num_frames, _, magic = _FOOTER.unpack(
            self._read(size - _FOOTER.size, _FOOTER.size)
        )
        if magic != _SEEKABLE_MAGIC or not num_frames:
            raise CorruptShardError("The file does not end in a seek table")
        table_bytes = num_frames * _SEEK_ENTRY_DTYPE.itemsize
        seek_table = self._read(size - _FOOTER.size - table_bytes, table_bytes)
        self._entries = np.frombuffer(seek_table, _SEEK_ENTRY_DTYPE)
        self._stored_starts = counts_to_offsets(self._entries["stored"])
        self._plain_starts = counts_to_offsets(self._entries["plain"])

        payload = self._checked(num_frames - 1, self._stored(num_frames - 1))[
            _SKIPPABLE_HEADER.size :
        ]
        self._id_type = np.dtype(f"<u{payload[0]}")
        self.documents = np.frombuffer(payload, DOCUMENT_DTYPE, offset=1)
        self.starts = counts_to_offsets(self.documents["n_tokens"])
        self._decompressor = zstandard.ZstdDecompressor()
        self._last_frame = (-1, b"")

    def ids(self, index: int) -> np.ndarray:
        """Return the token IDs of the document at ``index`` in the document table."""
        start, end = self.starts[index : index + 2] * self._id_type.itemsize
        first_frame, last_frame = (
            self._plain_starts.searchsorted([start, end - 1], "right") - 1
        )
        decompressed = b"".join(map(self._frame, range(first_frame, last_frame + 1)))
        count = self.documents["n_tokens"][index]
        offset = start - self._plain_starts[first_frame]
        return np.frombuffer(decompressed, self._id_type, count, offset)

    def _frame(self, number: int) -> bytes:
        if self._last_frame[0] != number:
            try:
                decompressed = self._decompressor.decompress(self._stored(number))
            except zstandard.ZstdError as error:
                raise CorruptShardError(
                    f"Frame {number} is damaged: {error}"
                ) from error
            self._last_frame = (number, self._checked(number, decompressed))
        return self._last_frame[1]

    def _stored(self, number: int) -> bytes:
        return self._read(
            int(self._stored_starts[number]), int(self._entries["stored"][number])
        )

    def _checked(self, number: int, content: bytes) -> bytes:
        if _checksum(content) != self._entries["checksum"][number]:
            raise CorruptShardError(f"Frame {number} does not match its checksum")
        return content

    def _read(self, offset: int, length: int) -> bytes:
        if offset < 0:
            raise CorruptShardError("The file is cut short")
        self._file.seek(offset)
        return self._file.read(length)


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def _pack_skippable_frame(magic: int, payload: bytes) -> bytes:
    return _SKIPPABLE_HEADER.pack(magic, len(payload)) + payload
