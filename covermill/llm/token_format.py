"""File format for token ids, bit-packed at the minimum width for the vocabulary.

All numbers are little-endian::

    blocks          token ids, LSB first; every block except the last holds ``block_ids`` ids
    block offsets   int64, the start of each block, followed by the end of the last block
    block checksums uint32, the CRC-32 of each block
    doc ids         int64
    doc bounds      int64, the token offset of each document, followed by the total token count
    footer          block count, document count, ``block_ids``, bits per id, file signature

Any token range can be read by fetching only the blocks that contain it.
"""

from __future__ import annotations

import struct
import zlib
from array import array
from typing import BinaryIO

import numpy as np
import pyarrow as pa

BLOCK_IDS = 1 << 16

_FOOTER = struct.Struct("<qqii8s")
_SIGNATURE = b"TOKBITS1"

# Groups of eight ids are byte-aligned at any bit width, so every group has the same layout.
_GROUP = 8


class TokenFileError(ValueError):
    """Raised when a file is truncated, corrupt or not a token file."""


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """Pack ids into a byte string using ``bits`` bits per id (1 to 32)."""
    if len(ids) and int(ids.max()) >> bits:
        raise ValueError(f"id {ids.max()} does not fit into {bits} bits")
    groups = np.pad(ids, (0, -len(ids) % _GROUP)).astype(np.uint64).reshape(-1, _GROUP)
    packed = np.zeros((len(groups), bits + 8), np.uint8)
    for lane in range(_GROUP):
        byte, shift = divmod(lane * bits, 8)
        packed[:, byte : byte + 8].view("<u8")[:, 0] |= groups[:, lane] << shift
    return packed[:, :bits].tobytes()[: (len(ids) * bits + 7) // 8]


def unpack_bits(packed: bytes, bits: int, count: int) -> np.ndarray:
    """Unpack the first ``count`` ids from the output of :func:`pack_bits`."""
    groups = np.empty((-(-count // _GROUP), _GROUP), "<u4")
    padded = bytes(packed) + bytes(bits + 8)
    for lane in range(_GROUP):
        byte, shift = divmod(lane * bits, 8)
        words = np.ndarray(len(groups), "<u8", padded, offset=byte, strides=bits)
        groups[:, lane] = (words >> shift) & ((1 << bits) - 1)
    return groups.ravel()[:count]


class TokenFileWriter:
    """Appends documents to a stream. The file is valid once :meth:`finish` has been called."""

    def __init__(self, stream: BinaryIO, bits: int, block_ids: int = BLOCK_IDS) -> None:
        self.id_count = 0
        self.doc_ids = array("q")
        self._stream = stream
        self._bits = bits
        self._block_ids = block_ids
        self._doc_bounds = array("q", [0])
        self._block_offsets = [0]
        self._checksums = []
        self._waiting = np.empty(0, "<u4")

    def add(self, doc_ids: np.ndarray, ids: np.ndarray, offsets: np.ndarray) -> None:
        self.doc_ids.extend(doc_ids.tolist())
        self._doc_bounds.extend((self.id_count + offsets[1:]).tolist())
        self.id_count += len(ids)
        self._waiting = np.concatenate((self._waiting, ids))
        while len(self._waiting) >= self._block_ids:
            self._write_block()

    def finish(self) -> None:
        if len(self._waiting):
            self._write_block()
        self._stream.write(np.array(self._block_offsets, "<i8").tobytes())
        self._stream.write(np.array(self._checksums, "<u4").tobytes())
        self._stream.write(np.array(self.doc_ids + self._doc_bounds, "<i8").tobytes())
        counts = len(self._checksums), len(self.doc_ids)
        self._stream.write(
            _FOOTER.pack(*counts, self._block_ids, self._bits, _SIGNATURE)
        )

    def _write_block(self) -> None:
        ids, self._waiting = np.split(self._waiting, [self._block_ids])
        block = pack_bits(ids, self._bits)
        self._stream.write(block)
        self._block_offsets.append(self._block_offsets[-1] + len(block))
        self._checksums.append(zlib.crc32(block))


class TokenFileReader:
    """Random-access reader. Document ``doc_ids[i]`` starts at token offset ``doc_bounds[i]``."""

    def __init__(self, file: pa.NativeFile) -> None:
        footer_start = file.size() - _FOOTER.size
        footer = file.read_at(_FOOTER.size, footer_start) if footer_start >= 0 else b""
        if not footer.endswith(_SIGNATURE):
            raise TokenFileError("the file does not end like a token file")
        num_blocks, num_docs, self._block_ids, self.bits, _ = _FOOTER.unpack(footer)
        layout = np.dtype(
            [
                ("block_offsets", "<i8", (num_blocks + 1,)),
                ("checksums", "<u4", (num_blocks,)),
                ("doc_ids", "<i8", (num_docs,)),
                ("doc_bounds", "<i8", (num_docs + 1,)),
            ]
        )
        index = np.frombuffer(
            file.read_at(layout.itemsize, footer_start - layout.itemsize), layout
        )
        self._file = file
        self._block_offsets, self._checksums, self.doc_ids, self.doc_bounds = (
            index[name][0].copy() for name in layout.names
        )

    def read(self, start: int, end: int) -> np.ndarray:
        """Read the token ids from offset ``start`` (inclusive) to ``end`` (exclusive)."""
        if not 0 <= start < end <= self.doc_bounds[-1]:
            raise IndexError(f"the file has no ids from {start} to {end}")
        first_block, offset = divmod(start, self._block_ids)
        blocks = [
            self._read_block(i) for i in range(first_block, -(-end // self._block_ids))
        ]
        return np.concatenate(blocks)[offset : offset + end - start]

    def _read_block(self, block_index: int) -> np.ndarray:
        start, end = self._block_offsets[block_index : block_index + 2]
        packed = self._file.read_at(end - start, start)
        if zlib.crc32(packed) != self._checksums[block_index]:
            raise TokenFileError(f"block {block_index} is damaged")
        count = min(
            self._block_ids, self.doc_bounds[-1] - block_index * self._block_ids
        )
        return unpack_bits(packed, self.bits, count)
