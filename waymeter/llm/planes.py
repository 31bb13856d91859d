"""A random-access file format for token ids, compressed by bit plane or byte plane.

Ids are unsigned 32-bit integers split into fixed-size blocks; only the last block may be shorter.
Each block is transposed into *planes*: the first holds the least significant bit or byte of every
id, the second holds the next, and so on. High-order planes have low entropy, so they compress much
better separately. All numbers are little-endian.

    chunks    one checksummed zstandard frame per block and plane, omitted for all-zero planes
    index     the offset of each frame, followed by the end offset, 8 bytes each
    trailer   number of ids (8 bytes), ids per block (4), bits per plane (4),
              CRC-32 of the index and those three fields (4), and the magic bytes ``TOKPLN01``

Bit planes are packed eight ids per byte, with the first id in the least significant bit.
"""

import io
import struct
import zlib
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np
import zstandard

_FILE_MAGIC = b"TOKPLN01"
_SHAPE, _SEAL = "<QII", "<I8s"
_SHAPE_BYTES, _SEAL_BYTES = map(struct.calcsize, (_SHAPE, _SEAL))
_ID_BITS = 32


class CorruptFileError(ValueError):
    """Raised when a token file is truncated or fails checksum validation."""


@dataclass(frozen=True)
class TokenFileLayout:
    """Token file write options. ``plane_bits`` is 8 for byte planes and 1 for bit planes."""

    block_ids: int = 2**16
    plane_bits: int = 8
    compression_level: int = 3

    def __post_init__(self):
        if self.block_ids < 1 or self.plane_bits not in (1, 8):
            raise ValueError(
                "A block needs at least one id, and a plane 1 or 8 bits of each."
            )


class PlaneWriter:
    """Writes token ids to a stream, buffering less than one block."""

    def __init__(self, stream: BinaryIO, layout: TokenFileLayout = TokenFileLayout()):
        self.count = 0
        self._stream, self._layout = stream, layout
        self._compressor = zstandard.ZstdCompressor(
            layout.compression_level, write_checksum=True
        )
        self._waiting = np.zeros(0, np.uint32)
        self._offsets = [0]

    def append(self, ids: np.ndarray) -> None:
        self.count += len(ids)
        ids = np.concatenate([self._waiting, ids.astype(np.uint32)])
        block_size = self._layout.block_ids
        *blocks, self._waiting = np.split(
            ids, range(block_size, len(ids) + 1, block_size)
        )
        for block in blocks:
            self._write_chunk(block)

    def finish(self) -> None:
        if len(self._waiting):
            self._write_chunk(self._waiting)
        metadata = struct.pack(
            _SHAPE, self.count, self._layout.block_ids, self._layout.plane_bits
        )
        footer = np.array(self._offsets, "<u8").tobytes() + metadata
        self._stream.write(footer + struct.pack(_SEAL, zlib.crc32(footer), _FILE_MAGIC))

    def _write_chunk(self, ids: np.ndarray) -> None:
        plane_bits = self._layout.plane_bits
        used_bits_mask = int(np.bitwise_or.reduce(ids))
        for shift in range(0, _ID_BITS, plane_bits):
            frame = b""
            if (used_bits_mask >> shift) % 2**plane_bits:
                plane = (ids >> shift).astype(np.uint8)
                packed = (
                    np.packbits(plane & 1, bitorder="little")
                    if plane_bits == 1
                    else plane
                )
                frame = self._compressor.compress(packed)
            self._stream.write(frame)
            self._offsets.append(self._offsets[-1] + len(frame))


class PlaneReader:
    """Reads ranges of token ids from a seekable file, decoding only the chunks it needs."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        self._held: tuple[int, np.ndarray] | None = None
        index_end = file.seek(0, io.SEEK_END) - _SHAPE_BYTES - _SEAL_BYTES
        trailer = self._bytes(index_end, _SHAPE_BYTES + _SEAL_BYTES)
        self.count, self._block_ids, self._bits = struct.unpack_from(_SHAPE, trailer)
        checksum, magic = struct.unpack_from(_SEAL, trailer, _SHAPE_BYTES)
        if magic != _FILE_MAGIC or not (self._block_ids and self._bits):
            raise CorruptFileError("The file does not end as a token file does.")
        self._planes = _ID_BITS // self._bits
        index_bytes = 8 * (-(-self.count // self._block_ids) * self._planes + 1)
        index = self._bytes(index_end - index_bytes, index_bytes)
        if zlib.crc32(index + trailer[:_SHAPE_BYTES]) != checksum:
            raise CorruptFileError("The chunk index is damaged.")
        self._offsets = np.frombuffer(index, "<u8")

    def read(self, start: int, count: int) -> np.ndarray:
        if not 0 <= start <= start + count <= self.count:
            raise IndexError(
                f"Ids {start} to {start + count} are not among the {self.count}."
            )
        ids, num_read = np.empty(count, np.uint32), 0
        while num_read < count:
            chunk_index, offset = divmod(start + num_read, self._block_ids)
            chunk_slice = self._chunk(chunk_index)[offset : offset + count - num_read]
            ids[num_read : num_read + len(chunk_slice)] = chunk_slice
            num_read += len(chunk_slice)
        return ids

    def _chunk(self, chunk_index: int) -> np.ndarray:
        if self._held is None or self._held[0] != chunk_index:
            try:
                self._held = chunk_index, self._decode(chunk_index)
            except zstandard.ZstdError as error:
                raise CorruptFileError(f"Chunk {chunk_index} is damaged.") from error
        return self._held[1]

    def _decode(self, chunk_index: int) -> np.ndarray:
        offsets = self._offsets[chunk_index * self._planes :][
            : self._planes + 1
        ].tolist()
        chunk = self._bytes(offsets[0], offsets[-1] - offsets[0])
        ids = np.zeros(
            min(self._block_ids, self.count - chunk_index * self._block_ids), np.uint32
        )
        for plane_index in range(self._planes):
            if frame := chunk[
                offsets[plane_index]
                - offsets[0] : offsets[plane_index + 1]
                - offsets[0]
            ]:
                plane = np.frombuffer(self._decompressor.decompress(frame), np.uint8)
                if self._bits == 1:
                    plane = np.unpackbits(plane, count=len(ids), bitorder="little")
                ids |= plane.astype(np.uint32) << plane_index * self._bits
        return ids

    def _bytes(self, offset: int, num_bytes: int) -> bytes:
        if offset < 0:
            raise CorruptFileError("The file is cut off.")
        self._file.seek(offset)
        return self._file.read(num_bytes)
