"""Compress blocks of token ids as bit or byte planes.

Plane i holds the i-th bit or byte of every id. Frequent tokens have low ids, so the high planes are mostly zero
and compress well once separated from the high-entropy low planes. Planes above a block's largest id are
not stored, so the format supports any vocabulary of up to 2**32 ids.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import zstandard

BIT_PLANES, BYTE_PLANES = 1, 8
ID_DTYPE = np.dtype("<u4")


def compress_planes(ids: np.ndarray, plane_bits: int, level: int) -> list[bytes]:
    """Compress each plane into a checksummed Zstandard frame, least significant plane first."""
    compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
    byte_planes = np.ascontiguousarray(
        ids.astype(ID_DTYPE).view(np.uint8).reshape(-1, ID_DTYPE.itemsize).T
    )

    def extract_plane(bit: int) -> np.ndarray:
        byte_plane = byte_planes[bit // 8]
        return (
            byte_plane
            if plane_bits == BYTE_PLANES
            else np.packbits(byte_plane & (1 << bit % 8), bitorder="little")
        )

    return [
        compressor.compress(extract_plane(bit))
        for bit in range(0, int(ids.max(initial=0)).bit_length(), plane_bits)
    ]


def expand_planes(frames: Sequence[bytes], n_ids: int, plane_bits: int) -> np.ndarray:
    """Decompress frames from ``compress_planes`` into the original ids. Raises an error if a frame is corrupt."""
    decompressor = zstandard.ZstdDecompressor()
    byte_planes = np.zeros((ID_DTYPE.itemsize, n_ids), np.uint8)
    for plane_index, frame in enumerate(frames):
        bit = plane_index * plane_bits
        plane = np.frombuffer(decompressor.decompress(frame), np.uint8)
        if plane_bits == BIT_PLANES:
            plane = np.unpackbits(plane, count=n_ids, bitorder="little") << bit % 8
        byte_planes[bit // 8] |= plane
    return np.stack(byte_planes, axis=1).view(ID_DTYPE).ravel()
