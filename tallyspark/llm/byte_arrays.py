"""Text columns of Arrow batches as flat NumPy byte arrays, and hashes of every substring of a fixed length."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

PIECE = 1 << 20
ODD = 0x9E3779B97F4A7C15


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


class Hasher:
    """Polynomial hashes modulo 2**64 over byte arrays of at most ``size`` bytes.

    ``prefix`` sums once; afterwards the hash of any substring takes constant
    time, so all windows of a text are hashed in a few array operations.
    """

    def __init__(self, size: int):
        self.codes = np.random.default_rng(7).integers(0, 2**63, 256, dtype=np.int64).astype(np.uint64)
        self.up = _powers(ODD, size + 1)
        self.down = _powers(pow(ODD, -1, 2**64), size + 1)

    def prefix(self, data: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(self.codes[data] * self.up[: len(data)], out=sums[1:])
        return sums

    def windows(self, sums: np.ndarray, width: int) -> np.ndarray:
        """The hash of each substring of ``width`` bytes, by its start."""
        return mix((sums[width:] - sums[:-width]) * self.down[: len(sums) - width])

    def spans(self, sums: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
        return mix((sums[start + length] - sums[start]) * self.down[start]) ^ length.astype(np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary column, joined, and the offsets at which its rows begin and end. A null has no bytes."""
    if column.null_count:
        column = column.fill_null(b"")
    wide = pa.types.is_large_binary(column.type)
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64 if wide else np.int32)
    offsets = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
    values = column.buffers()[2]
    data = np.frombuffer(values, dtype=np.uint8) if values is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]
