"""Vectorised 64-bit hashes, and compact lists of hashes with counts."""

from __future__ import annotations

import zlib

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def pack_counts(values: np.ndarray, counts: np.ndarray) -> bytes:
    """Compress sorted numbers as their differences, byte by byte, with counts up to 255."""
    steps = np.diff(values, prepend=np.uint64(0)).astype("<u8").view(np.uint8).reshape(-1, 8)
    return zlib.compress(steps[:, :5].T.tobytes() + np.minimum(counts, 255).astype(np.uint8).tobytes(), 1)


def unpack_counts(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    columns = np.frombuffer(zlib.decompress(data), np.uint8).reshape(6, -1)
    steps = np.zeros((columns.shape[1], 8), np.uint8)
    steps[:, :5] = columns[:5].T
    return np.cumsum(steps.view("<u8")[:, 0]), columns[5].astype(np.int64)
