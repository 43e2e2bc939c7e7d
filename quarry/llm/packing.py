"""Columns of integers packed small enough to shuffle."""

from __future__ import annotations

import numpy as np
import zstandard


def squeezed(*columns: np.ndarray) -> bytes:
    """Compress columns of integers as differences, byte by byte."""
    planes = [np.diff(c.astype(np.int64), prepend=0).view(np.uint8).reshape(-1, 8).T.tobytes() for c in columns]
    return zstandard.ZstdCompressor(3).compress(b"".join(planes))


def unsqueezed(data: bytes, count: int) -> list[np.ndarray]:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(count, 8, -1)
    return [np.cumsum(np.ascontiguousarray(p.T).view(np.int64).ravel()) for p in planes]
