"""Encode integer arrays as compact zstd frames, for tables and shuffles that store a whole array in one value."""

import numpy as np
import zstandard


def compress(values: np.ndarray) -> bytes:
    """Compress non-negative integers at the smallest width that fits, grouped into byte planes for a better ratio."""
    width = np.min_scalar_type(values.max()).itemsize
    planes = values.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T
    return bytes([width]) + zstandard.compress(planes.tobytes(), 1)


def decompress(frame: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(frame[1:]), np.uint8).reshape(
        frame[0], -1
    )
    return np.stack(list(planes), axis=1).view(f"<u{frame[0]}").ravel().astype(np.int64)
