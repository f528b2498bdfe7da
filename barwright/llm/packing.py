"""Serialization of integer arrays as compressed binary values that are opaque to Spark."""

import numpy as np
import pyarrow as pa


def packed(values: np.ndarray) -> bytes:
    """Serialize non-negative integers, splitting them into byte planes for better compression."""
    max_value = int(values.max(initial=1))
    downcast = values.astype(np.min_scalar_type(max_value))
    planes = [
        (downcast >> shift).astype(np.uint8)
        for shift in range(0, max_value.bit_length(), 8)
    ]
    shape = np.array([len(planes), len(values)], "<i8")
    return shape.tobytes() + pa.compress(b"".join(planes), "zstd", True)


def unpacked(data: bytes, places: np.ndarray | slice = slice(None)) -> np.ndarray:
    """Deserialize the output of ``packed``, optionally selecting only the indices in ``places``."""
    width, size = np.frombuffer(data, "<i8", 2).tolist()
    planes = np.frombuffer(
        pa.decompress(data[16:], width * size, "zstd", True), np.uint8
    )
    *lower_planes, highest_plane = planes.reshape(width, size)
    values = highest_plane[places].astype(np.min_scalar_type(256**width - 1))
    for plane in reversed(lower_planes):
        values <<= 8
        values |= plane[places]
    return values.astype(np.int64)
