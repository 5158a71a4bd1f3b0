"""Number columns as bytes, arranged so that shuffles compress them well."""

from __future__ import annotations

import numpy as np


def packed(values: np.ndarray, width: int) -> bytes:
    """The low ``width`` bytes of each value, all lowest bytes first; of sorted values the higher ones compress well."""
    return values.astype("<u8").view(np.uint8).reshape(len(values), 8)[:, :width].T.tobytes()


def unpacked(data: bytes, width: int) -> np.ndarray:
    values = np.zeros((len(data) // width, 8), dtype=np.uint8)
    values[:, :width] = np.frombuffer(data, dtype=np.uint8).reshape(width, -1).T
    return values.view("<u8").ravel()
