"""Stream VByte codec (Lemire, Kurz and Rupp, 2018): 1-4 bytes per integer, with lengths in a separate stream.

Each control byte stores the lengths of four integers, two bits each, starting at the least significant bits.
"""

from __future__ import annotations

import numpy as np

_SHIFTS = np.arange(0, 8, 2, dtype=np.uint8)
# Maps each control byte to a mask of the stored bytes among the 16 bytes of its four little-endian integers.
_STORED = (
    np.arange(4) <= (np.arange(256)[:, None] >> _SHIFTS & 3)[:, :, None]
).reshape(256, 16)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode uint32 values as control bytes and data bytes, zero-padding the input to a multiple of four."""
    padded = np.zeros(-(-len(values) // 4) * 4, "<u4")
    padded[: len(values)] = values
    extra_bytes = sum((padded >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
    control = (
        extra_bytes[0::4]
        | extra_bytes[1::4] << 2
        | extra_bytes[2::4] << 4
        | extra_bytes[3::4] << 6
    )
    return control, np.compress(
        _STORED.take(control, axis=0).ravel(), padded.view(np.uint8)
    )


def decode(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """Decode the first ``count`` integers, using a single table lookup to position all data bytes."""
    padded = np.zeros(16 * len(control), np.uint8)
    padded[np.flatnonzero(_STORED.take(control, axis=0))] = data
    return padded.view("<u4")[:count]
