"""Variable-byte encoding of unsigned 32-bit integers, with separate control bytes.

The layout follows Lemire, Kurz and Rupp, "Stream VByte" (2018). Each value takes one to four
little-endian data bytes. Each control byte stores the byte length minus one of four values, with
the first value in the lowest two bits.
"""

from __future__ import annotations

import numpy as np

_SHIFTS = np.array([0, 2, 4, 6], np.uint8)
_LENGTHS = (np.arange(256)[:, None] >> _SHIFTS & 3) + 1
# Maps each control byte to a mask of the stored bytes among the 16 bytes of its four values.
_BYTE_MASKS = (np.arange(4) < _LENGTHS[:, :, None]).reshape(256, 16)


def control_size(count: int) -> int:
    """Return the number of control bytes needed for `count` values."""
    return (count + 3) // 4


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode the values and return the control bytes and data bytes."""
    values = np.ascontiguousarray(values, "<u4")
    codes = np.zeros(4 * control_size(len(values)), np.uint8)
    for bits in (8, 16, 24):
        codes[: len(values)] += values >= 1 << bits
    control = codes[0::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
    return control, values.view(np.uint8).take(_data_byte_indices(control, len(values)))


def unpack(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """Decode `count` values using one table lookup per control byte and a single scatter."""
    values = np.zeros(count, "<u4")
    values.view(np.uint8)[_data_byte_indices(control, count)] = data
    return values


def _data_byte_indices(control: np.ndarray, count: int) -> np.ndarray:
    return np.flatnonzero(_BYTE_MASKS.take(control, axis=0).ravel()[: 4 * count])
