"""Batched Stream VByte codec for lists of 32-bit integers (Lemire, Kurz and Rupp, 2018).

Each value is stored as one to four little-endian data bytes. Its length minus one takes two bits of
a separate control byte, which describes four values starting from the least significant bits. Each
list starts a new control byte, so it can be decoded independently.
"""

import numpy as np
import pyarrow as pa

from aerostrata.llm.frames import (
    to_binary_array,
    sizes_to_bounds,
    to_bytes_and_bounds,
    concat_ranges,
)

# Lookup tables by control byte: its four value lengths, and which of their 16 bytes are stored.
_LENGTH_TABLE = (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3) + 1
_BYTE_MASK_TABLE = (np.arange(4) < _LENGTH_TABLE[:, :, None]).reshape(256, 16)


def encode(values: np.ndarray, bounds: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Return the control bytes and data bytes of each list delimited by consecutive ``bounds``."""
    control_bounds, slot_mask = _control_layout(np.diff(bounds))
    slots = np.zeros(len(slot_mask), "<u4")
    slots[slot_mask] = values
    length_codes = (slots > 0xFF).view(np.uint8) + (slots > 0xFFFF) + (slots > 0xFFFFFF)
    control = (
        length_codes[0::4]
        | length_codes[1::4] << 2
        | length_codes[2::4] << 4
        | length_codes[3::4] << 6
    )
    data = slots.view(np.uint8)[_stored_byte_mask(control, slot_mask)]
    data_bounds = sizes_to_bounds(length_codes)[4 * control_bounds] + bounds
    return to_binary_array(control, control_bounds), to_binary_array(data, data_bounds)


def decode(control: pa.Array, data: pa.Array, counts: np.ndarray) -> np.ndarray:
    """Decode all lists into one flat array; ``counts`` gives the number of values in each list."""
    _, slot_mask = _control_layout(counts)
    slots = np.zeros(len(slot_mask), "<u4")
    byte_mask = _stored_byte_mask(to_bytes_and_bounds(control)[0], slot_mask)
    slots.view(np.uint8)[byte_mask] = to_bytes_and_bounds(data)[0]
    return slots[slot_mask]


def _control_layout(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bounds of each list's control bytes, and a mask of the non-padding slots."""
    control_bounds = sizes_to_bounds((counts + 3) // 4)
    slot_mask = np.ones(4 * control_bounds[-1], bool)
    slot_mask[concat_ranges(4 * control_bounds[:-1] + counts, -counts % 4)] = False
    return control_bounds, slot_mask


def _stored_byte_mask(control: np.ndarray, slot_mask: np.ndarray) -> np.ndarray:
    byte_mask = _BYTE_MASK_TABLE.take(control, axis=0).reshape(-1, 4)
    byte_mask[np.flatnonzero(~slot_mask)] = False
    return byte_mask.ravel()
