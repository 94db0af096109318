"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers, in blocks of 128.

Follows Zukowski et al., "Super-scalar RAM-CPU cache compression" (ICDE 2006). Each value is stored
as a delta from its block's minimum. All fields are little-endian:

    header      base (4 bytes), bit width (1), number of exceptions (1), bytes per patch (1)
    low bits    `width` bit planes of 16 bytes; plane b holds bit b of all 128 values
    exceptions  position (1) and patch (the high bits) of each value wider than `width` bits
"""

import math

import numpy as np

from geoenrich.llm import arrays

BLOCK_SIZE = 128

_HEADER_DTYPE = np.dtype(
    [("base", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("patch", "u1")]
)
_PLANE_DTYPE = np.dtype(f"V{BLOCK_SIZE // 8}")


def pack(values: np.ndarray, percentile: float) -> tuple[np.ndarray, np.ndarray]:
    """Encode full blocks of values and return the packed bytes and block offsets.

    Each block uses the smallest bit width that fits `percentile` percent of its values.
    """
    values = values.reshape(-1, BLOCK_SIZE)
    headers = np.zeros(len(values), _HEADER_DTYPE)
    headers["base"] = bases = values.min(axis=1)
    deltas = values - bases[:, None]
    percentile_index = max(math.ceil(BLOCK_SIZE * percentile / 100) - 1, 0)
    headers["width"] = widths = _bit_lengths(
        np.partition(deltas, percentile_index, axis=1)[:, percentile_index]
    )
    high_bits = deltas >> widths[:, None].astype(np.uint32)
    exception_indices = np.flatnonzero(high_bits != 0)
    headers["exceptions"] = np.bincount(
        exception_indices // BLOCK_SIZE, minlength=len(values)
    )
    headers["patch"] = patch_bytes = (_bit_lengths(high_bits.max(axis=1)) + 7) // 8

    sizes = (
        _HEADER_DTYPE.itemsize
        + widths * _PLANE_DTYPE.itemsize
        + headers["exceptions"] * (1 + patch_bytes)
    )
    offsets = arrays.sizes_to_offsets(sizes)
    data = np.zeros(offsets[-1], np.uint8)
    block_starts = offsets[:-1]
    arrays.sliding_byte_view(data, _HEADER_DTYPE)[block_starts] = headers
    for bit, blocks, plane_offsets in _locate_bit_planes(headers, block_starts):
        plane = np.packbits(deltas & np.uint32(1 << bit) != 0, bitorder="little")
        arrays.sliding_byte_view(data, _PLANE_DTYPE)[plane_offsets] = plane.view(
            _PLANE_DTYPE
        )[blocks]
    blocks, exception_offsets = _locate_exceptions(headers, block_starts)
    data[exception_offsets], patches = (
        exception_indices % BLOCK_SIZE,
        high_bits.ravel()[exception_indices],
    )
    for byte in range(patch_bytes.max(initial=0)):
        has_byte = patch_bytes[blocks] > byte
        data[exception_offsets[has_byte] + 1 + byte] = (
            patches[has_byte] >> 8 * byte & 0xFF
        )
    return data, offsets


def unpack(data: np.ndarray, block_starts: np.ndarray) -> np.ndarray:
    """Decode the blocks starting at the given byte offsets."""
    headers = arrays.sliding_byte_view(data, _HEADER_DTYPE)[block_starts]
    deltas = np.zeros((len(block_starts), BLOCK_SIZE), np.uint32)
    for bit, blocks, offsets in _locate_bit_planes(headers, block_starts):
        plane = np.zeros(len(block_starts), _PLANE_DTYPE)
        plane[blocks] = arrays.sliding_byte_view(data, _PLANE_DTYPE)[offsets]
        bits = np.unpackbits(plane.view(np.uint8), bitorder="little").reshape(
            -1, BLOCK_SIZE
        )
        deltas |= bits.astype(np.uint32) << bit
    blocks, offsets = _locate_exceptions(headers, block_starts)
    patches = np.zeros(len(offsets), np.uint32)
    for byte in range(headers["patch"].max(initial=0)):
        has_byte = headers["patch"][blocks] > byte
        patches[has_byte] |= (
            data[offsets[has_byte] + 1 + byte].astype(np.uint32) << 8 * byte
        )
    deltas[blocks, data[offsets]] |= patches << headers["width"][blocks]
    return (deltas + headers["base"][:, None]).ravel()


def _locate_bit_planes(headers: np.ndarray, block_starts: np.ndarray):
    """Yield each bit position, the blocks that store its plane, and the planes' byte offsets."""
    for bit in range(headers["width"].max(initial=0)):
        blocks = np.flatnonzero(headers["width"] > bit)
        yield bit, blocks, block_starts[
            blocks
        ] + _HEADER_DTYPE.itemsize + bit * _PLANE_DTYPE.itemsize


def _locate_exceptions(
    headers: np.ndarray, block_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the block index and byte offset of each exception."""
    blocks, local_indices = arrays.expand_counts(headers["exceptions"])
    exception_starts = (
        block_starts
        + _HEADER_DTYPE.itemsize
        + headers["width"].astype(int) * _PLANE_DTYPE.itemsize
    )
    return blocks, exception_starts[blocks] + local_indices * (
        1 + headers["patch"][blocks]
    )


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(float))[1]
