"""Bit-sliced Hamming-distance search that compares 64 fingerprints per machine word."""

from collections.abc import Iterator

import numpy as np

from geoenrich.llm import arrays

FINGERPRINT_BITS = 64

_LANES = 64
_BLOCKS_PER_BATCH = 1 << 13
_PLANES_BETWEEN_CHECKS = 8
_LOW_LANE_MASKS = np.array([(1 << count) - 1 for count in range(_LANES + 1)], np.uint64)


def find_component_roots(
    fingerprints: np.ndarray, group_sizes: np.ndarray, radius: int
) -> np.ndarray:
    """Return the lowest index in each fingerprint's connected component.

    Groups are contiguous, and fingerprints in a group are linked if their Hamming distance is at
    most `radius`. Pairs are merged with union-find as they are found.
    """
    roots = np.arange(len(fingerprints))
    for pairs in find_close_pairs(fingerprints, group_sizes, radius):
        while (pairs := pairs[:, roots[pairs[0]] != roots[pairs[1]]]).size:
            pair_roots = roots[pairs]
            np.minimum.at(roots, pair_roots.max(axis=0), pair_roots.min(axis=0))
            while (roots[roots] != roots).any():
                roots = roots[roots]
    return roots


def find_close_pairs(
    fingerprints: np.ndarray, group_sizes: np.ndarray, radius: int
) -> Iterator[np.ndarray]:
    """Yield bounded batches of same-group index pairs i < j within Hamming distance `radius`."""
    planes = _to_bit_planes(fingerprints)
    starts = np.arange(1, len(fingerprints) + 1)
    ends = np.repeat(np.cumsum(group_sizes), group_sizes)
    block_counts = (ends - 1) // _LANES - starts // _LANES + 1
    for batch in arrays.blocks(block_counts, _BLOCKS_PER_BATCH):
        queries, block_offsets = arrays.expand_counts(block_counts[batch])
        queries += batch.start
        blocks = starts[queries] // _LANES + block_offsets
        start_mask, end_mask = (
            _LOW_LANE_MASKS[np.clip(bound[queries] - blocks * _LANES, 0, _LANES)]
            for bound in (starts, ends)
        )
        hits, lane_masks = _compare_blocks(
            planes, fingerprints[queries], blocks, end_mask & ~start_mask, radius
        )
        hit_indices, lane_indices = np.nonzero(_bits(lane_masks))
        yield np.stack(
            [
                queries[hits[hit_indices]],
                blocks[hits[hit_indices]] * _LANES + lane_indices,
            ]
        )


def _compare_blocks(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    active_lanes: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each query with its block's active lanes; return matching indices and lane masks.

    Word k of the counter holds bit k of 64 distances. The counter is biased to overflow when a
    distance exceeds `radius`, which deactivates that lane. Blocks with no active lanes are pruned.
    """
    counter_bits = max(radius.bit_length(), 1)
    bias = 2**counter_bits - 1 - radius
    counter = [
        np.full(len(active_lanes), _LOW_LANE_MASKS[_LANES * (bias >> level & 1)])
        for level in range(counter_bits)
    ]
    active_indices = np.arange(len(active_lanes))
    for plane in range(0, FINGERPRINT_BITS, 2):
        first_diff, second_diff = (
            planes[bit][blocks] ^ -(queries >> np.uint64(bit) & np.uint64(1))
            for bit in (plane, plane + 1)
        )
        # A carry-save adder sums two planes at once and propagates a single carry.
        partial_sum = first_diff ^ second_diff
        counter[0], carry = (
            counter[0] ^ partial_sum,
            first_diff & second_diff | counter[0] & partial_sum,
        )
        for level in range(1, counter_bits):
            counter[level], carry = counter[level] ^ carry, counter[level] & carry
        active_lanes = active_lanes & ~carry
        if (plane + 2) % _PLANES_BETWEEN_CHECKS == 0:
            still_active = np.flatnonzero(active_lanes)
            active_indices, queries, blocks, active_lanes, *counter = (
                values[still_active]
                for values in (active_indices, queries, blocks, active_lanes, *counter)
            )
    return active_indices, active_lanes


def _to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose to bit planes, where planes[b][k] holds bit b of fingerprints 64k to 64k + 63."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % _LANES))
    return np.packbits(_bits(padded).T.copy(), axis=1, bitorder="little").view("<u8")


def _bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, FINGERPRINT_BITS
    )
