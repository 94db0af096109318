"""Suffix sorting by bucket-pointer refinement, for one block of bytes.

Based on Schürmann and Stoye, "An incomplex algorithm for fast suffix array construction" (2007).
"""

import numpy as np

from geoenrich.llm.arrays import sliding_byte_view, run_bounds

Q = 8

_TURNS = 8


def encode_qgrams(data: np.ndarray) -> np.ndarray:
    """Encode the `Q` bytes at each position as an order-preserving integer, zero-padding the end."""
    return sliding_byte_view(
        np.concatenate([data, np.zeros(Q - 1, np.uint8)]), ">u8"
    ).astype(np.uint64)


def sort_suffixes(codes: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array, sorted on at least `depth` bytes, and each suffix's bucket pointer.

    Suffixes are first bucketed by q-gram, and each points to its bucket's last slot. A bucket with
    a known common prefix of k bytes is sorted by the pointers of the suffixes k bytes later, split
    where those differ, and refined recursively. Buckets are processed in sequential batches and
    pointers are updated in place, so later batches can skip an already sorted prefix in one step.
    Suffixes with equal final pointers have a common prefix of at least `depth` bytes.
    """
    size = len(codes)
    suffix_array = np.argsort(codes)
    pointers = np.full(size + 1, -1)
    prefix_lengths = np.full(size + 1, depth)

    def split_buckets(
        slots: np.ndarray, keys: np.ndarray, prefix_length: np.ndarray | int
    ) -> np.ndarray:
        """Create a bucket for each run of equal keys and return the slots that need refining."""
        bounds = run_bounds(keys)
        sizes = np.diff(bounds)
        suffixes = suffix_array[slots]
        pointers[suffixes] = np.repeat(slots[bounds[1:] - 1], sizes)
        prefix_lengths[suffixes] = prefix_length
        return slots[np.repeat(sizes > 1, sizes) & (prefix_length < depth)]

    unsorted = split_buckets(np.arange(size), codes[suffix_array], Q)
    batch_bounds = run_bounds(pointers[suffix_array[unsorted]] * _TURNS // max(size, 1))
    for slots in np.split(unsorted, batch_bounds[1:-1]):
        while len(slots):
            suffixes = suffix_array[slots]
            offsets = prefix_lengths[suffixes]
            shifted_suffixes = np.minimum(suffixes + offsets, size)
            keys = pointers[suffixes] * (size + 1) + pointers[shifted_suffixes]
            sort_order = np.argsort(keys, kind="stable")
            suffix_array[slots] = suffixes[sort_order]
            slots = split_buckets(
                slots,
                keys[sort_order],
                (offsets + prefix_lengths[shifted_suffixes])[sort_order],
            )
    return suffix_array, pointers[:size]


def find_repeated_starts(
    data: np.ndarray, is_valid_start: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the valid starts whose `length` bytes match those at an earlier one."""
    codes = encode_qgrams(data)
    suffix_array, pointers = sort_suffixes(codes, length)
    suffix_array = suffix_array[is_valid_start[suffix_array]]
    same_prefix = pointers[suffix_array[1:]] == pointers[suffix_array[:-1]]
    # Reused pointers can split suffixes that differ only past `length`, so recheck adjacent pairs.
    candidates = np.flatnonzero(~same_prefix)
    for offset in (length - Q, *range(0, length - Q, Q)):
        candidates = candidates[
            codes[suffix_array[candidates] + offset]
            == codes[suffix_array[candidates + 1] + offset]
        ]
    same_prefix[candidates] = True

    is_repeated = is_valid_start.copy()
    is_repeated[
        np.minimum.reduceat(suffix_array, np.flatnonzero(np.append(True, ~same_prefix)))
    ] = False
    return is_repeated
