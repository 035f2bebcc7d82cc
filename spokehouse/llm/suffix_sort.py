"""Suffix array construction using merge sort with logarithmic-time comparisons.

Polynomial prefix hashes give the hash of any substring, so a binary search finds the longest common prefix (LCP) of two
suffixes, and the next byte determines their order. The result is verified against the actual bytes, and the sort is
retried with a different base if a hash collision produced the wrong order.
"""

from collections.abc import Callable
from random import Random

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

PRIME = 2**31 - 1

# Each merge is split into lanes of this many output elements. All lanes advance together in vectorized steps.
_LANE = 16


def sort_suffixes(
    text: bytes, starts: np.ndarray, depth: int, modulus: int = PRIME
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix and LCP arrays for ``starts``, ordered by the first ``depth`` bytes and then by position.

    ``starts`` must be ascending, and each suffix must have at least ``depth`` bytes. Each LCP value is the length of
    the prefix shared with the previous suffix, capped at ``depth``.
    """
    data = np.frombuffer(text + bytes(depth), np.uint8)
    rng = Random(0)
    while True:
        suffix_array = _merge_sort(
            starts, _build_comparator(data, depth, rng.randrange(2, modulus), modulus)
        )
        lcp = _compute_verified_lcp(data, suffix_array, depth)
        if lcp is not None:
            return suffix_array, lcp


def _build_comparator(
    data: np.ndarray, depth: int, base: int, modulus: int
) -> Callable:
    """Build a vectorized less-than-or-equal comparator for the suffixes at offsets ``a`` and ``b``."""
    powers = np.ones(1, np.int64)
    while len(powers) < len(data):
        next_powers = (
            powers[: len(data) - len(powers)]
            * pow(base, len(powers), modulus)
            % modulus
        )
        powers = np.concatenate([powers, next_powers])
    prefix_sums = np.concatenate([[0], np.cumsum(data * powers % modulus)])

    def hash_substrings(length: int) -> np.ndarray:
        # Multiply by descending powers so that hashes are comparable across positions.
        sums = (prefix_sums[length:] - prefix_sums[:-length]) % modulus
        return (sums * powers[::-1][: len(sums)] % modulus).astype(np.int32)

    hash_levels = [
        (1 << bit, hash_substrings(1 << bit))
        for bit in reversed(range((depth - 1).bit_length()))
    ]

    def is_less_or_equal(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        lcp = np.zeros(len(a), np.int64)
        for length, hashes in hash_levels:
            lcp += length * (hashes.take(a + lcp) == hashes.take(b + lcp))
        lcp = np.minimum(lcp, depth - 1)
        return data.take(a + lcp) <= data.take(b + lcp)

    return is_less_or_equal


def _merge_sort(items: np.ndarray, not_after: Callable) -> np.ndarray:
    """Run a stable bottom-up merge sort. Each lane binary-searches for its start offset in both runs, then merges."""
    size, run_length = len(items), 1
    while run_length < size:
        lane_size = min(2 * run_length, _LANE)
        lane_offsets = np.arange(0, size, lane_size)
        start = lane_offsets - lane_offsets % (2 * run_length)
        middle = np.minimum(start + run_length, size)
        end = np.minimum(start + 2 * run_length, size)

        left = np.maximum(start, lane_offsets - (end - middle))
        upper_bound = np.minimum(lane_offsets, middle)
        while (active := np.flatnonzero(left < upper_bound)).size:
            pivot = (left[active] + upper_bound[active]) // 2
            in_order = not_after(
                items[pivot], items[middle[active] + lane_offsets[active] - pivot - 1]
            )
            left[active[in_order]], upper_bound[active[~in_order]] = (
                pivot[in_order] + 1,
                pivot[~in_order],
            )
        right = middle + lane_offsets - left

        merged = np.empty((len(lane_offsets), lane_size), items.dtype)
        for step in range(lane_size):
            a = items.take(left, mode="clip")
            b = items.take(right, mode="clip")
            take_left = (left < middle) & ((right >= end) | not_after(a, b))
            merged[:, step] = np.where(take_left, a, b)
            left, right = left + take_left, right + ~take_left
        items = merged.ravel()[:size]
        run_length = 2 * run_length
    return items


def _compute_verified_lcp(
    data: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray | None:
    """Compute the LCP array from the actual bytes, or return ``None`` if any adjacent suffixes are out of order."""
    prefixes = sliding_window_view(data, depth)[suffix_array]
    first_mismatch = (prefixes[1:] != prefixes[:-1]).argmax(axis=1)
    prev_bytes = data[suffix_array[:-1] + first_mismatch]
    next_bytes = data[suffix_array[1:] + first_mismatch]
    if np.any(
        np.where(
            prev_bytes == next_bytes,
            suffix_array[:-1] >= suffix_array[1:],
            prev_bytes > next_bytes,
        )
    ):
        return None
    return np.concatenate(
        [[0], np.where(prev_bytes == next_bytes, depth, first_mismatch)]
    )[: len(suffix_array)]
