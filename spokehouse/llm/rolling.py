"""Sliding-window hashes and minima over an array, computed in log2(width) vectorized passes."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

_MULTIPLIER = np.uint64(0xFF51AFD7ED558CCD)

# In periodic text, one anchor's run can grow without bound. Stop merging at this length to keep segments short.
_MAX_RUN = 256


class Runs(NamedTuple):
    """Runs of consecutive windows that share an anchor."""

    starts: np.ndarray
    counts: np.ndarray
    anchors: np.ndarray

    def where(self, mask: np.ndarray) -> "Runs":
        return Runs(self.starts[mask], self.counts[mask], self.anchors[mask])

    def rows(self) -> Iterator[tuple[int, int, int]]:
        """Yield ``(start, count, anchor)`` for each run, merging adjacent runs with the same anchor hash."""
        start, count, anchor = 0, 0, None
        for run in zip(
            self.starts.tolist(),
            self.counts.tolist(),
            self.anchors.view(np.int64).tolist(),
        ):
            if run[2] == anchor and run[0] == start + count and count < _MAX_RUN:
                count += run[1]
                continue
            if count:
                yield start, count, anchor
            start, count, anchor = run
        if count:
            yield start, count, anchor


NO_RUNS = Runs(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash every window of ``width`` consecutive unsigned 64-bit values."""
    return _sliding_reduce(values, width, _mix)


def substring_hashes(text: bytes, length: int) -> np.ndarray:
    """Hash every substring of ``length`` bytes. Reading eight bytes at each offset saves the first three passes."""
    item_size = 8 if length >= 8 else 1
    values = np.ndarray(
        max(len(text) - item_size + 1, 0), f"<u{item_size}", text, strides=1
    )
    return _sliding_reduce(values.astype(np.uint64), length, _mix, reach=item_size)


def minimizers(hashes: np.ndarray, width: int) -> Runs:
    """Anchor each window of ``width`` hashes at its minimum by upper 32 bits, taking the leftmost on ties.

    Each selected position produces one run.
    """
    sort_keys = hashes & 0xFFFFFFFF00000000 | np.arange(len(hashes), dtype=np.uint64)
    minima = _sliding_reduce(sort_keys, width, np.minimum)
    is_boundary = np.ones(len(minima) + 1, bool)
    is_boundary[1:-1] = minima[1:] != minima[:-1]
    boundaries = is_boundary.nonzero()[0]
    return Runs(
        boundaries[:-1],
        boundaries[1:] - boundaries[:-1],
        hashes[minima[boundaries[:-1]].astype(np.uint32)],
    )


def _mix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * _MULTIPLIER
    mixed ^= mixed >> 29
    mixed += right
    return mixed


def _sliding_reduce(
    values: np.ndarray, width: int, combine: Callable, reach: int = 1
) -> np.ndarray:
    while reach < width:
        step = min(reach, width - reach)
        values = combine(values[:-step], values[step:])
        reach = reach + step
    return values
