"""Distances between smoothed term distributions stored as sorted sparse arrays.

All terms missing from a group have the same weight. The distance over the full vocabulary therefore
only needs per-term work for terms present in either group; the rest take one multiplication.
"""

from typing import NamedTuple

import numpy as np

from panelkit.llm.batches import Ragged

# Number of consecutive needles per lane. Within a lane, each search resumes from the previous one.
_LANE_NEEDLES = 32


class TermWeighting(NamedTuple):
    """Weights each term as 1 plus the exact floor of its smoothed probability times ``scale``."""

    smoothing: int
    scale: int

    def prices(self, counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
        """Compute term weights. Each total is the sum of a group's smoothed counts."""
        counts = counts + self.smoothing
        large = np.flatnonzero(counts >= 2**63 // self.scale)
        scaled = counts * self.scale // totals
        scaled[large] = (
            counts[large].astype(object) * self.scale // totals[large].astype(object)
        )
        return scaled + 1


class SparseTermCounts(NamedTuple):
    """One side of a batch of group pairs: sorted term ids, their counts, and smoothed totals."""

    ids: Ragged
    counts: np.ndarray
    masses: np.ndarray


def compute_l1_distances(
    short: SparseTermCounts,
    long: SparseTermCounts,
    vocab_sizes: np.ndarray,
    weighting: TermWeighting,
) -> np.ndarray:
    """Return the L1 distance between each pair's term weights over its full vocabulary.

    The search is fastest when ``short`` holds the shorter array of each pair.
    """
    sides = short, long
    pair_ids = [side.ids.owners for side in sides]
    weights = [
        weighting.prices(side.counts, side.masses[idx])
        for side, idx in zip(sides, pair_ids)
    ]
    defaults = [
        weighting.prices(np.zeros_like(side.masses), side.masses) for side in sides
    ]
    shared = intersect(
        *(idx << 32 | side.ids.values for side, idx in zip(sides, pair_ids))
    )

    # First treat every term as missing from the other group, then correct the shared terms.
    diffs = [
        np.abs(weights[side] - defaults[1 - side][pair_ids[side]]) for side in (0, 1)
    ]
    diffs[0][shared[0]], diffs[1][shared[1]] = (
        np.abs(weights[0][shared[0]] - weights[1][shared[1]]),
        0,
    )
    n_shared = np.bincount(pair_ids[0][shared[0]], minlength=len(vocab_sizes))
    n_absent = vocab_sizes - short.ids.lengths - long.ids.lengths + n_shared
    sums = (
        np.diff(np.r_[0, np.cumsum(d)][side.ids.offsets])
        for side, d in zip(sides, diffs)
    )
    return sum(sums) + n_absent * np.abs(defaults[0] - defaults[1])


def intersect(
    needles: np.ndarray, haystack: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the common values in two sorted arrays, using galloping search.

    See Bentley and Yao (1976). Each search is logarithmic in the distance from the previous result,
    so intersecting a short array with a long one is roughly linear in the short one's length.
    Searches are vectorized across lanes.
    """
    haystack = np.append(haystack, np.iinfo(np.int64).max)
    positions = np.zeros(len(needles), np.int64)
    cursors = positions[::_LANE_NEEDLES].copy()
    for i in range(_LANE_NEEDLES):
        targets = needles[i::_LANE_NEEDLES].copy()
        positions[i::_LANE_NEEDLES] = cursors = _galloping_search(
            haystack, targets, cursors[: len(targets)]
        )
    hits = np.flatnonzero(haystack[positions] == needles)
    return hits, positions[hits]


def _galloping_search(
    haystack: np.ndarray, needles: np.ndarray, start: np.ndarray
) -> np.ndarray:
    """Return each needle's lower bound: the first index from its start with a value >= needle."""
    low, high, stride = start.copy(), start.copy(), 1
    active = np.flatnonzero(haystack[high] < needles)
    while len(active):
        low[active] = high[active] + 1
        high[active] = probes = np.minimum(high[active] + stride, len(haystack) - 1)
        active = active[haystack[probes] < needles[active]]
        stride = 2 * stride

    pending = np.flatnonzero(low < high)
    while len(pending):
        middle = (low[pending] + high[pending]) // 2
        below = haystack[middle] < needles[pending]
        low[pending[below]], high[pending[~below]] = middle[below] + 1, middle[~below]
        pending = pending[low[pending] < high[pending]]
    return low
