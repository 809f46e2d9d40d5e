"""A mergeable sketch of weighted values, bounded in size and independent of merge order.

Values in a group share a cell (histogram bin) if their doubles differ only in the low-order bits.
The sketch drops the fewest bits needed to stay within the cell limit, so groups with few distinct
values are stored exactly. Each cell is represented by its minimum and maximum. Merging the sketches
of any partitioning of the data therefore gives exactly the sketch of the full dataset.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

POINTS_SCHEMA = "group long, value double, weight double, positive double"


class Cells(NamedTuple):
    """Value ranges with their total and positive weights, sorted by group and value."""

    group: np.ndarray
    low: np.ndarray
    high: np.ndarray
    weight: np.ndarray
    positive: np.ndarray

    def points(self) -> "Points":
        """Convert each cell to its endpoints, assigning all of its weight to the lower bound."""
        group, low, high, weight, positive = self
        range_indices = np.flatnonzero(low < high)
        upper_points = group[range_indices], high[range_indices], 0, 0
        fields = zip((group, low, weight, positive), upper_points)
        return Points(
            *(np.insert(field, range_indices + 1, upper) for field, upper in fields)
        )


class Points(NamedTuple):
    """Weighted values, sorted by group and value."""

    group: np.ndarray
    value: np.ndarray
    weight: np.ndarray
    positive: np.ndarray

    @classmethod
    def merged(cls, sketches: Iterable[Iterable[np.ndarray]]) -> "Points":
        """Concatenate the points of several sketches and sort them by group and value."""
        points = cls(*map(np.concatenate, zip(*sketches)))
        order = np.lexsort((points.value, points.group))
        return cls(*(field[order] for field in points))

    def cells(self, max_cells: int) -> Cells:
        """Bin the points into at most ``max_cells`` cells per group; requires ``max_cells >= 2``."""
        # Adding zero turns -0.0 into 0.0.
        bits = (self.value + 0.0).view(np.uint64)
        diff_bits = bits ^ np.roll(bits, 1)
        # The mask keeps a long run of ones from rounding up to the next power of two.
        bit_lengths = np.frexp(diff_bits & ~(diff_bits >> 1))[1]
        is_group_start = np.diff(self.group, prepend=-1) != 0
        boundaries = np.flatnonzero((bit_lengths > 0) & ~is_group_start)
        group_ids = np.cumsum(is_group_start)[boundaries]
        over_limit = np.bincount(group_ids) >= max_cells
        if over_limit.any():
            boundaries = boundaries[over_limit[group_ids]]
            group_ids = np.cumsum(over_limit)[group_ids[over_limit[group_ids]]] - 1
            length_counts = np.bincount(
                group_ids * 65 + bit_lengths[boundaries],
                minlength=65 * over_limit.sum(),
            )
            tail_counts = length_counts.reshape(-1, 65)[:, ::-1].cumsum(axis=1)[:, ::-1]
            bit_lengths[
                boundaries[tail_counts[group_ids, bit_lengths[boundaries]] >= max_cells]
            ] = 0
        starts = np.flatnonzero(is_group_start | (bit_lengths > 0))
        return Cells(
            self.group[starts],
            self.value[starts],
            np.maximum.reduceat(self.value, starts),
            np.add.reduceat(self.weight, starts),
            np.add.reduceat(self.positive, starts),
        )

    def summary(self, max_cells: int) -> "Points":
        """Compress the points by binning them into ``cells`` and returning the endpoints."""
        return self.cells(max_cells).points()
