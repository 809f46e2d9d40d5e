"""Candidate split thresholds and histogram-based split selection for decision trees."""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np

from panelkit.models.sketch import Points
from panelkit.models.training import Block, TrainingSet

# Maximum number of thresholds per feature for ``Candidates.codes`` to fit in a uint8.
MAX_CODED_BINS = 255

_SKETCH_CELLS = 2048


class Candidates(NamedTuple):
    """Sorted ``feature > threshold`` candidate splits. Slot 0 is a sentinel matching all rows."""

    feature: np.ndarray
    threshold: np.ndarray

    @classmethod
    def of(cls, thresholds: Sequence[Sequence[float]]) -> "Candidates":
        """Build candidates from each feature's thresholds, given in ascending order."""
        features = np.repeat(
            np.arange(len(thresholds)), [len(edges) for edges in thresholds]
        )
        return cls(np.r_[-1, features], np.concatenate([[-np.inf], *thresholds]))

    def entries(self, matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and slot indices of the highest threshold exceeded per row and feature.

        The result is sparse: values that exceed no threshold, such as indicator zeros, are omitted.
        """
        rows = [np.arange(len(matrix))]
        slots = [np.zeros(len(matrix), int)]
        offsets = np.searchsorted(self.feature, np.arange(matrix.shape[1] + 1))
        for values, start, end in zip(matrix.T, offsets, offsets[1:]):
            bin_ids = np.searchsorted(self.threshold[start:end], values)
            rows.append(np.flatnonzero(bin_ids))
            slots.append(start + bin_ids[rows[-1]] - 1)
        return np.concatenate(rows, dtype=np.int32), np.concatenate(
            slots, dtype=np.int32
        )

    def first_slots(self, num_features: int) -> np.ndarray:
        """Return each feature's first slot, followed by the end offset of the last feature."""
        return np.searchsorted(self.feature, np.arange(num_features + 1))

    def codes(self, matrix: np.ndarray) -> np.ndarray:
        """Encode each value as a uint8 bin code: how many of its feature's thresholds it exceeds."""
        codes = np.zeros(matrix.shape, np.uint8)
        offsets = self.first_slots(matrix.shape[1])
        for feature in np.flatnonzero(np.diff(offsets)):
            thresholds = self.threshold[offsets[feature] : offsets[feature + 1]]
            codes[:, feature] = np.searchsorted(thresholds, matrix[:, feature])
        return codes

    def on_codes(self) -> "Candidates":
        """Return equivalent candidates whose thresholds apply to the output of ``codes``."""
        ranks = np.arange(len(self.feature)) - np.searchsorted(
            self.feature, self.feature
        )
        return Candidates(self.feature, ranks.astype(float))


def quantile_candidates(train: TrainingSet, bins: int) -> Candidates:
    """Compute up to ``bins`` thresholds per feature from a quantile sketch of all rows.

    A feature with at most ``bins`` distinct values can be split between any two, however rare.
    Sketch cells with more rows than the target bin size are refined by sketching them separately.
    """

    def merge_sketches(*parts: tuple) -> tuple:
        return tuple(Points.merged(parts).summary(_SKETCH_CELLS))

    fences = [np.empty(0)] * train.width
    while True:
        sketches = train.prepared(partial(_sketch_block, fences))
        summary = sketches.sum(lambda *fields: fields, add=merge_sketches, finish=tuple)
        cells = Points(*summary).cells(_SKETCH_CELLS)
        oversized = (cells.weight > train.size / bins) & (cells.low < cells.high)
        masks = [cells.group >> 32 == feature for feature in range(train.width)]
        if not oversized.any():
            break
        edges = np.stack([np.nextafter(cells.low, -np.inf), cells.high], axis=1)
        fences = [
            np.union1d(fence, edges[mask & oversized])
            for fence, mask in zip(fences, masks)
        ]

    def get_thresholds(high: np.ndarray, weight: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(weight.cumsum(), np.arange(bins) * train.size / bins)
        return (
            high[:-1]
            if len(high) <= bins
            else high[np.unique(indices.clip(max=len(high) - 2))]
        )

    return Candidates.of(
        [get_thresholds(cells.high[mask], cells.weight[mask]) for mask in masks]
    )


def _sketch_block(fences: Sequence[np.ndarray], block: Block) -> tuple:
    """Sketch a block. Group IDs pack the feature (high bits) and the fence interval (low bits)."""
    parts = []
    for feature, column in enumerate(block.features.T):
        values, counts = np.unique(column, return_counts=True)
        groups = feature << 32 | np.searchsorted(fences[feature], values)
        parts.append((groups, values, counts.astype(float), np.zeros(len(values))))
    return tuple(Points.merged(parts).summary(_SKETCH_CELLS))


def gini(weight: np.ndarray, positive: np.ndarray) -> np.ndarray:
    """Return the Gini impurity multiplied by the node weight."""
    return 2 * positive * (weight - positive) / np.maximum(weight, 1e-300)


def entropy(weight: np.ndarray, positive: np.ndarray) -> np.ndarray:
    """Return the entropy multiplied by the node weight."""
    counts = weight, positive, weight - positive
    total_term, *class_terms = (
        count * np.log(np.maximum(count, 1e-300)) for count in counts
    )
    return total_term - sum(class_terms)


IMPURITIES = {"gini": gini, "entropy": entropy}

HISTOGRAM_SCHEMA = "node long, slot long, weight double, positive double"
SPLITS_SCHEMA = (
    "node long, weight double, positive double, feature long, threshold double, "
    "right_weight double, right_positive double"
)


def build_histogram(
    entries: tuple[np.ndarray, np.ndarray],
    nodes: np.ndarray,
    weights: np.ndarray,
    labels: np.ndarray,
) -> dict[str, np.ndarray]:
    """Aggregate rows by node and slot into a sorted, sparse histogram (``HISTOGRAM_SCHEMA``)."""
    has_weight = weights[entries[0]] > 0
    rows, slots = (indices[has_weight] for indices in entries)
    keys, key_indices = np.unique(nodes[rows] << 32 | slots, return_inverse=True)
    return {
        "node": keys >> 32,
        "slot": keys & 0xFFFFFFFF,
        "weight": np.bincount(key_indices, weights[rows]).astype(float),
        "positive": np.bincount(key_indices, (weights * labels)[rows]).astype(float),
    }


def segmented_suffix_sums(values: np.ndarray, is_start: np.ndarray) -> np.ndarray:
    """Return inclusive suffix sums per segment: the right-child total for a split at each slot."""
    prefix_sums = np.cumsum(values)
    segment_ends = np.r_[np.flatnonzero(is_start)[1:], len(values)] - 1
    return prefix_sums[segment_ends][np.cumsum(is_start) - 1] - prefix_sums + values


def find_best_splits(
    histogram: dict[str, np.ndarray], candidates: Candidates, criterion: str
) -> dict[str, np.ndarray]:
    """Find each node's minimum-impurity split from a sorted histogram.

    The result follows ``SPLITS_SCHEMA``. The feature is -1 if no candidate separates the rows.
    """
    slot = histogram["slot"]
    weight = histogram["weight"]
    positive = histogram["positive"]
    feature = candidates.feature[slot]
    node_starts = np.flatnonzero(slot == 0)
    node_index = np.cumsum(slot == 0) - 1
    is_start = (slot == 0) | (feature != np.roll(feature, 1))

    right = segmented_suffix_sums(weight, is_start), segmented_suffix_sums(
        positive, is_start
    )
    left = (
        weight[node_starts][node_index] - right[0],
        positive[node_starts][node_index] - right[1],
    )
    impurity = IMPURITIES[criterion]
    cost = np.where(left[0] > 0, impurity(*left) + impurity(*right), np.inf)
    min_cost_indices = np.flatnonzero(
        cost == np.minimum.reduceat(cost, node_starts)[node_index]
    )
    best = min_cost_indices[np.searchsorted(min_cost_indices, node_starts)]

    # Empty slots directly below the best candidate give the same split, so use the gap's midpoint.
    first_slot = np.searchsorted(candidates.feature, feature[best])
    gap_start = np.where(is_start[best], first_slot, slot[best - 1] + 1)
    return {
        "node": histogram["node"][node_starts],
        "weight": weight[node_starts],
        "positive": positive[node_starts],
        "feature": feature[best],
        "threshold": candidates.threshold[gap_start] / 2
        + candidates.threshold[slot[best]] / 2,
        "right_weight": right[0][best],
        "right_positive": right[1][best],
    }
