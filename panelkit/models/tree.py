"""Decision trees, grown level by level from histograms aggregated in Spark.

MLlib's classification tree is unsuitable for ranking rare outcomes: it merges sibling leaves with
the same majority class, which discards most of their scores.
"""

from collections.abc import Callable, Hashable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.models.classifier import SCORES, Classifier
from panelkit.models.splitting import (
    HISTOGRAM_SCHEMA,
    IMPURITIES,
    SPLITS_SCHEMA,
    find_best_splits,
    build_histogram,
    quantile_candidates,
)
from panelkit.models.training import Block, TrainingSet, map_features, to_arrays

# Node limit for trees that are sent to every task (about 100 MB).
MAX_NODES = 2_000_000

_NODES_PER_TASK = 64


class Trees(NamedTuple):
    """The nodes of one or more trees, stored as parallel arrays. Leaves have feature -1.

    A row goes to the right child if its feature exceeds the threshold. ``weight`` is a node's
    training row count and ``value`` is its positive rate.
    """

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    weight: np.ndarray
    value: np.ndarray

    @classmethod
    def unsplit(cls, num_trees: int) -> "Trees":
        """Create ``num_trees`` trees, each with only an empty root node."""
        return cls(
            np.arange(num_trees),
            *_make_leaves(np.zeros(num_trees), np.zeros(num_trees)),
        )

    def with_leaves(self, weight: np.ndarray, value: np.ndarray) -> "Trees":
        """Return a copy with new leaf nodes appended."""
        return Trees(
            self.roots, *map(np.concatenate, zip(self[1:], _make_leaves(weight, value)))
        )

    def descend(self, matrix: np.ndarray, start: int | np.ndarray) -> np.ndarray:
        """Return the leaf index for each row, traversing from node ``start``."""
        nodes = np.full(len(matrix), start)
        active_rows = np.flatnonzero(self.feature[nodes] >= 0)
        while len(active_rows):
            current = nodes[active_rows]
            goes_right = (
                matrix[active_rows, self.feature[current]] > self.threshold[current]
            )
            nodes[active_rows] = current = self.children[
                current, goes_right.astype(int)
            ]
            active_rows = active_rows[self.feature[current] >= 0]
        return nodes

    def cut_back(self, depth: int, min_split: int) -> np.ndarray:
        """Return node values as if the trees were pruned to ``depth`` and ``min_split``."""
        value = self.value.copy()
        nodes = self.roots
        pruned = np.zeros(len(self.roots), bool)
        while len(nodes):
            internal = self.feature[nodes] >= 0
            pruned = (pruned | (self.weight[nodes] < min_split) | (depth <= 0))[
                internal
            ]
            parents = nodes[internal]
            value[self.children[parents[pruned]]] = value[parents[pruned], None]
            nodes = self.children[parents].ravel()
            pruned = pruned.repeat(2)
            depth = depth - 1
        return value


class Router(NamedTuple):
    """Compact trees over uint8 bin codes, optimized for serialization and traversal.

    Siblings are adjacent and leaves point to themselves, so all rows take the same number of steps.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    depth: int

    @classmethod
    def of(cls, trees: Trees, depth: int) -> "Router":
        """Build a router from trees of at most ``depth`` levels whose thresholds are bin codes."""
        internal = trees.feature >= 0
        left = np.where(
            internal, trees.children[:, 0], np.arange(len(internal))
        ).astype(np.int32)
        threshold = np.where(internal, trees.threshold, 255).astype(np.uint8)
        return cls(trees.feature.clip(0).astype(np.int32), threshold, left, depth)


def descend(
    router: tuple, codes: np.ndarray, rows: np.ndarray, root: int = 0
) -> np.ndarray:
    """Return leaf indices for the given ``rows`` of ``codes``, using the fields of a ``Router``."""
    feature, threshold, left, depth = router
    nodes = np.full(len(rows), root)
    row_offsets = rows * codes.shape[1]
    for _ in range(depth):
        values = codes.take(row_offsets + feature.take(nodes))
        nodes = left.take(nodes) + (values > threshold.take(nodes))
    return nodes


def grow_trees(
    find_splits: Callable[[Trees, np.ndarray], dict],
    num_trees: int,
    depth: int,
    min_split: int,
) -> Trees:
    """Grow trees level by level. ``find_splits`` returns the best split for each active node."""
    trees = Trees.unsplit(num_trees)
    is_active = np.ones(num_trees, bool)
    for _ in range(depth):
        trees, is_active = add_level(trees, find_splits(trees, is_active), min_split)
        if not is_active.any():
            break
    return trees


def add_level(
    trees: Trees, best_splits: dict, min_split: int
) -> tuple[Trees, np.ndarray]:
    """Apply ``best_splits`` (``SPLITS_SCHEMA``) and return the new trees and active node mask."""
    trees = Trees(*map(np.copy, trees))
    trees.weight[best_splits["node"]] = best_splits["weight"]
    trees.value[best_splits["node"]] = best_splits["positive"] / best_splits["weight"]
    is_valid = (best_splits["feature"] >= 0) & _is_splittable(trees, min_split)[
        best_splits["node"]
    ]
    splits = {name: column[is_valid] for name, column in best_splits.items()}

    first_child = len(trees.value)
    trees.feature[splits["node"]] = splits["feature"]
    trees.threshold[splits["node"]] = splits["threshold"]
    trees.children[splits["node"]] = first_child + np.arange(
        2 * is_valid.sum()
    ).reshape(-1, 2)
    weight, positive = (
        np.c_[splits[name] - splits[f"right_{name}"], splits[f"right_{name}"]].ravel()
        for name in ("weight", "positive")
    )
    trees = trees.with_leaves(weight, positive / weight)
    return trees, _is_splittable(trees, min_split) & (
        np.arange(len(trees.value)) >= first_child
    )


def _grow_distributed(
    train: TrainingSet, depth: int, min_split: int, criterion: str, bins: int
) -> Trees:
    """Grow a tree with one pass over the training rows per level."""
    candidates = quantile_candidates(train, bins)

    def prepare_block(block: Block) -> tuple:
        return (block.features, block.labels, candidates.entries(block.features))

    def select_splits(histogram: pa.Table) -> pa.Table:
        histogram = histogram.sort_by([("node", "ascending"), ("slot", "ascending")])
        return pa.table(
            find_best_splits(_to_numpy_columns(histogram), candidates, criterion)
        )

    def find_splits(trees: Trees, is_active: np.ndarray) -> dict:
        if len(trees.value) > MAX_NODES:
            raise ValueError(
                f"The trees outgrew {MAX_NODES} nodes; lower depth or raise min_split"
            )

        def build_block_histogram(features, labels, entries) -> Iterator[dict]:
            nodes = trees.descend(features, 0)
            yield build_histogram(
                entries, nodes, is_active[nodes].astype(float), labels
            )

        histogram_df = (
            blocks.emit(build_block_histogram, HISTOGRAM_SCHEMA)
            .groupBy("node", "slot")
            .agg(F.sum("weight").alias("weight"), F.sum("positive").alias("positive"))
        )
        node_groups = histogram_df.groupBy(F.floor(F.col("node") / _NODES_PER_TASK))
        splits = node_groups.applyInArrow(select_splits, SPLITS_SCHEMA).toArrow()
        return _to_numpy_columns(splits.sort_by("node"))

    with train.cached(prepare_block) as blocks:
        return grow_trees(find_splits, 1, depth, min_split)


@dataclass(frozen=True)
class DecisionTree(Classifier):
    """A decision tree classifier that scores each row with the positive rate of its leaf.

    ``criterion`` is ``gini`` or ``entropy``. Nodes with fewer than ``min_split`` rows are not
    split. Each feature has up to ``bins`` quantile-based candidate thresholds.
    """

    criterion: str = "gini"
    depth: int = 5
    min_split: int = 2
    bins: int = 64

    def shared_fit(self) -> Hashable:
        return self.criterion, self.bins

    def fit(self, train: TrainingSet) -> Trees:
        """Fit and return a tree rooted at node 0."""
        if self.criterion not in IMPURITIES or self.depth < 1:
            raise ValueError(
                f"Need a criterion of {list(IMPURITIES)} and a positive depth: {self}"
            )
        return _grow_distributed(
            train, self.depth, self.min_split, self.criterion, self.bins
        )

    @classmethod
    def fit_and_score(
        cls, models: Sequence[Self], train: TrainingSet, test_df: DataFrame
    ) -> DataFrame:
        largest_model = models[0].with_settings(
            depth=max(model.depth for model in models),
            min_split=min(model.min_split for model in models),
        )
        tree = largest_model.fit(train)
        values = np.column_stack(
            [tree.cut_back(model.depth, model.min_split) for model in models]
        )
        return map_features(
            test_df,
            lambda matrix: {SCORES: to_arrays(values[tree.descend(matrix, 0)])},
            f"{SCORES} array<double>",
        )


def _make_leaves(weight: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, ...]:
    count = len(weight)
    return np.full(count, -1), np.zeros(count), np.zeros((count, 2), int), weight, value


def _is_splittable(trees: Trees, min_split: int) -> np.ndarray:
    return (trees.weight >= min_split) & (trees.value > 0) & (trees.value < 1)


def _to_numpy_columns(table: pa.Table) -> dict[str, np.ndarray]:
    return {name: table[name].to_numpy() for name in table.column_names}
