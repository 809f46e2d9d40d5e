"""Out-of-bag (OOB) scores and feature importance for random forests.

Each bootstrap sample omits about 37% of the rows, so no holdout set is needed. Sample membership is
derived from a hash of the row and the tree, so nothing has to be stored during training.

Importance is the increase in loss when a feature is masked. Permutation importance would need one
shuffle per feature. Instead, a row is routed to a random child at every split on the masked feature
(Ishwaran, 2007), which evaluates all features in one pass and each row independently.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions.hashing import mix64
from panelkit.models.forest import RandomForest, bag_weights
from panelkit.models.splitting import Candidates, gini, quantile_candidates
from panelkit.models.training import (
    FEATURES,
    Block,
    TrainingSet,
    map_features,
    to_arrays,
)
from panelkit.models.tree import Router, Trees, descend
from panelkit.operators.reshape import union_all
from panelkit.storage import materialize

_IMPORTANCE_SCHEMA = (
    "feature string, width long, splits long, impurity_share double, loss_increase double, "
    "std_error double"
)


def out_of_bag_scores(
    forest: RandomForest, train: TrainingSet, sizes: Sequence[int] = ()
) -> DataFrame:
    """Return each training row's OOB ``score`` and its number of OOB trees, ``votes``.

    Each row appears once per forest size in ``sizes`` (default: the full forest), scored using the
    first ``trees`` trees. The score is null if the row is in-bag for all of them, or if the
    training set contains only one class.
    """
    sizes = sorted(set(sizes)) or [forest.trees]
    if not 1 <= sizes[0] <= sizes[-1] <= forest.trees:
        raise ValueError(f"The sizes must lie between 1 and {forest.trees}")

    def sum_votes(
        tree_ids: range, tree_batches: Sequence[Trees], matrix: np.ndarray
    ) -> dict:
        bin_codes = candidates.codes(matrix[:, :-1])
        hashes = mix64(matrix[:, -1])
        totals, votes = np.zeros((2, len(sizes), len(matrix)))
        for tree_id, (batch, root, key) in zip(
            tree_ids, _iter_trees(forest, tree_ids, tree_batches)
        ):
            oob_rows = np.flatnonzero(bag_weights(hashes, key) == 0)
            size_idx = np.digitize(tree_id, sizes)
            leaves = descend(Router.of(batch, forest.depth), bin_codes, oob_rows, root)
            totals[size_idx:, oob_rows] += batch.value[leaves]
            votes[size_idx:, oob_rows] += 1
        return {"total": to_arrays(totals.T), "votes": to_arrays(votes.T)}

    zeros = F.array_repeat(F.lit(0.0), len(sizes))
    partial_dfs = [train.rows.withColumns({"total": zeros, "votes": zeros})]
    if train.has_both_classes:
        candidates = quantile_candidates(train, forest.bins)
        indexed_df = train.rows.withColumn(
            FEATURES, F.array_append(FEATURES, train.position())
        )
        added_schema = "total array<double>, votes array<double>"
        partial_dfs = [
            materialize(
                map_features(indexed_df, partial(sum_votes, *part), added_schema)
            )
            for part in forest.with_settings(trees=sizes[-1]).grow_in_parts(
                train, candidates
            )
        ]
    votes_by_size = F.inline(
        F.arrays_zip(F.lit(sizes).alias("trees"), "total", "votes")
    )
    votes_df = union_all(partial_dfs).select(train.key, train.label, votes_by_size)
    return votes_df.groupBy(train.key, train.label, "trees").agg(
        F.sum("votes").cast("long").alias("votes"),
        F.try_divide(F.sum("total"), F.sum("votes")).alias("score"),
    )


def feature_importance(
    forest: RandomForest, train: TrainingSet, feature_names: Sequence[str]
) -> DataFrame:
    """Compute impurity-based and OOB importance metrics for each ``feature``.

    ``feature_names`` names each position in the feature vector. Positions with the same name, such
    as a one-hot encoded category, are evaluated as one group of size ``width``.

    ``splits`` and ``impurity_share`` are in-bag metrics, biased towards high-cardinality features.
    ``loss_increase`` is the average increase in a tree's OOB mean squared error when the feature is
    masked, and ``std_error`` estimates its variation across seeds. Metrics that cannot be computed,
    e.g. when the training set contains only one class, are null.
    """
    if train.size and len(feature_names) != train.width:
        raise ValueError(f"Need {train.width} names, not {len(feature_names)}")
    features, group_of, widths = np.unique(
        feature_names, return_inverse=True, return_counts=True
    )
    split_counts = np.zeros(len(features), int)
    gains = np.zeros(len(features))
    tree_sums = [np.zeros((0, len(features) + 1))]
    if train.has_both_classes:
        candidates = quantile_candidates(train, forest.bins)
        for tree_ids, tree_batches in forest.grow_in_parts(train, candidates):
            for split_features, split_gains in map(_compute_split_gains, tree_batches):
                split_counts += np.bincount(
                    group_of[split_features], minlength=len(features)
                )
                gains += np.bincount(
                    group_of[split_features], split_gains, len(features)
                )
            trees = list(_iter_trees(forest, tree_ids, tree_batches))
            losses = train.prepared(
                partial(_compute_loss_increases, trees, candidates, group_of)
            )
            tree_sums.append(losses.sum(np.asarray))

    sums = np.concatenate(tree_sums)
    sums = sums[sums[:, -1] > 0]
    increases = sums[:, :-1] / sums[:, -1:]
    nulls = pa.nulls(len(features), pa.float64())
    columns = {
        "feature": features,
        "width": widths,
        "splits": split_counts,
        "impurity_share": gains / gains.sum() if gains.sum() > 0 else nulls,
        "loss_increase": increases.mean(axis=0) if len(sums) else nulls,
        "std_error": (
            increases.std(axis=0, ddof=1) / len(sums) ** 0.5 if len(sums) > 1 else nulls
        ),
    }
    return train.rows.sparkSession.createDataFrame(
        pa.table(columns), _IMPORTANCE_SCHEMA
    )


def _iter_trees(
    forest: RandomForest, tree_ids: range, tree_batches: Sequence[Trees]
) -> Iterator[tuple]:
    """Iterate over (tree batch, root, hash key) for each tree in one part of a forest."""
    keys = iter(forest.tree_keys(tree_ids))
    return ((batch, root, next(keys)) for batch in tree_batches for root in batch.roots)


def _compute_split_gains(trees: Trees) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature index and Gini impurity decrease of each split."""
    impurity = gini(trees.weight, trees.weight * trees.value)
    is_split = trees.feature >= 0
    return trees.feature[is_split], impurity[is_split] - impurity[
        trees.children[is_split]
    ].sum(axis=1)


def _compute_loss_increases(
    trees: Sequence[tuple], candidates: Candidates, group_of: np.ndarray, block: Block
) -> tuple[np.ndarray]:
    """Return, per tree, the squared error increase for each masked group, then the OOB row count."""
    bin_codes = candidates.codes(block.features)
    hashes = mix64(block.start + np.arange(len(bin_codes)))
    sums = np.zeros((len(trees), group_of.max() + 2))
    for tree_sums, (batch, root, key) in zip(sums, trees):
        oob_rows = np.flatnonzero(bag_weights(hashes, key) == 0)
        row, group, leaf = _traverse_with_masked_groups(
            batch, root, group_of, bin_codes[oob_rows], hashes[oob_rows] ^ key
        )
        errors = (block.labels[oob_rows[row]] - batch.value[leaf]) ** 2
        is_masked = group >= 0
        tree_sums[:-1] = np.bincount(
            group[is_masked], (errors - errors[row])[is_masked], len(tree_sums) - 1
        )
        tree_sums[-1] = len(oob_rows)
    return (sums,)


def _traverse_with_masked_groups(
    trees: Trees,
    root: int,
    group_of: np.ndarray,
    bin_codes: np.ndarray,
    hashes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, masked feature group and leaf for every traversal of one tree.

    Unmasked traversals come first, with group -1. A masked traversal branches off at the first
    split on each group along the row's path; groups not on that path cannot change its leaf. At a
    masked split, a child is chosen at random in proportion to its weight.
    """
    num_rows = len(bin_codes)
    row = np.arange(num_rows)
    masked_group = np.full(num_rows, -1)
    node = np.full(num_rows, root)
    node_group = np.append(group_of, -1)[trees.feature]
    seen_groups = np.full((1, num_rows), -1)
    for level in count():
        group = node_group[node[:num_rows]]
        new_rows = np.flatnonzero((seen_groups != group).all(axis=0))
        seen_groups = np.vstack([seen_groups, group])
        row = np.r_[row, new_rows]
        masked_group = np.r_[masked_group, group[new_rows]]
        node = np.r_[node, node[new_rows]]

        active = np.flatnonzero(trees.feature[node] >= 0)
        if not len(active):
            return row, masked_group, node
        active_nodes = node[active]
        active_rows = row[active]
        actual_side = (
            bin_codes[active_rows, trees.feature[active_nodes]]
            > trees.threshold[active_nodes]
        )
        uniform = mix64(hashes[active_rows] + np.uint64(level)) / 2.0**64
        random_side = (
            uniform * trees.weight[active_nodes]
            < trees.weight[trees.children[active_nodes, 1]]
        )
        side = np.where(
            node_group[active_nodes] == masked_group[active], random_side, actual_side
        )
        node[active] = trees.children[active_nodes, side.astype(int)]
