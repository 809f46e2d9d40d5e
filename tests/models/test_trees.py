from pathlib import Path

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from panelkit.models.sketch import Points
from panelkit.models.splitting import quantile_candidates
from panelkit.models.tree import DecisionTree
from panelkit.storage import get_checkpoint_dir
from tests.models.examples import Examples, planted, score_matrix

ARROW_BATCH_SIZE_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"
DATA = planted(800, seed=0)
UNSEEN = planted(400, seed=1)

# Cardinality is low enough that every possible threshold is a split candidate.
BINNED_DATA = Examples(
    np.c_[np.log(DATA.features[:, 0]).round().clip(5, 7), DATA.features[:, 1:]],
    DATA.labels,
)


def impurity(labels, weights, criterion):
    class_probs = (
        np.array([weights[labels == label].sum() for label in (0, 1)]) / weights.sum()
    )
    class_probs = class_probs[class_probs > 0]
    return weights.sum() * (
        1 - class_probs @ class_probs
        if criterion == "gini"
        else -class_probs @ np.log(class_probs)
    )


def brute_force_best_split(features, labels, weights, criterion="gini"):
    """Try every threshold and return the best split's right-child mask, or None if none exists."""
    splits = [
        column > value for column in features.T for value in np.unique(column)[:-1]
    ]
    costs = [
        sum(impurity(labels[mask], weights[mask], criterion) for mask in (s, ~s))
        for s in splits
    ]
    return splits[np.argmin(np.round(costs, 12))] if splits else None


def recursive_tree(features, labels, criterion, depth, min_split):
    scores = np.full(len(labels), labels.mean())
    if depth and len(labels) >= min_split:
        right_mask = brute_force_best_split(
            features, labels, np.ones(len(labels)), criterion
        )
        for mask in () if right_mask is None else (right_mask, ~right_mask):
            scores[mask] = recursive_tree(
                features[mask], labels[mask], criterion, depth - 1, min_split
            )
    return scores


@pytest.mark.parametrize("criterion", ["gini", "entropy"])
def test_full_and_pruned_trees_match_recursive_reference(spark, criterion):
    param_grid = [(1, 2), (3, 2), (4, 150), (6, 20)]
    models = [DecisionTree(criterion, *params) for params in param_grid]
    scores = score_matrix(
        models, BINNED_DATA.training_set(spark), BINNED_DATA.rows(spark)
    )
    for params, actual in zip(param_grid, scores.T):
        np.testing.assert_allclose(
            actual,
            recursive_tree(
                BINNED_DATA.features, BINNED_DATA.labels, criterion, *params
            ),
        )


@given(
    st.lists(
        st.tuples(st.integers(0, 1), st.floats(-1e9, 1e9), st.integers(0, 3)),
        min_size=1,
    ),
    st.integers(2, 6),
)
def test_merged_partial_sketches_match_sketch_of_full_data(rows, limit):
    groups, values, tasks = map(np.array, zip(*rows))
    full_data = groups, values, np.ones(len(rows)), tasks.astype(float)
    partials = (
        Points.merged([[field[tasks == task] for field in full_data]])
        for task in range(4)
    )
    merged = Points.merged(partial.summary(limit) for partial in partials).cells(limit)
    np.testing.assert_array_equal(merged, Points.merged([full_data]).cells(limit))
    assert np.bincount(merged.group).max() <= limit


def test_split_candidates_cover_rare_indicators_and_concentrated_values(spark):
    num_rows, rng = 200_000, np.random.default_rng(0)
    rare_indicators = np.arange(num_rows)[:, None] == 9999 * np.arange(20)
    concentrated = np.where(
        np.arange(num_rows) % 20,
        1000 + rng.random(num_rows),
        rng.lognormal(0, 9, num_rows),
    )
    train = Examples(
        np.c_[rare_indicators, concentrated], rare_indicators[:, 13]
    ).training_set(spark)
    candidates = quantile_candidates(train, 32)
    assert np.bincount(candidates.feature[1:])[:20].tolist() == [1] * 20
    bins = np.searchsorted(candidates.threshold[candidates.feature == 20], concentrated)
    assert np.bincount(bins).max() < 2 * num_rows / 32
    assert DecisionTree(depth=1).fit(train).feature[0] == 13


def newton_tree(features, residuals, hessians, depth):
    steps = np.full(len(residuals), residuals.sum() / hessians.sum())
    splits = [
        column > value for column in features.T for value in np.unique(column)[:-1]
    ]
    if depth and splits:
        right_mask = min(
            splits,
            key=lambda s: sum(residuals[mask].var() * mask.sum() for mask in (s, ~s)),
        )
        for mask in (right_mask, ~right_mask):
            steps[mask] = newton_tree(
                features[mask], residuals[mask], hessians[mask], depth - 1
            )
    return steps
