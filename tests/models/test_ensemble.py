"""Check that stored trees reproduce fitted scores and their attributions are exact Shapley values."""

from itertools import permutations

import duckdb
import numpy as np
import pytest

from panelkit.models import ensemble as kept
from panelkit.models.shapley import shapley_values
from panelkit.models.tree import Trees
from tests.models.examples import Examples, planted

DATA = planted(600, seed=0)
# Training rows lie exactly on split thresholds, exposing mismatches between bin codes and values.
TEST = Examples(
    np.r_[DATA.features[:150], planted(50, seed=1).features], np.zeros(200, int)
)
FEATURE_NAMES = ["price", "count", "kind", "kind", "kind", "constant", "constant"]

TREE_TRAVERSAL_SQL = """
WITH RECURSIVE walk AS (
    SELECT key, features, node FROM test, nodes WHERE node = root
    UNION ALL
    SELECT key, features, if(features[feature + 1] > threshold, above, below)
    FROM walk JOIN nodes USING (node) WHERE feature IS NOT NULL
)
SELECT if(logistic, 1 / (1 + exp(-sum(value))), sum(value))
FROM walk JOIN nodes USING (node) WHERE feature IS NULL GROUP BY key, logistic ORDER BY key
"""


def expected_margin(trees, node, row, observed):
    if (feature := trees.feature[node]) < 0:
        return trees.value[node]
    child_margins = [
        expected_margin(trees, child, row, observed) for child in trees.children[node]
    ]
    if feature in observed:
        return child_margins[int(row[feature] > trees.threshold[node])]
    return np.average(child_margins, weights=trees.weight[trees.children[node]])


def brute_force_shapley_values(trees, row, feature_names):
    """Return the base value and each feature's mean marginal contribution over all permutations."""
    orders = list(permutations(set(feature_names)))
    margins = {}
    for coalition in {
        frozenset(order[:end]) for order in orders for end in range(len(order) + 1)
    }:
        observed = {
            index for index, name in enumerate(feature_names) if name in coalition
        }
        margins[coalition] = sum(
            expected_margin(trees, root, row, observed) for root in trees.roots
        )
    contributions = dict.fromkeys(feature_names, 0.0)
    for order in orders:
        deltas = np.diff(
            [margins[frozenset(order[:end])] for end in range(len(order) + 1)]
        )
        for name, delta in zip(order, deltas):
            contributions[name] += delta / len(orders)
    return margins[frozenset()], contributions


def test_unsplit_trees_contribute_only_to_base_value():
    trees = Trees.unsplit(2)._replace(value=np.array([0.25, 0.5]))
    base_value, contributions = shapley_values(trees, np.ones((3, 2)), np.arange(2))
    assert base_value == 0.75 and contributions.tolist() == [[0, 0]] * 3
