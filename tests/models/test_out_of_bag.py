import numpy as np
import pytest

from panelkit.functions.hashing import mix64
from panelkit.models import out_of_bag
from panelkit.models.tree import Trees
from panelkit.plans.projects import forests

FEATURE_NAMES = ["price", "count", *["kind"] * 3, "zero", "one"]


def test_traversal_samples_by_node_weight_only_at_masked_splits():
    # The root and its left child split on features in group 0; the right child splits on group 1.
    feature = np.array([0, 1, 2, -1, -1, -1, -1])
    weight = np.array([10.0, 8, 2, 6, 2, 1, 1])
    children = np.array([[1, 2], [3, 4], [5, 6], *[[0, 0]] * 4])
    tree = Trees(np.array([0]), feature, np.zeros(7), children, weight, np.zeros(7))
    codes = np.repeat([[0, 1, 1], [1, 0, 0]], 20_000, axis=0)
    row_hashes = mix64(np.arange(len(codes)))
    row, group, leaf = out_of_bag._traverse_with_masked_groups(
        tree, 0, np.array([0, 0, 1]), codes, row_hashes
    )
    leaf_frequencies = np.zeros((2, 3, 4))
    np.add.at(leaf_frequencies, (row // 20_000, group + 1, leaf - 3), 1 / 20_000)
    expected = [
        [[0, 1, 0, 0], [0.6, 0.2, 0, 0.2], [0, 0, 0, 0]],
        [[0, 0, 1, 0], [0.6, 0.2, 0.2, 0], [0, 0, 0.5, 0.5]],
    ]
    np.testing.assert_allclose(leaf_frequencies, expected, atol=0.012)


def test_funding_forest_improves_with_more_trees_and_ranks_price_highly(
    spark, data_dir
):
    single_tree, forest = sorted(
        forests.forest_size_curve(spark, data_dir, [1, 40], depth=4).collect()
    )
    assert single_tree.scored_rows / single_tree.train_rows == pytest.approx(
        1 / np.e, abs=0.05
    )
    assert (
        forest.scored_rows == forest.train_rows
        and forest.mean_votes == pytest.approx(14.7, abs=0.5)
    )
    assert forest.brier < single_tree.brier and forest.auc > max(single_tree.auc, 0.6)
    importance_df = forests.forest_feature_importance(spark, data_dir, 40, 4).sort(
        "loss_increase"
    )
    assert "total_price" in [row.feature for row in importance_df.tail(2)]
