"""Exact Shapley values for a tree ensemble, computed for a whole batch in one traversal.

When a feature is unknown, a row follows both branches of a split, weighted by the fraction of
training rows in each (Lundberg et al., 2020). A feature's Shapley value is its marginal
contribution when every other feature is known with probability ``t``, averaged over ``t`` from 0
to 1 (Owen, 1972). Along a path this is a polynomial in ``t`` of degree less than the depth, so
Gauss-Legendre quadrature integrates it exactly from a few points, without enumerating subsets.
"""

from typing import NamedTuple

import numpy as np

from panelkit.models.tree import Trees


class _PathCondition(NamedTuple):
    """The combined split conditions on one feature group along a decision path.

    ``share`` is the fraction of training rows that satisfy them, and ``follows`` masks the batch
    rows that do. For each quadrature point and row, ``chance`` is the probability of following
    these splits, and ``gain`` is the change from knowing the group, relative to that probability.
    """

    share: float = 1.0
    follows: np.ndarray | bool = True
    chance: np.ndarray | float = 1.0
    gain: np.ndarray | float = 0.0


def shapley_values(
    trees: Trees, matrix: np.ndarray, feature_groups: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the ensemble's expected value and each feature group's contribution for each row."""
    points, weights = np.polynomial.legendre.leggauss((_max_depth(trees) + 1) // 2 or 1)
    points, weights = (points[:, None] + 1) / 2, weights / 2
    columns = matrix.T.copy()
    contributions = np.zeros((feature_groups.max() + 1, len(matrix)))

    def visit(
        node: int, reach_prob: np.ndarray, path: dict[int, _PathCondition]
    ) -> tuple[float, np.ndarray]:
        """Accumulate contributions; return the subtree's leaf mean and probability-weighted sum."""
        if (feature := trees.feature[node]) < 0:
            return trees.value[node], trees.value[node] * reach_prob
        group = feature_groups[feature]
        children = trees.children[node]
        previous = path.get(group, _PathCondition())
        goes_right = columns[feature] > trees.threshold[node]
        others_prob = reach_prob / previous.chance
        fractions = trees.weight[children] / trees.weight[children].sum()
        mean = total = 0.0
        for child, fraction, branch_mask in zip(
            children, fractions, (~goes_right, goes_right)
        ):
            cover = previous.share * fraction
            path_mask = previous.follows & branch_mask
            prob = cover + points * (path_mask - cover)
            condition = _PathCondition(
                cover, path_mask, prob, (path_mask - cover) / prob
            )
            child_mean, child_total = visit(
                child, others_prob * prob, path | {group: condition}
            )
            # A deeper split on the same group replaces the earlier split's contribution.
            contributions[group] += weights @ (
                child_total * (condition.gain - previous.gain)
            )
            mean = mean + fraction * child_mean
            total = total + child_total
        return mean, total

    root_prob = np.ones((len(points), len(matrix)))
    return (
        sum(visit(root, root_prob, {})[0] for root in trees.roots if len(matrix)),
        contributions.T,
    )


def _max_depth(trees: Trees) -> int:
    depth, nodes = 0, trees.roots
    while len(nodes := trees.children[nodes[trees.feature[nodes] >= 0]].ravel()):
        depth += 1
    return depth
