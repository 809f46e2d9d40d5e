"""A forest of random-projection trees with overlapping splits (spill trees).

Each tree has one random direction per level. Nodes split along that direction, and vectors within a
margin of the threshold spill into both children; see Dasgupta and Sinha, "Randomized partition
trees for exact nearest neighbor search" (2013). The margin is a distance rather than a fraction of
the rows, so a tight cluster always stays together regardless of its size.

Trees are grouped into families that share their upper levels (the trunk). Each subtree below the
trunk fits in one task, which processes the remaining levels for all trees in the family. Shuffle
cost depends only on trunk spill and the number of families, so the trunk uses a narrower margin.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np

# Split thresholds are fitted per node down to this level. Deeper nodes share the thresholds of
# their ancestor at this level, which bounds the model size for any number of rows.
_FITTED_LEVELS = 6
_MAX_DEPTH = 40
_FAMILY_TREES = 2
_MIN_FAMILIES, _MAX_FAMILIES = 4, 512
_TRUNK_MARGIN_SHARE = 1 / 3
# Maximum subtree depth, and a soft limit on values (rows times dimensions) per subtree.
_SUBTREE_LEVELS, _SUBTREE_VALUES = 7, 2**23
_PROBES = 2000
# Quantiles of a node's sample to use as candidate split thresholds.
_QUANTILES = np.linspace(0.02, 0.98, 49)


@dataclass(frozen=True)
class Forest:
    """A fitted random-projection forest.

    ``directions`` is indexed by (tree, dimension, level), and the split thresholds in ``cuts`` by
    (tree, level, fitted node). The first ``trunk`` levels partition the data into subtrees of about
    ``subtree_rows`` vectors.
    """

    directions: np.ndarray
    cuts: np.ndarray
    margins: np.ndarray
    trunk: int
    subtree_rows: int

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        rows: int,
        cosine: float,
        recall: float,
        leaf_rows: int,
        spill: float,
    ) -> "Forest":
        """Fit a forest on ``sample``, sized for ``rows`` vectors and the target ``recall``.

        ``recall`` is the probability that two vectors with similarity exactly ``cosine`` share a
        leaf. The analytical estimate assumes uniformly distributed vectors. Other distributions are
        split more densely, so trees are added until the recall measured on perturbed sample vectors
        also meets the target. The margin is ``spill`` times the typical distance between the
        projections of two such vectors.
        """
        dimension = sample.shape[1]
        distance = math.sqrt(2 - 2 * cosine)
        spills = spill * _TRUNK_MARGIN_SHARE, spill
        trunk_fanout, subtree_fanout = (
            1 / NormalDist().cdf(factor * distance) for factor in spills
        )
        target_leaves = min(
            math.sqrt(rows / leaf_rows), _SUBTREE_VALUES / dimension / leaf_rows
        )
        subtree_depth = min(
            math.ceil(math.log(max(target_leaves, 1), subtree_fanout)), _SUBTREE_LEVELS
        )
        subtree_rows = round(leaf_rows * subtree_fanout**subtree_depth)
        trunk_depth = min(
            math.ceil(math.log(max(rows / subtree_rows, 1), trunk_fanout)),
            _MAX_DEPTH - subtree_depth,
        )

        p_trunk, p_subtree = (
            _collision_probability(cosine, factor) for factor in spills
        )
        family_recall = p_trunk**trunk_depth * (
            1 - (1 - p_subtree**subtree_depth) ** _FAMILY_TREES
        )
        min_families = 1
        if family_recall < 1:
            min_families = max(
                math.ceil(math.log1p(-recall) / math.log1p(-family_recall)),
                _MIN_FAMILIES,
            )

        rng = np.random.RandomState(0)
        unit_vectors = _quantize(normalize_rows(sample))
        is_duplicate = _flag_near_duplicates(unit_vectors, cosine)
        probes = unit_vectors[:_PROBES], _rotate_randomly(
            unit_vectors[:_PROBES], cosine, rng
        )
        margins = (
            np.repeat(spills, [trunk_depth, subtree_depth])
            * distance
            / math.sqrt(dimension)
        )
        families = []
        matched = np.zeros(len(probes[0]), bool)
        while len(families) < min_families or matched.mean() < recall:
            if len(families) == _MAX_FAMILIES:
                raise ValueError(
                    "That recall needs too many trees; raise the leaf size or spill"
                )
            families.append(
                _fit_family(rng, unit_vectors, is_duplicate, margins, trunk_depth)
            )
            family = cls(*families[-1], margins, trunk_depth, subtree_rows)
            sample_keys, rotated_keys = (
                leaves * len(matched) + idx for idx, leaves in map(family.route, probes)
            )
            matched[
                np.intersect1d(sample_keys, rotated_keys, assume_unique=True)
                % len(matched)
            ] = True
        return cls(
            *map(np.concatenate, zip(*families)), margins, trunk_depth, subtree_rows
        )

    @property
    def families(self) -> int:
        return len(self.cuts) // _FAMILY_TREES

    def route(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of row indices and leaf ids. Leaf ids are unique across trees."""
        rows, trees, paths = self._walk(vectors, np.arange(len(self.cuts)), slice(None))
        return rows, trees << _MAX_DEPTH | paths

    def route_to_subtrees(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices and subtree ids. A subtree id modulo ``families`` is its family."""
        first_trees = _FAMILY_TREES * np.arange(self.families)
        rows, trees, paths = self._walk(vectors, first_trees, slice(self.trunk))
        return rows, paths * self.families + trees // _FAMILY_TREES

    def route_within(
        self, vectors: np.ndarray, subtree: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``route`` assignments within one subtree, for vectors already routed to it."""
        path, family = divmod(subtree, self.families)
        family_trees = _FAMILY_TREES * family + np.arange(_FAMILY_TREES)
        rows, trees, paths = self._walk(
            vectors, family_trees, slice(self.trunk, None), path
        )
        return rows, trees << _MAX_DEPTH | paths

    def subtrees_of(self, leaves: np.ndarray) -> np.ndarray:
        trees, paths = np.divmod(leaves, 2**_MAX_DEPTH)
        return (
            paths >> len(self.margins) - self.trunk
        ) * self.families + trees // _FAMILY_TREES

    def _walk(
        self, vectors: np.ndarray, trees: np.ndarray, levels: slice, path: int = 0
    ) -> tuple:
        """Traverse ``levels`` of ``trees`` and return the row, tree and path of each assignment."""
        unit_vectors = _quantize(
            normalize_rows(pad_vectors(vectors, self.directions.shape[1]))
        )
        flat_idx = np.arange(len(trees) * len(unit_vectors))
        paths = np.full(len(flat_idx), path)
        for level in range(len(self.margins))[levels]:
            projections = (self.directions[trees, :, level] @ unit_vectors.T).take(
                flat_idx
            )
            thresholds = self.cuts[trees, level][
                flat_idx // len(unit_vectors), _fitted_node(paths, level)
            ]
            flat_idx, paths = _route_to_children(
                flat_idx, paths, projections - thresholds, self.margins[level]
            )
        return flat_idx % len(unit_vectors), trees[flat_idx // len(unit_vectors)], paths


def rescale_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each row exactly by a power of two to avoid overflow or underflow when squaring."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    vectors = rescale_rows(vectors)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 0.25)


def pad_vectors(vectors: np.ndarray, dimension: int) -> np.ndarray:
    """Zero-pad each row to ``dimension``, preserving cosine similarity."""
    return np.pad(vectors, [(0, 0), (0, dimension - vectors.shape[1])])


def _collision_probability(cosine: float, spill: float) -> float:
    """Return the probability that a pair shares a child after one split, allowing for spill."""
    normal = NormalDist()
    expected_excess = normal.pdf(2 * spill) - 2 * spill * normal.cdf(-2 * spill)
    return 1 - math.acos(cosine) / math.pi * expected_excess / normal.pdf(0)


def _flag_near_duplicates(unit_vectors: np.ndarray, cosine: float) -> np.ndarray:
    """Return a mask of the vectors that are near-duplicates of an earlier vector."""
    first_matches = [
        (unit_vectors[start : start + 1024] @ unit_vectors.T >= cosine - 1e-4).argmax(
            axis=1
        )
        for start in range(0, len(unit_vectors), 1024)
    ]
    return np.concatenate(first_matches) != np.arange(len(unit_vectors))


def _rotate_randomly(
    unit_vectors: np.ndarray, cosine: float, rng: np.random.RandomState
) -> np.ndarray:
    """Rotate each unit vector by ``acos(cosine)`` in a random direction."""
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal -= (orthogonal * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * normalize_rows(orthogonal)


def _quantize(values: np.ndarray) -> np.ndarray:
    # Dot products of quantized values are exact, so routing is independent of batching.
    return np.rint(values * 2**20) / 2**20


def _orthonormalize(draws: np.ndarray) -> np.ndarray:
    """Orthonormalize random columns in blocks no wider than the vector dimension."""
    blocks = np.split(draws, range(len(draws), draws.shape[1], len(draws)), axis=1)
    return _quantize(np.hstack([np.linalg.qr(block)[0] for block in blocks]))


def _fit_family(
    rng: np.random.RandomState,
    unit_vectors: np.ndarray,
    is_duplicate: np.ndarray,
    margins: np.ndarray,
    trunk_depth: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit directions and thresholds for trees that share their first ``trunk_depth`` levels."""
    draws = rng.normal(size=(_FAMILY_TREES, unit_vectors.shape[1], len(margins)))
    draws[:, :, :trunk_depth] = draws[0, :, :trunk_depth]
    directions = np.stack(list(map(_orthonormalize, draws)))
    directions[:, :, :trunk_depth] = directions[0, :, :trunk_depth]
    first = _fit_splits(unit_vectors @ directions[0], is_duplicate, margins)
    rest = (
        _fit_splits(unit_vectors @ axes, is_duplicate, margins, first[:trunk_depth])
        for axes in directions[1:]
    )
    return directions, np.stack([first, *rest])


def _fitted_node(paths: np.ndarray, level: int) -> np.ndarray:
    return paths >> max(level - _FITTED_LEVELS, 0)


def _route_to_children(
    rows: np.ndarray, paths: np.ndarray, offsets: np.ndarray, margin: float
) -> tuple:
    left, right = offsets <= margin, offsets > -margin
    return (
        np.concatenate([rows[left], rows[right]]),
        np.concatenate([2 * paths[left], 2 * paths[right] + 1]),
    )


def _fit_splits(
    projections: np.ndarray,
    is_duplicate: np.ndarray,
    margins: np.ndarray,
    fixed_splits: Sequence = (),
) -> np.ndarray:
    """Fit split thresholds by level and node, reusing ``fixed_splits`` for the top levels."""
    splits = np.zeros((len(margins), 2**_FITTED_LEVELS))
    rows = np.arange(len(projections))
    nodes = np.zeros(len(projections), np.int64)
    for level, (level_splits, margin) in enumerate(zip(splits, margins)):
        if level < len(fixed_splits):
            level_splits[:] = fixed_splits[level]
        else:
            for node in np.flatnonzero(np.bincount(nodes[~is_duplicate[rows]])):
                node_rows = rows[nodes == node]
                groups = (
                    node_rows[~is_duplicate[node_rows]],
                    node_rows[is_duplicate[node_rows]],
                )
                level_splits[node] = _find_best_split(
                    *(np.sort(projections[idx, level]) for idx in groups), margin
                )
        if level < _FITTED_LEVELS:
            rows, nodes = _route_to_children(
                rows, nodes, projections[rows, level] - level_splits[nodes], margin
            )
    return splits


def _find_best_split(
    distinct: np.ndarray, duplicates: np.ndarray, margin: float
) -> float:
    """Find the threshold that minimizes the pairs of distinct vectors within the children.

    This is normally the median. Spilling near-duplicates is penalized, so a dense cluster of them
    can shift the threshold away from it but never towards it.
    """
    candidates = distinct[(_QUANTILES * len(distinct)).astype(int)]
    candidates = np.concatenate(
        [candidates, candidates - 2 * margin, candidates + 2 * margin]
    )
    n_left_only, n_left = np.searchsorted(
        distinct, [candidates - margin, candidates + margin], "right"
    )
    n_spilled = np.ptp(
        np.searchsorted(
            duplicates, [candidates - margin, candidates + margin], "right"
        ),
        axis=0,
    )
    return candidates[
        np.argmin(
            n_left**2 + (len(distinct) - n_left_only) ** 2 + n_spilled * len(distinct)
        )
    ]
