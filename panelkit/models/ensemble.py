"""Persistence, scoring and explanation of fitted random forests and boosted trees.

Both are represented as a sum of trees over raw, unbinned features. An ensemble is saved as a table
with one row per node, which can be traversed in plain SQL. Scoring and explanation are stateless
and need no shuffle, so they work on both batch and streaming DataFrames.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.models.forest import RandomForest
from panelkit.models.gradient import BoostedTrees, GradientBoosting
from panelkit.models.shapley import shapley_values
from panelkit.models.splitting import Candidates, quantile_candidates
from panelkit.models.training import TrainingSet, map_features, to_arrays
from panelkit.models.tree import MAX_NODES, Trees

_NUMERIC_COLUMNS = (
    "node",
    "root",
    "feature",
    "threshold",
    "below",
    "above",
    "weight",
    "value",
    "nodes",
)


class TreeEnsemble(NamedTuple):
    """Fitted trees over ``width`` features, limited to ``MAX_NODES`` nodes as they are broadcast.

    A row's margin is the sum of the values of the leaves it reaches. The margin is the log odds if
    the ensemble is ``logistic``, and the score itself otherwise.
    """

    trees: Trees
    width: int
    logistic: bool

    @classmethod
    def fit(
        cls, model: RandomForest | GradientBoosting, train: TrainingSet
    ) -> "TreeEnsemble":
        """Fit ``model`` and return its ensemble. The training set must contain both classes."""
        if logistic := isinstance(model, GradientBoosting):
            parts = _iter_boosted_parts(model.fit(train))
        else:
            parts = _iter_forest_parts(model, train)
        return cls(_concat_trees(parts), train.width, logistic)

    def score(self, df: DataFrame) -> DataFrame:
        """Replace ``features`` with a ``score`` column holding the probability of label 1."""
        return self._apply(df, _score, "score double")

    def explain(self, df: DataFrame, feature_names: Sequence[str]) -> DataFrame:
        """Score each row and add ``base`` and per-feature ``effects``, which sum to the margin.

        ``effects`` maps feature names to exact Shapley values, and ``base`` is the expected margin
        with all features masked. ``feature_names`` names each position in the feature vector.
        Positions with the same name, such as a one-hot encoded category, are masked as a group.
        """
        if len(feature_names) != self.width:
            raise ValueError(f"Need {self.width} names, not {len(feature_names)}")
        features, group_of = np.unique(feature_names, return_inverse=True)
        added_schema = "score double, base double, effects array<double>"
        df = self._apply(df, partial(_explain, group_of), added_schema)
        return df.withColumn(
            "effects", F.map_from_arrays(F.lit(features.tolist()), "effects")
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``node``, with its tree's ``root``, its ``weight`` and its ``value``.

        A sample is routed to the ``above`` child if its ``feature`` (a zero-based index) exceeds
        ``threshold``, and to the ``below`` child otherwise. These four columns are null for leaves.
        Every row also carries ensemble metadata: the number of ``nodes``, ``width`` and ``logistic``.
        """
        trees = self.trees
        node_ids = np.arange(len(self.trees.value))
        splits = {"feature": trees.feature, "threshold": trees.threshold}
        splits |= dict(zip(("below", "above"), trees.children.T))
        columns = {
            "node": node_ids,
            "root": trees.roots[np.searchsorted(trees.roots, node_ids, "right") - 1],
            **{
                name: pa.array(values, mask=trees.feature < 0)
                for name, values in splits.items()
            },
            "weight": trees.weight,
            "value": trees.value,
        }
        metadata = {
            "nodes": len(node_ids),
            "width": self.width,
            "logistic": self.logistic,
        }
        metadata_cols = {name: F.lit(value) for name, value in metadata.items()}
        return spark.createDataFrame(pa.table(columns)).withColumns(metadata_cols)

    @classmethod
    def from_table(cls, df: DataFrame) -> "TreeEnsemble":
        """Load an ensemble from ``to_table`` output, rejecting missing or duplicate nodes."""
        nodes = df.limit(MAX_NODES + 1).toArrow().sort_by("node")
        columns = {
            name: nodes[name].fill_null(-1).to_numpy() for name in _NUMERIC_COLUMNS
        }
        size = len(nodes)
        roots = np.unique(columns["root"])
        children = np.c_[columns["below"], columns["above"]]
        referenced = np.sort(np.r_[roots, children[columns["feature"] >= 0].ravel()])
        id_checks = (
            np.array_equal(ids, np.arange(size))
            for ids in (columns["node"], referenced)
        )
        if not (
            0 < size <= MAX_NODES
            and all(id_checks)
            and (columns["nodes"] == size).all()
        ):
            raise ValueError("The table does not hold each node of one ensemble once")
        splits = columns["feature"], columns["threshold"], children
        trees = Trees(roots, *splits, columns["weight"], columns["value"])
        return cls(trees, nodes["width"][0].as_py(), nodes["logistic"][0].as_py())

    def margins(self, matrix: np.ndarray) -> np.ndarray:
        """Compute the margin for each row of the feature matrix."""
        if len(matrix) and matrix.shape[1] != self.width:
            raise ValueError(
                f"The trees need {self.width} features, not {matrix.shape[1]}"
            )
        return sum(
            self.trees.value[self.trees.descend(matrix, root)]
            for root in self.trees.roots
        )

    def _apply(self, df: DataFrame, batch_fn: Callable, added_schema: str) -> DataFrame:
        # Broadcast plain tuples, since the NamedTuple classes may not be importable on executors.
        broadcast = df.sparkSession.sparkContext.broadcast(
            (tuple(self.trees), *self[1:])
        )

        def process_batch(matrix: np.ndarray) -> dict:
            trees, *metadata = broadcast.value
            return batch_fn(TreeEnsemble(Trees(*trees), *metadata), matrix)

        return map_features(df, process_batch, added_schema)


def _score(ensemble: TreeEnsemble, matrix: np.ndarray) -> dict:
    margins = ensemble.margins(matrix)
    scores = (
        np.exp(-np.logaddexp(0, -margins)) if ensemble.logistic else margins.clip(0, 1)
    )
    return {"score": scores}


def _explain(group_of: np.ndarray, ensemble: TreeEnsemble, matrix: np.ndarray) -> dict:
    scored = _score(ensemble, matrix)
    base, effects = shapley_values(ensemble.trees, matrix, group_of)
    return scored | {"base": np.full(len(matrix), base), "effects": to_arrays(effects)}


def _iter_forest_parts(forest: RandomForest, train: TrainingSet) -> Iterator[Trees]:
    candidates = quantile_candidates(train, forest.bins)
    for _, tree_batches in forest.grow_in_parts(train, candidates):
        for batch in tree_batches:
            batch = _decode_thresholds(
                batch._replace(value=batch.value / forest.trees), candidates
            )
            yield from (_extract_tree(batch, root) for root in batch.roots)


def _iter_boosted_parts(fitted: BoostedTrees) -> Iterator[Trees]:
    """Yield a single-leaf tree holding the initial log odds, then each boosted tree."""
    base_tree = Trees.unsplit(1)
    yield base_tree._replace(value=np.array([fitted.base]))
    for ((feature, bin_code, left, _), value), weight in zip(
        fitted.trees, fitted.weights
    ):
        split_feature = np.where(left > np.arange(len(left)), feature, -1)
        tree = Trees(
            base_tree.roots,
            split_feature,
            bin_code,
            np.c_[left, left + 1],
            weight,
            value,
        )
        yield _decode_thresholds(tree, fitted.candidates)


def _decode_thresholds(trees: Trees, candidates: Candidates) -> Trees:
    """Convert split thresholds from bin codes to raw feature values."""
    is_split = trees.feature >= 0
    threshold = np.zeros(len(trees.feature))
    offsets = np.searchsorted(candidates.feature, trees.feature[is_split])
    threshold[is_split] = candidates.threshold[
        offsets + trees.threshold[is_split].astype(int)
    ]
    return trees._replace(threshold=threshold)


def _extract_tree(trees: Trees, root: int) -> Trees:
    """Extract the tree at ``root``, renumbering its nodes in breadth-first order."""
    levels = [np.array([root])]
    while len(nodes := levels[-1]):
        levels.append(trees.children[nodes[trees.feature[nodes] >= 0]].ravel())
    nodes, new_ids = np.concatenate(levels), np.zeros(len(trees.value), int)
    new_ids[nodes] = np.arange(len(nodes))
    tree = Trees(np.zeros(1, int), *(field[nodes] for field in trees[1:]))
    return tree._replace(children=new_ids[tree.children])


def _concat_trees(parts: Iterable[Trees]) -> Trees:
    shifted, offset = [], 0
    for part in parts:
        shifted.append(
            part._replace(roots=part.roots + offset, children=part.children + offset)
        )
        if (offset := offset + len(part.value)) > MAX_NODES:
            raise ValueError(
                f"An ensemble that is kept may have at most {MAX_NODES} nodes"
            )
    return Trees(*map(np.concatenate, zip(*shifted)))
