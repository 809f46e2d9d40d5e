"""Fit nested indicators within their partition, so each pass only transfers the other weights.

Each row's indicators are sorted by descending frequency. An indicator is nested if all its rows
are in one partition and have the same preceding nested indicators, e.g. teachers within a school.
Nested indicators form trees, on which the Newton system is solved exactly by one bottom-up and one
top-down traversal. Given the other weights, each task can thus optimise its nested weights locally.

The global solver minimises a reduced objective over the dense and shared weights, with the same
optimum. Its Hessian, a Schur complement, is also far better conditioned, so it needs fewer passes.
Nesting is detected from counts in the data. If there is none, every indicator is shared.
"""

import pickle
from collections.abc import Callable, Iterable, Iterator
from types import SimpleNamespace
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import functions as F

from panelkit.models.compact import Compact
from panelkit.models.linear import Loss
from panelkit.models.shards import Vectors
from panelkit.models.training import FEATURES, TrainingSet, task_count, to_matrix
from panelkit.operators.joins import lookup_join
from panelkit.storage import materialize

_MAX_STEPS = 500
_ROWS_PER_PRODUCT = 4096
# Co-locate an indicator's rows only if they make up at most this fraction of a partition.
_MAX_GROUP_FRACTION = 0.25


class Penalty(Protocol):
    """A regularisation penalty on the weights. All methods operate element-wise."""

    def values(self, state: Vectors) -> np.ndarray:
        """Return the totals of the smoothed penalty being minimised and of the exact penalty."""

    def equations(self, state: Vectors) -> Vectors:
        """Return the Newton system's ``residual`` and its diagonal penalty term, ``stiffness``."""

    def next_duals(self, state: Vectors) -> Vectors:
        """Return the updated dual variables for a Newton step."""

    def hidden(self, num_weights: int) -> float:
        """Return a bound on the error in the objective caused by smoothing the penalty."""


class _IndicatorHierarchy(NamedTuple):
    """Nested indicators, numbered breadth-first. Node 0 is a virtual root with zero weight.

    ``leaves`` holds the deepest node of each row.
    """

    levels: list[slice]
    parents: np.ndarray
    leaves: np.ndarray

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Sum the node weights along each row's path from the root."""
        sums = weights.copy()
        for level in self.levels:
            sums[level] += sums.take(self.parents[level])
        return sums.take(self.leaves)

    def sums(
        self, row_values: np.ndarray, propagate: Callable = lambda level, x: x
    ) -> np.ndarray:
        """Aggregate bottom-up: each node sums its own rows and what its children propagate."""
        sums = np.bincount(self.leaves, row_values, len(self.parents))
        for level in reversed(self.levels):
            start = level.start
            sums[:start] += np.bincount(
                self.parents[level], propagate(level, sums[level]), start
            )
        sums[0] = 0
        return sums

    def loads(self, curvatures: np.ndarray, penalty_diag: np.ndarray) -> np.ndarray:
        """Return the loss curvature at each node after eliminating its descendants."""
        return self.sums(
            curvatures, lambda idx, x: x * penalty_diag[idx] / (x + penalty_diag[idx])
        )

    def solve(
        self, loss_diag: np.ndarray, penalty_diag: np.ndarray, rhs: np.ndarray
    ) -> np.ndarray:
        """Solve the Newton system for the nested weights, holding all other weights fixed."""
        pivots, (solution, path_sums) = loss_diag + penalty_diag, np.zeros(
            (2, len(loss_diag))
        )
        eliminated = self.sums(
            np.zeros(len(self.leaves)),
            lambda idx, x: x + (rhs[idx] - x) * loss_diag[idx] / pivots[idx],
        )
        for level in self.levels:
            parent_sums = path_sums.take(self.parents[level])
            solution[level] = (
                rhs[level] - eliminated[level] - loss_diag[level] * parent_sums
            ) / pivots[level]
            path_sums[level] = parent_sums + solution[level]
        return solution


class _Trails(NamedTuple):
    """A forest holding, for each shared indicator, a copy of the nodes on its rows' paths.

    Each copy is a (node, indicator) pair, stored in ``nodes`` and ``indicators``. ``leaves`` holds
    the deepest copy for each nonzero shared entry, so there are at most nonzeros * levels copies.
    """

    levels: list[slice]
    parents: np.ndarray
    leaves: np.ndarray
    nodes: np.ndarray
    indicators: np.ndarray

    @classmethod
    def of(
        cls, forest: _IndicatorHierarchy, row_ids: np.ndarray, col_ids: np.ndarray
    ) -> "_Trails":
        """Build from the row index and local indicator index of each nonzero shared entry."""
        stride = np.int64(col_ids.max(initial=0)) + 1

        def encode_pairs(nodes: np.ndarray, indicators: np.ndarray) -> np.ndarray:
            return np.where(nodes > 0, nodes * stride + indicators, 0)

        def get_parent_pairs(pairs: np.ndarray) -> np.ndarray:
            return encode_pairs(forest.parents[pairs // stride], pairs % stride)

        leaf_pairs = encode_pairs(forest.leaves[row_ids], col_ids)
        visited = [np.unique(np.r_[0, leaf_pairs])]
        for _ in forest.levels[1:]:
            visited.append(np.unique(get_parent_pairs(visited[-1])))
        pairs = np.unique(np.concatenate(visited))
        nodes, indicators = np.divmod(pairs, stride)
        levels = [
            slice(*np.searchsorted(nodes, [level.start, level.stop]))
            for level in forest.levels
        ]
        links = np.searchsorted(pairs, get_parent_pairs(pairs)), np.searchsorted(
            pairs, leaf_pairs
        )
        return cls(
            levels, *(ids.astype(np.int32) for ids in (*links, nodes, indicators))
        )

    def lost(
        self, curvatures: np.ndarray, loss_diag: np.ndarray, penalty_diag: np.ndarray
    ) -> np.ndarray:
        """Return, for each pair, the reduction in indicator curvature from eliminating the node."""
        pivots = (loss_diag + penalty_diag).take(self.nodes)
        scale = penalty_diag.take(self.nodes) / pivots
        return (
            _IndicatorHierarchy(*self[:3]).sums(
                curvatures, lambda idx, x: x * scale[idx]
            )
            ** 2
            / pivots
        )


def parts(train: TrainingSet, indicators_col: str) -> RDD:
    """Return, per partition, the shared indicators it uses and its rows with nested indicators."""
    num_partitions = task_count([train])
    width = train.width
    df = train.rows.select(
        train.position().alias("_row"), train.label, FEATURES, indicators_col
    )
    exploded_df = df.select("_row", F.explode(indicators_col).alias("position"))
    counts_df = materialize(exploded_df.groupBy("position").count())
    ranked = F.sort_array(F.collect_list(F.struct("count", "position")), asc=False)
    ranked_df = (
        lookup_join(exploded_df, counts_df, ["position"])
        .groupBy("_row")
        .agg(ranked.alias("_ones"))
    )
    max_group_size = _MAX_GROUP_FRACTION * train.size / num_partitions
    group_key = F.get(F.filter("_ones", lambda x: x["count"] <= max_group_size), 0)[
        "position"
    ]
    partition_id = F.pmod(
        F.xxhash64(F.coalesce(group_key, "_row")), F.lit(num_partitions)
    ).cast("int")
    partitioned_df = df.join(ranked_df, "_row", "left").repartitionById(
        num_partitions, partition_id
    )

    def serialize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        designs, non_feature_batches = [], []
        for batch in batches:
            designs.append(
                Compact.of(np.insert(to_matrix(batch[FEATURES]), 0, 1.0, axis=1))
            )
            non_feature_batches.append(batch.drop_columns(FEATURES))
        if designs:
            table = pa.Table.from_batches(non_feature_batches)
            order = np.argsort(table["_row"].to_numpy())
            _, labels, indicators = (
                col.combine_chunks() for col in table.take(order).columns
            )
            counts, positions = (
                field.to_numpy() for field in indicators.flatten().flatten()
            )
            entries = (
                indicators.value_parent_indices().to_numpy(),
                positions - width,
                counts,
            )
            part = _build_partition(
                Compact.stacked(designs).take(order), labels.to_numpy(), *entries
            )
            yield pa.record_batch({"part": [pickle.dumps(part)]})

    serialized_df = partitioned_df.select(
        "_row", train.label, "_ones", FEATURES
    ).mapInArrow(serialize_partition, "part binary")
    return serialized_df.rdd.map(lambda row: pickle.loads(row.part))


def _build_partition(
    design: Compact,
    labels: np.ndarray,
    row_ids: np.ndarray,
    col_ids: np.ndarray,
    global_counts: np.ndarray,
) -> tuple[np.ndarray, SimpleNamespace]:
    """Build a partition from its ordered nonzeros: row, indicator and global indicator count."""
    lengths = np.bincount(row_ids, minlength=len(labels))
    row_offsets = lengths.cumsum() - lengths
    stride = int(col_ids.max(initial=0)) + 1
    leaves = np.zeros(len(labels), int)
    levels = []
    parents = [[0]]
    nested = [col_ids[:0]]
    is_shared = np.ones(len(row_ids), bool)
    num_nodes = 1
    for depth in range(lengths.max()):
        rows = np.flatnonzero(lengths > depth)
        entry_idx = row_offsets[rows] + depth
        _, first_idx, path_ids, counts = np.unique_all(
            leaves[rows] * stride + col_ids[entry_idx]
        )
        is_nested = counts == global_counts[entry_idx[first_idx]]
        if is_nested.any():
            parents.append(leaves[rows[first_idx[is_nested]]])
            nested.append(col_ids[entry_idx[first_idx[is_nested]]])
            row_mask = is_nested[path_ids]
            leaves[rows[row_mask]] = (num_nodes + np.cumsum(is_nested) - 1)[
                path_ids[row_mask]
            ]
            is_shared[entry_idx[row_mask]] = False
            levels.append(
                slice(num_nodes, num_nodes := num_nodes + int(is_nested.sum()))
            )
    shared_ids, local_ids = np.unique(col_ids[is_shared], return_inverse=True)
    forest = _IndicatorHierarchy(
        levels, np.concatenate(parents).astype(np.int32), leaves.astype(np.int32)
    )
    return shared_ids, SimpleNamespace(
        design=tuple(design),
        signs=np.where(labels == 1, 1, -1).astype(np.int8),
        owners=row_ids[is_shared].astype(np.int32),
        local=local_ids.astype(np.int32),
        forest=tuple(forest),
        trails=tuple(_Trails.of(forest, row_ids[is_shared], local_ids)),
        nested=np.concatenate(nested),
        own=dict.fromkeys(("weight", "dual"), np.zeros(num_nodes)),
    )


def settle(
    loss: Loss,
    c: float,
    penalty: Penalty,
    point: np.ndarray,
    rows: SimpleNamespace,
    shared: np.ndarray,
) -> SimpleNamespace:
    """Return the partition with nested weights optimised for the given dense and shared weights."""
    forest, fixed_margins, state = (
        _IndicatorHierarchy(*rows.forest),
        _compute_margins(rows, point, shared),
        dict(rows.own),
    )
    smoothing_error = penalty.hidden(len(rows.nested))

    def apply_step(step: np.ndarray | float) -> tuple[float, np.ndarray]:
        state["weight"] = state["weight"] + step
        total_loss, neg_grad, curvature = loss.at(
            rows.signs * (fixed_margins + forest.margins(state["weight"]))
        )
        state["slope"] = forest.sums(-c * neg_grad * rows.signs)
        return c * total_loss + penalty.values(state)[0], c * curvature

    (objective, curvatures), converged = apply_step(0.0), False
    for _ in range(_MAX_STEPS):
        state |= penalty.equations(state)
        factors = forest.loads(curvatures, state["stiffness"]), state["stiffness"]
        if converged:
            final_state = {name: state[name] for name in rows.own}
            return _replace_fields(
                rows, own=final_state, curvatures=curvatures, factors=factors
            )
        state["step"] = forest.solve(*factors, state["residual"])
        state |= penalty.next_duals(state)
        prev_objective = objective
        predicted_decrease = np.sum(state["step"] * state["residual"])
        step_size = 1.0
        objective, curvatures = apply_step(state["step"])
        converged = predicted_decrease <= max(
            1e-12 * prev_objective, 1e-4 * smoothing_error
        )
        while not converged and prev_objective - objective < 1e-4 * (
            step_size * predicted_decrease - smoothing_error
        ):
            step_size /= 2
            objective, curvatures = apply_step(-step_size * state["step"])
            converged = step_size < 1e-12
    raise FloatingPointError(
        f"The nested weights did not converge in {_MAX_STEPS} steps"
    )


def revise(
    loss: Loss,
    c: float,
    update: Callable[[Vectors], Vectors],
    point: np.ndarray,
    rows: SimpleNamespace,
    shared: np.ndarray,
) -> SimpleNamespace:
    """Return the partition after applying ``update`` to its nested state, gradient and curvature."""
    forest = _IndicatorHierarchy(*rows.forest)
    _, row_derivs = _compute_row_derivatives(loss, c, point, rows, shared)
    node_derivs = {name: forest.sums(values) for name, values in row_derivs.items()}
    return _replace_fields(rows, own=rows.own | update(rows.own | node_derivs))


def derivatives(
    loss: Loss,
    c: float,
    penalty: Penalty,
    point: np.ndarray,
    rows: SimpleNamespace,
    shared: np.ndarray,
) -> tuple[np.ndarray, Vectors]:
    """Compute the loss with smoothed and exact nested penalties, and the dense gradient and Hessian.

    A shared indicator's ``diagonal`` is its curvature after eliminating the nested weights. It must
    be exact even if the indicator covers only part of a tree, e.g. a town within a county: each
    inaccurate entry costs the solver extra passes, and larger tables have more such indicators.
    """
    design, (total_loss, row_derivs) = Compact(*rows.design), _compute_row_derivatives(
        loss, c, point, rows, shared
    )
    hessian = np.zeros((design.width, design.width))
    sqrt_curvature = np.sqrt(row_derivs["curvature"])
    for chunk in np.array_split(
        np.arange(design.size), 1 + design.size // _ROWS_PER_PRODUCT
    ):
        scaled = design.take(chunk).dense() * sqrt_curvature[chunk, None]
        hessian += scaled.T @ scaled
    sums = {
        name: np.bincount(rows.local, x.take(rows.owners))
        for name, x in row_derivs.items()
    }
    paths = _Trails(*rows.trails)
    curvature = sums["curvature"]
    reduction = paths.lost(row_derivs["curvature"].take(rows.owners), *rows.factors)[1:]
    sums["diagonal"] = np.maximum(
        curvature - np.bincount(paths.indicators[1:], reduction, len(curvature)), 0
    )
    losses = total_loss + penalty.values(rows.own)
    return np.r_[losses, design.column_sums(row_derivs["slope"]), hessian.ravel()], sums


def product(direction: np.ndarray, rows: SimpleNamespace, shared: np.ndarray) -> tuple:
    """Multiply the Hessian from the last ``settle`` call by a dense and shared direction vector."""
    grad_delta = _apply_reduced_curvature(
        rows, _compute_margins(rows, direction, shared)
    )
    shared_product = np.bincount(rows.local, grad_delta.take(rows.owners))
    return Compact(*rows.design).column_sums(grad_delta), {"product": shared_product}


def weights(rows: SimpleNamespace) -> tuple[list[int], list[float]]:
    """Return the partition's nested indicators and their weights."""
    return rows.nested.tolist(), rows.own["weight"][1:].tolist()


def _replace_fields(rows: SimpleNamespace, **overrides) -> SimpleNamespace:
    return SimpleNamespace(**vars(rows) | overrides)


def _compute_margins(
    rows: SimpleNamespace, point: np.ndarray, shared: np.ndarray
) -> np.ndarray:
    shared_margins = np.bincount(rows.owners, shared.take(rows.local), len(rows.signs))
    return Compact(*rows.design).times(point) + shared_margins


def _compute_row_derivatives(
    loss: Loss, c: float, point: np.ndarray, rows: SimpleNamespace, shared: np.ndarray
) -> tuple[float, Vectors]:
    margins = _compute_margins(rows, point, shared) + _IndicatorHierarchy(
        *rows.forest
    ).margins(rows.own["weight"])
    total_loss, neg_grad, curvature = loss.at(rows.signs * margins)
    return c * total_loss, {
        "slope": -c * neg_grad * rows.signs,
        "curvature": c * curvature,
    }


def _apply_reduced_curvature(
    rows: SimpleNamespace, margin_delta: np.ndarray
) -> np.ndarray:
    """Return each row's gradient change for ``margin_delta``, with nested weights eliminated."""
    forest = _IndicatorHierarchy(*rows.forest)
    nested_correction = forest.solve(
        *rows.factors, forest.sums(rows.curvatures * margin_delta)
    )
    return rows.curvatures * (margin_delta - forest.margins(nested_correction))
