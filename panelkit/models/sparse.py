"""Linear classifiers with any number of indicators beside their few dense features.

The solver is Newton's method with each step found by preconditioned conjugate gradients (Lin, Weng
and Keerthi, 2008), so the Hessian is only ever multiplied by a vector, in a pass over the rows. The
preconditioner is the exact Hessian of the dense features, which makes their scales harmless, and
the diagonal for the indicators. The fitted weights of the indicators are a table. Where there are
many, those that are ``nested`` are fitted beside their rows, and passes carry only the others.

The kink of the L1 penalty is rounded off by a logarithmic barrier (Koh, Kim and Boyd, 2007), which
shrinks until it can hide next to nothing. Weights that only the barrier held up then become 0.
"""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions.cleaning import zero_if_null
from panelkit.models import nested
from panelkit.models.linear import (
    LOG_LOSS,
    MAX_FEATURES,
    LinearModel,
    LinearSvm,
    LogisticRegression,
    Loss,
    base_rate_start,
)
from panelkit.models.shards import (
    HeldVectors,
    PassSpec,
    ShardedVectors,
    Vectors,
    vectors_beside,
)
from panelkit.models.training import FEATURES, TrainingSet, to_matrix
from panelkit.operators.joins import lookup_join
from panelkit.storage import materialize

INDICATORS = "indicator_positions"

_MAX_STEPS = 200
_MAX_HESSIAN_PRODUCTS = 500
# Up to so many indicators cost a pass too little to be worth laying out the rows anew.
_FEW_INDICATORS = 10_000
_VECTOR_NAMES = (
    "weight",
    "dual",
    "step",
    "slope",
    "curvature",
    "residual",
    "direction",
    "product",
)


class SparseTrainingSet(TrainingSet):
    """A training set whose rows also have ``indicator_positions``, the indicators that are 1.

    Positions count over all features, so those of indicators begin at the width of ``features``.
    """

    inputs = (FEATURES, INDICATORS)

    def parts(self) -> RDD:
        """For each partition, the indicators that it uses and its rows, signed by their labels."""
        width = self.width

        def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            if batches := list(batches):
                columns = pa.Table.from_batches(batches).columns
                labels, features, ones = (column.combine_chunks() for column in columns)
                signs = np.where(labels.to_numpy() == 1, 1.0, -1.0)
                design = np.insert(to_matrix(features), 0, 1.0, axis=1) * signs[:, None]
                used, local = np.unique(
                    ones.flatten().to_numpy() - width, return_inverse=True
                )
                rows = design, signs, ones.value_parent_indices().to_numpy(), local
                yield pa.record_batch({"part": [pickle.dumps((used, rows))]})

        packed = self.rows.select(self.label, *self.inputs).mapInArrow(
            pack, "part binary"
        )
        return packed.rdd.map(lambda row: pickle.loads(row.part))


@dataclass(frozen=True)
class SparseModel:
    """The intercept and the ``dense`` weights, and a table of ``position`` and ``weight``.

    An indicator without a row in that table weighs 0. ``curve`` maps margins to probabilities.
    """

    dense: LinearModel
    weights: DataFrame
    curve: LinearModel = LinearModel(0.0, (1.0,), math.nan)

    def score(self, rows: DataFrame, key: str) -> DataFrame:
        """Add the ``margin``, and the probability of label 1 as ``score``, to rows with a key."""
        ones = rows.select(key, F.explode(INDICATORS).alias("position"))
        weighed = lookup_join(ones, self.weights, ["position"], "inner").groupBy(key)
        # Added in a fixed order, the same indicators give the same sum to the last digit.
        total = F.aggregate(
            F.array_sort(F.collect_list("weight")), F.lit(0.0), lambda a, b: a + b
        )
        rows = rows.join(weighed.agg(total.alias("margin")), key, "left")
        rows = rows.withColumn("margin", self.dense.margin() + zero_if_null("margin"))
        return rows.withColumn("score", self.curve.probability(F.array("margin")))


def fit_sparse(
    model: LogisticRegression | LinearSvm, train: SparseTrainingSet
) -> SparseModel:
    """The optimum that ``model`` would have if every indicator were a dense feature.

    An indicator that no training row has weighs exactly 0. So do most others under the penalty
    ``l1``, where indicators that always occur together share their weight. The weaker that penalty,
    the more passes it takes.
    """
    penalty = getattr(model, "penalty", "l2")
    if model.c <= 0 or penalty not in ("l1", "l2") or train.width > MAX_FEATURES:
        raise ValueError(
            f"Need a positive c, an l1 or l2 penalty, at most {MAX_FEATURES} features"
        )
    start = base_rate_start(train, train.width)
    ends = train.rows.agg(
        F.min(F.array_min(INDICATORS)), F.max(F.array_max(INDICATORS))
    )
    first, last = ends.first()
    if first is not None and first < train.width:
        raise ValueError(f"The position {first} is that of a dense feature")

    size = 0 if last is None else last + 1 - train.width
    many = size > _FEW_INDICATORS
    parts = nested.parts(train, INDICATORS) if many else train.parts()
    names = (*_VECTOR_NAMES, "diagonal") if many else _VECTOR_NAMES
    with vectors_beside(train.rows.sparkSession, parts, size, names, many) as vectors:
        passes = (_NestedLossEvaluator if many else _LossEvaluator)(vectors, model.c)
        if penalty == "l1":
            dense = _BarrierNewtonSolver(passes).minimise(start, size, tolerance=1e-5)
        elif isinstance(model, LogisticRegression):
            dense = _NewtonSolver(passes, LOG_LOSS).minimise(start, tolerance=1e-12)
        else:
            dense = _minimise_hinge(passes, train.size, 0 * start)
        weights = passes.weights()
    positions = weights.select(F.col("entry") + train.width, "value").toDF(
        "position", "weight"
    )
    fitted = SparseModel(dense, positions.filter(F.col("weight") != 0))
    return (
        fitted if isinstance(model, LogisticRegression) else _calibrate(fitted, train)
    )


class _LossEvaluator:
    """What a solver asks of the rows about ``c`` times their loss, at a dense ``point``."""

    def __init__(self, vectors: HeldVectors | ShardedVectors, c: float):
        self.vectors, self.c = vectors, c

    def settle(self, loss: Loss, penalty: nested.Penalty, point: np.ndarray) -> None:
        """Fit any weights that are not in ``vectors`` to those that are."""

    def revise(
        self, loss: Loss, update: Callable[[Vectors], Vectors], point: np.ndarray
    ) -> None:
        """Change the weights of all indicators, given their slope and curvature."""
        self.vectors.change(update)

    def derivatives(
        self, loss: Loss, penalty: nested.Penalty, point: np.ndarray
    ) -> tuple:
        """The losses, the penalties of ``vectors``, and the dense gradient and Hessian."""
        totals, penalties = self.vectors.run(self._deriving(loss, penalty, point))
        square = len(point) ** 2
        losses, gradient, hessian = np.split(totals, [-square - len(point), -square])
        return losses, penalties, gradient, hessian.reshape(len(point), -1)

    def product(self, loss: Loss, point: np.ndarray, direction: np.ndarray) -> PassSpec:
        """The pass that multiplies the Hessian by a direction."""
        multiply = partial(_hessian_vector_product, loss, self.c, point, direction)
        return PassSpec(["weight", "direction"], multiply, ["product"], _inner_products)

    def weights(self) -> DataFrame:
        """The weights of the indicators as rows of ``entry`` and ``value``."""
        return self.vectors.table("weight")

    def _deriving(
        self, loss: Loss, penalty: nested.Penalty, point: np.ndarray
    ) -> PassSpec:
        measure = partial(_compute_derivatives, loss, self.c, point)
        return PassSpec(["weight"], measure, ["slope", "curvature"], penalty.values)


class _NestedLossEvaluator(_LossEvaluator):
    """The same for rows that keep their nested weights, whose penalty counts as loss."""

    def settle(self, loss: Loss, penalty: nested.Penalty, point: np.ndarray) -> None:
        self.vectors.renew(
            partial(nested.settle, loss, self.c, penalty, point), "weight"
        )

    def revise(
        self, loss: Loss, update: Callable[[Vectors], Vectors], point: np.ndarray
    ) -> None:
        self.vectors.renew(
            partial(nested.revise, loss, self.c, update, point), "weight"
        )
        super().revise(loss, update, point)

    def product(self, loss: Loss, point: np.ndarray, direction: np.ndarray) -> PassSpec:
        return PassSpec(
            ["direction"],
            partial(nested.product, direction),
            ["product"],
            _inner_products,
        )

    def weights(self) -> DataFrame:
        shared = super().weights()
        lists = self.vectors.rows().map(nested.weights)
        schema = "entry array<long>, value array<double>"
        own = shared.sparkSession.createDataFrame(lists, schema, verifySchema=False)
        return shared.union(
            materialize(own.select(F.inline(F.arrays_zip("entry", "value"))))
        )

    def _deriving(
        self, loss: Loss, penalty: nested.Penalty, point: np.ndarray
    ) -> PassSpec:
        measure = partial(nested.derivatives, loss, self.c, penalty, point)
        return PassSpec(
            ["weight"], measure, ["slope", "curvature", "diagonal"], penalty.values
        )


class _RidgePenalty:
    """Half the square, as a ``nested.Penalty``."""

    def values(self, own: Vectors) -> np.ndarray:
        return np.full(2, np.sum(own["weight"] ** 2) / 2)

    def equations(self, own: Vectors) -> Vectors:
        return {
            "residual": -own["slope"] - own["weight"],
            "stiffness": np.ones_like(own["slope"]),
        }

    def next_duals(self, own: Vectors) -> Vectors:
        return {}

    def hidden(self, weights: int) -> float:
        return 0.0


class _NewtonSolver:
    """Minimises ``c`` times a summed loss plus half the squares of all weights but the intercept.

    Every vector has a dense part, which is an argument here, and a part in ``vectors``.
    """

    def __init__(self, passes: _LossEvaluator, loss: Loss):
        self._passes = passes
        self._vectors = passes.vectors
        self._loss = loss

    def minimise(self, point: np.ndarray, tolerance: float) -> LinearModel:
        """Step from ``point`` and the stored weights until a step promises next to nothing."""
        objective, gradient, hessian = self._move(point, 0.0)
        for _ in range(_MAX_STEPS):
            step, promised = self._find_step(point, gradient, hessian, objective)
            before, length = objective, 1.0
            objective, gradient, hessian = self._move(point + step, length)
            if promised <= tolerance * before:
                intercept, *weights = (point + step).tolist()
                return LinearModel(intercept, tuple(weights), float(objective))
            while before - objective < 1e-4 * length * promised and length > tolerance:
                length /= 2
                objective, gradient, hessian = self._move(
                    point + length * step, -length
                )
            point = point + length * step
        raise ArithmeticError(f"The fit did not converge in {_MAX_STEPS} steps")

    def _move(
        self, point: np.ndarray, length: float
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Add ``length`` steps to the weights, and take the objective and its derivatives there."""
        self._vectors.change(
            lambda own: {"weight": own["weight"] + length * own["step"]}
        )
        self._passes.settle(self._loss, _RidgePenalty(), point)
        losses, halves, gradient, hessian = self._passes.derivatives(
            self._loss, _RidgePenalty(), point
        )
        penalised = np.arange(len(point)) > 0
        objective = losses[0] + (point[1:] @ point[1:] / 2 + halves[0])
        return (
            objective,
            gradient + penalised * point,
            hessian + np.diag(penalised + 1e-12),
        )

    def _find_step(
        self,
        point: np.ndarray,
        gradient: np.ndarray,
        hessian: np.ndarray,
        objective: float,
    ) -> tuple[np.ndarray, float]:
        """The step is the more exact the nearer the optimum."""
        self._vectors.change(
            lambda own: _restart_cg(-own["slope"] - own["weight"], own)
        )
        product = partial(self._passes.product, self._loss, point)
        dense = {"residual": -gradient, "stiffness": np.arange(len(point)) > 0}
        return _conjugate_gradients(
            self._vectors,
            product,
            dense,
            hessian,
            lambda at: np.clip(at / objective, 1e-5, 1e-2),
        )


class _L1BarrierPenalty(NamedTuple):
    """The absolute value, rounded off within about ``width`` of 0; all methods go entry by entry.

    It is the least of ``bound - width * log(bound ** 2 - weight ** 2)`` over all bounds. A weight's
    ``dual`` estimates the slope of that at the optimum. The curvature is taken from the dual, which
    keeps steps from overshooting 0 just after the barrier has narrowed.
    """

    width: float

    def values(self, own: Vectors) -> np.ndarray:
        """The sum of the rounded values, and that of the true ones."""
        bound = self._bound(own)
        rounded = bound - 2 * self.width - self.width * np.log(bound / (2 * self.width))
        return np.array([rounded.sum(), np.abs(own["weight"]).sum()])

    def equations(self, own: Vectors, penalised: np.ndarray | bool = True) -> Vectors:
        """The right side of Newton's equations, and what the penalty adds to their diagonal."""
        weight, bound = own["weight"], self._bound(own)
        return {
            "residual": -own["slope"] - penalised * weight / bound,
            "stiffness": penalised
            * (1 - own["dual"] * weight / (bound - self.width))
            / bound,
        }

    def next_duals(self, own: Vectors) -> Vectors:
        """Where the step leads the duals, short of -1 and 1."""
        slope = own["weight"] / self._bound(own)
        limit = 0.7 + 0.3 * np.abs(slope)
        return {"dual": np.clip(slope + own["stiffness"] * own["step"], -limit, limit)}

    def hidden(self, weights: int) -> float:
        """The most by which the optimum for so many weights lies above the true one."""
        return 2 * self.width * weights

    def _bound(self, own: Vectors) -> np.ndarray:
        return self.width + np.hypot(self.width, own["weight"])


class _BarrierNewtonSolver:
    """As ``_Newton`` for the log loss, with the sum of the absolute weights as the penalty."""

    def __init__(self, passes: _LossEvaluator):
        self._passes = passes
        self._vectors = passes.vectors
        self._barrier = _L1BarrierPenalty(0.5)
        self._dense: Vectors = {}

    def minimise(
        self, point: np.ndarray, indicators: int, tolerance: float
    ) -> LinearModel:
        """Narrow the barrier until it hides no more than a share ``tolerance`` of the objective.

        A barrier's optimum lies above the true one by at most twice its width for each weight. The
        width itself must fall below ``tolerance`` too, or small weights could not be told from 0.
        """
        self._dense = {"weight": point, "dual": 0 * point, "step": 0 * point}
        rounded, objective, hessian = self._move(0.0)
        for _ in range(_MAX_STEPS):
            before = rounded
            promised = self._find_step(hessian)
            length = 1.0
            rounded, objective, hessian = self._move(length)
            hidden = self._barrier.hidden(indicators + len(point))
            while (
                before - rounded < 1e-4 * (length * promised - hidden)
                and length > tolerance
            ):
                length /= 2
                rounded, objective, hessian = self._move(-length)
            if promised > hidden / 20:
                continue
            if max(hidden / objective, self._barrier.width) <= tolerance:
                return self._finish(hessian)
            self._barrier = _L1BarrierPenalty(self._barrier.width / 10)
            rounded, objective, hessian = self._move(0.0)
        raise ArithmeticError(f"The fit did not converge in {_MAX_STEPS} steps")

    def _change(self, update: Callable[[Vectors], Vectors]) -> None:
        self._dense |= update(self._dense)
        self._vectors.change(update)

    def _move(self, length: float) -> tuple[float, float, np.ndarray]:
        """Add ``length`` steps; the rounded and the true objective, and the Hessian of the loss."""
        self._change(lambda own: {"weight": own["weight"] + length * own["step"]})
        self._passes.settle(LOG_LOSS, self._barrier, self._dense["weight"])
        return self._measure()

    def _measure(self) -> tuple[float, float, np.ndarray]:
        point = self._dense["weight"]
        measured = self._passes.derivatives(LOG_LOSS, self._barrier, point)
        losses, penalties, self._dense["slope"], hessian = measured
        objectives = losses + penalties + self._barrier.values({"weight": point[1:]})
        return *objectives, hessian

    def _find_step(self, hessian: np.ndarray) -> float:
        """Set the step and the duals, and return the decrease that the step promises."""
        barrier, dense = self._barrier, self._dense
        dense |= barrier.equations(dense, penalised=np.arange(len(hessian)) > 0)
        self._vectors.change(barrier.equations)
        self._vectors.change(lambda own: _restart_cg(own["residual"], own))
        product = partial(self._passes.product, LOG_LOSS, dense["weight"])
        whole = hessian + np.diag(dense["stiffness"] + 1e-12)
        dense["step"], promised = _conjugate_gradients(
            self._vectors, product, dense, whole, lambda _: 0.01
        )
        self._change(barrier.next_duals)
        return promised

    def _finish(self, hessian: np.ndarray) -> LinearModel:
        intercept = self._dense["weight"][0]
        self._dense["curvature"] = np.diag(hessian)
        self._passes.revise(LOG_LOSS, _zero_inactive_weights, self._dense["weight"])
        self._dense |= _zero_inactive_weights(self._dense)
        self._dense["weight"][0] = intercept
        _, objective, _ = self._measure()
        intercept, *weights = self._dense["weight"].tolist()
        return LinearModel(intercept, tuple(weights), float(objective))


def _zero_inactive_weights(own: Vectors) -> Vectors:
    """Make 0 of each weight whose slope at 0 would not outweigh the penalty."""
    slope_at_zero = own["slope"] - own["curvature"] * own["weight"]
    return {"weight": np.where(np.abs(slope_at_zero) <= 1, 0, own["weight"])}


def _conjugate_gradients(
    vectors: HeldVectors | ShardedVectors,
    product: Callable[[np.ndarray], PassSpec],
    dense: Vectors,
    hessian: np.ndarray,
    share_left: Callable[[float], float],
) -> tuple[np.ndarray, float]:
    """The dense part of Newton's step, and the decrease that the whole step promises.

    ``vectors`` must have been restarted; ``dense`` needs only its residual and stiffness. Given the
    first residual's size, ``share_left`` tells how much of it may remain. The next size follows
    from sums that are taken with the product, so an iteration is a single job.
    """
    solve = partial(np.linalg.solve, hessian)
    dense = dense | _restart_cg(dense["residual"], dense, solve)
    promised, enough = 0.0, None
    for _ in range(_MAX_HESSIAN_PRODUCTS):
        dense["product"], sums = vectors.run(product(dense["direction"]))
        size, bend, overlap, spread = sums + _inner_products(dense, solve)
        if min(size, bend) <= 0:
            break
        length = size / bend
        left = size - 2 * length * overlap + length**2 * spread
        dense |= _advance_cg(length, left / size, dense, solve)
        vectors.change(partial(_advance_cg, length, left / size))
        promised += length * size
        enough = enough or size * share_left(size)
        if left <= enough:
            break
    return dense["step"], promised


def _restart_cg(
    residual: np.ndarray, own: Vectors, solve: Callable | None = None
) -> Vectors:
    """Conjugate gradients before their first iteration."""
    return {
        "step": 0 * residual,
        "residual": residual,
        "direction": _apply_preconditioner(own, residual, solve),
    }


def _advance_cg(
    length: float, kept: float, own: Vectors, solve: Callable | None = None
) -> Vectors:
    """Go ``length`` along the direction, and keep a share of it in the next."""
    residual = own["residual"] - length * _penalised_hessian_product(own)
    return {
        "step": own["step"] + length * own["direction"],
        "residual": residual,
        "direction": _apply_preconditioner(own, residual, solve)
        + kept * own["direction"],
    }


def _inner_products(own: Vectors, solve: Callable | None = None) -> np.ndarray:
    residual = own["residual"]
    product = _penalised_hessian_product(own)
    scaled = _apply_preconditioner(own, residual, solve)
    pairs = (residual, scaled), (product, own["direction"]), (product, scaled)
    return np.array(
        [
            np.sum(a * b)
            for a, b in (*pairs, (product, _apply_preconditioner(own, product, solve)))
        ]
    )


def _penalised_hessian_product(own: Vectors) -> np.ndarray:
    """The product with the Hessian of the loss, and with the penalty's, which for L2 is 1."""
    return own["product"] + own.get("stiffness", 1) * own["direction"]


def _apply_preconditioner(
    own: Vectors, vector: np.ndarray, solve: Callable | None
) -> np.ndarray:
    """The preconditioner: ``solve`` for the dense part, the diagonal for the indicators."""
    if solve:
        return solve(vector)
    return vector / (own.get("stiffness", 1) + own.get("diagonal", own["curvature"]))


def _compute_margins(rows: tuple, point: np.ndarray, weights: np.ndarray) -> np.ndarray:
    design, signs, owners, local = rows
    indicated = np.bincount(owners, weights[local], len(signs))
    return np.einsum("ij,j", design, point) + signs * indicated


def _compute_derivatives(
    loss: Loss, c: float, point: np.ndarray, rows: tuple, own: np.ndarray
) -> tuple:
    design, signs, owners, local = rows
    total, pull, curvature = loss.at(_compute_margins(rows, point, own))
    scaled = design * np.sqrt(curvature)[:, None]
    by_row = {"slope": -pull * signs, "curvature": curvature}
    sums = {name: c * np.bincount(local, own[owners]) for name, own in by_row.items()}
    return c * np.r_[total, -pull @ design, (scaled.T @ scaled).ravel()], sums


def _hessian_vector_product(
    loss: Loss,
    c: float,
    point: np.ndarray,
    direction: np.ndarray,
    rows: tuple,
    *own: np.ndarray,
) -> tuple:
    """The Hessian of the loss times a direction; ``own`` has the rest of the point and of that."""
    design, signs, owners, local = rows
    *_, curvature = loss.at(_compute_margins(rows, point, own[0]))
    bent = c * curvature * _compute_margins(rows, direction, own[1])
    return np.einsum("i,ij", bent, design), {
        "product": np.bincount(local, (bent * signs)[owners])
    }


def _minimise_hinge(
    passes: _LossEvaluator, rows: int, point: np.ndarray
) -> LinearModel:
    loss = Loss(kink=1.0, softness=1.0)
    while True:
        fitted = _NewtonSolver(passes, loss).minimise(point, tolerance=1e-5)
        if loss.is_sharp(passes.c, rows, fitted.objective):
            return fitted
        point = np.r_[fitted.intercept, fitted.weights]
        loss = Loss(1.0, loss.softness / 3)


def _calibrate(machine: SparseModel, train: SparseTrainingSet) -> SparseModel:
    margins = machine.score(train.rows, train.key).withColumn(
        FEATURES, F.array("margin")
    )
    # The slight penalty only keeps the curve finite when the margins separate the classes.
    [curve] = LogisticRegression.fit(
        [LogisticRegression(1e4)], TrainingSet(margins, train.key, train.label)
    )
    return SparseModel(machine.dense, machine.weights, curve)
