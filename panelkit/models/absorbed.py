"""Least squares regression with high-dimensional fixed effects.

By the Frisch-Waugh-Lovell theorem, the slopes can be estimated after partialling the factors out of
each variable. A single factor is absorbed by demeaning. With several, demeaning by the first
alternates with computing group means for the others (Guimaraes and Portugal, 2010), accelerated by
the conjugate gradient method, which greatly reduces the number of iterations.

No dummy variables are built for an absorbed factor. Its effects are stored in a table with one row
per level, and only the cross products of the variables are collected to the driver.
"""

import math
from collections.abc import Callable, Sequence
from itertools import combinations_with_replacement, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions.cleaning import as_measure
from panelkit.functions.names import as_column
from panelkit.models.clustered import compute_clustered_errors
from panelkit.models.regression import (
    COLLINEARITY_TOLERANCE,
    MAX_TERMS,
    PERFECT_FIT_TOLERANCE,
    MIN_P_VALUE,
)
from panelkit.models.student import two_sided_p
from panelkit.operators.joins import is_broadcastable, lookup_join
from panelkit.operators.reshape import stacked
from panelkit.storage import reset_size_estimate, materialize

MAX_ITERATIONS = 1000

_TERMS_SCHEMA = (
    "term string, coefficient double, std_error double, p_value double, n long, entities long, "
    "df_resid long, residual_se double, r_squared double, within_r_squared double"
)
_CLUSTERED_SCHEMA = (
    "clustered_by string, term string, coefficient double, std_error double, p_value double, "
    "clusters long"
)
# Stop when another iteration could remove at most this fraction of a variable's sum of squares.
_CONVERGENCE_TOLERANCE = 1e-22
# A variable is collinear with the factors if at most this fraction of its sum of squares remains.
_ABSORPTION_TOLERANCE = 1e-14


class AbsorbedFit(NamedTuple):
    """Results of a fixed effects regression.

    ``terms`` has one row per term, with its classical inference and the model fit statistics.

    ``effects`` has the row count (``rows``) and ``effect`` for each ``level`` of each absorbed
    ``factor``. The first factor's effects are intercepts; every other factor's effects have a
    row-weighted mean of zero.

    ``clustered`` has cluster-robust inference for each term and ``clustered_by`` column.
    """

    terms: DataFrame
    effects: DataFrame
    clustered: DataFrame


def fit_absorbed(
    df: DataFrame,
    response: str,
    predictors: Sequence[str],
    absorb: Sequence[str],
    factors: Sequence[str] = (),
    clusters: Sequence[str] = (),
) -> AbsorbedFit:
    """Regress ``response`` on ``predictors``, with fixed effects for ``absorb`` and ``factors``.

    Only complete rows are used, and ``n`` is their count. ``entities`` is the number of levels in
    the first ``absorb`` column, which should have the highest cardinality. Each of ``factors`` adds
    a reported dummy term ``FACTOR=LEVEL`` for every level except the smallest. ``within_r_squared``
    is the R-squared after partialling out the absorbed factors. ``df_resid`` is exact for up to two
    absorbed factors and a lower bound for more. All estimates are null if it is below 1, if terms
    are collinear with each other or with the effects, or if the fit is perfect.

    Each column in ``clusters`` adds cluster-robust standard errors, which allow arbitrary error
    correlation within a cluster. They are null if there are fewer than two clusters.
    """
    if not absorb or not (predictors or factors):
        raise ValueError("Need a factor to absorb and a term to estimate")
    terms, table = _prepare_variables(
        df, response, predictors, [*absorb, *clusters], factors
    )
    absorber = _FixedEffectsAbsorber(table, len(absorb), len(terms) + 1)
    effects, residuals_df = absorber.absorb()

    pairs = list(combinations_with_replacement(range(absorber.width), 2))
    residuals, raw = F.col("left"), F.col("values")
    n, cross_products, variances, means = residuals_df.agg(
        F.count("*"),
        F.array(*(F.sum(residuals[i] * residuals[j]) for i, j in pairs)),
        absorber.each(lambda i: F.var_pop(raw[i])),
        absorber.each(lambda i: F.avg(raw[i])),
    ).first()
    level_counts = dict(effects.groupBy("factor").count().collect())
    dof = n - len(terms) - sum(level_counts.values()) + absorber.redundant_levels()

    estimates = None
    if dof >= 1 and terms:
        scatter = np.zeros((absorber.width, absorber.width))
        scatter[tuple(zip(*pairs))] = cross_products
        scatter += np.triu(scatter, 1).T
        estimates = _compute_term_statistics(
            scatter, n * np.array(variances), n * np.square(means), dof
        )
    sample_stats = {"n": n, "entities": level_counts.get(0, 0), "df_resid": dof}
    term_records = [
        {"term": term} | sample_stats | stats
        for term, stats in zip(terms, estimates or repeat({}))
    ]

    clustered_records = []
    for index, name in enumerate(clusters, len(absorb)):
        errors = repeat({})
        if estimates:
            # Effects nested within clusters use no degrees of freedom (Cameron and Miller, 2015).
            nested_dof = sum(
                level_counts[factor] - 1 for factor in absorber.nested_in(f"_{index}")
            )
            slopes = [stats["coefficient"] for stats in estimates]
            max_dof = n - len(terms) - 1
            correction = (n - 1) / min(dof + nested_dof, max_dof)
            errors = compute_clustered_errors(
                residuals_df, "left", f"_{index}", slopes, scatter, correction
            )
        clustered_records += (
            {"clustered_by": name, "term": term} | stats
            for term, stats in zip(terms, errors)
        )

    variable_effects = F.col("effect")
    effect = F.lit(None).cast("double")
    if estimates:
        effect = variable_effects[0] - sum(
            variable_effects[i] * stats["coefficient"]
            for i, stats in enumerate(estimates, 1)
        )
    effect_cols = {"factor": F.lit(list(absorb))[F.col("factor")], "effect": effect}
    return AbsorbedFit(
        _to_dataframe(df.sparkSession, term_records, _TERMS_SCHEMA),
        effects.withColumns(effect_cols).select("factor", "level", "rows", "effect"),
        _to_dataframe(df.sparkSession, clustered_records, _CLUSTERED_SCHEMA),
    )


def _to_dataframe(
    spark: SparkSession, records: Sequence[dict], schema: str
) -> DataFrame:
    columns = {
        name: [record.get(name) for record in records] for name in schema.split()[::2]
    }
    return spark.createDataFrame(pa.table(columns), schema)


def _prepare_variables(
    df: DataFrame,
    response: str,
    predictors: Sequence[str],
    group_cols: Sequence[str],
    factors: Sequence[str],
) -> tuple[list[str], DataFrame]:
    """Return term names, and complete rows with levels ``_0``, ``_1``, ... and a ``values`` array."""
    levels = [
        as_column(name).cast("string").alias(f"_{i}")
        for i, name in enumerate(group_cols)
    ]
    factor_cols = [
        as_column(name).alias(f"shown_{i}") for i, name in enumerate(factors)
    ]
    values = F.array(*map(as_measure, [response, *predictors])).alias("values")
    complete_df = (
        df.select(*levels, *factor_cols, values)
        .dropna()
        .filter(F.forall("values", F.isnotnull))
    )
    complete_df = materialize(complete_df)
    dummies = {}
    for index, name in enumerate(factors):
        level = F.col(f"shown_{index}")
        for (value,) in sorted(
            complete_df.select(level).distinct().take(MAX_TERMS + 2)
        )[1:]:
            dummies[f"{name}={value}"] = (level == value).cast("double")
    if len(dummies) > MAX_TERMS:
        raise ValueError(
            f"The factors {list(factors)} need over {MAX_TERMS} terms; absorb them"
        )
    values = F.concat("values", F.array(*dummies.values()))
    return [*predictors, *dummies], complete_df.withColumn("values", values)


class _FixedEffectsAbsorber:
    """Partials ``count`` factors out of all ``width`` variables in a table's ``values`` at once."""

    def __init__(self, table: DataFrame, count: int, width: int):
        self._table = table
        self._count = count
        self.width = width
        self._small: dict[int, bool] = {}

    def each(self, element_fn: Callable[[int], Column]) -> Column:
        """Build an array column with one element per variable."""
        return F.array(*map(element_fn, range(self.width)))

    def absorb(self) -> tuple[DataFrame, DataFrame]:
        """Return each level's ``effect`` per variable, and the table with residuals in ``left``."""
        df = self._table.withColumn("left", F.col("values"))
        if self._count == 1:
            return self._demean(df)
        other_effects = self._solve(self._sums_by_others(self._demean(df)[1]))
        first_effects, df = self._demean(
            self._subtract(df, other_effects, range(1, self._count))
        )
        return first_effects.unionByName(other_effects), df

    def redundant_levels(self) -> int:
        """Count the redundant levels that can be detected from pairs of factors.

        The effects of two factors are identified only up to a constant within each connected
        component, where levels are connected if they occur in the same row.
        """
        return sum(
            max(self._connected_sets(earlier, factor) for earlier in range(factor))
            for factor in range(1, self._count)
        )

    def nested_in(self, column: str) -> list[int]:
        """Return the factors whose levels each map to a single value of ``column``."""

        def is_nested(factor: int) -> bool:
            has_multiple_values = (F.min(column) != F.max(column)).alias("mixed")
            return (
                self._table.groupBy(f"_{factor}")
                .agg(has_multiple_values)
                .filter("mixed")
                .isEmpty()
            )

        return list(filter(is_nested, range(self._count)))

    def _solve(self, residual_sums: DataFrame) -> DataFrame:
        """Solve for the effects of all factors but the first with the conjugate gradient method.

        ``residual_sums`` holds the per-level sums after demeaning by the first factor. A plain
        iteration would shift each effect by its level's mean residual. Building conjugate search
        directions from those means avoids undoing the progress of earlier iterations.
        """
        effect, residual, direction, delta = map(
            F.col, ("effect", "gap", "move", "sum")
        )
        zeros = self.each(lambda _: F.lit(0.0))
        mean_residual = lambda i: residual[i] / F.col("rows")
        state = residual_sums.withColumns(
            {"effect": zeros, "gap": delta, "move": zeros}
        ).drop("sum")
        zeroed_df = self._table.drop("values").withColumn("left", zeros)
        variances = self._total(self._table, lambda i: F.col("values")[i], F.var_pop)
        tolerance = _CONVERGENCE_TOLERANCE * self._table.count() * variances
        prev_sq_norm = np.zeros(self.width)

        for _ in range(MAX_ITERATIONS):
            state = reset_size_estimate(materialize(state))
            sq_norm = self._total(state, lambda i: residual[i] * mean_residual(i))
            sq_norm = np.where((sq_norm > tolerance) & (tolerance > 0), sq_norm, 0)
            if not sq_norm.any():
                return state.select("factor", "level", "rows", "effect")
            beta, prev_sq_norm = _safe_ratios(sq_norm, prev_sq_norm), sq_norm
            state = state.withColumn(
                "move", self.each(lambda i: mean_residual(i) + beta[i] * direction[i])
            )

            shifted_df = self._subtract(
                zeroed_df, state.withColumn("effect", direction), range(1, self._count)
            )
            deltas = self._sums_by_others(self._demean(shifted_df)[1]).drop("rows")
            state = materialize(state.join(deltas, ["factor", "level"]))
            step_size = _safe_ratios(
                sq_norm, -self._total(state, lambda i: direction[i] * delta[i])
            )
            updates = {
                "effect": self.each(lambda i: effect[i] + step_size[i] * direction[i]),
                "gap": self.each(lambda i: residual[i] + step_size[i] * delta[i]),
            }
            state = state.withColumns(updates).drop("sum")
        raise ArithmeticError(f"The effects did not settle in {MAX_ITERATIONS} sweeps")

    def _demean(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the means of ``left`` grouped by the first factor, and the demeaned rows."""
        by_level = df.groupBy(F.col("_0").alias("level"))
        row_count = F.count("*").alias("rows")
        effect = self.each(lambda i: F.avg(F.col("left")[i])).alias("effect")
        means = materialize(by_level.agg(F.lit(0).alias("factor"), row_count, effect))
        return means, self._subtract(df, means, [0])

    def _sums_by_others(self, df: DataFrame) -> DataFrame:
        other_levels = stacked(
            {"factor": f, "level": F.col(f"_{f}")} for f in range(1, self._count)
        )
        total = self.each(lambda i: F.sum(F.col("left")[i])).alias("sum")
        by_level = df.select("left", other_levels).groupBy("factor", "level")
        return by_level.agg(F.count("*").alias("rows"), total)

    def _subtract(
        self, df: DataFrame, effects: DataFrame, factors: Sequence[int]
    ) -> DataFrame:
        residuals = self.each(lambda i: F.col("left")[i] - F.col("effect")[i])
        for factor in factors:
            factor_effects = effects.filter(F.col("factor") == factor).select(
                "level", "effect"
            )
            if factor not in self._small:
                [self._small[factor]] = factor_effects.agg(
                    is_broadcastable(factor_effects)
                ).first()
            join_key = f"_{factor}"
            can_broadcast = self._small[factor]
            df = lookup_join(
                df,
                factor_effects.toDF(join_key, "effect"),
                [join_key],
                "inner",
                small=can_broadcast,
            )
            df = df.withColumn("left", residuals).drop("effect")
        return df

    def _connected_sets(self, factor_a: int, factor_b: int) -> int:
        """Count connected components of two factors' levels by minimum label propagation."""
        pairs = self._table.select(f"_{factor_a}", f"_{factor_b}").toDF("via", "own")
        edges = materialize(pairs.distinct())

        def propagate(labels: DataFrame, source: str, target: str) -> DataFrame:
            by_target = lookup_join(edges, labels, [source]).groupBy(target)
            return reset_size_estimate(
                materialize(by_target.agg(F.min("least").alias("least")))
            )

        labels = edges.select("own").distinct().withColumn("least", F.col("own"))
        while True:
            labels, prev_labels = (
                propagate(propagate(labels, "own", "via"), "via", "own"),
                labels,
            )
            if labels.subtract(prev_labels).isEmpty():
                return labels.filter(F.col("own") == F.col("least")).count()

    def _total(
        self, df: DataFrame, element_fn: Callable, agg_fn: Callable = F.sum
    ) -> np.ndarray:
        [totals] = df.agg(self.each(lambda i: agg_fn(element_fn(i)))).first()
        return np.array([total or 0.0 for total in totals])


def _safe_ratios(numerators: np.ndarray, denominators: np.ndarray) -> list[float]:
    """Divide element-wise, returning zero for non-positive denominators (converged variables)."""
    return np.divide(
        numerators, denominators, out=np.zeros(len(numerators)), where=denominators > 0
    ).tolist()


def _compute_term_statistics(
    scatter: np.ndarray, centred_ss: np.ndarray, mean_ss: np.ndarray, dof: int
) -> list[dict] | None:
    """Return the statistics for each term, or None if the model is unidentified or fits perfectly.

    ``scatter`` holds the cross products of the response and terms after partialling out the
    factors. Their raw sums of squares decompose into ``centred_ss``, the part around the mean, and
    ``mean_ss``, which is ``n * mean**2``.
    """
    if not np.all(
        np.diag(scatter) > _ABSORPTION_TOLERANCE * centred_ss + 1e-24 * mean_ss
    ):
        return None
    # Solve in correlation form so that variables such as incomes and percentages share one scale.
    scale = np.sqrt(np.outer(np.diag(scatter), np.diag(scatter)))[1:, 1:]
    if np.linalg.eigvalsh(scatter[1:, 1:] / scale)[0] < COLLINEARITY_TOLERANCE:
        return None
    inverse = np.linalg.inv(scatter[1:, 1:] / scale) / scale
    slopes = inverse @ scatter[1:, 0]
    residual_ss = scatter[0, 0] - slopes @ scatter[1:, 0]
    if residual_ss <= PERFECT_FIT_TOLERANCE * scatter[0, 0]:
        return None

    fit_stats = {
        "residual_se": math.sqrt(residual_ss / dof),
        "r_squared": 1 - residual_ss / centred_ss[0],
        "within_r_squared": 1 - residual_ss / scatter[0, 0],
    }

    def build_term_stats(slope: float, std_error: float) -> dict:
        p_value = two_sided_p(slope / std_error, dof)
        p_value = p_value if p_value >= MIN_P_VALUE else 0.0
        return fit_stats | {
            "coefficient": slope,
            "std_error": std_error,
            "p_value": p_value,
        }

    return list(
        map(build_term_stats, slopes, np.sqrt(residual_ss / dof * np.diag(inverse)))
    )
