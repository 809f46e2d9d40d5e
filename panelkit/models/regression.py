"""Ordinary least squares with fixed effects and classical inference, for many groups at once.

A single aggregation computes the count, means and covariances for each cell (a group and a
combination of factor levels). Dummies are constant within a cell, so these are sufficient
statistics and no dummy columns are materialized. Each group is then solved in one small task.
"""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelkit.functions.cleaning import as_measure
from panelkit.functions.names import as_column
from panelkit.models.student import critical_value, two_sided_p
from panelkit.operators.reshape import append_null_row

TERM_STATISTICS = (
    "coefficient",
    "std_error",
    "t_value",
    "p_value",
    "ci_low",
    "ci_high",
)
FIT_STATISTICS = (
    "r_squared",
    "adj_r_squared",
    "f_statistic",
    "residual_se",
    "aic",
    "bic",
)

# A term gets one significance star for each of these levels that its p-value is below.
STAR_LEVELS = (0.1, 0.05, 0.01)

MAX_TERMS = 1000
MIN_P_VALUE = 1e-9

COLLINEARITY_TOLERANCE = 1e-11
PERFECT_FIT_TOLERANCE = 1e-12


def fit_ols(
    df: DataFrame,
    response: str,
    predictors: Sequence[str],
    factors: Sequence[str] = (),
    by: Sequence[str] = (),
) -> DataFrame:
    """Regress ``response`` on an intercept, ``predictors`` and ``factors`` within each group.

    Only complete rows are used; ``n`` counts them. Each factor adds a ``FACTOR=LEVEL`` term for
    every level except the lowest, which suits low-cardinality factors such as region or year; see
    ``fit_absorbed`` for others. Returns one row per group and ``term``, with 95% confidence
    intervals and fit statistics. All statistics except ``n`` are null if there are too few rows,
    the terms are collinear or the fit is perfect.
    """
    moments_df = _cell_moments(
        df if by else append_null_row(df), [response, *predictors], factors, by
    )
    schema = (
        StructType([moments_df.schema[name] for name in by])
        .add("term", "string")
        .add("n", "long")
    )
    for name in (*TERM_STATISTICS, *FIT_STATISTICS, "condition_number"):
        schema.add(name, "double")
    arrow_schema = to_arrow_schema(schema)

    def fit_group(group: pa.Table) -> pa.Table:
        records = group.to_pylist()
        valid_cells = [cell for cell in records if cell["_n"]]
        dummies = [
            (f, level)
            for f in factors
            for level in sorted({c[f] for c in valid_cells})[1:]
        ]
        terms = [
            "intercept",
            *predictors,
            *(f"{factor}={level}" for factor, level in dummies),
        ]
        if len(terms) > MAX_TERMS:
            raise ValueError(
                f"The factors {list(factors)} need more than {MAX_TERMS} terms"
            )
        n = sum(cell["_n"] for cell in valid_cells)
        stats = (
            _compute_term_statistics(n, *_pool_moments(valid_cells, dummies))
            if n > len(terms)
            else None
        )
        group_fields = {name: records[0][name] for name in by} | {"n": n}
        rows = [
            group_fields | {"term": t} | (stats[i] if stats else {})
            for i, t in enumerate(terms)
        ]
        return pa.Table.from_pylist(rows, arrow_schema)

    stars = sum((F.col("p_value") < level).cast("int") for level in STAR_LEVELS)
    return (
        moments_df.groupBy(*by)
        .applyInArrow(fit_group, schema)
        .withColumn("stars", stars)
    )


def _cell_moments(
    df: DataFrame, variables: Sequence[str], factors: Sequence[str], by: Sequence[str]
) -> DataFrame:
    is_complete = F.lit(True)
    for value in (*map(as_measure, variables), *map(as_column, factors)):
        is_complete &= value.isNotNull()
    # Null out incomplete rows instead of dropping them, so groups with no valid rows are reported.
    df, is_complete = df.withColumn("_complete", is_complete), F.col("_complete")
    values = [F.when(is_complete, as_measure(name)) for name in variables]
    levels = [F.when(is_complete, as_column(name)).alias(name) for name in factors]
    covariances = (
        F.covar_pop(a, b) for a, b in combinations_with_replacement(values, 2)
    )
    return df.groupBy(*by, *levels).agg(
        F.count_if(is_complete).alias("_n"),
        F.array(*map(F.avg, values)).alias("_means"),
        F.array(*covariances).alias("_covariances"),
    )


def _pool_moments(
    cells: list[dict], dummies: list[tuple]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pooled means and centred cross products of response, predictors and dummies."""
    counts = np.array([cell["_n"] for cell in cells], dtype=float)
    cell_means = np.array(
        [c["_means"] + [c[f] == level for f, level in dummies] for c in cells]
    )
    mean = counts @ cell_means / counts.sum()
    between = (cell_means - mean).T * counts @ (cell_means - mean)
    within = np.zeros_like(between)
    within[np.triu_indices(len(cells[0]["_means"]))] = counts @ [
        c["_covariances"] for c in cells
    ]
    return mean, between + within + np.triu(within, 1).T


def _compute_term_statistics(
    n: int, mean: np.ndarray, scatter: np.ndarray
) -> list[dict] | None:
    """Return the statistics of each term, intercept first, or None if the fit is degenerate."""
    # Solve in correlation form so that variables such as incomes and percentages share one scale.
    norms = np.sqrt(np.diag(scatter))
    if not np.all(norms > 1e-12 * math.sqrt(n) * np.abs(mean)):
        return None
    scale = np.outer(norms[1:], norms[1:])
    correlation = scatter[1:, 1:] / scale
    if np.linalg.eigvalsh(correlation)[0] < COLLINEARITY_TOLERANCE:
        return None
    inverse = np.linalg.inv(correlation) / scale
    slopes = inverse @ scatter[1:, 0]
    total_ss = scatter[0, 0]
    residual_ss = total_ss - slopes @ scatter[1:, 0]
    if residual_ss <= PERFECT_FIT_TOLERANCE * total_ss:
        return None

    num_terms = len(mean)
    dof = n - num_terms
    variance = residual_ss / dof
    deviance = n * (math.log(2 * math.pi * residual_ss / n) + 1)
    # The R factor has the design matrix's singular values and avoids the precision loss of X'X.
    r_factor = np.pad(np.linalg.cholesky(correlation).T * norms[1:], (1, 0))
    r_factor[0] = math.sqrt(n) * np.r_[1, mean[1:]]
    fit_stats = {
        "condition_number": np.linalg.cond(r_factor),
        "r_squared": 1 - residual_ss / total_ss,
        "adj_r_squared": 1 - variance * (n - 1) / total_ss,
        "f_statistic": (total_ss - residual_ss) / (num_terms - 1) / variance,
        "residual_se": math.sqrt(variance),
        "aic": deviance + 2 * num_terms,
        "bic": deviance + num_terms * math.log(n),
    }
    coefficients = np.r_[mean[0] - slopes @ mean[1:], slopes]
    std_errors = np.sqrt(
        variance * np.r_[1 / n + mean[1:] @ inverse @ mean[1:], np.diag(inverse)]
    )
    t_critical = critical_value(0.05, dof)

    def summarise_term(estimate: float, std_error: float) -> dict:
        p_value = two_sided_p(estimate / std_error, dof)
        return fit_stats | {
            "coefficient": estimate,
            "std_error": std_error,
            "t_value": estimate / std_error,
            "p_value": p_value if p_value >= MIN_P_VALUE else 0.0,
            "ci_low": estimate - t_critical * std_error,
            "ci_high": estimate + t_critical * std_error,
        }

    return list(map(summarise_term, coefficients, std_errors))
