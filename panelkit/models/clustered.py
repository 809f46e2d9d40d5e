"""Standard errors that allow any correlation within clusters of rows (Liang and Zeger, 1986).

Each cluster pulls the slopes some way, by a sum over its rows, and the variance of a slope is the
sum of its squared pulls. Both sums are aggregates, so clusters may be of any size and number.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.models.regression import MIN_P_VALUE
from panelkit.models.student import two_sided_p


def compute_clustered_errors(
    rows: DataFrame,
    values: str,
    cluster: str,
    slopes: Sequence[float],
    scatter: np.ndarray,
    inflation: float = 1.0,
) -> list[dict]:
    """Each slope's ``coefficient``, ``std_error`` and ``p_value``, and the number of ``clusters``.

    ``values`` is an array of the centred response and then the centred terms, and ``scatter`` has
    their cross products. Variances are multiplied by ``inflation``, and by G / (G - 1) for G
    clusters; tests have G - 1 degrees of freedom. A single cluster gives no errors.
    """
    own, places = F.col(values), range(len(slopes))
    residuals = rows.withColumn(
        "_residual", _dot_product(own, np.r_[1, np.negative(slopes)])
    )
    sums = F.array(*(F.sum(own[place + 1] * F.col("_residual")) for place in places))
    by_cluster = residuals.groupBy(cluster).agg(sums.alias("_sums"))

    # Inverting in correlation form keeps incomes and percentages on one scale.
    scale = np.sqrt(np.outer(np.diag(scatter), np.diag(scatter)))[1:, 1:]
    inverse = np.linalg.inv(scatter[1:, 1:] / scale) / scale
    squared_pulls = (
        F.sum(_dot_product(F.col("_sums"), weights) ** 2) for weights in inverse
    )
    clusters, *variances = by_cluster.agg(F.count("*"), *squared_pulls).first()

    def statistics(slope: float, variance: float) -> dict:
        known = {"coefficient": slope, "clusters": clusters}
        if clusters < 2 or not variance:
            return known
        error = math.sqrt(variance * inflation * clusters / (clusters - 1))
        p_value = two_sided_p(slope / error, clusters - 1)
        return known | {
            "std_error": error,
            "p_value": p_value if p_value >= MIN_P_VALUE else 0.0,
        }

    return list(map(statistics, slopes, variances))


def _dot_product(values: Column, weights: np.ndarray) -> Column:
    terms = F.zip_with(
        values, F.lit(weights.tolist()), lambda value, weight: value * weight
    )
    return F.aggregate(terms, F.lit(0.0), lambda total, term: total + term)
