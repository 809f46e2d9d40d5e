"""Tail probabilities and critical values of Student's t distribution."""

import math

# Beyond this many degrees of freedom, the normal approximation is numerically more accurate.
_NORMAL_APPROX_MIN_DOF = 1e8


def two_sided_p(t: float, dof: float) -> float:
    """Return the two-sided p-value of ``t`` with ``dof`` degrees of freedom."""
    if dof >= _NORMAL_APPROX_MIN_DOF:
        return math.erfc(abs(t) / math.sqrt(2))
    a, b, denominator = dof / 2, 0.5, dof + t * t
    if dof / denominator < (a + 1) / (a + b + 2):
        return _incomplete_beta(dof / denominator, a, b)
    return 1 - _incomplete_beta(t * t / denominator, b, a)


def critical_value(alpha: float, dof: float) -> float:
    """Find the two-sided critical value at significance level ``alpha`` by bisection."""
    low, high = 0.0, 1.0
    while two_sided_p(high, dof) > alpha:
        low, high = high, 2 * high
    while high - low > 1e-13 * high:
        middle = (low + high) / 2
        low, high = (
            (middle, high) if two_sided_p(middle, dof) > alpha else (low, middle)
        )
    return high


def _incomplete_beta(x: float, a: float, b: float) -> float:
    """Evaluate the regularised incomplete beta function by continued fraction (DLMF 8.17.22)."""
    if x == 0:
        return 0.0
    fraction, c, d = 1.0, 1.0, 0.0
    for step in range(1, 100_000):
        m = step // 2
        factor = -(a + m) * (a + b + m) if step % 2 else m * (b - m)
        term = factor * x / ((a + step - 1) * (a + step))
        c, d = 1 + term / c, 1 / (1 + term * d)
        fraction *= c * d
        if step % 2 and abs(c * d - 1) < 1e-15:
            break
    log_beta = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    return math.exp(a * math.log(x) + b * math.log1p(-x) - log_beta) / (a * fraction)
