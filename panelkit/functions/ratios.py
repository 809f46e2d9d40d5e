"""Ratio and change expressions that never raise or return infinity on division by zero."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelkit.functions.cleaning import zero_if_null
from panelkit.functions.names import ColumnOrName, as_column


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator``, or null if either is null or the denominator is 0."""
    return F.try_divide(as_column(numerator), as_column(denominator))


def percent(
    numerator: ColumnOrName, denominator: ColumnOrName, decimals: int | None = None
) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, optionally rounded half to even.

    Scaling is applied before the single division so that ties are still exact when rounded.
    """
    if decimals is None:
        return ratio(as_column(numerator) * 100.0, denominator)
    scale = 10.0**decimals
    # Adding 0.0 normalizes negative zero.
    return (
        F.rint(ratio(as_column(numerator) * (100.0 * scale), denominator)) / scale + 0.0
    )


def safe_ratio(
    numerator: ColumnOrName,
    denominator: ColumnOrName,
    scale: float = 1.0,
    fallback: float | None = 0.0,
) -> Column:
    """Return ``scale * numerator / denominator``.

    A zero denominator yields ``fallback``, and a null denominator yields null.
    """
    denominator = as_column(denominator)
    return F.when(denominator == 0, fallback).otherwise(
        ratio(as_column(numerator) * float(scale), denominator)
    )


def safe_difference(
    previous: ColumnOrName, current: ColumnOrName, fallback: float | None = 0.0
) -> Column:
    """Return ``current - previous`` if both are positive (i.e. reported), else ``fallback``."""
    previous = as_column(previous)
    current = as_column(current)
    return F.when((previous > 0) & (current > 0), current - previous).otherwise(
        fallback
    )


def safe_percent_change(
    previous: ColumnOrName, current: ColumnOrName, fallback: float | None = 0.0
) -> Column:
    """Return the percent change from ``previous`` if both are positive, else ``fallback``."""
    return F.coalesce(
        percent(safe_difference(previous, current, None), previous), F.lit(fallback)
    )


def relative_change(previous: ColumnOrName, current: ColumnOrName) -> Column:
    """Return the fraction ``current / previous - 1``; null if ``previous`` is 0 or either is null."""
    return ratio(current, previous) - 1.0


def row_total(columns: Iterable[ColumnOrName]) -> Column:
    """Sum across columns, ignoring nulls. Returns 0 if all are null."""
    return reduce(operator.add, map(zero_if_null, columns))


def positive_log(value: ColumnOrName) -> Column:
    """Return the natural logarithm, or null if the value is not positive."""
    value = as_column(value)
    return F.when(value > 0, F.log(value))
