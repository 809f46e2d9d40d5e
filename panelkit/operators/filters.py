"""Row filters with explicit null handling.

In SQL, a negated comparison also drops rows where the value is null. The exclusion filters here
are null-safe: a null is not treated as a match for an excluded value.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions.dates import TimestampLike, in_range
from panelkit.functions.names import as_column


def keep_values(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    """Keep rows where ``column`` is in ``values``."""
    return df.filter(as_column(column).isin(*values))


def exclude_values(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    """Drop rows where ``column`` is in ``values``, keeping nulls."""
    value = as_column(column)
    return df.filter(value.isNull() | ~value.isin(*values))


def exclude_unless_matching(
    df: DataFrame, column: str, value: object, text_col: str, pattern: str
) -> DataFrame:
    """Drop rows where ``column`` equals ``value``, unless ``text_col`` matches ``pattern``."""
    matches = F.coalesce(as_column(text_col).rlike(pattern), F.lit(False))
    return df.filter(~as_column(column).eqNullSafe(value) | matches)


def exclude_zeros(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows where any of ``columns`` is 0, keeping nulls."""
    for column in columns:
        df = exclude_values(df, column, [0])
    return df


def drop_missing(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null in any of ``columns`` (all by default).

    Unlike ``dropna``, this allows predicate pushdown to the file scan.
    """
    for column in df.columns if columns is None else columns:
        df = df.filter(as_column(column).isNotNull())
    return df


def keep_time_range(
    df: DataFrame,
    column: str,
    start: TimestampLike,
    end: TimestampLike,
    inclusive: str = "both",
) -> DataFrame:
    """Keep rows with a timestamp between ``start`` and ``end``; dates are treated as midnight."""
    return df.filter(in_range(column, start, end, inclusive))


def keep_matching(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Keep rows where ``column`` contains a match for the case-sensitive regex ``pattern``."""
    return df.filter(as_column(column).rlike(pattern))
