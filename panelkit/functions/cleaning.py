"""Expressions that normalize missing values to null and handle out-of-range values."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelkit.functions.names import ColumnOrName, as_column

_BLANK_PATTERN = r"\A\s*\z"
_DECIMAL_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"


def is_blank(text: ColumnOrName) -> Column:
    """Check whether a string is empty or contains only ASCII whitespace."""
    return as_column(text).rlike(_BLANK_PATTERN)


def blank_to_null(text: ColumnOrName) -> Column:
    """Replace blank strings with null."""
    return F.when(~is_blank(text), as_column(text))


def parse_number(text: ColumnOrName) -> Column:
    """Parse a decimal string as a double, returning null if it is invalid.

    A plain cast is too lenient for manually entered data: it reads ``12d`` as 12 and accepts
    ``NaN``.
    """
    text = as_column(text)
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def zero_if_null(value: ColumnOrName) -> Column:
    """Replace nulls with 0."""
    return F.ifnull(as_column(value), F.lit(0))


def negative_to_zero(value: ColumnOrName) -> Column:
    """Replace negative values with 0, preserving nulls."""
    value = as_column(value)
    return F.when(value < 0, 0).otherwise(value)


def negative_to_null(value: ColumnOrName) -> Column:
    """Replace negative values with null; census extracts use them to mark missing estimates."""
    value = as_column(value)
    return F.when(value >= 0, value)


def sentinel_to_null(value: ColumnOrName, sentinels: Sequence[float] = ()) -> Column:
    """Replace sentinel values, positive and negative infinity, and NaN with null."""
    value = as_column(value)
    is_valid = F.abs(value) < math.inf
    for sentinel in sentinels:
        is_valid &= value != sentinel
    return F.when(is_valid, value)


def as_measure(value: ColumnOrName) -> Column:
    """Cast to double and replace NaN with null, since Spark sorts NaN above all numbers."""
    return F.nanvl(as_column(value).cast("double"), F.lit(None))


def cap(value: ColumnOrName, upper_bound: float) -> Column:
    """Clip values to ``upper_bound``. Unlike ``least``, this preserves nulls."""
    value = as_column(value)
    return F.when(value > upper_bound, upper_bound).otherwise(value)
