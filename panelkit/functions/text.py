"""Expressions for codes and flags stored as strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelkit.functions.names import ColumnOrName, as_column


def restore_leading_zero(code: ColumnOrName, width: int) -> Column:
    """Restore a leading zero dropped by a spreadsheet, only if the code is one character short."""
    code = as_column(code)
    return F.when(F.length(code) == width - 1, F.concat(F.lit("0"), code)).otherwise(
        code
    )


def normalize_numeric_code(code: ColumnOrName, width: int) -> Column:
    """Zero-pad a code that was previously stored as a number (``1001``, ``1001.0``).

    Returns null unless the string is 1 to ``width`` digits with an optional ``.0`` suffix.
    """
    return F.lpad(extract(code, rf"\A([0-9]{{1,{width}}})(?:\.0)?\z"), width, "0")


def compose_key(*parts: ColumnOrName) -> Column:
    """Concatenate the parts into a composite key.

    Returns null if any part is null, so a partial key never matches by accident.
    """
    return F.concat(*map(as_column, parts))


def first_characters(text: ColumnOrName, length: int) -> Column:
    """Return the prefix of a string, such as the ancestor of a hierarchical code."""
    return F.left(as_column(text), F.lit(length))


def last_characters(text: ColumnOrName, length: int) -> Column:
    """Return the suffix of a string, such as the year in ``turnout_2016``."""
    return F.right(as_column(text), F.lit(length))


def extract(text: ColumnOrName, pattern: str) -> Column:
    """Extract the first capture group of ``pattern``. No match yields null, not an empty string."""
    return F.get(F.regexp_extract_all(as_column(text), F.lit(pattern), 1), 0)


def indicator(value: ColumnOrName, category: object) -> Column:
    """Return 1 if the value equals ``category``, else 0, using null-safe equality."""
    return as_column(value).eqNullSafe(category).cast("int")


def flag_from_text(text: ColumnOrName, false_text: str = "f") -> Column:
    """Return 0 for exactly ``false_text`` and 1 for anything else, including null."""
    return 1 - indicator(text, false_text)
