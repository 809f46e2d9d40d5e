"""Helpers for quoting column names and converting them to columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Return a column unchanged, or resolve a name literally, including any dots and spaces."""
    if isinstance(column, Column):
        return column
    # Wide tables build thousands of these, and ``expr`` makes far fewer JVM calls than ``col``.
    return F.expr(quoted(column))


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"
