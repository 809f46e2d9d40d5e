"""Column names for coded variables in census extracts, such as ``b02001_003e``."""


def estimate_column(table: str, number: int) -> str:
    """Return the column name for estimate ``number`` of a census table."""
    return f"{table}_{number:03d}e"


def estimate_columns(table: str, first: int, last: int) -> list[str]:
    """Return the column names for estimates ``first`` to ``last``, inclusive."""
    return [estimate_column(table, number) for number in range(first, last + 1)]
