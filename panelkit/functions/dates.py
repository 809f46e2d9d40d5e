"""Expressions for ``timestamp_ntz`` columns, all independent of the session time zone."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelkit.functions.names import ColumnOrName, as_column

TimestampLike = str | date | datetime

# Spark's cast fills in a missing month or day, so only cast strings that start with a full date.
_ISO_DATE_PATTERN = r"\A\s*(\d{4}|[+-]\d{4,6})-\d\d?-\d\d?([T\s]|\z)"


def timestamp_literal(value: TimestampLike) -> Column:
    """Return a ``timestamp_ntz`` literal. Dates are interpreted as midnight."""
    return F.lit(str(value)).cast("timestamp_ntz")


def parse_timestamp(text: ColumnOrName, *patterns: str) -> Column:
    """Parse a ``timestamp_ntz`` using the first matching pattern, falling back to ISO format.

    Returns null if no format yields a valid timestamp, as for a bare number or a date with no
    day. Two-digit years map to 1969 through 2068.
    """
    text = as_column(text)

    def parse(pattern: str) -> Column:
        # Only the time-zone-aware parser returns null on failure, so parse the string as UTC.
        instant = F.try_to_timestamp(F.concat(text, F.lit(" Z")), F.lit(f"{pattern} X"))
        timestamp = F.timestamp_add(
            "MICROSECOND", F.unix_micros(instant), timestamp_literal("1970-01-01")
        )
        if pattern.count("y") != 2:
            return timestamp
        return F.when(
            F.year(timestamp) > 2068, timestamp - F.expr("INTERVAL 100 YEARS")
        ).otherwise(timestamp)

    iso_timestamp = F.when(
        text.rlike(_ISO_DATE_PATTERN), text.try_cast("timestamp_ntz")
    )
    return F.coalesce(*map(parse, patterns), iso_timestamp)


def in_range(
    timestamp: ColumnOrName,
    start: TimestampLike,
    end: TimestampLike,
    inclusive: str = "both",
) -> Column:
    """Check whether a timestamp is between ``start`` and ``end``.

    ``inclusive`` selects which bounds to include: ``both``, ``left``, ``right`` or ``neither``.
    """
    if inclusive not in ("both", "left", "right", "neither"):
        raise ValueError(
            f"inclusive must be both, left, right or neither, not {inclusive!r}"
        )
    timestamp = as_column(timestamp)
    after_start = (
        timestamp >= timestamp_literal(start)
        if inclusive in ("both", "left")
        else timestamp > timestamp_literal(start)
    )
    before_end = (
        timestamp <= timestamp_literal(end)
        if inclusive in ("both", "right")
        else timestamp < timestamp_literal(end)
    )
    return after_start & before_end


def duration_exceeds_days(start: ColumnOrName, end: ColumnOrName, days: int) -> Column:
    """Return 1 if more than ``days`` full 24-hour days elapsed, else 0. Null inputs yield 0."""
    elapsed = as_column(end) - as_column(start)
    return F.when(elapsed >= F.lit(timedelta(days=days + 1)), 1).otherwise(0)


def week_ending(timestamp: ColumnOrName, week_end_day: str = "MON") -> Column:
    """Return the week-ending date of a timestamp. The week includes all of ``week_end_day``."""
    return F.next_day(F.date_sub(as_column(timestamp).cast("date"), 1), week_end_day)
