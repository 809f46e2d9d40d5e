"""Long-format panel operators. With one row per entity and period, window partitions stay small."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.functions.names import as_column
from panelkit.functions.ratios import relative_change
from panelkit.operators.filters import keep_values


def balance_panel(
    rows: DataFrame, entity: Sequence[str], period: str, periods: Sequence
) -> DataFrame:
    """Filter to the given periods, keeping only entities that appear in all of them."""
    period_count = F.size(F.collect_set(period).over(Window.partitionBy(*entity)))
    return (
        keep_values(rows, period, periods)
        .withColumn("_periods_seen", period_count)
        .filter(F.col("_periods_seen") == len(periods))
        .drop("_periods_seen")
    )


def add_relative_changes(
    rows: DataFrame, entity: Sequence[str], period: str, measures: Sequence[str]
) -> DataFrame:
    """Add ``MEASURE_pct_change``, the fractional change from the entity's previous row.

    Nulls are forward-filled, so the values 10, null, 15 produce null, 0, 0.5.
    """
    window = (
        Window.partitionBy(*entity)
        .orderBy(period)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    changes = {}
    for name in measures:
        value = as_column(name)
        previous = F.last(value, ignorenulls=True).over(window)
        changes[f"{name}_pct_change"] = relative_change(
            previous, F.coalesce(value, previous)
        )
    return rows.withColumns(changes)


def add_differences(
    rows: DataFrame, entity: Sequence[str], period: str, measures: Sequence[str]
) -> DataFrame:
    """Add ``MEASURE_diff``, the difference from the previous row; null if either value is null."""
    window = Window.partitionBy(*entity).orderBy(period)
    values = {name: as_column(name) for name in measures}
    return rows.withColumns(
        {
            f"{name}_diff": value - F.lag(value).over(window)
            for name, value in values.items()
        }
    )
