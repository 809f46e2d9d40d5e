"""Reshaping between long (one row per entity and period) and wide (one column per period) data."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.functions.names import ColumnOrName, as_column
from panelkit.functions.ratios import percent, row_total
from panelkit.operators.columns import alias_columns


def stacked(records: Iterable[Mapping[str, object]]) -> Column:
    """Build an expression that explodes each input row into one row per record, without a shuffle.

    Every record must map the same output names to columns or literals.
    """
    return F.inline(_struct_array(records))


def melt(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    name: str = "column_name",
    value: str = "value",
) -> DataFrame:
    """Unpivot ``columns`` into ``(name, value)`` rows, preserving nulls."""
    return df.unpivot(
        list(map(as_column, keys)), list(map(as_column, columns)), name, value
    )


def aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    agg_func: Callable[[Column], Mapping[str, Column]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate each column in a single pass, returning one row per group and ``column_name``."""
    summaries = ({"column_name": name, **agg_func(as_column(name))} for name in columns)
    summary_df = df.groupBy(*by).agg(_struct_array(summaries).alias("_summaries"))
    return summary_df.select(*by, F.inline("_summaries"))


def pivot_mean(
    df: DataFrame, keys: Sequence[str], pivot_col: str, levels: Sequence, value: str
) -> DataFrame:
    """Pivot to one column per level with the mean of ``value``; null if a level has no rows."""
    level_exprs = {
        str(level): F.when(as_column(pivot_col) == level, as_column(value))
        for level in levels
    }
    return df.groupBy(*keys).agg(
        *(F.avg(expr).alias(name) for name, expr in level_exprs.items())
    )


def panel_to_wide(
    df: DataFrame,
    keys: Sequence[str],
    period: str,
    periods: Sequence,
    measures: Sequence[str],
) -> DataFrame:
    """Pivot to one row per key with a ``MEASURE_PERIOD`` column for each measure and period.

    Measures may be of any type. Duplicate rows for a key and period fail the job to prevent silent
    data loss.
    """
    period_conditions = {label: as_column(period) == label for label in periods}
    values = {name: as_column(name) for name in measures}
    pivot_exprs = {
        f"{name}_{label}": F.max(F.when(condition, value))
        for label, condition in period_conditions.items()
        for name, value in values.items()
    }
    max_rows_per_period = F.greatest(
        F.lit(0), *map(F.count_if, period_conditions.values())
    )
    error_message = F.concat_ws(
        " ", F.lit(f"More than one row for a {period} of"), *keys
    )
    return (
        df.groupBy(*keys)
        .agg(max_rows_per_period, *pivot_exprs.values())
        .toDF(*keys, "_most_rows", *pivot_exprs)
        .filter(F.assert_true(F.col("_most_rows") <= 1, error_message).isNull())
        .drop("_most_rows")
    )


def wide_to_panel(
    df: DataFrame,
    keys: Sequence[str],
    period: str,
    periods: Sequence,
    measures: Sequence[str],
    fallback_periods: Mapping | None = None,
) -> DataFrame:
    """Unpivot ``MEASURE_PERIOD`` columns to one row per key and period, without a shuffle.

    ``fallback_periods`` maps a period to the period to use when its own column is missing.
    """
    existing_cols = set(df.columns)

    def resolve_column(measure: str, label: object) -> Column:
        if f"{measure}_{label}" not in existing_cols:
            label = (fallback_periods or {}).get(label, label)
        return as_column(f"{measure}_{label}")

    records = (
        {period: label}
        | {measure: resolve_column(measure, label) for measure in measures}
        for label in periods
    )
    return df.select(*keys, stacked(records))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def append_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row, which aggregates ignore but which preserves groups on empty input."""
    return union_all([df, df.sparkSession.range(1, numPartitions=1).select()])


def row_shares(df: DataFrame, columns: Sequence[str], total_col: str) -> DataFrame:
    """Convert ``columns`` to percentages of their row total, which is added as ``total_col``."""
    with_total_df = df.withColumn(total_col, row_total(columns))
    return with_total_df.withColumns(
        {name: percent(name, total_col) for name in columns}
    )


def band_shares(
    df: DataFrame, keys: Sequence[str], bands: Mapping[object, ColumnOrName]
) -> DataFrame:
    """Return one row per key and ``band`` with ``amount``, ``total`` and ``share_percent``."""
    amounts = {
        f"_band_{i}": as_column(amount) for i, amount in enumerate(bands.values())
    }
    records = (
        {"band": band, "amount": F.col(name)} for band, name in zip(bands, amounts)
    )
    return (
        df.select(*keys, *alias_columns(amounts))
        .withColumn("total", row_total(amounts))
        .select(*keys, stacked(records), "total")
        .withColumn("share_percent", percent("amount", "total"))
    )


def _struct_array(records: Iterable[Mapping[str, object]]) -> Column:
    return F.array(
        *(F.named_struct(*map(F.lit, chain(*record.items()))) for record in records)
    )
