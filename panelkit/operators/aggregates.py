"""Grouped aggregations. Rows with a null grouping key are excluded.

Each function applies map-side partial aggregation before the shuffle, so a hot key contributes
only one row per input partition.
"""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from panelkit.functions.cleaning import zero_if_null
from panelkit.functions.dates import TimestampLike, in_range, week_ending
from panelkit.functions.names import as_column
from panelkit.functions.ratios import percent, ratio
from panelkit.operators.columns import alias_columns
from panelkit.operators.filters import drop_missing
from panelkit.storage import materialize


def group_by_non_null(df: DataFrame, by: Sequence[str]) -> GroupedData:
    """Group by the ``by`` columns, excluding rows with a null in any of them."""
    return drop_missing(df, by).groupBy(*by)


def group_sum(df: DataFrame, by: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Sum each column per group, returning 0 if all values are null."""
    sums = {name: zero_if_null(F.sum(as_column(name))) for name in columns}
    return group_by_non_null(df, by).agg(*alias_columns(sums))


def group_mean(
    df: DataFrame, by: Sequence[str], columns: Sequence[str], size: str = "row_count"
) -> DataFrame:
    """Compute the unweighted mean of each column per group, with the row count in ``size``."""
    means = {name: F.avg(as_column(name)) for name in columns}
    return group_by_non_null(df, by).agg(
        F.count("*").alias(size), *alias_columns(means)
    )


def group_count(
    df: DataFrame, by: Sequence[str], value_col: str = "*", name: str = "row_count"
) -> DataFrame:
    """Count the rows, or the non-null values of ``value_col``, per group."""
    return group_by_non_null(df, by).agg(F.count(value_col).alias(name))


def group_argmax(
    df: DataFrame,
    by: Sequence[str],
    score_col: str,
    tie_break: Sequence[str],
    decimals: int = 12,
) -> DataFrame:
    """Return the ``tie_break`` columns and score of the highest-scoring row in each group.

    Scores are compared to ``decimals`` places so that upstream floating-point summation order
    cannot affect the result. Ties are resolved by the smallest ``tie_break`` values.
    """
    argmax_expr = F.min(argmax_sort_key(score_col, tie_break, decimals)).alias("_best")
    argmax_df = group_by_non_null(drop_missing(df, [score_col]), by).agg(argmax_expr)
    return argmax_df.select(*by, "_best.*").drop("_deficit")


def argmax_sort_key(
    score_col: str, tie_break: Sequence[str], decimals: int = 12
) -> Column:
    """Build a struct sort key whose minimum identifies the row selected by ``group_argmax``."""
    return F.struct(
        (-F.round(score_col, decimals)).alias("_deficit"), *tie_break, score_col
    )


def period_counts(
    df: DataFrame, by: Sequence[str], period: str, periods: Sequence, value_col: str
) -> DataFrame:
    """Count non-null values per group as ``count_PERIOD``; null for a period with no rows."""
    non_null = as_column(value_col).isNotNull().cast("long")
    counts = {
        f"count_{p}": F.sum(F.when(as_column(period) == p, non_null)) for p in periods
    }
    return group_by_non_null(df, by).agg(*alias_columns(counts))


def window_counts(
    df: DataFrame,
    time_col: str,
    windows: Mapping[str, tuple[TimestampLike, TimestampLike]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Count rows in each named time window (inclusive), omitting groups with no matching rows."""
    conditions = {name: in_range(time_col, *bounds) for name, bounds in windows.items()}
    filtered_df = df.filter(reduce(operator.or_, conditions.values()))
    return group_by_non_null(filtered_df, by).agg(
        *(F.count_if(cond).alias(name) for name, cond in conditions.items())
    )


def weekly_counts(
    df: DataFrame, time_col: str, value_col: str = "*", name: str = "row_count"
) -> DataFrame:
    """Count per week ending on Monday, filling gaps within the series with 0."""
    weekly_df = group_count(
        df.withColumn("_week", week_ending(time_col)), ["_week"], value_col, name
    )
    # An unpartitioned window is safe here: it has at most 53 rows per year of data.
    next_week = F.lead("_week").over(Window.orderBy("_week"))
    weekly_df = weekly_df.withColumn(
        "_until", F.coalesce(F.date_sub(next_week, 7), "_week")
    )
    week_range = F.sequence("_week", "_until", F.expr("INTERVAL 7 DAYS"))
    return weekly_df.withColumn("week_ending", F.explode(week_range)).select(
        "week_ending",
        F.when(F.col("week_ending") == F.col("_week"), F.col(name))
        .otherwise(0)
        .alias(name),
    )


def conditional_distribution(
    df: DataFrame, by: Sequence[str], category_col: str, name: str = "row_count"
) -> DataFrame:
    """Compute each category's count, ``share_percent`` and ``category_rank`` within its group.

    The window runs over aggregated counts, so it has one row per category regardless of group size.
    """
    window = Window.partitionBy(*by)
    return group_count(df, [*by, category_col], name=name).withColumns(
        {
            "share_percent": percent(name, F.sum(name).over(window), decimals=2),
            "category_rank": F.row_number().over(
                window.orderBy(F.desc(name), category_col)
            ),
        }
    )


def share_gap(
    df: DataFrame, by: Sequence[str], column: str, set_a: Sequence, set_b: Sequence
) -> DataFrame:
    """Compute each group's percentage of rows in two value sets, and the percentage-point gap."""
    value = as_column(column)
    counts_df = group_by_non_null(drop_missing(df, [column]), by).agg(
        F.count("*").alias("total_rows"),
        F.count_if(value.isin(*set_a)).alias("rows_a"),
        F.count_if(value.isin(*set_b)).alias("rows_b"),
    )
    return counts_df.withColumns(
        {
            "share_a": percent("rows_a", "total_rows"),
            "share_b": percent("rows_b", "total_rows"),
            "gap_points": percent(
                F.col("rows_a") - F.col("rows_b"), "total_rows", decimals=2
            ),
        }
    )


def bayes_posterior(
    df: DataFrame, observed_col: str, hypothesis_col: str, name: str = "row_count"
) -> DataFrame:
    """Compute ``prior``, ``likelihood``, ``evidence`` and ``posterior`` for each pair present."""
    joint_counts = materialize(
        group_count(df, [observed_col, hypothesis_col], name=name)
    )
    total = joint_counts.agg(F.sum(name)).scalar()
    hypothesis_counts = joint_counts.groupBy(hypothesis_col).agg(
        F.sum(name).alias("_hypothesis_rows")
    )
    observed_counts = joint_counts.groupBy(observed_col).agg(
        F.sum(name).alias("_observed_rows")
    )
    return (
        joint_counts.join(hypothesis_counts, hypothesis_col)
        .join(observed_counts, observed_col)
        .select(
            observed_col,
            hypothesis_col,
            name,
            ratio("_hypothesis_rows", total).alias("prior"),
            ratio(name, "_hypothesis_rows").alias("likelihood"),
            ratio("_observed_rows", total).alias("evidence"),
            ratio(name, "_observed_rows").alias("posterior"),
        )
    )
