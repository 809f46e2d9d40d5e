"""Median and mode imputation of missing values.

Computing and applying fill values are separate steps, so values fitted on training data can be
applied to new data.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions.names import as_column
from panelkit.operators.columns import alias_columns
from panelkit.operators.filters import drop_missing
from panelkit.operators.joins import lookup_join
from panelkit.operators.quantiles import column_quantiles
from panelkit.operators.reshape import melt, union_all
from panelkit.storage import materialize


def most_frequent(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the non-null ``mode`` per group and ``column_name``, taking the smallest on a tie."""
    grouped = drop_missing(melt(df, by, columns), ["value"]).groupBy(
        *by, "column_name", "value"
    )
    sort_key = F.struct(-F.col("count"), "value")
    return (
        grouped.count()
        .groupBy(*by, "column_name")
        .agg(F.min(sort_key)["value"].alias("mode"))
    )


def compute_fill_values(
    df: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str] = (),
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group with exact numeric medians and categorical modes."""
    stats_dfs = []
    if numeric_cols:
        stats_dfs.append(column_quantiles(df, numeric_cols, {"median": 0.5}, by))
    if categorical_cols:
        stats_dfs.append(most_frequent(df, categorical_cols, by))
    statistic_by_col = dict.fromkeys(numeric_cols, "median") | dict.fromkeys(
        categorical_cols, "mode"
    )
    fill_exprs = {
        name: F.max(F.when(F.col("column_name") == name, F.col(statistic)))
        for name, statistic in statistic_by_col.items()
    }
    return union_all(stats_dfs).groupBy(*by).agg(*alias_columns(fill_exprs))


def fill_nulls(df: DataFrame, values: dict[str, object]) -> DataFrame:
    """Fill nulls with a constant per column; unlike ``fillna``, floats widen integer columns."""
    return df.withColumns(
        {
            name: F.coalesce(as_column(name), F.lit(value))
            for name, value in values.items()
        }
    )


def impute(
    df: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str] = (),
    by: Sequence[str] = (),
) -> DataFrame:
    """Impute nulls per group using ``compute_fill_values``, casting ``numeric_cols`` to double."""
    df = df.withColumns({name: as_column(name).cast("double") for name in numeric_cols})
    fill_df = compute_fill_values(df, numeric_cols, categorical_cols, by)
    if not by:
        return fill_nulls(df, fill_df.first().asDict())
    temp_cols = {
        name: f"_fill_{position}"
        for position, name in enumerate([*numeric_cols, *categorical_cols])
    }
    fill_df = materialize(fill_df.withColumnsRenamed(temp_cols))
    joined_df = lookup_join(df, fill_df, by, match_nulls=True)
    imputed_df = fill_nulls(
        joined_df, {name: F.col(temp_col) for name, temp_col in temp_cols.items()}
    )
    return imputed_df.drop(*temp_cols.values())
