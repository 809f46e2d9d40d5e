"""Sorting, top-N selection and deterministic sampling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.functions.names import ColumnOrName, as_column
from panelkit.operators.running import add_row_numbers

# Up to this threshold, Spark applies a rank limit to each partition before the window shuffle.
_WINDOW_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def sort_order(columns: Sequence[str], descending: Sequence[str] = ()) -> list[Column]:
    """Build sort expressions for ``columns``, with nulls last in either direction."""
    return [
        (F.desc_nulls_last if name in descending else F.asc_nulls_last)(as_column(name))
        for name in columns
    ]


def top_n_rows(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    n: int,
    by: Sequence[str] = (),
    rank_col: str = "top_rank",
) -> DataFrame:
    """Return the first ``n`` rows per group, or overall, numbered from 1 in ``rank_col``."""
    if n < int(df.sparkSession.conf.get(_WINDOW_LIMIT_SETTING)):
        window = Window.partitionBy(*by).orderBy(*order_by)
        ranked_df = df.withColumn(rank_col, F.row_number().over(window))
    else:
        ranked_df = add_row_numbers(df, order_by, rank_col, by).drop(
            f"{rank_col}_total"
        )
    return ranked_df.filter(F.col(rank_col) <= n).withColumn(
        rank_col, F.col(rank_col).cast("int")
    )


def random_sort_key(keys: Sequence[ColumnOrName], seed: int) -> Column:
    """Hash ``keys`` to a pseudo-random 64-bit value, independent of partitioning and row order."""
    return F.xxhash64(F.xxhash64(F.lit(seed), *map(as_column, keys)))


def sample_rows(
    df: DataFrame, keys: Sequence[str], n: int, seed: int = 0, by: Sequence[str] = ()
) -> DataFrame:
    """Sample ``n`` rows per group without replacement, numbered in ``draw_no``.

    ``keys`` must uniquely identify a row within its group. Groups are sampled independently.
    """
    return top_n_rows(
        df, [random_sort_key([*by, *keys], seed), *keys], n, by, "draw_no"
    )


def percent_cutoff(row_count: ColumnOrName, percent: Column | float) -> Column:
    """Return the row count of the top ``percent``, computed in double precision and truncated."""
    return (as_column(row_count) * (F.lit(percent) / 100.0)).cast("long")


def flag_top_percent(
    df: DataFrame, score_col: str, key: str, percent: float, by: Sequence[str] = ()
) -> DataFrame:
    """Rank rows by descending score in ``score_rank`` and mark the top ``percent`` in ``flagged``.

    Ties are broken by ``key``. Rows with a null score are dropped.
    """
    scored_df = df.filter(as_column(score_col).isNotNull())
    ranked_df = add_row_numbers(
        scored_df,
        sort_order([score_col, key], descending=[score_col]),
        "score_rank",
        by,
    )
    is_flagged = F.col("score_rank") <= percent_cutoff("score_rank_total", percent)
    return ranked_df.withColumn("flagged", is_flagged.cast("int")).drop(
        "score_rank_total"
    )
