"""Skew-tolerant running totals, row numbers and forward fill.

Spark processes each window partition in a single task. To handle large groups, rows are first
range-partitioned into blocks of similar size. Per-block aggregates are then accumulated into one
carry-in row per block, holding the state of all preceding blocks. Finally, a regular window
function runs within each block.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from panelkit.functions.names import ColumnOrName, as_column
from panelkit.operators.columns import alias_columns
from panelkit.session import get_skew_threshold
from panelkit.storage import materialize

_BLOCK_ID = "_block"
_IS_CARRY_IN = "_opening"


def running_totals(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    amounts: Mapping[str, Column],
    by: Sequence[str] = (),
    largest_group: int | None = None,
) -> DataFrame:
    """Add each amount's running sum as ``NAME`` and its group total as ``NAME_total``.

    ``order_by`` must be unique within each group. If the row count of the largest group is known,
    pass it as ``largest_group``; range partitioning is skipped when it is within the skew threshold.
    """
    df = df.withColumns(dict(amounts))
    totals = {f"{name}_total": F.sum(name).over(group_window(by)) for name in amounts}
    if _fits_one_task(df, largest_group):
        window = _cumulative_window(by, order_by)
        return df.withColumns(
            {name: F.sum(name).over(window) for name in amounts} | totals
        )

    blocks = _range_partition(df, by, order_by)
    carry_in = (
        blocks.groupBy(*by, _BLOCK_ID)
        .agg(*alias_columns({name: F.sum(name) for name in amounts}))
        .withColumns(
            {name: F.sum(name).over(_preceding_blocks_window(by)) for name in amounts}
            | totals
        )
    )
    aggregates = {name: F.sum(name) for name in amounts} | {
        name: F.first(name) for name in totals
    }
    return _accumulate_with_carry_in(carry_in, blocks, by, order_by, aggregates)


def add_row_numbers(
    df: DataFrame, order_by: Sequence[ColumnOrName], name: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number per group as ``name`` and the group size as ``name_total``."""
    return running_totals(df, order_by, {name: F.lit(1)}, by)


def forward_fill(
    df: DataFrame,
    columns: Sequence[str],
    order_by: Sequence[str],
    by: Sequence[str] = (),
    largest_group: int | None = None,
) -> DataFrame:
    """Fill nulls in ``columns`` with the group's previous non-null value, with no lookback limit.

    ``order_by`` is sorted ascending and must be unique within each group. Leading nulls are
    preserved. See ``running_totals`` for ``largest_group``.
    """
    values = {name: as_column(name) for name in columns}
    last_non_null = {
        name: F.last(value, ignorenulls=True) for name, value in values.items()
    }
    if _fits_one_task(df, largest_group):
        window = _cumulative_window(by, order_by)
        return df.withColumns(
            {name: value.over(window) for name, value in last_non_null.items()}
        )

    blocks = _range_partition(df, by, order_by)
    sort_key = F.struct(*order_by)
    last_in_block = {
        name: F.max_by(value, F.when(value.isNotNull(), sort_key))
        for name, value in values.items()
    }
    carry_in = (
        blocks.groupBy(*by, _BLOCK_ID)
        .agg(*alias_columns(last_in_block))
        .withColumns(
            {
                name: value.over(_preceding_blocks_window(by))
                for name, value in last_non_null.items()
            }
        )
    )
    return _accumulate_with_carry_in(carry_in, blocks, by, order_by, last_non_null)


def group_window(by: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by ``by``. Use only on aggregates with bounded group sizes."""
    return Window.partitionBy(*by)


def _fits_one_task(df: DataFrame, largest_group: int | None) -> bool:
    return largest_group is not None and largest_group <= get_skew_threshold(
        df.sparkSession
    )


def _cumulative_window(
    by: Sequence[str], order_by: Sequence[ColumnOrName]
) -> WindowSpec:
    return (
        Window.partitionBy(*by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def _range_partition(
    df: DataFrame, by: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    # Range boundaries are sampled, so checkpoint to ensure both consumers see the same blocks.
    partitioned = df.repartitionByRange(*by, *order_by)
    return materialize(partitioned.withColumn(_BLOCK_ID, F.spark_partition_id()))


def _preceding_blocks_window(by: Sequence[str]) -> WindowSpec:
    return (
        group_window(by).orderBy(_BLOCK_ID).rowsBetween(Window.unboundedPreceding, -1)
    )


def _accumulate_with_carry_in(
    carry_in: DataFrame,
    blocks: DataFrame,
    by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    aggregates: Mapping[str, Column],
) -> DataFrame:
    window = _cumulative_window(
        [*by, _BLOCK_ID], [F.asc_nulls_last(_IS_CARRY_IN), *order_by]
    )
    return (
        blocks.unionByName(
            carry_in.withColumn(_IS_CARRY_IN, F.lit(True)), allowMissingColumns=True
        )
        # Hash partitioning would assign several blocks to some tasks and none to others.
        .repartitionById(max(blocks.rdd.getNumPartitions(), 1), F.col(_BLOCK_ID))
        .withColumns(
            {name: aggregate.over(window) for name, aggregate in aggregates.items()}
        )
        .filter(F.col(_IS_CARRY_IN).isNull())
        .drop(_IS_CARRY_IN, _BLOCK_ID)
    )
