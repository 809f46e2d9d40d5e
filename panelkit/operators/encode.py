"""Ordinal and one-hot encoding of categories, and binning of long-tailed numeric columns."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.functions.names import ColumnOrName, as_column
from panelkit.functions.ratios import row_total
from panelkit.functions.text import indicator
from panelkit.operators.columns import map_columns
from panelkit.operators.filters import drop_missing
from panelkit.operators.joins import fits_broadcast, is_broadcastable, lookup_join
from panelkit.operators.quantiles import quantile_breaks
from panelkit.operators.reshape import melt
from panelkit.operators.running import add_row_numbers
from panelkit.storage import materialize

MAX_INDICATORS = 10_000

logger = logging.getLogger(__name__)


def category_codes(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each category with its zero-based index in the column's sorted distinct values.

    Nulls are encoded as -1. The vocabulary stays in a DataFrame, so it may be as large as the data.
    """
    indexed_df = add_row_numbers(
        _distinct_levels(rows, columns), ["value"], "_number", ["column_name"]
    )
    codes_df = materialize(indexed_df.drop("_number_total"))
    can_broadcast = fits_broadcast(codes_df)
    for name in columns:
        lookup_df = codes_df.filter(F.col("column_name") == name).select(
            "value", "_number"
        )
        rows = lookup_join(
            rows, lookup_df.toDF(name, "_number"), [name], small=can_broadcast
        )
        code = (F.coalesce("_number", F.lit(0)) - 1).cast("int")
        rows = rows.withColumn(name, code).drop("_number")
    return rows


def collect_vocabulary(
    rows: DataFrame, columns: Sequence[str], limit: int = MAX_INDICATORS
) -> dict[str, list]:
    """Collect the sorted distinct non-null values of each column for one-hot encoding.

    Each value becomes a column, so this raises if there are more than ``limit`` in total. Use
    ``SparseIndicators`` for high-cardinality columns.
    """
    levels = _distinct_levels(rows, columns).take(limit + 1)
    if len(levels) > limit:
        raise ValueError(
            f"{', '.join(columns)} would need more than {limit} indicators"
        )
    return {
        name: sorted(value for column, value in levels if column == name)
        for name in columns
    }


def indicators(vocabulary: Mapping[str, Sequence]) -> dict[str, Column]:
    """Build a one-hot column named ``COLUMN_LEVEL`` for each level; nulls encode as all zeros.

    Spark column names are case-insensitive, so names that would collide get a numeric suffix.
    """
    columns = {}
    used_names = {name.lower() for name in vocabulary}
    for column, values in vocabulary.items():
        for value in values:
            name, suffix = f"{column}_{value}", 1
            while name.lower() in used_names:
                suffix += 1
                name = f"{column}_{value}_{suffix}"
            used_names.add(name.lower())
            columns[name] = indicator(column, value)
    return columns


class SparseIndicators:
    """Sparse one-hot encoder for columns of any cardinality.

    Each distinct non-null value gets an index starting at ``first``, in the given column order and
    then by value in code point order. The ``levels`` DataFrame holds ``position``, ``column_name``
    and ``value`` and is never collected. Encoded rows store only their non-zero indices.
    """

    def __init__(self, rows: DataFrame, columns: Sequence[str], first: int = 0):
        self.columns = list(columns)
        order_by = [
            F.array_position(F.lit(self.columns), F.col("column_name")),
            "value",
        ]
        indexed_df = add_row_numbers(
            _distinct_levels(self._as_text(rows), columns), order_by, "_number"
        )
        position = (F.col("_number") + (first - 1)).alias("position")
        self.levels = materialize(indexed_df.select(position, "column_name", "value"))
        stats_df = self.levels.agg(F.count("*"), is_broadcastable(self.levels))
        self.size, self._small = stats_df.first()

    def encode(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Replace the input columns with ``output_col``, an ascending array of non-zero indices.

        Null and unseen values produce no index.
        """
        rows = self._as_text(rows)
        for name in self.columns:
            lookup_df = self.levels.filter(F.col("column_name") == name).select(
                "value", "position"
            )
            rows = rows.withColumn("_value", as_column(name))
            lookup_df = lookup_df.toDF("_value", "_position")
            rows = lookup_join(rows, lookup_df, ["_value"], small=self._small).drop(
                "_value"
            )
            rows = rows.withColumn(name, F.col("_position")).drop("_position")
        positions = F.array_compact(F.array(*map(as_column, self.columns)))
        return rows.withColumn(output_col, positions).drop(*self.columns)

    def _as_text(self, rows: DataFrame) -> DataFrame:
        return map_columns(rows, self.columns, lambda value: value.cast("string"))


def add_quantile_bins(rows: DataFrame, column: str, num_bins: int) -> DataFrame:
    """Add ``bin``, ``bin_low`` and ``bin_high`` for right-closed, equal-frequency bins.

    Equal values always share a bin, so a very frequent value can cause duplicate edges and leave a
    bin empty. This is logged as a warning.
    """
    breaks_row = quantile_breaks(rows, [column], num_bins).first()
    edges = breaks_row["breaks"] if breaks_row else [None] * (num_bins + 1)
    duplicate_edges = sorted(
        {low for low, high in zip(edges, edges[1:]) if low == high} - {None}
    )
    if duplicate_edges:
        logger.warning(
            "The quantile bins of %s repeat the edges %s", column, duplicate_edges
        )

    value = as_column(column)
    edge_array = F.lit(edges).cast("array<double>")
    bin_index = row_total(
        [F.lit(0), *((edge_array[i] < value).cast("int") for i in range(1, num_bins))]
    )
    return rows.withColumn("bin", F.when(value.isNotNull(), bin_index)).withColumns(
        {
            "bin_low": F.get(edge_array, "bin"),
            "bin_high": F.get(edge_array, F.col("bin") + 1),
        }
    )


def bucketize(value: ColumnOrName, breaks: ColumnOrName, decimals: int = 9) -> Column:
    """Count the elements of the ``breaks`` array at or below ``value``; null for a null value.

    Both sides are rounded first so that floating-point error does not push a value below a break.
    """
    value, scale = as_column(value), 10.0**decimals
    lower_breaks = F.filter(
        as_column(breaks), lambda edge: F.rint(edge * scale) <= F.rint(value * scale)
    )
    return F.when(value.isNotNull(), F.array_size(lower_breaks))


def _distinct_levels(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    return drop_missing(melt(rows, [], columns), ["value"]).distinct()
