"""Exact quantiles for groups of any size, and a cheaper approximation.

Spark's ``percentile`` collects all distinct values of a group in one task. ``exact_quantiles``
uses a two-pass selection algorithm instead. The first pass builds a histogram of narrow logarithmic
bands to locate the target ranks. The second sorts only the values in those bands. Both passes must
see the same values, so ``materialize`` any input that is random or comes from floating-point sums.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.functions.cleaning import as_measure
from panelkit.functions.names import ColumnOrName, as_column
from panelkit.operators.columns import alias_columns
from panelkit.operators.joins import is_broadcastable, lookup_join
from panelkit.operators.reshape import melt, aggregate_per_column
from panelkit.operators.running import running_totals, group_window
from panelkit.storage import materialize

# Each band has a relative width of 0.4%, so a group always has fewer than a million bands. The
# offset keeps the band index of even the smallest positive double above that of zero.
_BANDS_PER_LOG_UNIT = 256.0
_BAND_OFFSET = 200_000.0


def exact_quantiles(
    df: DataFrame,
    value: ColumnOrName,
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Return one row per group with the value count ``n`` and one column per named quantile.

    Quantile ``p`` is linearly interpolated at position ``p * (n - 1)`` in the sorted non-null
    values, or null if the group has none. ``weight`` names an optional frequency weight column.
    """
    value = as_measure(value)
    frequency = as_column(weight) if weight else F.lit(1)
    values_df = df.select(
        *by,
        log_band_index(value).alias("_band"),
        value.alias("_value"),
        F.when(value.isNull(), 0).otherwise(frequency).alias("_copies"),
    )
    positions = {name: _quantile_position(p) for name, p in probabilities.items()}
    ranks = [rank for lower, upper, _ in positions.values() for rank in (lower, upper)]
    bands_df = materialize(_find_bands_for_ranks(values_df, ranks, by))
    max_band_size, can_broadcast = bands_df.agg(
        F.max("_distinct_at_most"), is_broadcastable(bands_df)
    ).first()

    keys = [*by, "_band"]
    candidates_df = (
        lookup_join(
            values_df, bands_df, keys, "inner", match_nulls=True, small=can_broadcast
        )
        .groupBy(*keys, "n", "_before", "_value")
        .agg(F.sum("_copies").alias("_copies"))
    )
    ranked_df = running_totals(
        candidates_df, ["_value"], {"_upto": F.col("_copies")}, keys, max_band_size
    )

    def get_value_at_rank(rank: Column) -> Column:
        return F.min(F.when(F.col("_before") + F.col("_upto") > rank, F.col("_value")))

    def interpolate(lower_rank: Column, upper_rank: Column, fraction: Column) -> Column:
        low = get_value_at_rank(lower_rank)
        high = get_value_at_rank(upper_rank)
        return F.when(low == high, low).otherwise(low + (high - low) * fraction)

    quantiles = {name: interpolate(*position) for name, position in positions.items()}
    return ranked_df.groupBy(*by, "n").agg(*alias_columns(quantiles))


def column_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute ``exact_quantiles`` for multiple columns, one row per group and ``column_name``."""
    long_df = melt(df, [*by, weight] if weight else by, columns)
    return exact_quantiles(
        long_df, "value", probabilities, [*by, "column_name"], weight
    )


def quantile_breaks(
    df: DataFrame, columns: Sequence[str], classes: int, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``breaks``, the ``classes + 1`` edges of equal-frequency bins from min to max."""
    probabilities = {f"_edge_{i}": i / classes for i in range(classes + 1)}
    edges_df = column_quantiles(df, columns, probabilities, by)
    return edges_df.select(*by, "column_name", F.array(*probabilities).alias("breaks"))


def estimate_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    rank_error: float,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute approximate quantiles in a single pass using mergeable sketches.

    Returns ``n`` and ``estimates`` per group and ``column_name``. Each estimate is a value from the
    column whose rank is off by at most ``rank_error * n``. Probabilities 0 and 1 return the exact
    minimum and maximum.
    """
    # Double the nominal accuracy to allow for the error added by merging many sketches.
    accuracy = round(2 / rank_error)

    def build_aggregates(value: Column) -> dict[str, Column]:
        value = as_measure(value)
        approx_quantiles = F.percentile_approx(
            value, [float(p) for p in probabilities], accuracy
        )
        extremes = {0: F.min(value), 1: F.max(value)}
        estimates = [
            extremes.get(p, approx_quantiles[i]) for i, p in enumerate(probabilities)
        ]
        return {"n": F.count(value), "estimates": F.array(*estimates)}

    return aggregate_per_column(df, columns, build_aggregates, by)


def log_band_index(value: Column) -> Column:
    """Return the logarithmic band index, which is monotonically non-decreasing in ``value``."""
    magnitude = F.rint(F.log(F.abs(value)) * _BANDS_PER_LOG_UNIT) + _BAND_OFFSET
    return F.when(value == 0, 0.0).otherwise(F.signum(value) * magnitude)


def _quantile_position(probability: float) -> tuple[Column, Column, Column]:
    """Return a quantile's zero-based lower and upper ranks and its interpolation fraction.

    Integer arithmetic avoids rounding error when a quantile falls exactly on a value.
    """
    if not 0 <= probability <= 1:
        raise ValueError(f"A quantile must lie between 0 and 1, not at {probability}")
    numerator, denominator = (
        Fraction(probability).limit_denominator(10**6).as_integer_ratio()
    )
    scaled_rank = f"(n - 1) * {numerator}"
    return (
        F.expr(f"{scaled_rank} div {denominator}"),
        F.expr(f"({scaled_rank} + {denominator - 1}) div {denominator}"),
        F.expr(f"{scaled_rank} % {denominator} / {denominator}"),
    )


def _find_bands_for_ranks(
    values_df: DataFrame, ranks: Sequence[Column], by: Sequence[str]
) -> DataFrame:
    """Return the bands containing any of ``ranks``, with the count of values preceding each."""
    is_constant = F.min("_value").eqNullSafe(F.max("_value"))
    bands_df = values_df.groupBy(*by, "_band").agg(
        F.sum("_copies").alias("_size"),
        F.when(is_constant, 1).otherwise(F.count("*")).alias("_distinct_at_most"),
    )
    cumulative_count = F.sum("_size").over(group_window(by).orderBy("_band"))
    bands_df = bands_df.withColumns(
        {
            "n": F.sum("_size").over(group_window(by)),
            "_before": cumulative_count - F.col("_size"),
        }
    )
    first_rank = F.col("_before")
    last_rank = F.col("_before") + F.col("_size") - 1
    has_target_rank = F.exists(
        F.array(*ranks), lambda rank: rank.between(first_rank, last_rank)
    )
    return bands_df.filter(has_target_rank | (F.col("n") == 0)).drop("_size")
