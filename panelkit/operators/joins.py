"""Join utilities that handle skewed join keys."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    StringType,
    StructType,
)

from panelkit.functions.cleaning import zero_if_null
from panelkit.functions.names import as_column
from panelkit.functions.ratios import row_total
from panelkit.operators.columns import map_columns, numeric_columns
from panelkit.session import get_broadcast_threshold, get_skew_threshold
from panelkit.storage import materialize

SALT = "_salt"

# Only the most frequent keys are salted. Any key past this limit has under 1/_MAX_HOT_KEYS of the
# rows and is joined without being split.
_MAX_HOT_KEYS = 100_000
_SAMPLED_ROWS_PER_SLICE = 200


def fits_broadcast(rows: DataFrame) -> bool:
    """Scan ``rows`` and return whether its estimated size is within the broadcast threshold.

    Spark's own estimate uses the compressed size on disk and is unreliable after an aggregation.
    """
    return rows.agg(is_broadcastable(rows)).first()[0]


def is_broadcastable(rows: DataFrame) -> Column:
    """Return ``fits_broadcast`` as an aggregate expression to combine with others in one pass."""
    row_bytes = row_total(
        _estimate_bytes(as_column(field.name), field.dataType) for field in rows.schema
    )
    return zero_if_null(F.sum(row_bytes)) <= get_broadcast_threshold(rows.sparkSession)


def _estimate_bytes(value: Column, dtype: DataType) -> Column:
    """Estimate a value's in-memory size: an 8-byte word plus any nested or variable-length data."""
    if width := _fixed_width_bytes(dtype):
        return F.lit(width)
    if isinstance(dtype, ArrayType) and (
        width := _fixed_width_bytes(dtype.elementType)
    ):
        return 8 + F.array_size(value) * width
    if isinstance(dtype, ArrayType):
        sizes = F.transform(
            value,
            lambda element: zero_if_null(_estimate_bytes(element, dtype.elementType)),
        )
        return F.aggregate(
            sizes, F.lit(8).cast("long"), lambda total, size: total + size
        )
    if isinstance(dtype, StructType):
        return 8 + row_total(
            _estimate_bytes(value[field.name], field.dataType) for field in dtype
        )
    serialized = (
        value if isinstance(dtype, StringType | BinaryType) else F.to_json(value)
    )
    return 8 + F.octet_length(serialized)


def _fixed_width_bytes(dtype: DataType) -> int | None:
    if isinstance(dtype, StructType):
        widths = [_fixed_width_bytes(field.dataType) for field in dtype]
        return None if None in widths else 8 + sum(widths)
    is_variable_width = isinstance(dtype, StringType | BinaryType) or not isinstance(
        dtype, AtomicType
    )
    return None if is_variable_width else 8


def equi_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    match_nulls: bool = False,
    condition: Column | None = None,
) -> DataFrame:
    """Join on ``keys`` and an optional extra condition, keeping the left side's key columns."""
    if not keys:
        raise ValueError("A join needs at least one key")
    key_aliases = {key: f"_right_{position}" for position, key in enumerate(keys)}
    equals = F.equal_null if match_nulls else operator.eq
    conditions = [
        equals(as_column(key), F.col(alias)) for key, alias in key_aliases.items()
    ]
    if condition is not None:
        conditions.append(condition)
    return left.join(right.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def salt_hot_keys(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    row_id: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Add ``SALT`` to both sides, capping fact rows per salted key at roughly the skew threshold.

    A hot key's fact rows are spread across salt buckets, and its lookup rows are replicated to each
    bucket. Sampling only determines the bucket count; no rows are dropped. The salt derives from
    the unique ``row_id`` if given, or the input partition ID, which also spreads exact duplicates.
    Both are deterministic, so a retried task assigns the same salts.
    """
    rows_per_bucket = get_skew_threshold(fact_df.sparkSession)
    fraction = min(1.0, _SAMPLED_ROWS_PER_SLICE / rows_per_bucket)
    hot_keys_df = materialize(
        fact_df.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(*keys)
        .agg(
            F.ceil(F.count("*") / (fraction * rows_per_bucket))
            .cast("int")
            .alias("_slices")
        )
        .filter(F.col("_slices") > 1)
        .orderBy(F.desc("_slices"))
        .limit(_MAX_HOT_KEYS)
    )

    def add_salt(rows: DataFrame, salt: Column) -> DataFrame:
        rows = equi_join(rows, F.broadcast(hot_keys_df), keys, "left", match_nulls=True)
        return rows.withColumn(SALT, salt).drop("_slices")

    num_buckets = F.coalesce("_slices", F.lit(1))
    salt_source = F.xxhash64(row_id) if row_id else F.spark_partition_id()
    return (
        add_salt(fact_df, F.pmod(salt_source, num_buckets).cast("int")),
        add_salt(lookup_df, F.explode(F.sequence(F.lit(0), num_buckets - 1))),
    )


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
    condition: Column | None = None,
    small: bool | None = None,
) -> DataFrame:
    """Join a large, possibly skewed fact table to a lookup table of any size.

    A small lookup is broadcast to avoid shuffling the fact table. A larger one uses a sort-merge
    join with hot keys salted. When joining the same lookup repeatedly, pass a precomputed
    ``fits_broadcast`` result as ``small``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A lookup join cannot be of type {how!r}")
    if fits_broadcast(lookup_df) if small is None else small:
        return equi_join(
            fact_df, F.broadcast(lookup_df), keys, how, match_nulls, condition
        )
    fact_df, lookup_df = salt_hot_keys(fact_df, lookup_df, keys)
    joined_df = equi_join(
        fact_df, lookup_df.hint("merge"), [*keys, SALT], how, match_nulls, condition
    )
    return joined_df.drop(SALT)


def join_many(
    dfs: Sequence[DataFrame], keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join multiple DataFrames on the same keys, shuffling each at most once.

    ``inner`` keeps keys present in all inputs, ``left`` those in the first, and ``full`` those in
    any. A duplicate non-key column is taken from the first DataFrame that has it.
    """

    def join_pair(left: DataFrame, right: DataFrame) -> DataFrame:
        duplicate_cols = set(left.columns).intersection(right.columns).difference(keys)
        return left.join(right.drop(*duplicate_cols), list(keys), how)

    return reduce(join_pair, dfs)


def complete_entities(
    entity_df: DataFrame, fact_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join ``entity_df`` to ``fact_df``, filling nulls in numeric non-key columns with 0."""
    joined_df = entity_df.join(fact_df, list(keys), "left")
    return map_columns(
        joined_df, numeric_columns(joined_df, without=keys), zero_if_null
    )


def recode(
    rows: DataFrame,
    column: str,
    lookup_df: DataFrame,
    output_col: str,
    corrections: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add ``output_col`` with the name for each code in ``column``, falling back to the code.

    ``lookup_df`` has two columns: a unique code and its name. ``corrections`` maps known incorrect
    codes to their replacements and is applied before the lookup.
    """
    code = as_column(column)
    for old_code, new_code in (corrections or {}).items():
        code = F.when(as_column(column) == old_code, new_code).otherwise(code)
    joined_df = lookup_join(
        rows.withColumn("_code", code), lookup_df.toDF("_code", "_name"), ["_code"]
    )
    return joined_df.withColumn(output_col, F.coalesce("_name", "_code")).drop(
        "_code", "_name"
    )


def natural_join(
    left: DataFrame, right: DataFrame, unique_right: bool = False
) -> DataFrame:
    """Inner join on all shared column names; pass the larger DataFrame as ``left``.

    With ``unique_right``, raise if the right side has duplicate join keys, which cause fan-out.
    """
    keys = [name for name in left.columns if name in right.columns]
    if not keys:
        raise ValueError("The tables share no column name")
    if (
        unique_right
        and not right.groupBy(*keys).count().filter(F.col("count") > 1).isEmpty()
    ):
        raise ValueError(f"The right table repeats values of {', '.join(keys)}")
    return lookup_join(left, right, keys, "inner")
