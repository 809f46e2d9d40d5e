"""Column expressions shared by the corpus operators."""

import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.functions.names import ColumnOrName, as_column

# Regex character classes for word delimiters: space, and tab through carriage return.
SPACE = r"[\x20\x09-\x0D]"
NOT_SPACE = r"[^\x20\x09-\x0D]"


def text_of(column: ColumnOrName) -> Column:
    """Cast a column to a valid UTF-8 string, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce(as_column(column).cast("string"), F.lit("")))


def floor_ratio(numerators: Sequence[Column], denominators: Sequence[Column]) -> Column:
    """Floor-divide one product of positive integers by another, exact up to 38 digits."""

    def product(factors: Sequence[Column]) -> Column:
        return reduce(
            operator.mul, (factor.cast("decimal(19, 0)") for factor in factors)
        )

    return F.call_function("div", product(numerators), product(denominators))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark otherwise re-evaluates an expression referenced in a lambda for every array element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def running_sums(numbers: Column) -> Column:
    """Return the cumulative sums of an integer array.

    ``aggregate`` copies its accumulator at each step, so arrays are processed in chunks of about
    sqrt(n) elements.
    """

    def prefix_sums(values: Column, initial: Column) -> Column:
        return F.aggregate(
            values,
            F.array(initial),
            lambda acc, x: F.array_append(acc, F.element_at(acc, -1) + x),
        )

    def split_into_chunks(values: Column) -> Column:
        chunk_size = F.sqrt(F.size(values)).cast("int") + 1
        starts = F.sequence(F.lit(1), F.size(values) + 1, chunk_size)
        return F.transform(starts, lambda start: F.slice(values, start, chunk_size))

    def accumulate_chunks(chunks: Column) -> Column:
        chunk_sums = F.transform(
            chunks, lambda chunk: F.aggregate(chunk, F.lit(0), lambda acc, x: acc + x)
        )
        return F.flatten(
            F.zip_with(
                chunks,
                F.slice(prefix_sums(chunk_sums, F.lit(0)), 1, F.size(chunks)),
                lambda chunk, offset: F.slice(
                    prefix_sums(chunk, offset), 2, F.size(chunk)
                ),
            )
        )

    return let(let(numbers, split_into_chunks), accumulate_chunks)


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that is not already used in ``df``, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    while candidate.lower() in existing_names:
        candidate += "_"
    return candidate


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column."""
    temp_name = unique_column_name(df, "fields")
    df = df.withColumn(temp_name, struct_col)
    fields = df.schema[temp_name].dataType.names
    return df.withColumns({field: F.col(temp_name)[field] for field in fields}).drop(
        temp_name
    )


def unpack_rows(
    df: DataFrame, packed_col: str, new_columns: dict[str, Column]
) -> DataFrame:
    """Unpack the rows stored in the struct column ``packed_col`` and add ``new_columns``.

    Operators pack their input into a struct to avoid name collisions with temporary columns.
    """
    replaced = {name.lower() for name in new_columns}
    fields = [
        name
        for name in df.schema[packed_col].dataType.names
        if name.lower() not in replaced
    ]
    # Use two projections; otherwise a name inside a lambda would resolve to the unpacked column.
    new_struct = F.struct(*(value.alias(name) for name, value in new_columns.items()))
    combined = df.select(F.col(packed_col).alias("own"), new_struct.alias("added"))
    return combined.select(
        *(F.col("own")[name].alias(name) for name in fields), "added.*"
    )
