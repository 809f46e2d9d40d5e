"""Schema-based column selection, validation and renaming."""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import DataType, NumericType

from panelkit.functions.names import as_column


class MissingColumnsError(ValueError):
    """Raised when a DataFrame is missing required columns."""


def require_columns(df: DataFrame, names: Iterable[str], source: str) -> None:
    """Raise if ``df`` is missing any named column; ``source`` identifies the table in the error."""
    existing = set(df.columns)
    missing = [name for name in names if name not in existing]
    if missing:
        raise MissingColumnsError(f"{source} lacks the columns {', '.join(missing)}")


def column_names(
    df: DataFrame,
    prefix: str = "",
    of_type: type = DataType,
    without: Sequence[str] = (),
) -> list[str]:
    """Return the names of columns matching ``prefix`` and ``of_type``, excluding ``without``."""
    return [
        field.name
        for field in df.schema
        if field.name.startswith(prefix)
        and isinstance(field.dataType, of_type)
        and field.name not in without
    ]


def numeric_columns(df: DataFrame, without: Sequence[str] = ()) -> list[str]:
    """Return the names of numeric columns, excluding those in ``without``."""
    return column_names(df, of_type=NumericType, without=without)


def drop_duplicate_columns(df: DataFrame) -> DataFrame:
    """Deduplicate columns by name, keeping the first occurrence."""
    names = df.columns
    positional_df = df.toDF(*(f"_{position}" for position in range(len(names))))
    return positional_df.select(
        *(
            as_column(f"_{names.index(name)}").alias(name)
            for name in dict.fromkeys(names)
        )
    )


def rename_columns(
    df: DataFrame, mapper: Mapping[str, str] | Callable[[str], str]
) -> DataFrame:
    """Rename columns using a mapping or function, raising if the result has duplicate names."""
    names = [
        mapper(name) if callable(mapper) else mapper.get(name, name)
        for name in df.columns
    ]
    duplicates = sorted({name for name in names if names.count(name) > 1})
    if duplicates:
        raise ValueError(f"Renaming would repeat the columns {', '.join(duplicates)}")
    return df.toDF(*names)


def suffix_columns(
    df: DataFrame, suffix: object, without: Sequence[str] = ()
) -> DataFrame:
    """Append ``_suffix`` to every column name that is not in ``without``."""
    return rename_columns(
        df, lambda name: name if name in without else f"{name}_{suffix}"
    )


def map_columns(
    df: DataFrame, names: Iterable[str], func: Callable[[Column], Column]
) -> DataFrame:
    """Apply ``func`` to each named column in a single projection."""
    return df.withColumns({name: func(as_column(name)) for name in names})


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its mapping key, for use in ``select`` or ``agg``."""
    return [column.alias(name) for name, column in columns.items()]
