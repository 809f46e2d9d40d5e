"""CSV with headers that preserves padding, quotes, line breaks and leading zeros on a round trip.

In multiline mode, Spark reads each file in a single task. Files larger than an input split are
therefore first split into records in parallel, and then parsed with the same CSV parser.
"""

import re
from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import starmap

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from panelkit.functions.dates import parse_timestamp
from panelkit.functions.names import as_column
from panelkit.operators.columns import column_names, map_columns, require_columns
from panelkit.operators.joins import lookup_join
from panelkit.session import split_bytes
from panelkit.sources.quoting import CsvRecordGrammar
from panelkit.sources.records import read_records
from panelkit.storage import read_first_bytes

UTF8 = "UTF-8"
CP1252 = "cp1252"
NULL_MARKER = "NA"
ISO_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Options that a plain Spark reader needs for files written by ``csv_writer``.
READ_OPTIONS = _DIALECT | {"multiLine": True, "timestampNTZFormat": ISO_TIMESTAMP}

# Spark reads cp1252 only under a legacy setting. It differs from Latin-1 in just the bytes 0x80 to
# 0x9F, so the files are handled as Latin-1 and those characters are translated.
_LATIN1 = "ISO-8859-1"
_CP1252_EXTRAS = bytes(range(0x80, 0xA0)).decode(CP1252, errors="ignore")
_EXTRAS_AS_LATIN1 = _CP1252_EXTRAS.encode(CP1252).decode(_LATIN1)
_OUTSIDE_CP1252 = rf"[^\x00-\x7F\xA0-\xFF{_CP1252_EXTRAS}]"
# In these encodings, quote, comma and line feed bytes never occur inside a multibyte character.
_SPLITTABLE_ENCODINGS = (UTF8, CP1252, _LATIN1, "US-ASCII")
# ``from_csv`` ends a record at U+FFFF, so that character is escaped before parsing.
_ESCAPES = (("\ufffe", "\ufffe0"), ("\uffff", "\ufffe1"))
# The columns of the ``binaryFile`` source, which precede any partition columns.
_BINARY_FILE_COLUMNS = ("path", "modificationTime", "length", "content")
_HEADER_BYTES = 2**20


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None,
    encoding: str = UTF8,
    lenient: bool = False,
    line_breaks: bool = True,
    time_formats: Sequence[str] = (),
) -> DataFrame:
    """Read the columns of ``schema`` by name, or all columns as strings if there is no schema.

    Empty values are null, as is ``NA`` in non-string columns. Any other value that cannot be cast
    fails the job, or becomes null with ``lenient``. Timestamps must be in ISO format or match one
    of ``time_formats``. Missing columns and headers that differ between files raise an error.
    Large files are read in parallel; if no value contains a line break, disable ``line_breaks`` to
    save two passes. Partition directories such as ``state=01`` are read as ordinary columns.
    """
    reader = _csv_reader(spark, encoding, line_breaks)
    raw_df = reader.csv(path, schema=_as_text(reader.csv(path).columns))
    schema = schema or raw_df.schema
    require_columns(raw_df, schema.names, path)
    if line_breaks and _needs_splitting(spark, path, encoding):
        header_schema, records_df = _split_header_and_records(spark, path, encoding)
        raw_df = _with_partition_columns(
            records_df, _cells(header_schema), path, raw_df.schema
        )

    def cast_field(field: StructField) -> Column:
        text = F.nullif(as_column(field.name), F.lit(""))
        if isinstance(field.dataType, StringType):
            return _from_cp1252(text) if encoding == CP1252 else text
        error_message = F.concat(
            F.lit(f"{field.name} in {path} holds the unreadable cell "), text
        )
        fallback = (
            F.lit(None)
            if lenient
            else F.when(text != NULL_MARKER, F.raise_error(error_message))
        )
        if isinstance(field.dataType, TimestampNTZType):
            return F.coalesce(parse_timestamp(text, *time_formats), fallback)
        return F.coalesce(text.try_cast(field.dataType), fallback)

    return raw_df.select(*map(cast_field, schema)).toDF(*schema.names)


def read_csv_inferred(
    spark: SparkSession,
    path: str,
    key: str | None = None,
    text_columns: Sequence[str] = (),
    null_marker: str = NULL_MARKER,
    line_breaks: bool = True,
) -> DataFrame:
    """Read all columns, inferring their types in an extra pass; ``key`` must exist and comes first.

    ``text_columns``, such as numeric codes, stay strings. Empty values and ``null_marker`` are null.
    """
    reader = _csv_reader(spark, UTF8, line_breaks).option("nullValue", null_marker)
    raw_df = reader.csv(path)
    keys = [key] if key else []
    require_columns(raw_df, [*keys, *text_columns], path)

    def resolve_schema(inferred_schema: StructType) -> StructType:
        data_types = {field.name: field.dataType for field in raw_df.schema}
        data_types |= {
            name: field.dataType for name, field in zip(raw_df.columns, inferred_schema)
        }
        data_types |= dict.fromkeys(text_columns, StringType())
        return StructType([StructField(*field) for field in data_types.items()])

    if line_breaks and _needs_splitting(spark, path, UTF8):
        header_schema, records_df = _split_header_and_records(spark, path, UTF8)
        schema = resolve_schema(_infer_schema(reader, records_df, len(header_schema)))
        df = _with_partition_columns(
            records_df,
            _cells(schema[: len(header_schema)], nullValue=null_marker),
            path,
            schema,
        )
    else:
        df = reader.csv(
            path, schema=resolve_schema(reader.csv(path, inferSchema=True).schema)
        )
    string_columns = column_names(df, of_type=StringType)
    df = map_columns(df, string_columns, lambda text: F.when(text != "", text))
    return df.select(*map(as_column, [*keys, *column_names(df, without=keys)]))


def scan_csv(spark: SparkSession, path: str, encoding: str = UTF8) -> DataFrame:
    """Read each record with its ``record_file`` and a consecutive, zero-based ``record_no`` per file.

    The remaining columns come from the header and are strings; empty values are null. Large files
    are read in parallel, and each task holds at most one batch in memory.
    """
    if encoding not in _SPLITTABLE_ENCODINGS:
        raise ValueError(
            f"Only files in {', '.join(_SPLITTABLE_ENCODINGS)} can be cut into records"
        )
    schema, records_df = _split_header_and_records(spark, path, encoding)
    df = records_df.select(
        F.col("source_file").alias("record_file"), "record_no", _cells(schema)
    )
    if encoding == CP1252:
        df = map_columns(df, schema.names, _from_cp1252)
    return map_columns(df, schema.names, lambda text: F.nullif(text, F.lit("")))


def csv_writer(df: DataFrame, encoding: str = UTF8) -> DataFrameWriter:
    """Return a writer for CSV with headers. In cp1252, unsupported characters become ``?``."""
    if encoding == CP1252:
        df = map_columns(df, column_names(df, of_type=StringType), _to_cp1252)
    return df.write.format("csv").options(
        encoding=_spark_encoding(encoding), timestampNTZFormat=ISO_TIMESTAMP, **_DIALECT
    )


def _csv_reader(
    spark: SparkSession, encoding: str, line_breaks: bool
) -> DataFrameReader:
    return spark.read.options(
        encoding=_spark_encoding(encoding),
        multiLine=line_breaks,
        enforceSchema=False,
        **_DIALECT,
    )


def _as_text(names: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])


def _list_files(spark: SparkSession, path: str, **options: object) -> DataFrame:
    """Return one row per file. Files are not opened unless ``content`` is selected."""
    return spark.read.load(path, "binaryFile", **options)


def _needs_splitting(spark: SparkSession, path: str, encoding: str) -> bool:
    """Return whether the encoding is splittable and any file exceeds the maximum split size."""
    sizes_df = _list_files(spark, path, recursiveFileLookup=True).select("length")
    return (
        encoding in _SPLITTABLE_ENCODINGS
        and not sizes_df.filter(sizes_df.length > split_bytes(spark)).isEmpty()
    )


def _detect_line_separator(spark: SparkSession, path: str) -> str:
    """Detect the separator from the first line break, as Spark does, using the largest file."""
    files_df = _list_files(spark, path, recursiveFileLookup=True)
    [largest_file] = files_df.agg(F.max_by("path", "length")).first()
    first_bytes = read_first_bytes(spark, largest_file, _HEADER_BYTES)
    return "\r" if re.match(rb"[^\r\n]*+\r(?!\n)", first_bytes) else "\n"


def _with_partition_columns(
    records_df: DataFrame, data_columns: Column, path: str, schema: StructType
) -> DataFrame:
    """Select ``data_columns`` and add each file's partition columns, typed according to ``schema``."""
    listing_schema = _list_files(records_df.sparkSession, path).schema
    if not (partition_names := listing_schema.names[len(_BINARY_FILE_COLUMNS) :]):
        return records_df.select(data_columns)
    typed_schema = StructType(
        [
            *listing_schema[: len(_BINARY_FILE_COLUMNS)],
            *(schema[name] for name in partition_names),
        ]
    )
    files_df = _list_files(records_df.sparkSession, path, schema=typed_schema)
    files_df = files_df.select(
        "_metadata.file_path", F.struct(*map(as_column, partition_names))
    )
    joined_df = lookup_join(
        records_df, files_df.toDF("source_file", "_folders"), ["source_file"]
    )
    partition_columns = {name: F.col("_folders")[name] for name in partition_names}
    return (
        joined_df.select(data_columns, "_folders")
        .withColumns(partition_columns)
        .drop("_folders")
    )


def _split_header_and_records(
    spark: SparkSession, path: str, encoding: str
) -> tuple[StructType, DataFrame]:
    """Return the header schema and the unparsed data records. A mismatched header fails the job."""
    schema = (
        _csv_reader(spark, encoding, True).csv(path, recursiveFileLookup=True).schema
    )
    names = schema.names
    line_separator = _detect_line_separator(spark, path)
    text = F.make_valid_utf8(F.col("record").cast("string"))
    if encoding != UTF8:
        text = F.decode("record", _LATIN1)
    # When records end in CR or CRLF, Spark's reader also normalizes it to LF inside values.
    if line_separator == "\r":
        text = F.replace(text, F.lit("\r"), F.lit("\n"))
    records_df = read_records(
        spark, path, CsvRecordGrammar(line_separator)
    ).rows.withColumn("record", text)
    normalized = F.when(
        records_df.record.endswith("\r"), F.regexp_replace("record", r"\r(?=\n|\z)", "")
    )
    records_df = records_df.withColumn(
        "record", normalized.otherwise(records_df.record)
    )

    header = _parse_record(F.lower("record"), [StringType()] * len(names))
    expected_header = F.struct(
        *(F.lower(F.lit(name)).alias(f"_{i}") for i, name in enumerate(names))
    )
    error_message = F.concat(
        "source_file", F.lit(f" lacks the header {','.join(names)}")
    )
    header_filter = F.when(header == expected_header, False).otherwise(
        F.raise_error(error_message)
    )
    data_df = records_df.filter(
        F.when(F.col("record_no") > 0, True).otherwise(header_filter)
    )
    return schema, data_df.withColumn("record_no", F.col("record_no") - 1)


def _cells(schema: StructType, **options: str) -> Column:
    """Parse ``record`` into columns. A generator blocks filter pushdown, so it is parsed only once."""
    record = F.col("record")
    data_types = [field.dataType for field in schema]

    def replace_all(text: Column, replacements: Iterable[Iterable[str]]) -> Column:
        return reduce(
            lambda text, pair: F.replace(text, *map(F.lit, pair)), replacements, text
        )

    def unescape_fields(fields: Column) -> Column:
        def unescape_field(i: int, data_type: DataType) -> Column:
            replacements = (
                map(reversed, _ESCAPES[::-1]) if data_type == StringType() else ()
            )
            return replace_all(fields[f"_{i}"], replacements).alias(f"_{i}")

        return F.struct(*starmap(unescape_field, enumerate(data_types)))

    parsed_escaped = F.transform(
        F.array(_parse_record(replace_all(record, _ESCAPES), data_types, **options)),
        unescape_fields,
    )
    parsed_plain = F.array(_parse_record(record, data_types, **options))
    parsed = F.when(record.contains("\uffff"), parsed_escaped).otherwise(parsed_plain)
    return F.inline(parsed).alias(*schema.names)


def _parse_record(record: Column, kinds: Sequence[DataType], **options: str) -> Column:
    schema_ddl = ", ".join(
        f"_{i} {data_type.simpleString()}" for i, data_type in enumerate(kinds)
    )
    csv_options = {name: str(value) for name, value in (_DIALECT | options).items()}
    return F.from_csv(record, schema_ddl, csv_options)


def _infer_schema(
    reader: DataFrameReader, records_df: DataFrame, num_columns: int
) -> StructType:
    """Run Spark's CSV schema inference on a Dataset of records, which only the JVM API supports."""
    spark = records_df.sparkSession
    header = F.lit(",".join(f"_{i}" for i in range(num_columns)))
    lines_df = (
        spark.range(1, numPartitions=1)
        .select(header)
        .union(records_df.select("record"))
    )
    java_dataset = getattr(lines_df._jdf, "as")(
        spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(
        reader.option("inferSchema", True)._jreader.csv(java_dataset), spark
    ).schema


def _spark_encoding(encoding: str) -> str:
    return _LATIN1 if encoding == CP1252 else encoding


def _from_cp1252(text: Column) -> Column:
    return F.translate(text, _EXTRAS_AS_LATIN1, _CP1252_EXTRAS)


def _to_cp1252(text: Column) -> Column:
    encodable = F.regexp_replace(text, _OUTSIDE_CP1252, "?")
    return F.translate(encodable, _CP1252_EXTRAS, _EXTRAS_AS_LATIN1)
