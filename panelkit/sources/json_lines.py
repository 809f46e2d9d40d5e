"""Read and write JSON Lines with nested fields and timestamp strings without a time zone."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from panelkit.functions.dates import parse_timestamp
from panelkit.sources.delimited import ISO_TIMESTAMP
from panelkit.storage import materialize

MALFORMED, BAD_TIME = "malformed", "bad_time"
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_CORRUPT_RECORD_COLUMN = "_corrupt_record"


def is_complete_json(text: Column) -> Column:
    """Check that ``text`` is exactly one complete JSON value.

    The parser tolerates truncated input and trailing content unless the value is inside an array.
    """
    return F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))).eqNullSafe(2)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each non-blank ``line`` and its ``source_file`` from a file or directory tree."""
    return to_text_lines(spark.read.text(path, recursiveFileLookup=True))


def to_text_lines(text_df: DataFrame) -> DataFrame:
    """Convert a batch or streaming text file scan to the output format of ``read_text_lines``."""
    lines_df = text_df.filter(F.trim("value") != "")
    return lines_df.select("_metadata.file_path", "value").toDF("source_file", "line")


def scan_json_lines(
    spark: SparkSession, path: str, schema: StructType, time_formats: Sequence[str] = ()
) -> DataFrame:
    """Read every non-blank line under ``path`` and parse it with ``parse_lines``."""
    return parse_lines(read_text_lines(spark, path), schema, time_formats)


def parse_lines(
    lines_df: DataFrame, schema: StructType, time_formats: Sequence[str] = ()
) -> DataFrame:
    """Parse ``read_text_lines`` output into ``source_file``, ``line``, ``record`` and ``problem``.

    ``problem`` is ``malformed`` unless the line is a complete object matching the schema's types,
    ``bad_time`` if a timestamp matches neither ISO format nor ``time_formats``, and otherwise null.
    Missing fields are null. A bad line never affects other lines or fails the job.
    """
    timestamp_fields = [
        field.name for field in schema if isinstance(field.dataType, TimestampNTZType)
    ]
    raw_fields = [
        StructField(f.name, StringType()) if f.name in timestamp_fields else f
        for f in schema
    ]
    options = STRICT_JSON_OPTIONS | {
        "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN
    }
    line, raw = F.col("line"), F.col("raw")
    parsed = F.from_json(
        line, StructType(raw_fields).add(_CORRUPT_RECORD_COLUMN, "string"), options
    )

    def cast_field(name: str) -> Column:
        return (
            parse_timestamp(raw[name], *time_formats)
            if name in timestamp_fields
            else raw[name]
        )

    problem = F.when(
        raw[_CORRUPT_RECORD_COLUMN].isNotNull() | ~is_complete_json(line), MALFORMED
    )
    for name in timestamp_fields:
        problem = problem.when(
            raw[name].isNotNull() & cast_field(name).isNull(), BAD_TIME
        )
    parse_result = F.struct(
        F.struct(*(cast_field(name).alias(name) for name in schema.names)).alias(
            "record"
        ),
        problem.alias("problem"),
    )
    # The generator blocks filter pushdown, which could otherwise cause a line to be parsed again.
    lines_df = lines_df.withColumn("raw", parsed)
    return lines_df.select("source_file", "line", F.inline(F.array(parse_result)))


def materialize_parsed_lines(parsed_df: DataFrame) -> DataFrame:
    """Materialize ``scan_json_lines`` output, keeping the raw text only for rejected lines."""
    return materialize(
        parsed_df.withColumn(
            "line", F.when(parsed_df.problem.isNotNull(), parsed_df.line)
        )
    )


def get_valid_records(parsed_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the valid records from ``scan_json_lines`` output, plus the ``keep`` columns."""
    return parsed_df.filter(F.col("problem").isNull()).select("record.*", *keep)


def unreadable_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines that failed to parse, with their ``source_file`` and ``problem``."""
    return parsed_df.filter(F.col("problem").isNotNull()).drop("record")


def read_json_lines(
    spark: SparkSession, path: str, schema: StructType, time_formats: Sequence[str] = ()
) -> DataFrame:
    """Read records with an explicit schema. Any invalid line fails the job."""
    return require_valid_records(scan_json_lines(spark, path, schema, time_formats))


def require_valid_records(parsed_df: DataFrame) -> DataFrame:
    """Return the records from ``parse_lines``, or fail with an error showing the first invalid line."""
    error_message = F.format_string(
        "%s holds a line that is %s: %s", "source_file", "problem", "line"
    )
    validity_check = F.assert_true(F.col("problem").isNull(), error_message).isNull()
    return parsed_df.filter(validity_check).select("record.*")


def write_json_lines(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> None:
    """Write one record per line to a new directory, omitting null fields."""
    writer = df.write.option("timestampNTZFormat", ISO_TIMESTAMP).partitionBy(
        *partition_by
    )
    writer.json(path, ignoreNullFields=True)
