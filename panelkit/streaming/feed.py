"""Helpers for reading a directory of incoming files as a stream and running streaming queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from panelkit.sources.catalog import SCHEMAS
from panelkit.sources.json_lines import (
    to_text_lines,
    parse_lines,
    require_valid_records,
)


def read_feed(
    spark: SparkSession,
    table: str,
    feed_dir: str,
    files_per_batch: int = 1000,
    file_format: str = "parquet",
    time_formats: Sequence[str] = (),
) -> DataFrame:
    """Read the Parquet or JSON files in ``feed_dir`` as a stream with a source table's schema.

    A malformed JSON line fails the stream. Use ``Intake`` to quarantine such lines instead.
    """
    if file_format == "json":
        lines = read_line_stream(spark, feed_dir, files_per_batch)
        return require_valid_records(parse_lines(lines, SCHEMAS[table], time_formats))
    reader = spark.readStream.format(file_format).schema(SCHEMAS[table])
    return reader.option("maxFilesPerTrigger", files_per_batch).load(feed_dir)


def read_line_stream(
    spark: SparkSession, feed_dir: str, files_per_batch: int
) -> DataFrame:
    """Stream the lines of files under ``feed_dir`` recursively, in ``read_text_lines`` format."""
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return to_text_lines(reader.text(feed_dir, recursiveFileLookup=True))


def run_stream(writer: DataStreamWriter, folder: str, every: str | None = None) -> None:
    """Process all available data or, given an interval such as ``1 minute``, run until stopped."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    query = (
        writer.option("checkpointLocation", f"{folder}/progress")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
