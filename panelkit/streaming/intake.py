"""Validation of a JSON file feed, protecting the live tables from schema drift and malformed lines.

When a publisher renames a field, a plain stream keeps running and stores nulls. This stage checks
each incoming file against the field names in its own lines, rejects it if a required field appears
in none of them, and writes the valid records of the other files as Parquet. Neither kind of error
stops the stream, and a corrected file is accepted when it is redelivered under a new name.

A file never spans batches, so validation is stateless. A batch's tables are committed together by
renaming their directory; as with Spark's own checkpoint log, this requires an atomic rename.
"""

import uuid
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.operators.joins import lookup_join
from panelkit.session import run_concurrently
from panelkit.sources.catalog import SCHEMAS
from panelkit.sources.drift import MISSING, count_fields
from panelkit.sources.json_lines import (
    parse_lines,
    materialize_parsed_lines,
    get_valid_records,
    unreadable_lines,
)
from panelkit.sources.layout import DEFAULT_LAYOUT, Layout
from panelkit.storage import exists, list_names, materialize, reveal
from panelkit.streaming.feed import read_feed, read_line_stream, run_stream

_FILE_COLUMN = "source_file"
_REPORT_SCHEMAS = {
    "files": "line_count long, missing_fields string, unreadable_lines long, admitted_rows long",
    "fields": "field_name string, field_status string, lines_with_field long, line_count long",
    "unreadable_lines": "line string, problem string",
}


class Intake:
    """Validates the feed of one source table and stores its records and reports in ``folder``."""

    def __init__(self, spark: SparkSession, table: str, folder: str):
        self._spark = spark
        self._table = table
        self._folder = folder
        self._batches = f"{folder}/batches"

    def admit(
        self,
        feed_dir: str,
        layout: Layout = DEFAULT_LAYOUT,
        files_per_batch: int = 1000,
        every: str | None = None,
    ) -> None:
        """Validate and ingest each new file under ``feed_dir`` exactly once, even across crashes.

        A file must have every field of the table except the layout's ``optional_fields``. Empty
        files produce no records or report rows.
        """
        lines = read_line_stream(self._spark, feed_dir, files_per_batch)
        writer = lines.writeStream.foreachBatch(partial(self._store, layout))
        run_stream(writer, self._folder, every)

    def read(self, name: str = "records") -> DataFrame:
        """Read the accepted ``records`` or a validation report, across all committed batches.

        ``files`` accounts for every line of each file; ``missing_fields`` is null unless the file
        was rejected. ``fields`` has the ``count_fields`` output for each file, including new fields.
        ``unreadable_lines`` has the malformed lines of the accepted files.
        """
        schema = (
            SCHEMAS[self._table]
            if name == "records"
            else f"{_FILE_COLUMN} string, {_REPORT_SCHEMAS[name]}"
        )
        if not list_names(self._spark, self._batches):
            return self._spark.createDataFrame([], schema)
        return self._spark.read.schema(schema).parquet(f"{self._batches}/*/{name}")

    def feed(self, files_per_batch: int = 1000) -> DataFrame:
        """Return the accepted records as a stream that any number of live tables can consume."""
        return read_feed(
            self._spark, self._table, f"{self._batches}/*/records", files_per_batch
        )

    def _store(self, layout: Layout, lines: DataFrame, number: int) -> None:
        batch_dir = f"{self._batches}/{number}"
        if exists(self._spark, batch_dir):
            return
        staging_dir = f"{self._folder}/drafts/{uuid.uuid4().hex}"
        tables = self._judge(lines, layout)
        writes = (
            partial(df.write.parquet, f"{staging_dir}/{name}")
            for name, df in tables.items()
        )
        run_concurrently(lines.sparkSession, writes)
        reveal(self._spark, staging_dir, batch_dir)

    def _judge(self, lines: DataFrame, layout: Layout) -> dict[str, DataFrame]:
        schema = SCHEMAS[self._table]
        field_counts = materialize(
            count_fields(lines, layout.required(schema.names), [_FILE_COLUMN])
        )
        missing_names = F.collect_list(
            F.when(F.col("field_status") == MISSING, F.col("field_name"))
        )
        missing_fields = F.nullif(
            F.array_join(F.array_sort(missing_names), ","), F.lit("")
        )
        by_file = field_counts.groupBy(_FILE_COLUMN, "line_count")
        files = materialize(by_file.agg(missing_fields.alias("missing_fields")))

        rejected_files = files.filter(F.isnotnull("missing_fields")).select(
            _FILE_COLUMN
        )
        accepted_lines = lookup_join(lines, rejected_files, [_FILE_COLUMN], "left_anti")
        parsed = materialize_parsed_lines(
            parse_lines(accepted_lines, schema, layout.time_formats)
        )
        parse_counts = parsed.groupBy(_FILE_COLUMN).agg(
            F.count("problem").alias("unreadable_lines"),
            F.count_if(F.isnull("problem")).alias("admitted_rows"),
        )
        return {
            "records": get_valid_records(parsed),
            "files": files.join(parse_counts, _FILE_COLUMN, "left").fillna(0),
            "fields": field_counts,
            "unreadable_lines": unreadable_lines(parsed),
        }
