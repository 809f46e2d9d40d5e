"""Incident feed ingestion. Rows are not deduplicated: duplicates and earlier versions are kept."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions.cleaning import zero_if_null
from panelkit.functions.dates import TimestampLike, in_range
from panelkit.functions.geometry import point_coordinates
from panelkit.operators.filters import keep_time_range
from panelkit.operators.joins import lookup_join, recode
from panelkit.operators.reshape import union_all
from panelkit.plans.incidents import STUDY_YEARS
from panelkit.sources.catalog import SCHEMAS, load
from panelkit.sources.drift import MISSING, count_fields, require_fields, with_delivery
from panelkit.sources.json_lines import (
    BAD_TIME,
    MALFORMED,
    materialize_parsed_lines,
    scan_json_lines,
    get_valid_records,
    read_text_lines,
    unreadable_lines,
)
from panelkit.sources.outputs import Outputs
from panelkit.storage import materialize, publish_parquet

STUDY_START = date(STUDY_YEARS[0], 1, 1)
STUDY_END = date(STUDY_YEARS[-1] + 1, 1, 1)

# A few reports from the airport area are miscoded as area 0.
AREA_CORRECTIONS = {"0": "76"}

FEED_FIELDS = tuple(SCHEMAS["incidents"].names)
# The minimum fields needed to identify and date a report.
REQUIRED_FIELDS = ("incident_id", "incident_date")

OUTCOMES = (MALFORMED, BAD_TIME, "no_date", "out_of_range", "loaded")

REPORT_COLUMNS = (
    "incident_id",
    "incident_date",
    "updated_on",
    "community",
    "block_address",
    "description",
    "district",
    "location_description",
    "primary_type",
    "ward",
)


def filter_date_range(
    incidents: DataFrame,
    start: TimestampLike = STUDY_START,
    end: TimestampLike = STUDY_END,
) -> DataFrame:
    """Filter incidents to the range ``[start, end)`` and add ``incident_year``."""
    filtered = keep_time_range(incidents, "incident_date", start, end, inclusive="left")
    return filtered.withColumn("incident_year", F.year("incident_date"))


def add_community(df: DataFrame, areas: DataFrame) -> DataFrame:
    """Add the ``community`` name for ``community_area``, falling back to the code if unmatched."""
    area_names = areas.select("area_numbe", "community")
    return recode(df, "community_area", area_names, "community", AREA_CORRECTIONS)


def add_coordinates(incidents: DataFrame) -> DataFrame:
    """Add ``longitude`` and ``latitude``; both are null if either is missing."""
    longitude, latitude = point_coordinates(F.col("geo_point.coordinates"))
    return incidents.withColumns({"longitude": longitude, "latitude": latitude})


def ingest(
    incidents: DataFrame,
    areas: DataFrame,
    start: TimestampLike = STUDY_START,
    end: TimestampLike = STUDY_END,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return flattened reports for a date range, with community names and coordinates."""
    reports = add_community(
        add_coordinates(filter_date_range(incidents, start, end)), areas
    )
    return reports.select(*REPORT_COLUMNS, "longitude", "latitude", *keep)


def ingest_json(
    spark: SparkSession,
    feed_dir: str,
    areas: DataFrame,
    start: TimestampLike = STUDY_START,
    end: TimestampLike = STUDY_END,
    output_dir: str | None = None,
    required_fields: Sequence[str] = REQUIRED_FIELDS,
) -> DataFrame:
    """Run ``ingest`` on a nested JSON Lines feed and write rejects to ``unreadable_lines``.

    Fails before any write if the feed is non-empty and a required field is absent from every line.
    """
    require_fields(spark, feed_dir, required_fields)
    lines = _scan_feed(spark, feed_dir, Outputs(spark, output_dir))
    return ingest(get_valid_records(lines), areas, start, end)


def load_deliveries(
    spark: SparkSession,
    feed_dir: str,
    areas: DataFrame,
    required_fields: Sequence[str] = FEED_FIELDS,
    start: TimestampLike = STUDY_START,
    end: TimestampLike = STUDY_END,
    output_dir: str | None = None,
) -> DataFrame:
    """Ingest deliveries that have all ``required_fields`` and return an audit of every delivery.

    Each folder or file in ``feed_dir`` is a delivery and is validated independently, so a field
    renamed upstream causes a rejection instead of silently loading nulls. The result is
    ``count_fields`` by ``delivery``, plus a ``refused`` flag and a ``loaded_rows`` count.

    Writes rejected deliveries and their missing fields to ``refused_deliveries`` before loading any
    rows. For accepted deliveries, writes ``unreadable_lines`` and ``incident_reports``.
    """
    outputs = Outputs(spark, output_dir)
    keys = ["delivery"]
    field_counts = count_fields(
        with_delivery(read_text_lines(spark, feed_dir), feed_dir), required_fields, keys
    )
    missing_fields = F.array_join(
        F.array_sort(F.collect_list("field_name")), ","
    ).alias("missing_fields")
    missing_by_delivery = (
        field_counts.filter(F.col("field_status") == MISSING)
        .groupBy(keys)
        .agg(missing_fields)
    )
    rejected_deliveries = outputs.deliver("refused_deliveries", missing_by_delivery)

    lines = with_delivery(
        scan_json_lines(spark, feed_dir, SCHEMAS["incidents"]), feed_dir
    )
    accepted = materialize_parsed_lines(
        lookup_join(lines, rejected_deliveries, keys, "left_anti")
    )
    outputs.write("unreadable_lines", unreadable_lines(accepted))
    reports = ingest(
        get_valid_records(accepted, keep=keys), areas, start, end, keep=keys
    )
    published = spark.read.parquet(
        publish_parquet(reports, f"{outputs.folder}/incident_reports")
    )

    delivery_status = materialize(
        rejected_deliveries.join(published.groupBy(keys).count(), keys, "full")
    )
    return lookup_join(field_counts, delivery_status, keys).select(
        *field_counts.columns,
        F.isnotnull("missing_fields").alias("refused"),
        zero_if_null("count").alias("loaded_rows"),
    )


def quarantine_feed(
    spark: SparkSession,
    feed_dir: str,
    start: TimestampLike = STUDY_START,
    end: TimestampLike = STUDY_END,
    output_dir: str | None = None,
) -> DataFrame:
    """Classify every line of a landed feed and count lines and distinct incidents per outcome.

    Writes ``unreadable_lines`` as CSV and ``loaded_incidents`` as a Parquet table. Values in
    malformed lines are unreliable, so their incident count is null.
    """
    outputs = Outputs(spark, output_dir)
    lines = _scan_feed(spark, feed_dir, outputs)
    loaded = keep_time_range(
        get_valid_records(lines), "incident_date", start, end, inclusive="left"
    )
    publish_parquet(loaded, f"{outputs.folder}/loaded_incidents")

    incident_date = F.col("record.incident_date")
    date_outcome = F.when(incident_date.isNull(), "no_date").when(
        in_range(incident_date, start, end, "left"), "loaded"
    )
    outcome = F.coalesce("problem", date_outcome, F.lit("out_of_range"))
    classified = lines.select(
        outcome.alias("outcome"), "source_file", "record.incident_id"
    )
    all_outcomes = spark.range(1, numPartitions=1).select(
        F.explode(F.lit([*OUTCOMES])).alias("outcome")
    )
    incident_count = F.when(
        F.col("outcome") != MALFORMED, F.count_distinct("incident_id")
    )
    agg_exprs = F.count("source_file").alias("line_count"), incident_count.alias(
        "incident_count"
    )
    return union_all([classified, all_outcomes]).groupBy("outcome").agg(*agg_exprs)


def load_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and ingest the reports for the study years."""
    return ingest(
        load(spark, data_dir, "incidents"), load(spark, data_dir, "community_areas")
    )


def _scan_feed(spark: SparkSession, feed_dir: str, outputs: Outputs) -> DataFrame:
    lines = materialize_parsed_lines(
        scan_json_lines(spark, feed_dir, SCHEMAS["incidents"])
    )
    outputs.write("unreadable_lines", unreadable_lines(lines))
    return lines
