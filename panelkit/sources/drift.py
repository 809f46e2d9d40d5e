"""Schema drift detection for JSON Lines feeds: present, unknown and missing fields.

With an explicit schema, a renamed field reads as null in every record. Only the raw JSON keys
distinguish it from a field that really is null. Only top-level keys are compared, by exact match.
"""

from collections.abc import Sequence
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.operators.columns import MissingColumnsError
from panelkit.operators.joins import lookup_join
from panelkit.sources.json_lines import read_text_lines
from panelkit.storage import materialize, qualify_path

PRESENT = "present"
MISSING = "missing"
UNKNOWN = "unknown"

# A sample of this size nearly always contains every field, which avoids a full scan.
_SAMPLE_LINES = 1000


def require_fields(
    spark: SparkSession, path: str, required_fields: Sequence[str]
) -> None:
    """Raise if any of ``required_fields`` is absent from every line. An empty feed passes."""
    keys_df = read_text_lines(spark, path).select(_field_names().alias("names"))
    sample = [row.names for row in keys_df.take(_SAMPLE_LINES)]
    missing = [
        name
        for name in required_fields
        if sample and not any(name in names for names in sample)
    ]
    if missing:
        found = keys_df.agg(
            *(F.bool_or(F.array_contains("names", name)) for name in missing)
        ).first()
        missing = [name for name, is_present in zip(missing, found) if not is_present]
    if missing:
        raise MissingColumnsError(
            f"No line of {path} has the fields {', '.join(missing)}"
        )


def count_fields(
    lines_df: DataFrame, required_fields: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return one row per required or observed ``field_name`` in each group of lines.

    ``field_status`` is ``present`` or ``missing`` for required fields, and ``unknown`` for others.
    ``lines_with_field`` counts the group's lines that contain the field, and ``line_count`` is the
    group's total. A line that is not a JSON object has no fields.
    """
    field_name = F.col("field_name")
    required_names = F.lit(list(required_fields)).cast("array<string>")
    # Append a null field name to every line so the same aggregation also yields the line totals.
    exploded_name = F.explode(
        F.array_append(_field_names(), F.lit(None).cast("string"))
    )
    counts_df = materialize(
        lines_df.select(*by, exploded_name.alias("field_name"))
        .groupBy(*by, field_name)
        .count()
    )

    totals_df = counts_df.filter(field_name.isNull()).select(
        *by, F.col("count").alias("line_count")
    )
    expected_df = totals_df.select(*by, F.explode(required_names), F.lit(0))
    fields_df = (
        counts_df.filter(field_name.isNotNull())
        .union(expected_df)
        .groupBy(*by, field_name)
    )
    fields_df = fields_df.agg(F.sum("count").alias("lines_with_field"))
    status = F.when(~F.array_contains(required_names, field_name), UNKNOWN)
    status = status.when(F.col("lines_with_field") > 0, PRESENT).otherwise(MISSING)
    return lookup_join(fields_df, totals_df, by, match_nulls=True).select(
        *by, field_name, status.alias("field_status"), "lines_with_field", "line_count"
    )


def with_delivery(lines_df: DataFrame, feed_dir: str) -> DataFrame:
    """Add ``delivery``, derived from the first path component of ``source_file`` under ``feed_dir``.

    ``2018-03``, ``2018-03.json.gz`` and ``month=2018-03`` all map to the delivery ``2018-03``.
    """
    depth = (
        urlsplit(qualify_path(lines_df.sparkSession, feed_dir))
        .path.rstrip("/")
        .count("/")
    )
    feed_pattern = rf"\A[^:]+:(?://[^/]*)?+(?:/[^/]*+){{{depth}}}"
    delivery_pattern = r"/(?:[^/=]*=)?([^/]*?)(?:/|(?:\.jsonl?(?:\.\w+)?)?\z)"
    encoded_name = F.regexp_extract("source_file", feed_pattern + delivery_pattern, 1)
    return lines_df.withColumn(
        "delivery", F.url_decode(F.replace(encoded_name, F.lit("+"), F.lit("%2B")))
    )


def _field_names() -> Column:
    names = F.array_distinct(F.json_object_keys("line"))
    return F.coalesce(names, F.array().cast("array<string>"))
