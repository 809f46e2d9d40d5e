"""Declared schemas for the source tables, and loaders that read them from a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from panelkit.operators.columns import require_columns
from panelkit.sources.coded import estimate_columns
from panelkit.sources.delimited import read_csv
from panelkit.sources.drift import require_fields
from panelkit.sources.json_lines import (
    materialize_parsed_lines,
    read_json_lines,
    scan_json_lines,
    get_valid_records,
    unreadable_lines,
)
from panelkit.sources.layout import Layout
from panelkit.storage import exists

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TIMESTAMP = TimestampNTZType()


def _schema(*field_groups: tuple[DataType, str]) -> StructType:
    """Build a schema from (data type, space-separated column names) pairs."""
    return StructType(
        [
            StructField(name, dtype)
            for dtype, names in field_groups
            for name in names.split()
        ]
    )


SCHEMAS = {
    "incidents": _schema(
        (LONG, "incident_id"),
        (TIMESTAMP, "incident_date updated_on"),
        (TEXT, "block_address primary_type description location_description"),
        (TEXT, "community_area district ward"),
        (_schema((ArrayType(DOUBLE), "coordinates")), "geo_point"),
    ),
    "community_areas": _schema((TEXT, "area_numbe community")),
    "block_group_shapes": _schema(
        (TEXT, "statefp countyfp tractce blkgrpce"),
        (ArrayType(ArrayType(_schema((DOUBLE, "x y")))), "rings"),
    ),
    "block_group_census": _schema(
        (TEXT, "state_fips county_fips tract block_group geo_name"),
        (DOUBLE, "b01003_001e b02001_002e b02001_003e b02001_005e b03003_003e"),
        (DOUBLE, "b19013_001e b25010_002e b25010_003e"),
    ),
    "region_codes": _schema(
        (LONG, "seq"), (INT, "region_no division_no"), (TEXT, "state_fips geo_name")
    ),
    "survey_responses": _schema(
        (LONG, "line_id"),
        (TEXT, "source_file fips_code jurisdiction state_abbr"),
        (TEXT, "a1 c1a c1b d2a d3 e1 e2a f1a"),
        (TEXT, "qa1a qc1a qc1b qd2a qd3a qe1a qe1b qf1a"),
        (TEXT, "a1a d3a e1a e1b remarks"),
    ),
    "county_returns": _schema(
        (INT, "election_year"),
        (TEXT, "state_abbr county_name fips candidate party"),
        (DOUBLE, "candidatevotes totalvotes"),
        (TEXT, "data_version"),
    ),
    "county_census": _schema(
        (INT, "vintage"),
        (TEXT, "state_fips county_fips geo_name"),
        (DOUBLE, " ".join(estimate_columns("b01001", 2, 49))),
        (DOUBLE, "b01002_001e"),
        (DOUBLE, " ".join(estimate_columns("b02001", 2, 8))),
        (DOUBLE, "b01001i_001e b19013_001e"),
        (DOUBLE, " ".join(estimate_columns("b19001", 2, 17))),
    ),
    "county_list": _schema(
        (TEXT, "fips_code area_name"), (DOUBLE, "unemployment_rate_2011")
    ),
    "county_shapes": _schema((LONG, "feature_id"), (TEXT, "feature_json")),
    "credit_records": _schema(
        (LONG, "person_id"),
        (INT, "serious_dlqin2yrs"),
        (DOUBLE, "revolving_utilization age"),
        (INT, "times_30_59_days_late times_60_89_days_late times_90_days_late"),
        (DOUBLE, "debt_ratio monthly_income number_of_dependents"),
        (TEXT, "zipcode"),
    ),
    "funding_projects": _schema(
        (TEXT, "projectid teacher_acctid schoolid school_ncesid"),
        (DOUBLE, "school_latitude school_longitude"),
        (TEXT, "school_city school_state school_metro school_district school_county"),
        (TEXT, "school_charter school_magnet teacher_prefix"),
        (TEXT, "primary_focus_subject primary_focus_area"),
        (TEXT, "secondary_focus_subject secondary_focus_area"),
        (TEXT, "resource_type poverty_level grade_level"),
        (DOUBLE, "total_price students_reached"),
        (TEXT, "eligible_double_your_impact_match"),
        (TIMESTAMP, "date_posted datefullyfunded"),
    ),
}


def load(
    spark: SparkSession,
    data_dir: str,
    table: str,
    time_formats: Sequence[str] | None = None,
) -> DataFrame:
    """Read the first of ``TABLE.parquet``, ``TABLE.csv`` or ``TABLE.json`` that exists.

    The source may be a file or a directory. The declared schema is enforced, so codes remain
    strings, and a missing column raises immediately. JSON omits null fields, so a field counts as
    missing only if no record has it, and the directory's ``Layout`` may mark it optional. A
    malformed value or record fails the job. ``time_formats`` defaults to the layout's formats.
    """
    schema = SCHEMAS[table]
    base_path = f"{data_dir}/{table}"
    if exists(spark, f"{base_path}.parquet"):
        df = spark.read.parquet(f"{base_path}.parquet")
        require_columns(df, schema.names, f"{base_path}.parquet")
        df = df.select(*schema.names) if df.columns != schema.names else df
        # Schema reconciliation rebuilds every nested array row by row, so skip it when possible.
        return df if df.schema == schema else df.to(schema)
    layout = Layout.of(spark, data_dir)
    formats = layout.time_formats if time_formats is None else time_formats
    if exists(spark, path := f"{base_path}.csv"):
        return read_csv(
            spark, path, schema, line_breaks=layout.line_breaks, time_formats=formats
        )
    if exists(spark, path := f"{base_path}.json"):
        require_fields(spark, path, layout.required(schema.names))
        return read_json_lines(spark, path, schema, formats)
    raise FileNotFoundError(
        f"{data_dir} has no {table}.parquet, {table}.csv or {table}.json"
    )


def load_with_rejects(
    spark: SparkSession, data_dir: str, table: str
) -> tuple[DataFrame, DataFrame]:
    """Like ``load``, but return malformed JSON lines in a second DataFrame instead of failing."""
    base_path = f"{data_dir}/{table}"
    file_formats = [
        fmt for fmt in ("parquet", "csv", "json") if exists(spark, f"{base_path}.{fmt}")
    ]
    if file_formats != ["json"]:
        empty_rejects = spark.range(0).selectExpr(
            "'' source_file", "'' line", "'' problem"
        )
        return load(spark, data_dir, table), empty_rejects
    layout = Layout.of(spark, data_dir)
    schema = SCHEMAS[table]
    require_fields(spark, f"{base_path}.json", layout.required(schema.names))
    parsed_lines = materialize_parsed_lines(
        scan_json_lines(spark, f"{base_path}.json", schema, layout.time_formats)
    )
    return get_valid_records(parsed_lines), unreadable_lines(parsed_lines)
