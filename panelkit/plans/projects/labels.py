"""Label funding projects and profile them before model training."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from panelkit.functions.dates import parse_timestamp, duration_exceeds_days
from panelkit.functions.text import flag_from_text
from panelkit.operators import profile
from panelkit.operators.columns import map_columns, numeric_columns
from panelkit.operators.filters import keep_values
from panelkit.operators.reshape import stacked
from panelkit.plans.projects import KEY, TARGET
from panelkit.sources.catalog import load
from panelkit.sources.delimited import read_csv
from panelkit.sources.layout import PUBLISHED_LAYOUT
from panelkit.sources.outputs import Outputs
from panelkit.storage import materialize

SLOW_AFTER_DAYS = 60

RAW_DATE_COLUMNS = {"date_posted": "posted_text", "datefullyfunded": "funded_text"}

NUMERIC_COLUMNS = ("total_price", "students_reached")
FLAG_COLUMNS = ("school_charter", "school_magnet", "eligible_double_your_impact_match")
CATEGORICAL_COLUMNS = (
    "school_metro",
    "primary_focus_subject",
    "primary_focus_area",
    "teacher_prefix",
    "poverty_level",
    "resource_type",
    "grade_level",
)


def label_projects(projects: DataFrame) -> DataFrame:
    """Add the ``target`` label (1 for slow funding) and encode ``FLAG_COLUMNS`` as 0/1."""
    return encode_flags(projects).withColumn(TARGET, _funded_slowly())


def encode_flags(projects: DataFrame) -> DataFrame:
    """Encode the string values in ``FLAG_COLUMNS`` as 0/1."""
    return map_columns(projects, FLAG_COLUMNS, flag_from_text)


def build_modelling_table(projects: DataFrame) -> DataFrame:
    """Label the projects and select only the modelling columns."""
    labelled = label_projects(projects)
    return labelled.select(
        KEY,
        "date_posted",
        *CATEGORICAL_COLUMNS,
        *NUMERIC_COLUMNS,
        *FLAG_COLUMNS,
        TARGET
    )


def ingest_dates(
    spark: SparkSession,
    path: str,
    time_formats: Sequence[str] = PUBLISHED_LAYOUT.time_formats,
    output_dir: str | None = None,
) -> DataFrame:
    """Read and label projects from CSV, keeping the raw and parsed values of both dates.

    A value that is not a valid timestamp in ISO format or one of ``time_formats`` parses to null
    and sets ``bad_date``. The row is retained and the value is reported in ``unreadable_dates``.
    """
    raw_schema = StructType(
        [StructField(name, StringType()) for name in (KEY, *RAW_DATE_COLUMNS)]
    )
    raw_df = (
        read_csv(spark, path, raw_schema)
        .withColumnsRenamed(RAW_DATE_COLUMNS)
        .fillna({KEY: ""})
    )
    parsed_dates = {
        name: parse_timestamp(raw_col, *time_formats)
        for name, raw_col in RAW_DATE_COLUMNS.items()
    }
    projects = materialize(raw_df.withColumns(parsed_dates))

    invalid_dates = {
        name: F.when(F.isnull(name), F.col(raw_col))
        for name, raw_col in RAW_DATE_COLUMNS.items()
    }
    unpivoted = stacked(
        {"column_name": name, "text": raw_value}
        for name, raw_value in invalid_dates.items()
    )
    Outputs(spark, output_dir).write(
        "unreadable_dates", projects.select(KEY, unpivoted).dropna()
    )
    return projects.withColumns(
        {
            "bad_date": F.coalesce(*invalid_dates.values()).isNotNull(),
            TARGET: _funded_slowly(),
        }
    )


def project_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the projects and return their labels and modelling columns."""
    return build_modelling_table(load(spark, data_dir, "funding_projects"))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each column of the raw projects table."""
    return profile.null_counts(load(spark, data_dir, "funding_projects"))


def missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which columns of the raw projects table are null together."""
    return profile.missing_patterns(load(spark, data_dir, "funding_projects"))


def project_profile_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report null counts, summary statistics and target correlation for each numeric column."""
    return profile_projects(project_labels(spark, data_dir), Outputs(spark, output_dir))


def profile_projects(projects: DataFrame, outputs: Outputs) -> DataFrame:
    """Profile the labelled projects, returning one row per numeric column.

    Writes the null counts of all columns, the full correlation matrix and the histograms.
    """
    numeric_cols = numeric_columns(projects)
    correlations = materialize(profile.correlation_matrix(projects, numeric_cols))
    outputs.write_all(
        {
            "null_counts": profile.null_counts(projects),
            "correlations": correlations,
            "histograms": profile.histograms(projects, numeric_cols),
        }
    )
    target_correlations = keep_values(correlations, "column_b", [TARGET]).select(
        F.col("column_a").alias("column_name"), F.col("r").alias("target_r")
    )
    return profile.describe(projects, numeric_cols).join(
        target_correlations, "column_name"
    )


def _funded_slowly() -> Column:
    return duration_exceeds_days("date_posted", "datefullyfunded", SLOW_AFTER_DAYS)
