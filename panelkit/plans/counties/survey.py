"""Election administration survey ETL: eight measures from 11 files in three naming conventions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from panelkit.functions.cleaning import (
    blank_to_null,
    cap,
    is_blank,
    negative_to_null,
    negative_to_zero,
    parse_number,
    zero_if_null,
)
from panelkit.functions.ratios import (
    safe_difference,
    safe_percent_change,
    safe_ratio,
    positive_log,
)
from panelkit.functions.text import first_characters, restore_leading_zero
from panelkit.operators.aggregates import group_mean
from panelkit.operators.columns import map_columns, alias_columns, suffix_columns
from panelkit.operators.filters import (
    exclude_unless_matching,
    exclude_values,
    keep_values,
)
from panelkit.operators.joins import join_many
from panelkit.operators.reshape import panel_to_wide, stacked, union_all
from panelkit.operators.running import forward_fill
from panelkit.plans.counties import ELECTIONS, PERIODS
from panelkit.sources.catalog import load
from panelkit.sources.delimited import CP1252, read_csv
from panelkit.sources.layout import DEFAULT_LAYOUT, Layout
from panelkit.storage import exists, materialize

MEASURES = (
    "registered_voters",
    "absentee_sent",
    "absentee_counted",
    "polling_locations",
    "poll_workers",
    "provisional_sent",
    "provisional_counted",
    "num_voters",
)
JURISDICTION_COLUMNS = ("fips_code", "jurisdiction", "state_abbr")


@dataclass(frozen=True)
class SurveyFile:
    """A survey file's source columns for its measures and for ``JURISDICTION_COLUMNS``."""

    name: str
    election_year: int
    cells: Mapping[str, str]
    place: Sequence[str] = JURISDICTION_COLUMNS


MANIFEST = (
    SurveyFile("2008_A", 2008, {"registered_voters": "a1"}),
    SurveyFile("2008_C", 2008, {"absentee_sent": "c1a", "absentee_counted": "c1b"}),
    SurveyFile("2008_D", 2008, {"polling_locations": "d2a", "poll_workers": "d3"}),
    SurveyFile(
        "2008_E", 2008, {"provisional_sent": "e1", "provisional_counted": "e2a"}
    ),
    SurveyFile("2008_F", 2008, {"num_voters": "f1a"}),
    SurveyFile("2012_A", 2012, {"registered_voters": "qa1a"}),
    SurveyFile("2012_C", 2012, {"absentee_sent": "qc1a", "absentee_counted": "qc1b"}),
    SurveyFile("2012_D", 2012, {"polling_locations": "qd2a", "poll_workers": "qd3a"}),
    SurveyFile(
        "2012_E", 2012, {"provisional_sent": "qe1a", "provisional_counted": "qe1b"}
    ),
    SurveyFile("2012_F", 2012, {"num_voters": "qf1a"}),
    SurveyFile(
        "2016_Z",
        2016,
        dict(zip(MEASURES, ("a1a", "c1a", "c1b", "d2a", "d3a", "e1a", "e1b", "f1a"))),
    ),
)

# Wisconsin's towns cannot be mapped to counties; Virginia lists cities alongside counties.
EXCLUDED_STATES = ("WI",)
STATE_WITH_CITIES = "VA"

# Ratio name -> (numerator, denominator, scale).
RATIOS = {
    "absentee_percent": ("absentee_counted", "absentee_sent", 100),
    "provisional_percent": ("provisional_counted", "provisional_sent", 100),
    "provisional_voters": ("provisional_sent", "num_voters", 100),
    "voters_polling_locs": ("num_voters", "polling_locations", 1),
    "workers_locs": ("poll_workers", "polling_locations", 1),
}

# Output column prefix for each measure that is compared between elections.
CHANGE_PREFIXES = {
    "polling_locations": "polling_loc",
    "poll_workers": "poll_worker",
    "num_voters": "num_voter",
}

# Going from one polling location to nine is +800%; the cap keeps such outliers from dominating.
LOCATION_GROWTH_CAP = 150.0


def read_survey_files(
    spark: SparkSession,
    input_dir: str,
    manifest: Sequence[SurveyFile] = MANIFEST,
    extra_fields: Sequence[StructField] = (),
) -> DataFrame:
    """Read and union the cp1252 files ``input_dir/NAME.csv``, keeping measures as raw strings.

    Reads only the jurisdiction, measure and ``extra_fields`` columns; raises if any is missing.
    """

    def read_file(file: SurveyFile) -> DataFrame:
        fields = [
            StructField(name, StringType())
            for name in (*file.place, *file.cells.values())
        ]
        df = read_csv(
            spark,
            f"{input_dir}/{file.name}.csv",
            StructType([*extra_fields, *fields]),
            CP1252,
        )
        names = [
            *(field.name for field in extra_fields),
            *JURISDICTION_COLUMNS,
            *file.cells,
        ]
        missing = {
            name: F.lit(None).cast("string")
            for name in MEASURES
            if name not in file.cells
        }
        return df.toDF(*names).withColumns(missing | {"source_file": F.lit(file.name)})

    columns = [
        *(field.name for field in extra_fields),
        "source_file",
        *JURISDICTION_COLUMNS,
        *MEASURES,
    ]
    return union_all(map(read_file, manifest)).select(*columns)


def harmonise(
    responses_df: DataFrame, manifest: Sequence[SurveyFile] = MANIFEST
) -> DataFrame:
    """Map the combined table's file-specific columns to one raw string column per measure."""

    def get_raw_value(measure: str) -> Column:
        return F.elt(
            "_file", *(file.cells.get(measure, F.lit(None)) for file in manifest)
        )

    df = _add_file_index(responses_df, manifest)
    return df.select(
        "source_file",
        *JURISDICTION_COLUMNS,
        *(get_raw_value(name).alias(name) for name in MEASURES),
    )


def load_lines(
    spark: SparkSession,
    data_dir: str,
    manifest: Sequence[SurveyFile] = MANIFEST,
    layout: Layout | None = None,
) -> DataFrame:
    """Load survey rows from ``survey_files/`` if it exists, otherwise from the combined table."""
    if not exists(spark, f"{data_dir}/survey_files"):
        return harmonise(load(spark, data_dir, "survey_responses"), manifest)
    headers = (layout or Layout.of(spark, data_dir)).survey_headers

    def resolve_headers(file: SurveyFile) -> SurveyFile:
        override = headers.get(file.name) or headers.get(str(file.election_year))
        return replace(file, place=override or file.place)

    return read_survey_files(
        spark, f"{data_dir}/survey_files", list(map(resolve_headers, manifest))
    )


def filter_county_lines(
    df: DataFrame,
    manifest: Sequence[SurveyFile] = MANIFEST,
    layout: Layout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Keep the rows that map to a county and add the county code as ``fips``."""
    df = _add_file_index(df, manifest).filter(blank_to_null("fips_code").isNotNull())
    df = exclude_values(df, "state_abbr", EXCLUDED_STATES)
    df = exclude_unless_matching(
        df, "state_abbr", STATE_WITH_CITIES, "jurisdiction", "COUNTY"
    )
    padded_code = restore_leading_zero("fips_code", layout.jurisdiction_code_width)
    return df.withColumn(
        "fips", first_characters(padded_code, layout.county_code_width)
    )


def yearly_totals(
    df: DataFrame,
    manifest: Sequence[SurveyFile] = MANIFEST,
    skip_negative_values: bool = False,
    layout: Layout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Sum each measure by county and election; ``files`` is a bitmask of the source files.

    Large negative values are sentinels for "not reported". By default a sentinel makes the county
    total negative, which is clamped to 0, since a partial total would look like a real decline.
    With ``skip_negative_values``, sentinels are ignored and the other jurisdictions are summed.
    """
    df = map_columns(filter_county_lines(df, manifest, layout), MEASURES, parse_number)
    if skip_negative_values:
        df = map_columns(df, MEASURES, negative_to_null)
    totals = {name: negative_to_zero(zero_if_null(F.sum(name))) for name in MEASURES}
    file_bitmask = F.bit_or(F.expr("shiftleft(1L, _file)")).alias("files")
    return df.groupBy("fips", _election_year(manifest)).agg(
        file_bitmask, *alias_columns(totals)
    )


def county_totals(
    df: DataFrame,
    manifest: Sequence[SurveyFile] = MANIFEST,
    skip_negative_values: bool = False,
    layout: Layout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Return ``yearly_totals`` for the counties present in every manifest file."""
    file_count = F.bit_count(F.bit_or("files").over(Window.partitionBy("fips")))
    return (
        yearly_totals(df, manifest, skip_negative_values, layout)
        .withColumn("files", file_count)
        .filter(F.col("files") == len(manifest))
        .drop("files")
    )


def add_ratio_columns(totals_df: DataFrame) -> DataFrame:
    """Add the ``RATIOS`` columns to ``county_totals``; an unreported denominator yields 0."""
    return totals_df.withColumns(
        {name: safe_ratio(*terms) for name, terms in RATIOS.items()}
    )


def election_change_columns(
    measure: str, period: str, growth_cap: float | None = LOCATION_GROWTH_CAP
) -> dict[str, Column]:
    """Build ``diff`` and ``pct_change`` from ``MEASURE_YEAR`` columns; 0 if either is unreported."""
    start_col, end_col = (f"{measure}_{year}" for year in PERIODS[period])
    pct_change = safe_percent_change(start_col, end_col)
    if measure == "polling_locations" and growth_cap is not None:
        pct_change = cap(pct_change, growth_cap)
    return {"diff": safe_difference(start_col, end_col), "pct_change": pct_change}


def pivot_survey(
    totals_df: DataFrame, growth_cap: float | None = LOCATION_GROWTH_CAP
) -> DataFrame:
    """Pivot to one row per county, with measures and ratios by election and changes by period."""
    measures = (*MEASURES, *RATIOS)
    changes = {
        f"{prefix}_{change_type}_{period}": change
        for measure, prefix in CHANGE_PREFIXES.items()
        for period in PERIODS
        for change_type, change in election_change_columns(
            measure, period, growth_cap
        ).items()
    }
    wide_df = panel_to_wide(
        add_ratio_columns(totals_df), ["fips"], "election_year", ELECTIONS, measures
    )
    return wide_df.withColumns(changes)


def audit_cells(df: DataFrame, manifest: Sequence[SurveyFile] = MANIFEST) -> DataFrame:
    """Count null, blank, non-numeric, negative and valid values by election, state and measure."""
    measure_indices = F.lit(
        [[MEASURES.index(name) + 1 for name in file.cells] for file in manifest]
    )
    long_df = (
        _add_file_index(df, manifest)
        .withColumn(
            "_measure", F.explode(F.element_at(measure_indices, F.col("_file")))
        )
        .select(
            _election_year(manifest),
            F.coalesce("state_abbr", F.lit("(none)")).alias("state_abbr"),
            F.elt("_measure", *map(F.lit, MEASURES)).alias("measure"),
            F.elt("_measure", *MEASURES).alias("cell"),
        )
    )
    raw_value = F.col("cell")
    parsed_value = F.col("number")
    return (
        long_df.withColumn("number", parse_number(raw_value))
        .groupBy("election_year", "state_abbr", "measure")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(raw_value.isNull()).alias("null_cells"),
            F.count_if(is_blank(raw_value)).alias("blank_cells"),
            F.count_if(parsed_value.isNull() & ~is_blank(raw_value)).alias(
                "text_cells"
            ),
            F.count_if(parsed_value < 0).alias("negative_cells"),
            F.count_if(parsed_value >= 0).alias("valid_cells"),
        )
    )


def survey_county_totals(
    spark: SparkSession,
    data_dir: str,
    manifest: Sequence[SurveyFile] = MANIFEST,
    layout: Layout | None = None,
) -> DataFrame:
    """Return cleaned totals of the eight survey measures by county and election."""
    layout = layout or Layout.of(spark, data_dir)
    return county_totals(
        load_lines(spark, data_dir, manifest, layout), manifest, layout=layout
    )


def state_density_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize voters per polling location by state, with one set of columns per election.

    A county is included in each year it reports both measures, even if missing from other files.
    A state with no qualifying county in a year has nulls for that year.
    """
    totals_df = yearly_totals(
        load_lines(spark, data_dir), layout=Layout.of(spark, data_dir)
    )
    voters = F.col("num_voters")
    locations = F.col("polling_locations")
    density_df = totals_df.filter((voters > 0) & (locations > 0)).withColumns(
        {"state_fips": first_characters("fips", 2), "mean_density": voters / locations}
    )
    group_cols = ["state_fips", "election_year"]
    means_df = group_mean(density_df, group_cols, ["mean_density"], size="counties")
    means_df = materialize(
        means_df.withColumn("log_density", positive_log("mean_density"))
    )
    stats = "counties", "mean_density", "log_density"

    def get_year_summary(year: int) -> DataFrame:
        year_df = keep_values(means_df, "election_year", [year])
        return suffix_columns(year_df, year, without=["state_fips"])

    wide_df = join_many(
        [get_year_summary(year) for year in ELECTIONS], ["state_fips"], "full"
    )
    return wide_df.select(
        "state_fips", *(f"{stat}_{year}" for stat in stats for year in ELECTIONS)
    )


def survey_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute county changes in polling locations, poll workers and voters between elections."""
    totals_df = survey_county_totals(spark, data_dir)
    wide_df = panel_to_wide(
        totals_df, ["fips"], "election_year", ELECTIONS, list(CHANGE_PREFIXES)
    )
    changes = (
        {"measure": measure, "period": period}
        | election_change_columns(measure, period)
        for measure in CHANGE_PREFIXES
        for period in PERIODS
    )
    return wide_df.select("fips", stacked(changes))


def survey_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ballot acceptance rates and voters/workers per location by county and election."""
    totals_df = survey_county_totals(spark, data_dir)
    return add_ratio_columns(totals_df).select("fips", "election_year", *RATIOS)


def survey_cell_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit raw values that are discarded or zero out totals, by election, state and measure."""
    return audit_cells(load_lines(spark, data_dir))


def survey_state_forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill null states within each file, recording the source line of each value."""
    state = F.col("state_abbr")
    df = load(spark, data_dir, "survey_responses").select(
        "line_id",
        "source_file",
        state.alias("state_filled"),
        F.when(state.isNotNull(), F.col("line_id")).alias("from_line_id"),
    )
    return forward_fill(
        df, ["state_filled", "from_line_id"], ["line_id"], by=["source_file"]
    )


def _add_file_index(df: DataFrame, manifest: Sequence[SurveyFile]) -> DataFrame:
    """Keep rows from manifest files and add the file's 1-based manifest index as ``_file``."""
    if len(manifest) > 63:
        raise ValueError("A manifest may list at most 63 files")
    file_names = [file.name for file in manifest]
    file_index = F.array_position(F.lit(file_names), F.col("source_file")).cast("int")
    return keep_values(df, "source_file", file_names).withColumn("_file", file_index)


def _election_year(manifest: Sequence[SurveyFile]) -> Column:
    years = F.lit([file.election_year for file in manifest])
    return F.element_at(years, F.col("_file")).alias("election_year")
