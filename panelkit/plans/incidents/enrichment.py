"""Spatially join incidents to census block groups and enrich them with demographics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions.cleaning import negative_to_null
from panelkit.functions.ratios import percent
from panelkit.functions.text import compose_key
from panelkit.operators.aggregates import conditional_distribution, group_sum
from panelkit.operators.columns import map_columns, alias_columns
from panelkit.operators.filters import drop_missing
from panelkit.operators.quantiles import column_quantiles, estimate_quantiles
from panelkit.operators.reshape import stacked
from panelkit.operators.spatial import ShapeIndex
from panelkit.plans.incidents.feed import (
    add_coordinates,
    filter_date_range,
    load_reports,
)
from panelkit.session import ensure_min_parallelism
from panelkit.sources.catalog import load
from panelkit.sources.outputs import Outputs
from panelkit.storage import materialize

# Census variable code for each block group measure.
CENSUS_VARIABLES = {
    "total_population": "b01003_001e",
    "white_alone": "b02001_002e",
    "black_alone": "b02001_003e",
    "asian_alone": "b02001_005e",
    "hispanic_latino": "b03003_003e",
    "median_household_income": "b19013_001e",
    "avg_household_size_owner": "b25010_002e",
    "avg_household_size_renter": "b25010_003e",
}
MEASURES = tuple(CENSUS_VARIABLES)
RESIDENT_GROUPS = ("white_alone", "black_alone", "asian_alone", "hispanic_latino")

COORDINATE_COLUMNS = ("longitude", "latitude")

# Default offense filters for the demographic summaries.
DESCRIPTION_PATTERNS = ("BATTERY", "HOMICIDE")
PRIMARY_TYPES = ("SEX OFFENSE", "DECEPTIVE PRACTICE")


def get_block_group_boundaries(shapes_df: DataFrame) -> DataFrame:
    """Return each block group's composite key ``bgid`` and polygon ``rings``."""
    bgid = compose_key("statefp", "countyfp", "tractce", "blkgrpce")
    return ensure_min_parallelism(shapes_df).select(bgid.alias("bgid"), "rings")


def block_group_demographics(census_df: DataFrame) -> DataFrame:
    """Return the ``MEASURES`` of each block group that has a population estimate.

    Negative "not available" sentinels become null, and resident counts become percentages.
    """
    bgid = compose_key("state_fips", "county_fips", "tract", "block_group")
    cleaned_cols = {
        name: negative_to_null(variable) for name, variable in CENSUS_VARIABLES.items()
    }
    valid_df = drop_missing(census_df, [CENSUS_VARIABLES["total_population"]])
    return map_columns(
        valid_df.select(bgid.alias("bgid"), *alias_columns(cleaned_cols)),
        RESIDENT_GROUPS,
        lambda resident_count: percent(resident_count, "total_population", decimals=2),
    )


class BlockGroups:
    """Spatial index of block groups, pre-joined to demographics so incidents need only one join."""

    def __init__(self, shapes_df: DataFrame, census_df: DataFrame):
        demographics_df = block_group_demographics(census_df).withColumn(
            "described", F.lit(True)
        )
        self._index = ShapeIndex(
            get_block_group_boundaries(shapes_df).join(demographics_df, "bgid", "left")
        )

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "BlockGroups":
        """Build the index from the shape and census tables in ``data_dir``."""
        shapes_df = load(spark, data_dir, "block_group_shapes")
        return cls(shapes_df, load(spark, data_dir, "block_group_census"))

    def place(self, reports_df: DataFrame) -> DataFrame:
        """Add ``block_groups``: all block groups containing a report's point, with demographics."""
        return self._index.match(
            ensure_min_parallelism(reports_df), *COORDINATE_COLUMNS, "block_groups"
        )

    def enrich(self, reports_df: DataFrame) -> DataFrame:
        """Spatially join reports to block groups, then apply ``enrich_reports``."""
        return enrich_reports(self.place(reports_df))


def enrich_reports(joined_df: DataFrame) -> DataFrame:
    """Replace each joined report's coordinates with its block group's ``bgid`` and ``MEASURES``.

    A report on a boundary yields one row per matching block group; unmatched reports are dropped.
    """
    exploded_df = joined_df.select(
        *joined_df.drop(*COORDINATE_COLUMNS, "block_groups").columns,
        F.inline(_block_groups_with_demographics()),
    )
    return exploded_df.drop("described")


def audit_enrichment_losses(joined_df: DataFrame) -> DataFrame:
    """Count input reports and output rows by ``community`` and enrichment ``outcome``."""
    outcome = (
        F.when(F.col("longitude").isNull(), "no_point")
        .when(F.size("block_groups") == 0, "no_shape")
        .when(F.size(_block_groups_with_demographics()) == 0, "no_demographics")
        .otherwise("enriched")
    )
    community = F.coalesce("community", F.lit("(none)"))
    return joined_df.groupBy(
        community.alias("community"), outcome.alias("outcome")
    ).agg(
        F.count("*").alias("incident_rows"),
        F.sum(F.size(_block_groups_with_demographics())).alias("output_rows"),
    )


def compute_offense_shares(enriched_df: DataFrame) -> DataFrame:
    """Compute the share and rank of each offense type within each block group."""
    shares_df = conditional_distribution(
        enriched_df, ["bgid"], "primary_type", "incident_rows"
    )
    return shares_df.withColumnRenamed("category_rank", "type_rank")


def compute_demographic_medians(
    enriched_df: DataFrame,
    description_patterns: tuple[str, ...] = DESCRIPTION_PATTERNS,
    primary_types: tuple[str, ...] = PRIMARY_TYPES,
) -> DataFrame:
    """Compute the exact median of each measure across incidents, by ``selection`` and year.

    Each selection filters incidents by one description pattern or one primary type.
    """
    selections = [
        *(
            {"selection": p, "chosen": F.col("description").rlike(p)}
            for p in description_patterns
        ),
        *(
            {"selection": t, "chosen": F.col("primary_type") == t}
            for t in primary_types
        ),
    ]
    group_cols = ["selection", "incident_year"]
    # Incidents in a block group have identical measures, so pre-aggregate them into weighted rows.
    weighted_df = materialize(
        enriched_df.select("*", stacked(selections))
        .filter("chosen")
        .groupBy(*group_cols, *MEASURES)
        .count()
    )
    medians_df = column_quantiles(
        weighted_df, MEASURES, {"median_value": 0.5}, group_cols, weight="count"
    )
    return medians_df.select(
        *group_cols, F.col("column_name").alias("measure"), "median_value"
    )


def block_group_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled, cleaned demographics for each block group with a population estimate."""
    return block_group_demographics(load(spark, data_dir, "block_group_census"))


def point_in_polygon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join incidents that have coordinates to all block groups containing or touching them."""
    geocoded_df = drop_missing(
        add_coordinates(load(spark, data_dir, "incidents")), ["longitude"]
    )
    index = ShapeIndex(
        get_block_group_boundaries(load(spark, data_dir, "block_group_shapes"))
    )
    points_df = geocoded_df.select("incident_id", "updated_on", *COORDINATE_COLUMNS)
    return index.locate(
        ensure_min_parallelism(points_df), *COORDINATE_COLUMNS, keep_outside=True
    )


def incident_enrichment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich each incident with the demographics of its block group.

    Writes the number of reports retained and the number dropped for each reason.
    """
    joined_df = materialize(
        BlockGroups.load(spark, data_dir).place(load_reports(spark, data_dir))
    )
    outcomes_df = group_sum(
        audit_enrichment_losses(joined_df),
        ["outcome"],
        ["incident_rows", "output_rows"],
    )
    Outputs(spark, output_dir).write("enrichment_outcomes", outcomes_df)
    return enrich_reports(joined_df)


def enrichment_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the incidents retained or dropped during enrichment, by community and reason."""
    return audit_enrichment_losses(
        BlockGroups.load(spark, data_dir).place(load_reports(spark, data_dir))
    )


def offense_demographic_medians(
    spark: SparkSession,
    data_dir: str,
    description_patterns: tuple[str, ...] = DESCRIPTION_PATTERNS,
    primary_types: tuple[str, ...] = PRIMARY_TYPES,
) -> DataFrame:
    """Compute median block group demographics for the selected offenses, by year."""
    return compute_demographic_medians(
        _load_enriched_incidents(spark, data_dir), description_patterns, primary_types
    )


def offense_mix_by_block_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of offense types within each block group."""
    return compute_offense_shares(_load_enriched_incidents(spark, data_dir))


def approx_offense_medians(
    spark: SparkSession, data_dir: str, rank_error: float = 0.01
) -> DataFrame:
    """Estimate median demographics by offense type, community and year in a single pass."""
    group_cols = ["primary_type", "community", "incident_year"]
    reports_df = drop_missing(
        filter_date_range(load_reports(spark, data_dir)), group_cols
    )
    enriched_df = BlockGroups.load(spark, data_dir).enrich(reports_df)
    return estimate_quantiles(
        enriched_df, MEASURES, [0.5], rank_error, group_cols
    ).select(
        *group_cols,
        F.col("column_name").alias("measure"),
        "n",
        F.col("estimates")[0].alias("median_estimate"),
    )


def _block_groups_with_demographics() -> Column:
    return F.filter("block_groups", lambda block_group: block_group["described"])


def _load_enriched_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and enrich incidents from the study years, skipping the community name join."""
    incidents_df = add_coordinates(
        filter_date_range(load(spark, data_dir, "incidents"))
    )
    reports_df = incidents_df.select(
        "incident_year", "primary_type", "description", *COORDINATE_COLUMNS
    )
    return BlockGroups.load(spark, data_dir).enrich(reports_df)
