"""County demographics from coded census extracts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.functions.ratios import percent
from panelkit.functions.text import compose_key
from panelkit.operators.joins import natural_join
from panelkit.operators.panel import (
    add_differences,
    add_relative_changes,
    balance_panel,
)
from panelkit.operators.quantiles import quantile_breaks
from panelkit.operators.ranking import sample_rows
from panelkit.operators.reshape import band_shares, melt, panel_to_wide, row_shares
from panelkit.session import run_concurrently
from panelkit.sources.catalog import load
from panelkit.sources.coded import estimate_columns
from panelkit.sources.outputs import Outputs
from panelkit.storage import materialize

VINTAGES = (2010, 2012, 2016)

# Descriptive column names for the census variable codes.
RACES = (
    "white_alone",
    "black_alone",
    "native_alone",
    "asian_alone",
    "pacific_alone",
    "other_alone",
    "two_or_more",
)
LABELS = {
    "b01001_002e": "male",
    "b01001_026e": "female",
    "b01001i_001e": "hispanic",
    "b01002_001e": "median_age",
    **dict(zip(estimate_columns("b02001", 2, 8), RACES)),
    "b19013_001e": "median_income",
}
MALE_AGE_BANDS = estimate_columns("b01001", 3, 25)
FEMALE_AGE_BANDS = estimate_columns("b01001", 27, 49)
INCOME_CELLS = estimate_columns("b19001", 2, 17)
INCOME_BANDS = (
    "under10k",
    "10k_14999",
    "15k_19999",
    "20k_24999",
    "25k_29999",
    "30k_34999",
    "35k_39999",
    "40k_44999",
    "45k_49999",
    "50k_59999",
    "60k_74999",
    "75k_99999",
    "100k_124999",
    "125k_149999",
    "150k_199999",
    "200kover",
)

SEXES = ("male", "female")
MEASURES = ("median_age", *RACES, "hispanic", "median_income", *SEXES, "total_popn")


def label_cells(census: DataFrame) -> DataFrame:
    """Add the county key ``fips`` and rename coded columns using ``LABELS``."""
    keyed = census.withColumn("fips", compose_key("state_fips", "county_fips"))
    return keyed.withColumnsRenamed(LABELS)


def compute_demographics(census: DataFrame) -> DataFrame:
    """Compute ``MEASURES`` per county and vintage, converting counts to percentages.

    Total population is the sum of the race counts. Hispanic origin overlaps the race categories,
    so it is expressed as a share of that total but is not added to it.
    """
    shares = row_shares(
        row_shares(label_cells(census), RACES, "total_popn"), SEXES, "_both_sexes"
    )
    shares = shares.withColumn("hispanic", percent("hispanic", "total_popn"))
    return shares.select("fips", "vintage", "state_fips", "geo_name", *MEASURES)


def balance_vintages(demographics: DataFrame) -> DataFrame:
    """Keep counties present in every vintage, using each county's earliest name."""
    earliest_name = F.min_by("geo_name", "vintage").over(Window.partitionBy("fips"))
    return balance_panel(demographics, ["fips"], "vintage", VINTAGES).withColumn(
        "geo_name", earliest_name
    )


def wide_demographics(balanced: DataFrame) -> DataFrame:
    """Pivot ``balance_vintages`` output to one row per county, suffixing measures by vintage."""
    id_columns = ["fips", "state_fips", "geo_name"]
    return panel_to_wide(balanced, id_columns, "vintage", VINTAGES, MEASURES)


def load_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load demographics for counties present in every vintage."""
    return balance_vintages(
        compute_demographics(load(spark, data_dir, "county_census"))
    )


def county_demographics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute 13 demographic measures per county and vintage, for counties in all three vintages.

    Writes all counties partitioned by vintage, plus a wide table of those present in every vintage.
    """
    demographics = materialize(
        compute_demographics(load(spark, data_dir, "county_census"))
    )
    balanced = balance_vintages(demographics)
    outputs = Outputs(spark, output_dir)
    writes = (
        partial(outputs.write, "demographics_by_vintage", demographics, ["vintage"]),
        partial(outputs.write, "demographics_wide", wide_demographics(balanced)),
    )
    run_concurrently(spark, writes)
    return balanced


def county_quantile_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six quintile boundaries across counties, per vintage and demographic measure."""
    counties = materialize(load_demographics(spark, data_dir))
    breaks = quantile_breaks(counties, MEASURES, classes=5, by=["vintage"])
    return breaks.select(
        "*", F.posexplode("breaks").alias("edge", "break_value")
    ).select(
        "vintage",
        F.col("column_name").alias("measure"),
        (F.col("edge") * 20).alias("pct"),
        "break_value",
    )


def age_band_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute county population shares for 23 age bands, youngest first, with sexes combined."""
    band_counts = (
        F.col(male) + F.col(female)
        for male, female in zip(MALE_AGE_BANDS, FEMALE_AGE_BANDS)
    )
    census = label_cells(load(spark, data_dir, "county_census"))
    shares = band_shares(census, ["fips", "vintage"], dict(enumerate(band_counts)))
    renames = {"band": "band_no", "amount": "people", "total": "county_total"}
    return shares.withColumnsRenamed(renames)


def income_band_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute county household counts and shares for 16 labelled income bands."""
    census = label_cells(load(spark, data_dir, "county_census"))
    shares = band_shares(
        census, ["fips", "vintage"], dict(zip(INCOME_BANDS, INCOME_CELLS))
    )
    return shares.withColumnsRenamed({"amount": "households", "total": "county_total"})


def census_vintage_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute changes in age, income and Hispanic population from each county's prior vintage."""
    census = label_cells(load(spark, data_dir, "county_census"))
    measures = ["median_age", "median_income", "hispanic"]
    series = melt(census, ["fips", "vintage"], measures, "measure", "value")
    for add_changes in (add_differences, add_relative_changes):
        series = add_changes(series, ["fips", "measure"], "vintage", ["value"])
    renames = {
        "value": "measure_value",
        "value_diff": "diff",
        "value_pct_change": "pct_change",
    }
    return series.withColumnsRenamed(renames)


def spot_check_sample(
    spark: SparkSession, data_dir: str, counties: int = 7, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample of counties per vintage for manual spot checks."""
    census = label_cells(load(spark, data_dir, "county_census"))
    county_keys = ["state_fips", "county_fips"]
    sample = sample_rows(census, county_keys, counties, seed, by=["vintage"])
    return sample.select(
        "vintage", "draw_no", *county_keys, "geo_name", "median_age", "median_income"
    )


def census_natural_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each block group's median income to its county's median income for every vintage."""
    income = F.col("b19013_001e")
    county_keys = ["state_fips", "county_fips"]
    block_groups = load(spark, data_dir, "block_group_census")
    counties = load(spark, data_dir, "county_census")
    joined = natural_join(
        block_groups.select(
            *county_keys, "tract", "block_group", income.alias("block_income")
        ),
        counties.select(*county_keys, "vintage", income.alias("county_income")),
    )
    return joined.select(
        *county_keys, "tract", "block_group", "vintage", "block_income", "county_income"
    )
