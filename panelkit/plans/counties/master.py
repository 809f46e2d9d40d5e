"""Wide county master table that feeds the analyses, maps and panel."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions.cleaning import zero_if_null
from panelkit.functions.text import indicator
from panelkit.operators.aggregates import argmax_sort_key
from panelkit.operators.columns import column_names, map_columns, alias_columns
from panelkit.operators.filters import exclude_zeros
from panelkit.operators.joins import join_many, lookup_join
from panelkit.plans.counties import ELECTIONS, PERIODS, census, regions, returns, survey
from panelkit.sources.outputs import Outputs


def build_master(
    shares: DataFrame,
    survey_totals: DataFrame,
    demographics: DataFrame,
    states: DataFrame,
    growth_cap: float | None = survey.LOCATION_GROWTH_CAP,
) -> DataFrame:
    """Join all sources into one row per county that has a winner in at least one election.

    Each source is reduced to one row per county before joining to avoid key skew. Missing survey
    values are filled with 0, the survey's code for "not reported". Demographics, region and
    division are null for counties missing from any census vintage. Vote percentages are null for
    counties missing from any election.
    """
    survey_wide = survey.pivot_survey(survey_totals, growth_cap)
    census_wide = lookup_join(
        census.wide_demographics(demographics), _places(states), ["state_fips"]
    )
    master = join_many(
        [_election_results(shares), survey_wide, census_wide], ["fips"], "left"
    )
    master = master.select(*column_names(master, without=["_votes"]), "_votes.*")
    return map_columns(
        master, column_names(survey_wide, without=["fips"]), zero_if_null
    )


def filter_reporting_counties(master: DataFrame) -> DataFrame:
    """Keep counties with a nonzero change in polling locations in every period.

    Unreported counts appear as zero change, so counties with a true zero change are also dropped.
    """
    return exclude_zeros(
        master, [f"polling_loc_pct_change_{period}" for period in PERIODS]
    )


def county_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one row per county with winners, survey data, demographics, region and vote shares."""
    return build_master(
        returns.load_vote_shares(spark, data_dir),
        survey.survey_county_totals(spark, data_dir),
        census.load_demographics(spark, data_dir),
        regions.load_regions(spark, data_dir),
    )


def county_regression_sample(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select the regression and correlation sample, and write it alongside the master table."""
    outputs = Outputs(spark, output_dir)
    sample = filter_reporting_counties(
        outputs.deliver("county_master", county_master(spark, data_dir))
    )
    outputs.write("county_regression_sample", sample)
    return sample


def _places(states: DataFrame) -> DataFrame:
    """Return the region and division per state code, keeping the first row for duplicate states."""
    levels = {level: F.min_by(level, "seq") for level in regions.HEADER_WORDS}
    return states.groupBy("state_fips").agg(*alias_columns(levels))


def _election_results(shares: DataFrame) -> DataFrame:
    """Compute county winners and party percentages (``_votes``), summed across name spellings."""
    year_filters = {year: F.col("election_year") == year for year in ELECTIONS}
    sort_key = argmax_sort_key("vote_share", returns.TIE_BREAK)

    def vote_percentage(party: str, year: int) -> Column:
        return 100 * F.sum(
            F.when(year_filters[year] & (F.col("party") == party), F.col("vote_share"))
        )

    winners = {
        f"party_{year}": F.min(F.when(year_filters[year], sort_key))["party"]
        for year in ELECTIONS
    }
    percentages = {
        f"{p}_{year}": vote_percentage(p, year)
        for year in ELECTIONS
        for p in returns.PARTIES
    }
    in_all_elections = F.least(*map(F.bool_or, year_filters.values()))
    votes = F.when(in_all_elections, F.struct(*alias_columns(percentages))).alias(
        "_votes"
    )
    flags = {
        f"voted_republican_{y}": indicator(f"party_{y}", "republican")
        for y in ELECTIONS
    }
    return shares.groupBy("fips").agg(*alias_columns(winners), votes).withColumns(flags)
