"""Compute vote shares and winners from raw county election returns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions.ratios import ratio
from panelkit.functions.text import normalize_numeric_code
from panelkit.operators.aggregates import group_sum, group_argmax
from panelkit.operators.filters import drop_missing, exclude_values, keep_values
from panelkit.operators.reshape import pivot_mean
from panelkit.plans.counties import ELECTIONS
from panelkit.sources.catalog import load
from panelkit.sources.layout import DEFAULT_LAYOUT, Layout
from panelkit.sources.outputs import Outputs

PARTIES = ("democrat", "independent", "republican")
TIE_BREAK = ("county_name", "party")

# Placeholder county names that the returns use for votes not assigned to any county.
NON_COUNTY_NAMES = (
    "Statewide writein",
    "Maine UOCAVA",
    "District 99",
    "Federal Precinct",
)


def vote_shares(
    returns_df: DataFrame,
    elections: Sequence[int] = ELECTIONS,
    layout: Layout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Aggregate votes and vote share by county, county name spelling, election and party.

    Minor candidates count as independents, and incomplete rows are dropped. Shares are computed per
    row and then summed, because each row repeats its county's total.
    """
    df = keep_values(returns_df, "election_year", elections).drop("data_version")
    df = exclude_values(df, "county_name", NON_COUNTY_NAMES).withColumns(
        {
            "fips": normalize_numeric_code("fips", layout.county_code_width),
            "party": F.coalesce("party", F.lit("independent")),
        }
    )
    df = drop_missing(df).withColumn(
        "vote_share", ratio("candidatevotes", "totalvotes")
    )
    keys = ["fips", "county_name", "election_year", "party"]
    return group_sum(df, keys, ["candidatevotes", "totalvotes", "vote_share"])


def select_winners(shares_df: DataFrame) -> DataFrame:
    """Select the party of the highest-share ``vote_shares`` row for each county and election."""
    winners_df = group_argmax(
        shares_df, ["fips", "election_year"], "vote_share", TIE_BREAK
    )
    return winners_df.drop("county_name")


def share_breakdown(shares_df: DataFrame) -> DataFrame:
    """Pivot the ``vote_shares`` output to one column per party in ``PARTIES``."""
    keys = ["election_year", "fips", "county_name"]
    return pivot_mean(shares_df, keys, "party", PARTIES, "vote_share")


def load_vote_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the county returns in ``data_dir`` and compute their ``vote_shares``."""
    return vote_shares(
        load(spark, data_dir, "county_returns"), layout=Layout.of(spark, data_dir)
    )


def returns_vote_shares(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return cleaned votes and vote shares per county, election and party.

    The output is written both unpartitioned and partitioned by election year.
    """
    outputs = Outputs(spark, output_dir)
    shares_df = outputs.deliver("vote_shares", load_vote_shares(spark, data_dir))
    outputs.write("vote_shares_by_election", shares_df, ["election_year"])
    return shares_df


def county_winners(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the winning party for each county and election."""
    return Outputs(spark, output_dir).deliver(
        "winners", select_winners(load_vote_shares(spark, data_dir))
    )


def party_share_breakdown(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pivot vote shares to one column per party and write them partitioned by election year."""
    breakdown_df = share_breakdown(load_vote_shares(spark, data_dir))
    return Outputs(spark, output_dir).deliver(
        "party_shares", breakdown_df, ["election_year"]
    )
