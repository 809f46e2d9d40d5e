"""Audit of county coverage by source and reasons for exclusion from the study."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.operators.filters import keep_values
from panelkit.operators.joins import join_many
from panelkit.plans.counties import ELECTIONS, PERIODS, census, regions, returns, survey
from panelkit.plans.counties.analysis import CHANGE_PREDICTORS
from panelkit.plans.counties.master import build_master
from panelkit.plans.counties.shapes import counties_with_shape, load_shapes
from panelkit.sources.catalog import load
from panelkit.sources.layout import Layout
from panelkit.storage import materialize


def county_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report source coverage and any model exclusion reason for each county code in any source.

    Each source is reduced to one row per county before the full outer joins to avoid key skew.
    """
    layout = Layout.of(spark, data_dir)
    shares = materialize(returns.load_vote_shares(spark, data_dir))
    survey_lines = survey.load_lines(spark, data_dir)
    demographics = census.compute_demographics(load(spark, data_dir, "county_census"))
    master = build_master(
        shares,
        survey.county_totals(survey_lines, layout=layout),
        census.balance_vintages(demographics),
        regions.load_regions(spark, data_dir),
    )

    def count_distinct(df: DataFrame, column: str, alias: str) -> DataFrame:
        return df.groupBy("fips").agg(F.size(F.collect_set(column)).alias(alias))

    change_columns = [f"polling_loc_pct_change_{period}" for period in PERIODS]
    sources = [
        load(spark, data_dir, "county_list").selectExpr(
            "fips_code fips", "true in_list"
        ),
        counties_with_shape(load_shapes(spark, data_dir), layout).filter("has_shape"),
        count_distinct(shares, "election_year", "elections"),
        count_distinct(
            keep_values(demographics, "vintage", census.VINTAGES), "vintage", "vintages"
        ),
        count_distinct(
            survey.filter_county_lines(survey_lines, layout=layout),
            "source_file",
            "survey_files",
        ),
        master.select("fips", "clean_region", *change_columns, *CHANGE_PREDICTORS),
    ]
    defaults = dict(
        in_list=False, has_shape=False, elections=0, vintages=0, survey_files=0
    )
    outcome = (
        F.when(F.col("elections") == 0, "no_returns")
        .when(F.col("survey_files") < len(survey.MANIFEST), "survey_incomplete")
        .when(F.array_contains(F.array(*change_columns), 0.0), "no_change")
        .when(F.col("vintages") < len(census.VINTAGES), "census_incomplete")
        .when(F.col("clean_region").isNull(), "no_region")
        .when(F.col("elections") < len(ELECTIONS), "returns_incomplete")
        .when(F.greatest(*map(F.isnull, CHANGE_PREDICTORS)), "null_predictor")
        .otherwise("modelled")
    )
    counties = join_many(sources, ["fips"], "full").fillna(defaults)
    return counties.select("fips", *defaults, outcome.alias("outcome"))
