"""Regional summaries, correlations and regressions on the county tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions.ratios import positive_log
from panelkit.functions.text import first_characters, last_characters
from panelkit.models.absorbed import fit_absorbed
from panelkit.models.diagnostics import diagnose_ols
from panelkit.models.regression import TERM_STATISTICS, fit_ols
from panelkit.operators.aggregates import group_mean, group_sum
from panelkit.operators.filters import drop_missing
from panelkit.operators.profile import correlation_matrix
from panelkit.operators.reshape import melt, stacked, union_all, append_null_row
from panelkit.plans.counties import CONSECUTIVE_PERIODS, ELECTIONS, census, survey
from panelkit.plans.counties.master import county_master, filter_reporting_counties
from panelkit.plans.counties.panel import load_panel
from panelkit.sources.outputs import Outputs
from panelkit.storage import materialize

GEOGRAPHY = ("geo_level", "geo_name")

CHANGE_PREDICTORS = (
    "black_alone_2016",
    "hispanic_2016",
    "median_income_2016",
    "republican_2012",
)
LOCATION_PREDICTORS = (
    "black_alone",
    "hispanic",
    "asian_alone",
    "median_income",
    "democrat",
)
PANEL_MODELS = {
    "base": LOCATION_PREDICTORS,
    "with_population": (*LOCATION_PREDICTORS, "total_popn"),
}

CORRELATION_COLUMNS = (
    "polling_loc_pct_change_08_12",
    "poll_worker_pct_change_08_12",
    *(f"{name}_2008" for name in ("polling_locations", "poll_workers", *survey.RATIOS)),
    *(f"{name}_2010" for name in (*census.RACES, "hispanic", "median_income")),
    "republican_2008",
)

_FIT_COLUMNS = ("n", "r_squared", "adj_r_squared", "f_statistic")
_FULL_REPORT_COLUMNS = ("term", *TERM_STATISTICS, *_FIT_COLUMNS, "aic", "bic")
_SHORT_REPORT_COLUMNS = (
    "term",
    "coefficient",
    "std_error",
    "p_value",
    "stars",
    *_FIT_COLUMNS,
    "residual_se",
)


def density_trend(master: DataFrame) -> DataFrame:
    """Compute the unweighted county mean of voters per polling location, and its logarithm."""
    density_columns = [f"voters_polling_locs_{year}" for year in ELECTIONS]
    means = group_mean(
        _explode_geo_levels(master), GEOGRAPHY, density_columns, size="counties"
    )
    return melt(
        means, [*GEOGRAPHY, "counties"], density_columns, value="mean_density"
    ).select(
        *GEOGRAPHY,
        last_characters("column_name", 4).cast("int").alias("election_year"),
        "counties",
        "mean_density",
        positive_log("mean_density").alias("log_density"),
    )


def location_change(master: DataFrame) -> DataFrame:
    """Compute the net change in polling locations between consecutive elections."""
    changes = master.withColumnsRenamed(
        {f"polling_loc_diff_{p}": p for p in CONSECUTIVE_PERIODS}
    )
    totals = group_sum(_explode_geo_levels(changes), GEOGRAPHY, CONSECUTIVE_PERIODS)
    return melt(totals, GEOGRAPHY, CONSECUTIVE_PERIODS, "period", "location_change")


def national_fits(master: DataFrame) -> DataFrame:
    """Fit one OLS model of polling location change per period, with region fixed effects."""
    responses = {
        period: f"polling_loc_pct_change_{period}" for period in CONSECUTIVE_PERIODS
    }
    counties = materialize(
        filter_reporting_counties(master).select(
            *responses.values(), *CHANGE_PREDICTORS, "clean_region"
        )
    )
    return union_all(
        fit_ols(counties, response, CHANGE_PREDICTORS, factors=["clean_region"]).select(
            F.lit(period).alias("period"), *_FULL_REPORT_COLUMNS
        )
        for period, response in responses.items()
    )


def regional_fits(master: DataFrame) -> DataFrame:
    """Fit one OLS model of the 2012-2016 polling location change per region."""
    counties = drop_missing(filter_reporting_counties(master), ["clean_region"])
    fits = fit_ols(
        counties, "polling_loc_pct_change_12_16", CHANGE_PREDICTORS, by=["clean_region"]
    )
    return fits.select("clean_region", *_FULL_REPORT_COLUMNS)


def diagnose_fits(master: DataFrame) -> DataFrame:
    """Compute diagnostics for ``national_fits`` and ``regional_fits`` in shared passes.

    The region factor has a single level in each regional model, so it adds no term there.
    """
    region = F.col("clean_region")
    change_column = "polling_loc_pct_change_{}".format
    fit_specs = [
        {"fit_scope": "national", "fit_name": period, "y": F.col(change_column(period))}
        for period in CONSECUTIVE_PERIODS
    ]
    fit_specs.append(
        {
            "fit_scope": "regional",
            "fit_name": region,
            "y": F.col(change_column("12_16")),
        }
    )
    counties = append_null_row(filter_reporting_counties(master))
    observations = counties.select(
        "fips", region, *CHANGE_PREDICTORS, stacked(fit_specs)
    )
    order_by = [F.ltrim("fips", F.lit("0")), "fips"]
    by = ["fit_scope", "fit_name"]
    return diagnose_ols(
        materialize(drop_missing(observations, by)),
        "y",
        CHANGE_PREDICTORS,
        order_by,
        by,
        ["clean_region"],
    )


def fixed_effects_fits(panel: DataFrame) -> DataFrame:
    """Fit ``PANEL_MODELS`` to polling location counts, with region and year fixed effects."""
    fixed_effects = ["clean_region", "election_year"]
    variables = ["polling_locations", *PANEL_MODELS["with_population"], *fixed_effects]
    observations = materialize(drop_missing(panel, ["party"]).select(*variables))
    return union_all(
        fit_ols(observations, "polling_locations", predictors, fixed_effects).select(
            F.lit(model).alias("model"), *_SHORT_REPORT_COLUMNS
        )
        for model, predictors in PANEL_MODELS.items()
    )


def regional_density_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean voters per polling location for each election, by region and division."""
    return density_trend(county_master(spark, data_dir))


def regional_location_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the net change in polling locations between elections, by region and division."""
    return location_change(county_master(spark, data_dir))


def national_ols(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Regress the change in polling locations on demographics, vote share and region."""
    fits = national_fits(county_master(spark, data_dir))
    return Outputs(spark, output_dir).deliver("national_ols", fits, ["period"])


def regional_ols(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Regress the change in polling locations on demographics and vote share in each region."""
    fits = regional_fits(county_master(spark, data_dir))
    return Outputs(spark, output_dir).deliver("regional_ols", fits, ["clean_region"])


def regression_diagnostics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check the residual assumptions of the national and regional regressions."""
    diagnostics = diagnose_fits(county_master(spark, data_dir))
    return Outputs(spark, output_dir).deliver("regression_diagnostics", diagnostics)


def panel_fixed_effects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit panel regressions of polling location counts with region and year fixed effects."""
    fits = fixed_effects_fits(load_panel(spark, data_dir))
    return Outputs(spark, output_dir).deliver("panel_fixed_effects", fits)


def county_within_effects(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    outcome: str = "polling_locations",
    predictors: Sequence[str] = PANEL_MODELS["with_population"],
    factors: Sequence[str] = ("election_year",),
    also_absorb: Sequence[str] = (),
) -> DataFrame:
    """Fit a within-county regression of the outcome, absorbing county fixed effects.

    ``factors`` are reported with one term per level. Factors in ``also_absorb`` are not reported
    and may have as many levels as there are counties. Writes the terms and ``county_intercepts``.
    """
    observations = drop_missing(load_panel(spark, data_dir), ["party", "clean_region"])
    fit = fit_absorbed(
        observations, outcome, predictors, ["fips", *also_absorb], factors
    )
    outputs = Outputs(spark, output_dir)
    outputs.write("county_intercepts", fit.effects)
    terms = fit.terms.withColumnRenamed("entities", "counties")
    return outputs.deliver("county_within_effects", terms)


def county_clustered_effects(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    outcome: str = "polling_locations",
    predictors: Sequence[str] = PANEL_MODELS["with_population"],
) -> DataFrame:
    """Estimate within-county effects with standard errors clustered by county and by state.

    Observations within a county are not independent, and counties in a state share election rules.
    ``inflation`` is the ratio of the clustered standard error to the classical one, which ignores
    both sources of correlation.
    """
    observations = drop_missing(load_panel(spark, data_dir), ["party", "clean_region"])
    cluster_keys = {"county": F.col("fips"), "state": first_characters("fips", 2)}
    observations = observations.withColumns(cluster_keys)
    fit = fit_absorbed(
        observations,
        outcome,
        predictors,
        ["fips"],
        ["election_year"],
        list(cluster_keys),
    )
    classical = fit.terms.select("term", F.col("std_error").alias("classical"), "n")
    inflation = F.try_divide("std_error", "classical").alias("inflation")
    terms = fit.clustered.join(classical, "term").select(
        *fit.clustered.columns, "n", inflation
    )
    return Outputs(spark, output_dir).deliver("county_clustered_effects", terms)


def county_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute county-level correlations of election administration, demographics and vote share."""
    return correlation_matrix(
        filter_reporting_counties(county_master(spark, data_dir)), CORRELATION_COLUMNS
    )


def _explode_geo_levels(master: DataFrame) -> DataFrame:
    """Explode each county into a region row and a division row so one aggregation covers both."""
    levels = (
        {"geo_level": level, "geo_name": F.col(f"clean_{level}")}
        for level in ("region", "division")
    )
    return master.drop("geo_name").select("*", stacked(levels))
