"""Run the county study end to end, from raw sources to Parquet tables, as one restartable job."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from panelkit.plans.counties import (
    analysis,
    census,
    maps,
    master,
    panel,
    regions,
    returns,
    survey,
)
from panelkit.plans.counties.shapes import counties_with_shape, load_shapes
from panelkit.plans.study import Study
from panelkit.sources.catalog import load
from panelkit.sources.layout import Layout
from panelkit.storage import new_scratch_path


def county_study_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    layout: Layout | None = None,
) -> DataFrame:
    """Write the study's thirteen tables and return their row counts.

    All sources are validated before anything is written, and downstream stages read the tables from
    upstream stages. Rerun with the same ``output_dir`` after a failure or when the sources change.
    """
    layout = layout or Layout.of(spark, data_dir)
    census_df = load(spark, data_dir, "county_census")
    returns_df = load(spark, data_dir, "county_returns")
    region_codes_df = load(spark, data_dir, "region_codes")
    county_list = load(spark, data_dir, "county_list")
    shapes_df = load_shapes(spark, data_dir)
    survey_df = survey.load_lines(spark, data_dir, layout=layout)
    sources = census_df, returns_df, region_codes_df, county_list, shapes_df, survey_df
    study = Study(
        spark, output_dir or new_scratch_path(spark, "county-study"), sources, layout
    )

    read_shares = partial(study.table, "returns_vote_shares")
    read_master = partial(study.table, "county_master")

    def build_master() -> DataFrame:
        return master.build_master(
            read_shares(),
            survey.county_totals(survey_df, layout=layout),
            study.table("county_demographics"),
            study.table("state_regions"),
        )

    def build_layers() -> DataFrame:
        return maps.classify_map_layers(
            read_master(), county_list, counties_with_shape(shapes_df, layout)
        )[0]

    study.run(
        {
            "county_demographics": lambda: census.balance_vintages(
                census.compute_demographics(census_df)
            ),
            "returns_vote_shares": lambda: returns.vote_shares(
                returns_df, layout=layout
            ),
            "state_regions": lambda: regions.flatten_outline(region_codes_df),
        }
    )
    study.run(
        {
            "county_winners": lambda: returns.select_winners(read_shares()),
            "party_share_breakdown": lambda: returns.share_breakdown(read_shares()),
            "county_master": build_master,
        }
    )
    study.run(
        {
            "county_panel": lambda: panel.build_panel(read_master(), county_list),
            "county_map_layers": build_layers,
            "national_ols": lambda: analysis.national_fits(read_master()),
            "regional_ols": lambda: analysis.regional_fits(read_master()),
            "regional_density_trend": lambda: analysis.density_trend(read_master()),
            "regional_location_change": lambda: analysis.location_change(read_master()),
        }
    )
    panel_df = study.table("county_panel")
    study.run({"panel_fixed_effects": lambda: analysis.fixed_effects_fits(panel_df)})
    return study.summary()
