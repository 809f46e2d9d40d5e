"""Choropleth map tables that assign each county a colour class per layer."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.operators.encode import bucketize
from panelkit.operators.joins import complete_entities
from panelkit.operators.quantiles import quantile_breaks
from panelkit.operators.reshape import melt, stacked
from panelkit.plans.counties import ELECTIONS, PERIODS
from panelkit.plans.counties.master import county_master
from panelkit.plans.counties.panel import listed_counties
from panelkit.plans.counties.shapes import counties_with_shape, load_shapes
from panelkit.session import ensure_min_parallelism
from panelkit.sources.catalog import load
from panelkit.sources.layout import Layout
from panelkit.sources.outputs import Outputs
from panelkit.storage import materialize

QUINTILES = None
PERCENTAGES = (0, 20, 40, 60, 80, 100)

# Class breaks for each layer, keyed by master table column.
LAYERS = {
    "black_alone_2016": QUINTILES,
    "hispanic_2016": PERCENTAGES,
    "median_income_2016": (0, 20000, 40000, 60000, 80000, 100000),
    "median_age_2016": QUINTILES,
    **{f"democrat_{year}": PERCENTAGES for year in ELECTIONS},
    **{
        f"polling_loc_pct_change_{period}": (-100, -50, 0, 50, 100, 151)
        for period in PERIODS
    },
    **{
        f"voters_polling_locs_{year}": (0, 100, 250, 500, 1000, 2000)
        for year in ELECTIONS
    },
    **{f"workers_locs_{year}": (0, 2, 4, 6, 8, 10) for year in ELECTIONS},
    **{f"provisional_percent_{year}": PERCENTAGES for year in ELECTIONS},
    **{f"provisional_voters_{year}": (0, 0.2, 0.4, 0.6, 0.8, 5) for year in ELECTIONS},
}


def classify_map_layers(
    master: DataFrame,
    county_list: DataFrame,
    shape_flags: DataFrame,
    layers: Mapping[str, Sequence[float] | None] = LAYERS,
) -> tuple[DataFrame, DataFrame]:
    """Return each listed county's class per layer, and each layer's breaks for the legend.

    Missing values are filled with 0 so the map has no gaps.
    """
    values = master.select("fips", *layers)
    counties = complete_entities(listed_counties(county_list), values, ["fips"])
    counties = ensure_min_parallelism(
        materialize(counties.join(shape_flags, "fips", "left"))
    )
    breaks = dict(layers)
    quintile_layers = [name for name, edges in layers.items() if edges is QUINTILES]
    if quintile_layers:
        breaks |= dict(quantile_breaks(counties, quintile_layers, 5).collect())

    legend = master.sparkSession.range(1, numPartitions=1).select(
        stacked(
            {"layer": name, "breaks": [float(edge) for edge in edges or ()]}
            for name, edges in breaks.items()
        )
    )
    classes = (
        melt(counties, ["fips", "has_shape"], list(layers), "layer", "layer_value")
        .join(F.broadcast(legend), "layer")
        .select(
            "fips",
            "layer",
            "layer_value",
            bucketize("layer_value", "breaks").alias("map_class"),
            F.coalesce("has_shape", F.lit(False)).alias("has_shape"),
        )
    )
    return classes, legend.select(
        "layer", F.posexplode("breaks").alias("break_no", "break_value")
    )


def county_map_layers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify each listed county on all 22 map layers and flag whether it has a boundary."""
    classes, breaks = classify_map_layers(
        county_master(spark, data_dir),
        load(spark, data_dir, "county_list"),
        counties_with_shape(load_shapes(spark, data_dir), Layout.of(spark, data_dir)),
    )
    outputs = Outputs(spark, output_dir)
    outputs.write("map_breaks", breaks)
    outputs.write("map_layers", classes, ["layer"])
    return classes
