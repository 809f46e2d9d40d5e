"""Parse county boundaries from GeoJSON features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.operators.reshape import union_all
from panelkit.session import ensure_min_parallelism
from panelkit.sources.catalog import load
from panelkit.sources.geojson import (
    INCOMPLETE_JSON,
    parse_features,
    explode_polygons,
    read_feature_collections,
    rings_of_points,
    scan_collections,
)
from panelkit.sources.layout import DEFAULT_LAYOUT, Layout
from panelkit.sources.outputs import Outputs
from panelkit.storage import exists, materialize

_NOT_AN_OBJECT = "not an object"


def load_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """County features from ``county_shapes.geojson`` if it exists, else from the table."""
    if exists(spark, f"{data_dir}/county_shapes.geojson"):
        return read_feature_collections(spark, f"{data_dir}/county_shapes.geojson")
    return load(spark, data_dir, "county_shapes")


def county_features(shapes_df: DataFrame, layout: Layout) -> DataFrame:
    """Parse each feature's ``fips``, ``county_name``, ``polygons`` and, if invalid, ``problem``."""
    features_df = _parse_counties(ensure_min_parallelism(shapes_df), layout)
    return features_df.select(
        "feature_id", "fips", "county_name", "polygons", "problem"
    )


def counties_with_shape(shapes_df: DataFrame, layout: Layout) -> DataFrame:
    """Return one row per ``fips``, with ``has_shape`` true if any of its features is valid."""
    any_valid = F.bool_or(F.col("problem").isNull())
    return (
        county_features(shapes_df, layout)
        .groupBy("fips")
        .agg(any_valid.alias("has_shape"))
    )


def county_polygon_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return one row per county polygon with its rings and bounding box.

    Invalid features are written to ``unusable_features`` with the rejection reason.
    """
    layout = Layout.of(spark, data_dir)
    features_df = materialize(county_features(load_shapes(spark, data_dir), layout))
    invalid_df = features_df.filter(F.col("problem").isNotNull()).drop("polygons")
    Outputs(spark, output_dir).write("unusable_features", invalid_df)
    bbox_cols = ["min_x", "min_y", "max_x", "max_y"]
    polygons_df = explode_polygons(features_df)
    return polygons_df.select(
        "feature_id", "polygon_no", "fips", "county_name", "rings", *bbox_cols
    )


def load_collection(
    spark: SparkSession,
    path: str,
    layout: Layout = DEFAULT_LAYOUT,
    output_dir: str | None = None,
) -> DataFrame:
    """Validate a county FeatureCollection of any size, returning one row per element in file order.

    The ``outcome`` is ``malformed`` for anything but a complete JSON object, ``unusable`` for a
    feature without a county code or valid polygons, and ``loaded`` otherwise. Only loaded rows
    populate ``fips``, ``county_name`` and ``polygons``. The others are written to
    ``rejected_features`` with their position, raw text and rejection reason, as are files that are
    truncated or are not a FeatureCollection.
    """
    elements_df, file_errors_df = scan_collections(spark, path)
    text, problem = F.col("text"), F.col("problem")
    parsed_df = _parse_counties(
        elements_df.withColumn("text", F.col("feature_json")), layout
    )
    parsed_df = parsed_df.withColumn(
        "problem", F.when(text.like("{%"), problem).otherwise(_NOT_AN_OBJECT)
    )
    error_type = F.when(
        problem.isin(_NOT_AN_OBJECT, INCOMPLETE_JSON), "malformed"
    ).otherwise("unusable")
    data_cols = {
        "fips": F.col("fips"),
        "county_name": F.col("county_name"),
        "polygons": F.transform("polygons", rings_of_points),
    }
    validated_df = materialize(
        parsed_df.select(
            "source_file",
            "feature_no",
            F.when(problem.isNull(), "loaded").otherwise(error_type).alias("outcome"),
            *(
                F.when(problem.isNull(), col).alias(name)
                for name, col in data_cols.items()
            ),
            F.when(problem.isNotNull(), text).alias("text"),
            problem,
        )
    )
    rejected_df = validated_df.filter(problem.isNotNull()).drop(*data_cols)
    Outputs(spark, output_dir).write(
        "rejected_features", union_all([rejected_df, file_errors_df])
    )
    return validated_df.drop("text", "problem")


def _parse_counties(df: DataFrame, layout: Layout) -> DataFrame:
    width = layout.county_code_width
    features_df = parse_features(df, "feature_json", f"[0-9]{{1,{width}}}")
    return features_df.withColumns(
        {"fips": F.lpad("id", width, "0"), "county_name": F.col("name")}
    )
