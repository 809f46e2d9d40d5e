"""Read GeoJSON features as one string per row and parse them with Spark's JSON functions."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions.geometry import bounding_box
from panelkit.functions.text import extract
from panelkit.operators.joins import lookup_join
from panelkit.sources.json_lines import STRICT_JSON_OPTIONS, is_complete_json
from panelkit.sources.quoting import JsonArrayGrammar
from panelkit.sources.records import read_records

INCOMPLETE_JSON = "not complete JSON"

_ELEMENT_COLUMNS = ("source_file", "feature_no", "feature_json")
_MALFORMED_FILE_MESSAGE = "no readable feature collection in "
_HEADER_SCHEMA = (
    "id string, properties struct<name: string>, geometry struct<type: string>"
)
_POLYGON_SCHEMA = "array<array<array<double>>>"


def scan_collections(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Return the elements of FeatureCollection files, and the truncated or non-collection files.

    Each element has a ``source_file``, a zero-based ``feature_no`` in that file and ``feature_json``.
    Large files are read in parallel, even without line breaks. A truncated file still yields the
    elements it contains. Each malformed file is reported with its ``problem``.
    """
    grammar = JsonArrayGrammar("features")
    records_df, final_states = read_records(spark, path, grammar)
    text = F.btrim(F.make_valid_utf8(F.col("record").cast("string")), F.lit(" \t\n\r"))
    elements_df = records_df.select("source_file", "record_no", text).toDF(
        *_ELEMENT_COLUMNS
    )

    malformed_files = [
        file for file, state in final_states.items() if not grammar.is_whole(state)
    ]
    malformed_df = spark.createDataFrame(
        pa.table({"source_file": pa.array(malformed_files, pa.string())})
    )
    return elements_df, malformed_df.withColumn(
        "problem", F.concat(F.lit(_MALFORMED_FILE_MESSAGE), _file_name())
    )


def read_feature_collections(spark: SparkSession, path: str) -> DataFrame:
    """Read FeatureCollection files of any size into one ``feature_json`` row per feature.

    ``feature_id`` is a hash of the file name and the feature's index. A file that is truncated or
    not a collection yields a single row, which ``parse_features`` reports with the file name.
    """
    elements_df, malformed_df = scan_collections(spark, path)
    valid_df = lookup_join(elements_df, malformed_df, ["source_file"], "left_anti")
    features_df = valid_df.union(
        malformed_df.select("source_file", F.lit(0), "problem")
    )
    feature_id = F.xxhash64(_file_name(), "feature_no")
    return features_df.select(feature_id.alias("feature_id"), "feature_json")


def parse_features(df: DataFrame, json_column: str, id_pattern: str) -> DataFrame:
    """Replace ``json_column`` with the parsed ``id``, ``name``, ``polygons`` and ``problem``.

    ``problem`` is the validation error, or null for a valid feature. Bad input never fails the job.
    """
    feature = F.col(json_column)

    def parse_coordinates(array_type: str) -> Column:
        parsed = F.from_json(
            feature, f"geometry struct<coordinates: {array_type}>", STRICT_JSON_OPTIONS
        )
        return parsed["geometry"]["coordinates"]

    geometry_type = F.col("_header.geometry.type")
    polygons = F.when(
        geometry_type == "Polygon", F.array(parse_coordinates(_POLYGON_SCHEMA))
    ).when(
        geometry_type == "MultiPolygon", parse_coordinates(f"array<{_POLYGON_SCHEMA}>")
    )
    checks = {
        INCOMPLETE_JSON: is_complete_json(feature),
        "missing or invalid id": F.col("id").isNotNull(),
        "not a Polygon or MultiPolygon": geometry_type.isin("Polygon", "MultiPolygon"),
        "malformed coordinates": _is_well_formed(F.col("polygons")),
    }
    failures = (
        F.when(~is_valid.eqNullSafe(True), reason)
        for reason, is_valid in checks.items()
    )
    problem = F.coalesce(
        F.when(feature.startswith(_MALFORMED_FILE_MESSAGE), feature), *failures
    )
    return (
        df.withColumn(
            "_header", F.from_json(feature, _HEADER_SCHEMA, STRICT_JSON_OPTIONS)
        )
        .withColumns(
            {
                "id": extract(F.col("_header.id"), rf"\A({id_pattern})\z"),
                "name": F.col("_header.properties.name"),
                "polygons": polygons,
            }
        )
        .withColumn("problem", problem)
        .drop(json_column, "_header")
    )


def explode_polygons(features_df: DataFrame) -> DataFrame:
    """Explode valid ``parse_features`` rows into one row per polygon, with rings and bounding box."""
    valid_polygons = F.when(F.col("problem").isNull(), F.col("polygons"))
    return (
        features_df.select(
            "*", F.posexplode(valid_polygons).alias("polygon_no", "rings")
        )
        .withColumn("rings", rings_of_points(F.col("rings")))
        .withColumns(bounding_box("rings"))
        .drop("polygons", "problem")
    )


def rings_of_points(polygon: Column) -> Column:
    """Convert each coordinate pair in a polygon's rings to a struct of ``x`` and ``y``."""

    def to_point(pair: Column) -> Column:
        return F.struct(pair[0].alias("x"), pair[1].alias("y"))

    return F.transform(polygon, lambda ring: F.transform(ring, to_point))


def _file_name() -> Column:
    return F.substring_index("source_file", "/", -1)


def _is_well_formed(polygons: Column) -> Column:
    def non_empty_forall(items: Column, predicate) -> Column:
        return (F.array_size(items) > 0) & F.forall(items, predicate)

    def is_pair(coordinates: Column) -> Column:
        both_non_null = (
            F.get(coordinates, 0).isNotNull() & F.get(coordinates, 1).isNotNull()
        )
        return (F.array_size(coordinates) == 2) & both_non_null

    return non_empty_forall(
        polygons,
        lambda rings: non_empty_forall(
            rings, lambda ring: non_empty_forall(ring, is_pair)
        ),
    )
