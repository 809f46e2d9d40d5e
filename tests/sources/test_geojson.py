import json

from panelkit.sources.geojson import (
    parse_features,
    explode_polygons,
    read_feature_collections,
)
from tests.support import assert_rows_equal

EXTERIOR_RING = [[0, 0], [4, 0.5], [2, 3], [0, 0]]
HOLE = [[2, 1], [3, 1], [2, 2], [2, 1]]


def feature(feature_id=7, kind="Polygon", coordinates=(EXTERIOR_RING,), **extra_fields):
    return json.dumps(
        {"id": feature_id, "geometry": {"type": kind, "coordinates": coordinates}}
        | extra_fields
    )


def parse_geojson_texts(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "number int, text string")
    return parse_features(df, "text", "[0-9]{1,8}")


def test_explode_polygons_returns_one_row_per_polygon_with_bounding_box(spark):
    texts = [
        feature("007", coordinates=[EXTERIOR_RING, HOLE], properties={"name": "Über"}),
        feature(8, "MultiPolygon", [[EXTERIOR_RING], [HOLE]], properties="none"),
    ]
    expected = [
        (0, "007", "Über", 0, [EXTERIOR_RING, HOLE], 0, 0, 4, 3),
        (1, "8", None, 0, [EXTERIOR_RING], 0, 0, 4, 3),
        (1, "8", None, 1, [HOLE], 2, 1, 3, 2),
    ]
    assert_rows_equal(explode_polygons(parse_geojson_texts(spark, texts)), expected)


def test_invalid_features_have_rejection_reason_and_no_polygons(spark):
    # Synthetic invalid features, grouped by expected rejection reason.
    invalid_features = {
        "not complete JSON": [
            feature()[:-1],
            feature()[:40],
            feature() + "x",
            feature() * 2,
            "",
        ],
        "missing or invalid id": [
            feature(bad_id) for bad_id in (None, -7, 7.5, "7a", 123456789, True)
        ],
        "not a Polygon or MultiPolygon": [
            feature(kind="Point"),
            '{"id": 7, "geometry": null}',
        ],
        "malformed coordinates": [
            *(
                feature(coordinates=bad_coords)
                for bad_coords in (
                    None,
                    [],
                    [[]],
                    EXTERIOR_RING,
                    [[EXTERIOR_RING]],
                    "[[[1,2]]]",
                )
            ),
            *(
                feature(coordinates=[EXTERIOR_RING, [bad_point]])
                for bad_point in ([1], [1, 2, 3], [1, None], ["1", 2], None)
            ),
            feature(kind="MultiPolygon"),
            feature(kind="MultiPolygon", coordinates=[[EXTERIOR_RING], []]),
        ],
    }
    cases = [
        (text, reason) for reason, texts in invalid_features.items() for text in texts
    ]
    parsed_df = parse_geojson_texts(spark, [text for text, _ in cases])
    assert [(cases[row.number][0], row.problem) for row in parsed_df.collect()] == cases
    assert explode_polygons(parsed_df).isEmpty()


def test_feature_collection_is_split_into_features(spark, tmp_path):
    collection = {
        "features": [json.loads(feature(feature_id)) for feature_id in (1, 2)]
    }
    (tmp_path / "map.json").write_text(json.dumps(collection, indent=2))
    features_df = parse_features(
        read_feature_collections(spark, str(tmp_path)), "feature_json", r"\d"
    )
    assert_rows_equal(
        explode_polygons(features_df).select("id", "rings"),
        [("1", [EXTERIOR_RING]), ("2", [EXTERIOR_RING])],
    )


def test_malformed_collection_is_reported_with_file_name(spark, tmp_path):
    valid_json = json.dumps(
        {"features": [json.loads(feature(feature_id)) for feature_id in (1, 2)]}
    )
    for name, text in {
        "whole": valid_json,
        "cut": valid_json[:-40],
        "other": '{"type": "Feature"}',
    }.items():
        (tmp_path / f"{name}.json").write_text(text)
    features_df = parse_features(
        read_feature_collections(spark, str(tmp_path)), "feature_json", r"\d"
    )
    errors = [
        (None, f"no readable feature collection in {name}.json")
        for name in ("cut", "other")
    ]
    assert_rows_equal(
        features_df.select("id", "problem"), [("1", None), ("2", None), *errors]
    )
