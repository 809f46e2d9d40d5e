import random
from fractions import Fraction
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from panelkit.operators.spatial import MAX_SHAPES_PER_CELL, ShapeIndex
from tests.support import assert_rows_equal, get_physical_plan

SHAPES_SCHEMA = "name string, rings array<array<struct<x: double, y: double>>>"


def ring(*vertices):
    return [(float(x), float(y)) for x, y in (*vertices, vertices[0])]


def square(x, y, side):
    return ring((x, y), (x + side, y), (x + side, y + side), (x, y + side))


def contains(rings, x, y):
    """Reference point-in-polygon check: ray casting in exact arithmetic, boundary included."""
    x, y, crossings = Fraction(x), Fraction(y), 0
    for a, b in (edge for vertices in rings for edge in pairwise(vertices)):
        ax, ay, bx, by = map(Fraction, (*a, *b))
        in_bbox = min(ax, bx) <= x <= max(ax, bx) and min(ay, by) <= y <= max(ay, by)
        if in_bbox and (bx - ax) * (y - ay) == (by - ay) * (x - ax):
            return True
        crossings += (ay > y) != (by > y) and x < ax + (y - ay) * (bx - ax) / (by - ay)
    return crossings % 2 == 1


def assert_matches_reference(spark, shapes, points, cell_size=None):
    index = ShapeIndex(
        spark.createDataFrame(list(shapes.items()), SHAPES_SCHEMA), cell_size=cell_size
    )
    points_df = spark.createDataFrame(points, "x double, y double")
    expected = []
    for x, y in points:
        names = [
            name
            for name, rings in shapes.items()
            if x is not None and contains(rings, x, y)
        ]
        expected += [(x, y, name) for name in names or [None]]
    assert_rows_equal(index.locate(points_df, "x", "y", keep_outside=True), expected)
    assert_rows_equal(
        index.locate(points_df, "x", "y"), [row for row in expected if row[2]]
    )


@pytest.mark.parametrize("cell_size", [None, 0.3, 64])
def test_locate_handles_boundaries_holes_and_multipolygons_at_any_cell_size(
    spark, cell_size
):
    shapes = {
        "with hole": [square(-2, -2, 4), square(-1, -1, 2)[::-1]],
        "concave": [ring((2, -2), (6, -2), (3, 0), (6, 2), (2, 2))],
        "with exclave": [ring((6, -2), (6, 2), (3, 0)), square(-5, 3, 1)],
        "only a line": [ring((0, 3), (2, 4))],
        "only a point": [ring((4, 4))],
        "no rings": [],
    }
    grid_points = [(x / 2, y / 2) for x in range(-11, 15) for y in range(-6, 10)]
    edge_cases = [(None, None), (1e300, -1e300), *[(2.0, 0.0)] * 50]
    assert_matches_reference(spark, shapes, grid_points + edge_cases, cell_size)


def test_locate_handles_widely_varying_shape_sizes(any_size, spark):
    rng = random.Random(0)

    def random_point(extent):
        return rng.randint(-extent, extent), rng.randint(-extent, extent)

    extents = [3] * 12 + [300, 100_000]
    shapes = {
        f"s{i}": [ring(*(random_point(extent) for _ in range(6)))]
        for i, extent in enumerate(extents)
    }
    points = [
        tuple(map(float, random_point(extent)))
        for extent in (4, 400, 150_000)
        for _ in range(60)
    ]
    assert_matches_reference(spark, shapes, points)


def test_candidates_are_bounded_for_dense_cluster_among_large_shapes(any_size, spark):
    large = [
        (f"L{x},{y}", [square(64 * x, 64 * y, 64)])
        for x in range(40)
        for y in range(40)
    ]
    tiny = [
        (f"T{x},{y}", [square(x / 8, y / 8, 1 / 8)])
        for x in range(50)
        for y in range(50)
    ]
    index = ShapeIndex(
        spark.createDataFrame(large + tiny, SHAPES_SCHEMA), cell_size=128
    )
    points_df = spark.range(2500).selectExpr(
        "(id % 50 + 0.5d) / 8 x", "(id div 50 + 0.5d) / 8 y"
    )

    max_candidates = (
        index.candidates(points_df, "x", "y").agg(F.max(F.size("_shapes"))).first()[0]
    )
    assert max_candidates <= MAX_SHAPES_PER_CELL + 4
    located_df = index.locate(points_df, "x", "y")
    assert get_physical_plan(located_df).count("Range (0, 2500") == 1
    tiny_matches = [
        (x, y, f"T{int(8 * x)},{int(8 * y)}") for x, y in points_df.collect()
    ]
    assert_rows_equal(
        located_df, [*tiny_matches, *((x, y, "L0,0") for x, y, _ in tiny_matches)]
    )


def test_empty_index_matches_no_points(spark):
    assert_matches_reference(spark, {}, [(1.0, 2.0)])


def test_small_index_is_broadcast_without_shuffling_points(spark):
    index = ShapeIndex(spark.createDataFrame([("a", [square(0, 0, 1)])], SHAPES_SCHEMA))
    plan = get_physical_plan(
        index.locate(spark.range(9).selectExpr("id / 9 x", "id / 7 y"), "x", "y")
    )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
