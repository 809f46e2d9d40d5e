"""Planar geometry expressions on nested arrays.

A shape is ``array<array<struct<x, y>>>``: closed rings for its outer boundaries, holes and
exclaves.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelkit.functions.names import ColumnOrName, as_column


def point_coordinates(coordinates: ColumnOrName) -> tuple[Column, Column]:
    """Extract x and y from a GeoJSON-style array. Both are null if either is missing."""
    x, y = (F.get(as_column(coordinates), index) for index in (0, 1))
    return F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)


def bounding_box(rings: ColumnOrName) -> dict[str, Column]:
    """Return a shape's bounding box as ``min_x``, ``min_y``, ``max_x`` and ``max_y`` columns."""
    points = F.flatten(as_column(rings))
    return {
        "min_x": F.array_min(points["x"]),
        "min_y": F.array_min(points["y"]),
        "max_x": F.array_max(points["x"]),
        "max_y": F.array_max(points["y"]),
    }


def upward_edges(rings: ColumnOrName) -> Column:
    """Return all edges of a shape as ``struct<x1, y1, x2, y2>``, oriented so that ``y1 <= y2``.

    Adjacent shapes then store a shared boundary in the same direction and get identical rounding
    errors, so no point near the boundary falls outside both shapes.
    """

    def make_edge(a: Column, b: Column) -> Column:
        return F.struct(
            a["x"].alias("x1"),
            a["y"].alias("y1"),
            b["x"].alias("x2"),
            b["y"].alias("y2"),
        )

    def orient_upward(a: Column, b: Column) -> Column:
        return F.when(a["y"] <= b["y"], make_edge(a, b)).otherwise(make_edge(b, a))

    def ring_to_edges(ring: Column) -> Column:
        n_edges = F.greatest(F.size(ring) - 1, F.lit(1))
        return F.zip_with(
            F.slice(ring, 1, n_edges), F.slice(ring, -n_edges, n_edges), orient_upward
        )

    return F.flatten(F.transform(as_column(rings), ring_to_edges))


def covers(edges: ColumnOrName, x: ColumnOrName, y: ColumnOrName) -> Column:
    """Check whether a point is on one of the ``upward_edges`` or inside an odd number of rings.

    Uses ray casting in the positive x direction. Edges the ray cannot intersect may be omitted
    from ``edges``.
    """
    x, y = as_column(x), as_column(y)

    def count_crossing(crossings: Column, edge: Column) -> Column:
        x1 = edge["x1"]
        y1 = edge["y1"]
        x2 = edge["x2"]
        y2 = edge["y2"]
        cross_product = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
        on_edge = (cross_product == 0) & x.between(F.least(x1, x2), F.greatest(x1, x2))
        return (
            F.when((y < y1) | (y > y2), crossings)
            .when((cross_product > 0) & (y < y2), crossings + 1)
            .when(~on_edge, crossings)
        )

    # A point on an edge sets the accumulator to null, which propagates to the final count.
    crossings = F.aggregate(as_column(edges), F.lit(0), count_crossing)
    return F.coalesce(crossings, F.lit(1)) % 2 == 1
