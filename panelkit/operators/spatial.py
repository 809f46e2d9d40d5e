"""Point-in-polygon spatial join, implemented as an equi-join on grid cells.

Each cell stores the shapes whose bounding boxes intersect it, pruned to the edges needed for ray
casting from that cell. Cells with many small shapes are subdivided recursively to keep the cost per
point similar in dense and sparse areas. Each point maps to one leaf cell, so a single join on that
cell returns all its candidate shapes.
"""

import math
from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.functions.geometry import bounding_box, covers, upward_edges
from panelkit.functions.names import as_column
from panelkit.operators.columns import alias_columns
from panelkit.operators.joins import fits_broadcast, lookup_join
from panelkit.operators.reshape import union_all
from panelkit.session import run_concurrently
from panelkit.storage import materialize

# Subdivide cells that exceed this limit. Only shapes smaller than the cell are counted.
MAX_SHAPES_PER_CELL = 32

# Child cells per axis in a subdivision, and the maximum extent of a shape in top-level cells.
_SUBDIVISION_FACTOR = 4
_MAX_CELL_SPAN = 16
# Limit the depth because subdivision cannot separate overlapping shapes.
_MAX_DEPTH = 12
_CELL_KEY = ["_cell_x", "_cell_y"]


class ShapeIndex:
    """Spatial grid index, built once and reused across point DataFrames or micro-batches."""

    def __init__(
        self, shapes: DataFrame, rings: str = "rings", cell_size: float | None = None
    ):
        """Index ``shapes``. All columns except ``rings`` are attached to matching points.

        By default, a top-level cell is about twice as wide as the smaller shapes.
        """
        attributes = F.struct(
            *(as_column(name) for name in shapes.columns if name != rings)
        )
        shape_fields = bounding_box(rings) | {
            "edges": upward_edges(rings),
            "attributes": attributes,
        }
        entries = shapes.select(*alias_columns(shape_fields))
        extent = F.greatest(
            F.col("max_x") - F.col("min_x"), F.col("max_y") - F.col("min_y")
        )
        target_size = cell_size or 1.5 * F.percentile_approx(
            F.when(extent > 0, extent), 0.1
        )
        size = entries.agg(
            F.greatest(F.lit(target_size), F.max(extent) / _MAX_CELL_SPAN)
        ).first()[0]
        # Division by a power of two is exact, so a point on a vertex maps to that vertex's cell.
        self._size = 2.0 ** math.ceil(math.log2(size or 1.0))

        self._divided: list[tuple[DataFrame, bool]] = []
        leaf_entries = []
        for depth in count():
            size = self._size / _SUBDIVISION_FACTOR**depth
            entries = materialize(
                _assign_shapes_to_cells(entries, size).withColumn(
                    "_depth", F.lit(depth)
                )
            )
            counts = entries.filter(extent < size).groupBy(*_CELL_KEY).count()
            dense_cells = counts.filter(F.col("count") > MAX_SHAPES_PER_CELL).select(
                *_CELL_KEY
            )
            if depth == _MAX_DEPTH or dense_cells.isEmpty():
                break
            dense_cells = materialize(dense_cells)
            can_broadcast = fits_broadcast(dense_cells)
            self._divided.append(
                (dense_cells.withColumn("_deeper", F.lit(depth + 1)), can_broadcast)
            )
            leaf_entries.append(
                lookup_join(
                    entries, dense_cells, _CELL_KEY, "left_anti", small=can_broadcast
                )
            )
            entries = lookup_join(
                entries, dense_cells, _CELL_KEY, "left_semi", small=can_broadcast
            )

        entries = union_all([*leaf_entries, entries])
        shape_list = F.collect_list(F.struct(*shape_fields))
        cells = entries.groupBy("_depth", *_CELL_KEY).agg(shape_list.alias("_shapes"))
        actions = partial(materialize, cells), partial(fits_broadcast, entries)
        self._cells, self._small = run_concurrently(shapes.sparkSession, actions)

    def match(self, points: DataFrame, x: str, y: str, output_column: str) -> DataFrame:
        """Add an array with the attributes of each shape that contains or touches the point."""
        matches = _find_containing_shapes(x, y).alias(output_column)
        return self.candidates(points, x, y).select(
            *map(as_column, points.columns), matches
        )

    def locate(
        self, points: DataFrame, x: str, y: str, keep_outside: bool = False
    ) -> DataFrame:
        """Return one row per point and shape that contains or touches it.

        With ``keep_outside``, each unmatched point is kept as one row with null attributes.
        """
        matches = (F.inline_outer if keep_outside else F.inline)(
            _find_containing_shapes(x, y)
        )
        return self.candidates(points, x, y).select(
            *map(as_column, points.columns), matches
        )

    def candidates(self, points: DataFrame, x: str, y: str) -> DataFrame:
        """Join each point to the candidate ``_shapes`` in its leaf cell."""

        def cell_key(size: Column | float) -> dict[str, Column]:
            return {
                "_cell_x": _cell_index(as_column(x), size),
                "_cell_y": _cell_index(as_column(y), size),
            }

        points = points.withColumn("_depth", F.lit(0))
        for depth, (dense_cells, can_broadcast) in enumerate(self._divided):
            keyed_points = points.withColumns(
                cell_key(self._size / _SUBDIVISION_FACTOR**depth)
            )
            points = lookup_join(
                keyed_points, dense_cells, _CELL_KEY, small=can_broadcast
            )
            points = points.withColumn("_depth", F.coalesce("_deeper", "_depth")).drop(
                "_deeper"
            )
        keyed_points = points.withColumns(
            cell_key(self._size / F.pow(F.lit(_SUBDIVISION_FACTOR), "_depth"))
        )
        return lookup_join(
            keyed_points, self._cells, ["_depth", *_CELL_KEY], small=self._small
        )


def _find_containing_shapes(x: str, y: str) -> Column:
    def covers_point(shape: Column) -> Column:
        return (
            as_column(x).between(shape["min_x"], shape["max_x"])
            & as_column(y).between(shape["min_y"], shape["max_y"])
            & covers(shape["edges"], x, y)
        )

    return F.coalesce(F.filter("_shapes", covers_point)["attributes"], F.array())


def _assign_shapes_to_cells(shapes: DataFrame, size: float) -> DataFrame:
    """Explode to one row per shape and cell, limited to the parent cell if one is assigned."""

    def explode_cells(axis: str) -> Column:
        first, last = (
            _cell_index(F.col(f"{bound}_{axis}"), size) for bound in ("min", "max")
        )
        if f"_cell_{axis}" in shapes.columns:
            start = F.col(f"_cell_{axis}") * _SUBDIVISION_FACTOR
            first = F.greatest(first, start)
            last = F.least(last, start + _SUBDIVISION_FACTOR - 1)
        return F.explode(F.sequence(first, last))

    def ray_can_intersect(edge: Column) -> Column:
        in_row = F.col("_cell_y").between(
            _cell_index(edge["y1"], size), _cell_index(edge["y2"], size)
        )
        return in_row & (
            _cell_index(F.greatest(edge["x1"], edge["x2"]), size) >= F.col("_cell_x")
        )

    return (
        shapes.withColumn("_cell_y", explode_cells("y"))
        .withColumn("_cell_x", explode_cells("x"))
        .withColumn("edges", F.filter("edges", ray_can_intersect))
    )


def _cell_index(coordinate: Column, size: Column | float) -> Column:
    return F.floor(coordinate / size)
