"""Point-in-polygon spatial join, implemented as an equi-join on grid cells.

Each polygon is indexed at a grid level whose cell size is close to its extent, so it spans at most two grid columns
regardless of size. Columns are divided into thin horizontal strips, each storing only the edges that intersect it.
Each point is looked up once per grid level in use, then tested by ray casting against the few edges in its strip.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwell.functions.numeric import is_finite
from meterwell.operators.joins import join_with_lookup
from meterwell.scratch import scratch_path
from meterwell.sources.tables import write_table

STRIPS_PER_CELL = 64

# The cell size is CELL_BASE ** level, where level is at least FINEST_LEVEL.
CELL_BASE = 4
FINEST_LEVEL = -10


def points_in_outlines(
    points: DataFrame, outlines: DataFrame, x: str, y: str, *, point_id: str
) -> DataFrame:
    """Return one row per ``point_id`` and containing outline, with the other columns of ``outlines``.

    An ``outline`` is a list of polygons, each a list of rings of vertices. A polygon contains a point that lies inside
    its first (exterior) ring and outside all later rings (holes). Edges are straight, and rings may have either winding
    order or be unclosed. Points and vertices without two finite coordinates are ignored. A point on an edge shared by
    two outlines is assigned to exactly one of them.
    """
    spark = points.sparkSession
    attribute_cols = [name for name in outlines.columns if name != "outline"]
    grid_index = write_table(
        _index_polygons_by_cell(outlines, attribute_cols),
        scratch_path(spark, "outline_strips"),
    )
    levels = grid_index.agg(F.collect_set("_cell.level")).first()[0]

    px = F.col("_x")
    py = F.col("_y")
    level = F.col("_level")
    point_cells = (
        points.filter(is_finite(x) & is_finite(y))
        .select(point_id, F.col(x).alias("_x"), F.col(y).alias("_y"))
        .withColumn("_level", F.explode(F.lit(levels).cast("array<int>")))
        .withColumn(
            "_cell", _cell_key(level, _column_index(px, level), _strip_index(py, level))
        )
    )

    def intersects_ray(edge: Column) -> Column:
        in_y_range = (edge.low_y <= py) & (py < edge.high_y)
        dy = edge.high_y - edge.low_y
        dx = edge.high_x - edge.low_x
        return in_y_range & ((px - edge.low_x) * dy < (py - edge.low_y) * dx)

    def excludes_point(edges: Column, ring_index: Column) -> Column:
        return (F.size(F.filter(edges, intersects_ray)) % 2 == 1) != (ring_index == 0)

    candidates = join_with_lookup(point_cells, grid_index, "_cell", spread_by=point_id)
    return (
        candidates.filter(F.size(F.filter("_rings", excludes_point)) == 0)
        .select(point_id, *attribute_cols)
        .distinct()
    )


def _index_polygons_by_cell(
    outlines: DataFrame, attribute_cols: Sequence[str]
) -> DataFrame:
    """Return one row per polygon and ``_cell`` in its bounding box, with each ring's edges in that strip's y range."""
    rings, level = F.col("_rings"), F.col("_level")
    exterior = F.get(rings, 0)
    xs = F.concat(exterior.low_x, exterior.high_x)
    bbox = {
        "_west": F.array_min(xs),
        "_east": F.array_max(xs),
        "_south": F.array_min(exterior.low_y),
        "_north": F.array_max(exterior.high_y),
    }
    west, east, south, north = map(F.col, bbox)
    extent = F.greatest(east - west, north - south)

    def build_strip_entry(strip: Column) -> Column:
        def filter_edges(edges: Column) -> Column:
            return F.filter(
                edges, lambda edge: strip.between(edge.first_strip, edge.last_strip)
            )

        return F.struct(
            strip.alias("_strip"), F.transform(rings, filter_edges).alias("_rings")
        )

    def add_strip_range(edge: Column) -> Column:
        first = _strip_index(edge.low_y, level)
        last = _strip_index(edge.high_y, level)
        return edge.withField("first_strip", first).withField("last_strip", last)

    # Wrapping the edge expressions in explode evaluates them once, rather than for every later filter and strip.
    return (
        outlines.select(
            *attribute_cols,
            F.explode(F.transform("outline", _rings_as_edges)).alias("_rings")
        )
        .withColumns(bbox)
        .filter(is_finite(extent))
        .withColumn(
            "_level",
            F.greatest(
                F.ceil(F.log(float(CELL_BASE), extent)), F.lit(FINEST_LEVEL)
            ).cast("int"),
        )
        .withColumn(
            "_rings",
            F.explode(
                F.array(
                    F.transform(
                        rings, lambda edges: F.transform(edges, add_strip_range)
                    )
                )
            ),
        )
        .withColumn(
            "_columns",
            F.sequence(_column_index(west, level), _column_index(east, level)),
        )
        .withColumn(
            "_strips",
            F.sequence(_strip_index(south, level), _strip_index(north, level)),
        )
        .select(
            *attribute_cols,
            level,
            "_columns",
            F.inline(F.transform("_strips", build_strip_entry))
        )
        .withColumn("_column", F.explode("_columns"))
        .select(
            *attribute_cols,
            _cell_key(level, F.col("_column"), F.col("_strip")).alias("_cell"),
            rings
        )
    )


def _rings_as_edges(polygon: Column) -> Column:
    """Convert rings to edges, oriented upwards so that a shared edge gives identical floating-point results."""

    def build_edge(start: Column, end: Column) -> Column:
        endpoints = [
            F.struct(F.get(vertex, 1).alias("y"), F.get(vertex, 0).alias("x"))
            for vertex in (start, end)
        ]
        low = F.least(*endpoints)
        high = F.greatest(*endpoints)
        return F.struct(
            low.x.alias("low_x"),
            low.y.alias("low_y"),
            high.x.alias("high_x"),
            high.y.alias("high_y"),
        )

    def build_ring_edges(ring: Column) -> Column:
        return F.zip_with(
            ring,
            F.concat(F.slice(ring, 2, F.size(ring)), F.slice(ring, 1, 1)),
            build_edge,
        )

    def drop_invalid_vertices(ring: Column) -> Column:
        return F.coalesce(
            F.filter(
                ring, lambda xy: is_finite(F.get(xy, 0)) & is_finite(F.get(xy, 1))
            ),
            F.array(),
        )

    return F.transform(F.transform(polygon, drop_invalid_vertices), build_ring_edges)


def _column_index(x: Column, level: Column) -> Column:
    return F.floor(x / F.pow(CELL_BASE, level))


def _strip_index(y: Column, level: Column) -> Column:
    return F.floor(y / F.pow(CELL_BASE, level) * STRIPS_PER_CELL)


def _cell_key(level: Column, column: Column, strip: Column) -> Column:
    return F.struct(level.alias("level"), column.alias("column"), strip.alias("strip"))
