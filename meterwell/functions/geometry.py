"""Projection and centroid expressions for multipolygons.

An outline is a multipolygon: an array of polygons, each an array of rings (exterior ring first, then holes),
each an array of positions. All expressions operate on a single row, so none requires a shuffle.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterwell.functions.numeric import ColumnOrName

# Sphere radius used by the Web Mercator projection (EPSG:3857), in metres.
EARTH_RADIUS = 6_378_137.0


def web_mercator(position: Column) -> Column:
    """Project ``[longitude, latitude]`` in degrees to a struct of ``x`` and ``y``; ``y`` is null at the poles."""
    longitude = F.get(position, 0)
    latitude = F.get(position, 1)
    y = EARTH_RADIUS * F.ln(F.tan(math.pi / 4 + F.radians(latitude) / 2))
    return F.struct(
        (EARTH_RADIUS * F.radians(longitude)).alias("x"),
        F.when(F.abs(latitude) < 90, y).alias("y"),
    )


def project_outline(multipolygon: ColumnOrName) -> Column:
    """Apply :func:`web_mercator` to every position in a multipolygon."""
    return F.transform(
        multipolygon,
        lambda rings: F.transform(rings, lambda ring: F.transform(ring, web_mercator)),
    )


def area_and_centroid(multipolygon: ColumnOrName) -> Column:
    """Return a struct of ``area``, ``centroid_x`` and ``centroid_y`` for a projected multipolygon, excluding holes.

    Returns null if a coordinate is missing or the net area is not positive. Rings may use either winding order.
    """
    ring_moments = F.flatten(
        F.transform(multipolygon, lambda polygon: F.transform(polygon, _ring_moments))
    )
    return F.aggregate(
        ring_moments,
        _zero_moments(),
        lambda acc, ring: _moments(
            acc.area + ring.area, acc.x + ring.x, acc.y + ring.y
        ),
        lambda acc: F.when(
            acc.area > 0,
            F.struct(
                acc.area.alias("area"),
                (acc.x / acc.area).alias("centroid_x"),
                (acc.y / acc.area).alias("centroid_y"),
            ),
        ),
    )


def _moments(area: Column, x: Column, y: Column) -> Column:
    """Build a struct of an area and its first moments (area times centroid)."""
    return F.struct(area.alias("area"), x.alias("x"), y.alias("y"))


def _zero_moments() -> Column:
    return _moments(F.lit(0.0), F.lit(0.0), F.lit(0.0))


def _ring_moments(ring: Column, ring_index: Column) -> Column:
    """Compute a ring's area and moments by fan triangulation from its first vertex; holes are negated.

    Coordinates are taken relative to that vertex rather than the origin, which is millions of metres away,
    to preserve precision for small areas.
    """
    apex = F.get(ring, 0)

    def compute_triangle_moments(vertex: Column, index: Column) -> Column:
        prev_vertex = F.get(ring, F.greatest(index - 1, F.lit(0)))
        x0 = prev_vertex.x - apex.x
        y0 = prev_vertex.y - apex.y
        x1 = vertex.x - apex.x
        y1 = vertex.y - apex.y
        area = (x0 * y1 - x1 * y0) / 2
        return _moments(area, area * (x0 + x1) / 3, area * (y0 + y1) / 3)

    def finalise_moments(acc: Column) -> Column:
        sign = F.signum(acc.area) * F.when(ring_index == 0, 1).otherwise(-1)
        x = acc.x + acc.area * apex.x
        y = acc.y + acc.area * apex.y
        return F.when(acc.area == 0, _zero_moments()).otherwise(
            _moments(sign * acc.area, sign * x, sign * y)
        )

    return F.aggregate(
        F.transform(ring, compute_triangle_moments),
        _zero_moments(),
        lambda acc, triangle: _moments(
            acc.area + triangle.area, acc.x + triangle.x, acc.y + triangle.y
        ),
        finalise_moments,
    )
