"""Geometry functions for multi-polygon boundaries stored as nested arrays."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    array_size,
    flatten,
    get,
    lit,
    radians,
    sin,
    size,
    struct,
    transform,
    try_divide,
    when,
)

from recordflow.functions.points import EARTH_RADIUS_M


def boundary_positions(boundary: Column) -> Column:
    """Return all [lng, lat] positions, including each ring's closing position."""
    return flatten(flatten(boundary))


def counts(boundary: Column) -> dict[str, Column]:
    """Return the polygon, ring and vertex counts, keyed by column name."""
    return {
        "polygons": array_size(boundary),
        "rings": array_size(flatten(boundary)),
        "vertices": array_size(boundary_positions(boundary)),
    }


def bounding_box(boundary: Column) -> dict[str, Column]:
    """Return the minimum and maximum longitude and latitude, keyed by column name."""
    lngs = transform(boundary_positions(boundary), lambda position: get(position, 0))
    lats = transform(boundary_positions(boundary), lambda position: get(position, 1))
    return {
        "min_lng": array_min(lngs),
        "min_lat": array_min(lats),
        "max_lng": array_max(lngs),
        "max_lat": array_max(lats),
    }


def _to_point(position: Column) -> Column:
    return struct(get(position, 0).alias("lng"), get(position, 1).alias("lat"))


def _ring_edges(ring: Column) -> Column:
    ends = F.slice(ring, 2, size(ring))
    return transform(
        ends,
        lambda end, i: struct(_to_point(ring[i]).alias("a"), _to_point(end).alias("b")),
    )


def edges(boundary: Column) -> Column:
    """Return the edges of all rings as structs with endpoints ``a`` and ``b``."""
    return flatten(transform(flatten(boundary), _ring_edges))


def contains_point(edge_list: Column, lng: Column, lat: Column) -> Column:
    """Test point-in-polygon by ray casting: true if an eastward ray crosses an odd number of edges.

    Points in holes are outside, and a point on a border shared by two boundaries belongs to exactly one.
    """

    def intersects_ray(edge: Column) -> Column:
        a, b = edge["a"], edge["b"]
        intersection_lng = (
            try_divide((b["lng"] - a["lng"]) * (lat - a["lat"]), b["lat"] - a["lat"])
            + a["lng"]
        )
        return ((a["lat"] > lat) != (b["lat"] > lat)) & (lng < intersection_lng)

    return array_size(F.filter(edge_list, intersects_ray)) % 2 == 1


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)


def _ring_area(ring: Column) -> Column:
    """Apply the shoelace formula in a cylindrical equal-area projection, relative to the first vertex for precision."""
    origin = _to_point(get(ring, 0))

    def cross_product(edge: Column) -> Column:
        (ax, ay), (bx, by) = (
            (
                radians(end["lng"] - origin["lng"]),
                sin(radians(end["lat"])) - sin(radians(origin["lat"])),
            )
            for end in (edge["a"], edge["b"])
        )
        return ax * by - bx * ay

    return F.abs(_array_sum(transform(_ring_edges(ring), cross_product))) / 2


def surface_km2(boundary: Column) -> Column:
    """Return the area of the outer rings minus their holes, in square kilometres."""

    def polygon_area(rings: Column) -> Column:
        return _array_sum(
            transform(
                rings, lambda ring, i: when(i == 0, 1).otherwise(-1) * _ring_area(ring)
            )
        )

    return _array_sum(transform(boundary, polygon_area)) * (EARTH_RADIUS_M / 1000) ** 2
