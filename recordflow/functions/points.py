"""Geographic points: WKT conversion, validation and distances. Coordinates are in degrees, longitude first."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    concat,
    cos,
    lit,
    radians,
    regexp_extract,
    sin,
    sqrt,
    struct,
    when,
)

EARTH_RADIUS_M = 6371008.8

_DECIMAL_NUMBER = r"^ *+[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


def is_finite(value: Column) -> Column:
    """Return false for infinities and for NaN, which Spark orders above infinity."""
    return F.abs(value) < math.inf


def coordinate(text: Column) -> Column:
    """Parse a coordinate string as a double; null unless it is a finite decimal number."""
    value = text.try_cast("double")
    return when(text.rlike(_DECIMAL_NUMBER) & is_finite(value), value)


def point_text(lng_text: Column, lat_text: Column) -> Column:
    """Format a point as well-known text (WKT); null if either coordinate is null."""
    return concat(lit("POINT("), lng_text, lit(" "), lat_text, lit(")"))


def parse_point(text: Column) -> Column:
    """Parse a WKT point into a struct of ``lng`` and ``lat``; null unless both are numeric."""
    lng, lat = (
        coordinate(
            regexp_extract(text, r"^POINT\( *+([^ ]++) ++([^ )]++) *+\)\z", group)
        )
        for group in (1, 2)
    )
    return when(
        lng.isNotNull() & lat.isNotNull(), struct(lng.alias("lng"), lat.alias("lat"))
    )


def has_point() -> Column:
    """Check that the row's ``lng`` and ``lat`` are both non-null."""
    return col("lng").isNotNull() & col("lat").isNotNull()


def has_valid_coordinates() -> Column:
    """Check that the row's ``lng`` and ``lat`` are within their valid ranges."""
    return col("lng").between(-180, 180) & col("lat").between(-90, 90)


def to_cartesian() -> dict[str, Column]:
    """Convert the row's point to Earth-centred ``x``, ``y`` and ``z`` coordinates in metres."""
    lng, lat = radians("lng"), radians("lat")
    unit_vector = {"x": cos(lat) * cos(lng), "y": cos(lat) * sin(lng), "z": sin(lat)}
    return {axis: value * EARTH_RADIUS_M for axis, value in unit_vector.items()}


def distance_m(a: Column, b: Column) -> Column:
    """Return the great-circle distance in metres between two structs with ``lng`` and ``lat``."""
    lat_term = sin(radians(b["lat"] - a["lat"]) / 2)
    lng_term = sin(radians(b["lng"] - a["lng"]) / 2)
    haversine = (
        lat_term * lat_term
        + cos(radians(a["lat"])) * cos(radians(b["lat"])) * lng_term * lng_term
    )
    return (
        2 * EARTH_RADIUS_M * asin(sqrt(when(haversine > 1, 1.0).otherwise(haversine)))
    )
