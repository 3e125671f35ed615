"""Parse JSON responses from the geocoding service. Malformed bodies never raise an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    concat,
    crc32,
    flatten,
    forall,
    from_json,
    get,
    isnotnull,
    lit,
    regexp_replace,
    size,
    struct,
    transform,
    when,
)

from recordflow.schemas import BOUNDARY_TYPE

# Maps the service's property names to column names.
PROPERTIES = {
    "dpto": "region_code",
    "dpto_desc": "region_name",
    "distrito": "district_code",
    "dist_desc": "district_name",
    "barloc": "locality_code",
    "barloc_desc": "locality_name",
    "cod_post": "postal_code",
}

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_PROPERTY_TYPES = ", ".join(f"{name}: string" for name in PROPERTIES)
_RESPONSE_SCHEMA = f"struct<properties: struct<{_PROPERTY_TYPES}>, geometry: struct<type: string>, end_mark: string>"
# Spark normalizes these numbers when reading them as strings (1.50 becomes 1.5), so they are quoted first.
_NON_CANONICAL_NUMBER = (
    rf'("(?:{"|".join(PROPERTIES)}|type)"\s*+:\s*+)'
    r"(-0|-?(?:0|[1-9][0-9]*+)(?=[.eE])(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=[\s,}])"
)


def parse_geocoder_response(body: Column) -> Column:
    """Parse a response into a struct of codes, names, postal code and ``geometry_type``; null if invalid.

    A valid body is exactly one JSON object whose ``properties`` is an object. Spark's parser ignores
    trailing content, so the body is wrapped in an array with its checksum as a sentinel second
    element. The parser only reaches the sentinel if the body ends cleanly.
    """
    checksum = crc32(body).cast("string")
    quoted = regexp_replace(body, _NON_CANONICAL_NUMBER, '$1"$2"')
    wrapped = concat(lit("["), quoted, lit(',{"end_mark":"'), checksum, lit('"}]'))

    def extract_fields(items: Column) -> Column:
        response = get(items, 0)
        is_complete = (array_size(items) == 2) & (get(items, 1)["end_mark"] == checksum)
        fields = [
            response["properties"][name].alias(column)
            for name, column in PROPERTIES.items()
        ]
        geometry_type = response["geometry"]["type"].alias("geometry_type")
        return when(
            is_complete & response["properties"].isNotNull(),
            struct(*fields, geometry_type),
        )

    return transform(
        array(from_json(wrapped, f"array<{_RESPONSE_SCHEMA}>", STRICT_JSON)),
        extract_fields,
    )[0]


def parse_boundary(body: Column) -> Column:
    """Parse the boundary from a valid response; null unless it is a MultiPolygon with well-formed positions."""

    def extract_boundary(geometry: Column) -> Column:
        polygons = geometry["coordinates"]
        # flatten returns null if any polygon or ring is null.
        well_formed = forall(
            flatten(flatten(polygons)),
            lambda position: (size(position) >= 2) & forall(position, isnotnull),
        )
        return when(
            (geometry["type"] == "MultiPolygon") & well_formed, _drop_altitude(polygons)
        )

    feature = from_json(
        body,
        f"geometry struct<type: string, coordinates: {BOUNDARY_TYPE}>",
        STRICT_JSON,
    )
    return transform(array(feature["geometry"]), extract_boundary)[0]


def _drop_altitude(polygons: Column) -> Column:
    return transform(
        polygons,
        lambda rings: transform(
            rings, lambda ring: transform(ring, lambda coords: F.slice(coords, 1, 2))
        ),
    )
