"""Data quality reports for map pins and stored locality boundaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, count, count_if, expr, when

from recordflow.functions.points import has_point, has_valid_coordinates
from recordflow.operators import areas
from recordflow.operators.skew import salted_join
from recordflow.operators.spatial import LocalityMap
from recordflow.operators.versions import latest_version
from recordflow.schemas import AREA_CODES, POINT_COLUMNS
from recordflow.sources.tables import read_table
from recordflow.sources.workspace import materialize


def suspect_pins(spark: SparkSession, data_dir: str, shared_from: int = 5) -> DataFrame:
    """Return listings whose latest pin is unlikely to mark the property, making their area codes unreliable.

    ``verdict`` is the first matching rule: 'missing' if both coordinates are null; 'incomplete' if one is;
    'no_pin' for (0, 0); 'swapped' if the pin is in a locality only with latitude and longitude swapped;
    'off_globe' for out-of-range coordinates; 'shared' if at least ``shared_from`` listings use the pin
    (e.g. a town centre); 'unmapped' if it is outside every locality.
    """
    current_versions = materialize(
        latest_version(read_table(spark, data_dir, "listing_version")).select(
            "listing_id", *POINT_COLUMNS
        )
    )
    listings = current_versions.filter(has_point())
    swap_exprs = ["lat AS lng", "lng AS lat"]
    candidate_points = listings.select(*POINT_COLUMNS).unionByName(
        listings.selectExpr(*swap_exprs)
    )
    mapped_points = materialize(
        LocalityMap.of(read_table(spark, data_dir, "locality_dim"))
        .locate(candidate_points)
        .select(*POINT_COLUMNS)
    )
    suspect_reason = (
        when(expr("lng = 0 AND lat = 0"), "no_pin")
        .when(expr("mapped IS NULL AND mapped_if_swapped"), "swapped")
        .when(~has_valid_coordinates(), "off_globe")
        .when(col("listings_at_pin") >= shared_from, "shared")
        .when(col("mapped").isNull(), "unmapped")
    )
    flagged_pins = (
        listings.groupBy(*POINT_COLUMNS)
        .agg(count("*").alias("listings_at_pin"))
        .join(
            mapped_points.selectExpr(*POINT_COLUMNS, "true AS mapped"),
            POINT_COLUMNS,
            "left",
        )
        .join(
            mapped_points.selectExpr(*swap_exprs, "true AS mapped_if_swapped"),
            POINT_COLUMNS,
            "left",
        )
        .select(*POINT_COLUMNS, "listings_at_pin", suspect_reason.alias("verdict"))
        .filter("verdict IS NOT NULL")
    )
    flagged_listings = salted_join(
        listings, flagged_pins, POINT_COLUMNS, "inner"
    ).select("listing_id", *flagged_pins.columns)
    missing_reason = when(coalesce(*POINT_COLUMNS).isNull(), "missing").otherwise(
        "incomplete"
    )
    return flagged_listings.unionByName(
        current_versions.filter(~has_point()).withColumn("verdict", missing_reason),
        allowMissingColumns=True,
    )


def geocoder_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ``points`` most recently geocoded to each locality and how many are ``inside`` its stored boundary.

    Low ``agreement`` indicates that the boundary has changed since it was stored, so the boundary-based
    backfill is unreliable for that locality. ``agreement`` is null where no boundary is stored.
    """
    responses = areas.decode_responses(
        read_table(spark, data_dir, "geocode_responses")
    ).filter("usable")
    geocoded_points = (
        areas.latest_response_per_point(responses)
        .filter(areas.codes_not_null(AREA_CODES))
        .select(*POINT_COLUMNS, *AREA_CODES)
    )
    return (
        LocalityMap.of(read_table(spark, data_dir, "locality_dim"))
        .check(geocoded_points)
        .groupBy(*AREA_CODES)
        .agg(
            count("*").alias("points"),
            count_if("inside").alias("inside"),
            avg(when(col("has_boundary"), col("inside").cast("int"))).alias(
                "agreement"
            ),
        )
    )
