"""Geospatial reports: nearby comparables, listing density, shared borders, hotspots and price imputation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, floor, shiftleft, struct

from recordflow.functions.boundaries import surface_km2
from recordflow.functions.points import has_valid_coordinates
from recordflow.operators.borders import find_shared_borders, propagate_values
from recordflow.operators.components import with_component
from recordflow.operators.medians import median_by
from recordflow.operators.nearest import find_nearest_listings
from recordflow.operators.skew import with_group_totals
from recordflow.operators.versions import latest_version
from recordflow.reports.prices import FOR_SALE, unit_prices
from recordflow.schemas import AREA_CODES, POINT_COLUMNS
from recordflow.sources.tables import read_table
from recordflow.sources.workspace import (
    materialize,
    materialize_if_needed,
    run_concurrently,
)

CELLS_PER_DEGREE = 200


def nearby_comparables(
    spark: SparkSession, data_dir: str, count: int = 5, radius_m: float = 1000.0
) -> DataFrame:
    """Return each listing's ``count`` nearest neighbours of the same deal and property type within ``radius_m``."""
    segment_cols = ["deal_type", "property_type"]
    latest = (
        latest_version(read_table(spark, data_dir, "listing_version"))
        .filter(has_valid_coordinates())
        .dropna(subset=segment_cols)
    )
    listings = materialize_if_needed(
        latest.select("listing_id", *segment_cols, *POINT_COLUMNS, "price", "currency")
    )
    return find_nearest_listings(listings, segment_cols, count, radius_m).selectExpr(
        "listing_id",
        "neighbour_no",
        "neighbour.listing_id AS neighbour_id",
        "distance_m",
        "neighbour.price",
        "neighbour.currency",
    )


def locality_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each locality's area, listing count and listings per square kilometre, using the latest versions."""
    latest = latest_version(read_table(spark, data_dir, "listing_version"))
    listing_counts = latest.groupBy(*AREA_CODES).agg(F.count("*").alias("listings"))
    return (
        read_table(spark, data_dir, "locality_dim")
        .select(*AREA_CODES, surface_km2(col("boundary")).alias("area_km2"))
        .join(listing_counts, AREA_CODES, "left")
        .fillna(0, "listings")
        .withColumn(
            "listings_per_km2",
            expr("IF(area_km2 > 0, try_divide(listings, area_km2), NULL)"),
        )
    )


def locality_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of localities that share an edge, in both directions, with their shared border length."""
    neighbour_cols = [
        col(f"other.{code}").alias(f"other_{code}") for code in AREA_CODES
    ]
    borders = find_shared_borders(read_table(spark, data_dir, "locality_dim"))
    return borders.select("area.*", *neighbour_cols, "shared_edges", "border_m")


def locality_price_fill(
    spark: SparkSession, data_dir: str, deal_type: str = FOR_SALE, currency: str = "USD"
) -> DataFrame:
    """Return the price per square metre of every locality, imputing it for those without listings.

    A locality with listings gets their median and ``hops`` 0. Any other gets the mean of its neighbours
    that are one hop closer to a locality with listings, or nulls if none is reachable through shared borders.
    """
    localities = read_table(spark, data_dir, "locality_dim")
    area_key = struct(*AREA_CODES).alias("area")
    listings = unit_prices(spark, data_dir).filter(
        (col("deal_type") == deal_type) & (col("currency") == currency)
    )
    borders, seed_prices = run_concurrently(
        spark,
        lambda: materialize(find_shared_borders(localities).select("area", "other")),
        lambda: materialize(
            median_by(listings, AREA_CODES, "unit_price").select(
                area_key, col("median").alias("value")
            )
        ),
    )
    prices = localities.select(area_key).join(
        propagate_values(seed_prices, borders), "area", "left"
    )
    return prices.select("area.*", "hops", col("value").alias("unit_price"))


def _cell_id(x: Column, y: Column) -> Column:
    return shiftleft(x.cast("bigint"), 32) + y


def listing_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous areas of high listing density, regardless of administrative borders.

    A grid cell is dense if it has more listings than the average non-empty cell. A hotspot is a connected
    component of adjacent dense cells. Returns each dense cell with its hotspot's first cell and totals.
    """
    x, y = col("cell_x"), col("cell_y")
    cells = materialize(
        latest_version(read_table(spark, data_dir, "listing_version"))
        .filter(has_valid_coordinates())
        .groupBy(
            floor(col("lng") * CELLS_PER_DEGREE).cast("int").alias("cell_x"),
            floor(col("lat") * CELLS_PER_DEGREE).cast("int").alias("cell_y"),
        )
        .agg(F.count("*").alias("listings"))
    )
    density_threshold = cells.selectExpr(
        "sum(listings) DIV greatest(count(*), 1)"
    ).scalar()
    dense_cells = cells.filter(col("listings") > density_threshold).withColumn(
        "cell", _cell_id(x, y)
    )
    forward_neighbours = array(
        *(_cell_id(x + dx, y + dy) for dx, dy in [(0, 1), (1, -1), (1, 0), (1, 1)])
    )
    edges = dense_cells.select(
        col("cell").alias("a"), explode(forward_neighbours).alias("b")
    ).join(dense_cells.selectExpr("cell AS b"), "b", "left_semi")
    hotspots = with_group_totals(
        materialize_if_needed(with_component(dense_cells, "cell", edges)),
        "component",
        first=F.min(struct(x.alias("hotspot_x"), y.alias("hotspot_y"))),
        hotspot_cells=F.count("*"),
        hotspot_listings=F.sum("listings"),
    )
    return hotspots.select(
        "cell_x", "cell_y", "listings", "first.*", "hotspot_cells", "hotspot_listings"
    )
