"""Cluster listings by location into compact market zones.

A single k-means run on the listings often converges to a poor local optimum because of a few distant
outliers. Spark therefore first reduces the listings to many micro-clusters. The best of several
cheap restarts on their weighted centres is then refined on all listings until it converges.
"""

import math

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, avg, col, expr

from recordflow.functions.points import has_valid_coordinates
from recordflow.models.training import save_models, saved_facts
from recordflow.operators.versions import latest_version
from recordflow.schemas import POINT_COLUMNS
from recordflow.sources.store import Changes, Store
from recordflow.sources.tables import open_store, read_table
from recordflow.sources.workspace import materialize_with_count

_MODEL_NAME = "zones"
_CLUSTERS_PER_ZONE = 16
_NUM_RESTARTS = 30
_MAX_ITERATIONS = 20
# Refinement has converged when updating the centres lowers the cost by at most this fraction.
_CONVERGENCE_TOLERANCE = 1e-3


def _run_weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, zones: int, seed: int
) -> tuple[float, list[list[float]]]:
    """Run weighted k-means++ once and return the cost and centres."""
    rng = np.random.default_rng(seed)

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centres) ** 2).sum(axis=2)

    centres, sampling_weights = np.empty((0, 2)), weights
    while len(centres) < zones and sampling_weights.any():
        centres = np.vstack(
            [centres, rng.choice(points, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * squared_distances(centres).min(axis=1)
    for _ in range(_MAX_ITERATIONS):
        labels = squared_distances(centres).argmin(axis=1)
        centres = np.array(
            [
                np.average(points[labels == z], axis=0, weights=weights[labels == z])
                for z in np.unique(labels)
            ]
        )
    return weights @ squared_distances(centres).min(axis=1), sorted(centres.tolist())


def fit_centres(listings: DataFrame, zones: int) -> list[list[float]]:
    """Fit at most ``zones`` centres, each as [lng, lat]. Requires at least one listing."""
    kmeans_model = KMeans(
        k=zones * _CLUSTERS_PER_ZONE, initSteps=3, maxIter=3, seed=1
    ).fit(listings.select(array_to_vector(array(*POINT_COLUMNS)).alias("features")))
    points = np.array(kmeans_model.clusterCenters())
    weights = np.array(kmeans_model.summary.clusterSizes, float)[: len(points)]
    centres = min(
        _run_weighted_kmeans(points[weights > 0], weights[weights > 0], zones, seed)
        for seed in range(_NUM_RESTARTS)
    )[1]
    while True:
        by_zone = listings.withColumn("zone", _nearest_centre(centres)).groupBy(
            "zone.zone_no"
        )
        zone_stats = by_zone.agg(
            avg("lng"), avg("lat"), F.count("*"), F.sum(col("zone.distance") ** 2)
        ).collect()
        cost_reduction = sum(
            size * math.dist((lng, lat), centres[zone]) ** 2
            for zone, lng, lat, size, _ in zone_stats
        )
        new_centres = sorted(
            [round(lng, 9), round(lat, 9)] for _, lng, lat, _, _ in zone_stats
        )
        if new_centres == centres or cost_reduction <= _CONVERGENCE_TOLERANCE * sum(
            cost for *_, cost in zone_stats
        ):
            return new_centres
        centres = new_centres


def _centre_structs(centres: list[list[float]], *leading_fields: str) -> str:
    fields = [
        *leading_fields,
        "{no} AS zone_no",
        "{lng!r}D AS centre_lng",
        "{lat!r}D AS centre_lat",
    ]
    structs = (
        f"struct({', '.join(fields)})".format(no=zone_no, lng=lng, lat=lat)
        for zone_no, (lng, lat) in enumerate(centres)
    )
    return f"array({', '.join(structs)})"


def _nearest_centre(centres: list[list[float]]) -> Column:
    return array_min(
        expr(
            _centre_structs(
                centres, "hypot(lng - {lng!r}D, lat - {lat!r}D) AS distance"
            )
        )
    )


def assign_zones(store: Store, listings: DataFrame) -> DataFrame:
    """Add ``zone_no``, ``centre_lng`` and ``centre_lat`` of the nearest saved centre, by Euclidean distance in degrees."""
    with_zone = listings.withColumn(
        "zone", _nearest_centre(saved_facts(store, _MODEL_NAME)["centres"])
    )
    return with_zone.select(
        *listings.columns, "zone.zone_no", "zone.centre_lng", "zone.centre_lat"
    )


def market_zones(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, zones: int = 16
) -> DataFrame:
    """Fit the zones, save their centres as ``zone_centres``, and return each geolocated listing with its zone."""
    latest = latest_version(read_table(spark, data_dir, "listing_version"))
    # The source site uses (0, 0) as a placeholder for missing coordinates.
    geolocated = (
        latest.filter(has_valid_coordinates())
        .filter("lng != 0 OR lat != 0")
        .select("listing_id", *POINT_COLUMNS)
    )
    listings, count = materialize_with_count(geolocated)
    centres = fit_centres(listings, zones) if count else [[0.0, 0.0]]
    centres_df = spark.sql(f"SELECT inline({_centre_structs(centres)})")
    store = open_store(spark, data_dir, out_dir)
    save_models(
        store,
        _MODEL_NAME,
        {},
        Changes(replace={"zone_centres": centres_df}, facts={"centres": centres}),
    )
    return assign_zones(store, listings)
