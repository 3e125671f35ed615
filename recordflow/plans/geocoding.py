"""Jobs that decode geocoder responses, enrich records with areas and maintain the area dimensions."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col

from recordflow.functions import boundaries
from recordflow.functions.geocoder import parse_boundary
from recordflow.functions.points import has_point
from recordflow.operators import areas
from recordflow.operators.columns import parse_distinct_texts
from recordflow.operators.skew import salted_join
from recordflow.operators.spatial import LocalityMap
from recordflow.schemas import AREA_CODES, ARRIVAL_ORDER, DIMENSIONS, POINT_COLUMNS
from recordflow.sources.store import Changes, Store
from recordflow.sources.tables import open_store, read_table, drop_known_rejects
from recordflow.sources.workspace import materialize, materialize_if_needed


def read_latest_responses(
    spark: SparkSession, data_dir: str, localities: DataFrame
) -> DataFrame:
    """Return the latest usable geocoder response for each point."""
    responses = read_table(spark, data_dir, "geocode_responses")
    return areas.latest_response_per_point(
        areas.get_usable_responses(responses, localities)
    )


def area_changes(
    store: Store, responses: DataFrame, order_by: Sequence[str]
) -> Changes:
    """Build changes that insert each new area from its first response by ``order_by`` and log rejected candidates."""
    candidates = materialize(
        areas.select_new_areas(responses, areas.read_stored_areas(store.read), order_by)
    )
    return Changes(append=areas.build_dimension_rows(candidates))


def response_changes(store: Store, responses: DataFrame) -> Changes:
    return area_changes(
        store,
        areas.get_usable_responses(responses, store.read("locality_dim")),
        ["response_id"],
    )


def geocode_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each response's area codes, names, postal code and geometry type. All are null unless it is ``usable``."""
    responses = read_table(spark, data_dir, "geocode_responses").select(
        "response_id", "body"
    )
    return areas.decode_responses(responses).distinct()


def _with_boundary_stats(responses: DataFrame, keep_boundary: bool) -> DataFrame:
    parsed = (
        areas.with_answer(responses)
        .filter("usable")
        .withColumn("boundary", parse_boundary(col("body")))
    )
    boundary = col("boundary")
    return parsed.select(
        *responses.columns,
        boundary.isNotNull().alias("accepted"),
        *(
            stat.alias(name)
            for name, stat in (
                boundaries.counts(boundary) | boundaries.bounding_box(boundary)
            ).items()
        ),
        *(["boundary"] if keep_boundary else []),
    )


def boundary_decode(
    spark: SparkSession, data_dir: str, keep_boundary: bool = False
) -> DataFrame:
    """Report whether each usable response's boundary is ``accepted`` as a MultiPolygon, with its size and bounding box.

    Accepted boundaries are parsed to the type of ``locality_dim.boundary``; set ``keep_boundary`` to include them.
    """
    responses = read_table(spark, data_dir, "geocode_responses").select(
        "response_id", "body"
    )
    add_stats = partial(_with_boundary_stats, keep_boundary=keep_boundary)
    return parse_distinct_texts(responses, "body", add_stats).distinct()


def area_dims_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert each region, district and locality when it first appears in a response. Existing rows are never updated.

    Returns all areas after the insert, with their boundary vertex count and source response ID.
    """
    store = open_store(spark, data_dir, out_dir, *DIMENSIONS)
    changes = response_changes(store, read_table(spark, data_dir, "geocode_responses"))
    store.commit("upsert-areas", drop_known_rejects(store, changes))
    stored_areas = areas.read_stored_areas(
        partial(store.read, origin="response_id bigint"), "response_id"
    )
    vertex_count = array_size(boundaries.boundary_positions(col("boundary"))).alias(
        "vertices"
    )
    return stored_areas.select(
        *areas.AREA_KEY, "area_name", "postal_code", vertex_count, "response_id"
    )


def batch_geocode(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Enrich each record that has coordinates with its geocoded area, and insert new areas into the dimensions.

    Records without a usable response are kept with null codes. Only the backfill sets codes on listing versions.
    """
    store = open_store(spark, data_dir, out_dir, *DIMENSIONS)
    responses = materialize(
        read_latest_responses(spark, data_dir, store.read("locality_dim"))
    )
    records = read_table(spark, data_dir, "listing_records").filter(has_point())
    candidates = areas.with_first_request_order(records, responses, ARRIVAL_ORDER)
    store.commit(
        "geocode-records",
        drop_known_rejects(store, area_changes(store, candidates, ARRIVAL_ORDER)),
    )

    geocode_columns = ["response_id", *AREA_CODES, "postal_code", "new_locality"]
    record_points = records.select("record_id", "listing_id", *POINT_COLUMNS).distinct()
    geocoded = salted_join(
        record_points,
        responses.select(*POINT_COLUMNS, *geocode_columns),
        POINT_COLUMNS,
        like=records,
    )
    return geocoded.select("record_id", "listing_id", *geocode_columns).fillna(
        False, "new_locality"
    )


def area_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each record to a stored locality using a point-in-polygon lookup instead of the geocoder.

    ``matches`` counts the localities that contain the point. Overlaps are resolved by the lowest area codes.
    """
    records = (
        read_table(spark, data_dir, "listing_records")
        .filter(has_point())
        .select("record_id", *POINT_COLUMNS)
    )
    point_localities = LocalityMap.of(
        read_table(spark, data_dir, "locality_dim")
    ).locate(records)
    return (
        salted_join(
            records.distinct(),
            materialize_if_needed(point_localities),
            POINT_COLUMNS,
            like=records,
        )
        .drop(*POINT_COLUMNS)
        .fillna(0, "matches")
    )
