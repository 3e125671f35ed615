"""Backfill area codes for stored versions that have a point but no area yet.

The codes of a listing's latest resolvable pending version are applied to all its versions. Only files
with changed codes are rewritten, and they replace the old files atomically, together with the
``area_decisions`` table. The backfill is therefore idempotent: a rerun is a no-op if the previous run
committed and neither the history nor the source of the area lookup has changed since.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from recordflow.operators import areas
from recordflow.operators.skew import salted_join
from recordflow.operators.spatial import LocalityMap
from recordflow.operators.versions import latest_version
from recordflow.plans.geocoding import area_changes, read_latest_responses
from recordflow.plans.schedule import DEFAULT_RUN_TIME
from recordflow.schemas import AREA_CODES, DIMENSIONS, POINT_COLUMNS
from recordflow.sources.keyed import files_to_rewrite
from recordflow.sources.store import CHANGED_COLUMNS, Changes, Store, Written
from recordflow.sources.tables import input_signature, open_store, read_table
from recordflow.sources.workspace import materialize, run_concurrently

_VERSION_KEY = ["listing_id", "version_no"]


def _code_changes(store: Store, area_lookup: DataFrame) -> Changes:
    """Resolve each listing's codes by joining its pending points to ``area_lookup``, and rewrite the affected history files."""
    spark = store.spark
    history = store.locate("listing_version")
    pending = areas.pending_versions(history.read(spark)).select(
        *_VERSION_KEY, *POINT_COLUMNS
    )
    source_versions = latest_version(
        salted_join(pending, area_lookup, POINT_COLUMNS, "inner")
    )
    decision_files = store.write(
        "area_decisions",
        source_versions.withColumnRenamed("version_no", "source_version_no"),
    )
    decisions = decision_files.read(spark)

    affected_files, unchanged_paths = files_to_rewrite(
        spark, history, lambda df: areas.versions_with_changed_codes(df, decisions)
    )
    rewritten_files = store.write(
        "listing_version", areas.overwrite_codes(affected_files.read(spark), decisions)
    )
    tables = {
        "listing_version": Written(
            unchanged_paths + rewritten_files.paths, history.ddl
        ),
        "area_decisions": decision_files,
    }
    return Changes(replace=tables, facts={CHANGED_COLUMNS: list(AREA_CODES)})


def _backfill(
    store: Store, step: str, build_changes: Callable[[], Changes], origin: str
) -> DataFrame:
    """Commit ``step`` unless it is already the history's last change. Return all codes with their decision's ``origin`` column."""
    if (
        store.log[store.last_change("listing_version") - 1]["step"] != step
        or "area_decisions" not in store
    ):
        store.commit(step, build_changes())
    codes = store.read("listing_version").select(*_VERSION_KEY, *AREA_CODES)
    return salted_join(
        codes, store.read("area_decisions").select("listing_id", origin), ["listing_id"]
    )


def area_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Backfill area codes from geocoder responses and insert any new areas into the dimension tables.

    Returns the resulting codes for every version, with the ID of the response they came from.
    """
    store = open_store(spark, data_dir, out_dir, "listing_version", *DIMENSIONS)

    def build_changes() -> Changes:
        pending = areas.pending_versions(store.read("listing_version"))
        responses = materialize(
            read_latest_responses(spark, data_dir, store.read("locality_dim"))
        )
        area_lookup = responses.select(*POINT_COLUMNS, *AREA_CODES, "response_id")
        candidate_areas = areas.with_first_request_order(
            pending, responses, _VERSION_KEY
        )
        new_codes, new_areas = run_concurrently(
            spark,
            lambda: _code_changes(store, area_lookup),
            lambda: store.write_all(area_changes(store, candidate_areas, _VERSION_KEY)),
        )
        return new_codes | new_areas

    signature = input_signature(spark, data_dir, "geocode_responses")
    return _backfill(
        store,
        f"backfill-from-answers/{run_time.isoformat()}/{signature}",
        build_changes,
        "response_id",
    )


def area_backfill_spatial(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Backfill area codes from the stored locality boundaries.

    Returns the resulting codes for every version, with the version whose point determined them.
    """
    store = open_store(spark, data_dir, out_dir, "listing_version", "locality_dim")

    def build_changes() -> Changes:
        pending = areas.pending_versions(store.read("listing_version"))
        return _code_changes(
            store, LocalityMap.of(store.read("locality_dim")).locate(pending)
        )

    signature = input_signature(spark, store.root, "locality_dim")
    return _backfill(
        store,
        f"backfill-from-boundaries/{run_time.isoformat()}/{signature}",
        build_changes,
        "source_version_no",
    )


def pending_geocode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per point pending geocoding, with its row, listing and attempt counts and earliest creation time."""
    pending_points = (
        areas.pending_versions(read_table(spark, data_dir, "listing_version"))
        .groupBy(*POINT_COLUMNS)
        .agg(
            count("*").alias("pending_rows"),
            count_distinct("listing_id").alias("listings"),
            F.min("created_at").alias("waiting_since"),
        )
    )
    responses = read_table(spark, data_dir, "geocode_responses")
    attempt_counts = responses.groupBy(*POINT_COLUMNS).agg(
        count_distinct("response_id").alias("attempts")
    )
    return pending_points.join(attempt_counts, POINT_COLUMNS, "left").fillna(
        0, "attempts"
    )
