"""Jobs that download listing images and maintain the image registry."""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by

from recordflow.functions.images import inspect_image_response
from recordflow.functions.times import timestamp_literal
from recordflow.operators import assets
from recordflow.operators.downloads import download_images
from recordflow.operators.ordered import KeyedOrder, place
from recordflow.operators.rejects import accepted, rejected
from recordflow.operators.skew import prefilter_by_batch_keys
from recordflow.plans.schedule import DEFAULT_RUN_TIME
from recordflow.plans.sites import RecordedSite
from recordflow.schemas import FETCH_ORDER
from recordflow.sources import files
from recordflow.sources.store import Changes, Store, Written
from recordflow.sources.tables import open_store, read_table, drop_known_rejects
from recordflow.sources.web import Fetch, http_get
from recordflow.sources.workspace import materialize, limit_arrow_batch_size

REGISTERED_COLUMNS = ["listing_id", "asset_no", "asset_path", "fetch_id"]


def _read_registered_images(store: Store, batch: DataFrame) -> DataFrame:
    """Read registry rows for at least the batch's listings. A registry much larger than the batch is scanned once."""
    registry = store.read("listing_asset").select(
        "listing_id", "asset_no", "asset_path"
    )
    filtered = prefilter_by_batch_keys(batch, registry, "listing_id")
    return registry if filtered is registry else materialize(filtered)


def build_registry_changes(
    store: Store,
    images: DataFrame,
    order_by: Sequence[str],
    run_time: datetime,
    like: DataFrame | None = None,
) -> Changes:
    """Build changes that register downloaded images by ``order_by``. Asset number overflows go to ``asset_rejects``.

    ``like`` is a DataFrame that contains every listing in ``images`` and is cheaper to read.
    """
    like = images if like is None else like
    registry = _read_registered_images(store, like)
    numbered = assets.number_new_images(images, registry, order_by, like).withColumn(
        "created_at", timestamp_literal(run_time)
    )
    # Asset number overflow is rare, so only make a second pass over the images if rejects were observed.
    reject_metrics = Observation()
    added = store.write(
        "listing_asset",
        accepted(
            numbered.observe(reject_metrics, count("reject_reason").alias("images"))
        ),
    )
    rejects = rejected(numbered, "images", "listing_id", "asset_path")
    if not reject_metrics.get["images"]:
        rejects = Written.of(rejects, [])
    return Changes(append={"listing_asset": added, "asset_rejects": rejects})


def build_download_changes(
    store: Store, fetches: DataFrame, run_time: datetime
) -> Changes:
    """Build changes that register successful downloads and append the rest to ``fetch_rejects``."""
    validated = assets.judge_fetches(fetches)
    failed = rejected(
        validated, "images", "fetch_id", "listing_id", "asset_url"
    ).distinct()
    return build_registry_changes(
        store, accepted(validated), FETCH_ORDER, run_time
    ) | Changes(append={"fetch_rejects": failed})


def asset_register(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Register successfully downloaded images that are new to their listing, continuing its asset numbering.

    Returns the added images with their source ``fetch_id``.
    """
    store = open_store(spark, data_dir, out_dir, "listing_asset")
    fetches = read_table(spark, data_dir, "asset_fetches")
    changes = store.write_all(
        drop_known_rejects(store, build_download_changes(store, fetches, run_time))
    )
    store.commit("register-images", changes)
    return (
        changes.append["listing_asset"]
        .read(spark)
        .select(*REGISTERED_COLUMNS, "created_at")
    )


def asset_download_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct unregistered gallery images, with their occurrence count and first occurrence."""
    records, registry = (
        read_table(spark, data_dir, name)
        for name in ("listing_records", "listing_asset")
    )
    return assets.download_queue(records, registry)


def image_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each recorded download is a complete image, detecting its format and size from the bytes alone.

    ``verdict`` is the first match among 'no_answer', 'http_error', 'empty', 'not_image', 'broken' and 'ok'.
    """
    limit_arrow_batch_size(spark)
    responses = read_table(spark, data_dir, "image_responses")
    validated = responses.withColumn(
        "found", inspect_image_response(col("status"), col("body"))
    )
    return validated.select("download_id", "found.*").distinct()


def _store_missing_images(
    store: Store,
    data_dir: str,
    image_root: str | None,
    run_time: datetime,
    save_images: Callable[[DataFrame, str], DataFrame],
) -> DataFrame:
    spark = store.spark
    queue = assets.download_queue(
        read_table(spark, data_dir, "listing_records"), store.read("listing_asset")
    )
    attempts = save_images(
        queue.drop("sightings"),
        files.qualify_path(spark, image_root or f"{store.root}/images"),
    )
    log = store.write(
        "download_log", attempts.withColumn("run_time", timestamp_literal(run_time))
    )
    registry_changes = build_registry_changes(
        store, accepted(log.read(spark)), ["record_id", "asset_pos"], run_time
    )
    store.commit(
        "download-images", registry_changes | Changes(append={"download_log": log})
    )
    return log.read(spark).select(
        "listing_id", "asset_url", "asset_path", "bytes", "checksum", "reject_reason"
    )


def download_missing_images(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    image_root: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    connections: int | None = None,
    fetch: Fetch = http_get,
) -> DataFrame:
    """Download every gallery image that is not stored yet, save it under ``image_root`` and register it.

    Logs every attempt to ``download_log`` and returns this run's attempts. Failed downloads and
    invalid or incomplete images stay unregistered, so the next run retries them.
    """
    save_images = partial(
        download_images,
        fetch=fetch,
        connections=connections or spark.sparkContext.defaultParallelism,
    )
    store = open_store(spark, data_dir, out_dir, "listing_asset")
    return _store_missing_images(store, data_dir, image_root, run_time, save_images)


def asset_download_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    image_root: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Like ``download_missing_images``, but replay the responses recorded in ``image_responses``."""
    store = open_store(spark, data_dir, out_dir, "listing_asset")
    return _store_missing_images(
        store, data_dir, image_root, run_time, RecordedSite(spark, data_dir).save_images
    )


def asset_registry_dedup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate the registry by listing and path, keeping the first row, and renumber the assets consecutively.

    Returns the deduplicated registry with each row's previous asset number and original number of copies.
    """
    store = open_store(spark, data_dir, out_dir, "listing_asset")
    images = (
        store.read("listing_asset")
        .filter("asset_path IS NOT NULL")
        .withColumnRenamed("asset_no", "old_asset_no")
    )
    deduplicated = images.groupBy("listing_id", "asset_path").agg(
        F.min("old_asset_no").alias("old_asset_no"),
        min_by("created_at", "old_asset_no").alias("created_at"),
        count("*").alias("copies"),
    )
    renumbered = KeyedOrder(images, ["listing_id"], ["old_asset_no"]).scan(
        deduplicated, asset_no=place()
    )
    columns = [
        "listing_id",
        "asset_no",
        "old_asset_no",
        "asset_path",
        "created_at",
        "copies",
    ]
    return store.publish("listing_asset", renumbered.select(columns)).select(columns)
