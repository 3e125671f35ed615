"""Streaming ingestion of pages, download results and geocoder responses."""

from collections.abc import Callable
from datetime import datetime
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from recordflow.functions.times import utc_now
from recordflow.operators.areas import AREA_KEY, read_stored_areas
from recordflow.plans.geocoding import response_changes
from recordflow.plans.images import REGISTERED_COLUMNS, build_download_changes
from recordflow.plans.ingest import DEFAULT_JOB, CrawlLookups, IngestRun, typed_cards
from recordflow.plans.schedule import DEFAULT_RUN_TIME
from recordflow.schemas import DIMENSIONS, STORED_TABLES
from recordflow.sources.store import Changes, Store
from recordflow.sources.tables import open_store
from recordflow.sources.workspace import run_concurrently, spread
from recordflow.streaming.batches import commit_batches
from recordflow.streaming.replay import DEFAULT_BATCHES, replay

_IMAGES_QUERY = "stream-images"
_AREAS_QUERY = "stream-areas"


def follow_pages(
    run: IngestRun,
    lookups_for: Callable[[DataFrame], CrawlLookups],
    pages: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Update versions, dimensions and the image registry from each batch of page snapshots, as part of ``run``."""
    store = run.store
    run.begin()

    def build_changes(batch_df: DataFrame) -> Changes:
        new_cards = typed_cards(spread(batch_df))
        if "parsed_cards" in store:
            ingested_snapshots = (
                run.written("parsed_cards").filter("card_pos = 0").select("snapshot_id")
            )
            new_cards = new_cards.join(ingested_snapshots, "snapshot_id", "left_anti")
        staged_cards = store.write("parsed_cards", new_cards)
        cards = staged_cards.read(store.spark)
        lookups = lookups_for(cards)
        staged_changes = run_concurrently(
            store.spark,
            lambda: store.write_all(run.version_changes(cards)),
            lambda: store.write_all(run.area_changes(cards, lookups)),
            lambda: store.write_all(run.image_changes(cards, lookups)),
        )
        return reduce(
            or_, staged_changes, Changes(append={"parsed_cards": staged_cards})
        )

    return commit_batches(
        pages.drop("url"), store, run.step("batch"), build_changes, every
    )


def stream_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    job_name: str = DEFAULT_JOB,
    run_time: datetime = DEFAULT_RUN_TIME,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Replay the page snapshots as a stream within a single ingest run, and return the added rows.

    The result matches the batch ingest regardless of micro-batch boundaries.
    """
    run = IngestRun(
        open_store(spark, data_dir, out_dir, *STORED_TABLES), job_name, run_time
    )
    if not run.has_done("log"):
        lookups = CrawlLookups.read(data_dir, run.store).materialized()
        start_query = partial(follow_pages, run, lambda cards: lookups)
        replay(
            data_dir,
            run.store,
            run.step("pages"),
            {"search_pages": ["run_id", "html"]},
            start_query,
            batches,
        )
        run.finish()
    return run.added_rows()


def follow_fetches(
    store: Store, fetches: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Register the images from each batch of download results."""
    return commit_batches(
        fetches,
        store,
        _IMAGES_QUERY,
        lambda batch_df: build_download_changes(store, batch_df, utc_now()),
        every,
    )


def stream_asset_register(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Replay the download results as a stream into the registry, and return the newly registered images."""
    store = open_store(spark, data_dir, out_dir, "listing_asset")
    feeds = {"asset_fetches": ["listing_id", "asset_url", "fetched_ok"]}
    replay(
        data_dir, store, _IMAGES_QUERY, feeds, partial(follow_fetches, store), batches
    )
    return store.written_by(_IMAGES_QUERY, "listing_asset").select(REGISTERED_COLUMNS)


def follow_responses(
    store: Store, responses: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Insert new areas from each batch of geocoder responses."""
    bodies = responses.select("response_id", "body")
    return commit_batches(
        bodies, store, _AREAS_QUERY, partial(response_changes, store), every
    )


def stream_area_dims(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Replay the geocoder responses as a stream into the three dimension tables, and return the inserted areas."""
    store = open_store(spark, data_dir, out_dir, *DIMENSIONS)
    replay(
        data_dir,
        store,
        _AREAS_QUERY,
        {"geocode_responses": ["body"]},
        partial(follow_responses, store),
        batches,
    )
    inserted_areas = read_stored_areas(
        partial(store.written_by, _AREAS_QUERY), "response_id"
    )
    return inserted_areas.select(*AREA_KEY, "area_name", "postal_code", "response_id")
