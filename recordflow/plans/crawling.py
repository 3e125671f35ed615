"""Jobs that fetch the feeds: search pages, detail pages, geocoder responses and images.

Every response is stored raw, so the ingest can be replayed without refetching. A failed request
never fails the job; it is written to ``failed_requests`` with its reason.
"""

from collections.abc import Callable
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    isnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    struct,
    to_json,
    xxhash64,
)

from recordflow.functions.points import has_point
from recordflow.functions.times import timestamp_literal
from recordflow.operators import areas, assets
from recordflow.operators.cards import drop_fatal_rejects
from recordflow.operators.extraction import latest_galleries
from recordflow.operators.rejects import rejected
from recordflow.plans.ingest import DEFAULT_JOB, IngestRun, run_stages, typed_cards
from recordflow.plans.schedule import DEFAULT_RUN_TIME
from recordflow.plans.sites import DEFAULT_CONNECTIONS, LiveSite, RecordedSite, Site
from recordflow.schemas import POINT_COLUMNS, STORED_TABLES
from recordflow.sources import files
from recordflow.sources.store import Changes, Store
from recordflow.sources.tables import input_signature, open_store
from recordflow.sources.web import Fetch, http_get
from recordflow.sources.workspace import run_concurrently, spread

# Columns that identify a request in each feed.
_REQUEST_KEYS = {
    "search_pages": ["run_id", "page_no"],
    "detail_pages": ["run_id", "url"],
    "geocode_responses": POINT_COLUMNS,
    "asset_fetches": ["listing_id", "asset_url"],
}


def _fetch_geocode_responses(site: Site, df: DataFrame, last_id: Column) -> DataFrame:
    """Fetch one response per distinct point. IDs start after ``last_id`` because a point's highest ID takes precedence."""
    responses = site.geocoder_answers(
        df.filter(has_point()).select(*POINT_COLUMNS).distinct()
    )
    return responses.withColumn(
        "response_id", last_id + 1 + monotonically_increasing_id()
    )


def _download_missing_images(
    site: Site, run: IngestRun, visits: DataFrame, image_root: str
) -> DataFrame:
    """Download the images in the visited galleries that are not yet registered for their listing."""
    images = (
        visits.filter("listing_id IS NOT NULL")
        .select("listing_id", posexplode("asset_urls").alias("asset_pos", "asset_url"))
        .filter("asset_url IS NOT NULL")
        .groupBy("listing_id", "asset_url")
        .agg(F.min("asset_pos").alias("asset_pos"))
    )
    missing_images = assets.not_registered(
        assets.with_asset_path(images), run.store.read("listing_asset")
    )
    return site.save_images(missing_images, image_root).withColumns(
        {
            "fetch_id": xxhash64(
                timestamp_literal(run.run_time), "listing_id", "asset_url"
            ),
            "run_id": lit(int(f"{run.run_time:%Y%m%d%H%M%S}")),
            "requested_at": timestamp_literal(run.run_time),
            "fetched_at": timestamp_literal(run.run_time),
            "fetched_ok": isnull("reject_reason"),
        }
    )


def _failed_requests(feed_store: Store, run: IngestRun) -> DataFrame:
    failures = (
        rejected(
            feed_store.written_by("crawl/", feed).withColumn(
                "request", to_json(struct(*key_cols))
            ),
            feed,
            "request",
        )
        for feed, key_cols in _REQUEST_KEYS.items()
    )
    run_metadata = {
        "job_name": lit(run.job_name),
        "run_time": timestamp_literal(run.run_time),
    }
    return reduce(DataFrame.unionByName, failures).withColumns(run_metadata)


def crawl(
    site: Site,
    run: IngestRun,
    source_id: str,
    first_page: int,
    end_page: int | None,
    image_root: str | None = None,
) -> DataFrame:
    """Crawl the site identified by ``source_id`` and ingest it as ``run``. Return the rows added to the store.

    Each link, point and new image is requested once, however many cards reference it. The feeds are
    stored under ``<store>/crawls``, and a restarted run fetches only the missing feeds.
    Rows for registered images include the ``checksum`` of the saved file.
    """
    store = run.store
    image_root = files.qualify_path(store.spark, image_root or f"{store.root}/images")
    feed_store = Store(
        store.spark,
        f"{store.root}/crawls/{run.job_name}/{run.run_time:%Y%m%dT%H%M%S.%f}",
    )

    def get_or_fetch_feed(table: str, fetch_feed: Callable[[], DataFrame]) -> DataFrame:
        feed_store.once(f"crawl/{table}", lambda: Changes(append={table: fetch_feed()}))
        return feed_store.read(table)

    def fetch_details_and_images(cards: DataFrame) -> None:
        links = (
            cards.filter("detail_url IS NOT NULL")
            .selectExpr("run_id", "detail_url AS url")
            .distinct()
        )
        galleries = latest_galleries(
            get_or_fetch_feed("detail_pages", lambda: site.detail_pages(links))
        )
        get_or_fetch_feed(
            "asset_fetches",
            lambda: _download_missing_images(
                site, run, assets.gallery_visits(cards, galleries), image_root
            ),
        )

    run.begin(f"{source_id}, pages {first_page} to {end_page}")
    if not run.has_done("log"):
        pages = get_or_fetch_feed(
            "search_pages", lambda: site.search_pages(first_page, end_page)
        )
        store.once(
            run.step("cards"),
            lambda: Changes(append={"parsed_cards": typed_cards(spread(pages))}),
        )
        cards = drop_fatal_rejects(run.written("parsed_cards"))
        run_concurrently(
            store.spark,
            lambda: fetch_details_and_images(cards),
            lambda: get_or_fetch_feed(
                "geocode_responses",
                lambda: _fetch_geocode_responses(site, cards, lit(0)),
            ),
        )
        store.once(
            run.step("requests"),
            lambda: Changes(
                append={"failed_requests": _failed_requests(feed_store, run)}
            ),
        )
        run_stages(run, feed_store.root)
    added_rows = run.added_rows()
    if "asset_fetches" not in feed_store:
        return added_rows.withColumn("checksum", lit(None).cast("string"))
    downloads = feed_store.read("asset_fetches", "asset_path string")
    downloads = downloads.selectExpr(
        "'listing_asset' AS table_name", "asset_path AS detail", "checksum"
    )
    return added_rows.join(downloads, ["table_name", "detail"], "left").select(
        *added_rows.columns, "checksum"
    )


def crawl_and_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    job_name: str = DEFAULT_JOB,
    run_time: datetime = DEFAULT_RUN_TIME,
    first_page: int = 1,
    end_page: int | None = None,
    image_root: str | None = None,
) -> DataFrame:
    """Replay and ingest the crawl recorded in ``data_dir``, for pages with ``first_page <= page_no < end_page``.

    Use this to test the weekly run, or to rebuild a store and its images, without contacting the site. A
    restart with the same job name and run time resumes where it stopped. Returns the added rows.
    """
    run = IngestRun(
        open_store(spark, data_dir, out_dir, *STORED_TABLES), job_name, run_time
    )
    signature = input_signature(
        spark,
        data_dir,
        "search_pages",
        "detail_pages",
        "geocode_responses",
        "image_responses",
    )
    return crawl(
        RecordedSite(spark, data_dir), run, signature, first_page, end_page, image_root
    )


def crawl_live_site(
    spark: SparkSession,
    site_url: str,
    geocoder_url: str,
    store_dir: str,
    job_name: str = DEFAULT_JOB,
    run_time: datetime = DEFAULT_RUN_TIME,
    first_page: int = 1,
    end_page: int = 2,
    image_root: str | None = None,
    connections: int = DEFAULT_CONNECTIONS,
    fetch: Fetch = http_get,
) -> DataFrame:
    """Run the weekly crawl of pages with ``first_page <= page_no < end_page`` and ingest them into a store.

    A restart with the same job name and run time resumes where it stopped. Returns the added rows.
    """
    run = IngestRun(
        open_store(spark, store_dir, store_dir, *STORED_TABLES), job_name, run_time
    )
    site = LiveSite(spark, site_url, geocoder_url, run_time, fetch, connections)
    return crawl(site, run, site_url, first_page, end_page, image_root)


def _geocode_pending_points(site: Site, store: Store) -> DataFrame:
    existing_responses = store.read("geocode_responses")
    resolved = (
        areas.decode_responses(existing_responses)
        .filter("usable")
        .select(*POINT_COLUMNS)
        .distinct()
    )
    pending = (
        areas.pending_versions(store.read("listing_version"))
        .select(*POINT_COLUMNS)
        .distinct()
    )
    last_id = existing_responses.agg(coalesce(F.max("response_id"), lit(0))).scalar()
    response_files = store.write(
        "geocode_responses",
        _fetch_geocode_responses(
            site, pending.join(resolved, POINT_COLUMNS, "left_anti"), last_id
        ),
    )
    store.commit("ask-geocoder", Changes(append={"geocode_responses": response_files}))
    return areas.decode_responses(
        response_files.read(store.spark).select(*POINT_COLUMNS, "reject_reason", "body")
    )


def ask_geocoder(
    spark: SparkSession,
    data_dir: str,
    geocoder_url: str,
    out_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    connections: int = DEFAULT_CONNECTIONS,
    fetch: Fetch = http_get,
) -> DataFrame:
    """Send one geocoder request for each pending point without a usable response, ahead of a backfill.

    The responses are appended to ``geocode_responses`` and returned decoded. A point whose response
    is not ``usable`` is retried on the next run.
    """
    store = open_store(spark, data_dir, out_dir, "listing_version", "geocode_responses")
    return _geocode_pending_points(
        LiveSite(spark, geocoder_url, geocoder_url, run_time, fetch, connections), store
    )


def geocode_fetch(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the responses recorded in ``data_dir`` for a store's pending points, avoiding live geocoder requests.

    Returns each such point with its decoded response, or with the ``reject_reason`` 'not_recorded'.
    """
    store_dir = open_store(spark, data_dir, out_dir, "listing_version").root
    store = open_store(spark, store_dir, store_dir, "geocode_responses")
    return _geocode_pending_points(RecordedSite(spark, data_dir), store)
