"""Run the streaming jobs on live inbox directories."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from recordflow.operators.spatial import LocalityMap
from recordflow.plans.ingest import DEFAULT_JOB, CrawlLookups, IngestRun
from recordflow.plans.schedule import DEFAULT_RUN_TIME
from recordflow.sources.store import Store
from recordflow.streaming import ingest, listings, monitoring
from recordflow.streaming.batches import read_feed_stream


def _follow_area_activity(
    store: Store, records: DataFrame, every: str | None
) -> StreamingQuery:
    localities = LocalityMap.of(store.read("locality_dim")).materialized()
    return monitoring.follow_area_activity(store, localities, records, every)


# Stream name -> (function that starts the query, input feeds).
STREAMS = {
    "versions": (listings.follow_versions, ["listing_records"]),
    "price_drops": (listings.follow_price_drops, ["listing_records"]),
    "images": (ingest.follow_fetches, ["asset_fetches"]),
    "areas": (ingest.follow_responses, ["geocode_responses"]),
    "area_activity": (_follow_area_activity, ["listing_records"]),
    "crawl_sessions": (monitoring.follow_crawl_sessions, ["listing_records"]),
    "download_matches": (
        monitoring.follow_download_matches,
        ["listing_records", "asset_fetches"],
    ),
}


def watch(
    spark: SparkSession,
    stream: str,
    inbox_dir: str,
    store_dir: str,
    every: str | None = None,
    max_batch_bytes: int | None = None,
) -> None:
    """Stream the files that arrive in ``<inbox_dir>/<feed>.parquet/`` into a store.

    ``stream`` is one of versions, price_drops, images, areas, area_activity, crawl_sessions and
    download_matches. ``every`` is the trigger interval; if omitted, the query stops once it has caught up.
    """
    if stream not in STREAMS:
        raise ValueError(f"unknown stream {stream}; choose from {', '.join(STREAMS)}")
    start_query, feeds = STREAMS[stream]
    input_streams = [
        read_feed_stream(spark, f"{inbox_dir}/{feed}.parquet", feed, max_batch_bytes)
        for feed in feeds
    ]
    start_query(Store(spark, store_dir), *input_streams, every).awaitTermination()


def watch_pages(
    spark: SparkSession,
    inbox_dir: str,
    store_dir: str,
    job_name: str = DEFAULT_JOB,
    run_time: datetime = DEFAULT_RUN_TIME,
    every: str | None = None,
    max_batch_bytes: int | None = None,
    finish: bool = False,
) -> None:
    """Ingest an in-progress crawl as its pages arrive in ``<inbox_dir>/search_pages.parquet/``.

    A page must arrive after its detail pages, geocoder responses and downloads, because each batch reads
    a snapshot of those from the inbox. If ``finish`` is set, the run is logged once it has caught up.
    """
    run = IngestRun(Store(spark, store_dir), job_name, run_time)
    if run.has_done("log"):
        return
    pages_df = read_feed_stream(
        spark, f"{inbox_dir}/search_pages.parquet", "search_pages", max_batch_bytes
    )
    ingest.follow_pages(
        run, partial(CrawlLookups.read, inbox_dir, run.store), pages_df, every
    ).awaitTermination()
    if finish:
        run.finish()
