"""Response sources for a crawl: the live site, or the tables recorded by earlier crawls.

Each method takes a DataFrame of requests and returns one row per request. Failed requests have a ``reject_reason``.
"""

from dataclasses import dataclass
from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    format_string,
    isnull,
    lit,
    nullif,
    row_number,
    sequence,
    when,
    xxhash64,
)

from recordflow.functions.images import OK, inspect_image_response
from recordflow.functions.times import timestamp_literal
from recordflow.operators.areas import decode_responses
from recordflow.operators.downloads import (
    MAX_FETCH_ATTEMPTS,
    download_images,
    fetch_texts,
    save_images,
)
from recordflow.operators.ordered import first_per_key, last_per_key
from recordflow.operators.skew import salted_join
from recordflow.schemas import FEEDS, POINT_COLUMNS
from recordflow.sources.tables import in_page_range, read_table
from recordflow.sources.web import Fetch, http_get, restrict_to_site
from recordflow.sources.workspace import materialize, limit_arrow_batch_size

DEFAULT_CONNECTIONS = 8

# Query string templates for the site's page number and the geocoder's coordinates.
PAGE_QUERY = "?CurrentPage=%d"
POINT_QUERY = "?latitud=%s&longitud=%s"


class Site(Protocol):
    def search_pages(self, first_page: int, end_page: int | None) -> DataFrame:
        """Return ``search_pages`` feed rows for a half-open range of page numbers."""

    def detail_pages(self, links: DataFrame) -> DataFrame:
        """Return ``detail_pages`` feed rows for distinct pairs of ``run_id`` and ``url``."""

    def geocoder_answers(self, points: DataFrame) -> DataFrame:
        """Return the given distinct points with the geocoder's response ``body`` and ``requested_at``."""

    def save_images(self, queue: DataFrame, image_root: str) -> DataFrame:
        """Save each row's ``asset_url`` to its ``asset_path`` if it is an image; add ``bytes`` and ``checksum``."""


@dataclass(frozen=True)
class LiveSite:
    """Fetches with ``connections`` concurrent tasks. Pass a browser-backed ``fetch`` if the site requires one."""

    spark: SparkSession
    site_url: str
    geocoder_url: str
    run_time: datetime
    fetch: Fetch = http_get
    connections: int = DEFAULT_CONNECTIONS

    def _load(
        self, requests: DataFrame, body_column: str, time_column: str, fetch: Fetch
    ) -> DataFrame:
        metadata_columns = {
            time_column: timestamp_literal(self.run_time),
            "reject_reason": when(isnull(body_column), "load_failed"),
        }
        return fetch_texts(requests, body_column, fetch, self.connections).withColumns(
            metadata_columns
        )

    def search_pages(self, first_page: int, end_page: int | None) -> DataFrame:
        # IDs are derived deterministically from the run and the request, so a retried task produces the same rows.
        pages = self.spark.range(
            first_page, first_page + 1 if end_page is None else end_page
        ).select(
            lit(int(f"{self.run_time:%Y%m%d%H%M%S}")).alias("run_id"),
            col("id").alias("page_no"),
            concat(lit(self.site_url), format_string(PAGE_QUERY, "id")).alias("url"),
        )
        pages = pages.withColumn("snapshot_id", xxhash64("run_id", "page_no"))
        return self._load(pages, "html", "observed_at", self.fetch)

    def detail_pages(self, links: DataFrame) -> DataFrame:
        links = links.withColumn("detail_id", xxhash64("run_id", "url"))
        return self._load(
            links, "html", "fetched_at", restrict_to_site(self.site_url, self.fetch)
        )

    def geocoder_answers(self, points: DataFrame) -> DataFrame:
        url = concat(lit(self.geocoder_url), format_string(POINT_QUERY, "lat", "lng"))
        return self._load(
            points.withColumn("url", url), "body", "requested_at", self.fetch
        ).drop("url")

    def save_images(self, queue: DataFrame, image_root: str) -> DataFrame:
        return download_images(queue, image_root, self.fetch, self.connections)


@dataclass(frozen=True)
class RecordedSite:
    """Replays a crawl offline from the feeds in ``data_dir``. Requests with no recorded response fail."""

    spark: SparkSession
    data_dir: str

    def _feed(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def _rows(self, feed: str, selected_ids: DataFrame) -> DataFrame:
        """Return full rows for the selected delivery IDs. Filtering by ID first avoids shuffling unneeded bodies."""
        key_columns = list(FEEDS[feed].key)
        return first_per_key(
            salted_join(
                self._feed(feed),
                materialize(selected_ids.select(key_columns)),
                key_columns,
                "left_semi",
            ),
            key_columns,
            key_columns,
        )

    def _answer(
        self, requests: DataFrame, feed: str, selected_ids: DataFrame, body_column: str
    ) -> DataFrame:
        responses = self._rows(
            feed, selected_ids.join(requests, requests.columns, "left_semi")
        )
        reject_reason = when(isnull(FEEDS[feed].key[0]), "not_recorded").when(
            isnull(body_column), "load_failed"
        )
        return requests.join(responses, requests.columns, "left").withColumn(
            "reject_reason", reject_reason
        )

    def search_pages(self, first_page: int, end_page: int | None) -> DataFrame:
        """Return each recorded run's pages, with no upper bound if ``end_page`` is None. Retry a failed load once."""
        page_key = ["run_id", "page_no"]
        order_columns = ["observed_at", "snapshot_id"]
        snapshots = self._feed("search_pages")
        page_loads = in_page_range(snapshots, first_page, end_page).select(
            *page_key, *order_columns, isnull("html").alias("failed")
        )
        attempt_no = row_number().over(
            Window.partitionBy(*page_key).orderBy(*order_columns)
        )
        attempts = (
            page_loads.distinct()
            .withColumn("attempt", attempt_no)
            .filter(col("attempt") <= MAX_FETCH_ATTEMPTS)
        )
        selected_ids = materialize(
            first_per_key(attempts, page_key, ["failed", "attempt"])
        )
        requests = selected_ids.select(page_key)
        if end_page is not None and first_page < end_page:
            page_numbers = explode(sequence(lit(first_page), lit(end_page - 1)))
            requests = (
                snapshots.select("run_id")
                .distinct()
                .withColumn("page_no", page_numbers)
            )
        return self._answer(requests, "search_pages", selected_ids, "html")

    def detail_pages(self, links: DataFrame) -> DataFrame:
        """Return the latest recorded response for each link within its run."""
        selected_ids = (
            self._feed("detail_pages")
            .groupBy("run_id", "url")
            .agg(F.max("detail_id").alias("detail_id"))
        )
        return self._answer(links, "detail_pages", selected_ids, "html")

    def geocoder_answers(self, points: DataFrame) -> DataFrame:
        """Return each point's latest usable response, falling back to its latest response."""
        responses = decode_responses(self._feed("geocode_responses")).select(
            *POINT_COLUMNS, "usable", "response_id"
        )
        selected_ids = last_per_key(responses, POINT_COLUMNS, ["usable", "response_id"])
        return self._answer(points, "geocode_responses", selected_ids, "body").drop(
            "response_id"
        )

    def save_images(self, queue: DataFrame, image_root: str) -> DataFrame:
        """Save the queued images using the latest recorded response for each URL."""
        limit_arrow_batch_size(self.spark)
        queue = materialize(queue)
        selected_ids = (
            self._feed("image_responses")
            .groupBy("asset_url")
            .agg(F.max("download_id").alias("download_id"))
        )
        responses = self._rows(
            "image_responses",
            selected_ids.join(queue.select("asset_url").distinct(), "asset_url"),
        )
        validation_result = inspect_image_response(col("status"), col("body"))[
            "verdict"
        ].alias("verdict")
        with_responses = salted_join(
            queue,
            materialize(responses.select("asset_url", "body", validation_result)),
            ["asset_url"],
        )
        reject_reason = nullif(coalesce("verdict", lit("not_recorded")), lit(OK))
        return save_images(
            with_responses.select(
                *queue.columns, "body", reject_reason.alias("reject_reason")
            ),
            image_root,
        )
