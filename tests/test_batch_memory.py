"""Test that Python worker memory does not grow with the number of pages per task. All HTML is synthetic."""

import pytest

from recordflow.functions import markup
from recordflow.plans import crawling, drills, ingest, pages
from recordflow.sources.workspace import session_settings
from tests.support import to_sorted_tuples, write_tables

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
PAGE_COUNT = 40
CARD_HTML = '<div class="gallery-item-container" id="a"><span class="gallery-price-main"><a href="/a">500 USD</a></span></div>'


@pytest.fixture
def heavy_pages(spark, tmp_path, monkeypatch):
    """Yield a directory with 16 MB of pages per feed, with the batch limit unset and a reader that fails above 9 MB."""

    class SizeLimitedReader(markup._Reader):
        read = 0

        def matches(self, page):
            self.read += len(page or "")
            if self.read > 9_000_000:
                raise MemoryError("too many pages in one batch")
            return super().matches(page)

    monkeypatch.setattr(markup, "_Reader", SizeLimitedReader)
    page = {
        "run_id": 1,
        "url": "/a",
        "html": f"{CARD_HTML}<script>{'x' * 400_000}</script>",
    }
    search_pages = [
        page | {"snapshot_id": index, "page_no": index + 1}
        for index in range(PAGE_COUNT)
    ]
    detail_pages = [page | {"detail_id": index} for index in range(PAGE_COUNT)]
    with session_settings(spark, {MAX_BATCH_BYTES_KEY: "64m"}):
        spark.conf.unset(MAX_BATCH_BYTES_KEY)
        yield write_tables(
            tmp_path, search_pages=search_pages, detail_pages=detail_pages
        )


def added_versions(added_df) -> list[tuple]:
    return to_sorted_tuples(
        added_df.filter("table_name = 'listing_version'"), "row_key", "detail"
    )


def test_crawl_parses_in_small_batches(spark, heavy_pages):
    assert added_versions(crawling.crawl_and_ingest(spark, heavy_pages)) == [
        ("a|1", "500")
    ]


def test_restarted_ingest_parses_in_small_batches(spark, heavy_pages):
    stats_df = drills.ingest_restart(spark, heavy_pages).filter(
        "table_name = 'listing_version'"
    )
    assert to_sorted_tuples(stats_df, "rows_before", "rows_after", "distinct_keys") == [
        (0, 1, 1)
    ]


def test_aborted_ingests_parse_in_small_batches(spark, heavy_pages):
    assert ("finished",) in to_sorted_tuples(
        drills.ingest_abort_log(spark, heavy_pages), "finish_reason"
    )


def test_ingest_parses_in_small_batches(spark, heavy_pages):
    assert added_versions(ingest.ingest_run(spark, heavy_pages)) == [("a|1", "500")]


def test_cards_are_extracted_in_small_batches(spark, heavy_pages):
    assert (
        to_sorted_tuples(
            pages.card_extract(spark, heavy_pages), "listing_id", "price_text"
        )
        == [("a", "500 USD")] * PAGE_COUNT
    )
