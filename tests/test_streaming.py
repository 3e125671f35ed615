"""Tests for streaming from live inboxes: duplicates and late data across batches, and post-commit crash recovery."""

from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from recordflow.plans.publishing import history_compaction
from recordflow.schemas import STORED_TABLES
from recordflow.sources.store import InputChangedError, Store
from recordflow.sources.tables import open_store
from recordflow.streaming.listings import stream_versions
from recordflow.streaming.watch import watch, watch_pages
from tests.odd_tables import geocode_response_body, card_html, gallery_html, square
from tests.support import (
    SUNDAY,
    after,
    assert_rows,
    to_sorted_tuples,
    write_rows,
    write_tables,
)


class StreamingHarness:
    """Manage a test inbox and store. Each delivery restarts the stream, forcing it to resume from persisted state."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.inbox = base_dir / "inbox"
        self.store_dir = str(base_dir / "store")
        self.files = count()
        locality = {
            "region_code": "09",
            "district_code": "01",
            "locality_code": "001",
            "boundary": [[square(0, 0, 1)]],
        }
        history = [{"listing_id": "old", "version_no": 4, "price": 1}]
        data_dir = write_tables(
            base_dir / "data", locality_dim=[locality], listing_version=history
        )
        open_store(spark, data_dir, self.store_dir, *STORED_TABLES)

    def drop_off(self, **feeds: list[dict]) -> None:
        for feed, rows in feeds.items():
            write_rows(
                self.inbox / f"{feed}.parquet" / f"{next(self.files)}.parquet",
                feed,
                rows,
            )

    def deliver(self, stream: str, **feeds: list[dict]) -> None:
        self.drop_off(**feeds)
        watch(self.spark, stream, str(self.inbox), self.store_dir)

    def read(self, table: str):
        return Store(self.spark, self.store_dir).read(table)


@pytest.fixture
def site(spark, tmp_path) -> StreamingHarness:
    return StreamingHarness(spark, tmp_path)


def make_record(record_id: int, **columns) -> dict:
    return {
        "record_id": record_id,
        "listing_id": "a",
        "received_at": after(days=record_id),
        **columns,
    }


def test_versions_stream_deduplicates_and_recovers_from_crash_after_commit(
    site, monkeypatch
):
    first_batch = [
        make_record(1, price=1),
        make_record(2, price=2),
        make_record(3, listing_id="old", price=1),
    ]
    site.deliver("versions", listing_records=first_batch)

    def commit_and_crash(store, step, changes, commit=Store.commit):
        commit(store, step, changes)
        raise OSError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up failure"
    ):
        patch.setattr(Store, "commit", commit_and_crash)
        site.deliver(
            "versions",
            listing_records=[
                first_batch[0],
                make_record(4, price=3),
                make_record(5, price=2),
            ],
        )
    late_record = make_record(
        6, listing_id="old", price=7, observed_at=after(days=-900)
    )
    site.deliver("versions", listing_records=[make_record(4, price=3), late_record])

    expected = [
        ("a", 1, 1),
        ("a", 2, 2),
        ("a", 3, 3),
        ("a", 4, 2),
        ("old", 4, 1),
        ("old", 5, 7),
    ]
    assert (
        to_sorted_tuples(
            site.read("listing_version"), "listing_id", "version_no", "price"
        )
        == expected
    )


def test_state_has_one_row_per_listing_and_reflects_external_history_changes(site):
    site.deliver(
        "versions", listing_records=[make_record(1, price=1), make_record(2, price=2)]
    )
    site.deliver("versions", listing_records=[make_record(3, price=3)])
    assert to_sorted_tuples(site.read("listing_head"), "listing_id", "version_no") == [
        ("a", 3),
        ("old", 4),
    ]

    history_compaction(site.spark, site.store_dir, site.store_dir)
    site.deliver(
        "versions", listing_records=[make_record(4, listing_id="old", price=9)]
    )
    assert to_sorted_tuples(
        site.read("listing_version").filter("listing_id = 'old'"), "version_no", "price"
    ) == [(1, 1), (2, 9)]


def test_pages_are_ingested_incrementally_with_available_feeds(site):
    for i, listing in enumerate("ab"):
        feeds = {
            "detail_pages": [
                {
                    "detail_id": i,
                    "url": f"/offer/{listing}",
                    "html": gallery_html(listing),
                }
            ],
            "asset_fetches": [
                {"fetch_id": i, "asset_url": listing, "fetched_ok": True}
            ],
            "geocode_responses": [],
            "search_pages": [{"snapshot_id": i, "html": card_html(listing)}],
        }
        site.drop_off(**feeds)
        watch_pages(site.spark, str(site.inbox), site.store_dir, finish=listing == "b")
    assert to_sorted_tuples(
        site.read("run_history"), "run_no", "items_ok", "files_ok"
    ) == [(1, 2, 2)]


def test_price_drops_ignore_stale_and_duplicate_observations(site):
    def make_quote(
        record_id: int, hour: int, price: int, currency: str = "USD"
    ) -> dict:
        return make_record(
            record_id, observed_at=after(hours=hour), price=price, currency=currency
        )

    site.deliver(
        "price_drops", listing_records=[make_quote(1, 5, 2000), make_quote(2, 6, 1900)]
    )
    site.deliver(
        "price_drops",
        listing_records=[
            make_quote(2, 6, 1900),
            make_quote(3, 1, 5),
            make_quote(4, 7, 1806),
        ],
    )
    site.deliver(
        "price_drops",
        listing_records=[make_quote(5, 8, 1000), make_quote(6, 9, 10, "PYG")],
    )
    alerts = to_sorted_tuples(
        site.read("price_alerts"), "record_id", "old_price", "new_price"
    )
    assert alerts == [(2, 2000, 1900), (5, 1806, 1000)]


def test_late_record_merges_two_sessions(site):
    first_batch = [
        make_record(1),
        make_record(2, observed_at=after(minutes=60)),
        make_record(3, observed_at=after(minutes=91)),
    ]
    site.deliver("crawl_sessions", listing_records=first_batch)
    assert site.read("crawl_sessions").count() == 3
    site.deliver(
        "crawl_sessions",
        listing_records=[
            first_batch[0],
            make_record(400, observed_at=after(minutes=30), page_no=9),
        ],
    )
    expected = [
        (SUNDAY, after(minutes=60), 3, 9),
        (after(minutes=91), after(minutes=91), 1, 1),
    ]
    assert_rows(
        site.read("crawl_sessions"),
        expected,
        "session_start",
        "session_end",
        "records",
        "last_page",
    )


def test_late_record_updates_earlier_weekly_aggregate(site):
    locality_record = make_record(0, lng=0.5, lat=0.5)
    site.deliver(
        "area_activity", listing_records=[locality_record, make_record(1, lng=0.5)]
    )
    site.deliver(
        "area_activity",
        listing_records=[locality_record, make_record(400, lng=0.5, lat=0.5)],
    )
    activity = to_sorted_tuples(
        site.read("area_activity"), "region_code", "sightings", "late_sightings"
    )
    assert activity == [("09", 2, 1), (None, 1, 1)]


@pytest.mark.parametrize(
    ("stream", "counter"),
    [("crawl_sessions", "records"), ("area_activity", "sightings")],
)
def test_record_one_month_out_of_order_is_counted_once(site, stream, counter):
    for days in ([30], [31], [2, 2], [2, 30]):
        site.deliver(stream, listing_records=[make_record(day) for day in days])
    assert to_sorted_tuples(site.read(stream), counter) == [(3,)]


def test_batch_does_not_rewrite_unaffected_session_files(site, at_scale):
    site.deliver("crawl_sessions", listing_records=[make_record(1)])
    files_before = set(site.read("crawl_sessions").inputFiles())
    for record_id in (2, 3):
        site.deliver(
            "crawl_sessions",
            listing_records=[make_record(record_id, observed_at=after(days=1))],
        )
    assert files_before < set(site.read("crawl_sessions").inputFiles())
    assert to_sorted_tuples(site.read("crawl_sessions"), "records") == [(1,), (2,)]


def test_replay_rejects_feed_with_appended_rows(spark, tmp_path):
    data_dir = write_tables(tmp_path, listing_records=[make_record(1, price=1)])
    stream_versions(spark, data_dir, str(tmp_path / "out"))
    write_rows(
        tmp_path / "listing_records.parquet",
        "listing_records",
        [make_record(1, price=1), make_record(2, price=2)],
    )
    with pytest.raises(InputChangedError):
        stream_versions(spark, data_dir, str(tmp_path / "out"))


def test_downloads_match_once_regardless_of_arrival_order(site):
    def make_fetch(fetch_id: int, **delay) -> dict:
        outcome = {"fetched_ok": True, "fetched_at": after(**delay)}
        return {"fetch_id": fetch_id, "listing_id": "a", "asset_url": "x", **outcome}

    record = make_record(1, asset_urls=["x", "x"])
    site.deliver(
        "download_matches",
        listing_records=[],
        asset_fetches=[make_fetch(1, microseconds=1999)],
    )
    site.deliver(
        "download_matches",
        listing_records=[record],
        asset_fetches=[make_fetch(2, microseconds=-1)],
    )
    later_fetches = [
        make_fetch(1, microseconds=1999),
        make_fetch(3, minutes=10),
        make_fetch(4, minutes=10, microseconds=1),
    ]
    site.deliver(
        "download_matches", listing_records=[record], asset_fetches=later_fetches
    )
    assert to_sorted_tuples(
        site.read("download_matches"), "record_id", "fetch_id", "delay_ms"
    ) == [(1, 1, 1), (1, 3, 600_000)]


def test_duplicates_on_both_sides_do_not_cause_join_explosion(site):
    fetch = {
        "fetch_id": 1,
        "listing_id": "a",
        "asset_url": "x",
        "fetched_ok": True,
        "fetched_at": SUNDAY,
    }
    duplicates = {
        "listing_records": [make_record(1, asset_urls=["x"])] * 60_000,
        "asset_fetches": [fetch] * 60_000,
    }
    site.deliver("download_matches", **duplicates)
    assert to_sorted_tuples(site.read("download_matches"), "record_id", "fetch_id") == [
        (1, 1)
    ]


def test_file_one_year_out_of_order_is_processed_once(site):
    site.deliver(
        "versions", listing_records=[make_record(1, price=1), make_record(400, price=2)]
    )
    site.deliver("versions", listing_records=[])
    site.deliver(
        "versions", listing_records=[make_record(1, price=1), make_record(2, price=3)]
    )
    assert to_sorted_tuples(
        site.read("listing_version").filter("listing_id = 'a'"), "version_no", "price"
    )[-1] == (3, 3)


def test_images_and_areas_are_deduplicated_across_batches(site):
    for urls in (["x", "y"], ["y", "z"]):
        fetches = [
            {"listing_id": "a", "asset_url": url, "fetched_ok": True} for url in urls
        ]
        site.deliver("images", asset_fetches=fetches)
        # The truncated JSON body is intentionally malformed.
        site.deliver(
            "areas",
            geocode_responses=[
                {"body": '{"properties'},
                {"body": geocode_response_body(name=urls[0])},
            ],
        )
    assert to_sorted_tuples(site.read("listing_asset"), "asset_no") == [
        (1,),
        (2,),
        (3,),
    ]
    assert to_sorted_tuples(site.read("region_dim")) == [("01", "x")]
