"""Tests for crawling into a new store and geocoding before a backfill, using a fake site and geocoder."""

from collections import Counter, defaultdict
from datetime import datetime
from hashlib import md5
from pathlib import Path
from uuid import uuid4

from recordflow.functions.images import inspect_image
from recordflow.plans.backfill import area_backfill
from recordflow.plans.crawling import ask_geocoder, crawl_and_ingest, crawl_live_site
from recordflow.plans.migrations import migrate
from recordflow.schemas import TABLES
from recordflow.sources.store import Store
from tests import one_by_one
from tests.odd_tables import geocode_response_body, card_html, gallery_html
from tests.pictures import gif
from tests.support import after, assert_rows, table_rows, to_sorted_tuples, write_tables

SEARCH_URL = "https://homes.example/search"
GEOCODER_URL = "https://geocoder.example/area"
NEXT_WEEK = datetime(2024, 4, 14, 3, 24)


def make_fake_fetcher(
    log_dir: Path, responses: dict[str, str], failing_once: str | None = None
):
    """Return a fake fetch function and a function that counts requests per URL. Tasks log each request to a file."""
    log_dir.mkdir()

    def count_requests() -> Counter:
        return Counter(log_file.read_text() for log_file in log_dir.iterdir())

    def fetch(url: str) -> bytes:
        (log_dir / uuid4().hex).write_text(url)
        if url not in responses or (url == failing_once and count_requests()[url] == 1):
            raise OSError("made-up failure")
        return responses[url].encode()

    return fetch, count_requests


def test_crawl_deduplicates_requests_and_populates_new_store(spark, tmp_path):
    promoted_card = card_html("a", "USD 5", "0.5", "0.25")
    offsite_card = card_html("c").replace("/offer/c", "https://elsewhere.example/c")
    responses = {
        f"{SEARCH_URL}?CurrentPage=1": promoted_card
        + card_html("broken", "1.2.3")
        + offsite_card,
        f"{SEARCH_URL}?CurrentPage=2": promoted_card + card_html("b", "₲ 7"),
        "https://homes.example/offer/a": gallery_html("a.jpg", "gone.jpg", "a.jpg"),
        "https://homes.example/offer/b": gallery_html("b.png"),
        f"{GEOCODER_URL}?latitud=0.25&longitud=0.5": geocode_response_body(),
        "a.jpg": gif("a").decode(),
        "b.png": gif("b").decode(),
    }
    fetch, count_requests = make_fake_fetcher(
        tmp_path / "requests", responses, failing_once=f"{SEARCH_URL}?CurrentPage=2"
    )
    store_dir = str(tmp_path / "store")
    migrate(spark, store_dir)

    for _ in range(2):
        added_df = crawl_live_site(
            spark,
            SEARCH_URL,
            GEOCODER_URL,
            store_dir,
            end_page=4,
            connections=2,
            fetch=fetch,
        )
    assert count_requests() == Counter(
        [
            *responses,
            "gone.jpg",
            f"{SEARCH_URL}?CurrentPage=2",
            *[f"{SEARCH_URL}?CurrentPage=3"] * 2,
        ]
    )
    assert to_sorted_tuples(
        added_df.filter("table_name != 'listing_asset'").drop("checksum")
    ) == [
        ("district_dim", "01|01", "Mill"),
        ("listing_version", "a|1", "5"),
        ("listing_version", "b|1", "7"),
        ("listing_version", "c|1", "100"),
        ("locality_dim", "01|01|001", "Mill"),
        ("region_dim", "01", "Mill"),
        ("run_history", "site_crawl|1", "3"),
    ]
    paths = to_sorted_tuples(
        Store(spark, store_dir).read("listing_asset"), "asset_path"
    )
    assert [Path(store_dir, "images", path).read_bytes() for (path,) in paths] == [
        gif("a"),
        gif("b"),
    ]

    next_run_df = crawl_live_site(
        spark,
        SEARCH_URL,
        GEOCODER_URL,
        store_dir,
        run_time=NEXT_WEEK,
        connections=2,
        fetch=fetch,
    )
    assert to_sorted_tuples(next_run_df.drop("checksum")) == [
        ("run_history", "site_crawl|2", "1")
    ]
    assert (count_requests()["a.jpg"], count_requests()["gone.jpg"]) == (1, 2)


def test_replayed_crawl_uses_only_recorded_responses(spark, tmp_path):
    attempts_by_page = {
        0: [card_html("page 0")],
        1: [
            None,
            card_html("a", "USD 5", "0.5", "0.25") + card_html("b", "USD 6", "7", "7"),
            card_html("third load"),
        ],
        2: [None, None, card_html("given up")],
        3: ["no cards", card_html("never asked for")],
    }
    pages = [
        {"page_no": page_no, "html": html, "observed_at": after(hours=n)}
        for page_no in attempts_by_page
        for n, html in enumerate(attempts_by_page[page_no])
    ]
    data_dir = write_tables(
        tmp_path,
        search_pages=pages[::-1],
        detail_pages=[
            {"url": "/offer/a", "html": gallery_html(*urls)}
            for urls in (["old"], ["x", "cut"])
        ],
        geocode_responses=[
            {"lng": 0.5, "lat": 0.25, "body": body}
            for body in (geocode_response_body(), "<html>")
        ],
        image_responses=[
            {"asset_url": url, "status": 200, "body": gif()[:size]}
            for url, size in (("x", 99), ("cut", 9))
        ],
    )
    for _ in range(2):
        added_df = crawl_and_ingest(spark, data_dir, str(tmp_path / "out"), end_page=5)
    expected = [
        ("region_dim", "01"),
        ("district_dim", "01|01"),
        ("locality_dim", "01|01|001"),
    ]
    expected += [
        ("listing_version", "a|1"),
        ("listing_version", "b|1"),
        ("run_history", "site_crawl|1"),
    ]
    expected_asset = ("listing_asset", "a|1", md5(gif()).hexdigest())
    assert_rows(
        added_df,
        [expected_asset, *((*row, None) for row in expected)],
        "table_name",
        "row_key",
        "checksum",
    )
    assert to_sorted_tuples(
        Store(spark, str(tmp_path / "out")).read("failed_requests"),
        "stage",
        "request",
        "reject_reason",
    ) == [
        ("asset_fetches", '{"listing_id":"a","asset_url":"cut"}', "broken"),
        ("detail_pages", '{"run_id":1,"url":"/offer/b"}', "not_recorded"),
        ("geocode_responses", '{"lng":7.0,"lat":7.0}', "not_recorded"),
        ("search_pages", '{"run_id":1,"page_no":2}', "load_failed"),
        ("search_pages", '{"run_id":1,"page_no":4}', "not_recorded"),
    ]


def test_replayed_crawl_matches_reference_ingest(spark, sample_dir, tmp_path):
    tables = {name: table_rows(sample_dir, name) for name in TABLES}
    attempts_by_page = defaultdict(list)
    for page in sorted(
        tables["search_pages"],
        key=lambda page: (page["observed_at"], page["snapshot_id"]),
    ):
        if page["page_no"] >= 1:
            attempts_by_page[page["run_id"], page["page_no"]].append(page)
    tables["search_pages"] = [
        attempts[:2][-1] if attempts[0]["html"] is None else attempts[0]
        for attempts in attempts_by_page.values()
    ]
    latest_responses = {
        row["asset_url"]: row
        for row in sorted(tables["image_responses"], key=lambda row: row["download_id"])
    }
    valid_urls = [
        url
        for url, row in latest_responses.items()
        if row["status"] == 200 and inspect_image(row["body"]).verdict == "ok"
    ]
    tables["asset_fetches"] = [
        {"asset_url": url, "fetched_ok": True} for url in valid_urls
    ]
    expected = one_by_one.ingest(write_tables(tmp_path, **tables))
    assert_rows(
        crawl_and_ingest(spark, sample_dir), expected, "table_name", "row_key", "detail"
    )


def test_geocodes_only_pending_points_without_usable_response(spark, tmp_path):
    longitudes = {
        "answered": 1.0,
        "garbled": 2.0,
        "twin": 2.0,
        "unreachable": 3.0,
        "coded": 4.0,
        "pinless": None,
    }
    history = [
        {
            "listing_id": listing_id,
            "version_no": 1,
            "lng": lng,
            "lat": 0.0,
            "region_code": "09" if listing_id == "coded" else None,
        }
        for listing_id, lng in longitudes.items()
    ]
    responses = [
        {"lng": 1.0, "body": geocode_response_body("01")},
        {"lng": 2.0, "body": "<html>"},
    ]
    data_dir = write_tables(
        tmp_path, listing_version=history, geocode_responses=responses
    )
    reachable_url, unreachable_url = (
        f"{GEOCODER_URL}?latitud=0.0&longitud={lng}" for lng in (2.0, 3.0)
    )
    fetch, count_requests = make_fake_fetcher(
        tmp_path / "requests", {reachable_url: geocode_response_body("02")}
    )

    result_df = ask_geocoder(
        spark, data_dir, GEOCODER_URL, data_dir, connections=2, fetch=fetch
    )
    assert to_sorted_tuples(result_df, "lng", "usable") == [(3.0, False), (2.0, True)]
    assert count_requests() == {reachable_url: 1, unreachable_url: 2}
    assert (
        Store(spark, data_dir)
        .read("geocode_responses")
        .select("response_id")
        .distinct()
        .count()
        == 4
    )
    region_codes = dict(
        to_sorted_tuples(
            area_backfill(spark, data_dir, data_dir), "listing_id", "region_code"
        )
    )
    assert region_codes == dict.fromkeys(longitudes) | {
        "answered": "01",
        "garbled": "02",
        "twin": "02",
        "coded": "09",
    }
