"""Tests for batch job side effects and rerun behavior."""

from collections import Counter, defaultdict
from datetime import date, datetime
from decimal import Decimal
from hashlib import md5
from pathlib import Path

import pytest

from recordflow.plans import (
    backfill,
    cards,
    geocoding,
    images,
    migrations,
    publishing,
    runs,
    upkeep,
    versioning,
)
from recordflow.plans.heads import get_latest_version_table
from recordflow.reports.crawl import reject_summary
from recordflow.reports.quality import key_audit
from recordflow.schemas import AREA_CODES, STORED_TABLES
from recordflow.sources.store import Changes, InputChangedError, Store, Written
from recordflow.sources.tables import read_table
from recordflow.sources.web import http_get
from recordflow.sources.workspace import LARGE_INPUT_SETTING, session_settings
from tests.odd_tables import geocode_response_body, square
from tests.pictures import gif
from tests.support import (
    after,
    assert_rows,
    frames_written,
    plan_of,
    table_rows,
    to_sorted_tuples,
    write_rows,
    write_tables,
)


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "store")


def sightings(listing_id: str | None, *overrides: dict) -> list[dict]:
    return [
        {"listing_id": listing_id, "price": 1, **override} for override in overrides
    ]


def test_version_rules_and_rejects(spark, tmp_path, out):
    overrides_by_listing = {
        "still": [{}, {}, {"detail_url": "/moved", "lng": 1.0, "lat": 1.0}],
        "back": [{}, {"price": 2}, {}],
        "empty": [{}, {"title": ""}],
        "fine": [
            {"living_area": "10.00001"},
            {"living_area": "10.00001"},
            {"living_area": "10"},
        ],
        "faulty": [{}, {"price": 2, "rooms_bed": 40000}, {"price": None}, {}],
        "full": [{"price": 2}, {"price": 3}, {"price": 3}, {"price": 2}],
        None: [{}],
    }
    records = [
        row
        for listing_id, overrides in overrides_by_listing.items()
        for row in sightings(listing_id, *overrides)
    ]
    existing_versions = [
        {"listing_id": "full", "version_no": 32766, "price": 1, "region_code": "01"}
    ]
    folder = write_tables(
        tmp_path, listing_records=records, listing_version=existing_versions
    )
    for _ in range(2):
        versioning.version_append(spark, folder, out)

    store = Store(spark, out)
    version_numbers = {
        "still": [1],
        "back": [1, 2, 3],
        "empty": [1, 2],
        "fine": [1, 2],
        "faulty": [1],
        "full": [32767],
    }
    expected = [
        ("full", 32766, "01"),
        *(
            (listing_id, version_no, None)
            for listing_id in version_numbers
            for version_no in version_numbers[listing_id]
        ),
    ]
    assert_rows(
        store.read("listing_version"),
        expected,
        "listing_id",
        "version_no",
        "region_code",
    )
    expected_rejects = [
        ("faulty", "out_of_range"),
        ("faulty", "price_missing"),
        (None, "null_key"),
    ]
    assert_rows(
        store.read("record_rejects"),
        expected_rejects + [("full", "version_limit")] * 2,
        "listing_id",
        "reject_reason",
    )


def test_weekly_replay_resumes_from_first_unfinished_week(spark, tmp_path, out):
    prices_by_week = {0: [1, 2, 1], 1: [1], 3: [2]}
    overrides = [
        {"price": price, "received_at": after(weeks=week)}
        for week in prices_by_week
        for price in prices_by_week[week]
    ]
    folder = write_tables(tmp_path, listing_records=sightings("a", *overrides))
    first_week = (date(2024, 1, 7), 3, 1, 2, 3)
    assert to_sorted_tuples(
        versioning.weekly_ingest_replay(spark, folder, out, before=date(2024, 1, 14))
    ) == [first_week]
    for _ in range(2):
        expected = [
            first_week,
            (date(2024, 1, 14), 1, 0, 0, 3),
            (date(2024, 1, 28), 1, 0, 1, 4),
        ]
        assert_rows(versioning.weekly_ingest_replay(spark, folder, out), expected)


def test_rerun_with_new_input_records_applies_them_or_raises(spark, tmp_path, out):
    initial_records = sightings("a", {}, {"price": 2}, {})
    folder = write_tables(tmp_path, listing_records=initial_records)
    versioning.version_append(spark, folder, f"{out}-append")
    versioning.weekly_ingest_replay(spark, folder, out)
    write_rows(
        tmp_path / "listing_records.parquet",
        "listing_records",
        initial_records + sightings("b", {}),
    )
    assert to_sorted_tuples(versioning.weekly_ingest_replay(spark, folder, out)) == [
        (date(2024, 1, 7), 4, 2, 2, 4)
    ]
    with pytest.raises(InputChangedError):
        versioning.version_append(spark, folder, f"{out}-append")


def test_append_shuffle_size_is_independent_of_history_depth(
    spark, tmp_path, out, at_scale
):
    long_history = [
        {"listing_id": listing_id, "version_no": version_no, "price": version_no}
        for listing_id in "abc"
        for version_no in range(1, 500)
    ]
    versioning.version_append(
        spark,
        write_tables(
            tmp_path, listing_version=long_history, listing_records=sightings("a", {})
        ),
        out,
    )
    next_batch_folder = write_tables(
        tmp_path / "later", listing_records=sightings("a", {}, {"price": 2})
    )
    with frames_written() as written_dfs:
        assert to_sorted_tuples(
            versioning.version_append(spark, next_batch_folder, out, after(weeks=1)),
            "version_no",
        ) == [(501,)]
    (comparison_df,) = (df for df in written_dfs if "new_listing" in df.columns)
    assert "Window" in plan_of(comparison_df)
    assert (
        sum(spark.read.parquet(file).count() for file in comparison_df.inputFiles())
        == 3 + 2
    )


def test_backfill_rerun_applies_late_arriving_responses(spark, tmp_path, out):
    folder = write_tables(
        tmp_path,
        listing_version=[{"listing_id": "a", "version_no": 1, "lng": 0.0, "lat": 0.0}],
    )
    assert to_sorted_tuples(
        backfill.area_backfill(spark, folder, out), "region_code"
    ) == [(None,)]
    write_rows(
        tmp_path / "geocode_responses.parquet",
        "geocode_responses",
        [{"body": geocode_response_body()}],
    )
    assert to_sorted_tuples(
        backfill.area_backfill(spark, folder, out), "region_code"
    ) == [("01",)]


def test_every_card_is_either_normalized_or_rejected(spark, odd_dir, out):
    normalized_ids = to_sorted_tuples(
        cards.card_normalize(spark, odd_dir, out), "card_id"
    )
    rejected_ids = to_sorted_tuples(Store(spark, out).read("rejected_cards"), "card_id")
    assert sorted(normalized_ids + rejected_ids) == sorted(
        (row["card_id"],) for row in table_rows(odd_dir, "listing_cards")
    )


def test_reject_summary_counts_rejected_cards(spark, sample_dir):
    run_id_by_card = {
        row["card_id"]: row["run_id"] for row in table_rows(sample_dir, "listing_cards")
    }
    card_counts_by_run = Counter(run_id_by_card.values())
    reject_groups = defaultdict(list)
    for card_id, *reject_fields in to_sorted_tuples(
        cards.card_rejects(spark, sample_dir),
        "card_id",
        "reject_reason",
        "reject_fatal",
    ):
        reject_groups[run_id_by_card[card_id], *reject_fields].append(card_id)
    expected = [
        (*key, len(card_ids), min(card_ids), len(card_ids) / card_counts_by_run[key[0]])
        for key, card_ids in reject_groups.items()
    ]
    assert_rows(reject_summary(spark, sample_dir), expected)


def test_area_upsert_records_rejects_and_is_idempotent(spark, tmp_path, out):
    bodies = [
        geocode_response_body(name="first", kind="Polygon"),
        geocode_response_body(name="second"),
        geocode_response_body("02", None),
    ]
    folder = write_tables(
        tmp_path, geocode_responses=[{"body": body} for body in bodies]
    )
    expected = [
        ("district", "first", 1),
        ("locality", "second", 2),
        ("region", "Mill", 3),
        ("region", "first", 1),
    ]
    assert_rows(
        geocoding.area_dims_upsert(spark, folder, out),
        expected,
        "area_level",
        "area_name",
        "response_id",
    )
    assert to_sorted_tuples(
        Store(spark, out).read("area_rejects"),
        "response_id",
        "area_level",
        "reject_reason",
    ) == [
        (1, "locality", "no_multipolygon"),
        (3, "district", "null_code"),
        (3, "locality", "null_code"),
    ]
    assert_rows(
        geocoding.area_dims_upsert(spark, folder, out),
        expected,
        "area_level",
        "area_name",
        "response_id",
    )


def test_decoded_boundaries_match_stored_schema(spark, tmp_path):
    responses = [
        {"body": geocode_response_body(kind=geometry_type)}
        for geometry_type in ("MultiPolygon", "Polygon")
    ]
    decoded_df = geocoding.boundary_decode(
        spark, write_tables(tmp_path, geocode_responses=responses), keep_boundary=True
    )
    assert (
        dict(decoded_df.dtypes)["boundary"]
        == STORED_TABLES["locality_dim"].columns["boundary"]
    )
    assert to_sorted_tuples(decoded_df, "response_id", "boundary") == [
        (1, [[square(0, 0, 1)]]),
        (2, None),
    ]


def test_earliest_received_record_determines_area_name(spark, tmp_path, out):
    responses = [
        {"lng": float(lng), "body": geocode_response_body(name=f"from {lng}")}
        for lng in range(3)
    ]
    records = [
        {"lng": 1.0, "lat": 0.0, "received_at": after(hours=1)},
        {"lng": 2.0, "lat": 0.0},
    ]
    geocoding.batch_geocode(
        spark,
        write_tables(tmp_path, geocode_responses=responses, listing_records=records),
        out,
    )
    store = Store(spark, out)
    assert to_sorted_tuples(store.read("locality_dim"), "locality_name") == [
        ("from 2",)
    ]
    assert "listing_version" not in store


@pytest.mark.parametrize(
    "job", [backfill.area_backfill, backfill.area_backfill_spatial]
)
def test_backfill_updates_only_area_codes_and_is_idempotent(spark, odd_dir, out, job):
    first_run_rows = to_sorted_tuples(job(spark, odd_dir, out))
    before_df, after_df = (
        read_table(spark, folder, "listing_version").drop(*AREA_CODES)
        for folder in (odd_dir, out)
    )
    assert_rows(after_df, to_sorted_tuples(before_df))
    assert_rows(job(spark, odd_dir, out), first_run_rows)


def test_backfill_rewrites_only_files_with_changed_area_codes(
    spark, tmp_path, out, at_scale
):
    def make_version(listing_id: str, version_no: int, **values) -> dict:
        return {"listing_id": listing_id, "version_no": version_no, **values}

    pending_versions = [make_version("a", 3, lng=0.0, lat=0.0)]
    folder = write_tables(
        tmp_path,
        listing_version=pending_versions,
        geocode_responses=[{"body": geocode_response_body()}],
    )
    (codes,) = to_sorted_tuples(backfill.area_backfill(spark, folder), *AREA_CODES)
    rows_by_file = {
        "right": [
            make_version("a", 1, **dict(zip(AREA_CODES, codes, strict=True))),
            make_version("b", 1),
        ],
        "incomplete": [
            make_version("a", 2, region_code=codes[0]),
            make_version("c", 1, region_code="09"),
        ],
        "pending": pending_versions,
    }
    for name, rows in rows_by_file.items():
        write_rows(tmp_path / "history" / f"{name}.parquet", "listing_version", rows)
    history = Written([str(tmp_path / "history")], STORED_TABLES["listing_version"].ddl)
    Store(spark, out).commit("import", Changes(replace={"listing_version": history}))

    unchanged_rows = [
        ("b", 1, None, None, None, None),
        ("c", 1, "09", None, None, None),
    ]
    assert_rows(
        backfill.area_backfill(spark, folder, out),
        [("a", version_no, *codes, 1) for version_no in (1, 2, 3)] + unchanged_rows,
    )
    active_files = {
        Path(path).stem
        for path in Store(spark, out).read("listing_version").inputFiles()
    }
    assert active_files & set(rows_by_file) == {"right"}


def test_backfill_preserves_history_partition_column(spark, tmp_path, out, at_scale):
    versions = [
        {"listing_id": "a", "version_no": 1, "currency": "USD", "lng": 0.0, "lat": 0.0}
    ]
    versions.append({"listing_id": "b", "version_no": 1, "currency": "PYG"})
    folder = write_tables(
        tmp_path,
        listing_version=versions,
        geocode_responses=[{"body": geocode_response_body()}],
    )
    Store(spark, out).publish(
        "listing_version", read_table(spark, folder, "listing_version"), "currency"
    )
    backfill.area_backfill(spark, folder, out)
    assert_rows(
        read_table(spark, out, "listing_version"),
        [("USD", "01"), ("PYG", None)],
        "currency",
        "region_code",
    )


@pytest.mark.parametrize("freed", [False, True])
def test_latest_version_table_remains_valid_after_backfill_and_compaction(
    spark, tmp_path, out, at_scale, freed
):
    long_history = [
        {
            "listing_id": "a",
            "version_no": version_no,
            "price": 0,
            "lng": 0.0,
            "lat": 0.0,
        }
        for version_no in range(1, 100)
    ]
    tables = {
        "listing_records": sightings("a", {}),
        "geocode_responses": [{"body": geocode_response_body()}],
    }
    folder = write_tables(tmp_path, listing_version=long_history, **tables)
    versioning.version_append(spark, folder, out)
    backfill.area_backfill(spark, folder, out)
    upkeep.compact_store(spark, out)
    for (path,) in (
        to_sorted_tuples(upkeep.replaced_files(spark, out), "path") if freed else []
    ):
        Path(path.removeprefix("file:")).unlink()

    store = Store(spark, out)
    with frames_written() as written_dfs:
        assert to_sorted_tuples(
            get_latest_version_table(store).read(), "listing_id", "version_no", "price"
        ) == [("a", 100, 1)]
    scanned_files = {file for df in written_dfs for file in df.inputFiles()}
    assert scanned_files.isdisjoint(store.read("listing_version").inputFiles()) != freed


def test_small_batch_scans_image_registry_once(spark, tmp_path, out):
    registry = [
        {
            "listing_id": str(listing_id),
            "asset_no": 4,
            "asset_path": f"{listing_id}/old.jpg",
        }
        for listing_id in range(40_000)
    ]
    folder = write_tables(
        tmp_path,
        listing_asset=registry,
        asset_fetches=[{"listing_id": "7", "fetched_ok": True}],
    )
    with (
        session_settings(spark, {LARGE_INPUT_SETTING: "100000"}),
        frames_written() as written_dfs,
    ):
        assert to_sorted_tuples(
            images.asset_register(spark, folder, out), "listing_id", "asset_no"
        ) == [("7", 5)]
    (scan_df,) = (
        df
        for df in written_dfs
        if any(file.endswith("listing_asset.parquet") for file in df.inputFiles())
    )
    assert to_sorted_tuples(scan_df) == [("7", 4, "7/old.jpg")]


def test_backfill_inserts_areas_from_all_pending_versions(spark, tmp_path, out):
    responses = [
        {"lng": float(lng), "body": geocode_response_body(f"0{lng}")}
        for lng in (1, 2, 3)
    ]
    history = [
        {"listing_id": "a", "version_no": lng, "lng": float(lng), "lat": 0.0}
        for lng in (1, 2)
    ]
    folder = write_tables(
        tmp_path, geocode_responses=responses, listing_version=history
    )
    assert to_sorted_tuples(
        backfill.area_backfill(spark, folder, out), "region_code"
    ) == [("02",), ("02",)]
    assert to_sorted_tuples(Store(spark, out).read("region_dim"), "region_code") == [
        ("01",),
        ("02",),
    ]


def test_asset_register_records_rejected_downloads(spark, tmp_path, out):
    fetch_results = [
        ("a", True),
        ("a", False),
        ("a", None),
        (None, True),
        ("full", True),
    ]
    folder = write_tables(
        tmp_path,
        asset_fetches=[
            {"listing_id": listing_id, "fetched_ok": fetched_ok}
            for listing_id, fetched_ok in fetch_results
        ],
        listing_asset=[{"listing_id": "full", "asset_no": 32767}],
    )
    assert to_sorted_tuples(
        images.asset_register(spark, folder, out), "listing_id", "asset_no", "fetch_id"
    ) == [("a", 1, 1)]
    store = Store(spark, out)
    expected_rejects = [(2, "download_failed"), (3, "outcome_unknown"), (4, "null_key")]
    assert (
        to_sorted_tuples(store.read("fetch_rejects"), "fetch_id", "reject_reason")
        == expected_rejects
    )
    assert to_sorted_tuples(
        store.read("asset_rejects"), "listing_id", "reject_reason"
    ) == [("full", "asset_limit")]
    assert images.asset_register(spark, folder, out).isEmpty()
    assert Store(spark, out).read("fetch_rejects").count() == len(expected_rejects)


def test_saves_images_to_asset_paths_and_retries_only_failures(spark, tmp_path, out):
    # Stub the HTTP fetch; each valid image embeds its own URL.
    def fake_fetch(url: str) -> bytes:
        if url == "gone.jpg":
            raise OSError("not found")
        return {"empty.jpg": b"", "sorry.jpg": b"<!DOCTYPE html>Sorry"}.get(
            url, gif(url)
        )

    galleries = {
        "a": ["logo.PNG", None, "gone.jpg", "a.jpg", "empty.jpg", "a.jpg"],
        "b": ["logo.PNG", "sorry.jpg"],
        "..": ["x"],
    }
    folder = write_tables(
        tmp_path,
        listing_records=[
            {"listing_id": k, "asset_urls": v} for k, v in galleries.items()
        ],
    )
    attempts = images.download_missing_images(
        spark, folder, out, fetch=fake_fetch
    ).collect()

    saved_by_path = {
        row.asset_path: row for row in attempts if row.reject_reason is None
    }
    image_root = Path(out, "images")
    files = {
        str(path.relative_to(image_root)): path.read_bytes()
        for path in image_root.rglob("*")
        if path.is_file()
    }
    assert len(files) == 3 and files == {
        path: gif(row.asset_url) for path, row in saved_by_path.items()
    }
    assert all(
        row.checksum == md5(files[path]).hexdigest()
        for path, row in saved_by_path.items()
    )
    registry = to_sorted_tuples(
        Store(spark, out).read("listing_asset"), "listing_id", "asset_no", "asset_path"
    )
    assert [(*key, saved_by_path[path].asset_url) for *key, path in registry] == [
        ("a", 1, "logo.PNG"),
        ("a", 2, "a.jpg"),
        ("b", 1, "logo.PNG"),
    ]
    assert to_sorted_tuples(
        images.download_missing_images(spark, folder, out, fetch=fake_fetch),
        "asset_url",
        "reject_reason",
    ) == [
        ("empty.jpg", "empty"),
        ("gone.jpg", "download_failed"),
        ("sorry.jpg", "not_image"),
        ("x", "unsafe_path"),
    ]


def test_http_get_rejects_local_file_urls():
    with pytest.raises(ValueError, match="not a web address"):
        http_get(Path(__file__).as_uri())


def test_runs_are_reported_without_saving_and_logged_once(spark, tmp_path, out):
    folder = write_tables(
        tmp_path,
        listing_records=[
            {"price": 1, "asset_urls": [], "received_at": after(seconds=90)}
        ],
    )
    report_df = runs.close_runs(spark, folder, out, save=False)
    assert to_sorted_tuples(
        report_df, "run_no", "items_ok", "files_ok", "elapsed_s"
    ) == [(1, 1, 0, 90.0)]
    assert Store(spark, out).read("run_history").isEmpty()
    assert [runs.run_history_append(spark, folder, out).count() for _ in range(2)] == [
        1,
        0,
    ]


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (publishing.history_compaction, "listing_version"),
        (publishing.current_listings_merge, "current_listings"),
        (publishing.current_catalog, "catalog"),
        (images.asset_registry_dedup, "listing_asset"),
    ],
)
def test_publishing_is_idempotent(spark, odd_dir, out, job, table):
    job(spark, odd_dir, out)
    first_run_rows = to_sorted_tuples(Store(spark, out).read(table).drop("action"))
    job(spark, odd_dir, out)
    assert_rows(Store(spark, out).read(table).drop("action"), first_run_rows)


def test_catalog_is_partitioned_by_region(spark, odd_dir, out):
    catalog_df = publishing.current_catalog(spark, odd_dir, out)
    assert set(to_sorted_tuples(catalog_df, "region_code")) == {
        ("01",),
        ("02",),
        ("",),
        (None,),
    }
    assert {"region=01", "region=02"} < {
        partition_dir.name for partition_dir in Path(out).glob("catalog/*/region=*")
    }


def test_key_audit_writes_key_violations(spark, tmp_path, out):
    records = [{"listing_id": listing_id} for listing_id in ("a", "a", "b", None)]
    key_audit(spark, write_tables(tmp_path, listing_records=records), out)
    assert to_sorted_tuples(
        Store(spark, out).read("key_violations"), "table_name", "key", "occurrences"
    ) == [
        ("listing_records", ["1", "a"], 2),
        ("listing_records", ["1", None], 1),
    ]


def test_legacy_store_is_migrated_once(spark, out):
    common_columns = (
        "1 AS version_no, 1.5 AS living_area, TIMESTAMP_NTZ '2023-01-01' AS created_at"
    )
    for schema_version, columns in {
        2: "7 AS price",
        4: "5000000000 AS price",
        5: "9 AS price, '01' AS region_code",
    }.items():
        history_df = spark.sql(
            f"SELECT 'L{schema_version}' AS listing_id, {common_columns}, {columns}"
        )
        migrations.HISTORY_LAYOUTS[schema_version].conform(history_df).write.parquet(
            f"{out}/history/set-{schema_version}"
        )
    STORED_TABLES["region_dim"].conform(
        spark.sql("SELECT '01' AS region_code")
    ).write.parquet(f"{out}/region_dim.parquet")

    def get_applied_versions(status_df) -> list[int]:
        return [
            version
            for version, state in to_sorted_tuples(status_df, "version", "state")
            if state == "applied"
        ]

    assert get_applied_versions(migrations.info(spark, out)) == []
    assert get_applied_versions(migrations.baseline(spark, out)) == [1]
    preserved_values = (Decimal("1.5"), datetime(2023, 1, 1))
    expected = [
        (2, 7, None, *preserved_values),
        (4, 5_000_000_000, None, *preserved_values),
        (5, 9, "01", *preserved_values),
    ]
    columns = ["source_layout", "price", "region_code", "living_area", "created_at"]
    assert to_sorted_tuples(migrations.migrate(spark, out), *columns) == expected
    assert get_applied_versions(migrations.info(spark, out)) == [1, 2, 3, 4, 5]

    store = Store(spark, out)
    expected_counts = dict.fromkeys(STORED_TABLES, 0) | {
        "listing_version": 3,
        "region_dim": 1,
    }
    assert {name: store.read(name).count() for name in STORED_TABLES} == expected_counts
    assert to_sorted_tuples(migrations.migrate(spark, out), *columns) == expected
    assert Store(spark, out).locate("listing_version") == store.locate(
        "listing_version"
    )


def test_migration_does_not_rewrite_history_with_current_schema(spark, tmp_path):
    folder = write_tables(
        tmp_path, listing_version=[{"listing_id": "a", "version_no": 1}]
    )
    assert to_sorted_tuples(
        migrations.migrate(spark, folder), "listing_id", "source_layout"
    ) == [("a", 5)]
    assert (
        Store(spark, folder)
        .locate("listing_version")
        .paths[0]
        .endswith("listing_version.parquet")
    )
