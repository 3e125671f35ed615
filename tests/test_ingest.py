"""End-to-end ingestion tests covering batch runs, crash recovery and streaming."""

from collections import Counter
from datetime import datetime

import pytest

from recordflow.plans import drills, ingest, upkeep
from recordflow.reports.crawl import run_anomalies
from recordflow.reports.quality import key_audit
from recordflow.schemas import STORED_TABLES
from recordflow.sources.store import InputChangedError, Store
from recordflow.sources.tables import open_store
from recordflow.streaming.ingest import stream_ingest
from tests import one_by_one
from tests.odd_tables import geocode_response_body, card_html, gallery_html
from tests.support import after, assert_rows, table_rows, to_sorted_tuples, write_tables

RUN_TIME = datetime(2024, 2, 4, 3, 24)


def test_ingest_matches_sequential_reference(spark, sample_dir):
    assert_rows(ingest.ingest_run(spark, sample_dir), one_by_one.ingest(sample_dir))


def test_crashed_run_resumes_on_edge_case_data_with_hot_keys(
    spark, odd_dir, tmp_path, at_scale, monkeypatch
):
    def simulate_crash(*_):
        raise OSError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="made-up failure"
    ):
        patch.setattr(ingest.IngestRun, "image_changes", simulate_crash)
        ingest.ingest_run(spark, odd_dir, str(tmp_path))
    for table in ("listing_asset", "run_history"):
        assert Store(spark, str(tmp_path)).read(table).count() == len(
            table_rows(odd_dir, table)
        )

    assert_rows(
        ingest.ingest_run(spark, odd_dir, str(tmp_path)), one_by_one.ingest(odd_dir)
    )
    committed_steps = Store(spark, str(tmp_path)).steps
    ingest.ingest_run(spark, odd_dir, str(tmp_path))
    assert Store(spark, str(tmp_path)).steps == committed_steps


def test_aborted_run_logs_finish_reason_and_does_not_resume(spark, tmp_path):
    folder = write_tables(tmp_path, search_pages=[{"html": card_html("a")}])
    with pytest.raises(ValueError, match="has no run"):
        upkeep.close_ingest(spark, folder, RUN_TIME)
    run = ingest.IngestRun(
        open_store(spark, folder, folder, *STORED_TABLES), run_time=RUN_TIME
    )
    ingest.run_stages(run, folder, last_stage="cards")

    expected = [("run_history", "site_crawl|1", "0")]
    assert to_sorted_tuples(upkeep.close_ingest(spark, folder, RUN_TIME)) == expected
    assert (
        to_sorted_tuples(ingest.ingest_run(spark, folder, folder, run_time=RUN_TIME))
        == expected
    )
    assert to_sorted_tuples(
        Store(spark, folder).read("run_history"), "finish_reason"
    ) == [("shutdown",)]


def test_stopped_and_abandoned_runs_are_logged_once_and_flagged(spark, tmp_path):
    week_offsets = {"a": 0, "b": 5, "c": 10}
    folder = write_tables(
        tmp_path,
        search_pages=[
            {"html": card_html(listing_id), "observed_at": after(weeks=week)}
            for listing_id, week in week_offsets.items()
        ],
        detail_pages=[
            {"url": f"/offer/{listing_id}", "html": gallery_html("x.jpg")}
            for listing_id in week_offsets
        ],
        asset_fetches=[{"asset_url": "x.jpg", "fetched_ok": True}],
        run_history=[
            {"job_name": "site_crawl", "run_no": 6, "finish_reason": "finished"}
        ],
    )
    for _ in range(2):
        assert to_sorted_tuples(drills.ingest_abort_log(spark, folder, folder)) == [
            ("site_crawl", 7, "shutdown", 0, 1, 0, True),
            ("site_crawl", 8, "abandoned", 1, 1, 1, True),
            ("site_crawl", 9, "finished", 1, 1, 1, False),
        ]
    assert to_sorted_tuples(
        run_anomalies(spark, folder).filter("aborted"), "run_no"
    ) == [(7,), (8,)]
    assert (
        Store(spark, folder)
        .read("run_history")
        .filter("finished_at > started_at AND files_ok >= 0")
        .count()
        == 3
    )


def test_rerun_raises_when_input_pages_change(spark, tmp_path):
    folder = write_tables(tmp_path, search_pages=[{"html": card_html("a")}])
    ingest.ingest_run(spark, folder, folder)
    with pytest.raises(InputChangedError):
        ingest.ingest_run(spark, folder, folder, end_page=9)
    with pytest.raises(InputChangedError):
        ingest.ingest_run(
            spark,
            write_tables(tmp_path / "next", search_pages=[{"html": card_html("b")}]),
            folder,
        )


def test_recovery_drill_matches_uninterrupted_run(spark, odd_dir):
    inserted_rows = one_by_one.ingest(odd_dir)
    insert_counts = Counter(table for table, _, _ in inserted_rows)
    expected = []
    for name, table in STORED_TABLES.items():
        initial_rows = table_rows(odd_dir, name)
        sequence_sum = None
        if not name.endswith("_dim"):
            sequence_sum = sum(row[table.key[1]] for row in initial_rows)
            sequence_sum += sum(
                int(key.rpartition("|")[2])
                for target_table, key, _ in inserted_rows
                if target_table == name
            )
        expected.append(
            (
                name,
                len(initial_rows),
                len(initial_rows) + insert_counts[name],
                len(initial_rows) + insert_counts[name],
                sequence_sum,
            )
        )
    assert_rows(drills.ingest_restart(spark, odd_dir), expected)


def test_streaming_ingest_matches_batch_and_is_logged_once(spark, odd_dir, tmp_path):
    for _ in range(2):
        assert_rows(
            stream_ingest(spark, odd_dir, str(tmp_path), batches=4),
            one_by_one.ingest(odd_dir),
        )


def test_runs_over_separate_page_ranges_append_to_same_store(spark, tmp_path):
    # Synthetic pages; the invalid cards are deliberately malformed.
    first_page_html = (
        card_html("a", "USD 5", "0", "0")
        + card_html("b", "1.2.3")
        + card_html("c", rooms_bed_text="40000")
    )
    folder = write_tables(
        tmp_path,
        search_pages=[
            {"page_no": 1, "html": first_page_html + card_html(None)},
            {"page_no": 2, "html": card_html("a", "USD 4")},
        ],
        detail_pages=[
            {"url": f"/offer/{listing_id}", "html": gallery_html("x.jpg", "y.jpg")}
            for listing_id in "abc"
        ],
        asset_fetches=[
            {"asset_url": "x.jpg", "fetched_ok": True},
            {"asset_url": "y.jpg", "fetched_ok": False},
        ],
        geocode_responses=[{"body": geocode_response_body()}],
    )
    ingest.ingest_run(
        spark, folder, folder, "weekly", RUN_TIME, first_page=1, end_page=2
    )
    store = Store(spark, folder)
    assert to_sorted_tuples(
        store.read("listing_version"),
        "listing_id",
        "price",
        "created_at",
        "lng",
        "region_code",
    ) == [("a", 5, RUN_TIME, 0.0, None)]
    assert to_sorted_tuples(
        store.read("card_rejects"), "card_pos", "reject_reason", "reject_fatal"
    ) == [
        (1, "bad_number", True),
        (2, "out_of_range", False),
        (3, "null_key", False),
    ]
    assert to_sorted_tuples(
        store.read("listing_asset"), "listing_id", "created_at"
    ) == [("a", RUN_TIME), ("c", RUN_TIME)]
    assert store.read("locality_dim").first().boundary == [
        [[[0, 0], [1, 0], [1, 1], [0, 1], [0, 0]]]
    ]
    run = store.read("run_history").first()
    assert (
        run[:6] == ("weekly", 1, 2, 2, "finished", RUN_TIME)
        and run.finished_at > run.started_at
    )

    second_run_df = ingest.ingest_run(
        spark, folder, folder, "weekly", RUN_TIME.replace(day=11), first_page=2
    )
    assert to_sorted_tuples(second_run_df) == [
        ("listing_version", "a|2", "4"),
        ("run_history", "weekly|2", "1"),
    ]
    passed_by_table = dict(
        to_sorted_tuples(key_audit(spark, folder), "table_name", "passed")
    )
    assert all(passed_by_table[table] for table in STORED_TABLES)
