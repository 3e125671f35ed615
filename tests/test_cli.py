"""Tests for the command-line interface."""

from datetime import datetime
from pathlib import Path

import pytest

from recordflow import cli
from recordflow.sources.store import Store
from tests.support import to_sorted_tuples, write_tables


def test_options_match_job_signature():
    options = cli.build_parser().parse_args(
        "ingest_run in --out-dir out --end-page 3 --run-time 2024-01-07".split()
    )
    assert (
        options.data_dir,
        options.out_dir,
        options.first_page,
        options.end_page,
    ) == ("in", "out", None, 3)
    assert options.run_time == datetime(2024, 1, 7)
    assert (
        cli.build_parser().parse_args("close_runs in --no-save".split()).save is False
    )


@pytest.mark.parametrize(
    "arguments", [[], *([job.__name__] for job in cli.JOBS)], ids=" ".join
)
def test_help(arguments, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([*arguments, "--help"])
    assert "usage: recordflow" in capsys.readouterr().out


def test_every_job_is_documented():
    guide = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert [
        job.__name__ for job in cli.JOBS if f"| `{job.__name__}` |" not in guide
    ] == []


def test_report_reads_store_written_by_job(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        listing_records=[{"listing_id": "a", "price": price} for price in (1, 2)],
    )
    store_dir = str(tmp_path / "store")
    result_dir = str(tmp_path / "result")
    cli.main(["version_append", data_dir, "--out-dir", store_dir])
    cli.main(["latest_versions", store_dir, "--result", result_dir])
    assert to_sorted_tuples(
        spark.read.parquet(result_dir), "listing_id", "version_no", "price"
    ) == [("a", 2, 2)]
    assert Store(spark, store_dir).read(
        "listing_version"
    ).first().created_at > datetime(2025, 1, 1)
