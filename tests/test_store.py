"""Tests that store steps are atomic and idempotent, and never modify a working copy's source tables."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import pytest
from pyspark.sql.functions import lit, raise_error

from recordflow.plans import upkeep
from recordflow.schemas import STORED_TABLES
from recordflow.sources import files
from recordflow.sources.keyed import KeyedTable
from recordflow.sources.store import Changes, Store
from recordflow.sources.tables import open_store, read_table
from recordflow.sources.workspace import (
    materialize,
    materialize_all,
    materialize_step,
    shared_folder,
    short_lived_scratch,
)
from tests.support import to_sorted_tuples, write_tables


@pytest.fixture
def data_dir(tmp_path) -> str:
    return write_tables(
        tmp_path / "data", region_dim=[{"region_code": "01", "region_name": "North"}]
    )


@pytest.fixture
def store(spark, data_dir, tmp_path) -> Store:
    return open_store(spark, data_dir, str(tmp_path / "store"), "region_dim")


def region(spark, code: str):
    return spark.sql(f"SELECT '{code}' AS region_code, 7L AS response_id")


def codes(spark, root_dir: str) -> list[str]:
    return [
        code
        for (code,) in to_sorted_tuples(
            read_table(spark, root_dir, "region_dim"), "region_code"
        )
    ]


def test_append_to_working_copy_leaves_source_unchanged(spark, store, data_dir):
    store.commit("add", Changes(append={"region_dim": region(spark, "02")}))
    assert codes(spark, store.root) == ["01", "02"]
    assert codes(spark, data_dir) == ["01"]
    assert store.read("region_dim").columns == list(STORED_TABLES["region_dim"].columns)
    assert to_sorted_tuples(store.read("region_dim", origin="response_id bigint")) == [
        ("01", "North", None),
        ("02", None, 7),
    ]
    assert to_sorted_tuples(store.written_by("add", "region_dim")) == [("02", None, 7)]


def test_reader_keeps_snapshot_when_table_is_replaced(spark, store):
    snapshot_df = store.read("region_dim")
    store.publish("region_dim", region(spark, "02"))
    assert to_sorted_tuples(snapshot_df, "region_code") == [("01",)]
    assert codes(spark, store.root) == ["02"]


def test_failed_step_commits_no_changes(spark, store):
    failing_df = spark.range(1).select(
        raise_error(lit("made-up failure")).cast("string").alias("note")
    )
    with pytest.raises(Exception, match="made-up failure"):
        store.commit(
            "add",
            Changes(append={"region_dim": region(spark, "02"), "notes": failing_df}),
        )
    assert codes(spark, store.root) == ["01"]
    assert "add" not in Store(spark, store.root).steps


def test_step_is_idempotent(spark, store):
    for code in ("02", "03"):
        changes = Changes(append={"region_dim": region(spark, code)})
        Store(spark, store.root).once("add", lambda changes=changes: changes)
    assert codes(spark, store.root) == ["01", "02"]


def test_long_commit_log_is_read_in_bundles(spark, store, monkeypatch):
    monkeypatch.setattr("recordflow.sources.store.COMMITS_PER_BUNDLE", 4)
    for i in range(8):
        store.commit(f"note/{i}", Changes(facts={"number": i}))
    with patch.object(files, "read_text", wraps=files.read_text) as read_text_spy:
        assert Store(spark, store.root).log == store.log
    assert read_text_spy.call_count == 3


def test_conflicting_commit_is_rejected(spark, store):
    Store(spark, store.root).publish("region_dim", region(spark, "02"))
    with pytest.raises(FileExistsError):
        store.publish("region_dim", region(spark, "03"))
    assert codes(spark, store.root) == ["02"]


def test_materialize_writes_to_shared_folder(spark):
    (file,) = materialize(spark.range(0, 1, 1, 1)).inputFiles()
    assert (
        Path(shared_folder(spark).removeprefix("file:"))
        in Path(file.removeprefix("file:")).parents
    )


def test_short_lived_scratch_deletes_only_files_created_in_scope(spark):
    retained_df = materialize(spark.range(1))
    with short_lived_scratch(spark):
        temp_files = [
            file
            for df in materialize_all(retained_df, retained_df)
            for file in df.inputFiles()
        ]
    assert temp_files and not any(
        Path(file.removeprefix("file:")).exists() for file in temp_files
    )
    assert retained_df.count() == 1


def test_missing_table_raises_without_committing(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no table region_dim"):
        open_store(spark, str(tmp_path / "mistyped"), str(tmp_path), "region_dim")
    assert not Store(spark, str(tmp_path)).steps


def test_compaction_merges_small_files_and_preserves_rows_and_lineage(spark, store):
    for code in ("02", "03"):
        store.commit(f"add/{code}", Changes(append={"region_dim": region(spark, code)}))
    store.commit(
        "add/many",
        Changes(
            append={"region_dim": spark.range(100, 20_000, 1, 1).toDF("region_code")}
        ),
    )
    rows_before = to_sorted_tuples(
        store.read("region_dim", origin="response_id bigint")
    )
    paths = store.locate("region_dim").paths
    (large_file,) = files.list_data_files(spark, paths[-1:])

    assert to_sorted_tuples(
        upkeep.compact_store(spark, store.root, large_file.size).drop("bytes_before")
    ) == [("region_dim", 4, 2)]
    upkeep.compact_store(spark, store.root, large_file.size)
    compacted = Store(spark, store.root)
    assert (
        to_sorted_tuples(compacted.read("region_dim", origin="response_id bigint"))
        == rows_before
    )
    assert (
        compacted.last_change("region_dim")
        == store.last_change("region_dim")
        == len(compacted.log) - 1
    )
    assert large_file.path in compacted.locate("region_dim").paths
    assert (
        upkeep.store_log(spark, store.root)
        .first()
        .step.startswith("compact/region_dim")
    )
    assert to_sorted_tuples(upkeep.replaced_files(spark, store.root)) == [
        file[:2] for file in files.list_data_files(spark, paths[1:3])
    ]


def test_materialize_step_keeps_result_and_deletes_intermediate_files(spark):
    intermediate_files = []

    def build_doubled_ids():
        ids_df = materialize_step(spark, lambda: spark.range(3))
        intermediate_files.extend(ids_df.inputFiles())
        return ids_df.selectExpr("2 * id AS id")

    assert to_sorted_tuples(materialize_step(spark, build_doubled_ids)) == [
        (0,),
        (2,),
        (4,),
    ]
    assert intermediate_files and not any(
        files.exists(spark, path) for path in intermediate_files
    )


def test_keyed_table_upsert_rewrites_only_affected_files(spark, tmp_path, at_scale):
    store = Store(spark, str(tmp_path / "odd name 100%"))
    table = KeyedTable(store, "state", ["id"])
    store.commit(
        "fill",
        table.updated(spark.range(0, 40, 1, 4).selectExpr("id", "'old' AS value")),
    )
    files_before = set(table.read().inputFiles())
    store.commit(
        "update",
        table.updated(spark.range(39, 41, 1, 1).selectExpr("id", "'new' AS value")),
    )
    assert len(files_before & set(table.read().inputFiles())) == 3
    assert upkeep.replaced_files(spark, store.root).count() == 1
    assert sorted(to_sorted_tuples(table.read())) == [
        (key, "old" if key < 39 else "new") for key in range(41)
    ]


def test_exactly_one_concurrent_writer_creates_file(spark, tmp_path):
    path = str(tmp_path / "entry.json")
    with ThreadPoolExecutor(8) as pool:
        futures = {
            str(i): pool.submit(files.create_text, spark, path, str(i))
            for i in range(8)
        }
    assert [text for text, future in futures.items() if not future.exception()] == [
        files.read_text(spark, path)
    ]


def test_shared_folder_has_no_local_fallback_on_cluster():
    def make_cluster_session(conf: dict):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        shared_folder(make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"}))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_cluster_session({}))
