"""Store maintenance: inspect the commit log, compact small files, and stop or close a run."""

import math
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from recordflow.operators.runs import SHUTDOWN
from recordflow.plans.ingest import DEFAULT_JOB, IngestRun
from recordflow.sources import files
from recordflow.sources.store import SAME_ROWS, Changes, Store, Written
from recordflow.sources.workspace import run_concurrently

TARGET_FILE_BYTES = 128 << 20


def store_log(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return the store's commit log, newest first, with the tables each commit appended to or replaced."""
    commits = [
        (
            commit_no,
            entry["step"],
            entry.get("committed_at"),
            list(entry["append"]),
            list(entry["replace"]),
        )
        for commit_no, entry in enumerate(Store(spark, store_dir).log, 1)
    ]
    schema = "commit_no int, step string, committed_at string, appended array<string>, replaced array<string>"
    return spark.createDataFrame(commits[::-1], schema)


def _compact_files(
    store: Store, table: str, data_files: list[files.DataFile], target_bytes: int
) -> None:
    """Rewrite files under half or over twice the target size, merging schemas to preserve all columns."""
    candidate_sizes = {
        file.path: file.size
        for file in data_files
        if not target_bytes / 2 <= file.size <= 2 * target_bytes
    }
    num_partitions = math.ceil(sum(candidate_sizes.values()) / target_bytes)
    step = f"compact/{table}/{target_bytes}"
    last_write = next(
        entry
        for entry in reversed(store.log)
        if table in entry["append"] | entry["replace"]
    )
    if num_partitions == len(candidate_sizes) <= 1 or last_write["step"] == step:
        return
    column_types = {}
    for ddl in dict.fromkeys(part.ddl for part in store.parts(table)):
        column_types |= {
            field.name: field.dataType.simpleString()
            for field in StructType.fromDDL(ddl)
        }
    ddl = ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())
    compacted = store.write(
        table,
        Written(list(candidate_sizes), ddl)
        .read(store.spark)
        .repartition(num_partitions),
    )
    replacement = Written(
        [file.path for file in data_files if file.path not in candidate_sizes]
        + compacted.paths,
        ddl,
    )
    store.commit(step, Changes(replace={table: replacement}, facts={SAME_ROWS: True}))


def compact_store(
    spark: SparkSession, store_dir: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact the small files that frequent runs and streams leave in a store's tables. Rows are unchanged.

    Files near ``target_bytes`` and partitioned tables are skipped, so cost scales with the data appended since
    the last compaction. Each table is replaced atomically. Returns per-table file counts before and after.
    """
    store = Store(spark, store_dir)

    def compact_table(table: str) -> tuple[str, int, int, int]:
        paths = {files.qualify_path(spark, path) for path in store.locate(table).paths}
        files_before = files.list_data_files(spark, paths)
        if all(
            paths & {file.path, file.path.rpartition("/")[0]} for file in files_before
        ):
            _compact_files(store, table, files_before, target_bytes)
        files_after = files.list_data_files(spark, store.locate(table).paths)
        return (
            table,
            len(files_before),
            sum(file.size for file in files_before),
            len(files_after),
        )

    table_stats = run_concurrently(
        spark, *(partial(compact_table, table) for table in store.tables)
    )
    return spark.createDataFrame(
        table_stats,
        "table_name string, files_before long, bytes_before long, files_after long",
    )


def replaced_files(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return the paths and sizes of committed data files that the store's tables no longer reference.

    They can be deleted once all readers that started before their replacement have finished, unless another
    store is a working copy of this one. No job deletes them, because it cannot verify either condition.
    """
    store = Store(spark, store_dir)
    parts = (
        (table, part)
        for entry in store.log
        for table, part in (entry["append"] | entry["replace"]).items()
    )
    owned_paths = {
        path
        for table, part in parts
        for path in part["paths"]
        if path.startswith(f"{store.root}/{table}/")
    }
    active_paths = {
        path for table in store.tables for path in store.locate(table).paths
    }
    unreferenced_files = set(
        files.list_data_files(spark, owned_paths - active_paths)
    ) - set(files.list_data_files(spark, active_paths))
    return spark.createDataFrame(
        sorted((file.path, file.size) for file in unreferenced_files),
        "path string, bytes long",
    )


def _open_started_run(
    spark: SparkSession, store_dir: str, job_name: str, run_time: datetime
) -> IngestRun:
    run = IngestRun(Store(spark, store_dir), job_name, run_time)
    if not run.has_done("begin"):
        raise ValueError(
            f"{store_dir} has no run of {job_name} at {run_time.isoformat()}"
        )
    return run


def stop_ingest(
    spark: SparkSession, store_dir: str, run_time: datetime, job_name: str = DEFAULT_JOB
) -> None:
    """Signal a running ingest to stop before its next stage. It keeps its committed data and logs the run."""
    _open_started_run(spark, store_dir, job_name, run_time).tell_to_stop()


def close_ingest(
    spark: SparkSession,
    store_dir: str,
    run_time: datetime,
    job_name: str = DEFAULT_JOB,
    reason: str = SHUTDOWN,
) -> DataFrame:
    """Log a crashed ingest that will not be resumed, with ``reason``, instead of leaving it to the job's next run.

    Returns the rows that the run added. A run that is already logged is left unchanged.
    """
    run = _open_started_run(spark, store_dir, job_name, run_time)
    run.finish(reason)
    return run.added_rows()
