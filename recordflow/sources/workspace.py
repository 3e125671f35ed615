"""Materialize intermediate results in the cluster's shared directory so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache, partial
from typing import Any
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    expr,
    lit,
    octet_length,
    struct,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from recordflow.sources import files

_MIN_SPLIT_BYTES = 4 << 20
_MIN_BYTES_PER_TASK = 32 << 10
_MAX_BROADCAST_INPUT_BYTES = 4 << 20
_MAX_BROADCAST_DECODED_BYTES = 32 << 20
_SLOT_BYTES = 8
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8_000_000

# The large-input threshold defaults to the smallest split size that Spark assigns to a task.
LARGE_INPUT_SETTING = "spark.recordflow.largeInputBytes"
DEFAULT_LARGE_INPUT = _MIN_SPLIT_BYTES

_step_scratch_folder: ContextVar[str | None] = ContextVar(
    "short_lived_folder", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="recordflow-"))
    return sc.getCheckpointDir()


def output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir``, or a unique path under the shared directory if it is unset."""
    return out_dir or f"{shared_folder(spark)}/recordflow/output-{uuid4().hex}"


@contextmanager
def session_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session config, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches of text or images at 8 MB instead of 64 MB, unless the session already sets a limit.

    Each task holds several copies of a batch in off-heap memory.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(_BATCH_BYTES))


@cache
def _scratch_folder(spark: SparkSession, shared: str) -> str:
    return files.make_scratch_folder(spark, f"{shared}/recordflow")


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete this block's scratch tables on exit, so that they do not accumulate in long-running streams."""
    with files.temporary_folder(
        spark, _scratch_folder(spark, shared_folder(spark))
    ) as scratch_dir:
        token = _step_scratch_folder.set(scratch_dir)
        try:
            yield
        finally:
            _step_scratch_folder.reset(token)


def _new_scratch_path(spark: SparkSession) -> str:
    return f"{_step_scratch_folder.get() or _scratch_folder(spark, shared_folder(spark))}/{uuid4().hex}"


def _write_and_reload(
    path: str, rows: DataFrame, *partition_by: str, options: Mapping[str, str] | None
) -> DataFrame:
    rows.write.options(**options or {}).parquet(
        path, partitionBy=list(partition_by) or None
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(
    rows: DataFrame, *partition_by: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write ``rows`` as a scratch table, with the given Parquet ``options``, and read it back.

    This truncates the lineage like a checkpoint, but preserves column pruning and predicate
    pushdown, and gives the planner accurate size statistics for broadcast decisions.
    """
    return _write_and_reload(
        _new_scratch_path(rows.sparkSession), rows, *partition_by, options=options
    )


def materialize_step(
    spark: SparkSession,
    step: Callable[[], DataFrame],
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Materialize the result of ``step``, then delete the intermediate scratch tables it created."""
    path = _new_scratch_path(spark)
    with short_lived_scratch(spark):
        return _write_and_reload(path, step(), options=options)


def _large_input_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(LARGE_INPUT_SETTING, str(DEFAULT_LARGE_INPUT)))


def is_large(rows: DataFrame) -> bool:
    """Return whether the input is large enough to justify an extra job, such as hot key detection."""
    return files.estimate_input_bytes(rows) >= _large_input_threshold(rows.sparkSession)


def _estimate_memory_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType | BinaryType):
        payload_bytes = octet_length(value)
    elif isinstance(data_type, StructType):
        payload_bytes = sum(
            (
                _estimate_memory_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            lit(0),
        )
    elif isinstance(data_type, ArrayType):
        payload_bytes = aggregate(
            value,
            expr("0L"),
            lambda acc, x: acc + _estimate_memory_bytes(x, data_type.elementType),
        )
    elif isinstance(data_type, MapType):
        payload_bytes = octet_length(value.cast("string"))
    else:
        payload_bytes = lit(0)
    return coalesce(payload_bytes, expr("0L")) + _SLOT_BYTES


def choose_join_strategy(df: DataFrame) -> str | None:
    """Return 'broadcast' if ``df`` is small on disk and in memory, 'merge' if only on disk, otherwise ``None``.

    File size can only rule out a broadcast, since repeated values can compress a thousandfold. A DataFrame
    with a small input is therefore evaluated to measure its decoded size.
    """
    if files.estimate_input_bytes(df) >= min(
        _MAX_BROADCAST_INPUT_BYTES, _large_input_threshold(df.sparkSession)
    ):
        return None
    row_bytes = _estimate_memory_bytes(col("row"), df.schema)
    decoded_bytes = df.select(struct("*").alias("row")).agg(F.sum(row_bytes)).first()[0]
    return (
        "broadcast" if (decoded_bytes or 0) <= _MAX_BROADCAST_DECODED_BYTES else "merge"
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Apply the join hint that ``choose_join_strategy`` selects for ``df``, if any."""
    return df.hint(strategy) if (strategy := choose_join_strategy(df)) else df


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan that has fewer splits than there are cores. Larger scans are returned unchanged.

    Markup compresses so well that even the smallest split can take many seconds to parse.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    input_bytes = files.estimate_input_bytes(df)
    num_partitions = min(num_cores, input_bytes // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(num_partitions)
        if num_partitions > 1 and input_bytes < num_cores * _MIN_SPLIT_BYTES
        else df
    )


def materialize_if_needed(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame for reuse, unless its input is small enough that recomputing is cheaper."""
    return materialize(rows) if is_large(rows) else rows


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *(partial(materialize, df) for df in dfs)
    )


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and return it with the row count observed during the write."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, count("*").alias("rows")))
    return materialized_df, observation.get["rows"]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so that straggler tasks do not leave the cluster idle."""
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
