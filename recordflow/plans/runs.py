"""Job that finalizes crawl runs and records them in the run history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from recordflow.functions.times import seconds_between
from recordflow.operators.runs import number_runs, aggregate_run_counters
from recordflow.sources.store import Changes
from recordflow.sources.tables import open_store, read_table
from recordflow.sources.workspace import materialize_if_needed

_COLUMNS = [
    "job_name",
    "run_no",
    "run_id",
    "items_ok",
    "files_ok",
    "finish_reason",
    "started_at",
    "finished_at",
]


def close_runs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, save: bool = True
) -> DataFrame:
    """Return the counters, next run number and ``elapsed_s`` for each run in the feed that is not yet logged.

    If ``save`` is true, also append the runs to ``run_history``.
    """
    store = open_store(spark, data_dir, out_dir, "run_history")
    history = store.read("run_history", origin="run_id bigint")
    runs = aggregate_run_counters(
        read_table(spark, data_dir, "listing_records"),
        read_table(spark, data_dir, "asset_fetches"),
    )
    new_runs = materialize_if_needed(
        runs.join(history, ["job_name", "run_id"], "left_anti")
    )
    closed_runs = number_runs(new_runs, history, "started_at", "run_id").withColumn(
        "elapsed_s",
        seconds_between(col("started_at"), col("finished_at")).cast("double"),
    )
    if save:
        written = store.write("run_history", closed_runs)
        store.commit("close-runs", Changes(append={"run_history": written}))
        closed_runs = written.read(spark)
    return closed_runs.select(*_COLUMNS, "elapsed_s")


def run_history_append(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append each new run to ``run_history`` with its job's next run number, and return the appended rows."""
    return close_runs(spark, data_dir, out_dir).select(_COLUMNS)
