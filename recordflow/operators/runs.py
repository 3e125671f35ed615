"""Counters and per-job sequence numbers for crawl runs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, count_if, lit

from recordflow.operators.ordered import assign_sequence_numbers

FINISHED = "finished"
SHUTDOWN = "shutdown"
ABANDONED = "abandoned"


def passed_all_stages() -> Column:
    """Check whether a record passed every stage, meaning it has a price and a parsed gallery."""
    return col("price").isNotNull() & col("asset_urls").isNotNull()


def aggregate_run_counters(records: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return one row per job and run with deduplicated item and file counts, start time and finish time."""
    runs = (
        records.select(
            "record_id",
            "job_name",
            "run_id",
            "observed_at",
            "received_at",
            passed_all_stages().alias("ok"),
        )
        .distinct()
        .groupBy("job_name", "run_id")
        .agg(
            count_if("ok").cast("int").alias("items_ok"),
            F.min("observed_at").alias("started_at"),
            F.max("received_at").alias("finished_at"),
        )
    )
    file_counts = (
        fetches.filter("fetched_ok")
        .groupBy("run_id")
        .agg(count_distinct("fetch_id").alias("files_ok"))
    )
    return runs.join(file_counts, "run_id", "left").withColumns(
        {
            "files_ok": coalesce("files_ok", lit(0)).cast("int"),
            "finish_reason": lit(FINISHED),
        }
    )


def number_runs(runs: DataFrame, history: DataFrame, *order: str) -> DataFrame:
    """Assign each run the next ``run_no`` for its job."""
    return assign_sequence_numbers(
        runs, history, "job_name", "run_no", order
    ).withColumn("run_no", col("run_no").cast("int"))
