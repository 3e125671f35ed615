"""Recovery drills: deliberately stop or interrupt ingest runs to verify that the store and its log stay consistent."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    when,
)

from recordflow.functions.times import timestamp_literal
from recordflow.operators.runs import FINISHED
from recordflow.plans.ingest import IngestRun, run_stages
from recordflow.plans.schedule import DEFAULT_RUN_TIME
from recordflow.schemas import STORED_TABLES
from recordflow.sources.store import Store
from recordflow.sources.tables import open_store
from recordflow.sources.workspace import output_folder

_NUMBER_COLUMNS = {
    "listing_version": "version_no",
    "listing_asset": "asset_no",
    "run_history": "run_no",
}


def ingest_restart(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run a recovery drill: stop the ingest after the versions are stored, resume it, then run it a third time.

    Each attempt relies only on persisted state. Returns, per table, the row counts before and after, the distinct
    key count and the sum of the version, image or run numbers. These should match an uninterrupted run.
    """
    out_dir = output_folder(spark, out_dir)
    for last_stage in ("versions", "log", "log"):
        run_stages(
            IngestRun(open_store(spark, data_dir, out_dir, *STORED_TABLES)),
            data_dir,
            last_stage=last_stage,
        )
    return _compute_table_stats(Store(spark, out_dir))


def _compute_table_stats(store: Store) -> DataFrame:
    snapshots = [
        df.selectExpr(
            f"'{name}' AS table_name",
            f"{is_after} AS after",
            f"IF({is_after}, array({', '.join(f'string({column})' for column in table.key)}), NULL) AS row_key",
            f"bigint({_NUMBER_COLUMNS.get(name, 0) if is_after else 0}) AS number",
        )
        for name, table in STORED_TABLES.items()
        for is_after, df in (
            (False, store.written_by("working-copy", name)),
            (True, store.read(name)),
        )
    ]
    stats = (
        reduce(DataFrame.unionByName, snapshots)
        .groupBy("table_name")
        .agg(
            count_if(~col("after")).alias("rows_before"),
            count_if("after").alias("rows_after"),
            count_distinct("row_key").alias("distinct_keys"),
            F.sum("number").alias("number_sum"),
        )
    )
    return (
        store.spark.range(1)
        .select(explode(lit(list(STORED_TABLES))).alias("table_name"))
        .join(stats, "table_name", "left")
        .fillna(0)
        .withColumn(
            "number_sum",
            when(col("table_name").isin(*_NUMBER_COLUMNS), col("number_sum")),
        )
    )


def ingest_abort_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    second_from: datetime = datetime(2024, 2, 1),
    third_from: datetime = datetime(2024, 3, 1),
) -> DataFrame:
    """Run a logging drill: split the pages by time into a stopped run, a crashed run and a completed run.

    The first run is stopped before the images stage. The second simulates a crash after that stage, which the
    third detects. Returns each run's row in the run history, with the number of versions and images it stored.
    """
    out_dir, observed_at = output_folder(spark, out_dir), col("observed_at")
    run_no = (
        when(observed_at < timestamp_literal(second_from), 1)
        .when(observed_at < timestamp_literal(third_from), 2)
        .otherwise(3)
    )

    def open_run(run_time: datetime) -> IngestRun:
        return IngestRun(
            open_store(spark, data_dir, out_dir, *STORED_TABLES), run_time=run_time
        )

    def stop_before_images(stage: str) -> None:
        if stage == "areas":
            open_run(second_from).tell_to_stop()

    run_stages(
        open_run(second_from),
        data_dir,
        lambda pages: pages.filter(run_no == 1),
        after_stage=stop_before_images,
    )
    run_stages(
        open_run(third_from),
        data_dir,
        lambda pages: pages.filter(run_no == 2),
        last_stage="images",
    )
    run_stages(
        open_run(DEFAULT_RUN_TIME), data_dir, lambda pages: pages.filter(run_no == 3)
    )
    runs = map(open_run, (second_from, third_from, DEFAULT_RUN_TIME))
    return reduce(DataFrame.unionByName, map(_summarize_run, runs))


def _summarize_run(run: IngestRun) -> DataFrame:
    return run.written("run_history").select(
        "job_name",
        "run_no",
        "finish_reason",
        "items_ok",
        run.written("listing_version").agg(count("*")).scalar().alias("versions_added"),
        run.written("listing_asset").agg(count("*")).scalar().alias("images_added"),
        (col("finish_reason") != FINISHED).alias("aborted"),
    )
