"""Read feed files as a stream and commit each micro-batch to a store exactly once."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from recordflow.schemas import FEEDS
from recordflow.sources.store import Changes, Store
from recordflow.sources.workspace import short_lived_scratch

# Spark ignores files older than maxFileAge relative to the newest file, and has no option to disable this.
_UNLIMITED_FILE_AGE = f"{1 << 62}ms"


def read_feed_stream(
    spark: SparkSession, input_dir: str, feed: str, max_batch_bytes: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``input_dir`` and its subdirectories using the feed's declared schema."""
    reader = spark.readStream.schema(FEEDS[feed].ddl).options(
        recursiveFileLookup="true", maxFileAge=_UNLIMITED_FILE_AGE
    )
    if max_batch_bytes:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    return reader.parquet(input_dir)


def commit_batches(
    stream_df: DataFrame,
    store: Store,
    name: str,
    build_changes: Callable[[DataFrame], Changes],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that commits ``build_changes(batch_df)`` as the step ``<name>/<batch_id>``.

    ``every`` is the trigger interval, such as '5 minutes'. If unset, the query processes all available data and stops.
    Spark retries an interrupted batch on restart; the batch is skipped if its step is already committed.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        step = f"{name}/{batch_id}"
        if step in store.steps:
            return
        # The query runs in its own session, so share the batch with the store's session via a global temp view.
        view_name = f"batch_{uuid4().hex}"
        batch_df.createGlobalTempView(view_name)
        try:
            with short_lived_scratch(store.spark):
                store.commit(
                    step, build_changes(store.spark.table(f"global_temp.{view_name}"))
                )
        finally:
            store.spark.catalog.dropGlobalTempView(view_name)

    writer = stream_df.writeStream.foreachBatch(commit_batch).option(
        "checkpointLocation", f"{store.root}/_streams/{name}"
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.start()
