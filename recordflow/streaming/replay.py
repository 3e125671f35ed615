"""Replay recorded feeds through a streaming job, for backfills or for testing the job."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_set,
    get,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from recordflow.schemas import FEEDS
from recordflow.sources import files
from recordflow.sources.store import Changes, Store
from recordflow.sources.tables import input_signature, read_table
from recordflow.sources.workspace import run_concurrently
from recordflow.streaming.batches import read_feed_stream

DEFAULT_BATCHES = 3
_SAMPLE_PER_BATCH = 32


def _with_batch_no(df: DataFrame, order_cols: Sequence[str], batches: int) -> DataFrame:
    """Add a ``batch_no`` column that splits rows into similarly sized ranges, using quantiles of a small sample."""
    sort_key = struct(*order_cols)
    sample_df = (
        df.select(*order_cols)
        .orderBy(xxhash64(*order_cols))
        .limit(_SAMPLE_PER_BATCH * batches)
    )
    quantile_exprs = [
        f"get(sample, int(size(sample) * {i} / {batches}))" for i in range(batches)
    ]
    bounds_df = sample_df.agg(
        sort_array(collect_set(sort_key)).alias("sample")
    ).selectExpr(f"array({', '.join(quantile_exprs)})")
    bound_flags = (
        when(get("_cuts", i) <= sort_key, 1).otherwise(0) for i in range(1, batches)
    )
    return (
        df.withColumn("_cuts", bounds_df.scalar())
        .withColumn("batch_no", sum(bound_flags, lit(0)))
        .drop("_cuts")
    )


def _prepare_pending_batches(
    data_dir: str,
    store: Store,
    folder: str,
    feed: str,
    columns: Sequence[str],
    batches: int,
) -> list[str]:
    """Stage a feed's batches if needed and return the pending batch directories in order."""
    spark = store.spark
    pending_dir = f"{folder}/waiting"
    if not files.exists(spark, pending_dir):
        order_cols = FEEDS[feed].order
        feed_df = read_table(spark, data_dir, feed).select(
            *dict.fromkeys([*order_cols, *columns])
        )
        staging_dir = f"{folder}/draft-{uuid4().hex}"
        _with_batch_no(feed_df, order_cols, batches).write.parquet(
            staging_dir, partitionBy="batch_no"
        )
        if not files.list_subfolders(spark, staging_dir):
            # Write one batch even for an empty feed, so that the job creates its tables.
            feed_df.write.parquet(f"{staging_dir}/batch_no=0")
        files.make_folder(spark, f"{folder}/inbox")
        files.rename(spark, staging_dir, pending_dir)
    return sorted(files.list_subfolders(spark, pending_dir), key=_parse_batch_no)


def _parse_batch_no(folder: str) -> int:
    return int(folder.rpartition("=")[2])


def replay(
    data_dir: str,
    store: Store,
    name: str,
    feeds: Mapping[str, Sequence[str]],
    start_query: Callable[..., StreamingQuery],
    batches: int = DEFAULT_BATCHES,
) -> None:
    """Replay the selected columns of each feed, in processing order, through ``start_query(*streams)``.

    After each batch arrives, the query processes it and stops, so every batch resumes from the checkpoint.
    An interrupted replay continues with the pending batches. Raises ``InputChangedError`` if a feed
    has changed since the replay began; use a live inbox for a feed that keeps growing.
    """
    spark = store.spark
    store.once(f"replay/{name}", Changes, input_signature(spark, data_dir, *feeds))
    feed_dirs = {feed: f"{store.root}/replays/{name}/{feed}" for feed in feeds}
    pending_batches = run_concurrently(
        spark,
        *(
            partial(
                _prepare_pending_batches,
                data_dir,
                store,
                feed_dirs[feed],
                feed,
                feeds[feed],
                batches,
            )
            for feed in feeds
        ),
    )
    streams = [
        read_feed_stream(spark, f"{feed_dir}/inbox", feed)
        for feed, feed_dir in feed_dirs.items()
    ]
    for batch_index in range(max(1, *map(len, pending_batches))):
        for feed_dir, batch_dirs in zip(
            feed_dirs.values(), pending_batches, strict=True
        ):
            if batch_index < len(batch_dirs):
                files.rename(
                    spark,
                    batch_dirs[batch_index],
                    f"{feed_dir}/inbox/{_parse_batch_no(batch_dirs[batch_index])}",
                )
        start_query(*streams).awaitTermination()
