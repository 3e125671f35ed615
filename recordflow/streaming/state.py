"""Streaming state that persists across micro-batches.

Spark's keyed stateful operators send all of a batch's rows for one key to a single task, unsorted, so a
promoted listing would overload that task, and their watermarks drop late rows. Instead, the streams keep
state in store tables, use the batch operators that split hot keys, and commit state and output together.
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from recordflow.operators.skew import salted_join
from recordflow.schemas import ARRIVAL_ORDER
from recordflow.sources.store import Changes, Store
from recordflow.sources.workspace import materialize_if_needed


def deduplicate_across_batches(
    store: Store, table: str, batch_df: DataFrame
) -> tuple[DataFrame, Changes]:
    """Return the records not seen in earlier batches, and the changes that append this batch's IDs to ``table``.

    Duplicates share an arrival time, so only IDs at or after the batch's earliest timestamp are read.
    This reads very little state when files arrive in order, and as much as needed when they do not.
    """
    observation = Observation()
    ids_df = batch_df.select(ARRIVAL_ORDER).observe(
        observation, F.min("received_at").cast("string").alias("earliest")
    )
    state_changes = Changes(append={table: store.write(table, ids_df)})
    if table not in store:
        return batch_df, state_changes
    seen_df = store.read(table).filter(
        col("received_at") >= lit(observation.get["earliest"]).cast("timestamp_ntz")
    )
    return (
        salted_join(
            batch_df,
            materialize_if_needed(seen_df.select("record_id").distinct()),
            ["record_id"],
            "left_anti",
        ),
        state_changes,
    )
