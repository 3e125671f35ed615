"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from recordflow.sources.workspace import (
    broadcast_if_small,
    materialize,
    materialize_step,
    session_settings,
)

# Parquet options for rows of up to a few megabytes. Small row groups keep reader memory usage low.
LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "100",
}

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def settle(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage and clean up its shuffle files before the next step writes more."""
    with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df, options=LARGE_ROW_PARQUET_OPTIONS)


def materialize_stage(spark: SparkSession, stage: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``stage`` as ``settle`` does, then release the stage's intermediate tables."""
    with session_settings(spark, _SHUFFLE_CLEANUP_CONF):
        return materialize_step(spark, stage, LARGE_ROW_PARQUET_OPTIONS)


def corpus_size(docs: DataFrame) -> tuple[int, int]:
    """Return the row count and total bytes of ``text``, which operators use to size their buckets."""
    row_count, total_bytes = docs.agg(F.count("*"), F.sum(octet_length("text"))).first()
    return row_count, total_bytes or 0


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` whose ``doc_id`` is in ``excluded_docs`` with a null-safe anti join, keeping all columns."""
    ids_df = broadcast_if_small(materialize(excluded_docs.select("doc_id").distinct()))
    return docs.join(ids_df, docs["doc_id"].eqNullSafe(ids_df["doc_id"]), "left_anti")


def sample_per_label(
    docs: DataFrame, labels: DataFrame, max_per_label: int
) -> DataFrame:
    """Take a stratified sample of up to ``max_per_label`` documents per ``label`` (0 and 1) by hashing ``doc_id``.

    Returns doc_id, text, label and ``weight``, the number of labelled documents that each row represents.
    Labels that are null, conflicting or have no matching document are ignored.
    """
    label_range_df = labels.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    valid_df = label_range_df.filter("label = highest AND label IN (0, 1)").join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sample_key = xxhash64("doc_id") / 2.0**64 + 0.5
    valid_df = materialize(
        valid_df.select("doc_id", col("label").cast("int"), sample_key.alias("draw"))
    )
    sample = []
    for label, count in sorted(valid_df.groupBy("label").count().collect()):
        # Pre-filter so that tasks send only about 2 * max_per_label rows to the final top-k, regardless of input size.
        candidates_df = valid_df.filter(
            (col("label") == label) & (col("draw") <= (2 * max_per_label + 20) / count)
        )
        ids = candidates_df.orderBy("draw").select("doc_id").take(max_per_label)
        sample += [
            {"doc_id": doc_id, "label": label, "weight": count / len(ids)}
            for (doc_id,) in ids
        ]
    schema = pa.schema(
        {"doc_id": pa.int64(), "label": pa.int32(), "weight": pa.float64()}
    )
    sample = docs.sparkSession.createDataFrame(pa.Table.from_pylist(sample, schema))
    texts_df = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    return texts_df.groupBy("doc_id", "label", "weight").agg(
        F.min("text").alias("text")
    )
