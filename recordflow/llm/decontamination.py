"""Detect benchmark contamination in training documents by searching their positional index for benchmark passages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, greatest, lit, sort_array

from recordflow.llm.frames import exclude_documents
from recordflow.llm.positional_index import (
    QUERY_BLOCK_BYTES,
    build_index,
    find_phrases,
    indexed_documents,
)

WINDOW_WORDS = 13

_DOCUMENT_KEY = ["segment", "document"]


def detect_contamination(
    index: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slack: int = 0,
    percent: int = 5,
    block_bytes: int = QUERY_BLOCK_BYTES,
) -> DataFrame:
    """Check every document in an index from ``build_index`` for overlap with a benchmark (item_id, text).

    A word counts as a hit if a ``find_phrases`` match covers it. Returns doc_id, n_words, n_hit, ``items``
    (the matched item IDs as sorted strings) and ``contaminated``, which is true if there is at least one hit
    and hits make up at least ``percent`` percent of the document's words.

    Null or empty documents and items have no words, and long texts are not truncated. Every indexed row
    produces an output row, even if its doc_id is null or duplicated. Duplicate items count once; items with
    a null item_id add hits but are not listed. Other columns are ignored, and an empty benchmark gives no hits.
    """
    matches_df = find_phrases(index, benchmark, window_words, slack, block_bytes)
    preceding_window = (
        Window.partitionBy(*_DOCUMENT_KEY)
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    new_hit_count = greatest(
        col("end") - greatest("start", F.max("end").over(preceding_window)), lit(0)
    )
    hits_df = (
        matches_df.withColumn("newly_hit", new_hit_count)
        .groupBy(*_DOCUMENT_KEY)
        .agg(
            F.sum("newly_hit").alias("n_hit"),
            sort_array(collect_set("item_id")).alias("items"),
        )
    )
    return (
        indexed_documents(index)
        .join(hits_df, _DOCUMENT_KEY, "left")
        .selectExpr(
            "doc_id",
            "n_words",
            "coalesce(n_hit, 0) AS n_hit",
            "coalesce(items, array()) AS items",
        )
        .withColumn(
            "contaminated",
            (col("n_hit") > 0) & (100 * col("n_hit") >= percent * col("n_words")),
        )
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **kwargs) -> DataFrame:
    """Drop all rows of ``docs`` that have the doc_id of a contaminated document, preserving all columns."""
    return exclude_documents(
        docs,
        detect_contamination(build_index(docs), benchmark, **kwargs).filter(
            "contaminated"
        ),
    )
