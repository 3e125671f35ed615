"""Jobs that run the corpus operators on a data directory, with production settings and easily audited output.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding), each stored as ``<name>.parquet``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    length,
    sha2,
    size,
    transform,
)

from recordflow.llm.decontamination import detect_contamination
from recordflow.llm.embedding_dedup import embedding_components
from recordflow.llm.identifiers import IDENTIFIER_KINDS
from recordflow.llm.mixing import plan_mix
from recordflow.llm.positional_index import build_index
from recordflow.llm.quality import train_quality
from recordflow.llm.sanitisation import sanitise
from recordflow.llm.secret_scan import FIXED_PATTERN_KINDS, scan_secrets
from recordflow.llm.suffix_dedup import remove_repeated_substrings
from recordflow.llm.toxicity import train_toxicity
from recordflow.llm.weighted_minhash import near_duplicate_classes
from recordflow.sources.workspace import spread, limit_arrow_batch_size

TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.3
# Mixing weights, assigned cyclically to the sources in name order.
SOURCE_WEIGHTS = (5, 2, 1)

_FOLDS = 5


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning across all cores if it has too few input splits."""
    limit_arrow_batch_size(spark)
    return spread(read_corpus_table(spark, data_dir, "documents"))


def is_held_out() -> Column:
    """Return a predicate for the 20% holdout set, whose labels are excluded from training."""
    return crc32(col("doc_id").cast("string").cast("binary")) % _FOLDS == 0


def training_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.filter(~is_held_out()).select("doc_id", col(label_col).alias("label"))


def _predict_labels(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored_df = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _summarise_spans(annotated_df: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Return per-kind counts and a digest of the fixed-pattern spans, plus all spans serialised as a string."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialise_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return annotated_df.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(serialise_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        serialise_spans(col("spans")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag the one to keep per cluster."""
    return near_duplicate_classes(read_documents(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and spans removed from each document as duplicates of earlier text, and hash the remainder."""
    deduplicated_df = remove_repeated_substrings(read_documents(spark, data_dir))
    n_removed = expr(
        "aggregate(removed, 0L, (total, span) -> total + span.end - span.start)"
    )
    return deduplicated_df.select(
        "doc_id",
        (length("kept") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in each document: direct identifiers and terms that would reveal one."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return _summarise_spans(sanitise(docs), IDENTIFIER_KINDS)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic, using a model fitted on the training split."""
    docs = read_documents(spark, data_dir)
    return _predict_labels(
        docs,
        train_toxicity(docs, training_labels(spark, data_dir, "toxic")).score("text"),
        TOXICITY_THRESHOLD,
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count and connected component, and flag the one to keep per component."""
    return embedding_components(read_corpus_table(spark, data_dir, "embeddings"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words to take from each document for a data mix the same size as the corpus."""
    plan_df = plan_mix(read_documents(spark, data_dir), SOURCE_WEIGHTS)
    return plan_df.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high-quality prose, using a model fitted on the training split."""
    docs = read_documents(spark, data_dir)
    return _predict_labels(
        docs,
        train_quality(docs, training_labels(spark, data_dir, "quality")).score("text"),
        QUALITY_THRESHOLD,
    )


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect secrets in each document: known secret formats and hard-to-guess credentials."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return _summarise_spans(scan_secrets(docs), FIXED_PATTERN_KINDS)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap in words, a summary of the matched items, and a contamination flag."""
    index = build_index(read_documents(spark, data_dir))
    return detect_contamination(
        index, read_corpus_table(spark, data_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "contaminated",
    )


JOBS = [
    near_duplicates,
    repeated_passages,
    embedding_duplicates,
    benchmark_overlap,
    toxicity_scores,
    quality_scores,
    personal_data,
    leaked_secrets,
    source_mix,
]
