"""Build a training mix from raw documents: toxicity filtering, deduplication, decontamination, PII masking, mixing.

Each stage takes the session, the previous stage's output, and the data directory. All stages process texts
without truncation, pass through extra columns of any name (only ``epoch`` is overwritten), and return no
rows for empty input. Any column may be null. Identical rows are kept or dropped together, and the second
stage leaves one row per doc_id; rows with a null doc_id are never treated as duplicates.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from recordflow.llm.decontamination import drop_contaminated
from recordflow.llm.frames import materialize_stage
from recordflow.llm.jobs import (
    SOURCE_WEIGHTS,
    TOXICITY_THRESHOLD,
    read_corpus_table,
    read_documents,
    training_labels,
)
from recordflow.llm.mixing import mix_sources
from recordflow.llm.sanitisation import sanitise
from recordflow.llm.toxicity import train_toxicity
from recordflow.llm.weighted_minhash import drop_near_duplicates
from recordflow.sources.workspace import limit_arrow_batch_size


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled documents and drop those scored as toxic. Null and empty texts are kept."""
    limit_arrow_batch_size(spark)
    model = train_toxicity(docs, training_labels(spark, sf_dir, "toxic"))
    return docs.filter(model.score("text") < TOXICITY_THRESHOLD)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, with the smallest doc_id. Null and empty texts form one cluster."""
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text overlaps the benchmark by 5% or more. Null and empty texts are kept."""
    limit_arrow_batch_size(spark)
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask identifiers and sensitive terms and recompute ``n_chars``. No documents are dropped."""
    limit_arrow_batch_size(spark)
    masked = sanitise(docs.select("text", struct("*").alias("row")))
    row = (
        col("row")
        .withField("text", col("sanitised"))
        .withField("n_chars", length("sanitised").cast("long"))
    )
    return masked.select(row.alias("row")).select("row.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sampled copy of a document, numbered by ``epoch``. Documents without words are dropped."""
    return mix_sources(docs, SOURCE_WEIGHTS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("mixing", mix),
]


def _run_stages(spark: SparkSession, stages: list, sf_dir: str) -> DataFrame:
    if not stages:
        return read_documents(spark, sf_dir)
    *upstream_stages, (_, last_stage) = stages
    return materialize_stage(
        spark,
        lambda: last_stage(spark, _run_stages(spark, upstream_stages, sf_dir), sf_dir),
    )


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output as Parquet in the shared directory.

    Each output is released as soon as the next is written, so the directory never holds more than two.
    """
    return _run_stages(spark, STAGES, sf_dir)
