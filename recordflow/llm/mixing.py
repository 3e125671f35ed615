"""Mix sources to target weights using only built-in Spark functions.

Each source's budget is allocated to full epochs first. The remainder is filled by weighted sampling without
replacement (Efraimidis and Spirakis, 2006): each document gets an exponential random key divided by its
quality weight, and documents are selected in key order until the next one would exceed the budget.
The remaining gap is topped up with subsequent documents that fit.

Neither a source's documents nor the list of sources has to fit in a single task. Running totals are
computed over range partitions, which exchange only one subtotal per partition.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    floor,
    greatest,
    least,
    length,
    lit,
    log,
    log1p,
    nanvl,
    regexp_replace,
    row_number,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    try_divide,
    when,
    xxhash64,
)

from recordflow.operators.skew import salted_join
from recordflow.sources.workspace import broadcast_if_small, materialize

_WHITE_SPACE = r"[\x20\x09-\x0D]+"
_MIN_QUALITY = 1e-6
# Number of documents past the sample cutoff that are considered for filling the remaining budget.
_GAP_CANDIDATES = 64


def _words(text: Column) -> Column:
    return array_remove(split(coalesce(text, lit("")), _WHITE_SPACE), "")


def prose_quality(text: Column) -> Column:
    """Score text from 0 to 1, penalizing repeated words and characters other than letters and whitespace."""
    diversity = try_divide(
        log1p(size(array_distinct(_words(text)))), log1p(size(_words(text)))
    )
    non_letter_ratio = try_divide(
        length(regexp_replace(text, r"[\p{L}\s]+", "")), length(text)
    )
    return F.pow(diversity * (1 - non_letter_ratio), 2)


def _with_exclusive_prefix_sums(
    df: DataFrame, order_by: Sequence[str], **values: Column
) -> DataFrame:
    """Add a column for each named value, holding its sum over all preceding rows when sorted by ``order_by``."""

    def prefix_sum(value: Column, window) -> Column:
        return coalesce(
            F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
        )

    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("range", spark_partition_id())
    )
    # There is only one subtotal per shuffle partition, so the global window and the broadcast stay small.
    subtotals = partitioned.groupBy("range").agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    offsets = struct(
        *(prefix_sum(col(name), Window.orderBy("range")).alias(name) for name in values)
    )
    range_window = Window.partitionBy("range").orderBy(*order_by)
    return (
        partitioned.join(
            broadcast(subtotals.select("range", offsets.alias("carry"))), "range"
        )
        .withColumns(
            {
                name: col("carry")[name] + prefix_sum(value, range_window)
                for name, value in values.items()
            }
        )
        .drop("range", "carry")
    )


def _source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    if not isinstance(weights, Mapping):
        return lit([float(weight) for weight in weights])[
            (col("rank") % len(weights)).cast("int")
        ]
    cases = (
        when(col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    )
    return coalesce(*cases, lit(0.0))


def _compute_source_targets(
    doc_sizes: DataFrame, weight: Column, budget_share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's ``source_size``, ``target`` and ``source_start`` (total size of preceding sources)."""
    sources = materialize(
        doc_sizes.groupBy("source_key", "source").agg(
            F.sum("size").alias("source_size")
        )
    )
    sources = _with_exclusive_prefix_sums(
        sources, ["source_key"], rank=lit(1), source_start=col("source_size")
    )
    sources = sources.withColumn("weight", weight).withColumns(
        {
            "cap": when(col("weight") > 0, max_epochs * col("source_size")).otherwise(
                0
            ),
            "full_at": try_divide("source_size", "weight"),
        }
    )
    # Water-filling: redistributing the excess converges to one level (budget per unit of weight). Estimate it per
    # source, assuming only sources that saturate earlier are capped. No estimate is too high, and one is exact.
    sources = materialize(sources)
    totals = _with_exclusive_prefix_sums(
        sources, ["full_at", "source_key"], spent=col("cap"), full=col("weight")
    )
    corpus_size, total_weight = (
        sources.agg(F.sum("source_size"), F.sum("weight")).fillna(0).first()
    )
    candidate_levels = try_divide(
        budget_share * corpus_size - col("spent"), total_weight - col("full")
    )
    level = totals.agg(F.max(candidate_levels)).first()[0] or 0.0
    target = least(col("cap").cast("double"), level * col("weight"))
    return materialize(
        sources.select(
            "source_key", "source_size", "source_start", target.alias("target")
        )
    )


def _select_top_up_documents(ranked: DataFrame) -> DataFrame:
    """Return, per source, the ``start`` offsets of extra documents that bring the sample closer to its budget."""
    candidate_rank = row_number().over(
        Window.partitionBy("source_key").orderBy("start")
    )
    greedy_fill_sql = """aggregate(
        next, struct(gap, CAST(array() AS array<bigint>) AS starts),
        (so_far, doc) -> IF(
            doc.size > so_far.gap,
            so_far,
            struct(so_far.gap - doc.size AS gap, array_append(so_far.starts, doc.start) AS starts)
        )
    ) AS filled"""
    min_overshoot_sql = """array_min(transform(
        filter(next, doc -> doc.size < 2 * filled.gap AND NOT array_contains(filled.starts, doc.start)),
        doc -> struct(doc.size AS size, doc.start AS start)
    )).start"""
    return (
        ranked.filter("size > greatest(room, 0)")
        .withColumn("place", candidate_rank)
        .filter(col("place") <= _GAP_CANDIDATES)
        .groupBy("source_key")
        .agg(
            F.max("room").alias("gap"),
            sort_array(collect_list(struct("start", "size"))).alias("next"),
        )
        .selectExpr("source_key", "next", greedy_fill_sql)
        .selectExpr(
            "source_key",
            f"array_compact(array_append(filled.starts, {min_overshoot_sql})) AS fillers",
        )
    )


def plan_mix(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    budget_share: float = 1.0,
    max_epochs: int = 3,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each row of ``docs`` (doc_id, source, text) to include in the mix.

    Sizes are word counts, split on ASCII whitespace. The total budget, ``budget_share`` times the corpus
    size, is divided by ``weights``: either a mapping by source name (unlisted sources get zero) or a
    sequence cycled over the sources in code point order. Each target is capped at ``max_epochs`` times
    the source size, and the excess is redistributed. ``quality`` is the sampling weight for the final,
    partial epoch and defaults to ``prose_quality``.

    Returns doc_id, source, size, source_size, target, ``copies`` and ``taken`` (copies times size). Each
    source's sampled word count is within half a document of its target, and results are deterministic.

    Null and empty texts have size 0 and are never sampled; long texts are not truncated. Null is treated
    as its own source and sorts last. A null, NaN or non-positive quality is treated as very low. Ties in
    the sampling key are broken by doc_id (nullable), then size. Duplicate rows count as separate documents.
    Other columns are ignored, and empty input returns no rows.
    """
    if (
        not weights
        or min(weights.values() if isinstance(weights, Mapping) else weights) < 0
    ):
        raise ValueError("weights must be given and not negative")
    quality = prose_quality(col("text")) if quality is None else quality.cast("double")
    uniform = (shiftrightunsigned(xxhash64("doc_id", lit(seed)), 12) + 0.5) / 2.0**52
    doc_sizes = docs.select(
        "doc_id",
        "source",
        coalesce(concat(lit("0"), "source"), lit("1")).alias("source_key"),
        size(_words(col("text"))).cast("long").alias("size"),
        (-log(uniform) / greatest(nanvl(quality, lit(0.0)), lit(_MIN_QUALITY))).alias(
            "key"
        ),
    )
    doc_sizes = materialize(doc_sizes)
    targets = _compute_source_targets(
        doc_sizes, _source_weight(weights), budget_share, max_epochs
    )
    ranked = _with_exclusive_prefix_sums(
        doc_sizes, ["source_key", "key", "doc_id", "size"], start=col("size")
    )

    full_epochs = floor(try_divide("target", "source_size"))
    remaining = (
        col("target")
        - full_epochs * col("source_size")
        - (col("start") - col("source_start"))
    )
    ranked = salted_join(
        materialize(ranked.drop("key")), targets, ["source_key"], "inner"
    ).withColumn("room", remaining)
    is_sampled = expr("size <= room OR array_contains(fillers, start) IS TRUE")
    copies = (
        when(col("size") > 0, full_epochs + is_sampled.cast("int"))
        .otherwise(0)
        .cast("int")
    )
    return (
        salted_join(
            ranked, materialize(_select_top_up_documents(ranked)), ["source_key"]
        )
        .withColumn("copies", copies)
        .selectExpr(
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            "copies",
            "copies * size AS taken",
        )
    )


def mix_sources(
    docs: DataFrame, weights: Mapping[str | None, float] | Sequence[float], **options
) -> DataFrame:
    """Build the mixed corpus by repeating each row according to ``plan_mix``, numbering copies from 1 in ``epoch``.

    Rows with the same doc_id and source all use the highest copy count among them.
    An existing ``epoch`` column is replaced.
    """
    sampled = plan_mix(docs, weights, **options).filter("copies > 0")
    sampled = sampled.groupBy(struct("doc_id", "source").alias("document")).agg(
        F.max("copies").alias("copies")
    )
    return (
        docs.drop("epoch")
        .select(struct("doc_id", "source").alias("document"), struct("*").alias("row"))
        .join(broadcast_if_small(materialize(sampled)), "document")
        .select("row.*", explode(sequence(lit(1), "copies")).alias("epoch"))
    )
