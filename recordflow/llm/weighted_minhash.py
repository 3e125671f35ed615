"""Near-duplicate detection using weighted MinHash over TF-IDF shingles.

Signatures are computed by improved consistent weighted sampling (Ioffe, ICDM 2010) and split into LSH bands.
Two candidate documents found by LSH are connected by an edge if their exact weighted Jaccard similarity
meets the threshold. A near-duplicate class is a connected component of the resulting graph.

Identical vectors are deduplicated first. The most typical (lowest-rarity) member of each bucket is its leader
and the rest are followers. All followers of one leader are verified as a group (see ``weighted_jaccard``).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    explode,
    expr,
    min_by,
    monotonically_increasing_id,
    struct,
)

from recordflow.llm.arrays import to_list_array, mix
from recordflow.llm.frames import settle, exclude_documents
from recordflow.llm.parcels import MAX_FAN_OUT
from recordflow.llm.shingle_weights import BLOCK_BYTES, shared_shingle_vectors
from recordflow.llm.weighted_jaccard import TILE_ENTRIES, find_verified_edges
from recordflow.operators.components import label_components_by_min_node
from recordflow.operators.ordered import first_per_key
from recordflow.operators.skew import salted_join
from recordflow.sources.workspace import broadcast_if_small, materialize

_SHINGLE_BATCH_SIZE = 128
_DRAWS_PER_SAMPLE = 6


def weighted_minhash_signature(
    shingles: np.ndarray, weights: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Return ``num_hashes`` hashes, each with a collision probability equal to the weighted Jaccard similarity."""
    seeds = mix(np.arange(1, _DRAWS_PER_SAMPLE * num_hashes // 2 + 1, dtype=np.uint64))
    min_log_a = np.full(num_hashes, np.inf, np.float32)
    signature = np.zeros(num_hashes, np.uint64)
    hash_indices = np.arange(num_hashes)
    for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
        keys = shingles[start : start + _SHINGLE_BATCH_SIZE].view(np.uint64)
        log_weights = np.log(weights[start : start + _SHINGLE_BATCH_SIZE, None]).astype(
            np.float32
        )
        bits = (
            mix(keys[:, None] + seeds)
            .view(np.uint32)
            .reshape(len(keys), _DRAWS_PER_SAMPLE, num_hashes)
        )
        uniform = (bits >> 8 | 1).view(np.int32).astype(np.float32) / 2**24
        # In the paper's notation: r and c are Gamma(2, 1), beta is uniform, and the sample is the (key, t) minimizing a.
        r = -np.log(uniform[:, 0] * uniform[:, 1])
        c = -np.log(uniform[:, 2] * uniform[:, 3])
        beta = uniform[:, 4]
        t = np.floor(log_weights / r + beta)
        log_a = np.log(c) - r * (t - beta + 1)
        min_indices = log_a.argmin(axis=0)
        is_lower = log_a[min_indices, hash_indices] < min_log_a
        min_log_a = np.minimum(min_log_a, log_a[min_indices, hash_indices])
        signature = np.where(
            is_lower,
            mix(keys[min_indices])
            + t[min_indices, hash_indices].astype(np.int64).view(np.uint64),
            signature,
        )
    return signature


def _lsh_band_keys(
    bands: int,
    rows_per_band: int,
    doc_ids: pa.Array,
    own_weights: pa.Array,
    shingles: pa.Array,
    weights: pa.Array,
):
    signatures = np.empty((len(doc_ids), bands, rows_per_band), np.uint64)
    synthetic_keys = mix(~doc_ids.to_numpy().view(np.uint64)).view(np.int64)
    for row, own_weight in enumerate(own_weights.to_pylist()):
        keys = shingles[row].values.to_numpy()
        values = weights[row].values.to_numpy()
        # Collapsing a document's unshared shingles into one synthetic key preserves all similarities.
        if own_weight:
            keys = np.append(keys, synthetic_keys[row])
            values = np.append(values, own_weight)
        signatures[row] = weighted_minhash_signature(
            keys, values, bands * rows_per_band
        ).reshape(bands, rows_per_band)
    buckets = np.arange(bands, dtype=np.uint64)
    for band_row in range(rows_per_band):
        buckets = mix(buckets) + signatures[:, :, band_row]
    return to_list_array(buckets.ravel().view(np.int64), [bands] * len(doc_ids))


def _pair_with_bucket_leaders(
    vectors: DataFrame, bands: int, rows_per_band: int
) -> DataFrame:
    """Pair each ``vector`` with the ``leader`` of each of its LSH buckets, excluding self-pairs."""

    @arrow_udf("array<long>")
    def band_keys(
        doc_ids: pa.Array, own_weights: pa.Array, shingles: pa.Array, weights: pa.Array
    ) -> pa.Array:
        return _lsh_band_keys(
            bands, rows_per_band, doc_ids, own_weights, shingles, weights
        )

    buckets = explode(band_keys("doc_id", "own_weight", "shingles", "weights"))
    members = materialize(
        vectors.select("vector", "doc_id", "rarity", buckets.alias("bucket"))
    )
    min_rarity_vector = min_by("vector", struct("rarity", "doc_id"))
    leaders = members.groupBy("bucket").agg(
        min_rarity_vector.alias("leader"), count("*").alias("members")
    )
    followers = salted_join(
        members,
        materialize(leaders.filter("members > 1").drop("members")),
        ["bucket"],
        "inner",
    )
    return materialize(
        followers.filter("vector != leader").select("vector", "leader").distinct()
    )


def near_duplicate_classes(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    bands: int = 20,
    rows_per_band: int = 5,
    block_bytes: int = BLOCK_BYTES,
    max_fan_out: int = MAX_FAN_OUT,
    tile_entries: int = TILE_ENTRIES,
) -> DataFrame:
    """Return each row's doc_id, ``class_id`` (the smallest doc_id in its class) and ``kept`` (whether the two are equal).

    Text is split on whitespace and lowercased. With the default bands, a pair with similarity 0.8 shares a
    bucket with probability 0.9996. The last three parameters tune performance and do not affect the result.
    An edit has about the same weight as the text it replaces, regardless of how many copies of that text exist.

    Texts are not truncated. A text shorter than one shingle becomes a single shingle, so null, empty and
    blank texts form one class. Duplicate rows count as copies in the frequencies and get identical results.
    A row with a null doc_id is kept and has no class. Other columns are ignored; empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    # Similarity is at most the fraction of a document's weight that is shared with other documents.
    may_match = col("shared_weight") >= threshold * (
        col("shared_weight") + col("own_weight")
    )
    shingle_vectors = shared_shingle_vectors(
        docs, shingle_words, block_bytes, max_fan_out, core_share=threshold
    )
    candidates = settle(shingle_vectors.filter(may_match))
    vectors = first_per_key(candidates, ["digest"], ["doc_id"])
    vectors = settle(vectors.withColumn("vector", monotonically_increasing_id()))
    edges = find_verified_edges(
        _pair_with_bucket_leaders(vectors, bands, rows_per_band),
        vectors,
        threshold,
        tile_entries,
    )

    components = label_components_by_min_node(edges).toDF("doc_id", "smallest")
    class_by_digest = vectors.join(components, "doc_id", "left").selectExpr(
        "digest", "coalesce(smallest, doc_id) AS class_id"
    )
    classes = salted_join(
        candidates.select("doc_id", "digest"),
        materialize(class_by_digest),
        ["digest"],
        "inner",
    )
    classes = classes.groupBy("doc_id").agg(F.min("class_id").alias("class_id"))
    return (
        docs.select(col("doc_id").cast("long"))
        .join(classes, "doc_id", "left")
        .selectExpr("doc_id", "coalesce(class_id, doc_id) AS class_id")
        .withColumn("kept", expr("doc_id <=> class_id"))
    )


def drop_near_duplicates(docs: DataFrame, **kwargs) -> DataFrame:
    """Return the rows that ``near_duplicate_classes`` keeps, with all columns, deduplicated by non-null doc_id."""
    duplicates = (
        near_duplicate_classes(docs, **kwargs)
        .dropna()
        .groupBy("doc_id", "kept")
        .count()
    )
    duplicates = materialize(duplicates.filter("NOT kept OR count > 1"))
    unique_docs = exclude_documents(docs, duplicates)
    repeated_ids = duplicates.filter("kept").select("doc_id")
    if repeated_ids.isEmpty():
        return unique_docs
    repeated_docs = docs.select("doc_id", "text", struct("*").alias("row"))
    repeated_docs = repeated_docs.join(
        broadcast_if_small(repeated_ids), "doc_id", "left_semi"
    )
    return unique_docs.union(
        first_per_key(repeated_docs, ["doc_id"], ["text"]).select("row.*")
    )
