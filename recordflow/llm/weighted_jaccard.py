"""Verify candidate groups by weighted Jaccard similarity without generating all member pairs.

For two vectors with total weights T and T' and L1 distance D, the similarity is (T + T' - D) / (T + T' + D).
Each follower is first compared with its group's leader, which resolves a group of near-duplicates in linear
time. The follower is then delta-encoded against the leader, which preserves all distances and is compact for
a near-duplicate. Only followers still in different classes are compared with each other, in tiles of bounded
size, unless their unshared shingles rule out a match. No possible edge between two classes is missed.

A document's novelty is the weight of its unshared shingles divided by the weight of its shared ones.
The similarity of two documents is at most 1 / (1 + the sum of their novelties).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from recordflow.llm.arrays import (
    to_list_array,
    from_list_array,
    sizes_to_offsets,
    parent_indices,
)
from recordflow.llm.frames import settle
from recordflow.operators.components import connected_components
from recordflow.operators.skew import salted_join
from recordflow.sources.workspace import materialize

# Target number of vector entries on each side of a tile. This bounds memory use per task.
TILE_ENTRIES = 100_000

# For parallelism, groups that would fit in a few tiles are still split: max slices, target rows per slice.
_SPREAD_SLICES, _SPREAD_ROWS = 48, 32
_ROUNDING_TOLERANCE = 1e-9


def _jaccard_from_distance(totals, distance):
    return (totals - distance) / (totals + distance)


def _subtract_base_vectors(
    shingles: pa.Array,
    weights: pa.Array,
    base_shingles: pa.Array,
    base_weights: pa.Array,
) -> pa.Array:
    """Return each vector's absolute deltas from its base and their ``sum``. Negative deltas use bit-inverted hashes."""
    delta_keys = [np.empty(0, np.int64)]
    delta_weights = [np.empty(0)]
    for row in zip(shingles, weights, base_shingles, base_weights, strict=True):
        row_keys, row_values, base_keys, base_values = (
            values.values.to_numpy() for values in row
        )
        unique_keys, inverse = np.unique(
            np.append(row_keys, base_keys), return_inverse=True
        )
        delta = np.bincount(inverse, np.append(row_values, -base_values))
        delta_keys.append(np.where(delta > 0, unique_keys, ~unique_keys)[delta != 0])
        delta_weights.append(np.abs(delta[delta != 0]))
    sizes = [len(part) for part in delta_keys[1:]]
    sums = np.array([part.sum() for part in delta_weights[1:]])
    fields = [
        to_list_array(np.concatenate(delta_keys), sizes),
        to_list_array(np.concatenate(delta_weights), sizes),
        sums,
    ]
    return pa.StructArray.from_arrays(fields, ["shingles", "weights", "sum"])


def _compare_with_leaders(followers: DataFrame, vectors: DataFrame) -> DataFrame:
    """Compute each follower's ``similarity`` to its leader and its delta from the leader's shared shingles."""
    vectors = vectors.withColumn("total", col("shared_weight") + col("own_weight"))
    base = struct("doc_id", "total", "own_weight", "shingles", "weights").alias("base")
    pairs = salted_join(followers, vectors, ["vector"], "inner")
    pairs = salted_join(
        pairs,
        vectors.select(col("vector").alias("leader"), base),
        ["leader"],
        "inner",
        like=followers,
    )
    subtract_udf = arrow_udf(
        _subtract_base_vectors,
        "shingles array<long>, weights array<double>, sum double",
    )
    pairs = pairs.withColumn(
        "difference",
        subtract_udf("shingles", "weights", "base.shingles", "base.weights"),
    )
    base_distance = col("difference.sum") + col("own_weight")
    return pairs.select(
        "leader",
        col("base.doc_id").alias("leader_id"),
        _jaccard_from_distance(
            col("total") + col("base.total"), base_distance + col("base.own_weight")
        ).alias("similarity"),
        "doc_id",
        "total",
        (col("own_weight") / col("shared_weight")).alias("novelty"),
        base_distance.alias("apart"),
        "difference.shingles",
        "difference.weights",
    )


def _find_unresolved_followers(
    followers: DataFrame, edges: DataFrame, max_novelty: float
) -> DataFrame:
    """Return the followers in unresolved groups that could still match their group's lowest-novelty follower."""
    groups = followers.groupBy("leader").agg(
        F.min("novelty").alias("least"),
        expr("count(*) > 1 AND NOT bool_and(linked) AS is_open"),
    )
    candidates = salted_join(
        followers, materialize(groups.filter("is_open")), ["leader"], "inner"
    )
    candidates = candidates.filter(col("novelty") + col("least") <= max_novelty).select(
        followers.columns
    )
    labeled = salted_join(
        candidates, connected_components(edges).toDF("doc_id", "class_id"), ["doc_id"]
    )
    return settle(labeled.withColumn("class_id", coalesce("class_id", "doc_id")))


def _build_comparison_tiles(
    unresolved: DataFrame, max_novelty: float, tile_entries: int
) -> DataFrame:
    """Build tiles covering each leader's follower pairs, unless both are in the largest class or both are high-novelty.

    Slices are numbered consecutively per leader: low-novelty followers, high-novelty followers, then the largest class.
    """

    def index_range(start: Column, end: Column) -> Column:
        return when(start < end, sequence(start, end - 1)).otherwise(array())

    class_sizes = (
        unresolved.groupBy("leader", "class_id")
        .agg(count("*").alias("size"))
        .groupBy("leader")
    )
    multi_class_groups = class_sizes.agg(
        F.max(struct("size", "class_id")).alias("largest"), count("*").alias("classes")
    )
    is_high_novelty = col("novelty") > max_novelty / 2
    kind = (
        when(col("class_id") == col("largest.class_id"), 2)
        .when(is_high_novelty, 1)
        .otherwise(0)
    )
    multi_class_groups = materialize(multi_class_groups.filter("classes > 1"))
    categorized = salted_join(
        unresolved, multi_class_groups, ["leader"], "inner"
    ).withColumn("kind", kind)

    slices_for_memory = ceil(F.sum(size("shingles") + 1) / tile_entries)
    slices_for_parallelism = least(ceil(count("*") / _SPREAD_ROWS), lit(_SPREAD_SLICES))
    slice_counts = categorized.groupBy("leader", "kind").agg(
        greatest(slices_for_memory, slices_for_parallelism).alias("slices")
    )
    bounds = array(
        *(
            F.sum(when(col("kind") < end, col("slices")).otherwise(0))
            for end in range(4)
        )
    )
    bounds = materialize(slice_counts.groupBy("leader").agg(bounds.alias("bounds")))
    start = expr("bounds[kind]")
    end = expr("bounds[kind + 1]")
    own_slice = start + pmod(xxhash64("doc_id"), end - start)
    skip_start = when(col("kind") == 0, end).otherwise(start)
    paired_slices = concat(
        index_range(lit(0), skip_start), index_range(end, expr("bounds[3]"))
    )
    return (
        salted_join(categorized, bounds, ["leader"], "inner")
        .select(
            *unresolved.columns,
            own_slice.alias("own"),
            explode(paired_slices).alias("met"),
        )
        .selectExpr(
            "xxhash64(leader, least(own, met), greatest(own, met)) AS tile",
            "own <= met AS probe",
            "*",
        )
        .select(
            "tile",
            "probe",
            "doc_id",
            "class_id",
            "total",
            "apart",
            "shingles",
            "weights",
        )
    )


def _find_edges_in_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Compare each probe row with later rows from other classes and return one edge per class merge."""
    tile = tile.sort_by([("probe", "descending"), ("doc_id", "ascending")])
    doc_ids, totals, base_distances, class_ids = (
        tile[name].to_numpy().copy()
        for name in ("doc_id", "total", "apart", "class_id")
    )
    (shingles, sizes), (weights, _) = from_list_array(
        tile["shingles"]
    ), from_list_array(tile["weights"])
    vocab, col_indices = np.unique(shingles, return_inverse=True)
    offsets = sizes_to_offsets(sizes)
    row_indices = parent_indices(sizes)
    probe = np.zeros(len(vocab))
    edges = [np.empty((2, 0), np.int64)]
    for row in np.flatnonzero(tile["probe"].to_numpy()):
        candidates = row + np.flatnonzero(class_ids[row:] != class_ids[row])
        if not len(candidates):
            continue
        probe_span = slice(offsets[row], offsets[row + 1])
        tail_span = slice(offsets[candidates[0]], None)
        probe[col_indices[probe_span]] = weights[probe_span]
        overlap = np.bincount(
            row_indices[tail_span],
            np.minimum(probe[col_indices[tail_span]], weights[tail_span]),
            len(tile),
        )[candidates]
        probe[col_indices[probe_span]] = 0
        distances = base_distances[row] + base_distances[candidates] - 2 * overlap
        matches = candidates[
            _jaccard_from_distance(totals[row] + totals[candidates], distances)
            >= threshold
        ]
        merged_classes, first_indices = np.unique(class_ids[matches], return_index=True)
        class_ids[np.isin(class_ids, merged_classes)] = class_ids[row]
        edges.append(
            np.stack(
                [
                    np.full(len(merged_classes), doc_ids[row]),
                    doc_ids[matches[first_indices]],
                ]
            )
        )
    return pa.table(list(np.hstack(edges)), ["a", "b"])


def find_verified_edges(
    followers: DataFrame, vectors: DataFrame, threshold: float, tile_entries: int
) -> DataFrame:
    """Return doc_id edges (a, b) with the same connected components as all within-group pairs that meet the threshold.

    ``followers`` holds distinct (``vector``, ``leader``) pairs. ``vectors`` has the columns of
    ``shared_shingle_vectors`` and one row per ``vector``.
    """

    def verify_tile(tile: pa.Table) -> pa.Table:
        return _find_edges_in_tile(tile, threshold)

    followers = settle(_compare_with_leaders(followers, vectors)).withColumn(
        "linked", col("similarity") >= threshold
    )
    edges = followers.filter("linked").selectExpr("leader_id AS a", "doc_id AS b")
    max_novelty = 1 / threshold - 1 + _ROUNDING_TOLERANCE
    tiles = _build_comparison_tiles(
        _find_unresolved_followers(followers, edges, max_novelty),
        max_novelty,
        tile_entries,
    )
    return edges.union(
        settle(tiles.groupBy("tile").applyInArrow(verify_tile, "a long, b long"))
    )
