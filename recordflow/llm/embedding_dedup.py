"""Find near-duplicate embeddings using tiled int8 matrix products, with the same result as an exact comparison.

Each unit vector x is stored as int8 codes q, a scale s and the error e = |x - sq|. By the Cauchy-Schwarz
inequality, x.y <= s_x s_y (q_x.q_y) + e_x + e_y + e_x e_y. Tiles of codes are multiplied pairwise,
and only vector pairs whose upper bound reaches the threshold are recomputed in double precision.

The cost is quadratic in the number of distinct vectors, as in any exact search with no structure to
exploit. Tiles are compared by block pair, so only their codes are replicated, once per block. Vector pairs
are never materialized as rows: each tile pair emits an edge count and one representative edge per vector.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    shiftright,
    size,
    struct,
    xxhash64,
)
from pyspark.sql.types import BinaryType

from recordflow.llm.arrays import from_list_array
from recordflow.llm.frames import settle
from recordflow.llm.packing import pack_arrays, unpack_arrays
from recordflow.llm.parcels import group_by_address
from recordflow.operators.components import (
    find_component_roots,
    label_components_by_min_node,
)
from recordflow.operators.skew import salted_join
from recordflow.sources.workspace import materialize, materialize_with_count

TILE_VECTORS = 2048
# Target size of the codes in one block of tiles. Each task holds two blocks in memory.
BLOCK_BYTES = 16 << 20

_MAX_INT8_CODE = 127
# Covers the rounding error of single-precision scales and sums, which stays below 1e-6.
_ROUNDING_MARGIN = 1e-5


class Quantised(NamedTuple):
    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    @classmethod
    def unpacked(cls, packed: bytes) -> "Quantised":
        codes, scales, errors = unpack_arrays(packed)
        return cls(codes.reshape(len(scales), -1), scales, errors)

    def take(self, rows: np.ndarray) -> "Quantised":
        return Quantised(*(values[rows] for values in self))


def quantise(vectors: np.ndarray) -> Quantised:
    """L2-normalise the vectors and quantise them to int8 codes with a per-vector scale and error."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scales = (np.abs(unit_vectors).max(axis=1) / _MAX_INT8_CODE).astype(np.float32)
    codes = np.rint(unit_vectors / scales[:, None])
    errors = np.linalg.norm(unit_vectors - codes * scales[:, None], axis=1)
    return Quantised(codes.astype(np.int8), scales, errors.astype(np.float32))


def _scaled_dot_products(codes: np.ndarray, right: Quantised) -> np.ndarray:
    """Return the pairwise dot products of ``codes`` and ``right.codes``, multiplied by ``right.scales``."""
    # Floats represent these integer sums exactly and, unlike integer types, have fast matrix multiplication.
    dtype = np.float32 if codes.shape[1] * _MAX_INT8_CODE**2 < 2**24 else np.float64
    products = codes.astype(dtype) @ right.codes.astype(dtype).T
    products *= right.scales
    return products


def _quantisation_error_bound(left: Quantised, right: Quantised) -> np.ndarray:
    """Return the most that each left vector's quantisation error can add to any of its cosine similarities."""
    return left.errors * (1 + right.errors.max()) + _ROUNDING_MARGIN


def cosine_upper_bounds(left: Quantised, right: Quantised) -> np.ndarray:
    """Return an upper bound on the cosine similarity of each (left, right) pair."""
    bounds = _scaled_dot_products(left.codes, right)
    bounds *= left.scales[:, None]
    bounds += _quantisation_error_bound(left, right)[:, None]
    bounds += right.errors
    return bounds


def row_upper_bounds(left: Quantised, right: Quantised) -> np.ndarray:
    """Return an upper bound on each left vector's maximum cosine similarity, used to prune most rows cheaply."""
    return (
        _scaled_dot_products(left.codes, right).max(axis=1) * left.scales
        + _quantisation_error_bound(left, right)
        + right.errors.max()
    )


def _build_tile(members: pa.Table) -> pa.Table:
    members = members.sort_by("vec_id")
    vectors = (
        from_list_array(members["vector"])[0]
        .astype(np.float64)
        .reshape(len(members), -1)
    )
    # Scaling by a power of two preserves cosine similarity and prevents overflow or underflow when squaring.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    codes, scales, errors = quantise(vectors)
    full_precision = pack_arrays(
        members["vec_id"].to_numpy(), members["copies"].to_numpy(), vectors.ravel()
    )
    payload = {
        "codes": [pack_arrays(codes.ravel(), scales, errors)],
        "precise": [full_precision],
    }
    return pa.table(
        {"dims": members["dims"][:1], "tile": members["tile"][:1], **payload}
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch.slice(row, 1).to_pylist()[0]
        for batch in batches
        for row in range(len(batch))
    )


def _find_candidate_pairs(
    left: Quantised, right: Quantised, threshold: float
) -> bytes | None:
    """Return two tiles' candidate pairs as packed row indices, column indices and a bitmask, or None if there are none."""
    rows = np.flatnonzero(row_upper_bounds(left, right) >= threshold)
    is_candidate = cosine_upper_bounds(left.take(rows), right) >= threshold
    if left is right:
        is_candidate &= rows[:, None] < np.arange(len(right.scales))
    row_mask = is_candidate.any(axis=1)
    columns = np.flatnonzero(is_candidate.any(axis=0))
    return (
        pack_arrays(
            rows[row_mask], columns, np.packbits(is_candidate[row_mask][:, columns])
        )
        if len(columns)
        else None
    )


def _screen_tile_block(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    """Yield the candidates for one block pair, comparing each tile with the tiles of its paired block (``met``)."""
    # Sort the tiles so that the output is deterministic across task retries.
    tiles = sorted(_iter_rows(batches), key=lambda tile: tile["tile"])
    for tile in tiles:
        tile["codes"] = Quantised.unpacked(tile["codes"])
    for left, right in combinations_with_replacement(tiles, 2):
        should_compare = left["met"] == right["block"] and left["dims"] == right["dims"]
        if should_compare and (
            candidates := _find_candidate_pairs(
                left["codes"], right["codes"], threshold
            )
        ):
            pair = {
                "dims": left["dims"],
                "tile": left["tile"],
                "other": right["tile"],
                "candidates": candidates,
            }
            yield pa.RecordBatch.from_pylist([pair])


def _find_candidate_tile_pairs(
    codes_df: DataFrame, tile_count: int, threshold: float, block_bytes: int
) -> DataFrame:
    """Return all tile pairs with candidates, using the fewest blocks that fit in a task and keep all cores busy."""

    def screen_block_pair(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _screen_tile_block(batches, threshold)

    blocks_for_memory = (
        codes_df.agg(F.sum(octet_length("codes"))).first()[0] or 0
    ) / block_bytes
    blocks_for_parallelism = 2 * math.sqrt(
        codes_df.sparkSession.sparkContext.defaultParallelism
    )
    num_blocks = min(
        tile_count, math.ceil(max(blocks_for_memory, blocks_for_parallelism))
    )
    replicated_df = codes_df.selectExpr(
        "*",
        f"tile % {num_blocks} AS block",
        f"explode(sequence(0L, {num_blocks - 1}L)) AS met",
    )
    low = least("block", "met")
    high = greatest("block", "met")
    block_pairs = group_by_address(
        replicated_df.withColumn("address", shiftright(high * (high + 1), 1) + low)
    )
    return block_pairs.applyInArrow(
        screen_block_pair, "dims long, tile long, other long, candidates binary"
    )


def _unpack_full_precision_rows(
    packed: bytes, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids, copies, vectors = unpack_arrays(packed)
    return ids[rows], copies[rows], vectors.reshape(len(ids), -1)[rows]


@arrow_udf(BinaryType())
def _select_candidate_vectors(candidates: pa.Array, tiles: pa.Array) -> pa.Array:
    """Filter each full-precision tile to the vectors referenced by its candidate pairs."""
    selected = (
        _unpack_full_precision_rows(tile.as_py(), unpack_arrays(packed.as_py())[0])
        for packed, tile in zip(candidates, tiles, strict=True)
    )
    return pa.array(
        [
            pack_arrays(ids, copies, vectors.ravel())
            for ids, copies, vectors in selected
        ],
        pa.binary(),
    )


def _verify_candidates(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Verify candidates in double precision, yielding each matched vector's edge count and component root per tile pair."""
    for pair in _iter_rows(batches):
        rows, columns, bitmask = unpack_arrays(pair["candidates"])
        left_ids, left_copies, left_vectors = _unpack_full_precision_rows(
            pair["needed"], np.arange(len(rows))
        )
        right_ids, right_copies, right_vectors = _unpack_full_precision_rows(
            pair["precise"], columns
        )
        adjacency = (
            np.unpackbits(bitmask, count=len(rows) * len(columns))
            .view(bool)
            .reshape(len(rows), -1)
        )
        left_norms = np.linalg.norm(left_vectors, axis=1)
        right_norms = np.linalg.norm(right_vectors, axis=1)
        for row, col_idx in enumerate(map(np.flatnonzero, adjacency)):
            adjacency[row, col_idx] = (
                right_vectors[col_idx]
                @ left_vectors[row]
                / (left_norms[row] * right_norms[col_idx])
                >= threshold
            )
        vec_ids, inverse = np.unique(
            np.append(left_ids, right_ids), return_inverse=True
        )
        edge_counts = np.bincount(
            inverse, np.append(adjacency @ right_copies, left_copies @ adjacency)
        ).astype(np.int64)
        src, dst = np.nonzero(adjacency)
        roots = vec_ids[
            find_component_roots(
                inverse[src], inverse[len(left_ids) + dst], len(vec_ids)
            )
        ]
        yield pa.record_batch(
            {"vec_id": vec_ids, "links": edge_counts, "root": roots}
        ).filter(edge_counts > 0)


def _build_similarity_edges(
    vectors_df: DataFrame, tile_count: int, threshold: float, block_bytes: int
) -> DataFrame:
    tile_keys = {
        "dims": size("vector").cast("long"),
        "tile": pmod(xxhash64("vec_id"), tile_count),
    }
    tile_groups = vectors_df.withColumns(tile_keys).groupBy(*tile_keys)
    tiles_df = settle(
        tile_groups.applyInArrow(
            _build_tile, "dims long, tile long, codes binary, precise binary"
        )
    )
    full_precision_df = tiles_df.drop("codes")
    return settle(
        _find_candidate_tile_pairs(
            tiles_df.drop("precise"), tile_count, threshold, block_bytes
        )
        .join(full_precision_df, ["dims", "tile"])
        .withColumn("needed", _select_candidate_vectors("candidates", "precise"))
        .selectExpr("dims", "other AS tile", "candidates", "needed")
        .join(full_precision_df, ["dims", "tile"])
        .mapInArrow(
            partial(_verify_candidates, threshold), "vec_id long, links long, root long"
        )
    )


def _prepare_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    """Filter to valid vectors, without upcasting float32 input, and add a 128-bit ``digest`` as a join key."""
    is_float32 = embeddings.select("embedding").dtypes[0][1] == "array<float>"
    vector = col("embedding") if is_float32 else col("embedding").cast("array<double>")
    is_finite = "forall(vector, x -> coalesce(abs(x) < double('inf'), false))"
    return (
        embeddings.select(col("vec_id").cast("long"), vector.alias("vector"))
        .filter(f"vec_id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)")
        .withColumn("digest", struct(xxhash64("vector"), xxhash64(lit(1), "vector")))
    )


def embedding_components(
    embeddings: DataFrame,
    threshold: float = 0.9,
    tile_vectors: int = TILE_VECTORS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Cluster (vec_id, embedding) rows, linking pairs whose double-precision cosine similarity is at least ``threshold``.

    Returns one row per input row: vec_id, ``n_links`` (the number of direct neighbours), ``component_id`` (the
    smallest vec_id in the connected component) and ``kept`` (whether vec_id equals component_id).
    ``tile_vectors`` and ``block_bytes`` only control task size and do not affect the result.

    A vector has no links if it is null, empty or all zeros, contains a null or non-finite value, or has a null
    vec_id. Vectors of different dimensions are never linked, and identical ones always are. Rows that share a
    vec_id are treated as one vector, using the one with the lowest hash. Other columns are ignored, and empty
    input returns no rows.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("threshold must be a cosine")
    valid_df = _prepare_valid_embeddings(embeddings)
    digests_df = materialize(
        valid_df.groupBy("vec_id").agg(F.min("digest").alias("digest"))
    )
    distinct_df = digests_df.groupBy("digest").agg(
        F.min("vec_id").alias("vec_id"), count("*").alias("copies")
    )
    distinct_df, distinct_count = materialize_with_count(distinct_df)

    vectors_df = (
        valid_df.drop("vec_id")
        .dropDuplicates(["digest"])
        .join(distinct_df, "digest")
        .drop("digest")
    )
    edges_df = _build_similarity_edges(
        vectors_df,
        max(1, math.ceil(distinct_count / tile_vectors)),
        threshold,
        block_bytes,
    )
    components_df = label_components_by_min_node(
        edges_df.filter("vec_id != root").selectExpr("vec_id AS a", "root AS b")
    )
    results_df = (
        distinct_df.join(
            edges_df.groupBy("vec_id").agg(F.sum("links").alias("links")),
            "vec_id",
            "left",
        )
        .join(components_df.toDF("vec_id", "smallest"), "vec_id", "left")
        .selectExpr(
            "digest",
            "coalesce(links, 0) + copies - 1 AS n_links",
            "coalesce(smallest, vec_id) AS smallest",
        )
    )
    results_df = salted_join(
        digests_df, materialize(results_df), ["digest"], "inner"
    ).drop("digest")
    return (
        embeddings.select(col("vec_id").cast("long"))
        .join(results_df, "vec_id", "left")
        .selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(smallest, vec_id) AS component_id",
        )
        .withColumn("kept", expr("vec_id <=> component_id"))
    )
