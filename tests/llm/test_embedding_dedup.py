"""Compare the quantised search with brute-force pairwise cosine similarity in double precision."""

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from recordflow.llm.embedding_dedup import (
    cosine_upper_bounds,
    embedding_components,
    quantise,
    row_upper_bounds,
)
from tests.llm.corpus import smallest_in_component
from tests.support import assert_rows

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


@pytest.mark.parametrize("dims", [2, 64, 1500])
def test_cosine_upper_bounds_are_valid_and_tight(dims):
    vectors = np.random.default_rng(dims).standard_t(3, (300, dims))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    slack = (
        cosine_upper_bounds(quantise(vectors), quantise(vectors))
        - unit_vectors @ unit_vectors.T
    )
    assert quantise(vectors)[0].dtype == np.int8
    assert slack.min() >= 0 and np.median(slack) < 0.08
    max_similarities = (unit_vectors[:100] @ unit_vectors[100:].T).max(axis=1)
    assert (
        row_upper_bounds(quantise(vectors[:100]), quantise(vectors[100:]))
        >= max_similarities
    ).all()


def brute_force(rows):
    valid_vectors = {
        vec_id: np.array(vector) / max(map(abs, vector))
        for vec_id, vector in rows
        if vec_id is not None
        and vector
        and None not in vector
        and any(vector)
        and all(map(math.isfinite, vector))
    }
    unit_vectors = {
        vec_id: vector / np.linalg.norm(vector)
        for vec_id, vector in valid_vectors.items()
    }
    edges = [
        (a, b)
        for a, b in combinations(unit_vectors, 2)
        if len(unit_vectors[a]) == len(unit_vectors[b])
        and unit_vectors[a] @ unit_vectors[b] >= 0.9
    ]
    degree = Counter(node for edge in edges for node in edge)
    component = smallest_in_component(dict(rows), edges)
    return [
        (vec_id, degree[vec_id], component[vec_id], component[vec_id] == vec_id)
        for vec_id, _ in rows
    ]


@pytest.mark.parametrize(
    "tile_vectors, block_bytes",
    [(2048, 1 << 24), (60, 1 << 24), (45, 1 << 24), (8, 900)],
)
def test_components_match_brute_force_on_edge_cases(spark, tile_vectors, block_bytes):
    rng = np.random.default_rng(5)
    vectors = [
        (centroid + rng.normal(0, 0.33, 16)).tolist()
        for centroid in rng.normal(0, 1, (8, 16))
        for _ in range(25)
    ]
    angles = np.cumsum([math.acos(0.9) + offset for offset in [-1e-9, -1e-9, 1e-9] * 3])
    vectors += [[math.cos(angle), math.sin(angle)] for angle in angles] + [
        vectors[0]
    ] * 100
    vectors += [
        [1e300, 1e300, 0.0],
        [1e-300, 1e-300, -0.0],
        [2.0, 2.0, 0.0],
        [0.0, 0.0],
        [0.0, 0.0],
        [],
        None,
        [1.0, None],
    ]
    vectors += [[math.nan, 1.0], [math.inf, 1.0], [math.inf, 1.0]]
    rows = [
        *zip(rng.permutation(len(vectors)).tolist(), vectors, strict=True),
        (None, vectors[0]),
    ]
    rows.append(rows[3])
    embeddings_df = spark.createDataFrame(rows, EMBEDDING_SCHEMA).selectExpr(
        "*", "1 AS vector", "2 AS tile", "3 AS n_links"
    )
    assert_rows(
        embedding_components(
            embeddings_df, tile_vectors=tile_vectors, block_bytes=block_bytes
        ),
        brute_force(rows),
    )


def test_single_precision_vectors_are_compared_in_double_precision(spark, at_scale):
    angles = math.acos(0.9) + np.linspace(-1e-7, 1e-7, 40)
    vectors = (
        np.column_stack([np.cos(angles), np.sin(angles)]).astype(np.float32).tolist()
        + [[1.0, 0.0]] * 60
    )
    rows = list(enumerate(vectors))
    assert len({n_links for _, n_links, *_ in brute_force(rows)}) == 3
    embeddings_df = spark.createDataFrame(rows, "vec_id int, embedding array<float>")
    assert_rows(embedding_components(embeddings_df), brute_force(rows))


def test_duplicate_ids_are_treated_as_one_node(spark):
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.1]), (2, [1.0, 0.05])]
    expected = [(1, 1, 1, True), (1, 1, 1, True), (2, 1, 1, False)]
    assert_rows(
        embedding_components(spark.createDataFrame(rows, EMBEDDING_SCHEMA)), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows(embedding_components(spark.createDataFrame([], EMBEDDING_SCHEMA)), [])
