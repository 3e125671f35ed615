"""Test near-duplicate classes against brute-force pairwise weighted Jaccard similarity."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from recordflow.llm.weighted_minhash import (
    weighted_minhash_signature,
    drop_near_duplicates,
    near_duplicate_classes,
)
from tests.llm.corpus import documents, smallest_in_component, words
from tests.support import assert_rows, to_sorted_tuples


@pytest.mark.parametrize("spread", [0.1, 0.5, 2.0])
def test_signature_collision_rate_matches_weighted_jaccard_similarity(spread):
    rng = np.random.default_rng(1)
    shingles = rng.integers(-(2**63), 2**63, 300)
    a = rng.uniform(0.2, 20, 300)
    b = a * rng.lognormal(0, spread, 300)
    collision_rate = (
        weighted_minhash_signature(shingles, a, 6000)
        == weighted_minhash_signature(shingles, b, 6000)
    ).mean()
    assert collision_rate == pytest.approx(
        np.minimum(a, b).sum() / np.maximum(a, b).sum(), abs=0.02
    )


def brute_force(rows):
    def count_shingles(text):
        tokens = (text or "").lower().split()
        return Counter(
            tuple(tokens[start : start + 5]) for start in range(max(1, len(tokens) - 4))
        )

    shingled_docs = [
        (doc_id, count_shingles(text)) for doc_id, text in rows if doc_id is not None
    ]
    doc_freq = Counter(shingle for _, counts in shingled_docs for shingle in counts)
    idf = {
        shingle: 1 + math.log((1 + len(shingled_docs)) / (1 + freq))
        for shingle, freq in doc_freq.items()
    }

    def compute_weights(counts):
        adjusted_counts = Counter(
            {
                shingle: 1 if doc_freq[shingle] > 1 else n
                for shingle, n in counts.items()
            }
        )
        idf_quintiles = np.repeat(
            sorted(idf[shingle] for shingle in adjusted_counts.elements()), 5
        ).reshape(5, -1)
        cap = float(idf_quintiles[3].mean())
        return {
            shingle: n * (cap if idf[shingle] > cap + 0.25 else idf[shingle])
            for shingle, n in counts.items()
        }

    vectors = {doc_id: compute_weights(counts) for doc_id, counts in shingled_docs}
    totals = {doc_id: sum(vector.values()) for doc_id, vector in vectors.items()}

    def similarity(a, b):
        overlap = sum(
            min(vectors[a][shingle], vectors[b][shingle])
            for shingle in vectors[a].keys() & vectors[b].keys()
        )
        return overlap / (totals[a] + totals[b] - overlap)

    classes = smallest_in_component(
        vectors, [pair for pair in combinations(vectors, 2) if similarity(*pair) >= 0.8]
    )
    return [
        (doc_id, classes.get(doc_id), classes.get(doc_id) == doc_id)
        for doc_id, _ in rows
    ]


def apply_random_edits(rng, original, num_edits):
    result = list(original)
    for word in words(rng, num_edits):
        result[rng.randrange(len(result))] = word
    return result


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    base = words(rng, 200)
    long_text = words(rng, 50_000)
    window_source = words(rng, 600)
    texts = [base] * 60 + [
        apply_random_edits(rng, base, rng.randint(1, 5)) for _ in range(70)
    ]
    texts += [window_source[start : start + 150] for start in range(0, 450, 9)]
    for original in (words(rng, rng.randint(3, 300)) for _ in range(30)):
        texts += [
            apply_random_edits(rng, original, rng.randint(0, 3))
            for _ in range(rng.randint(1, 4))
        ]
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 40),
        long_text[:25_000] + words(rng, 25_000),
        base * 3,
        ["ha"] * 90,
        ["ha"] * 99,
    ]
    texts = [
        *map(" ".join, texts),
        "\n".join(base).upper(),
        "",
        None,
        " \n",
        "one",
        "One",
        "one two",
    ]
    ids = rng.sample(range(-5000, 5000), len(texts))
    return [*zip(ids, texts, strict=True), (None, texts[0]), (ids[-1], texts[-1])]


def test_classes_match_brute_force_on_edge_case_rows(spark, rows):
    expected = brute_force(rows)
    assert 40 < sum(is_representative for *_, is_representative in expected) < 150
    assert_rows(
        near_duplicate_classes(documents(spark, rows, "class_id", "digest", "bucket")),
        expected,
    )


def test_classes_are_unaffected_by_small_blocks_tiles_and_split_keys(
    spark, rows, at_scale
):
    classes_df = near_duplicate_classes(
        documents(spark, rows), block_bytes=30_000, max_fan_out=4, tile_entries=300
    )
    assert_rows(classes_df, brute_force(rows))


def test_finds_near_duplicates_regardless_of_exact_duplicate_count(spark):
    rng = random.Random(9)
    footer, groups = words(rng, 40), []
    for num_copies in (1, 20, 400):
        original = words(rng, 104)

        def edit_words_at(*positions, original=original):
            return [
                f"edit{rng.random()}" if index in positions else word
                for index, word in enumerate(original)
            ]

        # Two edits leave 90 of 110 shingles in common; three leave 85 of 115. Some near-duplicates appear twice.
        near_duplicates = [
            edit_words_at(index, index + 50) for index in range(5, 45, 4)
        ]
        groups += [
            [original] * num_copies + near_duplicates + near_duplicates[:3],
            [edit_words_at(20, 40, 60)],
        ]
    groups += [[words(rng, 100) + footer] for _ in range(300)]
    groups[-1].append(groups[-1][0][:100])
    groups += [[words(rng, 30) + footer[:5] * 60] for _ in range(60)]
    texts, expected = [], []
    for group in groups:
        expected += [(len(texts) + index, len(texts)) for index in range(len(group))]
        texts += map(" ".join, group)
    assert_rows(
        near_duplicate_classes(documents(spark, texts)), expected, "doc_id", "class_id"
    )


def test_keeps_one_row_per_class_and_preserves_columns(spark):
    docs_df = documents(
        spark,
        [(3, "a b"), (2, "a b"), (2, "a b"), (5, "c"), (None, "c"), (6, None), (7, "")],
        "row",
        "kept",
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows(
        deduplicated_df,
        [(2, "a b"), (5, "c"), (None, "c"), (6, None)],
        "doc_id",
        "text",
    )


def test_handles_empty_input(spark):
    assert to_sorted_tuples(near_duplicate_classes(documents(spark, []))) == []
