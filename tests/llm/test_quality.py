"""Test word vectors, calibration and held-out accuracy. The low-quality texts are deliberately corrupted."""

import random

import numpy as np
import pytest

from recordflow.llm.quality import (
    Network,
    _hash_tokens,
    train_quality,
    train_word_vectors,
)
from tests.llm.corpus import documents, labels, random_text, words
from tests.support import to_sorted_tuples


def make_labelled_texts(seed, count):
    rng = random.Random(seed)
    corruption_fns = [
        " | ".join,
        "$$$ ".join,
        lambda tokens: " ".join(word for word in tokens[::8] for _ in range(8)),
    ]
    quality_labels = [int(rng.random() < 0.7) for _ in range(count)]
    word_counts = [rng.randint(30, 200) for _ in quality_labels]
    texts = [
        (
            random_text(rng, n_words)
            if is_high_quality
            else rng.choice(corruption_fns)(words(rng, n_words))
        )
        for is_high_quality, n_words in zip(quality_labels, word_counts, strict=True)
    ]
    return texts, quality_labels


def score_texts(spark, model, texts):
    return [
        score
        for _, score in sorted(
            to_sorted_tuples(
                documents(spark, texts).select("doc_id", model.score("text"))
            )
        )
    ]


@pytest.fixture(scope="module")
def model(spark):
    texts, quality_labels = make_labelled_texts(1, 500)
    doc_rows = [
        *enumerate(texts),
        (0, texts[0]),
        (None, "no id"),
        (600, None),
        (601, ""),
        (602, "unlabelled"),
    ]
    label_rows = [
        *enumerate(quality_labels),
        (1, quality_labels[1]),
        (None, 0),
        (600, 0),
        (601, 0),
        (602, None),
    ]
    return train_quality(
        documents(spark, doc_rows, "label", "features"), labels(spark, label_rows)
    )


def test_word_vectors_reflect_context_and_are_partition_invariant(spark):
    texts = [f"the small {animal} eats here" for animal in ("cat", "dog")] * 5 + [
        "we sail ships at dawn"
    ]
    vectors = train_word_vectors(documents(spark, texts, partitions=4))
    cat, dog, ships, unseen = vectors[_hash_tokens(["cat DOG ships zebra"])[0]]
    assert cat @ dog == pytest.approx(1) and abs(cat @ ships) < 0.5 and not unseen.any()
    assert (train_word_vectors(documents(spark, texts, partitions=1)) == vectors).all()


def test_held_out_accuracy(spark, model):
    texts, quality_labels = make_labelled_texts(2, 300)
    assert (
        np.mean((np.array(score_texts(spark, model, texts)) >= 0.3) == quality_labels)
        >= 0.97
    )


def test_temperature_scaling_calibrates_overconfident_network():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(6000, 30))
    targets = (rng.random(6000) < 1 / (1 + np.exp(-2 * features[:, 0]))).astype(int)
    network = Network.fit(features[:1500], targets[:1500], np.ones(1500))
    probs = network.probabilities(features[1500:])
    targets = targets[1500:]
    assert network.temperature > 1.5
    assert targets[probs > 0.7].mean() == pytest.approx(
        probs[probs > 0.7].mean(), abs=0.06
    )


def test_scores_null_empty_and_long_texts_without_truncation(spark, model):
    rng = random.Random(3)
    clean_text = random_text(rng, 150)
    null_score, empty_score, clean_score, corrupted_score = score_texts(
        spark,
        model,
        [None, "", clean_text, clean_text + " | ".join(words(rng, 80_000))],
    )
    assert 0 <= null_score == empty_score <= 1 and corrupted_score < 0.3 < clean_score


def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark):
    assert score_texts(
        spark, train_quality(documents(spark, []), labels(spark, [])), ["any"]
    ) == [0.5]
    assert score_texts(
        spark,
        train_quality(documents(spark, ["a", "b"]), labels(spark, [1, 1])),
        ["any"],
    ) == [0.75]
