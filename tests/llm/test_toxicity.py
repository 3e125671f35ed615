"""Test the string kernel against its definition and the model on held-out texts. The toxic texts are synthetic."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from recordflow.llm.frames import sample_per_label
from recordflow.llm.string_kernel import LandmarkKernel
from recordflow.llm.toxicity import train_toxicity
from tests.llm.corpus import documents, labels, random_text, insert_words
from tests.support import to_sorted_tuples

INSULTS = ["nitwit", "blockhead", "dimwit", "scoundrel", "clodpoll"]


def test_kernel_matches_sum_over_all_subsequences():
    def featurise(word):
        padded, weights = f"^{word}$", Counter()
        for i, j, k in combinations(range(len(padded)), 3):
            if k - i <= 5:
                weights[padded[i] + padded[j] + padded[k]] += 0.6 ** (k - i - 2)
        return {
            key: weight / np.linalg.norm(list(weights.values()))
            for key, weight in weights.items()
        }

    words = ["nitwit", "nixtwit", "a", "aaaaaaa", "blöckhead", "dim", "zzz"]
    expected = [
        [
            sum(w * featurise(b).get(key, 0) for key, w in featurise(a).items()) ** 3
            for b in INSULTS
        ]
        for a in words
    ]
    assert LandmarkKernel(INSULTS).matrix(words) == pytest.approx(
        np.array(expected), abs=1e-5
    )


def make_labelled_texts(seed, count):
    rng = random.Random(seed)
    toxic = [int(rng.random() < 0.25) for _ in range(count)]
    insults_per_text = [
        rng.choices(INSULTS, k=label * rng.randint(1, 3)) for label in toxic
    ]
    return [
        insert_words(rng, random_text(rng, rng.randint(5, 120)), insults)
        for insults in insults_per_text
    ], toxic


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
    texts, toxic = make_labelled_texts(1, 400)
    doc_rows = [
        *enumerate(texts),
        (0, texts[0]),
        (None, "nitwit"),
        (500, None),
        (501, ""),
        (502, "nitwit"),
    ]
    label_rows = [
        *enumerate(toxic),
        (1, toxic[1]),
        (None, 0),
        (500, 0),
        (501, 1),
        (502, None),
        (999, 1),
    ]
    return train_toxicity(
        documents(spark, doc_rows, "label", "weight"),
        labels(spark, label_rows),
        landmarks=128,
    )


def test_held_out_accuracy(spark, model):
    texts, toxic = make_labelled_texts(2, 300)
    assert np.mean((np.array(score_texts(spark, model, texts)) >= 0.5) == toxic) >= 0.98


def test_detects_obfuscated_insults(spark, model):
    obfuscated = [
        "N.I.T.W.I.T",
        "b l o c k h e a d",
        "block*head",
        "scounxdrel",
        "blockheaad",
        "clodpooll",
        "dim\u200bwit!!",
    ]
    assert (
        min(score_texts(spark, model, [f"dabe mo {word} sathe" for word in obfuscated]))
        >= 0.5
    )


def test_scores_edge_case_texts_without_truncation(spark, model):
    clean = random_text(random.Random(3), 60_000)
    *clean_scores, toxic_score = score_texts(
        spark, model, [None, "", "?!", "z" * 100_000, clean, clean + " nitwit"]
    )
    assert (
        clean_scores[0] == clean_scores[1]
        and 0 <= min(clean_scores)
        and max(clean_scores) < 0.5 <= toxic_score <= 1
    )


@pytest.mark.parametrize(
    "texts, toxic", [([], []), (["fine", "words"], [0, 0]), ([None, ""], [0, 1])]
)
def test_predicts_non_toxic_without_usable_positive_examples(spark, texts, toxic):
    assert (
        score_texts(
            spark,
            train_toxicity(documents(spark, texts), labels(spark, toxic)),
            ["nitwit"],
        )[0]
        < 0.5
    )


def test_training_sample_is_capped_and_weights_preserve_class_proportions(spark):
    label_rows = [*enumerate([1] * 20 + [0] * 580), (0, 0)]
    sample_df = sample_per_label(
        documents(spark, ["text"] * 600), labels(spark, label_rows), 58
    )
    assert to_sorted_tuples(sample_df.groupBy("label", "weight").count()) == [
        (0, 10.0, 58),
        (1, 1.0, 19),
    ]
