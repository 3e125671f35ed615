"""Check source targets against iterative budget redistribution, and samples against their budget and weights."""

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from recordflow.llm.mixing import mix_sources, plan_mix, prose_quality
from tests.llm.corpus import random_text
from tests.support import assert_rows, to_sorted_tuples


def make_corpus(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, source string, text string")
    return df.selectExpr(
        "*", "-1 AS size", "-1 AS key", "-1 AS range", "-1 AS epoch", "-1 AS copies"
    )


def redistribute_budget(sizes, weights, budget):
    capped = set()
    while True:
        remaining = budget - sum(3 * sizes[source] for source in capped)
        shares = {
            s: remaining
            * weights[s]
            / sum(weights[other] for other in sizes if other not in capped)
            for s in sizes
            if s not in capped
        }
        if not (
            over_cap := {
                source for source, share in shares.items() if share > 3 * sizes[source]
            }
        ):
            return shares | {source: 3 * sizes[source] for source in capped}
        capped |= over_cap


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    counts = {
        "Zed": 3,
        "a": 600,
        "b": 40,
        "c": 55,
        "": 200,
        "é": 1,
        "😀": 90,
        "\uffff": 30,
        None: 70,
    }
    texts = [
        (source, random_text(rng, rng.randint(1, 60)))
        for source, count in counts.items()
        for _ in range(count)
    ]
    texts += [
        ("blank", None),
        ("blank", " \t"),
        ("a", ""),
        ("a", "no\u00a0break\x0bhere"),
        ("a", random_text(rng, 5_000)),
    ]
    return [(doc_id, *row) for doc_id, row in enumerate(texts)] + [
        (None, *texts[9]),
        (10, *texts[10]),
    ]


def test_mix_meets_targets_on_edge_cases(spark, rows, at_scale):
    sizes = defaultdict(int)
    rows_by_source = defaultdict(list)
    for _, source, text in rows:
        sizes[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = redistribute_budget(
        sizes,
        {source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sorted_sources)},
        sum(sizes.values()),
    )
    plan = plan_mix(make_corpus(spark, rows), (5, 2, 1)).toArrow()
    for row in plan.to_pylist():
        rows_by_source[row["source"]].append(row)
    assert len(plan) == len(rows)
    for source, source_rows in rows_by_source.items():
        assert {row["source_size"] for row in source_rows} == {sizes[source]}
        assert [row["target"] for row in source_rows] == pytest.approx(
            [targets[source]] * len(source_rows)
        )
        assert (
            abs(sum(row["taken"] for row in source_rows) - targets[source])
            <= max(row["size"] for row in source_rows) / 2
        )
        epochs = targets[source] // max(sizes[source], 1)
        assert {row["copies"] for row in source_rows if row["size"]} <= {
            epochs,
            min(epochs + 1, 3),
        }
    assert_rows(
        plan_mix(make_corpus(spark, rows[::-1]).repartition(5), (5, 2, 1)),
        to_sorted_tuples(plan),
    )


def test_documents_are_sampled_in_proportion_to_quality(spark):
    docs_df = spark.range(20_000).selectExpr(
        "id AS doc_id", "IF(id < 10, 'other', 'web') AS source", "'word' AS text"
    )
    quality = expr(
        "CASE doc_id % 4 WHEN 0 THEN 4D WHEN 1 THEN 1D WHEN 2 THEN double('nan') END"
    )
    plan_df = plan_mix(docs_df, {"web": 1}, budget_share=0.04, quality=quality)
    sample_counts = dict(
        to_sorted_tuples(plan_df.groupBy(col("doc_id") % 4).agg(F.sum("copies")))
    )
    assert (
        sample_counts[0] + sample_counts[1] == 800
        and 3.1 < sample_counts[0] / sample_counts[1] < 4.7
    )


@pytest.mark.parametrize("seed", [0, 1])
def test_skips_documents_exceeding_budget(spark, seed):
    rows = [
        (doc_id, "a", "word " * (900 if doc_id < 10 else 10)) for doc_id in range(50)
    ]
    plan_df = plan_mix(
        make_corpus(spark, rows),
        (1,),
        budget_share=300 / 9400,
        quality=lit(1),
        seed=seed,
    )
    assert plan_df.agg(F.sum("taken")).first()[0] == 300


def test_prose_scores_higher_than_junk_text(spark):
    texts = [
        (random_text(random.Random(1), 80),),
        ("buy " * 80,),
        ("a$$$ b### c%%% " * 9,),
    ]
    prose_score, *junk_scores = (
        row[0]
        for row in spark.createDataFrame(texts, "text string")
        .select(prose_quality(col("text")))
        .collect()
    )
    assert prose_score > 10 * max(junk_scores)


def test_mix_sources_upsamples_and_drops_documents(spark):
    rows = [(1, "a", "w w"), (None, "a", "w"), (3, "a", None), (4, "b", "w " * 6)]
    mixed_df = mix_sources(make_corpus(spark, rows), {"a": 1})
    assert_rows(
        mixed_df,
        [(doc_id, -1, epoch) for doc_id in (1, None) for epoch in (1, 2, 3)],
        "doc_id",
        "copies",
        "epoch",
    )


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(make_corpus(spark, []), (1,)).isEmpty()
