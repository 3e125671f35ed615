"""Helpers for building small test corpora. All words, addresses and credentials are synthetic."""

import random

import pyarrow as pa

_SYLLABLES = (
    "an be da en fi go ha in ku le mo ne or pa qui re sa the un ver wo xe yu zo".split()
)


def words(rng: random.Random, count: int) -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.choice([1, 2, 2, 3, 4])))
        for _ in range(count)
    ]


def random_text(rng: random.Random, word_count: int) -> str:
    return " ".join(
        word + rng.choice([""] * 8 + [",", ".", ".\n"])
        for word in words(rng, word_count)
    )


def insert_words(rng: random.Random, text: str, new_words: list[str]) -> str:
    tokens = text.split(" ")
    for word in new_words:
        tokens.insert(rng.randrange(len(tokens) + 1), word)
    return " ".join(tokens)


def documents(spark, rows, *conflicting_cols: str, partitions: int = 3):
    """Build a DataFrame from texts (IDs start at 0) or (doc_id, text) pairs, adding dummy ``conflicting_cols``."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
    }
    df = spark.createDataFrame(pa.table(columns)).repartition(partitions)
    return df.selectExpr(
        "*", *(f"map('clash', 1) AS `{name}`" for name in conflicting_cols)
    )


def labels(spark, values):
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(values)
    ]
    return spark.createDataFrame(rows, "doc_id long, label int")


def collect_by_id(df, key: str = "doc_id") -> dict:
    return {row[key]: row for row in df.toArrow().to_pylist()}


def smallest_in_component(nodes, edges) -> dict:
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids
