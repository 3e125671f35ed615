"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration partitions the edges by node (salting high-degree nodes), contracts each local
component into its node with the lowest random rank, and keeps only the edges between the
contracted nodes. The graph shrinks by a constant factor per iteration regardless of its diameter.
"""

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    when,
    xxhash64,
)

from recordflow.operators.skew import salted_join, get_salt_columns
from recordflow.sources.workspace import materialize, materialize_with_count

EDGES_PER_TASK = 250_000


def find_component_roots(
    sources: np.ndarray, targets: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the lowest node index in each node's connected component."""
    root = np.arange(num_nodes)
    while (root[sources] != root[targets]).any():
        a, b = root[sources], root[targets]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root != root[root]).any():
            root = root[root]
    return root


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each node in a partition with its local root; ``guest`` flags nodes that appear only as targets."""
    batches = [batch for batch in batches if batch.num_rows]
    if not batches:
        return
    edges = pa.Table.from_batches(batches)
    endpoints = pa.concat_arrays(
        edges["a"].chunks + edges["b"].chunks
    ).dictionary_encode()
    node_ids = endpoints.dictionary
    node_indices = endpoints.indices.to_numpy()
    rank = np.empty(len(node_ids), np.int64)
    rank[node_indices] = np.concatenate(
        [edges["rank_a"].to_numpy(), edges["rank_b"].to_numpy()]
    )
    rank_order = np.argsort(rank)
    node_ids = node_ids.take(rank_order)
    sources, targets = np.split(np.argsort(rank_order)[node_indices], 2)
    is_target_only = np.ones(len(node_ids), bool)
    is_target_only[sources] = False
    roots = node_ids.take(find_component_roots(sources, targets, len(node_ids)))
    yield pa.record_batch({"node": node_ids, "root": roots, "guest": is_target_only})


def _contract_edges(edges: DataFrame, num_partitions: int, seed: int) -> DataFrame:
    """Return each node with the ``component`` it contracts into and its other local roots in ``others``."""
    bidirectional_edges = edges.selectExpr(
        "inline(array(struct(a, b), struct(b AS a, a AS b)))"
    )
    node_type = edges.schema["a"].dataType.simpleString()
    partition_cols = (
        ["a", *get_salt_columns(bidirectional_edges, ["a"], "b")]
        if num_partitions > 1
        else []
    )
    local_components = (
        bidirectional_edges.repartition(num_partitions, *partition_cols)
        .withColumns(
            {"rank_a": xxhash64("a", lit(seed)), "rank_b": xxhash64("b", lit(seed))}
        )
        .mapInArrow(
            _find_local_components, f"node {node_type}, root {node_type}, guest boolean"
        )
    )
    # A node has at most one root per partition, which bounds the size of collect_set.
    return (
        local_components.groupBy("node")
        .agg(
            F.min(when(~col("guest"), col("root"))).alias("component"),
            collect_set("root").alias("roots"),
        )
        .select(
            "node", "component", array_remove("roots", col("component")).alias("others")
        )
    )


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with a representative node of its ``component``."""
    contractions = []
    for seed in count():
        edges, num_edges = materialize_with_count(edges)
        if contractions and not num_edges:
            break
        num_partitions = max(1, math.ceil(num_edges / edges_per_task))
        contractions.append(materialize(_contract_edges(edges, num_partitions, seed)))
        if num_partitions == 1:
            break
        cross_edges = contractions[-1].select(
            "component", explode("others").alias("other")
        )
        edges = cross_edges.selectExpr(
            "least(component, other) AS a", "greatest(component, other) AS b"
        ).distinct()

    labels = contractions.pop().select("node", "component")
    for previous in reversed(contractions):
        joined_df = salted_join(
            previous.select("node", "component"),
            labels.toDF("component", "final"),
            ["component"],
        )
        labels = joined_df.select(
            "node", coalesce("final", "component").alias("component")
        )
    return labels


def with_component(nodes: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add ``component`` to a DataFrame that is unique on ``node_col``. An isolated node is its own component."""
    labels = connected_components(edges).withColumnRenamed("node", node_col)
    return nodes.join(labels, node_col, "left").withColumn(
        "component", coalesce("component", node_col)
    )


def label_components_by_min_node(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with the ``smallest`` node of its component."""
    labels = connected_components(edges)
    min_nodes = materialize(
        labels.groupBy("component").agg(F.min("node").alias("smallest"))
    )
    return salted_join(labels, min_nodes, ["component"], "inner").select(
        "node", "smallest"
    )
