"""Build the locality adjacency graph and propagate values across it."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col, count, expr, inline, lit, struct

from recordflow.functions import boundaries
from recordflow.functions.points import distance_m
from recordflow.schemas import AREA_CODES
from recordflow.sources.workspace import materialize_with_count


def find_shared_borders(localities: DataFrame) -> DataFrame:
    """Return ``shared_edges`` and ``border_m`` for each ordered (``area``, ``other``) pair that shares a boundary edge."""
    endpoint_cols = ["a_lng", "a_lat", "b_lng", "b_lat"]
    edges = (
        localities.select(*AREA_CODES, inline(boundaries.edges(col("boundary"))))
        .filter("a != b")
        .selectExpr(
            *AREA_CODES,
            "least(a, b).lng",
            "least(a, b).lat",
            "greatest(a, b).lng",
            "greatest(a, b).lat",
        )
        .toDF(*AREA_CODES, *endpoint_cols)
        .repartition(*endpoint_cols)
        .distinct()
        .select(*endpoint_cols, struct(*AREA_CODES).alias("area"))
    )
    edge_length = distance_m(
        *(expr(f"struct({end}_lng AS lng, {end}_lat AS lat)") for end in "ab")
    )
    return (
        edges.join(edges.withColumnRenamed("area", "other"), endpoint_cols)
        .filter("area != other")
        .groupBy("area", "other")
        .agg(count("*").alias("shared_edges"), F.sum(edge_length).alias("border_m"))
    )


def propagate_values(seeds: DataFrame, borders: DataFrame) -> DataFrame:
    """Assign ``hops`` and a ``value`` to every area reachable from ``seeds`` (``area``, ``value``), breadth-first.

    An area's value is the mean over its neighbours one hop closer to the seeds. Each layer is materialized.
    Only the last two layers are checked for visited areas, since neighbours are at most one layer apart.
    """
    layers = [seeds.select("area", "value")]
    while True:
        neighbours = (
            layers[-1]
            .join(borders, "area")
            .selectExpr("other AS area", "value", "false AS settled")
        )
        visited = (layer.withColumn("settled", lit(True)) for layer in layers[-2:])
        reached = (
            reduce(DataFrame.unionByName, visited, neighbours)
            .groupBy("area")
            .agg(avg("value").alias("value"), bool_or("settled").alias("settled"))
        )
        frontier, frontier_size = materialize_with_count(
            reached.filter(~col("settled")).drop("settled")
        )
        if not frontier_size:
            break
        layers.append(frontier)
    return reduce(
        DataFrame.unionByName,
        (layer.withColumn("hops", lit(hops)) for hops, layer in enumerate(layers)),
    )
