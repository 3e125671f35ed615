"""Tests that skew-aware operators match their standard equivalents and distribute hot keys across partitions."""

import math
import random
import statistics
from collections import defaultdict
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, row_number, spark_partition_id, struct

from recordflow.operators import ordered
from recordflow.operators.borders import propagate_values
from recordflow.operators.components import connected_components
from recordflow.operators.medians import median_by
from recordflow.operators.nearest import find_nearest_listings
from recordflow.operators.skew import (
    HOT_KEY_ROWS_SETTING,
    HotKeys,
    salted_join,
    prefilter_by_batch_keys,
    with_group_totals,
)
from recordflow.sources.workspace import (
    LARGE_INPUT_SETTING,
    materialize,
    session_settings,
)
from tests.support import after, assert_rows, frames_written, plan_of, to_sorted_tuples

ROWS = 3000


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where about a third of the rows share a key and timestamp, and a sixth have a null key."""
    rng = random.Random(1)
    keys = [
        rng.choice(["hot", "hot", None, *[f"k{rng.randrange(500)}"] * 3])
        for _ in range(ROWS)
    ]
    columns = {
        "key": keys,
        "time": [
            after(microseconds=7 if key == "hot" else rng.randrange(9)) for key in keys
        ],
        "id": list(range(ROWS)),
        "value": [rng.choice([None, *range(-3, 40)]) for _ in keys],
    }
    return materialize(spark.createDataFrame(pa.table(columns)))


def largest_task_share(df) -> float:
    conf_overrides = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(df.sparkSession, conf_overrides):
        partition_ids = (
            df.withColumn("task", spark_partition_id()).toArrow()["task"].to_pylist()
        )
    return max(map(partition_ids.count, set(partition_ids))) / len(partition_ids)


def test_scan_matches_native_window_functions(skewed, at_scale):
    value = col("value")
    window = Window.partitionBy("key").orderBy("time", "id")
    window_exprs = {
        "before": lag(struct("value")).over(window),
        "after": lead(struct("value")).over(window),
        "place": row_number().over(window),
        "total": F.sum("id").over(window),
        "highest": F.max(value).over(window),
        "earlier": F.max(value).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        "whole": F.sum(value).over(Window.partitionBy("key")),
    }
    scanned_df = ordered.KeyedOrder(skewed, ["key"], ["time", "id"]).scan(
        skewed,
        before=ordered.lag_row("value"),
        after=ordered.lead_row("value"),
        place=ordered.place(),
        total=ordered.running_sum(col("id")),
        highest=ordered.running_max(value),
        earlier=ordered.preceding_max(value),
        whole=ordered.aggregate_over_key(F.sum, value),
    )
    assert_rows(
        scanned_df,
        to_sorted_tuples(skewed.withColumns(window_exprs), "id", *window_exprs),
        "id",
        *window_exprs,
    )
    assert (
        largest_task_share(scanned_df)
        < 0.2
        < largest_task_share(skewed.withColumns(window_exprs))
    )


def test_cold_keys_use_one_shuffle_and_evaluate_each_window_once(skewed, at_scale):
    order = ordered.KeyedOrder(skewed, ["key"], ["id"])
    with frames_written() as written_dfs:
        lagged_df = order.scan(
            order.scan(skewed, place=ordered.place()).filter("value > 0"),
            before=ordered.lag_row("place"),
        )
    source_dir_name = Path(skewed.inputFiles()[0]).parent.name
    with session_settings(
        skewed.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}
    ):
        cold_key_plan = plan_of(lagged_df).partition(source_dir_name)[0]
        assert [
            plan_of(df).count(source_dir_name) for df in (*written_dfs, lagged_df)
        ] == [1, 0, 1]
    assert (cold_key_plan.count("Window ["), cold_key_plan.count("Exchange")) == (2, 1)


def test_lag_skips_slices_emptied_by_filter(skewed, at_scale):
    order = ordered.KeyedOrder(skewed, ["key"], ["id"])
    filtered_df = order.scan(skewed, place=ordered.place()).filter("place % 50 = 1")
    lagged_df = order.scan(filtered_df, before=ordered.lag_row("place"))
    assert to_sorted_tuples(
        lagged_df.selectExpr("place - coalesce(before.place, -49)").distinct()
    ) == [(50,)]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_native_join(skewed, at_scale, how):
    lookup_df = skewed.filter("id % 2 = 0").groupBy("key").count()
    joined_df = salted_join(skewed, lookup_df, ["key"], how)
    assert_rows(joined_df, to_sorted_tuples(skewed.join(lookup_df, "key", how)))
    assert largest_task_share(joined_df) < 0.25


def test_duplicate_rows_do_not_skew_partitions(spark, at_scale):
    df = (
        spark.range(0, 3000, 1, 30)
        .selectExpr("IF(id % 3 = 0, 0, id) AS id")
        .selectExpr("id DIV 10 AS key", "id")
    )
    order = ordered.KeyedOrder(df, ["key"], ["id"])
    assert (
        largest_task_share(order.scan(order.thinned(df), place=ordered.place())) < 0.25
    )
    assert (
        largest_task_share(salted_join(df, df.groupBy("key").count(), ["key"])) < 0.25
    )


def test_group_totals_match_native_window(skewed, at_scale):
    df = skewed.filter("key IS NOT NULL")
    totals_df = with_group_totals(df, "key", top=F.max("value"))
    assert_rows(
        totals_df,
        to_sorted_tuples(
            df.withColumn("top", F.max("value").over(Window.partitionBy("key")))
        ),
    )
    assert largest_task_share(totals_df) < 0.25


def test_default_hot_key_threshold_flags_only_dominant_key(spark):
    df = spark.range(3_000_000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 50 = 1 THEN -2 ELSE id END AS key"
    )
    hot_keys = HotKeys.find(df, ["key"])
    assert to_sorted_tuples(df.filter(hot_keys.contain_row()).distinct()) == [(-1,)]
    assert hot_keys.piece_rows < 100_000


def test_key_above_row_threshold_is_hot_regardless_of_share(spark):
    df = spark.range(200_000_000).selectExpr("IF(id % 100000 = 0, -1, id) AS key")
    with session_settings(spark, {HOT_KEY_ROWS_SETTING: "500"}):
        hot_keys = HotKeys.find(df, ["key"])
        assert HotKeys.find(df, ["key"]) is hot_keys
    assert to_sorted_tuples(
        spark.range(-5, 5).toDF("key").filter(hot_keys.contain_row())
    ) == [(-1,)]
    assert len(hot_keys.pieces) == 1


def test_table_with_large_uncompressed_size_is_not_broadcast(spark):
    wide_df = materialize(
        spark.range(0, 20_000, 1, 1).selectExpr(
            "id", "array(repeat('long title ', 400)) AS titles"
        )
    )
    large_df = spark.range(5_000_000)
    assert "Broadcast" not in plan_of(salted_join(large_df, wide_df, ["id"]))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Broadcast" in plan_of(
            salted_join(large_df, wide_df.select("id"), ["id"])
        )


def test_prefilter_applies_only_to_small_batches(spark):
    table_df = materialize(spark.range(200_000).selectExpr("id DIV 2 AS key", "id"))
    batch_df = materialize(spark.range(7, 9, 1, 1).toDF("key"))
    with session_settings(spark, {LARGE_INPUT_SETTING: "100000"}):
        assert to_sorted_tuples(
            prefilter_by_batch_keys(batch_df, table_df, "key"), "id"
        ) == [(14,), (15,), (16,), (17,)]
        assert prefilter_by_batch_keys(table_df, table_df, "key") is table_df


def test_sequence_numbers_continue_from_stored_maximum(spark, skewed, at_scale):
    stored_df = spark.createDataFrame(
        [("hot", 3), ("hot", 9), ("k1", -2), ("gone", 5)], "key string, no int"
    )
    counters = defaultdict(int, hot=9, k1=-2)
    expected = []
    for row_id, key in sorted(to_sorted_tuples(skewed, "id", "key")):
        counters[key] += 1
        expected.append((row_id, counters[key]))
    assert_rows(
        ordered.assign_sequence_numbers(skewed, stored_df, "key", "no", ["id"]),
        expected,
        "id",
        "no",
    )


def test_medians_are_exact(skewed, at_scale):
    groups = defaultdict(list)
    df = skewed.filter("value IS NOT NULL")
    for key, value in to_sorted_tuples(df, "key", "value"):
        groups[key].append(value)
    expected = [
        (key, len(values), float(statistics.median(values)), max(values))
        for key, values in groups.items()
    ]
    assert_rows(median_by(df, ["key"], "value", top=(F.max, col("value"))), expected)


@pytest.mark.parametrize("edges_per_task", [150, 100_000])
def test_connected_components_handles_long_chains_and_hubs(
    spark, at_scale, edges_per_task
):
    groups = [
        range(0, 1000),
        range(1000, 1600),
        *(range(start, start + 2) for start in range(2000, 2100, 2)),
    ]
    edges = [(node, node + 1) for node in groups[0][:-1]] + [
        (1300, node) for node in groups[1]
    ]
    edges += [(b, a) for a, b in groups[2:]] * 2
    members = defaultdict(list)
    edges_df = spark.createDataFrame(edges, "a bigint, b bigint")
    for node, component in sorted(
        to_sorted_tuples(connected_components(edges_df, edges_per_task))
    ):
        members[component].append(node)
    assert sorted(members.values()) == [list(group) for group in groups]


def test_values_propagate_along_long_chain(spark):
    chain = [(node, node + 1) for node in range(14)] + [(20, 21)]
    borders_df = spark.createDataFrame(
        chain + [(b, a) for a, b in chain], "area int, other int"
    )
    seeds_df = spark.createDataFrame([(0, 10.0), (14, 20.0)], "area int, value double")
    expected = [
        (area, min(area, 14 - area), 15.0 if area == 7 else 10.0 if area < 7 else 20.0)
        for area in range(15)
    ]
    assert_rows(
        propagate_values(seeds_df, borders_df), expected, "area", "hops", "value"
    )


def _distance_metres(a: tuple, b: tuple) -> float:
    unit_vectors = [
        (math.cos(lat) * math.cos(lng), math.cos(lat) * math.sin(lng), math.sin(lat))
        for lng, lat in (map(math.radians, point) for point in (a, b))
    ]
    return 2 * 6371008.8 * math.asin(min(1, math.dist(*unit_vectors) / 2))


def test_nearest_listings_handles_dense_clusters_pole_and_antimeridian(spark, at_scale):
    rng = random.Random(2)
    points = [(-57.6, -25.3)] * 120
    points += [
        (-57.6 + rng.gauss(0, spread), -25.3 + rng.gauss(0, spread))
        for spread in [1e-7, 1e-4, 0.02] * 80
    ]
    points += [(rng.uniform(-180, 180), 90 - rng.uniform(0, 0.01)) for _ in range(15)]
    points += [
        (rng.choice([-1, 1]) * (180 - rng.uniform(0, 0.01)), 0.0) for _ in range(15)
    ]
    locations = {f"L{i}": point for i, point in enumerate(points)}
    expected = []
    for listing, point in locations.items():
        distances = {
            other: _distance_metres(point, other_point)
            for other, other_point in locations.items()
            if other != listing
        }
        nearest = sorted(
            (round(metres * 1000), other)
            for other, metres in distances.items()
            if metres <= 1000
        )
        expected += [
            (listing, rank, other) for rank, (_, other) in enumerate(nearest[:5], 1)
        ]
    rows = [(listing, "House", *point) for listing, point in locations.items()]
    listings_df = spark.createDataFrame(
        rows, "listing_id string, kind string, lng double, lat double"
    )
    neighbours_df = find_nearest_listings(listings_df, ["kind"], 5, 1000.0)
    assert_rows(
        neighbours_df.selectExpr(
            "listing_id", "neighbour_no", "neighbour.listing_id AS other"
        ),
        expected,
    )
