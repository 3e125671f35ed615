"""Tests for nearest-neighbour edge cases and shuffle behaviour. All listings are synthetic."""

import random

import pytest

from recordflow.operators.nearest import find_nearest_listings
from recordflow.reports.places import nearby_comparables
from recordflow.sources.workspace import materialize
from tests.support import (
    assert_matches_sql,
    collect_shuffle_stats,
    splitting_hot_keys,
    without_broadcasts,
    write_tables,
)
from tests.test_against_sql import SQL_FILES


def _generate_random_points(rng, lng, lat, spread, count):
    return [
        (lng + rng.uniform(-spread, spread), lat + rng.uniform(-spread, spread))
        for _ in range(count)
    ]


def _get_nearest_listings_shuffles(spark, points):
    rows = [(f"L{i}", "House", *point) for i, point in enumerate(points)]
    listings_df = materialize(
        spark.createDataFrame(
            rows, "listing_id string, kind string, lng double, lat double"
        )
    )
    with without_broadcasts(spark):
        return collect_shuffle_stats(
            find_nearest_listings(listings_df, ["kind"], 5, 1000.0)
        )


@pytest.fixture(scope="module")
def country():
    return _generate_random_points(random.Random(3), -57, -25, 2, 5000)


def test_dense_clusters_do_not_inflate_shuffle_of_distant_listings(spark, country):
    rng = random.Random(4)
    towns = [
        point
        for i in range(1, 7)
        for point in _generate_random_points(rng, 10 + i, 48, 0.02 / 4**i, 40)
    ]
    baseline, with_towns = (
        sum(count for _, count in _get_nearest_listings_shuffles(spark, points))
        for points in (country, country + towns)
    )
    assert with_towns - baseline < len(country)


def test_pairs_are_shuffled_once(spark, country):
    assert (
        sum(
            bool({"distance_m", "nearest"} & columns)
            for columns, _ in _get_nearest_listings_shuffles(spark, country)
        )
        == 1
    )


def test_matches_sql_for_ties_dense_clusters_and_invalid_rows(spark, tmp_path):
    rng = random.Random(5)
    points = (
        [(0.0, 0.0), (-0.0, 0.0), (0.0, -0.0), (1e-9, 0.0)] * 4
        + [(5.0, 5.0)] * 3
        + [(5.001, 5.0), (9.0, 9.0)]
    )
    points += [
        (None, 5.0),
        (5.0, None),
        (float("nan"), 5.0),
        (181.0, 5.0),
        (180.0, 60.0),
        (-180.0, 60.0),
    ]
    points += [
        (rng.uniform(-180, 180), -90 + rng.choice([0, 1e-5, 0.004])) for _ in range(60)
    ]
    points += [
        (rng.choice([-1, 1]) * (180 - rng.uniform(0, 0.002)), 60.0) for _ in range(80)
    ]
    # The sparse outlying listings have neighbours in dense clusters, which use finer search grids.
    for spread, count in [(1e-5, 200), (1e-3, 200), (0.02, 12)]:
        points += _generate_random_points(rng, 20, 70, spread, count)
    rng.shuffle(points)
    base_row = {"version_no": 1, "deal_type": "For Sale", "property_type": "House"}
    rows = [
        base_row | {"listing_id": f"L{i}", "lng": lng, "lat": lat}
        for i, (lng, lat) in enumerate(points)
    ]
    changes = [
        {"deal_type": None},
        {"property_type": ""},
        {"price": 7, "currency": "USD"},
    ]
    rows += [row | {"version_no": 2} | rng.choice(changes) for row in rows[::6]]
    data_dir = write_tables(
        tmp_path,
        listing_version=[*rows, base_row | {"listing_id": "", "lng": 5.0, "lat": 5.0}],
    )
    sql = SQL_FILES["nearby_comparables"].read_text()
    assert_matches_sql(nearby_comparables(spark, data_dir), sql, data_dir)
    with splitting_hot_keys(spark):
        assert_matches_sql(nearby_comparables(spark, data_dir), sql, data_dir)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert nearby_comparables(spark, write_tables(tmp_path)).isEmpty()
