"""Validate sketches against exact counts, and locality price imputation against a reference breadth-first search."""

import random
import statistics
from collections import Counter, defaultdict
from datetime import date, timedelta
from hashlib import sha1
from itertools import pairwise
from pathlib import Path

import pytest

from recordflow.reports import sketches
from recordflow.reports.places import locality_price_fill
from recordflow.schemas import AREA_CODES
from recordflow.sources.store import Store
from tests.support import (
    after,
    assert_rows,
    latest_listing_rows,
    table_rows,
    to_sorted_tuples,
    write_tables,
)


@pytest.fixture(scope="module")
def wide_dir(tmp_path_factory) -> str:
    """Write a high-cardinality dataset with more distinct values than the sketches can represent exactly."""
    rng = random.Random(3)
    records = [
        {
            "listing_id": f"L{rng.randrange(40_000)}",
            "observed_at": after(weeks=index % 3),
            "price": int(rng.lognormvariate(11, 1)),
            "asset_urls": [f"own-{index}", f"shared-{int(rng.paretovariate(0.7))}"],
        }
        for index in range(60_000)
    ]
    registry = [
        {
            "listing_id": "a",
            "asset_no": index,
            "asset_path": f"a/{sha1(str(index).encode()).hexdigest()}",
        }
        for index in range(100_000)
    ]
    fetches = [
        {"listing_id": "a", "asset_url": str(index)} for index in range(90_000, 120_000)
    ]
    data_dir = tmp_path_factory.mktemp("wide")
    return write_tables(
        data_dir, listing_records=records, listing_asset=registry, asset_fetches=fetches
    )


@pytest.fixture(params=["wide_dir", "odd_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_distinct_listing_estimates_are_within_five_percent(spark, folder, tmp_path):
    ids_by_group = defaultdict(set)
    for row in table_rows(folder, "listing_records"):
        day = row["observed_at"].date()
        if row["listing_id"] is not None:
            ids_by_group[
                day - timedelta(day.isoweekday() % 7), row["property_type"]
            ].add(row["listing_id"])

    def expected_count(property_type: str | None, first_week: date, last_week: date):
        weekly_ids = (
            ids
            for (week, group_type), ids in ids_by_group.items()
            if group_type == property_type and first_week <= week <= last_week
        )
        return pytest.approx(len(set().union(*weekly_ids)), rel=0.05, abs=2)

    weekly_estimates = to_sorted_tuples(
        sketches.approx_listing_reach(spark, folder, str(tmp_path))
    )
    assert {
        (week, property_type): counts
        for week, property_type, *counts in weekly_estimates
    } == {
        (week, property_type): [
            expected_count(property_type, week, week),
            expected_count(property_type, date.min, week),
        ]
        for week, property_type in ids_by_group
    }
    date_range = date(2024, 1, 14), date(2024, 1, 21)
    range_estimates = to_sorted_tuples(
        sketches.estimate_distinct_listings(Store(spark, str(tmp_path)), *date_range)
    )
    assert range_estimates and all(
        estimate == expected_count(property_type, *date_range)
        for property_type, estimate in range_estimates
    )


def test_quantile_rank_error_is_within_half_a_percent(spark, folder):
    prices_by_group = defaultdict(list)
    for row in table_rows(folder, "listing_records"):
        if (row["price"] or 0) > 0:
            prices_by_group[
                row["deal_type"], row["property_type"], row["currency"]
            ].append(row["price"])
    rows = to_sorted_tuples(sketches.approx_price_quantiles(spark, folder))
    assert {row[:3]: row[3] for row in rows} == {
        key: len(prices) for key, prices in prices_by_group.items()
    }
    for row in rows:
        prices = prices_by_group[row[:3]]
        for quantile, estimate in zip((0.1, 0.5, 0.9, 0.99), row[4:], strict=True):
            assert estimate in prices
            assert (
                sum(price < estimate for price in prices)
                <= (quantile + 0.005) * len(prices) + 1
            )
            assert (
                sum(price <= estimate for price in prices)
                >= (quantile - 0.005) * len(prices) - 1
            )


def test_finds_all_frequent_asset_urls(spark, folder):
    url_lists = (
        spark.read.parquet(f"{folder}/listing_records.parquet")
        .toArrow()["asset_urls"]
        .to_pylist()
    )
    counts = Counter(url for urls in url_lists for url in urls or [] if url is not None)
    total = counts.total()
    rows = to_sorted_tuples(sketches.approx_frequent_assets(spark, folder))
    assert {url for url, count in counts.items() if count >= 0.002 * total} <= {
        url for url, _, _ in rows
    }
    for url, estimate, reported_total in rows:
        assert (
            reported_total == total
            and counts[url] >= 0.001 * total
            and abs(estimate - counts[url]) <= 0.001 * total
        )


def test_registry_filter_is_compact_with_no_false_negatives(spark, wide_dir, tmp_path):
    rows = to_sorted_tuples(
        sketches.approx_known_assets(spark, wide_dir, str(tmp_path)),
        "asset_url",
        "maybe_stored",
    )
    assert len(rows) == 30_000 and all(
        maybe_stored for url, maybe_stored in rows if int(url) < 100_000
    )
    assert (
        statistics.mean(
            maybe_stored for url, maybe_stored in rows if int(url) >= 100_000
        )
        < 0.01
    )
    assert (
        sum(path.stat().st_size for path in Path(tmp_path).rglob("*") if path.is_file())
        < 4 * 100_000
    )


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_price_imputation_matches_breadth_first_search(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    areas_by_edge = defaultdict(set)
    neighbours = {}
    prices_per_sqm = defaultdict(list)
    for row in table_rows(data_dir, "locality_dim"):
        area = tuple(row[code] for code in AREA_CODES)
        neighbours[area] = set()
        for ring in (ring for polygon in row["boundary"] or [] for ring in polygon):
            for edge in pairwise(map(tuple, ring)):
                areas_by_edge[frozenset(edge)].add(area)
    for edge, areas in areas_by_edge.items():
        for area in areas if len(edge) == 2 else []:
            neighbours[area] |= areas
    for row in latest_listing_rows(data_dir):
        is_usd_sale = (row["deal_type"], row["currency"]) == ("For Sale", "USD")
        if is_usd_sale and (row["price"] or 0) > 0 and (row["living_area"] or 0) > 0:
            prices_per_sqm[tuple(row[code] for code in AREA_CODES)].append(
                row["price"] / float(row["living_area"])
            )

    frontier = {
        area: statistics.median(prices)
        for area, prices in prices_per_sqm.items()
        if area in neighbours
    }
    visited, hops = {}, 0
    while frontier:
        visited |= {area: (hops, price) for area, price in frontier.items()}
        next_areas = {
            neighbour for area in frontier for neighbour in neighbours[area]
        } - set(visited)
        frontier = {
            area: statistics.mean(
                frontier[neighbour] for neighbour in neighbours[area] & set(frontier)
            )
            for area in next_areas
        }
        hops += 1
    assert hops > 2
    assert_rows(
        locality_price_fill(spark, data_dir),
        [(*area, *visited.get(area, (None, None))) for area in neighbours],
    )
