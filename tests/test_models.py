"""Tests for model holdout metrics, data leakage, and scoring with saved models."""

import math
import random
import statistics
from collections import Counter, defaultdict
from datetime import datetime
from hashlib import sha1

import numpy as np
import pytest

from recordflow.models import change, price, property_type, zones
from recordflow.operators.versions import latest_version
from recordflow.sources.store import Store
from recordflow.sources.tables import read_table
from tests.support import (
    assert_rows,
    latest_listing_rows,
    table_rows,
    to_sorted_tuples,
    write_tables,
)


def is_held_out(row: dict) -> bool:
    return sha1(row["listing_id"].encode()).hexdigest()[0] in "012"


def auc(positive: list[float], negative: list[float]) -> float:
    return statistics.mean((p > n) + (p == n) / 2 for p in positive for n in negative)


def test_price_model_beats_median_baseline_without_holdout_leakage(
    spark, sample_dir, tmp_path
):
    valid_rows = [
        row
        for row in latest_listing_rows(sample_dir)
        if (row["price"] or 0) > 0
        and (row["living_area"] or 0) > 0
        and row["deal_type"]
        and row["currency"]
    ]
    train_prices = defaultdict(list)
    for row in (row for row in valid_rows if not is_held_out(row)):
        train_prices[row["deal_type"], row["currency"]].append(row["price"])
    holdout_rows = [row for row in valid_rows if is_held_out(row)]

    def median_log_error(predict) -> float:
        return statistics.median(
            abs(math.log(predict(row) / row["price"])) for row in holdout_rows
        )

    columns = ["listing_id", "predicted_price"]
    predicted = dict(
        to_sorted_tuples(
            price.price_model(spark, sample_dir, str(tmp_path / "out")), *columns
        )
    )
    assert set(predicted) == {row["listing_id"] for row in holdout_rows}
    model_error = median_log_error(lambda row: predicted[row["listing_id"]])
    baseline_error = median_log_error(
        lambda row: statistics.median(train_prices[row["deal_type"], row["currency"]])
    )
    assert model_error < 0.5 * baseline_error

    store = Store(spark, str(tmp_path / "out"))
    metrics = store.read("price_model_quality").first()
    assert tuple(metrics) == pytest.approx(
        (len(holdout_rows), model_error, baseline_error), rel=0.05
    )
    listings_df = latest_version(read_table(spark, sample_dir, "listing_version"))
    rescored_df = price.PriceModel.load(store).predict(
        listings_df.filter(listings_df.listing_id.isin(*predicted))
    )
    assert_rows(rescored_df, predicted.items(), *columns)

    history = table_rows(sample_dir, "listing_version")
    altered = [
        row | {"price": row["price"] * 7} if is_held_out(row) and row["price"] else row
        for row in history
    ]
    assert_rows(
        price.price_model(spark, write_tables(tmp_path, listing_version=altered)),
        predicted.items(),
        *columns,
    )


def test_type_model_beats_majority_baseline_and_ignores_case(
    spark, sample_dir, tmp_path
):
    latest = latest_listing_rows(sample_dir)
    ((majority_class, _),) = Counter(
        row["property_type"] for row in latest if not is_held_out(row)
    ).most_common(1)
    rows = to_sorted_tuples(
        property_type.property_type_model(spark, sample_dir, str(tmp_path))
    )
    assert {row[0] for row in rows} == {
        r["listing_id"] for r in latest if is_held_out(r) or not r["property_type"]
    }
    labelled = [(actual, predicted) for _, actual, predicted in rows if actual]
    error_count = sum(actual != predicted for actual, predicted in labelled)
    assert error_count < 0.25 * sum(actual != majority_class for actual, _ in labelled)

    store = Store(spark, str(tmp_path))
    assert sum(
        count
        for (count,) in to_sorted_tuples(store.read("type_model_quality"), "held_out")
    ) == len(labelled)
    listings_df = latest_version(read_table(spark, sample_dir, "listing_version"))
    uppercase_df = listings_df.selectExpr("* EXCEPT (title)", "upper(title) AS title")
    rescored_df = property_type.TypeModel.load(store).predict(uppercase_df)
    assert set(rows) <= set(
        to_sorted_tuples(rescored_df, "listing_id", "property_type", "predicted_type")
    )


def test_type_model_supports_high_cardinality_labels(spark, tmp_path):
    history = [
        {
            "listing_id": f"{label}-{i}",
            "version_no": 1,
            "property_type": f"Type {label}",
            "title": f"fine word{label}",
        }
        for label in range(250)
        for i in range(12)
    ]
    rows = to_sorted_tuples(
        property_type.property_type_model(
            spark, write_tables(tmp_path, listing_version=history)
        )
    )
    assert len({row[1] for row in rows}) > 200 and all(
        actual == predicted for _, actual, predicted in rows
    )


def test_forecast_ranks_changes_without_temporal_leakage(spark, sample_dir, tmp_path):
    dated_rows = [
        row for row in table_rows(sample_dir, "listing_version") if row["created_at"]
    ]
    cutoff = datetime(2023, 12, 3)
    horizon_end = datetime(2023, 12, 31)
    pre_cutoff_rows = [row for row in dated_rows if row["created_at"] < cutoff]
    changed_ids = {
        row["listing_id"]
        for row in dated_rows
        if cutoff <= row["created_at"] < horizon_end
    }
    rows = to_sorted_tuples(
        change.change_forecast(spark, sample_dir, str(tmp_path / "out"))
    )
    assert {listing: count for listing, count, _ in rows} == Counter(
        row["listing_id"] for row in pre_cutoff_rows
    )
    auc_score = auc(
        *(
            [p for listing, _, p in rows if (listing in changed_ids) == label]
            for label in (True, False)
        )
    )
    assert auc_score > 0.7

    store = Store(spark, str(tmp_path / "out"))
    assert store.read("change_model_quality").first().auc == pytest.approx(
        auc_score, abs=0.005
    )
    data_dir = write_tables(tmp_path, listing_version=pre_cutoff_rows)
    assert_rows(change.change_forecast(spark, data_dir), rows)
    history_df = read_table(spark, data_dir, "listing_version")
    assert_rows(
        change.forecast_with_saved_model(store, history_df, change.DEFAULT_CUTOFF), rows
    )


def test_market_zones_finds_imbalanced_clusters(spark, tmp_path):
    rng = random.Random(4)
    sizes = [3000, 500, 200, 100, 50, 50, 20, 20, 10, 5, 3, 2, 1, 1, 1, 1]
    clusters = [
        np.array(
            [
                (rng.gauss(cluster_id * 3, 0.1), rng.gauss(cluster_id % 4 + 1, 0.1))
                for _ in range(size)
            ]
        )
        for cluster_id, size in enumerate(sizes)
    ]
    points = [*np.concatenate(clusters).tolist(), (0.0, 0.0), (200.0, 1.0), (None, 1.0)]
    history = [
        {"listing_id": str(key), "version_no": 1, "lng": x, "lat": y}
        for key, (x, y) in enumerate(points)
    ]
    rows = zones.market_zones(
        spark, write_tables(tmp_path, listing_version=history), str(tmp_path / "out")
    ).collect()

    centres = {
        zone: (x, y)
        for zone, x, y in to_sorted_tuples(
            Store(spark, str(tmp_path / "out")).read("zone_centres")
        )
    }
    assert len(rows) == sum(sizes) and set(centres) == set(range(16))
    distances = [math.dist((row.lng, row.lat), centres[row.zone_no]) for row in rows]
    assert distances == [
        min(math.dist((row.lng, row.lat), centre) for centre in centres.values())
        for row in rows
    ]
    assert sum(d**2 for d in distances) < 1.2 * sum(
        ((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters
    )


def test_models_handle_minimal_training_data(spark, tmp_path):
    base_row = {
        "version_no": 1,
        "deal_type": "For Sale",
        "currency": "USD",
        "price": 500,
        "living_area": "10",
    }
    base_row |= {"lng": 1.0, "lat": 2.0, "created_at": datetime(2023, 1, 1)}
    history = [
        base_row | {"listing_id": "a", "property_type": "House"},
        base_row | {"listing_id": "h"},
    ]
    assert [is_held_out(row) for row in history] == [False, True]
    data_dir = write_tables(tmp_path, listing_version=history)
    assert_rows(price.price_model(spark, data_dir), [("h", 500, 500.0)])
    assert to_sorted_tuples(property_type.property_type_model(spark, data_dir)) == [
        ("h", None, "House")
    ]
    assert all(
        0 < p < 1
        for (p,) in to_sorted_tuples(
            change.change_forecast(spark, data_dir), "change_probability"
        )
    )
    assert (
        to_sorted_tuples(
            zones.market_zones(spark, data_dir), "zone_no", "centre_lng", "centre_lat"
        )
        == [(0, 1.0, 2.0)] * 2
    )
