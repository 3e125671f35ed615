"""Tests for CSV and GeoJSON round trips and for importing deliberately corrupted files."""

import json
import math
from datetime import datetime
from pathlib import Path

import duckdb

from recordflow.plans import exchange
from recordflow.sources.store import Store
from recordflow.sources.tables import read_table
from recordflow.sources.workspace import session_settings
from tests.odd_tables import square
from tests.support import assert_rows, to_sorted_tuples, write_tables

EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    '""',
    '"',
    ' a,"b" \\',
    "\\N",
    "null",
    "#x",
    "a\nb",
    "a\r\nb\r",
    "\r",
    "\n\n",
    "a\0b",
    "\0",
]
EDGE_CASE_STRINGS += [
    "e\u0301 é 😀\u2028",
    "\ufeffx",
    "\t",
    '\\"',
    'x",',
    "007",
    "long " * 5000,
]


def test_edge_case_versions_survive_two_round_trips(spark, tmp_path):
    history = [
        {
            "listing_id": text or "",
            "version_no": index,
            "title": text,
            "locality_code": text,
            "living_area": "1.5",
        }
        | {
            "lng": 1e-300 * 7**index,
            "lat": -1 / 3,
            "price": -(2**63),
            "created_at": datetime(2024, 3, 10, 2, 30, 0, index),
        }
        for index, text in enumerate(EDGE_CASE_STRINGS)
    ]
    data_dir = write_tables(tmp_path, listing_version=history)
    out_dir = str(tmp_path / "first")
    original_df = read_table(spark, data_dir, "listing_version")
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        imported_df = exchange.history_wkt_exchange(spark, data_dir, out_dir)
    assert_rows(imported_df, to_sorted_tuples(original_df), *original_df.columns)
    assert_rows(
        exchange.history_wkt_exchange(spark, f"{out_dir}/store"),
        to_sorted_tuples(imported_df),
    )
    duckdb_relation = duckdb.read_csv(
        f"{out_dir}/csv/*.csv", allow_quoted_nulls=False, escapechar='"'
    )
    assert sorted(duckdb_relation.select("version_no, title").fetchall()) == list(
        enumerate(EDGE_CASE_STRINGS)
    )


def test_invalid_points_round_trip_as_null(spark, tmp_path):
    points = [(1.5, -200.0), (None, 1.0), (math.nan, 1.0), (1.0, math.inf)]
    history = [
        {"listing_id": "a", "version_no": index, "lng": lng, "lat": lat}
        for index, (lng, lat) in enumerate(points)
    ]
    imported_df = exchange.history_wkt_exchange(
        spark, write_tables(tmp_path, listing_version=history)
    )
    assert_rows(
        imported_df,
        [("POINT(1.5 -200.0)", 1.5, -200.0)] + [(None, None, None)] * 3,
        "location",
        "lng",
        "lat",
    )


def test_invalid_csv_rows_are_rejected(spark, tmp_path):
    exchange.export_history(spark, write_tables(tmp_path), str(tmp_path / "csv"))
    header = next((tmp_path / "csv").glob("*.csv")).read_text()

    def make_csv_row(**values) -> str:
        return ",".join(
            ({"listing_id": "a", "version_no": "1"} | values).get(column, "")
            for column in header.strip().split(",")
        )

    cases = {
        make_csv_row(version_no="2", price="cheap"): "bad_value",
        make_csv_row(version_no="3", location="POINT(1)"): "bad_point",
        make_csv_row(listing_id=""): "null_key",
        make_csv_row(version_no="4", title="one"): "repeated_key",
        make_csv_row(version_no="4", title="other"): "repeated_key",
        "a,5": "bad_row",
        make_csv_row(version_no="6") + ",more": "bad_row",
    }
    (tmp_path / "csv" / "more.csv").write_text(
        header + "\n".join([make_csv_row(), *cases])
    )
    imported_df = exchange.import_history(
        spark, str(tmp_path / "csv"), str(tmp_path / "store")
    )
    assert to_sorted_tuples(imported_df, "version_no") == [(1,)]
    rejects_df = Store(spark, str(tmp_path / "store")).read(
        "listing_version_import_rejects"
    )
    assert_rows(rejects_df, [(reason,) for reason in cases.values()], "reject_reason")


def test_localities_survive_round_trip(spark, sample_dir, tmp_path):
    exchange.boundary_geojson_exchange(spark, sample_dir, str(tmp_path))
    assert_rows(
        Store(spark, f"{tmp_path}/store").read("locality_dim"),
        to_sorted_tuples(read_table(spark, sample_dir, "locality_dim")),
    )


def test_imports_edge_case_boundaries_and_rejects_invalid_features(spark, tmp_path):
    boundaries = [
        [[square(0.1, 1e-7, 2), square(1, 1, 0.5)]],
        None,
        [],
        [[[]]],
        [[[[math.nan, 0.0]]]],
    ]
    localities = [
        {
            "region_code": "01",
            "district_code": "",
            "locality_code": f"{index:03}",
            "locality_name": text,
        }
        | {"boundary": boundaries[index % len(boundaries)]}
        for index, text in enumerate(EDGE_CASE_STRINGS)
    ]
    out_dir = str(tmp_path / "out")
    imported_df = exchange.boundary_geojson_exchange(
        spark, write_tables(tmp_path, locality_dim=localities), out_dir
    )
    rows = imported_df.orderBy("locality_code").collect()
    assert [row.locality_name for row in rows] == EDGE_CASE_STRINGS
    assert json.loads(rows[0].geometry) == {
        "type": "MultiPolygon",
        "coordinates": boundaries[0],
    }
    null_stats = (None, None, None, None)
    assert [row[6:10] for row in rows[:5]] == [
        (1, 2, 10, 0.1),
        null_stats,
        (0, 0, 0, None),
        (1, 1, 0, None),
        null_stats,
    ]

    valid_feature = json.loads(
        next(Path(out_dir).glob("geojson/*.json")).read_text().split("\n")[0]
    )
    cases = {
        json.dumps(valid_feature)[:-9]: "bad_feature",
        json.dumps(valid_feature | {"type": "Point"}): "bad_feature",
        json.dumps(valid_feature | {"properties": {"region_code": "01"}}): "null_code",
        json.dumps(
            valid_feature
            | {"geometry": {"type": "Polygon", "coordinates": [square(0, 0, 1)]}}
        ): "no_multipolygon",
    }
    Path(out_dir, "geojson", "more.json").write_text("\n".join(cases))
    assert exchange.import_boundaries(
        spark, f"{out_dir}/geojson", out_dir
    ).count() == len(EDGE_CASE_STRINGS)
    assert_rows(
        Store(spark, out_dir).read("locality_dim_import_rejects"),
        cases.items(),
        "source",
        "reject_reason",
    )
