"""Tests of reports against hand-computed results, where a SQL comparison cannot verify the intended behaviour."""

from hashlib import sha1

from recordflow.reports import galleries, history, pins
from tests.odd_tables import square
from tests.support import SUNDAY, after, assert_rows, to_sorted_tuples, write_tables


def test_assets_with_percent_encoded_urls_are_reconciled_and_not_stale(spark, tmp_path):
    source_urls = [
        "baño 1%.jpg",
        "ba%C3%B1o%201%.jpg",
        "%7Bx%7D[|].jpg",
        "gone.jpg",
        "never.jpg",
    ]
    paths = [f"a/{sha1(url.encode()).hexdigest()}.jpg" for url in source_urls]
    data_dir = write_tables(
        tmp_path,
        listing_asset=[
            {"listing_id": "a", "asset_no": i, "asset_path": path}
            for i, path in enumerate([*paths, None])
        ],
        listing_records=[
            {"listing_id": "a", "asset_urls": urls}
            for urls in (["gone.jpg"], ["baño 1%.jpg", "{x}[|].jpg"])
        ],
    )
    assert to_sorted_tuples(galleries.stale_assets(spark, data_dir), "asset_no") == [
        (3,),
        (4,),
    ]
    assert to_sorted_tuples(galleries.asset_path_reconcile(spark, data_dir)) == [
        ("a", 0, "raw", "baño 1%.jpg", paths[0], 0, False),
        ("a", 1, "escaped", "baño 1%.jpg", paths[0], 0, False),
        (
            "a",
            2,
            "escaped",
            "{x}[|].jpg",
            f"a/{sha1(b'{x}[|].jpg').hexdigest()}.jpg",
            2,
            True,
        ),
        ("a", 3, "raw", "gone.jpg", paths[3], 3, False),
        ("a", 4, "unknown", None, None, None, False),
        ("a", 5, "unknown", None, None, None, False),
    ]


def test_suspect_pins_classifies_each_coordinate_issue(spark, tmp_path):
    points = {
        "fine": (5.5, 1.5),
        "missing": (None, None),
        "incomplete": (5.5, None),
        "no_pin": (0.0, 0.0),
    }
    points |= {"swapped": (1.5, 5.5), "off_globe": (0.0, 91.0), "unmapped": (9.0, 9.0)}
    data_dir = write_tables(
        tmp_path,
        listing_version=[
            {"listing_id": name, "version_no": 1, "lng": x, "lat": y}
            for name, (x, y) in points.items()
        ],
        locality_dim=[
            {
                "region_code": "1",
                "district_code": "1",
                "locality_code": "1",
                "boundary": [[square(5, 1, 1)]],
            }
        ],
    )
    assert_rows(
        pins.suspect_pins(spark, data_dir),
        [(name, name) for name in points if name != "fine"],
        "listing_id",
        "verdict",
    )


def test_listings_as_of_is_inclusive_at_microsecond_precision(spark, tmp_path):
    created_at = {
        ("a", 1): after(days=-1),
        ("a", 2): SUNDAY,
        ("a", 3): after(microseconds=1),
        ("b", 1): None,
    }
    rows = [
        {"listing_id": key, "version_no": version, "created_at": ts}
        for (key, version), ts in created_at.items()
    ]
    data_dir = write_tables(tmp_path, listing_version=rows)
    for as_of, expected in {
        after(days=-2): [],
        after(microseconds=-1): [("a", 1)],
        SUNDAY: [("a", 2)],
    }.items():
        assert (
            to_sorted_tuples(
                history.listings_as_of(spark, data_dir, as_of),
                "listing_id",
                "version_no",
            )
            == expected
        )
