"""Tests for validating and storing recorded downloads. All bodies are synthetic, and many are deliberately corrupt."""

import struct
from contextlib import nullcontext
from hashlib import sha1
from pathlib import Path

import pytest

from recordflow.functions.images import inspect_image
from recordflow.plans.images import (
    asset_download_queue,
    asset_download_store,
    image_validate,
)
from recordflow.sources.store import Store
from tests.pictures import gif, jpeg, png, webp
from tests.support import (
    after,
    assert_rows,
    collect_shuffle_stats,
    splitting_hot_keys,
    to_sorted_tuples,
    without_broadcasts,
    write_tables,
)

VALID_IMAGES = [
    ("gif", gif()),
    ("png", png()),
    ("jpeg", jpeg()),
    ("jpeg", jpeg(thumbnail=jpeg(9, 9))),
    ("webp", webp(b"VP8 ", b"\0\0\0\x9d\x01\x2a" + struct.pack("<HH", 3 | 1 << 14, 2))),
    ("webp", webp(b"VP8L", b"\x2f" + struct.pack("<I", 2 | 1 << 14))),
    ("webp", webp(b"VP8X", bytes(4) + b"\2\0\0\1\0\0")),
]


def test_rejects_truncated_images():
    assert not [
        body[:size]
        for _, body in VALID_IMAGES
        for size in range(len(body))
        if inspect_image(body[:size]).width
    ]


def test_image_validation_results(spark, tmp_path):
    cases = [
        (200, body, "ok", image_format, 3, 2) for image_format, body in VALID_IMAGES
    ] + [
        (None, gif(), "no_answer", "gif", None, None),
        (302, png(), "http_error", "png", None, None),
        (200, None, "empty", None, None, None),
        (200, b"", "empty", None, None, None),
        (200, b'{"error": 1}', "not_image", None, None, None),
        (200, gif(width=0), "broken", "gif", None, None),
        (200, png(width=2**31), "broken", "png", None, None),
        (200, jpeg(0, 2, thumbnail=jpeg()), "broken", "jpeg", None, None),
    ]
    responses = [
        {"download_id": download_id, "status": case[0], "body": case[1]}
        for download_id, case in enumerate(cases)
    ]
    validation_df = image_validate(
        spark, write_tables(tmp_path, image_responses=responses * 2)
    )
    assert_rows(
        validation_df,
        [(download_id, *case[2:]) for download_id, case in enumerate(cases)],
    )


def test_stores_only_valid_recorded_images_and_retries_rejects(spark, tmp_path):
    responses = [
        ("good", 500, None),
        ("good", 200, png()),
        ("cut", 200, png()),
        ("cut", 200, png()[:-1]),
        ("moved", 301, png()),
    ]
    folder = write_tables(
        tmp_path,
        listing_records=[
            {"listing_id": "a", "asset_urls": ["cut", "good", "moved", "unknown"]}
        ],
        image_responses=[
            {"asset_url": url, "status": status, "body": body}
            for url, status, body in responses
        ],
    )
    expected_rejects = [
        ("cut", "broken"),
        ("moved", "http_error"),
        ("unknown", "not_recorded"),
    ]
    assert_rows(
        asset_download_store(spark, folder, folder),
        [("good", None), *expected_rejects],
        "asset_url",
        "reject_reason",
    )
    ((path,),) = to_sorted_tuples(
        Store(spark, folder).read("listing_asset"), "asset_path"
    )
    saved_files = {file: file.read_bytes() for file in Path(folder).glob("images/*/*")}
    assert saved_files == {Path(folder, "images", path): png()}
    assert_rows(
        asset_download_store(spark, folder, folder),
        expected_rejects,
        "asset_url",
        "reject_reason",
    )


def test_attempts_every_queued_download(spark, sample_dir):
    queued_paths = to_sorted_tuples(
        asset_download_queue(spark, sample_dir), "asset_path"
    )
    assert_rows(asset_download_store(spark, sample_dir), queued_paths, "asset_path")


def _image_path(listing_id, url):
    return f"{listing_id}/{sha1(url.encode()).hexdigest()}"


@pytest.mark.parametrize("settings", [nullcontext, splitting_hot_keys])
def test_download_queue_shuffles_records_and_registry_but_not_exploded_urls(
    spark, tmp_path, settings
):
    records = [
        {
            "listing_id": f"L{n}",
            "asset_urls": [f"{n}-{position}" for position in range(20)],
        }
        for n in range(50)
    ]
    records += [{"listing_id": "promoted", "asset_urls": ["logo"]}] * 100
    registry = [
        {
            "listing_id": f"L{n}",
            "asset_no": 1,
            "asset_path": _image_path(f"L{n}", f"{n}-0"),
        }
        for n in range(50)
    ]
    folder = write_tables(tmp_path, listing_records=records, listing_asset=registry)
    with settings(spark), without_broadcasts(spark):
        queue_df = asset_download_queue(spark, folder)
        assert sum(
            row_count for _, row_count in collect_shuffle_stats(queue_df)
        ) < 1.2 * (len(records) + len(registry))
        assert len(queue_df.collect()) == 50 * 19 + 1


@pytest.mark.parametrize("settings", [nullcontext, splitting_hot_keys])
def test_download_queue_handles_nulls_duplicates_and_hot_keys(
    spark, tmp_path, settings
):
    records = [
        {
            "record_id": 1,
            "listing_id": "A",
            "received_at": after(days=1),
            "asset_urls": ["x", "kept"],
        }
    ] * 2
    records += [
        {"listing_id": "A", "asset_urls": urls}
        for urls in ([None, "", "x", "x"], [], None, [None])
    ]
    records += [
        {"listing_id": listing_id, "asset_urls": ["kept", "y"]}
        for listing_id in [None, "", "B", *["hot"] * 60]
    ]
    paths = [
        ("A", _image_path("A", "kept")),
        ("A", None),
        ("gone", _image_path("A", "x")),
        ("hot", _image_path("hot", "y")),
    ]
    paths += [("B", _image_path("B", "kept"))] * 60
    registry = [
        {"listing_id": listing_id, "asset_no": n, "asset_path": path}
        for n, (listing_id, path) in enumerate(paths)
    ]
    missing_assets = [
        ("A", "x", 2, 3, 2),
        ("A", "", 1, 3, 1),
        ("", "kept", 1, 8, 0),
        ("", "y", 1, 8, 1),
        ("B", "y", 1, 9, 1),
    ]
    missing_assets += [("hot", "kept", 60, 10, 0)]
    registered_assets = [
        ("A", "kept", 1, 1, 1),
        ("B", "kept", 1, 9, 0),
        ("hot", "y", 60, 10, 1),
    ]
    cases = [
        (records, registry, missing_assets),
        (records, [], missing_assets + registered_assets),
        ([], registry, []),
    ]
    for case_index, (records, registry, expected) in enumerate(cases):
        folder = write_tables(
            tmp_path / str(case_index), listing_records=records, listing_asset=registry
        )
        with settings(spark):
            queue_df = asset_download_queue(spark, folder)
            assert_rows(
                queue_df,
                expected,
                "listing_id",
                "asset_url",
                "sightings",
                "record_id",
                "asset_pos",
            )
