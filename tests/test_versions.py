"""Tests that compare change detection with a sequential reference on generated records and check its query plan."""

import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from recordflow.functions.times import timestamp_literal
from recordflow.operators.rejects import accepted
from recordflow.operators.versions import build_new_versions, to_stored_types
from recordflow.schemas import ARRIVAL_ORDER
from recordflow.sources.tables import read_table
from tests.support import SUNDAY, assert_rows, write_tables

OBSERVATION_STRATEGY = st.fixed_dictionaries(
    {
        "listing_id": st.sampled_from(["a", "b", "", None]),
        "title": st.sampled_from([None, "", "Plot"]),
        "price": st.sampled_from([1, 2, None]),
        "rooms_bed": st.sampled_from([None, 2, 40000]),
        "living_area": st.sampled_from(["10", "10.00001", "10.00005", "10.0001", None]),
    }
)


def compute_expected_versions(records: list[dict]) -> list[tuple]:
    latest_by_listing, versions = {}, []
    for record_id, record in enumerate(records, 1):
        if (
            record["listing_id"] is None
            or record["price"] is None
            or record["rooms_bed"] == 40000
        ):
            continue
        area = record["living_area"] and Decimal(record["living_area"])
        version_no, stored_record = latest_by_listing.get(
            record["listing_id"], (0, None)
        )
        if record | {"living_area": area} != stored_record:
            rounded_area = area and area.quantize(Decimal("0.0001"), ROUND_HALF_UP)
            latest_by_listing[record["listing_id"]] = version_no + 1, record | {
                "living_area": rounded_area
            }
            versions.append((record["listing_id"], version_no + 1, record_id))
    return versions


def read_valid_records(spark, data_dir: str):
    return accepted(to_stored_types(read_table(spark, data_dir, "listing_records")))


@settings(max_examples=5, deadline=None, derandomize=True, phases=[Phase.generate])
@given(
    sightings=st.lists(OBSERVATION_STRATEGY, min_size=80, max_size=160),
    cut=st.integers(0, 160),
)
def test_two_batches_match_sequential_processing(
    spark, tmp_path_factory, sightings, cut
):
    data_dir = write_tables(
        tmp_path_factory.mktemp("sightings"), listing_records=sightings
    )
    records_df = read_valid_records(spark, data_dir)
    history_df = read_table(spark, data_dir, "listing_version")
    first_df = build_new_versions(
        records_df.filter(f"record_id <= {cut}"),
        ARRIVAL_ORDER,
        history_df,
        timestamp_literal(SUNDAY),
    )
    second_df = build_new_versions(
        records_df.filter(f"record_id > {cut}"),
        ARRIVAL_ORDER,
        first_df,
        timestamp_literal(SUNDAY),
    )
    assert_rows(
        first_df.unionByName(second_df),
        compute_expected_versions(sightings),
        "listing_id",
        "version_no",
        "record_id",
    )


def test_versioning_shuffles_once_and_prunes_unused_columns(spark, sample_dir):
    history_df = read_table(spark, sample_dir, "listing_version")
    new_versions_df = build_new_versions(
        read_valid_records(spark, sample_dir),
        ARRIVAL_ORDER,
        history_df,
        timestamp_literal(SUNDAY),
    )
    after_shuffle, before_shuffle = (
        new_versions_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Exchange")
    )
    assert after_shuffle.count("Sort [") == 1
    assert not re.search(r"asset_urls|region_code|struct\(", before_shuffle)
