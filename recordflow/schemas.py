"""Schemas and keys of the crawl feeds, the six stored tables and the tables supplied by offices."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

# Version and image numbers must fit in a signed 16-bit integer; rows that need a higher number are rejected.
MAX_SEQUENCE_NUMBER = 32767

# Change-tracked columns and their stored types. A change to any of them creates a new version.
TRACKED_TYPES = {
    "deal_type": "string",
    "title": "string",
    "property_type": "string",
    "price": "bigint",
    "currency": "string",
    "rooms_total": "smallint",
    "rooms_bed": "smallint",
    "rooms_bath": "smallint",
    "living_area": "decimal(12,4)",
}
TRACKED_COLUMNS = list(TRACKED_TYPES)
ROOM_COLUMNS = ["rooms_total", "rooms_bed", "rooms_bath"]
POINT_COLUMNS = ["lng", "lat"]
AREA_CODES = ["region_code", "district_code", "locality_code"]

# A multipolygon: each polygon is a list of rings (outer ring first), and each ring is a list of [lng, lat] positions.
BOUNDARY_TYPE = "array<array<array<array<double>>>>"


@dataclass(frozen=True)
class Table:
    """A table's schema and key.

    For a feed, ``key`` is the delivery ID, so rows that share it are duplicates, and ``order``
    lists the columns that define the processing order.
    """

    columns: dict[str, str]
    key: tuple[str, ...]
    order: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    def conform(self, df: DataFrame) -> DataFrame:
        """Cast ``df`` to this table's schema, filling missing columns with null and keeping extra columns last."""
        input_cols = df.columns
        return df.selectExpr(
            *(
                f"CAST({name if name in input_cols else 'NULL'} AS {dtype}) {name}"
                for name, dtype in self.columns.items()
            ),
            *(name for name in input_cols if name not in self.columns),
        )


FEEDS = {
    "search_pages": Table(
        {
            "snapshot_id": "bigint",
            "run_id": "bigint",
            "page_no": "int",
            "observed_at": "timestamp_ntz",
            "url": "string",
            "html": "string",
        },
        key=("snapshot_id",),
        order=("observed_at", "page_no", "snapshot_id"),
    ),
    "detail_pages": Table(
        {
            "detail_id": "bigint",
            "run_id": "bigint",
            "url": "string",
            "fetched_at": "timestamp_ntz",
            "html": "string",
        },
        key=("detail_id",),
        order=("detail_id",),
    ),
    "listing_cards": Table(
        {
            "card_id": "bigint",
            "run_id": "bigint",
            "listing_id": "string",
            "page_no": "int",
            "card_pos": "int",
            "observed_at": "timestamp_ntz",
            "deal_type": "string",
            "title": "string",
            "property_type": "string",
            "price_text": "string",
            "price_present": "boolean",
            "rooms_total_text": "string",
            "rooms_bed_text": "string",
            "rooms_bath_text": "string",
            "living_area_text": "string",
            "detail_url": "string",
            "lat_text": "string",
            "lng_text": "string",
            "asset_urls": "array<string>",
        },
        key=("card_id",),
        order=("observed_at", "page_no", "card_pos", "card_id"),
    ),
    "listing_records": Table(
        {
            "record_id": "bigint",
            "run_id": "bigint",
            "job_name": "string",
            "listing_id": "string",
            "page_no": "int",
            "card_pos": "int",
            "observed_at": "timestamp_ntz",
            "received_at": "timestamp_ntz",
            **(
                TRACKED_TYPES
                | dict.fromkeys(ROOM_COLUMNS, "int")
                | {"living_area": "decimal(18,6)"}
            ),
            "detail_url": "string",
            "lng": "double",
            "lat": "double",
            "asset_urls": "array<string>",
        },
        key=("record_id",),
        order=("received_at", "record_id"),
    ),
    "geocode_responses": Table(
        {
            "response_id": "bigint",
            "requested_at": "timestamp_ntz",
            "lng": "double",
            "lat": "double",
            "body": "string",
        },
        key=("response_id",),
        order=("response_id",),
    ),
    "asset_fetches": Table(
        {
            "fetch_id": "bigint",
            "run_id": "bigint",
            "listing_id": "string",
            "asset_pos": "int",
            "asset_url": "string",
            "requested_at": "timestamp_ntz",
            "fetched_at": "timestamp_ntz",
            "fetched_ok": "boolean",
            "checksum": "string",
        },
        key=("fetch_id",),
        order=("requested_at", "asset_pos", "fetch_id"),
    ),
    "image_responses": Table(
        {
            "download_id": "bigint",
            "asset_url": "string",
            "requested_at": "timestamp_ntz",
            "status": "int",
            "content_type": "string",
            "body": "binary",
        },
        key=("download_id",),
        order=("download_id",),
    ),
}

STORED_TABLES = {
    "listing_version": Table(
        {
            "listing_id": "string",
            "version_no": "int",
            **TRACKED_TYPES,
            "living_area_note": "string",
            "detail_url": "string",
            "lng": "double",
            "lat": "double",
            "created_at": "timestamp_ntz",
            **dict.fromkeys(AREA_CODES, "string"),
        },
        key=("listing_id", "version_no"),
    ),
    "listing_asset": Table(
        {
            "listing_id": "string",
            "asset_no": "int",
            "asset_path": "string",
            "created_at": "timestamp_ntz",
        },
        key=("listing_id", "asset_no"),
    ),
    "run_history": Table(
        {
            "job_name": "string",
            "run_no": "int",
            "items_ok": "int",
            "files_ok": "int",
            "finish_reason": "string",
            "started_at": "timestamp_ntz",
            "finished_at": "timestamp_ntz",
        },
        key=("job_name", "run_no"),
    ),
    "region_dim": Table(
        {"region_code": "string", "region_name": "string"}, key=("region_code",)
    ),
    "district_dim": Table(
        {"region_code": "string", "district_code": "string", "district_name": "string"},
        key=("region_code", "district_code"),
    ),
    "locality_dim": Table(
        {
            **dict.fromkeys(AREA_CODES, "string"),
            "locality_name": "string",
            "postal_code": "string",
            "boundary": BOUNDARY_TYPE,
        },
        key=tuple(AREA_CODES),
    ),
}

SUPPLIED_TABLES = {
    "new_listings": Table(
        {
            "listing_id": "string",
            "first_seen_at": "timestamp_ntz",
            **TRACKED_TYPES,
            "lng": "double",
            "lat": "double",
        },
        key=("listing_id",),
    ),
    "property_reviews": Table(
        {"listing_id": "string", "property_no": "bigint"}, key=("listing_id",)
    ),
}

TABLES = FEEDS | STORED_TABLES | SUPPLIED_TABLES
DIMENSIONS = ["region_dim", "district_dim", "locality_dim"]

ARRIVAL_ORDER = list(FEEDS["listing_records"].order)
FETCH_ORDER = list(FEEDS["asset_fetches"].order)
CARD_ORDER = [*FEEDS["search_pages"].order, "card_pos"]
