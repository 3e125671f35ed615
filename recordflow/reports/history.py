"""Reports on the version history: current state, validity intervals and changes over time."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, max_by, struct, when

from recordflow.functions.points import distance_m, has_valid_coordinates
from recordflow.functions.times import timestamp_literal
from recordflow.operators.ordered import (
    KeyedOrder,
    lead_row,
    last_per_key,
    aggregate_over_key,
    place,
    lag_row,
    running_max,
    running_sum,
)
from recordflow.operators.versions import latest_version, same_as, version_order
from recordflow.schemas import AREA_CODES, ARRIVAL_ORDER, POINT_COLUMNS, TRACKED_COLUMNS
from recordflow.sources.tables import read_table

DEFAULT_AS_OF = datetime(2023, 10, 1)


def latest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's current state (its highest version) and its number of ``versions``."""
    return (
        read_table(spark, data_dir, "listing_version")
        .groupBy("listing_id")
        .agg(
            F.max("version_no").alias("version_no"),
            count("*").alias("versions"),
            max_by(struct(*TRACKED_COLUMNS, "created_at"), "version_no").alias(
                "latest"
            ),
        )
        .select("listing_id", "version_no", "versions", "latest.*")
    )


def version_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each version's validity interval, from ``valid_from`` (inclusive) to ``valid_to`` (exclusive).

    Intervals start at the running maximum timestamp, so null or out-of-order timestamps never cause overlaps.
    """
    history = read_table(spark, data_dir, "listing_version")
    intervals = version_order(history).scan(
        history, valid_from=running_max(col("created_at")), after=lead_row("created_at")
    )
    return intervals.selectExpr(
        "listing_id",
        "version_no",
        "valid_from",
        "IF(after IS NULL, NULL, greatest(valid_from, after.created_at)) AS valid_to",
        "after IS NULL AS is_current",
        "price",
        "currency",
    )


def version_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per tracked column that changed from the previous version, with values cast to strings."""
    history = read_table(spark, data_dir, "listing_version")
    field_structs = ", ".join(
        f"struct('{name}' AS field_name, string(before.{name}) AS old_value, string({name}) AS new_value)"
        for name in TRACKED_COLUMNS
    )
    return (
        version_order(history)
        .scan(history, before=lag_row("version_no", *TRACKED_COLUMNS))
        .filter("before IS NOT NULL")
        .selectExpr(
            "listing_id",
            "version_no",
            "before.version_no AS previous_no",
            f"inline(array({field_structs}))",
        )
        .filter("old_value IS DISTINCT FROM new_value")
        .select(
            "listing_id",
            "version_no",
            "field_name",
            "previous_no",
            "old_value",
            "new_value",
        )
    )


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each price change with its relative size and the number of days at the previous price.

    Versions without a positive price are skipped. A change of currency or deal type is not a price change.
    """
    term_columns = ["currency", "deal_type"]
    priced_versions = read_table(spark, data_dir, "listing_version").filter("price > 0")
    order = version_order(priced_versions)
    new_offers = order.scan(
        priced_versions, before=lag_row("price", *term_columns)
    ).filter(~same_as("before", ["price", *term_columns]))
    changes = order.scan(
        new_offers, old=lag_row("price", "created_at", *term_columns)
    ).filter(same_as("old", term_columns))
    return order.scan(
        changes, cuts=running_sum(col("price") < col("old.price"))
    ).selectExpr(
        "listing_id",
        "version_no",
        "currency",
        "old.price AS old_price",
        "price AS new_price",
        "(price - old.price) / old.price AS change_ratio",
        "datediff(date(created_at), date(old.created_at)) AS days_at_old_price",
        "int(cuts) AS cuts_so_far",
    )


def version_reverts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return versions that revert a listing to an earlier state, a sign of flapping pages or undone edits."""
    history = read_table(spark, data_dir, "listing_version").select(
        "listing_id", "version_no", *TRACKED_COLUMNS
    )
    ranked_versions = version_order(history).scan(history, place=place())
    state_order = KeyedOrder(history, ["listing_id", *TRACKED_COLUMNS], ["version_no"])
    return (
        state_order.scan(ranked_versions, alike=lag_row("version_no", "place"))
        .selectExpr(
            "listing_id",
            "version_no",
            "alike.version_no AS restores_no",
            "int(place - alike.place - 1) AS versions_between",
        )
        .filter("versions_between > 0")
    )


def untracked_drift(
    spark: SparkSession, data_dir: str, tolerance_m: float = 100.0
) -> DataFrame:
    """Return listings whose latest record has drifted from their latest version in location or detail URL.

    Neither change creates a version, so the history would silently keep the stale values.
    """
    untracked_fields = struct(
        when(has_valid_coordinates(), struct(*POINT_COLUMNS)).alias("point"),
        "detail_url",
    )
    current_versions = latest_version(read_table(spark, data_dir, "listing_version"))
    latest_records = last_per_key(
        read_table(spark, data_dir, "listing_records"), ["listing_id"], ARRIVAL_ORDER
    )
    return (
        current_versions.select(
            "listing_id", "version_no", untracked_fields.alias("stored")
        )
        .join(
            latest_records.select(
                "listing_id", "record_id", untracked_fields.alias("seen")
            ),
            "listing_id",
        )
        .select(
            "listing_id",
            "version_no",
            "record_id",
            distance_m(col("stored.point"), col("seen.point")).alias("moved_m"),
            expr("(stored.detail_url != seen.detail_url) IS TRUE").alias(
                "link_changed"
            ),
        )
        .filter(col("link_changed") | (col("moved_m") > tolerance_m))
    )


def asset_version_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each stored image to the listing version in effect when the image was stored.

    ``outdated`` is true if the listing has a higher version. Images and versions are unioned into
    one timeline per listing to avoid joining each image to every version.
    """
    version_columns = ["version_no", "price", "currency"]
    images = read_table(spark, data_dir, "listing_asset").select(
        "listing_id", "created_at", "asset_no"
    )
    history = read_table(spark, data_dir, "listing_version").select(
        "listing_id", "created_at", *version_columns
    )
    events = images.unionByName(history, allowMissingColumns=True)
    timestamped_version = when(
        expr("version_no IS NOT NULL AND created_at IS NOT NULL"),
        struct(*version_columns),
    )
    # A version has a null asset_no, so it sorts before images with the same timestamp.
    timeline = KeyedOrder(
        events, ["listing_id"], ["created_at", "asset_no", "version_no"]
    )
    return (
        timeline.scan(
            events,
            in_force=running_max(timestamped_version),
            highest=aggregate_over_key(F.max, col("version_no")),
        )
        .filter("asset_no IS NOT NULL")
        .selectExpr(
            "listing_id",
            "asset_no",
            "in_force.*",
            "highest > in_force.version_no AS outdated",
        )
    )


def listings_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return each listing's highest version as of ``moment``, ignoring versions with a null ``created_at``."""
    history_as_of = read_table(spark, data_dir, "listing_version").filter(
        col("created_at") <= timestamp_literal(moment)
    )
    return latest_version(history_as_of).select(
        "listing_id",
        "version_no",
        *TRACKED_COLUMNS,
        *POINT_COLUMNS,
        *AREA_CODES,
        "created_at",
    )
