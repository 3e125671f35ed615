"""Change detection: collapse the observations of each listing into numbered versions."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, struct, when

from recordflow.functions.points import has_point
from recordflow.operators.ordered import (
    KeyedOrder,
    last_per_key,
    lag_row,
    running_max,
    running_sum,
)
from recordflow.operators.skew import salted_join, prefilter_by_batch_keys
from recordflow.schemas import (
    MAX_SEQUENCE_NUMBER,
    POINT_COLUMNS,
    ROOM_COLUMNS,
    TRACKED_COLUMNS,
    TRACKED_TYPES,
)
from recordflow.sources.workspace import materialize_if_needed

# Columns of a stored version that change detection requires.
STATE_COLUMNS = ["listing_id", "version_no", *TRACKED_COLUMNS]


def latest_version(history: DataFrame) -> DataFrame:
    """Return the row with the highest ``version_no`` for each listing."""
    return last_per_key(history, ["listing_id"], ["version_no"])


def version_order(history: DataFrame) -> KeyedOrder:
    return KeyedOrder(history, ["listing_id"], ["version_no"])


def same_as(struct_col: str, columns: Sequence[str]) -> Column:
    """Check that ``struct_col`` is not null and matches the row on ``columns``, using null-safe equality."""
    return expr(
        " AND ".join(
            [
                f"{struct_col} IS NOT NULL",
                *(f"{name} <=> {struct_col}.{name}" for name in columns),
            ]
        )
    )


def to_stored_types(records: DataFrame) -> DataFrame:
    """Downcast typed records to the stored types, adding ``area_rounded`` and ``reject_reason``."""
    cast_cols = {
        name: col(name).try_cast(TRACKED_TYPES[name])
        for name in [*ROOM_COLUMNS, "living_area"]
    }
    is_out_of_range = reduce(
        or_,
        (col(name).isNotNull() & value.isNull() for name, value in cast_cols.items()),
    )
    reject_reason = (
        when(col("listing_id").isNull(), "null_key")
        .when(col("price").isNull(), "price_missing")
        .when(is_out_of_range, "out_of_range")
    )
    return records.withColumns(
        {
            **cast_cols,
            "lng": when(has_point(), col("lng")),
            "lat": when(has_point(), col("lat")),
            "area_rounded": ~cast_cols["living_area"].eqNullSafe(col("living_area")),
            "reject_reason": reject_reason,
        }
    )


def _detect_changes(
    df: DataFrame, ordering: KeyedOrder, order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate each listing's rows on ``order_by`` and add the ``opens`` (starts a version) and ``is_first`` flags.

    A row starts a version if it differs from the previous row, so A, B, A yields three versions. A living
    area that had to be rounded differs from any stored value, so it always starts a new version.
    """
    starts_version = col("area_rounded") | ~same_as("_before", TRACKED_COLUMNS)
    return (
        ordering.scan(
            ordering.thinned(df), _before=lag_row(*TRACKED_COLUMNS, *order_by)
        )
        .filter(~same_as("_before", order_by))
        .withColumns({"opens": starts_version, "is_first": col("_before").isNull()})
        .drop("_before")
    )


def number_versions(records: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Assign each distinct record a one-based ``version_no``, with ``opens`` marking the first record of a version.

    ``records`` must have the stored types and an ``area_rounded`` column.
    """
    ordering = KeyedOrder(records, ["listing_id"], order_by)
    numbered = ordering.scan(
        _detect_changes(records, ordering, order_by),
        version_no=running_sum(col("opens")),
    )
    return numbered.selectExpr(
        *records.columns, "int(version_no) AS version_no", "opens"
    )


def build_new_versions(
    records: DataFrame,
    order_by: Sequence[str],
    latest_versions: DataFrame,
    created_at: Column,
) -> DataFrame:
    """Build the history rows to append for valid records, including their ``order_by`` columns and ``new_listing``.

    ``latest_versions`` holds each listing's latest stored version. It is unioned with the records instead
    of joined, and sorts first because its ``order_by`` columns are null. Deduplication, change detection
    and numbering then share a single shuffle.
    """
    record_cols = [
        "listing_id",
        *TRACKED_COLUMNS,
        "detail_url",
        *POINT_COLUMNS,
        *order_by,
    ]
    stored = prefilter_by_batch_keys(records, latest_versions, "listing_id").selectExpr(
        "listing_id", *TRACKED_COLUMNS, "version_no AS _stored_no"
    )
    combined = records.selectExpr(*record_cols, "area_rounded").unionByName(
        stored, allowMissingColumns=True
    )
    sort_cols = [*order_by, "_stored_no"]
    ordering = KeyedOrder(combined, ["listing_id"], sort_cols)
    changes = _detect_changes(combined, ordering, sort_cols).filter(
        "_stored_no IS NOT NULL OR opens"
    )
    stored_version_no = col("_stored_no")
    return (
        ordering.scan(
            changes,
            _opened=running_sum(stored_version_no.isNull()),
            _base=running_max(stored_version_no),
        )
        .filter(
            f"_stored_no IS NULL AND coalesce(_base, 0) + _opened <= {MAX_SEQUENCE_NUMBER}"
        )
        .selectExpr(
            *record_cols,
            "int(coalesce(_base, 0) + _opened) AS version_no",
            "is_first AS new_listing",
        )
        .withColumn("created_at", created_at)
    )


def reject_version_overflow(
    records: DataFrame,
    order_by: Sequence[str],
    history: DataFrame,
    new_versions: DataFrame,
) -> DataFrame:
    """Set ``reject_reason`` on records that would start a version beyond the maximum version number.

    These are the records that follow their listing's last allowed version and differ from it.
    """
    at_limit = history.unionByName(new_versions, allowMissingColumns=True).filter(
        col("version_no") >= MAX_SEQUENCE_NUMBER
    )
    last_versions = last_per_key(
        at_limit, ["listing_id"], ["version_no", *order_by]
    ).select(
        "listing_id",
        struct(*TRACKED_COLUMNS).alias("_last"),
        struct(*order_by).alias("_last_position"),
    )
    exceeds_limit = (struct(*order_by) > col("_last_position")) & (
        col("area_rounded") | ~same_as("_last", TRACKED_COLUMNS)
    )
    return (
        salted_join(records, materialize_if_needed(last_versions), ["listing_id"])
        .withColumn(
            "reject_reason",
            coalesce("reject_reason", when(exceeds_limit, "version_limit")),
        )
        .drop("_last", "_last_position")
    )


def classify_changes(records: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``stored_version_no`` and ``status`` (NEW, CHANGED or UNCHANGED), comparing only against the stored history."""
    stored = latest_version(history).select(
        "listing_id", struct("version_no", *TRACKED_COLUMNS).alias("_stored")
    )
    # A missing price is unknown, so it does not count as matching a stored null.
    is_unchanged = col("price").isNotNull() & same_as("_stored", TRACKED_COLUMNS)
    status = (
        when(col("_stored").isNull(), "NEW")
        .when(is_unchanged, "UNCHANGED")
        .otherwise("CHANGED")
    )
    return (
        salted_join(records, stored, ["listing_id"])
        .withColumns({"stored_version_no": col("_stored.version_no"), "status": status})
        .drop("_stored")
    )
