"""Parse raw listing card fields into typed records, with a reject reason for invalid cards."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from recordflow.functions import numbers
from recordflow.functions.points import coordinate, has_point
from recordflow.operators.columns import with_columns_evaluated_once
from recordflow.schemas import POINT_COLUMNS, ROOM_COLUMNS, TRACKED_TYPES

# Reject reasons that exclude a card from all downstream steps. Other reasons only prevent a new version.
FATAL_REASONS = ["bad_number", "bad_int", "price_missing"]

_RAW_COLUMNS = [
    "price_text",
    "price_present",
    "living_area_text",
    "lng_text",
    "lat_text",
    *(f"{r}_text" for r in ROOM_COLUMNS),
]


def normalize_cards(cards: DataFrame) -> DataFrame:
    """Replace the raw text columns with values of the stored types, and add ``reject_reason`` and ``reject_fatal``.

    No rows are dropped. The reason is the first failed validation, or null. ``area_rounded`` is true
    when the living area had more decimal places than are stored.
    """
    price_digits = col("_price_digits")
    area_digits = col("_area_digits")
    digit_cols = {
        "_price_digits": numbers.clean_numeric_text(col("price_text")),
        "_area_digits": numbers.clean_numeric_text(col("living_area_text")),
    }
    typed_cols = {
        "price": numbers.to_bigint(price_digits),
        **{
            room: col(f"{room}_text").try_cast(TRACKED_TYPES[room])
            for room in ROOM_COLUMNS
        },
        "living_area": numbers.to_decimal(area_digits, TRACKED_TYPES["living_area"]),
        **{axis: coordinate(col(f"{axis}_text")) for axis in POINT_COLUMNS},
    }
    typed_df = with_columns_evaluated_once(cards.withColumns(digit_cols), typed_cols)
    has_invalid_int = reduce(
        or_, (~numbers.is_integer(col(f"{room}_text")) for room in ROOM_COLUMNS)
    )
    is_out_of_range = reduce(
        or_,
        (
            col(f"{name}_text").isNotNull() & col(name).isNull()
            for name in ["price", "living_area", *ROOM_COLUMNS]
        ),
    )
    reject_reason = (
        when(col("price_present") & ~numbers.is_number(price_digits), "bad_number")
        .when(has_invalid_int, "bad_int")
        .when(area_digits.isNotNull() & ~numbers.is_number(area_digits), "bad_number")
        .when(col("listing_id").isNull(), "null_key")
        .when(~col("price_present"), "price_missing")
        .when(is_out_of_range, "out_of_range")
        .when(
            col("lng_text").isNotNull() & col("lat_text").isNotNull() & ~has_point(),
            "bad_point",
        )
    )
    derived_cols = {
        "currency": numbers.currency_code(col("price_text")),
        "area_rounded": numbers.exceeds_decimals(area_digits, 4),
        **{axis: when(has_point(), col(axis)) for axis in POINT_COLUMNS},
        "reject_fatal": col("reject_reason").isin(FATAL_REASONS).eqNullSafe(True),
    }
    return (
        with_columns_evaluated_once(typed_df, {"reject_reason": reject_reason})
        .withColumns(derived_cols)
        .drop(*digit_cols, *_RAW_COLUMNS)
    )


def drop_fatal_rejects(cards: DataFrame) -> DataFrame:
    """Return the normalized cards without a fatal reject reason, for geocoding and gallery processing."""
    return cards.filter(~col("reject_fatal"))
