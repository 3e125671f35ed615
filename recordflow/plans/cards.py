"""Jobs that parse raw listing cards into typed records and quarantine the invalid ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from recordflow.functions import numbers
from recordflow.functions.points import coordinate, has_point, point_text
from recordflow.operators.cards import normalize_cards
from recordflow.operators.rejects import accepted, rejected
from recordflow.schemas import POINT_COLUMNS, TRACKED_COLUMNS
from recordflow.sources.store import Changes
from recordflow.sources.tables import open_store, read_deduplicated, read_table
from recordflow.sources.workspace import materialize_if_needed


def price_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each card's price as an integer, with its currency under both the legacy and the strict rule.

    ``status`` is 'ok', 'bad_number' or 'out_of_range'.
    """
    cards = read_deduplicated(
        spark, data_dir, "listing_cards", "price_text", "price_present"
    ).filter("price_present")
    price_text = col("price_text")
    numeric_text = numbers.clean_numeric_text(price_text)
    price = numbers.to_bigint(numeric_text)
    status = (
        when(~numbers.is_number(numeric_text), "bad_number")
        .when(price.isNull(), "out_of_range")
        .otherwise("ok")
    )
    return cards.select(
        "card_id",
        status.alias("status"),
        price.alias("price"),
        numbers.currency_code(price_text).alias("currency"),
        numbers.strict_currency_code(price_text).alias("strict_currency"),
    )


def card_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the point of each card that has both coordinates, as text and, if valid, as numeric coordinates."""
    cards = read_deduplicated(spark, data_dir, "listing_cards", "lng_text", "lat_text")
    points = cards.filter("lng_text IS NOT NULL AND lat_text IS NOT NULL").select(
        "card_id",
        point_text(col("lng_text"), col("lat_text")).alias("point_text"),
        *(coordinate(col(f"{axis}_text")).alias(axis) for axis in POINT_COLUMNS),
    )
    is_valid = has_point()
    return points.select(
        "card_id",
        "point_text",
        is_valid.alias("valid"),
        *(when(is_valid, col(axis)).alias(axis) for axis in POINT_COLUMNS),
    )


def _rejected_cards(cards: DataFrame) -> DataFrame:
    return rejected(cards, "normalize", "card_id", "listing_id", "page_no", "card_pos")


def card_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the invalid cards to ``rejected_cards`` and return them.

    A fatal error drops the record entirely; a non-fatal error only excludes it from versioning.
    """
    rejects = _rejected_cards(
        normalize_cards(read_table(spark, data_dir, "listing_cards"))
    ).distinct()
    return (
        open_store(spark, data_dir, out_dir)
        .publish("rejected_cards", rejects)
        .drop("stage")
    )


def card_normalize(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every card to either ``typed_cards`` or ``rejected_cards``, and return the typed ones."""
    raw_cards = read_table(spark, data_dir, "listing_cards").drop(
        "run_id", "observed_at", "asset_urls"
    )
    cards = materialize_if_needed(normalize_cards(raw_cards.distinct()))
    typed_cards = accepted(cards).select(
        "card_id",
        "listing_id",
        *TRACKED_COLUMNS,
        "area_rounded",
        "detail_url",
        *POINT_COLUMNS,
    )
    store = open_store(spark, data_dir, out_dir)
    store.commit(
        "normalize-cards",
        Changes(
            replace={
                "typed_cards": typed_cards,
                "rejected_cards": _rejected_cards(cards),
            }
        ),
    )
    return store.read("typed_cards")
