"""Extract listing cards from raw result pages and image galleries from detail pages.

Pages are parsed before any shuffle and deduplicated afterwards: parsing an occasional
duplicate is far cheaper than shuffling all the HTML.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, posexplode, size, when

from recordflow.functions.markup import (
    Node,
    Selector,
    select_from_containers,
    select_from_page,
)
from recordflow.functions.text import normalize_whitespace
from recordflow.operators.ordered import last_per_key
from recordflow.sources.workspace import limit_arrow_batch_size

# Site-specific selectors: the class names, attributes and icon labels that locate each field.
CARD_CLASS = "gallery-item-container"
CARD_FIELDS = {
    "deal_type": Selector(Node("div", "card-trans-type")),
    "title": Selector(Node("div", "gallery-title"), Node("a"), attribute="title"),
    "property_type": Selector(Node("div", "gallery-transtype"), Node("span")),
    "price_text": Selector(Node("span", "gallery-price-main"), Node("a")),
    "detail_url": Selector(
        Node("span", "gallery-price-main"), Node("a"), attribute="href"
    ),
    "lat_text": Selector(Node("i", "", ("data-lat", "data-lng")), attribute="data-lat"),
    "lng_text": Selector(Node("i", "", ("data-lat", "data-lng")), attribute="data-lng"),
}
ICON_LABELS = {
    "rooms_total_text": "Total Rooms",
    "rooms_bed_text": "Bedrooms",
    "rooms_bath_text": "Bathrooms",
    "living_area_text": "Living SqM",
}
ICON_FIELDS = {
    field: Selector(
        Node("div", "gallery-icons"),
        Node("img", label, ("data-original-title",)),
        sibling=Node("span", "gallery-attr-item-value"),
    )
    for field, label in ICON_LABELS.items()
}
GALLERY_IMAGE = Selector(
    Node("div", "sp-image-container"), Node("img"), attribute="data-medium"
)

ALL_FIELDS = CARD_FIELDS | ICON_FIELDS


def _single_match(field: str) -> Column:
    """Return the field's value if exactly one element matched, else null. An ambiguous match could be a wrong price."""
    matches = col(f"card.{field}")
    value = when(size(matches) == 1, matches[0])
    return (
        value if ALL_FIELDS[field].attribute else normalize_whitespace(value)
    ).alias(field)


def extract_cards(
    pages: DataFrame, fields: Sequence[str] = tuple(ALL_FIELDS)
) -> DataFrame:
    """Return one row per card with the page columns (except ``html``), ``card_pos``, ``listing_id`` and ``fields``.

    Requesting ``price_text`` also adds ``price_present``. Duplicate pages produce duplicate cards.
    """
    limit_arrow_batch_size(pages.sparkSession)
    page_cols = [column for column in pages.columns if column != "html"]
    cards = select_from_containers(
        col("html"), CARD_CLASS, {field: ALL_FIELDS[field] for field in fields}
    )
    field_cols = []
    for field in fields:
        field_cols.append(_single_match(field))
        if field == "price_text":
            field_cols.append(
                size("card.price_text").eqNullSafe(1).alias("price_present")
            )
    return pages.select(*page_cols, posexplode(cards).alias("card_pos", "card")).select(
        *page_cols, "card_pos", col("card.id").alias("listing_id"), *field_cols
    )


def card_count(html: Column) -> Column:
    return size(select_from_containers(html, CARD_CLASS, {}))


def extract_gallery_urls(html: Column) -> Column:
    """Return a detail page's image URLs in gallery order, with null for any image that has no URL."""
    return select_from_page(html, GALLERY_IMAGE)


def latest_galleries(detail_pages: DataFrame) -> DataFrame:
    """Return ``asset_urls`` from the latest fetch of each ``detail_url`` per ``run_id``."""
    limit_arrow_batch_size(detail_pages.sparkSession)
    galleries = detail_pages.select(
        "detail_id",
        "run_id",
        col("url").alias("detail_url"),
        extract_gallery_urls(col("html")).alias("asset_urls"),
    )
    return last_per_key(galleries, ["run_id", "detail_url"], ["detail_id"]).drop(
        "detail_id"
    )
