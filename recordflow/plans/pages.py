"""Jobs that scan page snapshots and extract listing cards and image galleries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length, posexplode

from recordflow.operators.extraction import (
    CARD_FIELDS,
    ICON_FIELDS,
    extract_cards,
    extract_gallery_urls,
)
from recordflow.operators.ordered import KeyedOrder, place
from recordflow.sources.tables import in_page_range, read_documents, read_table


def page_range_scan(
    spark: SparkSession, data_dir: str, first_page: int = 1, end_page: int = 2
) -> DataFrame:
    """Return the snapshots with ``first_page <= page_no < end_page`` and their size in bytes.

    ``load_no`` numbers the snapshots of each page within a run, which identifies reloads.
    """
    pages = in_page_range(
        read_table(spark, data_dir, "search_pages"), first_page, end_page
    )
    snapshots = (
        pages.withColumn("html_bytes", octet_length("html").cast("bigint"))
        .drop("html")
        .distinct()
    )
    numbered = KeyedOrder(
        pages, ["run_id", "page_no"], ["observed_at", "snapshot_id"]
    ).scan(snapshots, load_no=place())
    return numbered.select(*snapshots.columns, col("load_no").cast("int"))


def card_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each card's text fields, link and coordinates. A field is null unless exactly one element matches."""
    pages = read_documents(spark, data_dir, "search_pages").select(
        "snapshot_id", "html"
    )
    return extract_cards(pages, list(CARD_FIELDS)).distinct()


def card_icon_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each card's room counts and living area as the raw text that follows each labelled icon."""
    pages = read_documents(spark, data_dir, "search_pages").select(
        "snapshot_id", "html"
    )
    return extract_cards(pages, list(ICON_FIELDS)).distinct()


def gallery_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per gallery image on each detail page, with its zero-based position in the gallery."""
    pages = read_documents(spark, data_dir, "detail_pages")
    images = pages.select(
        "*",
        posexplode(extract_gallery_urls(col("html"))).alias("asset_pos", "asset_url"),
    )
    return images.select(
        "detail_id", "asset_pos", "run_id", "url", "asset_url"
    ).distinct()
