"""Reports on listing images: gallery changes and stale or duplicate files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_union,
    col,
    count_distinct,
    explode,
    expr,
    posexplode,
    struct,
    transform,
    when,
)

from recordflow.functions.text import asset_path, escaped_address
from recordflow.operators.assets import with_asset_path
from recordflow.operators.ordered import KeyedOrder, last_per_key, lag_row
from recordflow.operators.skew import (
    repartition_unless_skewed,
    salted_join,
    with_group_totals,
)
from recordflow.sources.tables import read_table
from recordflow.sources.workspace import materialize_if_needed

_OBSERVATION_ORDER = ["observed_at", "record_id"]


def _read_gallery_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the listing records that have a listing ID and a gallery."""
    records = read_table(spark, data_dir, "listing_records").filter(
        "listing_id IS NOT NULL AND asset_urls IS NOT NULL"
    )
    return records.select("listing_id", *_OBSERVATION_ORDER, "asset_urls")


def gallery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per image 'added' or 'removed' between consecutive observations of a listing's gallery.

    Image changes do not create a version, so they are absent from the history. Reordering is ignored.
    """
    galleries = _read_gallery_records(spark, data_dir)
    diff_expr = """map(
        'added', array_except(asset_urls, before.asset_urls), 'removed', array_except(before.asset_urls, asset_urls)
    )"""
    order = KeyedOrder(galleries, ["listing_id"], _OBSERVATION_ORDER)
    return (
        order.scan(order.thinned(galleries), before=lag_row("asset_urls"))
        .filter("asset_urls != before.asset_urls")
        .selectExpr(
            "listing_id", *_OBSERVATION_ORDER, f"explode({diff_expr}) AS (change, urls)"
        )
        .select(
            "listing_id",
            *_OBSERVATION_ORDER,
            "change",
            explode("urls").alias("asset_url"),
        )
        .filter("asset_url IS NOT NULL")
    )


def stale_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return registered images missing from their listing's latest gallery, with that gallery's observation time.

    The registry is append-only, so these files are candidates for cold storage. Listings without a
    gallery in the feed are skipped. Images are matched on either the raw or the escaped URL.
    """
    url_variants = array_compact(
        array_union("asset_urls", transform("asset_urls", escaped_address))
    )
    paths = transform(url_variants, lambda url: asset_path(col("listing_id"), url))
    latest_galleries = last_per_key(
        _read_gallery_records(spark, data_dir), ["listing_id"], _OBSERVATION_ORDER
    ).select(
        "listing_id", paths.alias("paths"), col("observed_at").alias("gallery_seen_at")
    )
    return (
        salted_join(
            read_table(spark, data_dir, "listing_asset"),
            latest_galleries,
            ["listing_id"],
            "inner",
        )
        .filter(~array_contains("paths", col("asset_path")))
        .select("listing_id", "asset_no", "asset_path", "gallery_seen_at")
    )


def asset_path_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each registered image to the gallery URL that its path was derived from.

    ``path_form`` is 'raw' for the URL as listed, 'escaped' for its escaped form, and 'unknown' otherwise.
    ``first_no`` is the listing's first image from that URL. Downloads check only ``raw_path``, so
    an image stored only under its escaped path is flagged as ``fetched_again``.
    """
    galleries = repartition_unless_skewed(
        _read_gallery_records(spark, data_dir).select("listing_id", "asset_urls"),
        ["listing_id"],
    ).distinct()
    url = col("asset_url")
    listing_id = col("listing_id")
    path_lookup = (
        galleries.select(
            "listing_id", explode(array_compact("asset_urls")).alias("asset_url")
        )
        .distinct()
        .select(
            "*",
            posexplode(array_distinct(array(url, escaped_address(url)))).alias(
                "form", "spelling"
            ),
        )
        .groupBy(
            "listing_id", asset_path(listing_id, col("spelling")).alias("asset_path")
        )
        .agg(F.min(struct("form", "asset_url")).alias("source"))
    )
    asset_sources = salted_join(
        read_table(spark, data_dir, "listing_asset"),
        path_lookup,
        ["listing_id", "asset_path"],
    )
    asset_sources = asset_sources.select(
        "listing_id", "asset_no", "source.*"
    ).withColumn("image", struct(listing_id, url))
    images = with_group_totals(
        materialize_if_needed(asset_sources),
        "image",
        first_no=F.min("asset_no"),
        plainest=F.min("form"),
    )
    return images.select(
        "listing_id",
        "asset_no",
        expr(
            "CASE form WHEN 0 THEN 'raw' WHEN 1 THEN 'escaped' ELSE 'unknown' END AS path_form"
        ),
        "asset_url",
        asset_path(listing_id, url).alias("raw_path"),
        when(url.isNotNull(), col("first_no")).alias("first_no"),
        col("plainest").eqNullSafe(1).alias("fetched_again"),
    )


def duplicate_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return images saved as multiple ``files`` because paths derive from the listing and URL, not the content.

    ``keeper_path`` is the image's lexicographically smallest path; the others could be replaced with links to it.
    """
    fetches = read_table(spark, data_dir, "asset_fetches")
    saved_images = with_asset_path(
        fetches.filter("fetched_ok AND listing_id IS NOT NULL AND checksum IS NOT NULL")
    )
    return (
        saved_images.groupBy("checksum")
        .agg(
            count_distinct("asset_path").alias("files"),
            count_distinct("listing_id").alias("listings"),
            F.min("asset_path").alias("keeper_path"),
        )
        .filter("files > 1")
    )
