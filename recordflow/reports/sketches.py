"""Approximate reports built on small, mergeable sketches, for queries that would otherwise shuffle an entire feed."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    percentile_approx,
    xxhash64,
)

from recordflow.functions.times import week_start
from recordflow.operators import membership
from recordflow.operators.assets import with_asset_path
from recordflow.reports.prices import SEGMENT
from recordflow.sources.store import Changes, Store
from recordflow.sources.tables import open_store, read_deduplicated, read_table

# A HyperLogLog sketch with 2^14 registers takes at most 16 KB and has a standard error of 0.8%.
_REGISTER_BITS = 14
_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
# With this many counters, the frequent-items sketch has an error below 0.05% of the total count.
_MAX_TRACKED_URLS = 6000
_FREQUENT_SHARE = 0.0015
_IMAGE_KEY = ["listing_id", "asset_path"]
_FILTER_STEP = "summarize-registry"


def approx_listing_reach(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate weekly and cumulative distinct counts of crawled listings per property type.

    Saves one sketch per week and property type to ``reach_sketches``, for ``estimate_distinct_listings`` to merge.
    """
    weekly_sketches = (
        read_table(spark, data_dir, "listing_records")
        .filter("listing_id IS NOT NULL")
        .groupBy(week_start(col("observed_at")).alias("week_start"), "property_type")
        .agg(hll_sketch_agg(xxhash64("listing_id"), _REGISTER_BITS).alias("sketch"))
    )
    cumulative_window = Window.partitionBy("property_type").orderBy("week_start")
    return (
        open_store(spark, data_dir, out_dir)
        .publish("reach_sketches", weekly_sketches)
        .select(
            "week_start",
            "property_type",
            hll_sketch_estimate("sketch").alias("listings"),
            hll_sketch_estimate(hll_union_agg("sketch").over(cumulative_window)).alias(
                "listings_to_date"
            ),
        )
    )


def estimate_distinct_listings(
    store: Store, first_week: date, last_week: date
) -> DataFrame:
    """Estimate distinct listings per property type over a range of weeks, using only the saved sketches."""
    return (
        store.read("reach_sketches")
        .filter(col("week_start").between(first_week, last_week))
        .groupBy("property_type")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("listings"))
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 10th, 50th, 90th and 99th price percentiles per market segment across all observations."""
    quantiles = percentile_approx(
        "price", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        read_deduplicated(spark, data_dir, "listing_records", *SEGMENT, "price")
        .filter("price > 0")
        .groupBy(*SEGMENT)
        .agg(
            count("*").alias("sightings"),
            *(quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)),
        )
    )


def approx_frequent_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent image URLs in the feed, such as logos, with their estimated ``mentions``.

    Every URL with at least 0.2% of all mentions is reported, and none with less than 0.1%.
    """
    asset_urls = read_table(spark, data_dir, "listing_records").select(
        explode("asset_urls").alias("asset_url")
    )
    top_k_expr = (
        f"approx_top_k(asset_url, {int(2 / _FREQUENT_SHARE)}, {_MAX_TRACKED_URLS})"
    )
    return (
        asset_urls.filter("asset_url IS NOT NULL")
        .selectExpr(f"{top_k_expr} AS top", "count(*) AS total")
        .select(inline("top").alias("asset_url", "mentions"), "total")
        .filter(col("mentions") >= col("total") * _FREQUENT_SHARE)
    )


def summarize_registry(store: Store, registry: DataFrame) -> None:
    """Save ``registry_filter``, a Bloom filter of the registered images that uses about three bytes per image."""
    num_words = membership.bloom_word_count(registry.count())
    bloom_filter = membership.build_bloom_filter(
        registry.filter("asset_path IS NOT NULL"), _IMAGE_KEY, num_words
    )
    store.commit(
        _FILTER_STEP,
        Changes(replace={"registry_filter": bloom_filter}, facts={"words": num_words}),
    )


def maybe_stored(store: Store, images: DataFrame) -> DataFrame:
    """Add ``maybe_stored`` using only the saved Bloom filter, with no false negatives and under 1% false positives."""
    num_words = store.steps[_FILTER_STEP]["words"]
    return membership.probe_bloom_filter(
        images, _IMAGE_KEY, store.read("registry_filter"), num_words, "maybe_stored"
    )


def approx_known_assets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the registry's Bloom filter, then flag each requested image as definitely new or probably stored."""
    store = open_store(spark, data_dir, out_dir)
    summarize_registry(store, read_table(spark, data_dir, "listing_asset"))
    fetches = read_table(spark, data_dir, "asset_fetches").filter(
        "listing_id IS NOT NULL"
    )
    return maybe_stored(
        store, with_asset_path(fetches.select("listing_id", "asset_url").distinct())
    )
