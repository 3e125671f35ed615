"""Jobs that publish tables derived from the history: current listings, the catalog and the compacted history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    col,
    count,
    count_if,
    expr,
    min_by,
    struct,
    when,
)

from recordflow.operators.ordered import last_per_key, lag_row, running_sum
from recordflow.operators.skew import salted_join
from recordflow.operators.versions import latest_version, same_as, version_order
from recordflow.schemas import DIMENSIONS, POINT_COLUMNS, STORED_TABLES, TRACKED_COLUMNS
from recordflow.sources.tables import open_store, read_table

_LISTING_VALUES = ["title", "price", "currency", "detail_url", *POINT_COLUMNS]


def upsert_listings(current: DataFrame, records: DataFrame) -> DataFrame:
    """Return each listing's existing row or its latest record with a price, whichever was observed later."""
    priced_records = records.filter(
        "listing_id IS NOT NULL AND price IS NOT NULL"
    ).withColumnRenamed("observed_at", "seen_at")
    values = struct(*_LISTING_VALUES, "seen_at")
    latest_records = last_per_key(
        priced_records, ["listing_id"], ["seen_at", "record_id"]
    ).select("listing_id", values.alias("new"))
    action = (
        when(col("old").isNull(), "inserted")
        .when(
            expr(
                "new IS NOT NULL AND (old.seen_at IS NULL OR old.seen_at < new.seen_at)"
            ),
            "updated",
        )
        .otherwise("kept")
    )
    return (
        current.select("listing_id", values.alias("old"))
        .join(latest_records, "listing_id", "full")
        .withColumn("action", action)
        .withColumn("merged", expr("IF(action = 'kept', old, new)"))
        .select("listing_id", "action", "merged.*")
    )


def current_listings_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the latest records into ``current_listings``. Late-arriving records never overwrite newer ones.

    The table is initialized from each listing's latest version. ``action`` holds the merge outcome for each row.
    """
    store = open_store(spark, data_dir, out_dir)
    if "current_listings" not in store:
        latest = latest_version(read_table(spark, data_dir, "listing_version"))
        store.publish(
            "current_listings",
            latest.selectExpr("listing_id", *_LISTING_VALUES, "created_at AS seen_at"),
        )
    merged = upsert_listings(
        store.read("current_listings"), read_table(spark, data_dir, "listing_records")
    )
    return store.publish("current_listings", merged)


def current_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish ``catalog``, partitioned by region: each listing's latest values, area names, image count and cover."""
    history = read_table(spark, data_dir, "listing_version")
    galleries = (
        read_table(spark, data_dir, "listing_asset")
        .filter("asset_path IS NOT NULL")
        .groupBy("listing_id", "asset_path")
        .agg(F.min("asset_no").alias("asset_no"))
        .groupBy("listing_id")
        .agg(
            count("*").alias("images"),
            min_by("asset_path", "asset_no").alias("cover_path"),
        )
    )
    catalog = (
        latest_version(history)
        .join(galleries, "listing_id", "left")
        .fillna(0, "images")
    )
    for dimension in DIMENSIONS:
        catalog = salted_join(
            catalog,
            read_table(spark, data_dir, dimension),
            STORED_TABLES[dimension].key,
            like=history,
        )
    listing_columns = ["listing_id", "version_no", "title", "price", "currency"]
    area_columns = [
        "region_code",
        "region_name",
        "district_name",
        "locality_name",
        "postal_code",
    ]
    # Partition values lose leading zeros and empty strings on read, so partition by a copy of region_code.
    catalog = catalog.select(
        *listing_columns,
        *area_columns,
        "images",
        "cover_path",
        col("region_code").alias("region")
    )
    # Rebalance to write few files per region while splitting the skewed capital region across several tasks.
    published = open_store(spark, data_dir, out_dir).publish(
        "catalog", catalog.hint("rebalance", "region"), "region"
    )
    return published.drop("region")


def history_compaction(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compact the history by dropping versions that changed no tracked column and renumbering the rest from 1.

    Returns each retained version with the range of original version numbers that it replaces.
    """
    store = open_store(spark, data_dir, out_dir, "listing_version")
    history = store.read("listing_version")
    order = version_order(history)
    flagged = order.scan(history, before=lag_row(*TRACKED_COLUMNS)).withColumn(
        "kept", ~same_as("before", TRACKED_COLUMNS)
    )
    compacted = (
        order.scan(flagged, new_no=running_sum(col("kept")))
        .groupBy("listing_id", "new_no")
        .agg(
            any_value(when(col("kept"), struct(*history.columns)), True).alias("row"),
            F.max("version_no").alias("last_old_no"),
            count_if(~col("kept")).cast("int").alias("dropped"),
        )
        .select("row.*", "new_no", "last_old_no", "dropped")
        .withColumnRenamed("version_no", "old_version_no")
        .withColumnRenamed("new_no", "version_no")
    )
    published = store.publish("listing_version", compacted)
    return published.select(
        "listing_id",
        "version_no",
        "old_version_no",
        "last_old_no",
        "dropped",
        "created_at",
    )
