"""Asking price reports by area and time period. Currencies are never converted."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    expr,
    inline,
    lag,
    lead,
    lit,
    struct,
    when,
)

from recordflow.operators.areas import AREA_KEY, LEVELS, codes_not_null
from recordflow.operators.medians import median_by
from recordflow.operators.ordered import last_per_key
from recordflow.operators.skew import salted_join
from recordflow.operators.versions import latest_version, same_as
from recordflow.schemas import AREA_CODES
from recordflow.sources.tables import read_table
from recordflow.sources.workspace import materialize_if_needed

SEGMENT = ["deal_type", "property_type", "currency"]
FOR_SALE, FOR_RENT = "For Sale", "For Rent"


def unit_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest listing versions with a positive price and area, adding ``unit_price`` per square metre."""
    latest = latest_version(read_table(spark, data_dir, "listing_version")).filter(
        "price > 0 AND living_area > 0"
    )
    return latest.withColumn(
        "unit_price", col("price") / col("living_area").cast("double")
    )


def area_price_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate prices and unit prices per market segment at the locality, district, region and overall levels."""
    rollup_levels = [
        struct(
            lit(level).alias("area_level"),
            *(expr(f"IF({c in codes}, {c}, NULL) AS {c}") for c in AREA_CODES),
        )
        for level, codes in {"all": [], **LEVELS}.items()
    ]
    listings = unit_prices(spark, data_dir).filter(codes_not_null(AREA_CODES))
    price_stats = median_by(
        listings.select(inline(array(*rollup_levels)), *SEGMENT, "price", "unit_price"),
        [*AREA_KEY, *SEGMENT],
        "unit_price",
        min_price=(F.min, col("price")),
        max_price=(F.max, col("price")),
        unit_price_sum=(F.sum, col("unit_price")),
    )
    return price_stats.selectExpr(
        *AREA_KEY,
        *SEGMENT,
        "members AS listings",
        "min_price",
        "max_price",
        "unit_price_sum / members AS mean_unit_price",
        "median AS median_unit_price",
    )


def _build_monthly_snapshots(history: DataFrame) -> DataFrame:
    """Return the version in effect at month end for each listing and month, from the listing's first month onward.

    ``log_ratio`` is the log price ratio to the previous month, or null if the two prices are not comparable.
    """
    dated_versions = history.filter("created_at IS NOT NULL").withColumn(
        "month", expr("trunc(date(created_at), 'month')")
    )
    # With one row per listing and month, window partition size is bounded by the number of months.
    listing_window = Window.partitionBy("listing_id").orderBy("month")
    effective_versions = (
        last_per_key(dated_versions, ["listing_id", "month"], ["version_no"])
        .withColumn("highest", F.max("version_no").over(listing_window))
        .filter("version_no = highest")
    )
    last_month = dated_versions.agg(F.max("month")).scalar()
    validity_intervals = effective_versions.withColumns(
        {
            "before": lag(struct("deal_type", "currency", "price")).over(
                listing_window
            ),
            "until": add_months(lead("month").over(listing_window), -1),
        }
    ).filter("price > 0")
    is_comparable = same_as("before", ["deal_type", "currency"]) & (
        col("before.price") > 0
    )
    log_ratio = when(col("months_on") > 0, 0.0).when(
        is_comparable, expr("ln(price / before.price)")
    )
    return (
        validity_intervals.withColumn("until", coalesce("until", last_month))
        .withColumn(
            "months_on", expr("explode(sequence(0, int(months_between(until, month))))")
        )
        .withColumns(
            {
                "month_start": add_months("month", col("months_on")),
                "log_ratio": log_ratio,
            }
        )
    )


def monthly_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median asking prices per region, deal type and currency from month-end snapshots.

    ``price_ratio`` is the geometric mean of the month-over-month price ratios of the ``matched`` listings, those
    with a comparable price in the previous month. Unlike the median, it is unaffected by changes in the listing mix.
    """
    group_keys = ["month_start", "region_code", "deal_type", "currency"]
    monthly_stats = median_by(
        _build_monthly_snapshots(read_table(spark, data_dir, "listing_version")),
        group_keys,
        "price",
        matched=(F.sum, col("log_ratio").isNotNull().cast("int")),
        log_ratio_sum=(F.sum, col("log_ratio")),
    )
    return monthly_stats.selectExpr(
        *group_keys,
        "members AS listings",
        "median AS median_price",
        "matched",
        "exp(try_divide(log_ratio_sum, matched)) AS price_ratio",
    )


def price_outliers(
    spark: SparkSession, data_dir: str, factor: float = 3.0, min_peers: int = 5
) -> DataFrame:
    """Return listings whose price per square metre is more than ``factor`` times above or below the peer median.

    Peers share a region and market segment. This detects placeholder prices and missing or extra zeros.
    """
    peer_group = struct("region_code", *SEGMENT).alias("peer_group")
    listings = materialize_if_needed(
        unit_prices(spark, data_dir).select("listing_id", "unit_price", peer_group)
    )
    peer_stats = median_by(listings, ["peer_group"], "unit_price").filter(
        col("members") >= min_peers
    )
    unit_price = col("unit_price")
    median = col("median")
    direction = when(unit_price > median * factor, "high").when(
        unit_price < median / factor, "low"
    )
    return (
        salted_join(listings, peer_stats, ["peer_group"], "inner")
        .withColumn("direction", direction)
        .filter("direction IS NOT NULL")
        .selectExpr(
            "listing_id",
            "unit_price",
            "members AS peers",
            "median AS median_unit_price",
            "direction",
        )
    )


def rental_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gross yield (annual median rent / median sale price) per district, property type and currency.

    Both medians are per square metre, and rents are assumed to be monthly. Groups must have both rentals and sales.
    """
    market_keys = [*LEVELS["district"], "property_type", "currency"]
    listings = (
        unit_prices(spark, data_dir)
        .filter(col("deal_type").isin(FOR_RENT, FOR_SALE))
        .dropna(subset=market_keys)
    )

    def pivot_metric(deal_type: str, metric: str) -> Column:
        return F.max(when(col("deal_type") == deal_type, col(metric)))

    return (
        median_by(listings, [*market_keys, "deal_type"], "unit_price")
        .groupBy(*market_keys)
        .agg(
            pivot_metric(FOR_RENT, "members").alias("rentals"),
            pivot_metric(FOR_SALE, "members").alias("sales"),
            pivot_metric(FOR_RENT, "median").alias("unit_rent"),
            pivot_metric(FOR_SALE, "median").alias("unit_price"),
        )
        .filter("rentals > 0 AND sales > 0")
        .withColumn("gross_yield", 12 * col("unit_rent") / col("unit_price"))
    )
