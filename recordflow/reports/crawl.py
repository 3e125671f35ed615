"""Crawl health reports: page coverage, field fill rates, stage counts, failed downloads and run anomalies."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
    median,
    sequence,
)

from recordflow.functions.points import has_point
from recordflow.functions.times import interval, week_start
from recordflow.operators.areas import decode_responses
from recordflow.operators.cards import normalize_cards
from recordflow.operators.extraction import ALL_FIELDS, card_count, extract_cards
from recordflow.operators.ordered import KeyedOrder, place, lag_row, running_sum
from recordflow.operators.runs import FINISHED
from recordflow.operators.skew import (
    repartition_unless_skewed,
    salted_join,
    with_group_totals,
)
from recordflow.plans.schedule import LATE_AFTER
from recordflow.schemas import POINT_COLUMNS
from recordflow.sources.tables import read_documents, read_table
from recordflow.sources.workspace import materialize_if_needed

# The gap after which a weekly job is overdue, and the number of successful runs in its median item count baseline.
OVERDUE_AFTER = timedelta(days=8)
BASELINE_RUN_COUNT = 8


def page_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pages in each run, from page 1, that were skipped, were retried or never returned a card."""
    snapshots = read_documents(spark, data_dir, "search_pages").filter("page_no >= 1")
    pages = (
        snapshots.withColumn("cards", card_count(col("html")))
        .groupBy("run_id", "page_no")
        .agg(
            expr("min(snapshot_id) < max(snapshot_id) AS retried"),
            expr("max(cards) = 0 AS empty"),
        )
    )
    return (
        KeyedOrder(snapshots, ["run_id"], ["page_no"])
        .scan(pages, place=place())
        .groupBy("run_id")
        .agg(
            F.max("page_no").alias("last_page"),
            count("*").alias("pages"),
            expr("max(page_no) - count(*) AS missing_pages"),
            expr("int(min(IF(page_no > place, place, NULL))) AS first_missing"),
            count_if("retried").alias("retried_pages"),
            count_if("empty").alias("empty_pages"),
        )
    )


def extraction_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fill rate of each card field per run.

    ``alarm`` flags a rate below half of the field's overall rate, which suggests a site layout change.
    """
    fields = [field for field in ALL_FIELDS if field != "detail_url"]
    pages = read_documents(spark, data_dir, "search_pages").select(
        "run_id", "snapshot_id", "html"
    )
    run_counts = (
        extract_cards(pages, fields)
        .selectExpr(
            "run_id",
            "snapshot_id",
            "card_pos",
            *(f"{field} IS NOT NULL AS {field}" for field in fields),
        )
        .distinct()
        .groupBy("run_id")
        .agg(
            count("*").alias("cards"),
            *(count_if(field).alias(field) for field in fields),
        )
    )
    field_counts = materialize_if_needed(
        run_counts.unpivot(["run_id", "cards"], fields, "field_name", "filled")
    )
    return with_group_totals(
        field_counts, "field_name", all_cards=F.sum("cards"), all_filled=F.sum("filled")
    ).selectExpr(
        "run_id",
        "field_name",
        "cards",
        "filled",
        "filled / cards AS fill_rate",
        "all_filled / all_cards AS overall_rate",
        "CAST(2 * filled AS decimal(19)) * all_cards < CAST(all_filled AS decimal(19)) * cards AS alarm",
    )


def stage_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records per run that qualify for each stage: versioning, detail page, gallery, geocoder and areas."""
    stage_conditions = {
        "to_versioning": expr("listing_id IS NOT NULL AND price IS NOT NULL"),
        "to_detail": expr("detail_url IS NOT NULL"),
        "with_gallery": expr(
            "detail_url IS NOT NULL AND array_max(asset_urls) IS NOT NULL"
        ),
        "to_geocoder": has_point(),
    }
    records = read_table(spark, data_dir, "listing_records")
    flagged_records = (
        records.withColumns(stage_conditions)
        .select("record_id", "run_id", *POINT_COLUMNS, *stage_conditions)
        .distinct()
    )
    responses = decode_responses(read_table(spark, data_dir, "geocode_responses"))
    geocode_status = responses.groupBy(*POINT_COLUMNS).agg(
        bool_or("usable").alias("with_area")
    )
    return (
        salted_join(flagged_records, geocode_status, POINT_COLUMNS, like=records)
        .groupBy("run_id")
        .agg(
            count("*").alias("records"),
            *(
                count_if(stage).alias(stage)
                for stage in [*stage_conditions, "with_area"]
            ),
        )
    )


def asset_failed_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return images with at least two download attempts and no success. Every run requests these again.

    ``works_elsewhere`` is true if the same URL was fetched successfully for another listing.
    """
    fetches = read_table(spark, data_dir, "asset_fetches")
    failed_downloads = (
        repartition_unless_skewed(
            fetches.filter("listing_id IS NOT NULL"), ["listing_id", "asset_url"]
        )
        .select(
            "fetch_id",
            "listing_id",
            "asset_url",
            "run_id",
            "requested_at",
            "fetched_ok",
        )
        .distinct()
        .groupBy("listing_id", "asset_url")
        .agg(
            count("*").alias("attempts"),
            count_distinct("run_id").alias("runs"),
            count_if(col("fetched_ok").isNull()).alias("unknown_outcomes"),
            F.min("requested_at").alias("first_tried"),
            F.max("requested_at").alias("last_tried"),
            count_if("fetched_ok").alias("successes"),
        )
        .filter("attempts >= 2 AND successes = 0")
        .drop("successes")
    )
    successful_urls = (
        fetches.filter("fetched_ok")
        .select("asset_url")
        .distinct()
        .withColumn("works_elsewhere", lit(True))
    )
    joined = salted_join(
        failed_downloads, successful_urls, ["asset_url"], like=fetches
    ).fillna(False, "works_elsewhere")
    return joined.select(*failed_downloads.columns, "works_elsewhere")


def run_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs that aborted, yielded under half the baseline items, overlapped the previous run or were overdue."""
    history = read_table(spark, data_dir, "run_history").withColumn(
        "aborted", ~col("finish_reason").eqNullSafe(FINISHED)
    )
    is_successful = ~col("aborted") & col("items_ok").isNotNull()
    runs = materialize_if_needed(
        KeyedOrder(history, ["job_name"], ["run_no"])
        .scan(
            history,
            before=lag_row("started_at", "finished_at"),
            good_runs=running_sum(is_successful),
        )
        .withColumn("good_before", col("good_runs") - is_successful.cast("int"))
    )
    # Rolling median: a successful run stays in the baseline until BASELINE_RUN_COUNT more succeed, bounding group size.
    baselines = (
        runs.filter(is_successful)
        .withColumn(
            "good_before",
            explode(sequence("good_runs", col("good_runs") + BASELINE_RUN_COUNT - 1)),
        )
        .groupBy("job_name", "good_before")
        .agg(median("items_ok").alias("usual_items"))
    )
    flags = {
        "low_yield": col("items_ok") < col("usual_items") / 2,
        "overlapped": col("started_at") < col("before.finished_at"),
        "overdue": col("started_at") - col("before.started_at")
        > interval(OVERDUE_AFTER),
    }
    return (
        salted_join(runs, baselines, ["job_name", "good_before"])
        .withColumns({name: flag.eqNullSafe(True) for name, flag in flags.items()})
        .select("job_name", "run_no", "usual_items", "aborted", *flags)
        .filter(" OR ".join(["aborted", *flags]))
    )


def reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize rejected cards by run and reason: count, share of the run's cards and an example card ID."""
    cards = normalize_cards(read_table(spark, data_dir, "listing_cards"))
    reason_counts = cards.groupBy("run_id", "reject_reason", "reject_fatal").agg(
        count_distinct("card_id").alias("cards"),
        F.min("card_id").alias("example_card_id"),
    )
    share = col("cards") / F.sum("cards").over(Window.partitionBy("run_id"))
    return reason_counts.withColumn("share", share).filter("reject_reason IS NOT NULL")


def delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate and late record counts and the maximum delivery delay per job and observation week.

    Use this to decide how long to wait before treating a week's metrics as final.
    """
    delay = col("received_at") - col("observed_at")
    return (
        read_table(spark, data_dir, "listing_records")
        .groupBy("record_id", "job_name", "observed_at", "received_at")
        .count()
        .groupBy("job_name", week_start(col("observed_at")).alias("week_start"))
        .agg(
            count("*").alias("records"),
            count_if(col("count") > 1).alias("repeated"),
            count_if(delay > interval(LATE_AFTER)).alias("late"),
            F.max(delay).cast("decimal(20,6)").cast("double").alias("longest_delay_s"),
        )
    )
