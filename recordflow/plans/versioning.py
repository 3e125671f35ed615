"""Jobs that apply the record feed to the version history."""

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    when,
    xxhash64,
)

from recordflow.functions.times import timestamp_literal, week_start
from recordflow.operators import versions
from recordflow.operators.rejects import accepted, rejected
from recordflow.operators.skew import salted_join
from recordflow.plans.heads import read_latest_versions
from recordflow.plans.schedule import DEFAULT_RUN_TIME, first_run_after_week
from recordflow.schemas import ARRIVAL_ORDER, POINT_COLUMNS, TRACKED_COLUMNS
from recordflow.sources.store import Changes
from recordflow.sources.tables import input_signature, open_store, read_table
from recordflow.sources.workspace import materialize, run_concurrently

RECORD_COLUMNS = [
    *ARRIVAL_ORDER,
    "listing_id",
    *TRACKED_COLUMNS,
    "detail_url",
    *POINT_COLUMNS,
]
VERSION_COLUMNS = ["listing_id", "version_no", "record_id", *TRACKED_COLUMNS]


def record_rejects(
    records: DataFrame, history: DataFrame, added_versions: DataFrame
) -> DataFrame:
    """Return the records that could not be stored or whose version number would overflow."""
    validated = versions.reject_version_overflow(
        records, ARRIVAL_ORDER, history, added_versions
    )
    return rejected(validated, "versions", "record_id", "listing_id").distinct()


def version_append(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Append a version, in arrival order, for each record that is new or differs from its listing's latest version.

    Records that cannot be stored go to ``record_rejects``. Returns the added versions with their
    source records. A run is identified by its ``run_time``; reruns are idempotent, and
    rerunning with a changed feed raises ``InputChangedError``.
    """
    store = open_store(spark, data_dir, out_dir, "listing_version")

    def append_versions() -> Changes:
        records = versions.to_stored_types(
            read_table(spark, data_dir, "listing_records").select(RECORD_COLUMNS)
        )
        new_versions = versions.build_new_versions(
            accepted(records),
            ARRIVAL_ORDER,
            read_latest_versions(store),
            timestamp_literal(run_time),
        )
        written = store.write("listing_version", new_versions)
        rejects = record_rejects(
            records, store.read("listing_version"), written.read(spark)
        )
        return Changes(append={"listing_version": written, "record_rejects": rejects})

    step = f"append-versions/{run_time.isoformat()}/"
    store.once(
        step, append_versions, input_signature(spark, data_dir, "listing_records")
    )
    return store.written_by(step, "listing_version").select(
        *VERSION_COLUMNS, "detail_url", *POINT_COLUMNS, "created_at"
    )


def weekly_ingest_replay(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    before: date | None = None,
) -> DataFrame:
    """Backfill the weekly schedule by applying records in weekly batches, based on when they were received.

    Each week is committed before the next one reads the history. Records are applied only once: if a replayed
    week has gained records, only the new ones are applied. Weeks starting on or after ``before`` are excluded.
    Returns each week's record count, the number of versions added and the resulting history size.
    """
    store = open_store(spark, data_dir, out_dir, "listing_version")
    feed = read_table(spark, data_dir, "listing_records").select(
        *RECORD_COLUMNS, week_start(col("received_at")).alias("week_start")
    )
    if before is not None:
        feed = feed.filter(col("week_start") < before)
    # The digest detects changes to a week's set of record IDs.
    weekly_aggs = count("*").alias("records"), bit_xor(xxhash64("record_id")).alias(
        "digest"
    )
    records, weekly_stats = run_concurrently(
        spark,
        lambda: materialize(versions.to_stored_types(feed), "week_start"),
        lambda: materialize(
            feed.select("week_start", "record_id")
            .distinct()
            .groupBy("week_start")
            .agg(*weekly_aggs)
        ),
    )
    run_time = first_run_after_week(week_start(col("received_at")))

    def replay_week(week: date) -> Changes:
        batch = records.filter(col("week_start") == week)
        if any(step.startswith(f"replay-week/{week}/") for step in store.steps):
            processed_ids = (
                store.read("replayed_records")
                .filter(col("week_start") == week)
                .select("record_id")
            )
            batch = salted_join(
                batch, processed_ids.distinct(), ["record_id"], "left_anti"
            )
        new_versions = versions.build_new_versions(
            accepted(batch), ARRIVAL_ORDER, read_latest_versions(store), run_time
        )
        return Changes(
            append={
                "listing_version": new_versions,
                "replayed_records": batch.select("week_start", "record_id"),
            }
        )

    week_digests = sorted(weekly_stats.select("week_start", "digest").collect())
    weekly_stats = weekly_stats.drop("digest")
    for week, digest in week_digests:
        store.once(f"replay-week/{week}/{digest}", partial(replay_week, week))
    count_columns = ["first_versions", "later_versions"]
    if not week_digests:
        return weekly_stats.withColumns(
            dict.fromkeys([*count_columns, "stored_rows"], lit(0).cast("bigint"))
        )

    history = store.read("listing_version")
    added_versions = store.written_by("replay-week/", "listing_version")
    if store.last_change("replayed_records") > store.last_change("replay_rejects"):
        store.commit(
            "replay-rejects",
            Changes(
                replace={
                    "replay_rejects": record_rejects(records, history, added_versions)
                }
            ),
        )
    version_counts = added_versions.groupBy(
        week_start(col("received_at")).alias("week_start")
    ).agg(
        count_if("new_listing").alias("first_versions"),
        count_if(~col("new_listing")).alias("later_versions"),
    )
    later_weeks_window = Window.orderBy(desc("week_start")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    rows_added_later = coalesce(
        F.sum(col("first_versions") + col("later_versions")).over(later_weeks_window),
        lit(0),
    )
    return (
        weekly_stats.join(version_counts, "week_start", "left")
        .fillna(0, count_columns)
        .withColumn("stored_rows", history.agg(count("*")).scalar() - rows_added_later)
    )


def record_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each record as NEW, CHANGED or UNCHANGED against the stored history. Dry run; writes nothing."""
    records = read_table(spark, data_dir, "listing_records").select(
        "record_id", "listing_id", *TRACKED_COLUMNS
    )
    history = read_table(spark, data_dir, "listing_version")
    classified = versions.classify_changes(
        records.filter(col("listing_id").isNotNull()), history
    )
    return classified.select(
        "record_id", "listing_id", "stored_version_no", "status"
    ).distinct()


def version_rebuild(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build ``rebuilt_history`` from the record feed alone, ordered by observation time rather than arrival time.

    This corrects for late-arriving records. Each version includes its observation count and first and last seen times.
    """
    records = accepted(
        versions.to_stored_types(read_table(spark, data_dir, "listing_records"))
    )
    versioned_records = versions.number_versions(
        records, ["observed_at", "page_no", "card_pos", "record_id"]
    )
    history = versioned_records.groupBy(
        "listing_id", "version_no", *TRACKED_COLUMNS
    ).agg(
        F.max(when(col("opens"), col("record_id"))).alias("record_id"),
        count("*").alias("sightings"),
        F.min("observed_at").alias("first_seen"),
        F.max("observed_at").alias("last_seen"),
    )
    history = history.select(*VERSION_COLUMNS, "sightings", "first_seen", "last_seen")
    return open_store(spark, data_dir, out_dir).publish("rebuilt_history", history)
