"""Streaming crawl metrics: observations per district, sessions per job, and image download latency.

Each query maintains a table that later batches update, so late-arriving rows are always included.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_and,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    floor,
    lit,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from recordflow.functions.times import (
    interval,
    micros_between,
    period_number,
    week_start,
)
from recordflow.operators.ordered import KeyedOrder, preceding_max, running_sum
from recordflow.operators.runs import passed_all_stages
from recordflow.operators.skew import salted_join
from recordflow.operators.spatial import LocalityMap
from recordflow.plans.schedule import LATE_AFTER
from recordflow.schemas import ARRIVAL_ORDER, POINT_COLUMNS
from recordflow.sources.keyed import KeyedTable
from recordflow.sources.store import Changes, Store
from recordflow.sources.tables import open_store, read_table
from recordflow.sources.workspace import is_large, materialize, materialize_if_needed
from recordflow.streaming.batches import commit_batches
from recordflow.streaming.replay import DEFAULT_BATCHES, replay
from recordflow.streaming.state import deduplicate_across_batches

SESSION_GAP = timedelta(minutes=30)
DOWNLOAD_WINDOW = timedelta(minutes=10)

_ACTIVITY_QUERY = "stream-area-activity"
_SESSIONS_QUERY = "stream-crawl-sessions"
_MATCHES_QUERY = "stream-download-match"
_SESSION_AGGREGATES = {
    "session_start": F.min,
    "session_end": F.max,
    "records": F.sum,
    "items_ok": F.sum,
    "last_page": F.max,
}
_OBSERVATION_COLUMNS = [
    "record_id",
    "run_id",
    "listing_id",
    "observed_at",
    "asset_urls",
]
_DOWNLOAD_COLUMNS = ["fetch_id", "run_id", "listing_id", "fetched_at", "asset_url"]


def _union_with_stored(store: Store, table: str, df: DataFrame) -> DataFrame:
    return (
        df.unionByName(store.read(table), allowMissingColumns=True)
        if table in store
        else df
    )


def _get_time_bounds(timestamps: DataFrame, margin: timedelta) -> list[Column]:
    """Return the min and max timestamps, widened by ``margin``, as literals for Parquet predicate pushdown."""
    bounds = F.min("time") - interval(margin), F.max("time") + interval(margin)
    bounds_row = (
        timestamps.toDF("time").agg(*(bound.cast("string") for bound in bounds)).first()
    )
    return [lit(bound).cast("timestamp_ntz") for bound in bounds_row]


def follow_area_activity(
    store: Store, localities: LocalityMap, records: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain ``area_activity``: observation counts per week and district, with null codes for unmatched points."""

    def aggregate_weekly(df: DataFrame, *keys: str) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("sightings", "late_sightings"))
        return df.groupBy("week_start", *keys).agg(
            *sums, F.max("last_seen").alias("last_seen")
        )

    def build_changes(batch_df: DataFrame) -> Changes:
        new_records, dedup_changes = deduplicate_across_batches(
            store, "placed_records", batch_df
        )
        observations = new_records.distinct().select(
            *POINT_COLUMNS,
            week_start(col("observed_at")).alias("week_start"),
            lit(1).alias("sightings"),
            (col("received_at") - col("observed_at") > interval(LATE_AFTER))
            .cast("int")
            .alias("late_sightings"),
            col("observed_at").alias("last_seen"),
        )
        point_totals = materialize(aggregate_weekly(observations, *POINT_COLUMNS))
        geocoded_totals = point_totals.join(
            localities.locate(point_totals), POINT_COLUMNS, "left"
        )
        activity = aggregate_weekly(
            _union_with_stored(store, "area_activity", geocoded_totals),
            "region_code",
            "district_code",
        )
        return dedup_changes | Changes(replace={"area_activity": activity})

    stream_df = records.select(*ARRIVAL_ORDER, "observed_at", *POINT_COLUMNS)
    return commit_batches(stream_df, store, _ACTIVITY_QUERY, build_changes, every)


def stream_area_activity(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Replay the records as a stream and return the weekly observation counts per district."""
    store = open_store(spark, data_dir, out_dir)
    localities = LocalityMap.of(
        read_table(spark, data_dir, "locality_dim")
    ).materialized()
    start_query = partial(follow_area_activity, store, localities)
    replay(
        data_dir,
        store,
        _ACTIVITY_QUERY,
        {"listing_records": ["observed_at", *POINT_COLUMNS]},
        start_query,
        batches,
    )
    return store.read("area_activity")


def _merge_sessions(intervals: DataFrame) -> DataFrame:
    """Sessionize each job's intervals. Return new or changed sessions; ``absorb`` lists the starts of those replaced."""
    order = KeyedOrder(intervals, ["job_name"], ["session_start", "stored"])
    is_new_session = coalesce(
        col("session_start") - col("reached") > interval(SESSION_GAP), lit(True)
    )
    sessionized = order.scan(
        order.scan(intervals, reached=preceding_max(col("session_end"))),
        number=running_sum(is_new_session),
    )
    return (
        sessionized.groupBy("job_name", "number")
        .agg(
            *(
                agg_func(name).alias(name)
                for name, agg_func in _SESSION_AGGREGATES.items()
            ),
            collect_list(when(col("stored"), col("session_start"))).alias("absorb"),
            bool_and("stored").alias("stored"),
        )
        .filter("NOT stored")
        .drop("number", "stored")
    )


def follow_crawl_sessions(
    store: Store, records: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain ``crawl_sessions``: each job's periods of activity with no gap longer than ``SESSION_GAP``.

    Sessions are never finalized, since a late record may merge two of them. Each batch reads the
    sessions within its time range and replaces only those that it extends.
    """
    sessions_table = KeyedTable(store, "crawl_sessions", ["job_name", "session_start"])

    def build_changes(batch_df: DataFrame) -> Changes:
        new_records, dedup_changes = deduplicate_across_batches(
            store, "sessioned_records", batch_df
        )
        # Records in one SESSION_GAP time bucket share a session, so pre-aggregate to one interval per job and bucket.
        buckets = new_records.distinct().groupBy(
            "job_name", period_number(col("session_start"), SESSION_GAP)
        )
        intervals = buckets.agg(
            *(
                agg_func(name).alias(name)
                for name, agg_func in _SESSION_AGGREGATES.items()
            )
        )
        intervals = materialize_if_needed(
            intervals.selectExpr("job_name", *_SESSION_AGGREGATES, "false AS stored")
        )
        if sessions_table.name in store:
            stored_sessions = sessions_table.read()
            if is_large(stored_sessions):
                timestamps = intervals.select(
                    explode(array("session_start", "session_end"))
                )
                lower_bound, upper_bound = _get_time_bounds(timestamps, SESSION_GAP)
                stored_sessions = stored_sessions.filter(
                    (col("session_end") >= lower_bound)
                    & (col("session_start") <= upper_bound)
                )
            intervals = intervals.unionByName(
                stored_sessions.withColumn("stored", lit(True))
            )
        changed_sessions = materialize(_merge_sessions(intervals))
        replaced_keys = changed_sessions.select(
            "job_name", explode("absorb").alias("session_start")
        )
        return dedup_changes | sessions_table.updated(
            changed_sessions.drop("absorb"), replaced_keys
        )

    stream_df = records.select(
        *ARRIVAL_ORDER,
        "job_name",
        col("observed_at").alias("session_start"),
        col("observed_at").alias("session_end"),
        lit(1).alias("records"),
        passed_all_stages().cast("int").alias("items_ok"),
        col("page_no").alias("last_page"),
    )
    return commit_batches(stream_df, store, _SESSIONS_QUERY, build_changes, every)


def stream_crawl_sessions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Replay the records as a stream and return each job's sessions with their counters."""
    store = open_store(spark, data_dir, out_dir)
    feeds = {
        "listing_records": ["job_name", "observed_at", "page_no", "price", "asset_urls"]
    }
    replay(
        data_dir,
        store,
        _SESSIONS_QUERY,
        feeds,
        partial(follow_crawl_sessions, store),
        batches,
    )
    return store.read("crawl_sessions")


def _deduplicate_rows(df: DataFrame) -> DataFrame:
    """Deduplicate rows. ``arrived`` is true only if the row did not appear in an earlier batch."""
    key_columns = [column for column in df.columns if column != "arrived"]
    return df.groupBy(*key_columns).agg(
        bool_and(col("arrived").isNotNull()).alias("arrived")
    )


def _find_new_matches(observations: DataFrame, downloads: DataFrame) -> DataFrame:
    """Return observation-download matches where at least one side is new in this batch, as flagged by ``arrived``."""
    join_keys = ["listing_id", "run_id", "period"]
    period = period_number(col("fetched_at"), DOWNLOAD_WINDOW)
    bucketed_downloads = _deduplicate_rows(downloads).withColumn(
        "period", explode(array(period - 1, period))
    )
    bucketed_observations = observations.withColumn(
        "period", period_number(col("observed_at"), DOWNLOAD_WINDOW)
    )
    # Most observations have no download, so filter them out with a semi join before exploding asset_urls.
    candidates = _deduplicate_rows(
        salted_join(
            bucketed_observations,
            bucketed_downloads.select(*join_keys).distinct(),
            join_keys,
            "left_semi",
        )
    )
    delay_us = micros_between(col("observed_at"), col("fetched_at"))
    return (
        candidates.withColumn("asset_url", explode(array_distinct("asset_urls")))
        .join(
            bucketed_downloads.withColumnRenamed("arrived", "fetch_arrived"),
            [*join_keys, "asset_url"],
        )
        .filter(
            expr("arrived OR fetch_arrived")
            & delay_us.between(0, DOWNLOAD_WINDOW // timedelta(microseconds=1))
        )
        .select(
            "record_id",
            "fetch_id",
            "listing_id",
            "asset_url",
            floor(delay_us / 1000).alias("delay_ms"),
        )
    )


def follow_download_matches(
    store: Store, records: DataFrame, fetches: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append to ``download_matches`` each download completed within ``DOWNLOAD_WINDOW`` after its URL was observed.

    Either side may arrive arbitrarily late, so a watermarked join would lose matches. Both sides
    are persisted as tables instead, and each batch reads only the relevant time range.
    """

    def build_changes(batch_df: DataFrame) -> Changes:
        join_inputs = {
            "match_sightings": batch_df.filter("record_id IS NOT NULL").select(
                _OBSERVATION_COLUMNS
            ),
            "match_downloads": batch_df.filter("fetch_id IS NOT NULL").select(
                _DOWNLOAD_COLUMNS
            ),
        }
        staged_changes = store.write_all(Changes(append=join_inputs))
        new_rows_by_table = {
            table: part.read(store.spark)
            for table, part in staged_changes.append.items()
        }
        all_observations, all_downloads = (
            _union_with_stored(store, table, df.withColumn("arrived", lit(True)))
            for table, df in new_rows_by_table.items()
        )
        if "download_matches" in store and (
            is_large(all_observations) or is_large(all_downloads)
        ):
            new_observations, new_downloads = new_rows_by_table.values()
            timestamps = new_observations.select("observed_at").union(
                new_downloads.select("fetched_at")
            )
            bounds = _get_time_bounds(timestamps, DOWNLOAD_WINDOW)
            all_observations = all_observations.filter(
                col("observed_at").between(*bounds)
            )
            all_downloads = all_downloads.filter(col("fetched_at").between(*bounds))
        return staged_changes | Changes(
            append={
                "download_matches": _find_new_matches(all_observations, all_downloads)
            }
        )

    observations = records.filter(
        "listing_id IS NOT NULL AND size(asset_urls) > 0"
    ).select(_OBSERVATION_COLUMNS)
    downloads = fetches.filter(
        "fetched_ok AND listing_id IS NOT NULL AND fetched_at IS NOT NULL"
    ).select(_DOWNLOAD_COLUMNS)
    stream_df = observations.unionByName(downloads, allowMissingColumns=True)
    return commit_batches(stream_df, store, _MATCHES_QUERY, build_changes, every)


def stream_download_match(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Replay observations and downloads as two streams and return their matches with the download latency."""
    store = open_store(spark, data_dir, out_dir)
    feeds = {
        "listing_records": _OBSERVATION_COLUMNS,
        "asset_fetches": [*_DOWNLOAD_COLUMNS, "fetched_ok"],
    }
    replay(
        data_dir,
        store,
        _MATCHES_QUERY,
        feeds,
        partial(follow_download_matches, store),
        batches,
    )
    return store.read("download_matches")
