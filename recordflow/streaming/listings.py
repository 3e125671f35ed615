"""Streaming change detection for listings: new versions and price drops."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from recordflow.functions.times import timestamp_literal, utc_now
from recordflow.operators import versions
from recordflow.operators.ordered import KeyedOrder, preceding_max, lead_row, lag_row
from recordflow.operators.rejects import accepted
from recordflow.operators.skew import prefilter_by_batch_keys
from recordflow.plans.heads import get_latest_version_table
from recordflow.plans.versioning import RECORD_COLUMNS, VERSION_COLUMNS, record_rejects
from recordflow.schemas import ARRIVAL_ORDER
from recordflow.sources.keyed import KeyedTable
from recordflow.sources.store import Changes, Store
from recordflow.sources.tables import open_store
from recordflow.sources.workspace import materialize, materialize_if_needed
from recordflow.streaming.batches import commit_batches
from recordflow.streaming.replay import DEFAULT_BATCHES, replay
from recordflow.streaming.state import deduplicate_across_batches

DROP_PERCENT = 5

_VERSIONS_QUERY = "stream-versions"
_PRICE_DROPS_QUERY = "stream-price-drops"
_QUOTE_COLUMNS = ["listing_id", "observed_at", "deal_type", "currency", "price"]


def follow_versions(
    store: Store, records: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append a version for every incoming record that changes its listing.

    Records are compared with ``listing_head``, which has one row per listing, rather than with the full history.
    """
    state_table = get_latest_version_table(store)

    def build_changes(batch_df: DataFrame) -> Changes:
        new_records, dedup_changes = deduplicate_across_batches(
            store, "versioned_records", batch_df
        )
        typed_records = versions.to_stored_types(new_records)
        latest_versions = state_table.read()
        new_versions = versions.build_new_versions(
            accepted(typed_records),
            ARRIVAL_ORDER,
            latest_versions,
            timestamp_literal(utc_now()),
        )
        staged_versions = store.write("listing_version", new_versions)
        added_versions = staged_versions.read(store.spark)
        changes = Changes(
            append={
                "listing_version": staged_versions,
                "record_rejects": record_rejects(
                    typed_records, latest_versions, added_versions
                ),
            }
        )
        return (
            changes
            | dedup_changes
            | state_table.updated(
                materialize_if_needed(
                    versions.latest_version(
                        added_versions.select(versions.STATE_COLUMNS)
                    )
                )
            )
        )

    return commit_batches(
        records.select(RECORD_COLUMNS), store, _VERSIONS_QUERY, build_changes, every
    )


def stream_versions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Replay the records as a stream, starting from an empty history, and return the emitted versions."""
    store = open_store(spark, data_dir, out_dir)
    replay(
        data_dir,
        store,
        _VERSIONS_QUERY,
        {"listing_records": RECORD_COLUMNS},
        partial(follow_versions, store),
        batches,
    )
    return store.written_by(_VERSIONS_QUERY, "listing_version").select(VERSION_COLUMNS)


def _drop_late_quotes(quotes: DataFrame) -> DataFrame:
    """Drop duplicate and out-of-order quotes per listing, then add the previous quote (``before``) and ``is_last``."""
    order = KeyedOrder(quotes, ["listing_id"], [*ARRIVAL_ORDER, "observed_at"])
    in_order_quotes = order.scan(
        order.thinned(quotes), seen_until=preceding_max(col("observed_at"))
    ).filter("seen_until IS NULL OR observed_at > seen_until")
    with_lag_lead = order.scan(
        in_order_quotes,
        before=lag_row("deal_type", "currency", "price"),
        after=lead_row("record_id"),
    )
    return with_lag_lead.select(
        *quotes.columns, "before", col("after").isNull().alias("is_last")
    )


def follow_price_drops(
    store: Store, records: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append to ``price_alerts`` whenever a listing's price drops by at least ``DROP_PERCENT`` percent.

    Duplicate and out-of-order observations are ignored. ``last_quote`` holds the latest quote per listing.
    """
    state_table = KeyedTable(store, "last_quote", ["listing_id"])

    def build_changes(batch_df: DataFrame) -> Changes:
        if state_table.name in store:
            # Stored quotes get null arrival columns, so they sort before the batch's rows.
            batch_df = batch_df.unionByName(
                prefilter_by_batch_keys(batch_df, state_table.read(), "listing_id"),
                allowMissingColumns=True,
            )
        new_price, old_price = (
            col(name).cast("decimal(19,0)") for name in ("price", "before.price")
        )
        is_price_drop = versions.same_as("before", ["deal_type", "currency"]) & (
            new_price * 100 <= old_price * (100 - DROP_PERCENT)
        )
        new_quotes = (
            _drop_late_quotes(batch_df)
            .filter("record_id IS NOT NULL")
            .withColumn("dropped", is_price_drop)
        )
        quotes = materialize(new_quotes.filter("dropped OR is_last"))
        alerts = quotes.filter("dropped").selectExpr(
            "record_id",
            "listing_id",
            "observed_at",
            "currency",
            "before.price AS old_price",
            "price AS new_price",
        )
        return Changes(append={"price_alerts": alerts}) | state_table.updated(
            quotes.filter("is_last").select(_QUOTE_COLUMNS)
        )

    priced_records = records.filter(
        "listing_id IS NOT NULL AND currency IS NOT NULL AND price > 0"
    )
    return commit_batches(
        priced_records.select(*ARRIVAL_ORDER, *_QUOTE_COLUMNS),
        store,
        _PRICE_DROPS_QUERY,
        build_changes,
        every,
    )


def stream_price_drops(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Replay the records as a stream and return the resulting price-drop alerts."""
    store = open_store(spark, data_dir, out_dir)
    replay(
        data_dir,
        store,
        _PRICE_DROPS_QUERY,
        {"listing_records": _QUOTE_COLUMNS},
        partial(follow_price_drops, store),
        batches,
    )
    return store.read("price_alerts")
