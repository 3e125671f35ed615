"""Maintain ``listing_head``, which holds each listing's latest version, the only state that change detection needs."""

from pyspark.sql import DataFrame

from recordflow.operators.versions import STATE_COLUMNS, latest_version
from recordflow.schemas import STORED_TABLES
from recordflow.sources.keyed import KeyedTable
from recordflow.sources.store import Changes, Store, Written
from recordflow.sources.workspace import is_large, materialize

_HISTORY_TABLE = "listing_version"


def get_latest_version_table(store: Store) -> KeyedTable:
    """Incrementally refresh ``listing_head`` with the versions appended since its last update, and return it.

    Overwriting the history triggers a full refresh, unless it was only compacted or backfilled with area codes.
    """
    latest_table = KeyedTable(store, "listing_head", ["listing_id"])
    last_refresh = store.last_change(latest_table.name)
    if store.last_change(_HISTORY_TABLE) > last_refresh:
        if appended := store.appended_after(
            last_refresh, _HISTORY_TABLE, STATE_COLUMNS
        ):
            changes = latest_table.updated(
                materialize(
                    latest_version(appended.read(store.spark).select(STATE_COLUMNS))
                )
            )
        else:
            changes = Changes(
                replace={
                    latest_table.name: latest_version(
                        store.read(_HISTORY_TABLE).select(STATE_COLUMNS)
                    )
                }
            )
        store.commit("update-heads", changes)
    elif latest_table.name not in store:
        schema_ddl = ", ".join(
            f"{name} {STORED_TABLES[_HISTORY_TABLE].columns[name]}"
            for name in STATE_COLUMNS
        )
        store.commit(
            "update-heads",
            Changes(replace={latest_table.name: Written([], schema_ddl)}),
        )
    return latest_table


def read_latest_versions(store: Store) -> DataFrame:
    """Return each listing's latest version, using ``listing_head`` to avoid a full scan when the history is large."""
    history = store.read(_HISTORY_TABLE)
    return (
        get_latest_version_table(store).read()
        if is_large(history)
        else latest_version(history.select(STATE_COLUMNS))
    )
