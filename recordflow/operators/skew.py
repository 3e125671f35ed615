"""Hot key detection and salted joins for skewed data.

A promoted listing, a town-centre pin or a logo can account for a third of a table. Adaptive query
execution splits a skewed partition only when both sides of a join come directly from a shuffle. That
is not the case when one side is aggregated by the join key, as most lookups here are. These helpers
detect hot keys from a small sample instead. The sample only affects partitioning, never the results.
"""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    rand,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from recordflow.sources.files import estimate_input_bytes
from recordflow.sources.workspace import (
    broadcast_if_small,
    is_large,
    choose_join_strategy,
    materialize_with_count,
)

logger = logging.getLogger(__name__)

# Row count at which a key is hot regardless of table size.
HOT_KEY_ROWS_SETTING = "spark.recordflow.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 2_000_000
# Below that count, a key is hot if it exceeds one core's share of the rows, assuming at least
# _MIN_CORES cores. Keys under _MIN_HOT_KEY_ROWS are too small to cause a straggler task.
_MIN_CORES = 8
_MIN_HOT_KEY_ROWS = 30_000
# Number of splits for a key right at the threshold; larger keys get more.
_MIN_SPLITS = 6
# Sample one in this many rows, or more if a hot key would otherwise get too few hits to be detected.
_ROWS_PER_SAMPLE = 2_000
_MIN_SAMPLE_HITS = 3
# Hot keys are inlined in the query plan, so only the largest are salted, up to this limit. Any remaining
# key holds under a ten-thousandth of the table and is joined unsalted.
MAX_HOT_KEYS = 10_000
# Cap on the total splits across all hot keys; the split size grows to stay within it.
MAX_SPLITS = 2 * MAX_HOT_KEYS
# Minimum table-to-batch size ratio for prefiltering the table.
_TABLE_TO_BATCH_RATIO = 20
# Maximum number of key hashes (eight bytes each) to broadcast when prefiltering a table.
_MAX_BROADCAST_HASHES = 8_000_000

_hot_key_cache: WeakKeyDictionary[DataFrame, dict] = WeakKeyDictionary()


@dataclass(frozen=True)
class HotKeys:
    """The hot values of ``keys``. ``pieces`` maps each hot key's hash to its number of splits."""

    keys: tuple[str, ...]
    pieces: dict[int, int]
    piece_rows: float

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str]) -> "HotKeys | None":
        """Detect hot keys by sampling the key columns. Return ``None`` if the input is small or has none.

        The sample is aggregated on the executors, and only the hot keys are collected to the driver.
        The result is cached for the lifetime of the DataFrame.
        """
        if not is_large(df):
            return None
        hot_key_rows = int(
            df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
        )
        cache = _hot_key_cache.setdefault(df, {})
        cache_key = (tuple(keys), hot_key_rows)
        if cache_key not in cache:
            cache[cache_key] = cls._sample(df, *cache_key)
        return cache[cache_key]

    @classmethod
    def _sample(
        cls, df: DataFrame, keys: tuple[str, ...], hot_key_rows: int
    ) -> "HotKeys | None":
        fraction = max(1 / _ROWS_PER_SAMPLE, _MIN_SAMPLE_HITS / hot_key_rows)
        sample = df.selectExpr(f"{_key_hash(keys)} AS key_hash").filter(
            rand(1) < fraction
        )
        key_counts = sample.groupBy("key_hash").agg(count("*").alias("hits"))
        hits_per_core = F.sum("hits") / max(
            df.sparkSession.sparkContext.defaultParallelism, _MIN_CORES
        )
        threshold = least(
            lit(fraction * hot_key_rows),
            greatest(hits_per_core, lit(fraction * _MIN_HOT_KEY_ROWS)),
        )
        hot_keys = key_counts.withColumn(
            "hot_from", key_counts.agg(threshold).scalar()
        ).filter("hits >= hot_from")
        hot_keys = hot_keys.orderBy(desc("hits"), "key_hash").take(MAX_HOT_KEYS)
        if not hot_keys:
            return None
        hits_per_split = max(
            1,
            hot_keys[0].hot_from / _MIN_SPLITS,
            sum(key.hits for key in hot_keys) / MAX_HOT_KEYS,
        )
        split_counts = {
            key.key_hash: math.ceil(key.hits / hits_per_split) for key in hot_keys
        }
        logger.info(
            "splitting %d hot values of %s into %d pieces",
            len(split_counts),
            keys,
            sum(split_counts.values()),
        )
        return cls(keys, split_counts, hits_per_split / fraction)

    def contain_row(self) -> Column:
        return F.expr(
            f"{_key_hash(self.keys)} IN ({', '.join(f'{key_hash}L' for key_hash in self.pieces)})"
        )

    def piece_count(self) -> Column:
        """Return the number of splits for the row's key, or 1 if the key is not hot."""
        entries = ", ".join(
            f"{key_hash}L, {num_splits}" for key_hash, num_splits in self.pieces.items()
        )
        return when(
            self.contain_row(), F.expr(f"map({entries})[{_key_hash(self.keys)}]")
        ).otherwise(1)

    def piece(self, *salt_by: str | Column) -> Column:
        """Return the row's zero-based salt. Rows with the same key and ``salt_by`` values get the same salt."""
        return when(
            self.contain_row(), pmod(F.hash(*salt_by), self.piece_count())
        ).otherwise(0)

    def join(self, df: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
        """Salt ``df`` and join it to ``lookup``, replicating each hot key's lookup row once per salt value."""
        # The partition ID spreads duplicate rows and, unlike a random number, is stable across task retries.
        salted = df.withColumn("_salt", self.piece(*df.columns, spark_partition_id()))
        replicated = lookup.withColumn(
            "_salt", explode(sequence(lit(0), self.piece_count() - 1))
        )
        return salted.join(replicated, [*self.keys, "_salt"], how).drop("_salt")


def _key_hash(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys)})"


def get_salt_columns(df: DataFrame, keys: Sequence[str], *salt_by: str) -> list[Column]:
    """Return the salt columns to partition by in addition to ``keys``, or an empty list if no key is hot."""
    hot_keys = HotKeys.find(df, keys)
    return [hot_keys.piece(*salt_by)] if hot_keys else []


def repartition_unless_skewed(
    df: DataFrame, keys: Sequence[str], like: DataFrame | None = None
) -> DataFrame:
    """Repartition by ``keys`` once, so that later groupings that include them avoid another shuffle.

    If any key is hot, the partitioning is left unchanged and each grouping uses partial aggregation as usual.
    """
    return (
        df
        if HotKeys.find(df if like is None else like, keys)
        else df.repartition(*keys)
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a ``lookup`` table with one row per key, salting the keys that are hot in ``df``.

    ``how`` must be 'left', 'inner', 'left_semi' or 'left_anti', and the join keys must have the same
    types on both sides. The lookup is broadcast if its measured size is small. Otherwise only its hot
    keys are replicated, up to ``MAX_SPLITS`` rows in total. ``like`` is a DataFrame with the same hot
    keys that is cheaper to sample than ``df``.
    """
    if strategy := is_large(df) and choose_join_strategy(lookup):
        lookup = lookup.hint(strategy)
    hot_keys = strategy != "broadcast" and HotKeys.find(
        df if like is None else like, keys
    )
    return (
        hot_keys.join(df, lookup, how) if hot_keys else df.join(lookup, list(keys), how)
    )


def join_dimension(
    df: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a dimension table that does not grow with it, broadcasting the dimension if measured to be small."""
    return df.join(
        broadcast_if_small(dimension) if is_large(df) else dimension, list(keys), how
    )


def with_group_totals(df: DataFrame, key: str, **aggregates: Column) -> DataFrame:
    """Add group-level aggregates to every row without sending all rows of a hot key to one task.

    ``key`` must not be null. ``df`` may be read more than once, so pass a table rather than an expensive query.
    """
    if hot_keys := HotKeys.find(df, [key]):
        group_totals = df.groupBy(key).agg(
            *(expr.alias(name) for name, expr in aggregates.items())
        )
        return hot_keys.join(df, group_totals, "inner").select(*df.columns, *aggregates)
    return df.withColumns(
        {name: expr.over(Window.partitionBy(key)) for name, expr in aggregates.items()}
    )


def prefilter_by_batch_keys(batch: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Return a superset of the rows in a stored ``table`` whose ``key`` occurs in ``batch``.

    If the table is much larger than the batch and the batch has few enough keys, it is filtered with a
    broadcast semi-join. A small batch then costs a table scan but does not shuffle the whole table.
    """
    if not is_large(table) or estimate_input_bytes(
        table
    ) < _TABLE_TO_BATCH_RATIO * estimate_input_bytes(batch):
        return table
    key_hashes, hash_count = materialize_with_count(
        batch.select(xxhash64(key).alias("_touched")).distinct()
    )
    if hash_count > _MAX_BROADCAST_HASHES:
        return table
    return table.join(
        broadcast(key_hashes), xxhash64(key) == col("_touched"), "left_semi"
    )
