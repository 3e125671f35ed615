"""Skew-safe ordered window functions that never send a hot key to a single task.

A regular window sorts all rows of a key in one task. ``KeyedOrder`` range-partitions hot keys into
slices at sampled boundaries and evaluates the window per slice. State carried between slices
(the previous row, the running sum) comes from one summary row per slice. All other keys use a
regular window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    from_json,
    get,
    greatest,
    lag,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from recordflow.operators.skew import MAX_SPLITS, HotKeys
from recordflow.sources.workspace import materialize

# Slice boundaries are serialized as JSON, whose default format drops the microseconds that distinguish rows.
_MICROSECOND_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
_TIMESTAMP_OPTIONS = {
    "timestampNTZFormat": _MICROSECOND_FORMAT,
    "timestampFormat": f"{_MICROSECOND_FORMAT}XXX",
}
# Using every fourth sampled row as a boundary balances slices better than splitting at random rows.
_SAMPLES_PER_SPLIT = 4


@dataclass(frozen=True)
class _Window:
    """The partition and sort columns of a window."""

    partition: Sequence[str]
    order: Sequence[str]

    @cached_property
    def spec(self) -> WindowSpec:
        return Window.partitionBy(*self.partition).orderBy(*self.order)

    @property
    def sql(self) -> str:
        return f"(PARTITION BY {', '.join(self.partition)} ORDER BY {', '.join(self.order)})"


@dataclass(frozen=True)
class Scan:
    """A window function over ``value``, with the logic to combine its partial results across slices.

    ``in_slice`` evaluates the function within one slice. ``summarize`` reduces a slice's values and their
    sort keys to a single summary. ``across_slices`` computes each slice's carry value from those
    summaries, and ``merge`` combines a row's partial result with that carry.
    """

    value: Column
    in_slice: Callable[[Column, _Window], Column]
    summarize: Callable[[Column, Column], Column]
    across_slices: Callable[[Column, _Window], Column]
    merge: Callable[[Column, Column], Column]


def _cumulative_aggregate(agg_func: Callable, frame_end: int) -> Callable:
    return lambda value, window: agg_func(value).over(
        window.spec.rowsBetween(Window.unboundedPreceding, frame_end)
    )


def _unordered_aggregate(agg_func: Callable) -> Callable:
    return lambda value, sort_key: agg_func(value)


def _offset_scan(offset: int, boundary_agg: Callable, columns: Sequence[str]) -> Scan:
    # Lag each column separately: Spark would build a lagged struct before the shuffle, doubling the shuffle size.
    def in_slice(_: Column, window: _Window) -> Column:
        lag_exprs = ", ".join(
            f"lag({column}, {offset}) OVER {window.sql} AS {column}"
            for column in columns
        )
        return expr(
            f"IF(lag(true, {offset}) OVER {window.sql}, struct({lag_exprs}), NULL)"
        )

    def across_slices(summary: Column, window: _Window) -> Column:
        return lag(summary, offset).over(window.spec)

    return Scan(
        expr(f"struct({', '.join(columns)})"),
        in_slice,
        boundary_agg,
        across_slices,
        coalesce,
    )


def lag_row(*columns: str) -> Scan:
    """Build a scan that returns the previous row's columns as a struct, or null for a key's first row."""
    return _offset_scan(1, max_by, columns)


def lead_row(*columns: str) -> Scan:
    """Build a scan that returns the next row's columns as a struct, or null for a key's last row."""
    return _offset_scan(-1, min_by, columns)


def running_sum(value: Column) -> Scan:
    """Build a scan for the cumulative sum of a non-null count or flag, including the current row."""
    return Scan(
        value.cast("bigint"),
        _cumulative_aggregate(F.sum, Window.currentRow),
        _unordered_aggregate(F.sum),
        _cumulative_aggregate(F.sum, -1),
        lambda partial, carry: partial + coalesce(carry, lit(0)),
    )


def place() -> Scan:
    """Build a scan for the 1-based row number within each key."""
    return running_sum(lit(1))


def running_max(value: Column) -> Scan:
    """Build a scan for the cumulative maximum, including the current row."""
    return Scan(
        value,
        _cumulative_aggregate(F.max, Window.currentRow),
        _unordered_aggregate(F.max),
        _cumulative_aggregate(F.max, -1),
        greatest,
    )


def preceding_max(value: Column) -> Scan:
    """Build a scan for the cumulative maximum, excluding the current row."""
    return Scan(
        value,
        _cumulative_aggregate(F.max, -1),
        _unordered_aggregate(F.max),
        _cumulative_aggregate(F.max, -1),
        greatest,
    )


def aggregate_over_key(agg_func: Callable[[Column], Column], value: Column) -> Scan:
    """Build a scan that applies ``F.sum``, ``F.min`` or ``F.max`` over all rows of each key."""
    unbounded_agg = _cumulative_aggregate(agg_func, Window.unboundedFollowing)
    return Scan(
        value,
        unbounded_agg,
        _unordered_aggregate(agg_func),
        unbounded_agg,
        lambda partial, carry: coalesce(carry, partial),
    )


class KeyedOrder:
    """A skew-safe window partitioned by ``keys`` and sorted ascending (nulls first) by ``order``.

    The constructor samples ``like`` to detect hot keys. Pass either the input itself or a cheaper
    upstream DataFrame; the sample does not affect the results.
    """

    def __init__(self, like: DataFrame, keys: Sequence[str], order: Sequence[str]):
        self._keys, self._order = list(keys), list(order)
        self._slice = "_".join(["_slice_of", *keys, "by", *order])
        self._cuts: list[str] = []
        self._has_hot_copies = False
        if hot_keys := HotKeys.find(like, keys):
            self._is_hot = hot_keys.contain_row()
            sort_keys_df = like.filter(self._is_hot).select(
                struct(*keys, *order).alias("cut")
            )
            # The limit only guards against an unusually large sample; the expected size is at most half of it.
            sample_df = sort_keys_df.sample(
                min(1.0, _SAMPLES_PER_SPLIT / hot_keys.piece_rows), seed=1
            ).orderBy("cut")
            sample_df = sample_df.limit(2 * _SAMPLES_PER_SPLIT * MAX_SPLITS).select(
                to_json("cut", _TIMESTAMP_OPTIONS)
            )
            samples = [boundary for (boundary,) in sample_df.collect()]
            self._cuts = samples[::_SAMPLES_PER_SPLIT]
            self._has_hot_copies = len(set(samples)) < len(samples)
            self._cuts_type = ArrayType(sort_keys_df.schema["cut"].dataType)

    def thinned(self, df: DataFrame) -> DataFrame:
        """Deduplicate before a scan if the sample had duplicates, since identical rows cannot be split across slices.

        Otherwise duplicates are rare and are left in, as they are cheaper to drop during the scan.
        """
        return df.distinct() if self._has_hot_copies else df

    def scan(self, df: DataFrame, **scans: Scan) -> DataFrame:
        """Add one column per scan. Chained scans with the same ordering shuffle and sort non-hot keys only once.

        Hot-key rows are materialized first, since both the window and the carry computation read them.
        """
        if not self._cuts:
            return self._windowed(df, self._keys, scans)
        slice_id = col(self._slice)
        if self._slice in df.columns:
            cold_df = df.filter(slice_id.isNull()).drop(self._slice)
            hot_df = df.filter(slice_id.isNotNull())
        else:
            cold_df = df.filter(~self._is_hot)
            hot_df = self._sliced(df.filter(self._is_hot))
        hot_df = materialize(hot_df)
        # Safe to broadcast: there is one carry row per hot-key slice, and the sample limit caps the slice count.
        carry_df = broadcast(self._carries(hot_df, scans))
        hot_df = (
            self._windowed(hot_df, [*self._keys, self._slice], scans)
            .join(
                carry_df, struct(*self._keys, self._slice) == col("_carry_to"), "left"
            )
            .withColumns(
                {
                    name: scan.merge(col(name), col("_carry")[name])
                    for name, scan in scans.items()
                }
            )
            .drop("_carry_to", "_carry")
        )
        # The optimizer can infer that the slice ID is null in only one union branch, so the next scan's filters each prune one.
        cold_df = self._windowed(cold_df, self._keys, scans).withColumn(
            self._slice, lit(None).cast("int")
        )
        return cold_df.unionByName(
            hot_df.withColumn(self._slice, coalesce(slice_id, lit(0)))
        )

    def _windowed(
        self, df: DataFrame, partition_cols: list[str], scans: dict[str, Scan]
    ) -> DataFrame:
        window = _Window(partition_cols, self._order)
        return df.withColumns(
            {name: scan.in_slice(scan.value, window) for name, scan in scans.items()}
        )

    def _sliced(self, df: DataFrame) -> DataFrame:
        """Add the slice ID: the number of boundaries at or before each hot-key row, or 0 for other rows.

        The binary search is unrolled level by level so that it stays in Spark's generated code.
        """
        slice_id = col(self._slice)
        sort_key = when(self._is_hot, struct(*self._keys, *self._order))
        df = df.withColumns({"_position": sort_key, self._slice: lit(0)})
        for level in reversed(range(len(self._cuts).bit_length())):
            pivots_json = ",".join(self._cuts[2**level - 1 :: 2 ** (level + 1)])
            pivot = get(
                from_json(lit(f"[{pivots_json}]"), self._cuts_type, _TIMESTAMP_OPTIONS),
                slice_id,
            )
            df = df.withColumn(
                self._slice,
                2 * slice_id + when(pivot <= col("_position"), 1).otherwise(0),
            )
        return df.drop("_position")

    def _carries(self, df: DataFrame, scans: dict[str, Scan]) -> DataFrame:
        sort_key = struct(*self._order)
        slice_window = _Window(self._keys, [self._slice])
        carry_cols = [
            scan.across_slices(col(name), slice_window).alias(name)
            for name, scan in scans.items()
        ]
        return (
            df.filter(self._is_hot)
            .groupBy(*self._keys, self._slice)
            .agg(
                *(
                    scan.summarize(scan.value, sort_key).alias(name)
                    for name, scan in scans.items()
                )
            )
            .select(
                struct(*self._keys, self._slice).alias("_carry_to"),
                struct(*carry_cols).alias("_carry"),
            )
        )


def first_per_key(
    df: DataFrame, keys: Sequence[str | Column], order: Sequence[str | Column]
) -> DataFrame:
    """Return the first row per key. Safe for hot keys, since Spark applies the limit per task before the shuffle."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return (
        df.withColumn("_place", row_number().over(window))
        .filter(col("_place") == 1)
        .drop("_place")
    )


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    return first_per_key(df, keys, [desc(column) for column in order])


def assign_sequence_numbers(
    new_df: DataFrame,
    existing_df: DataFrame,
    key: str,
    sequence_col: str,
    order: Sequence[str],
    like: DataFrame | None = None,
) -> DataFrame:
    """Number each key's new rows in order, continuing after its existing maximum ``sequence_col`` or starting at 1.

    The existing maximum seeds the running sum as an extra row, which sorts first because its
    order columns are null. This avoids a join on a potentially skewed key.
    """
    max_sequence_df = existing_df.groupBy(key).agg(
        F.max(sequence_col).alias("_highest")
    )
    combined_df = new_df.unionByName(max_sequence_df, allowMissingColumns=True)
    numbered_df = KeyedOrder(new_df if like is None else like, [key], order).scan(
        combined_df, **{sequence_col: running_sum(coalesce("_highest", lit(1)))}
    )
    return numbered_df.filter(col("_highest").isNull()).select(
        *new_df.columns, sequence_col
    )
