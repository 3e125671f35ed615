"""Exact medians for groups of any size. Spark's built-in ``median`` buffers a whole group in one task's memory."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from recordflow.operators.ordered import KeyedOrder, aggregate_over_key, running_sum
from recordflow.sources.workspace import materialize_if_needed


def median_by(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    **aggregations: tuple[Callable[[Column], Column], Column]
) -> DataFrame:
    """Return one row per group with its row count (``members``) and the ``median`` of the non-null ``value_col``.

    Values are pre-aggregated into counts before the shuffle, and a cumulative count over the sorted
    values locates the middle one or two. Each entry in ``aggregations`` pairs ``F.sum``, ``F.min``
    or ``F.max`` with a column to aggregate alongside the median.
    """
    partial_aggs = [
        agg_func(column).alias(name)
        for name, (agg_func, column) in aggregations.items()
    ]
    counts_df = materialize_if_needed(
        df.groupBy(*keys, value_col).agg(count("*").alias("_times"), *partial_aggs)
    )
    frequency = col("_times")
    ranked_df = KeyedOrder(counts_df, keys, [value_col]).scan(
        counts_df,
        _upto=running_sum(frequency),
        _all=aggregate_over_key(F.sum, frequency),
    )

    def get_value_at_rank(rank_expr: str) -> Column:
        return F.min(
            when(col("_upto") >= expr(rank_expr), col(value_col).cast("double"))
        )

    return ranked_df.groupBy(*keys).agg(
        F.sum(frequency).alias("members"),
        (
            (
                get_value_at_rank("(_all + 1) DIV 2")
                + get_value_at_rank("_all DIV 2 + 1")
            )
            / 2
        ).alias("median"),
        *(
            agg_func(col(name)).alias(name)
            for name, (agg_func, _) in aggregations.items()
        ),
    )
