"""Helpers for adding expensive columns without redundant evaluation."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, inline, lit, sha2, struct

from recordflow.operators.skew import salted_join
from recordflow.sources.workspace import is_large, materialize, spread


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add new columns like ``withColumns``, but evaluate each expression only once per row.

    Predicate pushdown inlines a column's full expression at every reference in a filter.
    Wrapping the expressions in a generator prevents this.
    """
    return df.select(
        "*",
        inline(array(struct(*(expr.alias(name) for name, expr in columns.items())))),
    )


def parse_distinct_texts(
    df: DataFrame, text_col: str, parse: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``parse`` and drop ``text_col``. Optimized for long, heavily duplicated texts.

    ``parse`` may add columns or filter rows, but must depend only on the text. For large inputs, each
    distinct text is parsed once and joined back by digest, so the join never shuffles the texts.
    """
    if not is_large(df):
        return parse(spread(df)).drop(text_col)
    digest = coalesce(sha2(text_col, 256), lit(""))
    parsed_df = parse(df.select(text_col).distinct()).withColumn(text_col, digest)
    return salted_join(
        df.withColumn(text_col, digest), materialize(parsed_df), [text_col], "inner"
    ).drop(text_col)
