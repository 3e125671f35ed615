"""A blocked Bloom filter stored as a table.

Each key sets a few bits in one 64-bit word. Building the filter is an aggregation and probing it is
a join, both on uniformly distributed word indices, so the filter never has to fit on one machine.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, expr, lit, pmod, xxhash64

# Allocating 16 bits per key and setting 6 gives a false positive rate of about 0.4%.
KEYS_PER_WORD = 4
BITS_PER_KEY = 6


def bloom_word_count(num_keys: int) -> int:
    return max(1024, math.ceil(num_keys / KEYS_PER_WORD))


def _word_index(key_cols: Sequence[str], num_words: int) -> Column:
    return pmod(xxhash64(*key_cols), lit(num_words))


def _mask(key_cols: Sequence[str]) -> Column:
    """Build the key's bitmask. Each 6-bit chunk of a second hash selects one bit of the word."""
    second_hash = f"xxhash64('mask', {', '.join(key_cols)})"
    bit_exprs = (
        f"shiftleft(1L, int(shiftright({second_hash}, {6 * bit}) & 63))"
        for bit in range(BITS_PER_KEY)
    )
    return expr(" | ".join(bit_exprs))


def build_bloom_filter(
    df: DataFrame, key_cols: Sequence[str], num_words: int
) -> DataFrame:
    """Return the filter's non-zero words as ``word_no`` and ``bits``, sorted within partitions for compression."""
    bloom_df = df.groupBy(_word_index(key_cols, num_words).alias("word_no")).agg(
        bit_or(_mask(key_cols)).alias("bits")
    )
    return bloom_df.sortWithinPartitions("word_no")


def probe_bloom_filter(
    df: DataFrame,
    key_cols: Sequence[str],
    bloom_df: DataFrame,
    num_words: int,
    output_col: str,
) -> DataFrame:
    """Add a boolean ``output_col`` that is false if the key is definitely not in the filter."""
    probe_df = df.withColumns(
        {"word_no": _word_index(key_cols, num_words), "mask": _mask(key_cols)}
    )
    return probe_df.join(bloom_df, "word_no", "left").select(
        *df.columns, expr("(bits & mask) <=> mask").alias(output_col)
    )
