"""Shuffle billions of tiny records in batched, compressed messages that stay large at any corpus size.

Each task packs its records for a bucket into one row. With a million buckets, that row would hold only a
single record, so each sender's fan-out is bounded. When there are more buckets than the fan-out allows, the
shuffle runs in multiple rounds: each round replaces one more digit of the sender's address with the bucket's
digit, and receivers re-sort and repack the records. Every group stays close to the size of one bucket.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import pmod

MAX_FAN_OUT = 1024

# Messages with a negative address are not processed and pass through the shuffle unchanged.
MESSAGE_SCHEMA = "address long, content binary"
ShuffleMessage = tuple[int, bytes]


def to_message_batch(messages: list[ShuffleMessage]) -> pa.RecordBatch:
    addresses = pa.array([int(address) for address, _ in messages], pa.int64())
    payloads = pa.array([payload for _, payload in messages], pa.binary())
    return pa.record_batch({"address": addresses, "content": payloads})


def group_by_address(messages: DataFrame) -> GroupedData:
    """Group by address, assigning addresses to partitions round-robin. Hashing so few keys would cause skew."""
    n_partitions = int(messages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    assigned = messages.withColumn(
        "partition", pmod("address", n_partitions).cast("int")
    )
    return assigned.repartitionById(n_partitions, "partition").groupBy(
        "partition", "address"
    )


def shuffle_and_apply(
    messages: DataFrame, handler: Callable[[int, pa.ChunkedArray], list[ShuffleMessage]]
) -> DataFrame:
    """Shuffle messages by address and replace each group with the result of ``handler(address, payloads)``."""

    def process_group(table: pa.Table) -> pa.Table:
        address = table["address"][0].as_py()
        return (
            table.drop("partition")
            if address < 0
            else pa.table(to_message_batch(handler(address, table["content"])))
        )

    return group_by_address(messages).applyInArrow(process_group, MESSAGE_SCHEMA)


@dataclass(frozen=True)
class Route:
    """Routing plan for a shuffle of ``legs`` rounds. Addresses have one base-``fan_out`` digit per round."""

    fan_out: int
    legs: int

    @classmethod
    def to(cls, min_buckets: int, max_fan_out: int = MAX_FAN_OUT) -> "Route":
        """Return the route with the fewest rounds that covers at least ``min_buckets`` buckets."""
        n_rounds = max(1, math.ceil(math.log(min_buckets, max_fan_out)))
        return cls(math.ceil(min_buckets ** (1 / n_rounds)), n_rounds)

    @property
    def buckets(self) -> int:
        return self.fan_out**self.legs

    def next_addresses(
        self, round_index: int, sender: int, hashes: np.ndarray
    ) -> np.ndarray:
        """Return each record's destination address for the given zero-based round.

        Equal hashes are co-located after the final round, and sorted hashes map to sorted addresses.
        """
        stride = self.fan_out ** (self.legs - 1 - round_index)
        return ((hashes >> 32) * self.buckets >> 32).view(
            np.int64
        ) // stride * stride + sender % stride
