"""TF-IDF vectors of word shingles, computed with exact document frequencies and without shuffling any text.

Each task processes its documents in blocks. For every distinct shingle, a block sends one posting with
its local document frequency to the shingle's bucket. Even a shingle that occurs in a third of the corpus
therefore adds only one posting per block to its bucket. Buckets sum the counts and return only the
shingles that occur in multiple documents. Unshared shingles cannot match anything, so only their total
weight matters, and it can be derived from the document length.

Duplicates raise the document frequency of their shingles, while shingles introduced by an edit stay rare.
With plain IDF, the same edit would gain weight as the number of duplicates grows, splitting the largest
clusters. To prevent this, a shingle that is significantly rarer than its document's core (the document's
most frequent shingles) is weighted with the core IDF instead.
"""

import hashlib
import math
from collections.abc import Iterator
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from recordflow.llm.arrays import (
    to_list_array,
    mix,
    parent_indices,
    concat_ranges,
    run_starts,
    runs,
)
from recordflow.llm.frames import corpus_size
from recordflow.llm.packing import pack_arrays, unpack_arrays, unpack_column
from recordflow.llm.parcels import (
    MAX_FAN_OUT,
    MESSAGE_SCHEMA,
    ShuffleMessage,
    Route,
    to_message_batch,
    shuffle_and_apply,
)
from recordflow.llm.texts import SPACE, Chars, chunks, find_true_runs, to_valid_text

# Target bytes of text per block, and per bucket of postings. This bounds a task's memory usage.
BLOCK_BYTES = 3 << 20

# An IDF is capped only if it exceeds the core IDF by more than this margin.
# Within the margin, near-duplicates keep identical weights for identical shingles.
_RARITY_MARGIN = 0.25

_VECTOR_SCHEMA = """doc_id long, digest binary, n_shingles long, rarity double, shared_weight double, own_weight double,
              shingles array<long>, weights array<double>"""


class _Postings(NamedTuple):
    """Shingle postings: term frequency in a block's row (``frequency``) and known document frequency (``holders``)."""

    shingle: np.ndarray
    block: np.ndarray
    row: np.ndarray
    frequency: np.ndarray
    holders: np.ndarray

    @classmethod
    def received(cls, payloads: pa.ChunkedArray) -> "_Postings":
        return cls(*unpack_column(payloads)[0])

    def take(self, indices: np.ndarray | slice) -> "_Postings":
        return _Postings(*(values[indices] for values in self))

    def sent_to(self, addresses: np.ndarray) -> list[ShuffleMessage]:
        order = np.argsort(addresses, kind="stable")
        return [
            (addresses[order[group.start]], pack_arrays(*self.take(order[group])))
            for group in runs(addresses[order])
        ]


def inverse_document_frequency(doc_freq, n_docs: int):
    """Return the smoothed IDF, which stays positive even for a shingle that occurs in every document."""
    return 1 + np.log((1 + n_docs) / (1 + doc_freq))


def _hash_shingles(texts: list[str], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes and the shingle count per text. A text under ``width`` words yields one shingle."""
    chars = Chars.of(texts)
    starts, ends = find_true_runs(chars.kinds != SPACE)
    n_words = chars.counts(starts)
    padded_lengths = np.maximum(n_words, width)
    offsets = np.cumsum(padded_lengths) - padded_lengths
    word_hashes = np.zeros(padded_lengths.sum(), np.uint64)
    word_hashes[concat_ranges(offsets, n_words)] = chars.hashes(starts, ends)
    hashes = np.zeros(len(word_hashes) - width + 1, np.uint64)
    for position in range(width):
        hashes = mix(hashes + word_hashes[position : position + len(hashes)])
    return (
        hashes[concat_ranges(offsets, padded_lengths - width + 1)],
        padded_lengths - width + 1,
    )


def _build_block_postings(
    docs: pa.RecordBatch, block_id: int, width: int
) -> tuple[_Postings, bytes]:
    """Return one posting per distinct shingle, and the packed block state: doc IDs, lengths and remaining postings."""
    hashed_chunks = [
        _hash_shingles(docs["text"][rows].to_pylist(), width)
        for rows in chunks(docs["text"])
    ]
    shingle, lengths = map(np.concatenate, zip(*hashed_chunks, strict=True))
    order = np.argsort(shingle, kind="stable")
    shingle, row = shingle[order], parent_indices(lengths).astype(np.int32)[order]
    posting_starts = run_starts(shingle, row)
    shingle, row, term_freq = (
        shingle[posting_starts],
        row[posting_starts],
        np.diff(posting_starts, append=len(order)).astype(np.int32),
    )
    shingle_starts = run_starts(shingle)
    doc_freq = np.diff(shingle_starts, append=len(shingle)).astype(np.int32)
    postings = _Postings(
        shingle[shingle_starts],
        np.full(len(shingle_starts), block_id),
        row[shingle_starts],
        term_freq[shingle_starts],
        doc_freq,
    )
    remaining = (
        np.delete(values, shingle_starts) for values in (shingle, row, term_freq)
    )
    return postings, pack_arrays(docs["doc_id"].to_numpy(), lengths, *remaining)


def _emit_postings(
    width: int, route: Route, block_bytes: int, batches: Iterator[pa.RecordBatch]
):
    block_ids = count((TaskContext.get().partitionId() << 32) + 1)
    for batch in batches:
        for rows, block_id in zip(
            chunks(batch["text"], block_bytes), block_ids, strict=False
        ):
            postings, block_state = _build_block_postings(batch[rows], block_id, width)
            addresses = route.next_addresses(
                0, int(postings.shingle.sum()), postings.shingle
            )
            yield to_message_batch(
                [(-block_id, block_state), *postings.sent_to(addresses)]
            )


def _shuffle_postings(messages: DataFrame, route: Route) -> DataFrame:
    """Shuffle postings to their shingle buckets, then send those of shared shingles back to their source blocks."""

    def route_to_buckets(
        hop: int, address: int, payloads: pa.ChunkedArray
    ) -> list[ShuffleMessage]:
        postings = _Postings.received(payloads)
        return postings.sent_to(route.next_addresses(hop, address, postings.shingle))

    def route_to_blocks(
        hop: int, address: int, payloads: pa.ChunkedArray
    ) -> list[ShuffleMessage]:
        postings = _Postings.received(payloads)
        if hop == 0:
            shingle_indices = np.unique(postings.shingle, return_inverse=True)[1]
            doc_freq = np.bincount(shingle_indices, postings.holders).astype(np.int64)[
                shingle_indices
            ]
            postings = postings._replace(holders=doc_freq).take(doc_freq > 1)
        if hop == route.legs - 1:
            return postings.sent_to(postings.block)
        return postings.sent_to(
            route.next_addresses(hop, address, mix(postings.block.view(np.uint64)))
        )

    for hop in range(1, route.legs):
        messages = shuffle_and_apply(messages, partial(route_to_buckets, hop))
    for hop in range(route.legs):
        messages = shuffle_and_apply(messages, partial(route_to_blocks, hop))
    return messages


def _core_idf(
    row: np.ndarray, counts: np.ndarray, idf: np.ndarray, core_share: float
) -> np.ndarray:
    """Return the mean IDF of the rarest quarter of each row's core, the most frequent ``core_share`` of its shingles.

    ``counts`` is the number of shingles per entry. Unlike a quantile, the mean is stable under small edits to a text.
    """
    order = np.lexsort((idf, row))
    row = row[order]
    counts = counts[order]
    idf = idf[order]
    lengths = np.bincount(row, counts)
    core_size = core_share * lengths[row]
    ends = np.cumsum(counts, dtype=np.int64) - (np.cumsum(lengths) - lengths)[row]
    overlap = np.clip(ends, 0.75 * core_size, core_size) - np.clip(
        ends - counts, 0.75 * core_size, core_size
    )
    return np.bincount(row, overlap * idf) / np.bincount(row, overlap)


def _build_block_vectors(
    messages: pa.Table, n_docs: int, core_share: float
) -> pa.Table:
    payloads = messages.sort_by("address")["content"]
    doc_ids, lengths, remaining_shingle, remaining_row, remaining_term_freq = (
        unpack_arrays(payloads[0].as_py())
    )
    shingle, _, row, term_freq, doc_freq = _Postings.received(payloads[1:])
    order = np.argsort(shingle)
    doc_freq = np.append(
        doc_freq, doc_freq[order[np.searchsorted(shingle[order], remaining_shingle)]]
    )
    shingle, row = np.append(shingle, remaining_shingle).view(np.int64), np.append(
        row, remaining_row
    )
    order = np.lexsort((shingle, row))
    shingle, row, term_freq = (
        shingle[order],
        row[order],
        np.append(term_freq, remaining_term_freq)[order],
    )

    doc_starts = run_starts(row)
    doc_ids, lengths, sizes = (
        doc_ids[row[doc_starts]],
        lengths[row[doc_starts]],
        np.diff(doc_starts, append=len(row)),
    )
    n_unshared = lengths - np.add.reduceat(term_freq, doc_starts)

    # After the shared shingles, append one entry per document that represents all of its unshared shingles.
    doc_indices = np.append(parent_indices(sizes), np.arange(len(n_unshared)))
    counts = np.append(term_freq, n_unshared)
    idf = inverse_document_frequency(
        np.append(doc_freq[order], np.ones(len(n_unshared))), n_docs
    )
    # Count each shared shingle once here, so that repeated boilerplate cannot dominate the core.
    core_idf = _core_idf(
        doc_indices, np.append(np.ones_like(term_freq), n_unshared), idf, core_share
    )[doc_indices]
    weights, unshared_weight = np.split(
        counts * np.where(idf > core_idf + _RARITY_MARGIN, core_idf, idf), [len(row)]
    )
    digests = [
        (
            doc_id.tobytes()
            if has_unshared
            else hashlib.sha256(
                shingle[doc_slice].tobytes() + term_freq[doc_slice].tobytes()
            ).digest()
        )
        for doc_id, has_unshared, doc_slice in zip(
            doc_ids, n_unshared, runs(row), strict=True
        )
    ]
    columns = {
        "doc_id": doc_ids,
        "digest": digests,
        "n_shingles": lengths,
        "rarity": np.bincount(doc_indices, counts * idf) / lengths,
        "shared_weight": np.add.reduceat(weights, doc_starts),
        "own_weight": unshared_weight,
        "shingles": to_list_array(shingle, sizes),
        "weights": to_list_array(weights, sizes),
    }
    return pa.table(columns)


def shared_shingle_vectors(
    docs: DataFrame,
    width: int,
    block_bytes: int = BLOCK_BYTES,
    max_fan_out: int = MAX_FAN_OUT,
    core_share: float = 0.8,
) -> DataFrame:
    """Return the TF-IDF vector of each document that shares a shingle of ``width`` lowercased words with another.

    ``shingles`` holds the shared shingle hashes in ascending order and ``weights`` their weights, which sum to
    ``shared_weight``. ``own_weight`` is the total weight of the unshared shingles. Identical vectors have the same
    ``digest``. ``core_share`` is the fraction of a text that its near-duplicates retain. ``rarity`` is the document's
    mean IDF before capping to the core IDF, so it is lowest for the original document in a cluster.
    """
    texts = docs.select(
        col("doc_id").cast("long"), to_valid_text("text").alias("text")
    ).dropna()
    n_docs, total_bytes = corpus_size(texts)
    n_buckets = max(
        texts.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_bytes / block_bytes),
    )
    route = Route.to(n_buckets, max_fan_out)

    def vectorize_block(messages: pa.Table) -> pa.Table:
        return (
            _build_block_vectors(messages, n_docs, core_share)
            if len(messages) > 1
            else pa.table({})
        )

    # Sort so that a retried task builds the same blocks, since responses to its first attempt may reference them.
    sorted_texts = texts.sortWithinPartitions("doc_id", "text")
    responses = _shuffle_postings(
        sorted_texts.mapInArrow(
            partial(_emit_postings, width, route, block_bytes), MESSAGE_SCHEMA
        ),
        route,
    )
    return (
        responses.withColumn("block", F.abs("address"))
        .groupBy("block")
        .applyInArrow(vectorize_block, _VECTOR_SCHEMA)
    )
