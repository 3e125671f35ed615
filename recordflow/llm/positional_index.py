"""Build a positional inverted index over a corpus and run phrase searches against it.

The index is partitioned by document into segments of a few megabytes of text, one table row each. A segment
numbers its words consecutively and stores a sorted posting list of positions for each term. As a result,
indexing needs no shuffle, even the most frequent term's posting list is split into bounded chunks, and each
match is resolved within a single task. The table can be saved as Parquet and reused for later benchmarks.

Words are runs of ASCII letters, ASCII digits and non-ASCII characters, with A to Z lowercased.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    monotonically_increasing_id,
    pmod,
    posexplode,
    xxhash64,
)

from recordflow.llm.arrays import (
    sizes_to_offsets,
    parent_indices,
    batch_slices,
    concat_ranges,
    run_starts,
    merge_intervals,
)
from recordflow.llm.frames import corpus_size, settle
from recordflow.llm.packing import pack_arrays, unpack_arrays
from recordflow.llm.texts import chunks, find_true_runs
from recordflow.sources.workspace import materialize

SEGMENT_BYTES = 4 << 20
# Approximate text size of each broadcast block of test items. Each block scans the index once.
QUERY_BLOCK_BYTES = 2 << 20

_CANDIDATE_BATCH_SIZE = 1 << 19
_NO_TERM = -1
_SEGMENT_SCHEMA = (
    "doc_ids array<long>, n_words array<long>, terms binary, postings binary"
)
_MATCH_SCHEMA = (
    "segment long, document long, doc_id long, item_id string, start long, end long"
)

_IS_WORD_BYTE = np.array([code > 127 or chr(code).isalnum() for code in range(256)])


def _to_binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(sizes_to_offsets(lengths)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)


def _tokenize(texts: list[bytes]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary, the term ID of each word, and the word count of each text."""
    data = np.frombuffer(b" ".join(texts).lower(), np.uint8)
    is_word = _IS_WORD_BYTE[data]
    starts, ends = find_true_runs(is_word)
    words = _to_binary_array(data[is_word], ends - starts).dictionary_encode()
    n_words = np.diff(
        np.searchsorted(starts, sizes_to_offsets([len(text) + 1 for text in texts]))
    )
    return words.dictionary, words.indices.to_numpy().astype(np.int64), n_words


def _index_segments(
    segment_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in chunks(batch["text"], segment_bytes):
            terms, term_ids, n_words = _tokenize(batch["text"][rows].to_pylist())
            positions = (
                np.sort(term_ids << 32 | np.arange(len(term_ids))) & 0xFFFFFFFF
            ).astype(np.int32)
            term_bytes = np.frombuffer(b"".join(terms.to_pylist()), np.uint8)
            segment = {
                "doc_ids": pa.ListArray.from_arrays(
                    [0, len(n_words)], batch["doc_id"][rows]
                ),
                "n_words": [n_words],
                "terms": [pack_arrays(term_bytes, pc.binary_length(terms).to_numpy())],
                "postings": [
                    pack_arrays(
                        np.bincount(term_ids), np.diff(positions, prepend=np.int32(0))
                    )
                ],
            }
            yield pa.record_batch(segment)


def build_index(docs: DataFrame, segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """Index every word in ``docs`` (doc_id, text) and persist the segments to the shared directory.

    Each document is identified by its ``segment`` and its position in that segment's ``doc_ids`` and ``n_words``.
    """
    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(binary(text), X'') AS text"
    )
    segments = texts.mapInArrow(
        partial(_index_segments, segment_bytes), _SEGMENT_SCHEMA
    )
    return settle(segments.withColumn("segment", monotonically_increasing_id()))


def indexed_documents(index: DataFrame) -> DataFrame:
    """Return segment, document (position within the segment), doc_id and n_words for every indexed document."""
    exploded = index.select(
        "segment", posexplode(arrays_zip("doc_ids", "n_words")).alias("document", "row")
    )
    return exploded.selectExpr(
        "segment",
        "bigint(document) AS document",
        "row.doc_ids AS doc_id",
        "row.n_words",
    )


@dataclass(frozen=True)
class _Phrases:
    """Distinct n-grams of a block of test items, as rows of indices into ``terms``, and the items containing each."""

    terms: pa.Array
    windows: np.ndarray
    holder_bounds: np.ndarray
    holders: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(cls, items: pa.Table, width: int) -> "_Phrases":
        terms, term_ids, n_words = _tokenize(items["text"].to_pylist())
        counts = np.where(n_words > 0, np.maximum(n_words - width + 1, 1), 0)
        offsets = sizes_to_offsets(n_words)
        item_idx = parent_indices(counts)
        positions = concat_ranges(offsets[:-1], counts)[:, None] + np.arange(width)
        ngrams = np.where(
            positions < offsets[item_idx + 1, None],
            term_ids.take(positions, mode="clip"),
            _NO_TERM,
        )
        ngrams, ngram_idx = np.unique(
            ngrams.astype(np.int32), axis=0, return_inverse=True
        )
        ngram_items = np.unique(ngram_idx.ravel() << 32 | item_idx)
        ngram_offsets = np.append(run_starts(ngram_items >> 32), len(ngram_items))
        return cls(
            terms,
            ngrams,
            ngram_offsets,
            ngram_items & 0xFFFFFFFF,
            items["item_id"].combine_chunks(),
        )


class _Segment:
    def __init__(self, row: pa.RecordBatch):
        self.terms = _to_binary_array(*unpack_arrays(row["terms"][0].as_py()))
        self.frequency, deltas = unpack_arrays(row["postings"][0].as_py())
        self.first_words = sizes_to_offsets(row["n_words"][0].values.to_numpy())
        self._list_starts = sizes_to_offsets(self.frequency)
        # Keep all posting lists in one sorted array so that one vectorized binary search handles any mix of terms.
        self._postings = np.append(
            parent_indices(self.frequency) << 32 | np.cumsum(deltas),
            np.iinfo(np.int64).max,
        )

    def _next_position(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first occurrence at or after its given position, or a value past the segment if none."""
        return self._postings[
            np.searchsorted(self._postings, (term_ids << 32) + positions)
        ] - (term_ids << 32)

    def _intersect(
        self, ngrams: np.ndarray, rarest_first: np.ndarray, slack: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-gram indices and starts where every term occurs at most ``slack`` words after its offset."""
        rarest = ngrams[np.arange(len(ngrams)), rarest_first[:, 0]]
        ngram_idx = parent_indices(self.frequency[rarest])
        positions = (
            self._postings[
                concat_ranges(self._list_starts[rarest], self.frequency[rarest])
            ]
            & 0xFFFFFFFF
        )
        starts = (
            (positions - rarest_first[ngram_idx, 0])[:, None] - np.arange(slack + 1)
        ).ravel()
        ngram_idx = np.repeat(ngram_idx, slack + 1)[starts >= 0]
        starts = starts[starts >= 0]
        for rank in range(1, ngrams.shape[1]):
            offset = rarest_first[ngram_idx, rank]
            term_ids = ngrams[ngram_idx, offset]
            expected_pos = starts + offset
            is_match = (term_ids == _NO_TERM) | (
                self._next_position(term_ids, expected_pos) <= expected_pos + slack
            )
            ngram_idx = ngram_idx[is_match]
            starts = starts[is_match]
        return ngram_idx, starts

    def _ends_in_order(self, ngrams: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the earliest end position of each n-gram when its words are matched in order from its start."""
        sentinel = self.first_words[-1] + 1
        ends = np.where(
            self._next_position(ngrams[:, 0], starts) == starts, starts + 1, sentinel
        )
        for term_ids in ngrams.T[1:]:
            ends = np.where(
                term_ids == _NO_TERM,
                ends,
                np.minimum(self._next_position(term_ids, ends), sentinel) + 1,
            )
        return ends

    def find(self, phrases: _Phrases, slack: int) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the n-gram index, document index, start and end of all matches, in bounded batches of candidates."""
        local_ids = (
            pc.index_in(phrases.terms, self.terms)
            .fill_null(len(self.terms))
            .to_numpy()
            .astype(np.int64)
        )
        term_freqs = np.append(
            np.append(self.frequency, 0)[local_ids], np.iinfo(np.int32).max
        ).astype(np.int32)
        min_freqs = term_freqs[phrases.windows].min(axis=1)
        candidates = np.flatnonzero(min_freqs)
        for batch_slice in batch_slices(
            min_freqs[candidates] * (slack + 1), _CANDIDATE_BATCH_SIZE
        ):
            query_ngrams = phrases.windows[candidates[batch_slice]]
            ngrams = np.append(local_ids, _NO_TERM)[query_ngrams]
            ngram_idx, starts = self._intersect(
                ngrams, np.argsort(term_freqs[query_ngrams], axis=1), slack
            )
            ends = self._ends_in_order(ngrams[ngram_idx], starts)
            doc_idx = np.searchsorted(self.first_words, starts, "right") - 1
            max_span = (ngrams != _NO_TERM).sum(axis=1)[ngram_idx] + slack
            is_match = (ends - starts <= max_span) & (
                ends <= self.first_words[doc_idx + 1]
            )
            doc_starts = self.first_words[doc_idx]
            columns = (
                candidates[batch_slice][ngram_idx],
                doc_idx,
                starts - doc_starts,
                ends - doc_starts,
            )
            yield tuple(values[is_match] for values in columns)


def _search_segments(
    block: Broadcast, slack: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    phrases = _Phrases(**block.value)
    for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
        for ngram_idx, doc_idx, starts, ends in _Segment(row).find(phrases, slack):
            keys, starts, ends = merge_intervals(
                ngram_idx << 32 | doc_idx, starts, ends
            )
            n_items = np.diff(phrases.holder_bounds)[keys >> 32]
            for chunk in batch_slices(n_items, _CANDIDATE_BATCH_SIZE):
                match = chunk.start + parent_indices(n_items[chunk])
                item_idx = phrases.holders[
                    concat_ranges(
                        phrases.holder_bounds[keys[chunk] >> 32], n_items[chunk]
                    )
                ]
                pairs, start, end = merge_intervals(
                    item_idx << 32 | keys[match] & 0xFFFFFFFF,
                    starts[match],
                    ends[match],
                )
                columns = {
                    "segment": np.full(len(pairs), row["segment"][0].as_py()),
                    "document": pairs & 0xFFFFFFFF,
                    "doc_id": row["doc_ids"][0].values.take(pairs & 0xFFFFFFFF),
                    "item_id": phrases.item_ids.take(pairs >> 32),
                }
                yield pa.record_batch(columns | {"start": start, "end": end})


def find_phrases(
    index: DataFrame,
    items: DataFrame,
    width: int,
    slack: int = 0,
    block_bytes: int = QUERY_BLOCK_BYTES,
) -> DataFrame:
    """Search the index for the ``width``-word n-grams of each item (item_id, text), or the whole item if shorter.

    With ``slack`` 0, this finds exact phrase matches. Otherwise it finds proximity matches: the words in
    order, with at most ``slack`` intervening words in total. Returns segment, document, doc_id, item_id
    (as a string), and the start and end word positions. Spans for the same document and item may overlap.
    """
    if width < 1 or slack < 0:
        raise ValueError("width must be positive and slack not negative")
    items = (
        items.selectExpr("string(item_id) AS item_id", "binary(text) AS text")
        .filter("text IS NOT NULL")
        .distinct()
    )
    n_blocks = max(1, math.ceil(corpus_size(items)[1] / block_bytes))
    matches = []
    for block_idx in range(n_blocks):
        block_items = items.filter(
            pmod(xxhash64("item_id", "text"), n_blocks) == block_idx
        ).toArrow()
        block = index.sparkSession.sparkContext.broadcast(
            vars(_Phrases.of(block_items, width))
        )
        matches.append(
            materialize(
                index.mapInArrow(partial(_search_segments, block, slack), _MATCH_SCHEMA)
            )
        )
        block.destroy()
    return reduce(lambda acc, df: acc.union(df), matches)
