"""Deduplicate substrings across documents using a distributed merge sort of suffixes.

Sorting the suffix at every byte would shuffle about 40 times the corpus size, so the suffix array is sparse.
It holds only the suffixes from ``anchored_suffixes``, which find every repeated window with no false positives.

1. Each task sorts its anchored suffixes into runs, partitions them by bucket and front-codes each partition.
2. Each bucket merges its runs with loser trees and finds repeated windows from the longest common prefixes (LCP).
   With very many buckets, intermediate stages merge and repartition the runs (see ``parcels``).
3. The repeated windows are joined to their documents and removed.

Suffixes are deduplicated within each run before the shuffle, so copies and boilerplate do not skew a bucket.
An anchor that is still hot because its context varies is split into single windows, which are hash-partitioned.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, desc, struct

from recordflow.llm import lcp_merge
from recordflow.llm.anchored_suffixes import AnchorScheme, Suffixes
from recordflow.llm.arrays import (
    to_list_array,
    isin_sorted,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    run_starts,
    runs,
    merge_intervals,
)
from recordflow.llm.frames import corpus_size, settle
from recordflow.llm.lcp_merge import as_byte_strings, prefix_mask, compute_lcp_array
from recordflow.llm.packing import pack_arrays, unpack_column
from recordflow.llm.parcels import (
    MAX_FAN_OUT,
    MESSAGE_SCHEMA,
    ShuffleMessage,
    Route,
    to_message_batch,
    shuffle_and_apply,
    group_by_address,
)
from recordflow.llm.texts import chunks, find_true_runs
from recordflow.operators.skew import salted_join

WINDOW_BYTES = 50
# Target number of suffixes per sorted run and per bucket. This bounds a task's memory.
RUN_SUFFIXES = 200_000

# The share of a bucket at which an anchor is hot, and the expected number of sample hits at that threshold.
_HOT_SHARE = 0.25
_HOT_ANCHOR_SAMPLE_HITS = 200
# Maximum number of hot anchors to broadcast. Less frequent anchors beyond this limit are merged without splitting.
_MAX_HOT_ANCHORS = 1_000_000
# A match covers the windows starting in [``start``, ``end``). They are either confirmed repeats, or copies of the
# windows starting at ``same_as`` in the same text, in which case they are repeats if those windows are.
_MATCH_COLUMNS = ["doc_id", "start", "end", "same_as"]
_REPEAT_SENTINEL = -1


def _repeats(
    doc_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> list[np.ndarray]:
    doc_ids, starts, ends = merge_intervals(doc_ids, starts, ends)
    return [doc_ids, starts, ends, np.full_like(starts, _REPEAT_SENTINEL)]


def _merge_consecutive_matches(
    doc_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray, same_as: np.ndarray
) -> list[np.ndarray]:
    """Merge consecutive windows at the same offset from their originals, as in a repeated line, into one match."""
    doc_ids, doc_indices = np.unique(doc_ids, return_inverse=True)
    keys, starts, ends = merge_intervals(
        doc_indices << 32 | (starts - same_as) & 0xFFFFFFFF, starts, ends
    )
    return [doc_ids[keys >> 32], starts, ends, starts - keys.astype(np.int32)]


def _has_earlier_document(doc_ids: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the entries whose group contains a smaller doc_id."""
    unique_groups, group_ids = np.unique(group_ids, return_inverse=True)
    min_doc_ids = np.full(len(unique_groups), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, group_ids, doc_ids)
    return doc_ids > min_doc_ids[group_ids]


def _find_hot_anchors(
    texts: DataFrame, scheme: AnchorScheme, run_suffixes: int
) -> np.ndarray:
    """Return the hashes of seeds frequent enough to skew a bucket. These affect partitioning, never the result."""

    def count_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for suffixes in scheme.suffixes(batches):
            seeds, hits = np.unique(scheme.hashes(suffixes), return_counts=True)
            yield pa.record_batch({"seed": seeds.view(np.int64), "hits": hits})

    threshold = _HOT_SHARE * run_suffixes
    fraction = min(1.0, _HOT_ANCHOR_SAMPLE_HITS / threshold)
    hits = texts.sample(fraction, seed=1).mapInArrow(
        count_seeds, "seed long, hits long"
    )
    hot_seeds = (
        hits.groupBy("seed")
        .agg(F.sum("hits").alias("hits"))
        .filter(col("hits") >= fraction * threshold)
    )
    return (
        hot_seeds.orderBy(desc("hits"), "seed")
        .limit(_MAX_HOT_ANCHORS)
        .toArrow()["seed"]
        .to_numpy()
        .view(np.uint64)
    )


def _encode_run(run: Suffixes) -> bytes:
    lcp = compute_lcp_array(run.after)
    tails = lcp_merge.front_encode(run.after, run.n_after, lcp)
    left_context = run.before[prefix_mask(run.n_before, run.before.shape[1])]
    return pack_arrays(
        run.doc_id,
        run.anchor,
        run.n_after,
        run.n_before,
        run.is_split,
        lcp,
        tails,
        left_context,
    )


def _merge_encoded_runs(
    scheme: AnchorScheme, encoded_runs: pa.ChunkedArray
) -> tuple[Suffixes, np.ndarray, np.ndarray]:
    """Decode and merge runs, returning the suffixes, their sort order and the LCP array in that order."""
    (
        doc_id,
        anchor,
        n_after,
        n_before,
        is_split,
        lcp,
        tails,
        left_context,
    ), run_sizes = unpack_column(encoded_runs)
    after = lcp_merge.front_decode(
        tails, n_after, lcp, scheme.length + lcp_merge.PADDING_BYTES
    )
    before = lcp_merge.front_decode(
        left_context, n_before, np.zeros_like(lcp), scheme.reach
    )
    suffixes = Suffixes(
        doc_id, anchor, n_after, n_before, is_split, after[:, : scheme.length], before
    )
    return suffixes, *lcp_merge.merge_runs(after, lcp, run_sizes)


def _partition_run(
    suffixes: Suffixes, order: np.ndarray, addresses: np.ndarray
) -> list[ShuffleMessage]:
    """Partition the suffixes selected by ``order`` into one front-coded run per destination address."""
    order = order[np.argsort(addresses[order], kind="stable")]
    return [
        (addresses[order[part.start]], _encode_run(suffixes[order[part]]))
        for part in runs(addresses[order])
    ]


def _sort_and_deduplicate(suffixes: Suffixes) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the sort order of the distinct suffixes, keeping each one's first occurrence in its earliest document.

    The dropped duplicates are returned as matches.
    """
    keys = as_byte_strings(np.hstack([suffixes.after, suffixes.before]))
    order = np.argsort(keys, kind="stable")
    group_starts = run_starts(
        keys[order], suffixes.n_after[order], suffixes.n_before[order]
    )
    group_ids = parent_indices(np.diff(group_starts, append=len(order)))
    is_repeat = _has_earlier_document(suffixes.doc_id[order], group_ids)
    repeat_rows = order[is_repeat]
    earliest_rows = order[~is_repeat]
    group_ids = group_ids[~is_repeat]
    order = earliest_rows[run_starts(group_ids)]
    is_self_match = earliest_rows != order[group_ids]

    starts = suffixes.anchor.astype(np.int64) - suffixes.n_before
    windows = suffixes.doc_id, starts, starts + suffixes.window_counts()
    repeats = _repeats(*(values[repeat_rows] for values in windows))
    self_matches = _merge_consecutive_matches(
        *(values[earliest_rows[is_self_match]] for values in windows),
        starts[order[group_ids[is_self_match]]],
    )
    return order, list(map(np.append, repeats, self_matches))


def _drop_repeated_windows(
    suffixes: Suffixes, order: np.ndarray, lcp: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Drop repeated split windows from a merged order, returning the remaining order and the dropped matches.

    The most frequent windows occur in every run, so each shuffle stage deduplicates them again.
    """
    group_ids = np.cumsum(lcp < suffixes.after.shape[1])
    is_split = suffixes.is_split[order]
    doc_id = suffixes.doc_id[order]
    is_repeat = np.zeros(len(order), bool)
    is_repeat[is_split] = _has_earlier_document(doc_id[is_split], group_ids[is_split])
    repeats = suffixes[order[is_repeat]]
    return order[~is_repeat], _repeats(
        repeats.doc_id, repeats.anchor, repeats.anchor + 1
    )


def _generate_unsorted_runs(
    suffix_batches: Iterator[Suffixes],
    scheme: AnchorScheme,
    hot_hashes: np.ndarray,
    run_size: int,
) -> Iterator[Suffixes]:
    """Yield runs of about ``run_size`` suffixes, splitting those with hot anchors into single windows."""
    buffer, count = [], 0
    for suffixes in suffix_batches:
        is_hot = isin_sorted(scheme.hashes(suffixes), hot_hashes)
        buffer += (
            suffixes[np.flatnonzero(~is_hot)],
            suffixes[np.flatnonzero(is_hot)].single_windows(),
        )
        if (count := count + len(buffer[-2]) + len(buffer[-1])) >= run_size:
            run = Suffixes.joined(buffer)
            buffer = []
            count = 0
            yield run
    if count:
        yield Suffixes.joined(buffer)


def _find_repeated_windows(suffixes: Suffixes, lcp: np.ndarray) -> list[np.ndarray]:
    """Return matches for all windows that occur in an earlier document. The suffixes must be sorted.

    Windows starting ``offset`` bytes before their anchors are equal if they share an LCP interval of
    sufficient depth both when sorted by suffix and when sorted by the preceding bytes.
    """
    length = suffixes.after.shape[1]
    max_offset = suffixes.before.shape[1]
    backward_order = np.argsort(as_byte_strings(suffixes.before), kind="stable")
    backward_lcp = compute_lcp_array(suffixes.before[backward_order])
    backward_rank = np.argsort(backward_order)
    is_repeat = np.zeros((len(suffixes), max_offset + 2), bool)
    for offset in range(max_offset + 1):
        rows = np.flatnonzero(
            (suffixes.n_before >= offset) & (suffixes.n_after >= length - offset)
        )
        window_keys = (
            np.cumsum(lcp < length - offset)[rows] << 32
            | np.cumsum(backward_lcp < offset)[backward_rank[rows]]
        )
        is_repeat[rows, max_offset - offset] = _has_earlier_document(
            suffixes.doc_id[rows], window_keys
        )
    starts, ends = find_true_runs(is_repeat.ravel())
    row, column = np.divmod(starts, max_offset + 2)
    window_starts = suffixes.anchor[row] - max_offset + column
    return _repeats(suffixes.doc_id[row], window_starts, window_starts + ends - starts)


def _find_repeats_in_bucket(
    scheme: AnchorScheme, encoded_runs: pa.ChunkedArray
) -> list[np.ndarray]:
    suffixes, order, lcp = _merge_encoded_runs(scheme, encoded_runs)
    # Most suffixes can be pruned: their LCP with both neighbours is too short for even their first window to match.
    min_lcp = scheme.length - suffixes.n_before[order]
    candidates = np.flatnonzero(np.maximum(lcp, np.append(lcp[1:], 0)) >= min_lcp)
    lcp = np.minimum.reduceat(np.append(lcp, 0), np.append(0, candidates + 1))[:-1]
    return _find_repeated_windows(suffixes[order[candidates]], lcp)


def _find_matches(
    docs: DataFrame, scheme: AnchorScheme, run_suffixes: int, max_fan_out: int
) -> DataFrame:
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "binary(text) AS text").dropna()
    expected_runs = math.ceil(
        corpus_size(texts)[1] * 2 / (scheme.reach + 2) / run_suffixes
    )
    route = Route.to(
        max(texts.sparkSession.sparkContext.defaultParallelism, expected_runs),
        max_fan_out,
    )
    hot_hashes = np.sort(_find_hot_anchors(texts, scheme, run_suffixes))

    def sort_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for suffixes in _generate_unsorted_runs(
            scheme.suffixes(batches), scheme, hot_hashes, run_suffixes
        ):
            (order, matches), hashes = _sort_and_deduplicate(suffixes), scheme.hashes(
                suffixes
            )
            sender = int(hashes.sum() % route.buckets)
            outgoing = _partition_run(
                suffixes, order, route.next_addresses(0, sender, hashes)
            )
            yield to_message_batch([(-1 - sender, pack_arrays(*matches)), *outgoing])

    def merge_and_repartition(
        stage: int, address: int, encoded_runs: pa.ChunkedArray
    ) -> list[ShuffleMessage]:
        suffixes, order, lcp = _merge_encoded_runs(scheme, encoded_runs)
        order, matches = _drop_repeated_windows(suffixes, order, lcp)
        outgoing = _partition_run(
            suffixes,
            order,
            route.next_addresses(stage, address, scheme.hashes(suffixes)),
        )
        return [(-1 - address, pack_arrays(*matches)), *outgoing]

    def find_bucket_matches(bucket: pa.Table) -> pa.Table:
        is_precomputed = bucket["address"][0].as_py() < 0
        matches = (
            unpack_column(bucket["content"])[0]
            if is_precomputed
            else _find_repeats_in_bucket(scheme, bucket["content"])
        )
        return pa.table(matches, _MATCH_COLUMNS)

    # Sort so that a retried task produces identical runs: some buckets may have read the first attempt's output.
    messages = texts.sortWithinPartitions("doc_id", "text").mapInArrow(
        sort_runs, MESSAGE_SCHEMA
    )
    for stage in range(1, route.legs):
        messages = shuffle_and_apply(messages, partial(merge_and_repartition, stage))
    return group_by_address(messages).applyInArrow(
        find_bucket_matches, ", ".join(f"{name} long" for name in _MATCH_COLUMNS)
    )


def _compute_removed_spans(
    matches: pa.Array, text_sizes: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Resolve each text's matches into maximal byte spans to remove, returned as (row, start, end) arrays."""
    row, offsets = parent_indices(
        matches.value_lengths().fill_null(0).to_numpy()
    ), sizes_to_offsets(text_sizes)
    starts, ends, same_as = (field.to_numpy() for field in matches.flatten().flatten())
    # A match can be out of bounds only if a longer text has the same doc_id.
    counts = np.where(
        np.maximum(starts, same_as) + ends - starts + length - 1 <= text_sizes[row],
        ends - starts,
        0,
    )
    is_repeat = np.zeros(offsets[-1], bool)
    is_repeat[
        concat_ranges(offsets[row] + starts, counts * (same_as == _REPEAT_SENTINEL))
    ] = True
    copies, originals = (
        concat_ranges(offsets[row] + positions, counts * (same_as != _REPEAT_SENTINEL))
        for positions in (starts, same_as)
    )
    is_repeat[copies[is_repeat[originals]]] = True
    starts, ends = find_true_runs(is_repeat)
    row = np.searchsorted(offsets, starts, "right") - 1
    return merge_intervals(row, starts - offsets[row], ends - offsets[row] + length - 1)


def _remove_spans(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for docs in (batch[rows] for batch in batches for rows in chunks(batch["text"])):
        texts = docs["text"].to_pylist()
        row, starts, ends = _compute_removed_spans(
            docs["findings"], np.array([len(text) for text in texts]), length
        )
        for part in runs(row):
            text, retained_spans = texts[row[part.start]], zip(
                [0, *ends[part]], [*starts[part], None], strict=True
            )
            texts[row[part.start]] = b"".join(
                text[start:end] for start, end in retained_spans
            )
        removed_spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        removed_spans = to_list_array(
            removed_spans, np.bincount(row, minlength=len(texts))
        )
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"],
                "removed": removed_spans,
                "kept": pa.array(texts, pa.binary()),
            }
        )


def remove_repeated_substrings(
    docs: DataFrame,
    length: int = WINDOW_BYTES,
    run_suffixes: int = RUN_SUFFIXES,
    max_fan_out: int = MAX_FAN_OUT,
) -> DataFrame:
    """Remove every substring of ``length`` bytes that also occurs in a document with a smaller ``doc_id``.

    Returns one row per row of ``docs``: doc_id; ``removed``, the maximal removed spans as UTF-8 byte offsets; and
    ``kept``, the remaining bytes, which may be cut mid-character. Repeats are detected on the original input.

    Null text is treated as empty, and long texts are never truncated. Repetition within a document does not
    count. Rows with the same doc_id are treated as one document and have the same spans removed. Rows with a null
    doc_id are left intact and do not affect other rows. Other columns are ignored; empty input returns no rows.
    """
    if not 2 <= length <= 255:
        raise ValueError("length must be from 2 to 255 bytes")
    matches = _find_matches(docs, AnchorScheme(length), run_suffixes, max_fan_out)
    matches = settle(
        matches.groupBy("doc_id").agg(
            collect_set(struct(*_MATCH_COLUMNS[1:])).alias("findings")
        )
    )
    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(binary(text), X'') AS text"
    )
    output_schema = (
        "doc_id long, removed array<struct<start: long, end: long>>, kept binary"
    )
    return salted_join(texts, matches, ["doc_id"]).mapInArrow(
        partial(_remove_spans, length), output_schema
    )
