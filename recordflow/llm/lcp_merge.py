"""Front coding of sorted runs, and a multiway merge using LCP-aware loser trees.

Based on Bingmann, Sanders and Schimek, "Communication-Efficient String Sorting" (IPDPS 2020). Strings
are the rows of a zero-padded byte matrix. A run's ``lcp`` array holds the length of each row's longest
common prefix (LCP) with the previous row. A merge is partitioned by key range into many small
independent merges, whose trees advance in lockstep so that operations are vectorized across them.
"""

import numpy as np

from recordflow.llm.arrays import parent_indices, concat_ranges, run_starts

# Number of trailing padding columns in matrices to be merged, needed for eight-byte reads and row numbers.
PADDING_BYTES = 8

_FAN_IN = 16
_ROWS_PER_KEY_RANGE = 256
_EXHAUSTED = -1


def as_byte_strings(rows: np.ndarray) -> np.ndarray:
    """View a contiguous byte matrix as fixed-width strings, so that whole rows can be sorted and compared."""
    return rows.view(f"S{rows.shape[1]}").ravel()


def common_prefix_lengths(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the common prefix length, in bytes, of each pair of corresponding rows in ``a`` and ``b``."""
    mismatches = np.ones((len(a), a.shape[1] + 1), bool)
    np.not_equal(a, b, out=mismatches[:, :-1])
    return mismatches.argmax(axis=1)


def compute_lcp_array(rows: np.ndarray) -> np.ndarray:
    lcp = np.zeros(len(rows), np.uint8)
    lcp[1:] = common_prefix_lengths(rows[:-1], rows[1:])
    return lcp


def prefix_mask(lengths: np.ndarray, width: int) -> np.ndarray:
    """Return a mask selecting the first ``lengths`` bytes of each row."""
    return np.tri(width + 1, width, -1, bool).take(lengths, axis=0)


def front_encode(rows: np.ndarray, lengths: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Strip each string's common prefix with the previous string and concatenate the remaining suffixes."""
    return rows[prefix_mask(lengths, rows.shape[1]) > prefix_mask(lcp, rows.shape[1])]


def front_decode(
    suffixes: np.ndarray, lengths: np.ndarray, lcp: np.ndarray, width: int
) -> np.ndarray:
    """Reconstruct the matrix encoded by ``front_encode``, with ``width`` columns."""
    rows = np.zeros((len(lengths), width), np.uint8)
    rows[prefix_mask(lengths, width) > prefix_mask(lcp, width)] = suffixes
    fill_rows = np.arange(len(rows))
    for column in range(lcp.max(initial=0)):
        fill_rows = fill_rows[lcp[fill_rows] > column]
        is_run_start = np.diff(fill_rows, prepend=-1) > 1
        rows[fill_rows, column] = rows[
            np.maximum.accumulate(fill_rows * is_run_start) - 1, column
        ]
    return rows


class _LoserTrees:
    """A batch of loser trees, one per row of ``heads`` and ``ends``, which hold the bounds of each leaf's run.

    Each candidate is a leaf, tracked with the LCP of its head row and the tree's last output.
    Each internal node stores the loser of its comparison and the loser's LCP with the winner.
    """

    def __init__(
        self, rows: np.ndarray, lcp: np.ndarray, heads: np.ndarray, ends: np.ndarray
    ):
        self._stride = rows.shape[1]
        self._depth = rows.shape[1] - PADDING_BYTES
        self._eight_bytes = np.ndarray(rows.size - 7, "<u8", rows, strides=1)
        self._shared = np.append(lcp, 0).astype(np.int64)
        self._heads = heads.flatten()
        self._ends = ends.ravel()
        self._leaves = heads.shape[1]
        self._losers, self._loser_known = np.zeros((2, heads.size), np.int64)

        candidates = np.arange(heads.size)
        candidate_lcp = np.where(self._heads < self._ends, 0, _EXHAUSTED)
        while (width := len(candidates) // len(heads) // 2) > 0:
            nodes = (
                np.arange(0, heads.size, self._leaves)[:, None]
                + np.arange(width, 2 * width)
            ).ravel()
            self._losers[nodes], self._loser_known[nodes] = (
                candidates[1::2],
                candidate_lcp[1::2],
            )
            candidates, candidate_lcp = self._play(
                nodes, candidates[::2], candidate_lcp[::2]
            )
        self._winners = candidates
        self._winner_known = candidate_lcp

    def _compare(
        self, a: np.ndarray, b: np.ndarray, known_lcp: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return whether row ``a`` sorts no later than ``b``, and their LCP. Skips the first ``known_lcp`` bytes."""
        left = self._eight_bytes[a * self._stride + known_lcp]
        right = self._eight_bytes[b * self._stride + known_lcp]
        diff_bits = left ^ right
        lcp = np.minimum(
            known_lcp + (np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3),
            self._depth,
        )
        a_is_first = left.byteswap() <= right.byteswap()
        if len(tied := np.flatnonzero((diff_bits == 0) & (lcp < self._depth))):
            a_is_first[tied], lcp[tied] = self._compare(a[tied], b[tied], lcp[tied])
        return a_is_first, lcp

    def _play(
        self, nodes: np.ndarray, candidates: np.ndarray, lcp: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compare each candidate with its node's stored loser. The longer LCP wins; only ties need to read bytes."""
        opponents = self._losers[nodes]
        opponent_lcp = self._loser_known[nodes]
        wins = lcp > opponent_lcp
        pair_lcp = np.minimum(lcp, opponent_lcp)
        if len(tied := np.flatnonzero((lcp == opponent_lcp) & (lcp != _EXHAUSTED))):
            heads = self._heads[candidates[tied]], self._heads[opponents[tied]]
            wins[tied], pair_lcp[tied] = self._compare(*heads, lcp[tied])
        winners = np.where(wins, candidates, opponents)
        self._losers[nodes], self._loser_known[nodes] = (
            candidates + opponents - winners,
            pair_lcp,
        )
        return winners, np.maximum(lcp, opponent_lcp)

    def pop(self, n_trees: int) -> tuple[np.ndarray, np.ndarray]:
        """Pop the next row index, and its LCP with the previous output, from each of the first ``n_trees`` trees."""
        candidates = self._winners[:n_trees]
        output_lcp = self._winner_known[:n_trees]
        rows = self._heads[candidates]
        self._heads[candidates] = next_rows = rows + 1
        candidate_lcp = np.where(
            next_rows < self._ends[candidates], self._shared[next_rows], _EXHAUSTED
        )
        tree_offsets = np.arange(0, n_trees * self._leaves, self._leaves)
        leaf_nodes = candidates - tree_offsets + self._leaves
        for level in range(1, self._leaves.bit_length()):
            candidates, candidate_lcp = self._play(
                tree_offsets + (leaf_nodes >> level), candidates, candidate_lcp
            )
        self._winners, self._winner_known = candidates, candidate_lcp
        return rows, output_lcp


def _merge_pass(
    rows: np.ndarray, lcp: np.ndarray, starts: np.ndarray, leaf_ids: np.ndarray
):
    """Merge the runs that begin at ``starts``. Each run with leaf ID 0 starts a new tree."""
    tree_ids = np.cumsum(leaf_ids == 0) - 1
    tree_starts = starts[leaf_ids == 0]
    heads, ends = np.zeros(
        (2, len(tree_starts), 1 << int(leaf_ids.max()).bit_length()), np.int64
    )
    heads[tree_ids, leaf_ids], ends[tree_ids, leaf_ids] = starts, np.append(
        starts[1:], len(rows)
    )
    sizes = np.diff(tree_starts, append=len(rows))
    largest_first = np.argsort(-sizes)
    trees = _LoserTrees(rows, lcp, heads[largest_first], ends[largest_first])
    tree_starts = tree_starts[largest_first]
    order = np.empty(len(rows), np.int64)
    merged_lcp = np.empty_like(lcp)
    for step, n_active in enumerate(
        (len(sizes) - np.cumsum(np.bincount(sizes)))[:-1].tolist()
    ):
        positions = tree_starts[:n_active] + step
        order[positions], merged_lcp[positions] = trees.pop(n_active)
    return order, merged_lcp


def merge_runs(
    rows: np.ndarray, lcp: np.ndarray, run_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge consecutive sorted runs and return the row indices in sorted order and the merged LCP array.

    The last ``PADDING_BYTES`` columns are not part of the strings and are overwritten.
    """
    # Append row numbers to make keys unique, so that splitters can divide duplicate strings across key ranges.
    rows[:, -4:] = np.arange(len(rows), dtype=">u4").view(np.uint8).reshape(-1, 4)
    keys = as_byte_strings(rows)
    sample = np.sort(
        np.random.default_rng(0).choice(keys, 16 * len(keys) // _ROWS_PER_KEY_RANGE)
    )
    key_range = np.searchsorted(sample[16::16], keys)
    order = np.argsort(key_range, kind="stable")
    key_range, lcp = key_range[order], lcp[order]
    starts = run_starts(key_range, parent_indices(run_sizes)[order])
    while len(first_runs := run_starts(key_range[starts])) < len(starts):
        leaf_ids = (
            concat_ranges(
                np.zeros_like(first_runs), np.diff(first_runs, append=len(starts))
            )
            % _FAN_IN
        )
        merged_order, lcp = _merge_pass(rows.take(order, axis=0), lcp, starts, leaf_ids)
        order = order[merged_order]
        starts = starts[leaf_ids == 0]
    strings = rows[:, :-PADDING_BYTES]
    lcp[starts[1:]] = common_prefix_lengths(
        strings[order[starts[1:] - 1]], strings[order[starts[1:]]]
    )
    return order, lcp
