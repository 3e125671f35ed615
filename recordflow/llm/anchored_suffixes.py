"""Sparse suffix sampling that still finds every repeated substring of a given length.

A window is any ``length`` consecutive bytes of a text. Each window is anchored at its minimizer, the short
substring with the lowest hash (Roberts et al., 2004). Identical windows have their anchor at the same offset,
and about twenty consecutive windows share an anchor. The suffixes at the anchors, each stored with a few
preceding bytes, therefore represent all windows losslessly at a fraction of the size.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from recordflow.llm.arrays import (
    mix,
    sizes_to_offsets,
    parent_indices,
    batch_slices,
    concat_ranges,
    run_starts,
)
from recordflow.llm.lcp_merge import prefix_mask

_TEXT_CHUNK_BYTES = 128 << 10


def _gather_padded_bytes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int
) -> np.ndarray:
    """Return one row of ``data`` bytes per (start, length) pair, zero-padded to ``width``."""
    padded = np.concatenate([data, np.zeros(width, np.uint8)])
    return sliding_window_view(padded, width)[starts] * prefix_mask(lengths, width)


def _hash_rows(rows: np.ndarray) -> np.ndarray:
    words = np.pad(rows, [(0, 0), (0, -rows.shape[1] % 8)]).view(np.uint64)
    hashes = np.zeros(len(rows), np.uint64)
    for word in words.T:
        hashes = mix(hashes + word)
    return hashes


@dataclass
class Suffixes:
    """A columnar batch of anchored suffixes, each representing the consecutive windows contained in its bytes.

    ``after`` holds the bytes starting at the anchor, and ``before`` holds the preceding bytes in reverse order.
    ``is_split`` marks single windows that were split off a hot (skewed) anchor.
    """

    doc_id: np.ndarray
    anchor: np.ndarray
    n_after: np.ndarray
    n_before: np.ndarray
    is_split: np.ndarray
    after: np.ndarray
    before: np.ndarray

    @classmethod
    def joined(cls, parts: list["Suffixes"]) -> "Suffixes":
        return cls(
            *map(
                np.concatenate,
                zip(*(vars(part).values() for part in parts), strict=True),
            )
        )

    def __len__(self) -> int:
        return len(self.doc_id)

    def __getitem__(self, rows: np.ndarray) -> "Suffixes":
        return Suffixes(*(field[rows] for field in vars(self).values()))

    def window_counts(self) -> np.ndarray:
        return self.n_before.astype(np.int64) + self.n_after - self.after.shape[1] + 1

    def single_windows(self) -> "Suffixes":
        """Explode into one suffix per window, anchored at the window's first byte."""
        length = self.after.shape[1]
        max_before = self.before.shape[1]
        counts = self.window_counts()
        rows = parent_indices(counts)
        anchor_offsets = concat_ranges(length - self.n_after.astype(np.int64), counts)
        windows = sliding_window_view(
            np.hstack([self.before[:, ::-1], self.after]), length, axis=1
        )
        zero_lengths = np.zeros(len(rows), np.uint8)
        return Suffixes(
            self.doc_id[rows],
            (self.anchor[rows] - anchor_offsets).astype(np.int32),
            zero_lengths + length,
            zero_lengths,
            np.ones(len(rows), bool),
            windows[rows, max_before - anchor_offsets],
            np.zeros((len(rows), max_before), np.uint8),
        )


@dataclass(frozen=True)
class AnchorScheme:
    """Minimizer scheme that anchors each window of ``length`` bytes at a substring of ``seed`` bytes."""

    length: int

    @property
    def seed(self) -> int:
        return min(12, self.length // 2)

    @property
    def reach(self) -> int:
        """Maximum offset of an anchor from the start of its window."""
        return self.length - self.seed

    def hashes(self, suffixes: Suffixes) -> np.ndarray:
        """Return the bucketing hash of each suffix. Suffixes that contain an identical window get the same hash."""
        hashes = _hash_rows(suffixes.after[:, : self.seed])
        hashes[suffixes.is_split] = _hash_rows(suffixes.after[suffixes.is_split])
        return hashes

    def _minimizers(self, data: np.ndarray) -> np.ndarray:
        """Return the start position of each window's lowest-hash seed, choosing the leftmost on ties."""
        num_seeds = len(data) - self.seed + 1
        hashes = np.zeros(num_seeds, np.uint32)
        for offset in range(self.seed):
            hashes += data[offset : offset + num_seeds]
            hashes *= 0x9E3779B1
        minima = hashes.astype(np.int64) << 31 | np.arange(num_seeds)
        covered = 1
        while step := min(covered, self.reach + 1 - covered):
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        return minima & 0x7FFFFFFF

    def _of_pieces(
        self, doc_ids: np.ndarray, chunk_starts: np.ndarray, chunks: list[memoryview]
    ) -> Suffixes:
        data = np.frombuffer(b"".join(chunks), np.uint8)
        offsets = sizes_to_offsets([len(chunk) for chunk in chunks])
        window_starts = concat_ranges(offsets[:-1], np.diff(offsets) - self.length + 1)
        anchors = self._minimizers(data)[window_starts]
        first_idx = run_starts(anchors)
        anchors = anchors[first_idx]
        last_idx = np.append(first_idx[1:], len(window_starts)) - 1
        n_before = anchors - window_starts[first_idx]
        n_after = window_starts[last_idx] + self.length - anchors
        chunk_idx = np.searchsorted(offsets, anchors, "right") - 1
        return Suffixes(
            doc_ids[chunk_idx],
            (anchors - offsets[chunk_idx] + chunk_starts[chunk_idx]).astype(np.int32),
            n_after.astype(np.uint8),
            n_before.astype(np.uint8),
            np.zeros(len(anchors), bool),
            _gather_padded_bytes(data, anchors, n_after, self.length),
            _gather_padded_bytes(data[::-1], len(data) - anchors, n_before, self.reach),
        )

    def suffixes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Suffixes]:
        """Yield the anchored suffixes of all texts, reading long texts in chunks that overlap by ``length - 1`` bytes."""
        for batch in batches:
            texts = [memoryview(text.as_buffer()) for text in batch["text"]]
            window_counts = np.array(
                [max(0, len(text) - self.length + 1) for text in texts], np.int64
            )
            n_chunks = -(-window_counts // _TEXT_CHUNK_BYTES)
            rows, starts = (
                parent_indices(n_chunks),
                concat_ranges(np.zeros_like(n_chunks), n_chunks) * _TEXT_CHUNK_BYTES,
            )
            chunk_size = _TEXT_CHUNK_BYTES + self.length - 1
            chunks = [
                texts[row][start : start + chunk_size]
                for row, start in zip(rows, starts, strict=True)
            ]
            doc_ids = batch["doc_id"].to_numpy()[rows]
            for batch_slice in batch_slices(
                np.array([len(chunk) for chunk in chunks]), _TEXT_CHUNK_BYTES
            ):
                yield self._of_pieces(
                    doc_ids[batch_slice], starts[batch_slice], chunks[batch_slice]
                )
