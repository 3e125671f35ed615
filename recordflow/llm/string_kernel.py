"""Gap-weighted subsequence kernel between words (Lodhi et al., JMLR 2002).

A word's features are its three-character subsequences, including start and end markers. Each occurrence
is down-weighted for every character it skips, and occurrences with large gaps are pruned, so a word
with an inserted, doubled or missing letter stays similar to the original. The kernel is the cosine
similarity of two feature vectors, raised to a power to keep unrelated words near zero.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np

from recordflow.llm.arrays import (
    mix,
    sizes_to_offsets,
    parent_indices,
    batch_slices,
    concat_ranges,
    run_starts,
)

_DECAY = 0.6
_POWER = 3
_MAX_SKIP = 3
# Width of a subsequence's feature hash, in bits.
_FEATURE_BITS = 20
_CHARACTER_BATCH_SIZE = 4_000


def _extract_features(
    words: Sequence[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the words' L2-normalized sparse feature vectors as (word index, feature ID, weight) arrays."""
    codes = np.frombuffer(
        "".join(f"^{word}$" for word in words).encode("utf-32-le"), "<u4"
    ).astype(np.uint64)
    word_ids = parent_indices([len(word) + 2 for word in words]).view(np.uint64)
    entries = []
    for gap in range(_MAX_SKIP + 1):
        starts = np.flatnonzero(word_ids[: -gap - 2] == word_ids[gap + 2 :])
        for middle in range(1, gap + 2):
            feature_ids = mix(
                codes[starts] << 42
                | codes[starts + middle] << 21
                | codes[starts + gap + 2]
            )
            entries.append(
                (word_ids[starts] << _FEATURE_BITS | feature_ids >> 64 - _FEATURE_BITS)
                << 4
                | gap
            )
    entries = np.sort(np.concatenate(entries)).view(np.int64)
    group_starts = run_starts(entries >> 4)
    weights = np.add.reduceat(
        (_DECAY ** np.arange(_MAX_SKIP + 1))[entries & 15], group_starts
    )
    word_ids, feature_ids = np.divmod(entries[group_starts] >> 4, 1 << _FEATURE_BITS)
    return (
        word_ids,
        feature_ids,
        weights / np.sqrt(np.bincount(word_ids, weights**2))[word_ids],
    )


class LandmarkKernel:
    """Evaluate the kernel between words and fixed landmarks using an inverted index of landmark features."""

    def __init__(self, landmarks: Sequence[str]):
        landmark_ids, feature_ids, weights = _extract_features(landmarks)
        order = np.argsort(feature_ids, kind="stable")
        self._landmark = landmark_ids[order]
        self._weights = weights[order]
        self._size = len(landmarks)
        self._bounds = sizes_to_offsets(
            np.bincount(feature_ids, minlength=1 << _FEATURE_BITS)
        ).astype(np.int32)

    def blocks(self, words: Sequence[str]) -> Iterator[np.ndarray]:
        """Yield the word-by-landmark kernel matrix in blocks of a few hundred rows."""
        for batch in batch_slices(
            np.array([len(word) + 2 for word in words]), _CHARACTER_BATCH_SIZE
        ):
            word_ids, feature_ids, weights = _extract_features(words[batch])
            starts = self._bounds[feature_ids]
            sizes = self._bounds[feature_ids + 1] - starts
            postings = concat_ranges(starts, sizes)
            flat_indices = (
                np.repeat(word_ids * self._size, sizes) + self._landmark[postings]
            )
            products = np.repeat(weights, sizes) * self._weights[postings]
            cosines = np.bincount(
                flat_indices, products, (batch.stop - batch.start) * self._size
            ).astype(np.float32)
            yield math.prod([cosines] * _POWER).reshape(-1, self._size)

    def matrix(self, words: Sequence[str]) -> np.ndarray:
        return np.vstack([np.empty((0, self._size), np.float32), *self.blocks(words)])

    def combined(self, words: Sequence[str], coefficients: np.ndarray) -> np.ndarray:
        """Compute ``matrix(words) @ coefficients`` row by row, so a word's result is independent of its batch."""
        return np.concatenate(
            [
                [],
                *(
                    np.einsum("wl,l->w", block, coefficients)
                    for block in self.blocks(words)
                ),
            ]
        )
