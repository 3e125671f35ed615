"""Array helpers for the work inside tasks."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers one to one, with the finalizer of SplitMix64."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ascending distinct values, a position of each, and for each position the number of its value."""
    ascending, number = np.unique(values, return_inverse=True)
    example = np.empty(len(ascending), np.int64)
    example[number] = np.arange(len(values))
    return ascending, example, number


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Where each run of consecutive equal keys begins."""
    changes = np.ones(len(keys[0]), bool)
    changes[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(changes)


def runs(*keys: np.ndarray) -> Iterator[slice]:
    """The runs of consecutive equal keys."""
    return (
        slice(*ends) for ends in pairwise([*run_starts(*keys).tolist(), len(keys[0])])
    )


def batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive items whose sizes, leaving out that of the first, add up to less than ``limit``."""
    return runs(np.cumsum(sizes, dtype=np.int64) // limit)


def sizes_to_offsets(sizes) -> np.ndarray:
    """Where items of these sizes begin when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(sizes) -> np.ndarray:
    """For each position of items laid end to end, the number of its item."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``arange(start, start + size)`` for each pair, concatenated."""
    bounds = sizes_to_offsets(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def merge_intervals(
    keys: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unite each key's half-open spans where they overlap or touch. Positions lie below 2**32."""
    names, numbers = np.unique(keys, return_inverse=True)
    opens = np.sort((numbers << 32) + starts)
    closes = np.sort((numbers << 32) + ends)
    is_first = np.ones(len(opens), bool)
    is_first[1:] = opens[1:] > closes[:-1]
    opens = opens[is_first]
    closes = closes[np.roll(is_first, -1)]
    return names[opens >> 32], opens & 0xFFFFFFFF, closes & 0xFFFFFFFF


def isin_sorted(values: np.ndarray, ascending: np.ndarray) -> np.ndarray:
    """Which values occur in a sorted array."""
    if not len(ascending):
        return np.zeros(len(values), bool)
    return ascending.take(np.searchsorted(ascending, values), mode="clip") == values


def to_list_array(values, sizes) -> pa.ListArray:
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes).astype(np.int32), values)


def from_list_array(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The concatenated values and the sizes of lists that are not null."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return (
        lists.flatten().to_numpy(zero_copy_only=False),
        lists.value_lengths().to_numpy(),
    )
