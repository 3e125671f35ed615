"""Flat array representation of texts for vectorized tokenization and hashing."""

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, make_valid_utf8

from recordflow.llm.arrays import mix, sizes_to_offsets, parent_indices, batch_slices

# Bytes of text per chunk, chosen so that the working arrays fit in the CPU cache.
CHUNK_BYTES = 256 << 10

SPACE, WORD, SYMBOL = range(3)

_HASH_BASE = 0x9E3779B97F4A7C15


def _classify_char(char: str) -> int:
    return (
        SPACE
        if char.isspace()
        else WORD if unicodedata.category(char)[0] in "LMN" else SYMBOL
    )


# Code points beyond a lookup table use its last entry: they are treated as ideographs and are not lowercased.
_CHAR_CLASSES = np.array(
    [*(_classify_char(chr(code)) for code in range(0x20000)), WORD], np.uint8
)
_LOWERCASE_OFFSETS = np.array(
    [ord(chr(code).lower()[0]) - code for code in range(0x10000)], np.int32
)


def to_valid_text(text: Column | str) -> Column:
    """Sanitize a text column, replacing nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of consecutive rows with about ``chunk_bytes`` bytes of text. Longer texts are never split."""
    return batch_slices(pc.binary_length(texts).to_numpy(), chunk_bytes)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


@dataclass
class Chars:
    """Lowercased code points of concatenated, newline-terminated texts. ``bounds`` holds the text offsets."""

    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> "Chars":
        codes = np.frombuffer(
            "\n".join([*texts, ""]).encode("utf-32-le"), "<u4"
        ).astype(np.int64)
        codes += _LOWERCASE_OFFSETS.take(codes, mode="clip")
        return cls(codes, sizes_to_offsets([len(text) + 1 for text in texts]))

    @cached_property
    def kinds(self) -> np.ndarray:
        return _CHAR_CLASSES.take(self.codes, mode="clip")

    def without(self, positions: np.ndarray) -> "Chars":
        """Return a copy with the characters at the given ascending positions removed."""
        return Chars(
            np.delete(self.codes, positions),
            self.bounds - np.searchsorted(positions, self.bounds),
        )

    def counts(self, positions: np.ndarray) -> np.ndarray:
        """Count how many of the given ascending positions fall in each text."""
        return np.diff(np.searchsorted(positions, self.bounds))

    def rows(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each of the given ascending positions."""
        return parent_indices(self.counts(positions))

    def strings(self, starts: np.ndarray, ends: np.ndarray) -> list[str]:
        decoded = self.codes.astype("<u4").tobytes().decode("utf-32-le")
        return [
            decoded[start:end]
            for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
        ]

    @cached_property
    def _powers_and_sums(self) -> tuple[np.ndarray, np.ndarray]:
        powers = np.full(len(self.codes) + 1, _HASH_BASE, np.uint64).cumprod()
        prefix_sums = np.zeros_like(powers)
        np.cumsum((self.codes + 1).view(np.uint64) * powers[:-1], out=prefix_sums[1:])
        return powers, prefix_sums

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit polynomial hash of each span's characters, independent of the span's position."""
        powers, prefix_sums = self._powers_and_sums
        aligned_hashes = (prefix_sums[ends] - prefix_sums[starts]) * powers[
            len(self.codes) - starts
        ]
        return mix(
            aligned_hashes * np.uint64(pow(_HASH_BASE, -len(self.codes), 1 << 64))
        )
