"""Generalise a word to its broader term (hypernym), falling back to its prefix if none is known."""

from collections.abc import Mapping

import numpy as np

from recordflow.llm.arrays import isin_sorted, mix
from recordflow.llm.texts import Chars

_GENERALISED_PREFIX_LENGTH = 3


def _hash_words(words: list[str]) -> np.ndarray:
    chars = Chars.of(words)
    return chars.hashes(chars.bounds[:-1], chars.bounds[1:] - 1)


class Taxonomy:
    """Case-insensitive lookup from words to broader terms. A broader term with no parent maps to itself."""

    def __init__(self, broader_terms: Mapping[str, str]):
        words = [*broader_terms, *broader_terms.values()]
        terms = 2 * list(broader_terms.values())
        self._words, first_indices = np.unique(_hash_words(words), return_index=True)
        self._terms = [terms[index] for index in first_indices]
        self._term_hashes = _hash_words(self._terms)

    def general_hashes(
        self,
        chars: Chars,
        starts: np.ndarray,
        ends: np.ndarray,
        word_hashes: np.ndarray,
    ) -> np.ndarray:
        """Hash each span's generalised form. ``word_hashes`` holds the hashes of the original spans."""
        generalised_hashes = ~chars.hashes(
            starts, np.minimum(ends, starts + _GENERALISED_PREFIX_LENGTH)
        )
        known = np.flatnonzero(isin_sorted(word_hashes, self._words))
        generalised_hashes[known] = mix(
            self._term_hashes[np.searchsorted(self._words, word_hashes[known])]
        )
        return generalised_hashes

    def generalised(self, word: str, word_hash: np.uint64) -> str | None:
        """Return the word's broader term or masked prefix, or ``None`` if the replacement would not obscure it."""
        index = np.searchsorted(self._words, word_hash)
        if index < len(self._words) and self._words[index] == word_hash:
            return self._terms[index] if self._term_hashes[index] != word_hash else None
        return (
            f"{word[:_GENERALISED_PREFIX_LENGTH]}*"
            if len(word) > _GENERALISED_PREFIX_LENGTH + 1
            else None
        )
