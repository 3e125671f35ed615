"""Estimate the guesses needed to crack a password from its minimum-cost segmentation into common patterns.

Based on Wheeler, "zxcvbn: Low-Budget Password Strength Estimation" (USENIX Security 2016). Costs are
log10 guess counts, so they are additive across segments. Runs in time linear in the password length.
"""

import math
import re
import string
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

# The most common words in passwords and password placeholders, most likely first.
COMMON_PASSWORD_WORDS = """password 123456 admin secret changeme qwerty letmein welcome example test default root user
    login pass token key api your my here none null true false dummy sample placeholder redacted todo master
    iloveyou dragon monkey football sunshine princess summer winter spring autumn""".split()
# US keyboard rows, unshifted and shifted. A key is adjacent to the two keys above it, in the same and next column.
_KEYBOARD_ROWS = ("`1234567890-=", " qwertyuiop[]\\", " asdfghjkl;'", " zxcvbnm,./")
_SHIFTED_KEYBOARD_ROWS = (
    "~!@#$%^&*()_+",
    " QWERTYUIOP{}|",
    ' ASDFGHJKL:"',
    " ZXCVBNM<>?",
)
_KEY_POSITIONS = {
    key: (row, column)
    for rows in (_KEYBOARD_ROWS, _SHIFTED_KEYBOARD_ROWS)
    for row, keys in enumerate(rows)
    for column, key in enumerate(keys)
    if key != " "
}
_ADJACENT_KEY_OFFSETS = {(0, 1), (0, -1), (-1, 0), (-1, 1), (1, 0), (1, -1)}
# Maps leetspeak digits and symbols to the letters they replace.
_LEET_SUBSTITUTIONS = dict(zip("4@310$57", "aaeiosst", strict=True))

_DAY = "(?:0[1-9]|[12][0-9]|3[01])"
_MONTH = "(?:0[1-9]|1[0-2])"
_YEAR = "(?:19|20)[0-9]{2}"
# The regex for each date format, with the size of an attacker's search space for that format.
_DATE_PATTERNS = (
    (re.compile(f"(?=({_YEAR}))"), 100),
    (re.compile(rf"(?=({_YEAR}([-/._]?){_MONTH}\2{_DAY}))"), 36_500),
    (re.compile(rf"(?=({_DAY}([-/._]?){_MONTH}\2(?:{_YEAR}|[0-9]{{2}})))"), 36_500),
    (re.compile(rf"(?=({_MONTH}([-/._]?){_DAY}\2(?:{_YEAR}|[0-9]{{2}})))"), 36_500),
)
_REPEAT_PATTERNS = (
    re.compile(r"(.{1,32}?)\1++", re.DOTALL),
    re.compile(r"(.{2,32})\1++", re.DOTALL),
)
# Brute-force alphabet size per character class: digits, letters, the four word separators, and everything else.
_ALPHABET_SIZES = (
    dict.fromkeys(string.digits, 10)
    | dict.fromkeys(string.ascii_letters, 26)
    | dict.fromkeys("_-. ", 4)
)
_DEFAULT_ALPHABET_SIZE = 33
# Penalty for guessing the pattern type, added for every segment after the first.
PATTERN_CHOICE_COST = math.log10(5)


class Segment(NamedTuple):
    pattern: str
    start: int
    end: int
    cost: float


def brute_force_cost(characters: str) -> float:
    return sum(
        math.log10(_ALPHABET_SIZES.get(char, _DEFAULT_ALPHABET_SIZE))
        for char in characters
    )


def _find_dates(password: str) -> Iterator[Segment]:
    for pattern, guesses in _DATE_PATTERNS:
        for match in pattern.finditer(password):
            yield Segment(
                "date",
                *match.span(1),
                math.log10(guesses if match[1].isdigit() else 4 * guesses),
            )


def _find_keyboard_walks(password: str) -> Iterator[Segment]:
    """Yield runs of 3 to 16 adjacent keys. Guesses multiply by the direction count per turn and double if shift is used."""
    positions = [_KEY_POSITIONS.get(char) for char in password]
    steps = [a and b and (b[0] - a[0], b[1] - a[1]) for a, b in pairwise(positions)]
    for start in range(len(steps)):
        guesses = len(_KEY_POSITIONS) / 2
        for i in range(start, min(len(steps), start + 15)):
            if steps[i] not in _ADJACENT_KEY_OFFSETS:
                break
            guesses *= (
                1
                if i > start and steps[i] == steps[i - 1]
                else len(_ADJACENT_KEY_OFFSETS)
            )
            if len(keys := password[start : i + 2]) >= 3:
                is_shifted = any(
                    key in row for row in _SHIFTED_KEYBOARD_ROWS for key in keys
                )
                yield Segment(
                    "keyboard",
                    start,
                    i + 2,
                    math.log10(guesses * len(keys) * (1 + is_shifted)),
                )


class GuessModel:
    """Guess cost model for an attacker who tries a dictionary of lowercase ``words`` in the given order."""

    def __init__(self, words: Iterable[str] = COMMON_PASSWORD_WORDS):
        self._ranks = {word: rank for rank, word in enumerate(dict.fromkeys(words), 1)}
        self._beginnings = {
            word[:end] for word in self._ranks for end in range(1, len(word) + 1)
        }

    def _words(self, password: str) -> Iterator[Segment]:
        """Yield dictionary matches. Each capital or leet substitution doubles the guesses; all caps counts as one capital."""
        lowercased = "".join(char.lower()[0] for char in password)
        for variant in dict.fromkeys(
            [
                lowercased,
                "".join(_LEET_SUBSTITUTIONS.get(char, char) for char in lowercased),
            ]
        ):
            for start in range(len(password)):
                end = start + 1
                while (
                    end <= len(password)
                    and (word := variant[start:end]) in self._beginnings
                ):
                    if word in self._ranks:
                        token = password[start:end]
                        capitals = (
                            1 if token.isupper() else sum(map(str.isupper, token))
                        )
                        substitutions = sum(
                            a != b
                            for a, b in zip(word, lowercased[start:end], strict=True)
                        )
                        yield Segment(
                            "word",
                            start,
                            end,
                            math.log10(
                                (self._ranks[word] + 1) << capitals + substitutions
                            ),
                        )
                    end += 1

    def _repeats(self, password: str) -> Iterator[Segment]:
        unit_costs: dict[str, float] = {}
        for match in (
            match
            for pattern in _REPEAT_PATTERNS
            for match in pattern.finditer(password)
        ):
            if match[1] not in unit_costs:
                unit_costs[match[1]] = self.cheapest(match[1])[0]
            yield Segment(
                "repeat",
                *match.span(),
                unit_costs[match[1]] + math.log10(len(match[0]) / len(match[1])),
            )

    def patterns(self, password: str) -> list[Segment]:
        return [
            *self._words(password),
            *_find_dates(password),
            *self._repeats(password),
            *_find_keyboard_walks(password),
        ]

    def cheapest(self, password: str) -> tuple[float, list[Segment]]:
        """Return the minimum guess cost and its segmentation, falling back to brute force for unmatched characters."""
        segments_by_end = defaultdict(list)
        for segment in self.patterns(password):
            segments_by_end[segment.end].append(segment)
        # ``best`` holds each prefix's minimum cost and last segment. ``best_brute_force`` is the best ending in brute force.
        best = [(-PATTERN_CHOICE_COST, 0, "")]
        best_brute_force = (math.inf, 0)
        for end, char in enumerate(password, 1):
            cost, start = min(
                best_brute_force, (best[-1][0] + PATTERN_CHOICE_COST, end - 1)
            )
            best_brute_force = cost + brute_force_cost(char), start
            candidates = (
                (best[s.start][0] + PATTERN_CHOICE_COST + s.cost, s.start, s.pattern)
                for s in segments_by_end.get(end, ())
            )
            best.append(min([(*best_brute_force, "brute_force"), *candidates]))
        segments, end = [], len(password)
        while end:
            cost, start, pattern = best[end]
            segments.append(
                Segment(
                    pattern, start, end, cost - best[start][0] - PATTERN_CHOICE_COST
                )
            )
            end = start
        return max(best[-1][0], 0.0), segments[::-1]
