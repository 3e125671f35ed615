"""Text spans reported by the personal data and secret scanners. Offsets are in code points."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import pyarrow as pa

SPANS_TYPE = "array<struct<kind: string, start: long, end: long, replacement: string>>"
SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "replacement": pa.string(),
        }
    )
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    replacement: str

    @classmethod
    def masked(cls, kind: str, start: int, end: int) -> "Span":
        """Create a span whose replacement is a ``[KIND]`` placeholder."""
        return cls(kind, start, end, f"[{kind.upper()}]")


def sort_spans(spans: Iterable[Span], kinds: Sequence[str]) -> list[Span]:
    return sorted(spans, key=lambda span: (span.start, kinds.index(span.kind)))


def replace_spans(text: str, spans: Iterable[Span]) -> str:
    """Replace the given spans, which must be sorted. Overlapping spans are merged and use the first replacement."""
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], span.replacement]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
