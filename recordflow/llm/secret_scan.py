"""Secret detection based on known patterns and on the guess cost of values in credential contexts.

A value after ``password:`` may be a leaked secret or a placeholder such as ``changeme`` or ``your_token_here``.
The two are distinguished by the number of guesses needed by an attacker who knows the corpus's frequent words.
"""

import re
import string
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, desc
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from recordflow.llm.guess_cost import COMMON_PASSWORD_WORDS, GuessModel
from recordflow.llm.spans import SPANS_TYPE, Span, sort_spans, replace_spans
from recordflow.llm.texts import chunks, to_valid_text

FIXED_PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*FIXED_PATTERN_KINDS, "credential")

_ASSIGNMENT = re.compile(
    r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)"""
)
_MIN_ASSIGNED_LENGTH = 12
_ACCESS_KEY = re.compile("AKIA[A-Z0-9]{14,}")
_HEX = re.compile("[0-9a-f]{16,}")

_SECRET_NAMES = "pass(?:word|wd|phrase|code)?|pwd|secret|token|credentials?|(?:api|access|secret|private|auth)[_-]?key"
_VALUE = r"""(?:"([^"\n]++)"|'([^'\n]++)'|([^\s"',;]++))"""
# Each alternative captures the credential value: after a key name, in a command-line option, in a header, or in a URL.
_CREDENTIAL = re.compile(
    rf"""(?ai)(?:{_SECRET_NAMES})["']?[ \t]*+(?:=>|:=|[:=])[ \t]*+{_VALUE}"""
    rf"|(?:--(?:{_SECRET_NAMES})|pass(?:word|phrase) is) ++{_VALUE}"
    r"|authorization: *+(?:bearer|basic) ++([\w+/.=~-]++)"
    r"|://[^\s/:@]++:([^\s/@]++)@"
)
# Every text with a finding matches this prefilter, which is much cheaper than the full scan.
_SECRET_PREFILTER = f"(?i:{_SECRET_NAMES}|authorization)|://|AKIA|[0-9a-f]{{16}}"

_WORD_COUNT_CHUNK_BYTES = 8 << 20
_CREDENTIALS_TYPE = "array<struct<start: long, end: long, log10_guesses: double, patterns: array<string>>>"


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in chunks(batch["text"], _WORD_COUNT_CHUNK_BYTES):
            tokens, counts = pc.value_counts(
                pc.ascii_split_whitespace(batch["text"][rows]).flatten()
            ).flatten()
            words = pc.utf8_lower(pc.ascii_trim(tokens, string.punctuation))
            yield pa.record_batch({"word": words, "uses": counts}).filter(
                pc.match_substring_regex(words, r"^\pL{3,24}$")
            )


def frequent_words(docs: DataFrame, limit: int) -> list[str]:
    """Return the top ``limit`` words of 3 to 24 letters by descending corpus frequency, breaking ties alphabetically."""
    word_counts = docs.select(to_valid_text("text").alias("text")).mapInArrow(
        _count_words, "word string, uses long"
    )
    word_counts = word_counts.groupBy("word").agg(F.sum("uses").alias("uses"))
    return (
        word_counts.orderBy(desc("uses"), "word")
        .limit(limit)
        .toArrow()["word"]
        .to_pylist()
    )


def _match_fixed_patterns(text: str) -> Iterator[Span]:
    for match in _ASSIGNMENT.finditer(text):
        if len(match[1]) >= _MIN_ASSIGNED_LENGTH:
            yield Span.masked("assign", *match.span())
    for kind, pattern in (("access", _ACCESS_KEY), ("hex", _HEX)):
        yield from (
            Span.masked(kind, *match.span()) for match in pattern.finditer(text)
        )


def _scan_text(
    text: str, model: GuessModel, min_log10_guesses: float
) -> tuple[list[Span], list[tuple], str | None]:
    credentials = []
    for match in _CREDENTIAL.finditer(text):
        cost, segments = model.cheapest(match[match.lastindex])
        credentials.append(
            (
                *match.span(match.lastindex),
                cost,
                [segment.pattern for segment in segments],
            )
        )
    credential_spans = (
        Span.masked("credential", start, end)
        for start, end, cost, _ in credentials
        if cost >= min_log10_guesses
    )
    spans = sort_spans([*_match_fixed_patterns(text), *credential_spans], KINDS)
    return spans, credentials, replace_spans(text, spans) if spans else None


def scan_secrets(
    docs: DataFrame, min_log10_guesses: float = 8.0, dictionary_words: int = 30_000
) -> DataFrame:
    """Add ``spans``, the ``credentials`` with their guess costs and patterns, and the ``redacted`` text to each row.

    Spans cover long values assigned to secret-like key names (including the name), access keys, long hexadecimal
    strings and, as 'credential', values in a credential context with a guess cost of at least ``min_log10_guesses``.
    The attacker's dictionary includes the ``dictionary_words`` most frequent words in the corpus.

    Null text has no spans and stays null, empty text stays empty, and long texts and values are not
    truncated. Duplicate rows get identical results. Existing columns with any of the three output names
    are overwritten; all others pass through. Empty input returns no rows.
    """
    words = [*COMMON_PASSWORD_WORDS, *frequent_words(docs, dictionary_words)]
    result_schema = StructType.fromDDL(
        f"spans {SPANS_TYPE}, credentials {_CREDENTIALS_TYPE}, text string"
    )
    result_type = to_arrow_type(result_schema)

    @arrow_udf(result_schema)
    def scan_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = GuessModel(words)
        for texts in batches:
            results = [([], [], None)] * len(texts)
            for row in pc.indices_nonzero(
                pc.match_substring_regex(texts, _SECRET_PREFILTER)
            ).to_pylist():
                results[row] = _scan_text(texts[row].as_py(), model, min_log10_guesses)
            yield pa.array(results, result_type)

    findings = scan_batches(to_valid_text("text"))
    redacted = coalesce(findings["text"], "text")
    return docs.withColumns(
        {
            "spans": findings["spans"],
            "credentials": findings["credentials"],
            "redacted": redacted,
        }
    )
