"""Information-theoretic sanitisation of personal data (Sánchez and Batet, "C-sanitized", JASIST 2016).

Masking an address is not enough if the surrounding words can re-identify its owner elsewhere. The protected
entities are the direct identifiers in the corpus and any words specified by the caller. A term t discloses
the fraction PMI(c; t) / IC(c) of an entity c, where IC(c) = -log p(c) and all probabilities are relative
document frequencies over the whole corpus. A term that reaches the threshold is generalised (see ``taxonomy``),
or redacted if its generalisation still discloses too much. This applies to every occurrence of the term,
regardless of its distance from the entity.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_xor,
    broadcast,
    coalesce,
    col,
    collect_set,
    least,
    lit,
    log,
    struct,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from recordflow.llm.arrays import (
    isin_sorted,
    parent_indices,
    concat_ranges,
    run_starts,
    runs,
    merge_intervals,
)
from recordflow.llm.frames import settle
from recordflow.llm.identifiers import (
    IDENTIFIER_PREFILTER,
    IDENTIFIER_KINDS,
    find_identifiers,
)
from recordflow.llm.spans import (
    SPANS_TYPE,
    SPANS_ARROW_TYPE,
    Span,
    sort_spans,
    replace_spans,
)
from recordflow.llm.taxonomy import Taxonomy
from recordflow.llm.texts import WORD, Chars, chunks, find_true_runs, to_valid_text
from recordflow.operators.skew import salted_join

KINDS = (*IDENTIFIER_KINDS, "term")
# Maximum number of disclosing terms (eight bytes each) to broadcast. Larger sets are joined to the documents instead.
MAX_BROADCAST_TERMS = 4_000_000

_REDACTION_PLACEHOLDER = "[REMOVED]"
_COUNT_BATCH_SIZE = 2_000_000
# A term is common if it accounts for at least 1/N of the terms co-occurring with entities, so at most N are common.
_MAX_COMMON_TERMS = 250_000
_ROUNDING_TOLERANCE = 1e-9

_TOTALS_SCHEMA = pa.schema(
    {"text": pa.string()}
    | dict.fromkeys(["entity", "term", "documents", "beside_entity"], pa.int64())
)
_CONTEXT_SCHEMA = pa.schema(
    dict.fromkeys(["context", "entity", "term", "documents"], pa.int64())
)


@dataclass(frozen=True)
class SanitisationPolicy:
    """Settings that define which entities are protected and when a term discloses one.

    By default, a term and an entity co-occur in every document that contains both, and one co-occurrence is enough.
    To mask less, limit the window to ``context_words`` words on either side, or require co-occurrence in at least
    ``min_documents`` documents. ``broader_terms`` maps single words to their generalisations, such as a town
    to its region. A broader term's disclosure is computed over all the words it covers.
    """

    threshold: float = 0.95
    context_words: int | None = None
    min_documents: int = 1
    protected_words: Sequence[str] = ()
    broader_terms: Mapping[str, str] = field(default_factory=dict)


def _distinct_rows(*columns: np.ndarray) -> np.ndarray:
    sorted_columns = np.stack(columns)[:, np.lexsort(columns)]
    return sorted_columns[:, run_starts(*sorted_columns)].T


class _ParsedTexts:
    """A batch of texts parsed into identifiers and other words. Each word has two ``terms``: exact and generalised."""

    def __init__(self, texts: pa.Array, taxonomy: Taxonomy):
        self.texts = texts.to_pylist()
        self._taxonomy = taxonomy
        self.identifiers: list[list[Span]] = [[] for _ in self.texts]
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, IDENTIFIER_PREFILTER)
        ).to_pylist():
            self.identifiers[row] = find_identifiers(self.texts[row])
        self.chars = chars = Chars.of(self.texts)
        positions = [
            (row, span.start, span.end)
            for row, spans in enumerate(self.identifiers)
            for span in spans
        ]
        rows, starts, ends = np.array(positions, np.int64).reshape(-1, 3).T
        self._masked = chars.bounds[rows] + starts, chars.bounds[rows] + ends

        starts, ends = find_true_runs(chars.kinds == WORD)
        _, mask_starts, mask_ends = merge_intervals(np.zeros_like(rows), *self._masked)
        is_unmasked = np.searchsorted(mask_starts, ends) == np.searchsorted(
            mask_ends, starts, "right"
        )
        self.starts, self.ends = starts, ends = starts[is_unmasked], ends[is_unmasked]
        self.rows = chars.rows(starts)
        self._words = chars.hashes(starts, ends)
        self.terms = np.stack(
            [self._words, taxonomy.general_hashes(chars, starts, ends, self._words)]
        ).view(np.int64)

    def held_terms(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the row index and distinct terms of each row that contains words."""
        for row_slice in runs(self.rows):
            terms = np.sort(self.terms[:, row_slice], axis=None)
            yield self.rows[row_slice.start], terms[run_starts(terms)]

    def mentions(self, protected_terms: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the row, entity hash, start and end of each identifier and protected word."""
        is_protected = isin_sorted(self.terms[0], protected_terms)
        starts = np.append(self._masked[0], self.starts[is_protected])
        ends = np.append(self._masked[1], self.ends[is_protected])
        entities = self.chars.hashes(starts, ends).view(np.int64)
        return (
            np.searchsorted(self.chars.bounds, starts, "right") - 1,
            entities,
            starts,
            ends,
        )

    def contexts(
        self, keys: np.ndarray, protected_terms: np.ndarray, context_words: int | None
    ) -> list[np.ndarray]:
        """Return the distinct (row, context, entity) and (row, context, term) tuples.

        A context is either a whole text that contains entities, identified by its key, or the window of
        ``context_words`` around one entity. Entities and terms co-occur when they share a context.
        """
        rows, entities, starts, ends = self.mentions(protected_terms)
        window_starts = np.searchsorted(self.rows, rows)
        window_ends = np.searchsorted(self.rows, rows, "right")
        if context_words is None:
            context_ids, (_, selected) = keys[rows], np.unique(rows, return_index=True)
        else:
            context_ids = keys[rows] ^ entities
            selected = np.arange(len(rows))
            window_starts = np.maximum(
                np.searchsorted(self.starts, starts) - context_words, window_starts
            )
            window_ends = np.minimum(
                np.searchsorted(self.starts, ends) + context_words, window_ends
            )
        sizes = (window_ends - window_starts)[selected]
        mention_indices = np.tile(selected[parent_indices(sizes)], 2)
        terms = self.terms[:, concat_ranges(window_starts[selected], sizes)].ravel()
        return [
            _distinct_rows(rows, context_ids, entities),
            _distinct_rows(rows[mention_indices], context_ids[mention_indices], terms),
        ]

    def spans(self, sensitive_terms: np.ndarray) -> list[list[Span]]:
        """Return each text's spans for its identifiers and for words in ``sensitive_terms``."""
        spans = [list(row_spans) for row_spans in self.identifiers]
        word_indices = np.flatnonzero(isin_sorted(self.terms[0], sensitive_terms))
        for i, must_redact in zip(
            word_indices,
            isin_sorted(self.terms[1, word_indices], sensitive_terms),
            strict=True,
        ):
            row = self.rows[i]
            start = int(self.starts[i] - self.chars.bounds[row])
            end = int(self.ends[i] - self.chars.bounds[row])
            generalised = not must_redact and self._taxonomy.generalised(
                self.texts[row][start:end], self._words[i]
            )
            spans[row].append(
                Span("term", start, end, generalised or _REDACTION_PLACEHOLDER)
            )
        return [sort_spans(row_spans, KINDS) for row_spans in spans]


def _parse_text_chunks(texts: pa.Array, taxonomy: Taxonomy) -> Iterator[_ParsedTexts]:
    return (_ParsedTexts(texts[rows], taxonomy) for rows in chunks(texts))


def _protected_terms(policy: SanitisationPolicy) -> np.ndarray:
    chars = Chars.of(policy.protected_words)
    return np.unique(chars.hashes(*find_true_runs(chars.kinds == WORD)).view(np.int64))


def _build_count_batch(
    schema: pa.Schema, documents: np.ndarray, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    null_columns = {
        column.name: pa.nulls(len(documents), column.type) for column in schema
    }
    return pa.record_batch(
        null_columns | columns | {"documents": documents}, schema=schema
    )


def _count_document_frequencies(
    policy: SanitisationPolicy, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield partial document counts for each entity, each term, and each text that contains an entity.

    ``beside_entity`` is the number of a term's documents that also contain an entity.
    """
    protected_terms = _protected_terms(policy)
    taxonomy = Taxonomy(policy.broader_terms)
    term_buffer = []
    cooccurrence_buffer = []
    n_buffered = 0

    def flush_term_counts() -> pa.RecordBatch:
        empty = np.empty(0, np.int64)
        terms, doc_counts = np.unique(
            np.concatenate([empty, *term_buffer]), return_counts=True
        )
        cooccurrences = np.bincount(
            np.searchsorted(terms, np.concatenate([empty, *cooccurrence_buffer])),
            minlength=len(terms),
        )
        term_buffer.clear()
        cooccurrence_buffer.clear()
        return _build_count_batch(
            _TOTALS_SCHEMA, doc_counts, term=terms, beside_entity=cooccurrences
        )

    for texts in (
        batch["text"][rows] for batch in batches for rows in chunks(batch["text"])
    ):
        parsed = _ParsedTexts(texts, taxonomy)
        rows, entities = _distinct_rows(*parsed.mentions(protected_terms)[:2]).T
        has_entity = np.bincount(rows, minlength=len(texts)) > 0
        yield _build_count_batch(
            _TOTALS_SCHEMA, np.ones_like(entities), entity=entities
        )
        yield _build_count_batch(
            _TOTALS_SCHEMA,
            np.ones(has_entity.sum(), np.int64),
            text=texts.filter(has_entity),
        )
        for row, terms in parsed.held_terms():
            term_buffer.append(terms)
            n_buffered += len(terms)
            if has_entity[row]:
                cooccurrence_buffer.append(terms)
        if n_buffered >= _COUNT_BATCH_SIZE:
            yield flush_term_counts()
            n_buffered = 0
    yield flush_term_counts()


def _extract_contexts(
    policy: SanitisationPolicy, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the entities and terms of each context in deduplicated texts, with the text's ``documents`` count."""
    protected_terms = _protected_terms(policy)
    taxonomy = Taxonomy(policy.broader_terms)
    for chunk in (batch[rows] for batch in batches for rows in chunks(batch["text"])):
        contexts = _ParsedTexts(chunk["text"], taxonomy).contexts(
            chunk["key"].to_numpy(), protected_terms, policy.context_words
        )
        for column, rows in zip(["entity", "term"], contexts, strict=True):
            row_indices, context_ids, hashes = rows.T
            yield _build_count_batch(
                _CONTEXT_SCHEMA,
                chunk["documents"].to_numpy()[row_indices],
                context=context_ids,
                **{column: hashes},
            )


def _select_candidate_terms(
    counts: DataFrame, n_docs: Column, policy: SanitisationPolicy
) -> tuple[DataFrame, DataFrame]:
    """Return the candidate terms that could disclose an entity (with ``with_term`` counts) and the common safe terms.

    A term's disclosure is highest when a single entity occurs in exactly those of its documents that contain any entity.
    """
    max_entity_docs_expr = F.max(when(col("entity").isNotNull(), col("documents")))
    max_entity_docs, total_cooccurrences = (
        counts.agg(max_entity_docs_expr, F.sum("beside_entity")).fillna(0).first()
    )
    max_cooccurrences = least("beside_entity", lit(max_entity_docs))
    may_disclose = log(
        n_docs / col("with_term")
    ) + _ROUNDING_TOLERANCE >= policy.threshold * log(n_docs / max_cooccurrences)
    terms = counts.where("term IS NOT NULL").withColumnRenamed("documents", "with_term")
    safe_terms = terms.where(
        ~may_disclose
        & (col("beside_entity") >= total_cooccurrences / _MAX_COMMON_TERMS)
    )
    return terms.where(may_disclose).select("term", "with_term"), safe_terms.select(
        "term"
    )


def _compute_group_disclosures(
    docs: DataFrame, policy: SanitisationPolicy
) -> tuple[DataFrame, DataFrame]:
    """Return the terms that disclose each entity ``group``, and the entity-to-group mapping.

    Entities with identical contexts have identical disclosures, so a list of thousands of addresses is joined to
    its words only once. A text is smaller than its exploded terms, so it is exploded only after the counts show
    which terms are safe to drop.
    """
    counts = settle(
        docs.select(to_valid_text("text").alias("text"))
        .mapInArrow(
            partial(_count_document_frequencies, policy),
            from_arrow_schema(_TOTALS_SCHEMA),
        )
        .groupBy("text", "entity", "term")
        .agg(
            F.sum("documents").alias("documents"),
            F.sum("beside_entity").alias("beside_entity"),
        )
        .where("term IS NULL OR beside_entity > 0")
    )
    n_docs = lit(float(docs.count()))
    candidate_terms, safe_terms = _select_candidate_terms(counts, n_docs, policy)
    texts = counts.where("text IS NOT NULL").select(
        xxhash64("text").alias("key"), "text", "documents"
    )
    contexts = texts.mapInArrow(
        partial(_extract_contexts, policy), from_arrow_schema(_CONTEXT_SCHEMA)
    )
    contexts = settle(contexts.join(broadcast(safe_terms), "term", "left_anti"))

    def compute_disclosure(cooccurrences: Column) -> Column:
        information_content = log(n_docs / col("with_entity"))
        return try_divide(
            information_content + log(cooccurrences / col("with_term")),
            information_content,
        )

    mentions = contexts.where("entity IS NOT NULL")
    group_key = bit_xor(xxhash64("context")).alias("group")
    entities = settle(
        mentions.groupBy("entity").agg(
            F.sum("documents").alias("with_entity"), group_key
        )
    )
    groups = (
        salted_join(mentions, entities, ["entity"], "inner")
        .select("context", "group", "with_entity")
        .distinct()
    )
    terms = salted_join(
        contexts.where("term IS NOT NULL"), candidate_terms, ["term"], "inner"
    )
    # A pair cannot co-occur more often than its rarer member occurs. Use that bound to prune pairs before aggregating.
    upper_bound = compute_disclosure(least("with_entity", "with_term"))
    pairs = terms.join(groups, "context").where(upper_bound >= policy.threshold)
    pairs = pairs.groupBy("term", "group", "with_term", "with_entity").agg(
        F.sum("documents").alias("together")
    )
    pairs = pairs.where(col("together") >= policy.min_documents)
    disclosures = pairs.select(
        "term", "group", compute_disclosure(col("together")).alias("disclosure")
    )
    return disclosures.where(col("disclosure") >= policy.threshold), entities


def find_disclosures(docs: DataFrame, policy: SanitisationPolicy) -> DataFrame:
    """Return the hashed (``term``, ``entity``) pairs whose ``disclosure`` reaches the policy threshold."""
    disclosures, entities = _compute_group_disclosures(docs, policy)
    return (
        disclosures.join(entities, "group")
        .where("entity != term")
        .select("term", "entity", "disclosure")
    )


def _extract_terms(
    taxonomy: Taxonomy, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in chunks(batch["text"]):
            if terms_by_row := dict(
                _ParsedTexts(batch["text"][rows], taxonomy).held_terms()
            ):
                row_indices = np.repeat(
                    list(terms_by_row), [len(terms) for terms in terms_by_row.values()]
                )
                terms = np.concatenate(list(terms_by_row.values()))
                yield pa.record_batch(
                    {"key": batch["key"][rows].take(row_indices), "term": terms}
                )


def _sanitise_batch(
    global_terms: Broadcast, taxonomy: Taxonomy, texts: pa.Array, joined_terms: pa.Array
) -> pa.Array:
    sensitive_terms = np.sort(
        np.append(global_terms.value, joined_terms.flatten().to_numpy())
    )
    spans, results = [], []
    for parsed in _parse_text_chunks(texts, taxonomy):
        spans += (chunk_spans := parsed.spans(sensitive_terms))
        results += [
            replace_spans(text, row_spans) if row_spans else None
            for text, row_spans in zip(parsed.texts, chunk_spans, strict=True)
        ]
    return pa.StructArray.from_arrays(
        [pa.array(spans, SPANS_ARROW_TYPE), pa.array(results, pa.string())],
        ["spans", "text"],
    )


def sanitise(
    docs: DataFrame,
    policy: SanitisationPolicy | None = None,
    max_broadcast_terms: int = MAX_BROADCAST_TERMS,
) -> DataFrame:
    """Add ``spans`` (identifiers by kind, disclosing words as 'term') and the ``sanitised`` text to each row.

    Null text has no spans and stays null, empty text stays empty, and long text is not truncated.
    Duplicate rows count as separate documents, and the disclosure threshold is inclusive. Existing columns
    with either output name are overwritten; all others pass through. Empty input returns no rows.
    """
    policy = policy or SanitisationPolicy()
    disclosures, _ = _compute_group_disclosures(docs, policy)
    disclosing_terms = settle(disclosures.select("term").distinct())
    global_terms, taxonomy = _protected_terms(policy), Taxonomy(policy.broader_terms)
    keyed_docs = docs.drop("spans", "sanitised").select(
        xxhash64("text").alias("key"), struct("*").alias("row")
    )
    if disclosing_terms.count() <= max_broadcast_terms:
        global_terms = np.append(
            global_terms, disclosing_terms.toArrow()["term"].to_numpy()
        )
        keyed_docs = keyed_docs.withColumn("terms", array().cast("array<long>"))
    else:
        texts = keyed_docs.select("key", to_valid_text("row.text").alias("text"))
        doc_terms = texts.mapInArrow(
            partial(_extract_terms, taxonomy), "key long, term long"
        )
        doc_terms = (
            salted_join(doc_terms, disclosing_terms, ["term"], "left_semi")
            .groupBy("key")
            .agg(collect_set("term").alias("terms"))
        )
        keyed_docs = salted_join(keyed_docs, settle(doc_terms), ["key"])
    global_terms = docs.sparkSession.sparkContext.broadcast(global_terms)

    @arrow_udf(f"spans {SPANS_TYPE}, text string")
    def sanitise_texts(texts: pa.Array, joined_terms: pa.Array) -> pa.Array:
        return _sanitise_batch(global_terms, taxonomy, texts, joined_terms)

    result = sanitise_texts(to_valid_text("row.text"), "terms")
    sanitised_text = coalesce(result["text"], "row.text")
    return keyed_docs.select(
        "row.*", result["spans"].alias("spans"), sanitised_text.alias("sanitised")
    )
