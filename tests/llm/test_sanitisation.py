"""Test identifier detection and disclosure scoring against reference implementations. All PII here is synthetic."""

import math
import random
import re
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from recordflow.llm.identifiers import IDENTIFIER_PREFILTER, find_identifiers
from recordflow.llm.sanitisation import SanitisationPolicy, find_disclosures, sanitise
from tests.llm.corpus import collect_by_id, documents, random_text, insert_words
from tests.support import (
    assert_rows,
    frames_written,
    collect_shuffle_stats,
    without_broadcasts,
)


def plain_identifiers(text):
    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def passes_luhn(match):
        weighted = (
            digit * (1 + index % 2)
            for index, digit in enumerate(extract_digits(match)[::-1])
        )
        return sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match: 14 <= len(extract_digits(match)) <= 19 and passes_luhn(match),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 10 <= len(extract_digits(match)) <= 15,
        ),
    }
    spans = [
        (kind, *m.span())
        for kind, (pattern, valid) in rules.items()
        for m in re.finditer(pattern, text)
        if valid(m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


TEXT_FRAGMENTS = [
    *"@@..+- ()a1é٣",
    "b.example",
    "0.0",
    "255.",
    "256",
    "0001",
    "4111 1111 1111 1111",
    "+1 555 010",
    "0000000",
]


@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
@settings(max_examples=1500, deadline=None)
def test_identifiers_match_reference_regexes(text):
    assert [span[:3] for span in find_identifiers(text)] == plain_identifiers(text)
    assert re.search(IDENTIFIER_PREFILTER, text) or not find_identifiers(text)


def test_long_character_runs_do_not_cause_excessive_backtracking():
    text = "a" * 500_000 + " " + "7" * 500_000 + ".1.1.1 x@y.example"
    assert [span.kind for span in find_identifiers(text)] == ["email"]


def find_disclosive_words(texts, policy):
    docs_by_word = defaultdict(set)
    docs_by_entity = defaultdict(set)
    docs_by_pair = defaultdict(set)
    for doc_id, text in enumerate(texts):
        spans = plain_identifiers(text)
        tokens = [
            m
            for m in re.finditer(r"[^\W_]+", text)
            if not any(m.start() < end and start < m.end() for _, start, end in spans)
        ]
        for word in tokens:
            docs_by_word[word[0].lower()].add(doc_id)
        for _, start, end in spans:
            docs_by_entity[text[start:end].lower()].add(doc_id)
            before = [m for m in tokens if m.end() <= start]
            after = [m for m in tokens if m.start() >= end]
            window_size = policy.context_words or len(tokens)
            for word in before[-window_size:] + after[:window_size]:
                docs_by_pair[text[start:end].lower(), word[0].lower()].add(doc_id)
    for (entity, word), pair_docs in docs_by_pair.items():
        p_entity, p_word, p_joint = (
            len(ids) / len(texts)
            for ids in (docs_by_entity[entity], docs_by_word[word], pair_docs)
        )
        disclosure = math.log(p_joint / p_entity / p_word) / -math.log(p_entity)
        if len(pair_docs) >= policy.min_documents and disclosure >= policy.threshold:
            yield word


@pytest.mark.parametrize("context_words", [6, None])
@pytest.mark.parametrize("broadcast_terms", [1_000_000, 0])
def test_disclosive_terms_match_brute_force(spark, broadcast_terms, context_words):
    rng = random.Random(9)
    policy = SanitisationPolicy(threshold=0.7, context_words=context_words)
    pii_snippets = [f"Name{n} of Town{n % 4} p{n}@mail.example" for n in range(8)] + [
        "Router 192.0.2.7 Attic"
    ]
    texts = [
        insert_words(
            rng,
            random_text(rng, 40),
            rng.choices(pii_snippets, k=rng.choice([0, 0, 0, 1, 2])),
        )
        for _ in range(200)
    ]
    texts += ["Only name3 is here", "Town1 alone"]
    disclosive_words = set(find_disclosive_words(texts, policy))
    assert {"name3", "attic"} <= disclosive_words and "of" not in disclosive_words
    for doc_id, row in collect_by_id(
        sanitise(documents(spark, texts), policy, broadcast_terms)
    ).items():
        text = re.sub(r"\S+@\S+|192.0.2.7", "", texts[doc_id])
        flagged_terms = [
            texts[doc_id][span["start"] : span["end"]]
            for span in row["spans"]
            if span["kind"] == "term"
        ]
        assert flagged_terms == [
            word
            for word in re.findall(r"\w+", text)
            if word.lower() in disclosive_words
        ]


@pytest.mark.parametrize(("letters", "words_between"), [(2, 40), (1, 0)])
def test_masks_name_regardless_of_frequency_or_distance_from_email(
    spark, letters, words_between
):
    body = "greetings " * words_between
    # The name and email address are synthetic.
    texts = [f"Marzipana {body}mq@mail.example"] * letters + ["market greetings"] * 30
    expected = [f"Mar* {body}[EMAIL]"] * letters + texts[letters:]
    assert_rows(
        sanitise(documents(spark, texts)), enumerate(expected), "doc_id", "sanitised"
    )


def test_reports_disclosure_for_every_email_in_list(spark):
    # The email addresses are synthetic.
    texts = ["the falconers " + " ".join(f"p{n}@mail.example" for n in range(40))] + [
        "the fall"
    ] * 30
    rows = find_disclosures(documents(spark, texts), SanitisationPolicy()).collect()
    assert len(rows) == len({row.entity for row in rows}) == 40 and {
        row.disclosure for row in rows
    } == {1.0}


def test_generalises_or_removes_terms_in_edge_case_rows(spark):
    message = "😀 Marzipana Qxwell wrote from mq@mail.example"
    rows = [
        (1, message),
        (1, message),
        (None, "the market"),
        (3, "MARZIPANA has Gout"),
        (4, None),
        (5, ""),
    ]
    rows += [(6, "word " * 200_000 + "+1 (555) 010-0199")] + [
        (n, "a mark wrote from afar") for n in range(10, 60)
    ]
    docs_df = documents(spark, rows, "spans", "row", "key", "terms", "a.b")
    result_df = sanitise(
        docs_df, SanitisationPolicy(threshold=0.8, protected_words=["gout"])
    )
    expected = {
        1: "😀 Mar* [REMOVED] wrote from [EMAIL]",
        3: "MAR* has [REMOVED]",
        6: "word " * 200_000 + "[PHONE]",
    }
    # 'has' and 'word' each occur in a single document, which also contains an entity.
    expected_default = expected | {
        3: "MAR* [REMOVED] [REMOVED]",
        6: "[REMOVED] " * 200_000 + "[PHONE]",
    }
    assert result_df.columns == [
        "doc_id",
        "text",
        "row",
        "key",
        "terms",
        "a.b",
        "spans",
        "sanitised",
    ]
    assert_rows(
        result_df,
        [(doc_id, expected_default.get(doc_id, text)) for doc_id, text in rows],
        "doc_id",
        "sanitised",
    )
    result_df = sanitise(
        docs_df,
        SanitisationPolicy(threshold=0.8, protected_words=["gout"], min_documents=2),
    )
    assert_rows(
        result_df,
        [(doc_id, expected.get(doc_id, text)) for doc_id, text in rows],
        "doc_id",
        "sanitised",
    )


@pytest.mark.parametrize("broadcast_terms", [1_000_000, 0])
def test_substitutes_broader_term_unless_equally_disclosive(spark, broadcast_terms):
    broader_terms = {
        "Oakham": "a town",
        "elmby": "a town",
        "falconer": "bird keeper",
        "gout": "illness",
    }
    texts = ["The falconer of OAKHAM has gout: f@mail.example"] * 2 + ["Oakham"]
    texts += ["The illness of Elmby has gone"] * 50
    policy = SanitisationPolicy(
        threshold=0.8, protected_words=["gout"], broader_terms=broader_terms
    )
    expected = ["The [REMOVED] of a town has illness: [EMAIL]"] * 2 + [
        "a town",
        *texts[3:],
    ]
    assert_rows(
        sanitise(documents(spark, texts), policy, broadcast_terms),
        enumerate(expected),
        "doc_id",
        "sanitised",
    )


@pytest.mark.parametrize("letters", [100, 300])
def test_common_words_are_not_shuffled_per_document(spark, letters):
    body = " ".join(f"word{n}" for n in range(200))
    # The email addresses are synthetic.
    texts = [f"{body} p{n}@mail.example" for n in range(letters)] + [body] * (
        300 - letters
    )
    with without_broadcasts(spark), frames_written() as written_dfs:
        sanitise(documents(spark, texts))
        assert (
            sum(
                row_count
                for df in written_dfs
                for _, row_count in collect_shuffle_stats(df)
            )
            < 20 * letters
        )


@pytest.mark.parametrize("threshold", [0.6, 0.95])
def test_duplicate_and_null_texts_count_as_documents(spark, threshold):
    # The names and email addresses are synthetic.
    texts = (
        ["the falconer f@mail.example"] * 20
        + ["the falconer of elmby f@mail.example"] * 9
        + ["falconer"]
    )
    texts += (
        ["oakham g@mail.example"] * 2
        + ["oakham", "h@mail.example"]
        + ["the news of elmby", None, ""] * 30
    )
    disclosive_words = set(
        find_disclosive_words(
            [text or "" for text in texts], SanitisationPolicy(threshold)
        )
    )
    assert disclosive_words == (
        {"falconer", "oakham"} if threshold < 0.95 else {"falconer"}
    )
    result = sanitise(
        documents(spark, [(7, text) for text in texts]), SanitisationPolicy(threshold)
    ).collect()
    assert len(result) == len(texts)
    for row in result:
        flagged_terms = [
            row.text[span.start : span.end] for span in row.spans if span.kind == "term"
        ]
        assert flagged_terms == [
            word for word in (row.text or "").split() if word in disclosive_words
        ]


def test_no_term_is_disclosive_when_entity_is_in_all_or_no_documents(spark):
    # The email address is synthetic.
    result_df = sanitise(
        documents(spark, ["ask a@mail.example", "ask a@mail.example now"])
    )
    assert_rows(result_df, [("ask [EMAIL]",), ("ask [EMAIL] now",)], "sanitised")
    assert_rows(
        sanitise(documents(spark, ["ask", None])), [("ask",), (None,)], "sanitised"
    )


def test_handles_empty_input(spark):
    assert_rows(sanitise(documents(spark, [])), [])
