"""Compare positional index searches with a brute-force scan of every document for every n-gram."""

import random
import re

import pytest

from recordflow.llm.decontamination import detect_contamination, drop_contaminated
from recordflow.llm.positional_index import build_index, find_phrases
from tests.llm.corpus import documents, random_text, insert_words
from tests.support import assert_rows


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string").selectExpr(
        "*", "1 AS segment", "2 AS doc_id"
    )


def tokenize_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def find_match_end(words, start, ngram, slack):
    """Return the exclusive end of an ``ngram`` match from ``start`` with at most ``slack`` extra words, or None."""
    positions = iter(range(start, min(len(words), start + len(ngram) + slack)))
    match_positions = [
        next((pos for pos in positions if words[pos] == word), None) for word in ngram
    ]
    return None if None in match_positions else match_positions[-1] + 1


def brute_force(rows, items, width, slack):
    ngrams_by_first_word = {}
    for item_id, words in ((item_id, tokenize_words(text)) for item_id, text in items):
        for start in range(max(len(words) - width + 1, bool(words))):
            ngrams_by_first_word.setdefault(words[start], set()).add(
                (item_id, tuple(words[start : start + width]))
            )
    for doc_id, words in ((doc_id, tokenize_words(text)) for doc_id, text in rows):
        hit_positions, hit_item_ids = set(), set()
        for start, word in enumerate(words):
            for item_id, ngram in ngrams_by_first_word.get(word, ()):
                if end := find_match_end(words, start, ngram, slack):
                    hit_positions.update(range(start, end))
                    hit_item_ids.add(item_id)
        yield doc_id, len(words), len(hit_positions), sorted(
            map(str, hit_item_ids - {None})
        ), bool(hit_positions) and 20 * len(hit_positions) >= len(words)


@pytest.mark.parametrize(
    "width, slack, small", [(13, 0, False), (13, 0, True), (13, 2, True), (3, 1, False)]
)
def test_contamination_matches_brute_force_on_edge_cases(spark, width, slack, small):
    rng = random.Random(6)
    items = [
        (item_id, random_text(rng, rng.randint(13, 40))) for item_id in range(5, 25)
    ]
    items += [
        (30, "Two WORDS"),
        (31, "la " * 30),
        (32, None),
        (33, "?!"),
        (34, "Éa ñu"),
        (100, items[0][1]),
        items[1],
    ]
    items.append((None, random_text(rng, 15)))
    excerpts = [
        " ".join(text.split()[2 : 2 + size])
        for _, text in items[:20]
        for size in (12, 13, 30)
    ]
    texts = [
        f"{random_text(rng, rng.randint(0, 300))} {insert_words(rng, excerpt, ['um'] * (i % 4))}"
        for i, excerpt in enumerate(excerpts)
    ]
    texts += [
        items[2][1].upper().replace(" ", "_"),
        "two",
        "words",
        "two-words",
        "la " * 500,
        "éa ñu",
        "ÉA ñU",
        "",
        None,
    ]
    texts += [
        random_text(rng, 30_000) + " " + items[3][1],
        items[-1][1],
        "two words" + " x" * 38,
        "two words" + " x" * 39,
    ]
    rows = [*enumerate(texts), (None, items[0][1]), (2, texts[2])]
    index_df = build_index(
        documents(spark, rows, "segment", "n_words"), 3_000 if small else 1 << 22
    )
    result_df = detect_contamination(
        index_df,
        benchmark(spark, items),
        width,
        slack,
        block_bytes=1_500 if small else 1 << 20,
    )
    assert_rows(result_df, list(brute_force(rows, items, width, slack)))


def test_persisted_index_returns_word_positions(spark, tmp_path):
    build_index(documents(spark, ["to be, or not to be", "be to"])).write.parquet(
        str(tmp_path / "index")
    )
    matches_df = find_phrases(
        spark.read.parquet(str(tmp_path / "index")),
        benchmark(spark, [(7, "To be")]),
        13,
    )
    assert_rows(
        matches_df,
        [(0, "7", 0, 2), (0, "7", 4, 6)],
        "doc_id",
        "item_id",
        "start",
        "end",
    )


@pytest.mark.parametrize(
    "texts, items",
    [([], [(1, "a b")]), (["a b", None], []), ([None, "..."], [(1, "a"), (2, "")])],
)
def test_empty_inputs_drop_no_documents(spark, texts, items):
    assert_rows(
        drop_contaminated(documents(spark, texts), benchmark(spark, items)),
        list(enumerate(texts)),
    )
