"""Test the LCP merge against a full sort, and substring deduplication against a brute-force index of all windows."""

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from recordflow.llm import lcp_merge
from recordflow.llm.packing import pack_arrays, unpack_arrays
from recordflow.llm.suffix_dedup import remove_repeated_substrings
from tests.llm.corpus import documents, random_text
from tests.support import assert_rows

WIDTH = 20


def make_sorted_run(strings):
    rows = np.zeros((len(strings), WIDTH + lcp_merge.PADDING_BYTES), np.uint8)
    for row, string in zip(rows, sorted(strings), strict=True):
        row[: len(string)] = list(string)
    return rows, lcp_merge.compute_lcp_array(rows[:, :WIDTH])


def random_runs(num_runs: int, max_run_size: int):
    rng = random.Random(num_runs)
    strings = [
        b"x" * rng.choice([0, 9, 15]) + bytes(rng.choices(b"ab\xff", k=5))
        for _ in range(3000)
    ]
    runs = [
        make_sorted_run(rng.choices(strings, k=rng.randint(1, max_run_size)))
        for _ in range(num_runs)
    ]
    return *map(np.concatenate, zip(*runs, strict=True)), np.array(
        [len(rows) for rows, _ in runs]
    )


@given(
    st.lists(
        st.binary(max_size=WIDTH).map(lambda raw: bytes(byte % 3 for byte in raw)),
        max_size=30,
    )
)
@settings(deadline=None)
def test_front_coding_round_trip(strings):
    (rows, lcp), lengths = make_sorted_run(strings), np.array(
        [len(string) for string in sorted(strings)], np.uint8
    )
    encoded = unpack_arrays(
        pack_arrays(lcp_merge.front_encode(rows, lengths, lcp), lengths, lcp)
    )
    assert len(encoded[0]) == np.maximum(lengths.astype(int) - lcp, 0).sum()
    assert (lcp_merge.front_decode(*encoded, rows.shape[1]) == rows).all()


@pytest.mark.parametrize(
    "count, longest", [(1, 900), (2, 3), (5, 700), (40, 200), (700, 3)]
)
def test_merge_returns_sorted_order_and_lcp_array(count, longest):
    rows, lcp, run_sizes = random_runs(count, longest)
    strings = [row[:WIDTH].tobytes() for row in rows]
    order, lcp = lcp_merge.merge_runs(rows, lcp, run_sizes)
    merged = [strings[index] for index in order]
    assert sorted(order) == list(range(len(rows))) and merged == sorted(strings)
    assert list(lcp) == [
        len(os.path.commonprefix(pair))
        for pair in zip([b"", *merged], merged, strict=False)
    ]


def test_merge_skips_known_common_prefixes():
    rows, lcp, run_sizes = random_runs(8, 25)
    expected = lcp_merge.merge_runs(rows.copy(), lcp, run_sizes)
    prefix_mask = lcp_merge.prefix_mask(lcp, rows.shape[1])
    rows[prefix_mask] = np.random.default_rng(0).integers(256, size=prefix_mask.sum())
    assert np.array_equal(lcp_merge.merge_runs(rows, lcp, run_sizes), expected)


def brute_force(rows, length):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_doc_id_by_window = {}
    for doc_id, text in sorted(row for row in texts if row[0] is not None):
        for start in range(len(text) - length + 1):
            min_doc_id_by_window.setdefault(text[start : start + length], doc_id)
    for doc_id, text in texts:
        removed = np.zeros(len(text), bool)
        for start in range(len(text) - length + 1):
            if (
                doc_id is not None
                and min_doc_id_by_window[text[start : start + length]] < doc_id
            ):
                removed[start : start + length] = True
        spans = (
            np.flatnonzero(np.diff(removed, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        yield doc_id, [{"start": a, "end": b} for a, b in spans], np.frombuffer(
            text, np.uint8
        )[~removed].tobytes()


@pytest.mark.parametrize(
    "length, run_suffixes, fan_out",
    [(50, 250_000, 1024), (50, 400, 4), (7, 2_000, 1024)],
)
def test_deduplication_matches_brute_force_on_edge_case_rows(
    spark, length, run_suffixes, fan_out
):
    rng = random.Random(3)
    passage = random_text(rng, 300)
    long_text = random_text(rng, 25_000)
    texts = [
        random_text(rng, 12) + passage[start : start + size] + random_text(rng, 5)
        for start in (0, 3, 90)
        for size in range(45, 56)
    ]
    texts += [
        f"{random_text(rng, 8)} All rights reserved by nobody at all. {random_text(rng, 8)}"
        for _ in range(150)
    ]
    texts += [passage] * 30 + [
        long_text,
        long_text[131_000:131_200],
        "é" * 40,
        "a" + "é" * 30,
        "\0" * 70,
        "\0" * 49,
        "\0" * 300,
    ]
    texts += ["".join(rng.choices("ab", [20, 1], k=200)) for _ in range(10)] + [
        "",
        None,
        2 * random_text(rng, 40),
    ]
    ids = rng.sample(range(-(2**62), 2**62, 2**40), len(texts))
    rows = [
        *zip(ids, texts, strict=True),
        (None, passage),
        (None, None),
        (ids[-1], texts[-1]),
        (ids[5], texts[5]),
    ]
    result_df = remove_repeated_substrings(
        documents(spark, rows, "spans", "bucket", "kept"), length, run_suffixes, fan_out
    )
    assert_rows(result_df, list(brute_force(rows, length)))


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short"), (3, "short")]])
def test_handles_empty_input_and_texts_shorter_than_window(spark, rows):
    assert_rows(
        remove_repeated_substrings(documents(spark, rows)), list(brute_force(rows, 50))
    )
