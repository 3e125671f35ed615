"""Test guess costs against exhaustive search and secret scanning against fixed cases. All credentials are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from recordflow.llm.guess_cost import PATTERN_CHOICE_COST, GuessModel, brute_force_cost
from recordflow.llm.secret_scan import frequent_words, scan_secrets
from tests.llm.corpus import collect_by_id, documents
from tests.support import assert_rows

MODEL = GuessModel()


@pytest.mark.parametrize(
    "value, patterns",
    [
        ("P@ssw0rd", ["word"]),
        ("dragon24.12.1987", ["word", "date"]),
        ("k9Zk9Zk9Zk9Z", ["repeat"]),
        ("zxcvbnm,./", ["keyboard"]),
        (
            "Summer1qaz7Lm#1999xyxyxyxy",
            ["word", "keyboard", "brute_force", "date", "repeat"],
        ),
        ("h7Lq0Vn2", ["brute_force"]),
        ("", []),
    ],
)
def test_patterns_are_recognized(value, patterns):
    assert [segment.pattern for segment in MODEL.cheapest(value)[1]] == patterns


@given(
    st.lists(
        st.sampled_from(["key", "My", "1999", "asd", "aa", "İ", "7", "!"]),
        min_size=1,
        max_size=4,
    ).map("".join)
)
@settings(max_examples=60, deadline=None)
def test_cost_is_minimum_over_all_segmentations(value):
    patterns = MODEL.patterns(value)

    def min_cost(start):
        steps = [
            (end, brute_force_cost(value[start:end]))
            for end in range(start + 1, len(value) + 1)
        ]
        steps += [
            (segment.end, segment.cost)
            for segment in patterns
            if segment.start == start
        ]
        return min(
            (cost + PATTERN_CHOICE_COST + min_cost(end) for end, cost in steps),
            default=-PATTERN_CHOICE_COST,
        )

    cost, segments = MODEL.cheapest(value)
    assert cost == pytest.approx(min_cost(0))
    assert cost == pytest.approx(
        sum(segment.cost + PATTERN_CHOICE_COST for segment in segments)
        - PATTERN_CHOICE_COST
    )
    assert "".join(value[segment.start : segment.end] for segment in segments) == value


def test_detects_secret_patterns_and_strong_credentials_in_edge_case_rows(spark):
    cases = {
        '😀 API_KEY\' : "your_token_here" x': ('😀 [ASSIGN]" x', [("assign", 2, 29)]),
        "token=changeme, toKen=aaaaaaaaaaa": (None, []),
        "to\u212aen=aaaaaaaaaaaaaa": (None, []),
        "AKIATESTTESTTESTTE AKIATESTTESTTESTT": (
            "[ACCESS] AKIATESTTESTTESTT",
            [("access", 0, 18)],
        ),
        "x0123456789abcdef 0123456789abcde": (
            "x[HEX] 0123456789abcde",
            [("hex", 1, 17)],
        ),
        "pwd: h7Lq0#Vn2;": ("pwd: [CREDENTIAL];", [("credential", 5, 14)]),
        "db://me:h7Lq0Vn2z@host.example": (
            "db://me:[CREDENTIAL]@host.example",
            [("credential", 8, 17)],
        ),
        "secret=9f2c71e0b85d4a63": (
            "[ASSIGN]",
            [("assign", 0, 23), ("hex", 7, 23), ("credential", 7, 23)],
        ),
        "so " * 300_000 + "pwd=" + "z" * 50_000: (None, []),
        "": (None, []),
        None: (None, []),
    }
    rows = [*enumerate(cases), (None, "pwd: h7Lq0#Vn2;"), (9, "")]
    result = (
        scan_secrets(documents(spark, rows, "spans", "redacted", "word"))
        .toArrow()
        .to_pylist()
    )
    assert len(result) == len(rows)
    for row in result:
        redacted, spans = cases[row["text"]]
        assert [
            (span["kind"], span["start"], span["end"]) for span in row["spans"]
        ] == spans
        assert row["redacted"] == (redacted or row["text"])


def test_corpus_dictionary_lowers_guess_cost(spark):
    docs_df = documents(
        spark,
        ["Wolkenbruch, wolkenbruch und Regenschirm.", "pwd=WolkenbruchRegenschirm"],
    )
    assert frequent_words(docs_df, 2) == ["wolkenbruch", "regenschirm"]
    (with_dict,), (no_dict,) = (
        collect_by_id(scan_secrets(docs_df, dictionary_words=count))[1]["credentials"]
        for count in (10, 0)
    )
    assert (
        with_dict["patterns"] == ["word", "word"]
        and with_dict["log10_guesses"] < 8 < no_dict["log10_guesses"]
    )


def test_handles_empty_input(spark):
    assert_rows(scan_secrets(documents(spark, [])), [])
