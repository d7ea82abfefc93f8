import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from namesake.functions import subsequence
from namesake.functions.similarity import best_choice, best_folded_choice
from namesake.functions.subsequence import to_code_points, lcs_lengths
from namesake.operators.choices import (
    top_matches,
    with_plain_score,
    with_weighted_score,
)
from tests.support import (
    LARGE_DATA_SETTINGS,
    get_executed_plan,
    rows,
    session_settings,
    table,
    reference_lcs_length,
    reference_score,
)

PAIR_SCHEMA = "query_name string, choice string"
TEXTS = st.integers(0, 70).flatmap(
    lambda length: st.text("ab é\x00𠃟", min_size=length, max_size=length)
)


@settings(deadline=None, database=None, max_examples=60)
@given(st.lists(st.tuples(TEXTS, TEXTS), max_size=12))
def test_lcs_lengths_match_reference_implementation(pairs):
    left, right = (
        to_code_points(pa.array([pair[side] for pair in pairs], pa.string()))
        for side in (0, 1)
    )
    expected = [reference_lcs_length(*pair) for pair in pairs]
    assert lcs_lengths(left, right).tolist() == expected
    assert lcs_lengths(right, left).tolist() == expected


@pytest.mark.parametrize("length", [1, 16, 17, 64, 65, 130, 200])
def test_finds_best_window_across_word_block_and_chunk_boundaries(length, monkeypatch):
    monkeypatch.setattr(subsequence, "WINDOWS_PER_STRETCH", 5)
    monkeypatch.setattr(subsequence, "POSITIONS_PER_BLOCK", 50)
    rng = random.Random(length)
    names = [
        "".join(rng.choices("abc", k=length)),
        ("a" + "x" * length)[: length - 1] + "b",
    ]
    pairs = [
        (name, "".join(rng.choices("abc", k=length + extra)))
        for name in names
        for extra in (0, 2, 3, 11)
    ]
    actual = lcs_lengths(
        *(to_code_points(pa.array(side)) for side in zip(*pairs, strict=True)),
        np.full(8, length),
    )
    assert actual.tolist() == [
        max(
            reference_lcs_length(name, text[start : start + length])
            for start in range(len(text) - length + 1)
        )
        for name, text in pairs
    ]


def test_top_matches_ranks_choices_without_shuffle(spark):
    ranked_df = top_matches(
        table(
            spark,
            "name_choices",
            [(1, "Ann Lee", ["Bo", "Lee Ann", None, "ann lee", "Lee, Ann"])],
        )
    )
    assert rows(ranked_df) == [
        (1, 1, 3, "ann lee", 100),
        (1, 2, 1, "Lee Ann", 95),
        (1, 3, 4, "Lee, Ann", 95),
    ]
    assert "Exchange" not in get_executed_plan(ranked_df)


def test_plain_scores_of_known_pairs(spark):
    cases = [
        ("Alice Marden", "Alice Marden", 100),
        ("Alice M Marden", "Alice Marden", 92),
        ("Alice Marden", "A. Marden", 76),
        ("Alice Marden", "Marden Alice", 50),
        ("Alice Marden", "ALICE MARDEN", 25),
        ("Jos Nez", "José Núñez", 82),
        ("ab", "ac", 50),
        ("abcdefgh", "abcdexyz", 62),
        ("x" * 3000 + "a" * 1000, "y" * 3000 + "a" * 1000, 25),
        ("", "", 100),
        ("Alice", "", 0),
        ("", None, 0),
        (None, None, 0),
    ]
    pairs_df = table(spark, f"{PAIR_SCHEMA}, expected int", cases)
    assert rows(with_plain_score(pairs_df), "query_name", "choice", "score") == rows(
        pairs_df
    )


def test_best_choice_breaks_ties_by_position_and_ignores_nulls(spark):
    cases = [
        (1, "Ann", ["Anne", "Ann", "Ann"]),
        (2, "", [None, "x", ""]),
        (3, "Ann", [None, "Bo"]),
        (4, "Ann", [None]),
        (5, "Ann", []),
        (6, "Ann", None),
        (7, None, [""]),
    ]
    names_df = table(spark, "id int, name string, choices array<string>", cases)
    expected = [
        (1, 1, 100),
        (2, 2, 100),
        (3, 1, 0),
        (4, None, None),
        (5, None, None),
        (6, None, None),
        (7, 0, 0),
    ]
    for partitioned_df in (names_df, names_df.coalesce(1)):
        best_df = partitioned_df.withColumn("best", best_choice("name", "choices"))
        assert rows(best_df.select("id", "best.*")) == expected


def test_folding_ignores_case_accents_and_punctuation(spark):
    cases = [
        ("JOSÉ  Núñez-Ruiz", ["jose\u0301\u00a0nunezruiz."], 100),
        ("ΟΔΥΣΣΕΑΣ", ["Οδυσσέας"], 100),
        ("Sørn", ["Sorn"], 75),
        ("?", ["_"], 0),
    ]
    names_df = table(spark, "name string, choices array<string>, expected int", cases)
    scored_df = names_df.withColumn(
        "score", best_folded_choice("name", "choices")["score"]
    )
    assert rows(scored_df, "name", "score") == rows(names_df, "name", "expected")


def brute_force_weighted_score(query, choice):
    def normalise(text):
        return re.sub(r"\W", " ", re.sub("[\x80-\xff]", "", text or "")).lower().strip()

    def ratio(left, right):
        return reference_score(left, right) if left and right else 0

    def partial_ratio(left, right):
        short, long = sorted((left, right), key=len)
        return max(
            ratio(short, long[start : start + len(short)])
            for start in range(len(long) - len(short) + 1)
        )

    a, b = normalise(query), normalise(choice)
    shared_tokens = set(a.split()) & set(b.split())
    token_sets = [
        " ".join(sorted(shared_tokens) + sorted(set(side.split()) - shared_tokens))
        for side in ("", a, b)
    ]
    token_pairs = [
        [" ".join(sorted(side.split())) for side in (a, b)],
        *combinations(token_sets, 2),
    ]
    min_length, max_length = sorted((len(a), len(b)))
    if max_length < 1.5 * min_length:
        return round(max(ratio(a, b), *(ratio(*pair) * 0.95 for pair in token_pairs)))
    weight = 0.6 if max_length > 8 * min_length else 0.9
    return round(
        max(
            ratio(a, b),
            partial_ratio(a, b) * weight,
            *(partial_ratio(*pair) * 0.95 * weight for pair in token_pairs),
        )
    )


def test_weighted_scores_match_brute_force(spark):
    rng = random.Random(1)
    vocabulary = [
        "Ann",
        "ann,",
        "Anna",
        "Marden",
        "MARDIN",
        "de",
        "O'Neil",
        "Zoë",
        "Łuk",
        "_1",
        "𠃟",
        "-",
        "",
    ]

    def generate_name():
        return " ".join(
            rng.choices(vocabulary, k=rng.choice([0, 1, 2, 2, 3, 3, 5, 18]))
        )

    pairs = [(generate_name(), generate_name()) for _ in range(400)] + [
        (None, "Ann"),
        ("Ann", None),
        ("ab", "abc"),
        ("a", "a" * 8),
    ]
    expected_df = table(
        spark,
        f"{PAIR_SCHEMA}, score int",
        [(*pair, brute_force_weighted_score(*pair)) for pair in pairs],
    )
    with session_settings(
        spark,
        {**LARGE_DATA_SETTINGS, "spark.sql.execution.arrow.useLargeVarTypes": "true"},
    ):
        assert rows(with_weighted_score(expected_df.drop("score"))) == rows(expected_df)


def test_top_matches_keep_list_order_on_ties(spark):
    choices_df = table(
        spark,
        "name_choices",
        [(1, "Ann Lee", [None, "Lee, Ann", "ann lee", "ANN LEE"]), (2, None, ["a"])],
    )
    assert rows(top_matches(choices_df)) == [
        (1, 1, 2, "ann lee", 100),
        (1, 2, 3, "ANN LEE", 100),
        (1, 3, 1, "Lee, Ann", 95),
        (2, 1, 0, "a", 0),
    ]
