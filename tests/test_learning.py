import math
import shutil
from collections import Counter
from functools import cache
from statistics import fmean, pvariance

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from namesake.functions.alignment import Aligner
from namesake.learning import spelling
from namesake.operators.cleaning import kept_agents
from namesake.plans import models
from tests.support import at, body, compute_sql_relation, hit, rows, run_sql, table

TEST_SPLIT_FILTER = "reviewed_at >= TIMESTAMPTZ '2025-05-01 00:00:00+00'"


def copy_with_replaced_table(data_dir, target_dir, table_name, query):
    shutil.copytree(
        data_dir,
        target_dir,
        ignore=shutil.ignore_patterns(f"{table_name}.*"),
        copy_function=shutil.copyfile,
    )
    target_dir.chmod(0o755)
    pq.write_table(run_sql(data_dir, query), target_dir / f"{table_name}.parquet")
    return str(target_dir)


def read_held_out_report(tmp_path):
    return pd.concat(
        pd.read_csv(path) for path in tmp_path.glob("output/*/*/held_out/*.csv")
    )


def test_match_model_beats_constant_baseline_without_label_leakage(
    spark, sample_data, tmp_path, output
):
    data_dir = f"{sample_data}/sf0.01"
    predictions = rows(models.learned_match_probability(spark, data_dir, output))
    labels = {
        row[:2]: row[2]
        for row in rows(compute_sql_relation(data_dir, "held_out_verdicts"))
    }
    assert [row[:2] for row in predictions] == rows(
        compute_sql_relation(data_dir, "scorable_pairs")
    )
    assert all(
        row[2] == (row[:2] in labels) and 0 <= row[3] <= 1 for row in predictions
    )

    test_predictions = [(row[3], int(labels[row[:2]])) for row in predictions if row[2]]
    brier_score = fmean(
        (probability - label) ** 2 for probability, label in test_predictions
    )
    assert brier_score < 0.4 * pvariance([label for _, label in test_predictions])
    assert read_held_out_report(tmp_path)["squared_error"].tolist() == [
        pytest.approx(brier_score)
    ]

    flip_labels_query = f"SELECT * REPLACE (is_same <> ({TEST_SPLIT_FILTER}) AS is_same) FROM match_reviews ORDER BY review_id DESC"
    modified_dir = copy_with_replaced_table(
        data_dir, tmp_path / "changed", "match_reviews", flip_labels_query
    )
    assert rows(models.learned_match_probability(spark, modified_dir)) == predictions


def test_agent_kind_model_is_accurate_without_label_leakage(
    spark, sample_data, tmp_path, output
):
    data_dir = f"{sample_data}/sf0.01"
    predictions = rows(models.learned_agent_kind(spark, data_dir, output))
    true_kinds = dict(rows(compute_sql_relation(data_dir, "held_out_kinds")))
    assert {agent_id for agent_id, is_test, _ in predictions if is_test} == set(
        true_kinds
    )

    correct_counts = Counter(
        kind for agent_id, _, kind in predictions if true_kinds.get(agent_id) == kind
    )
    recall_by_kind = {
        kind: correct_counts[kind] / count
        for kind, count in Counter(true_kinds.values()).items()
    }
    assert correct_counts.total() >= 0.9 * len(true_kinds)
    assert fmean(recall_by_kind.values()) >= 0.85
    assert read_held_out_report(tmp_path).set_index("true_kind")[
        "share_right"
    ].to_dict() == pytest.approx(recall_by_kind)

    relabel_expr = (
        f"if({TEST_SPLIT_FILTER} AND agent_kind IS NOT NULL, 'team', agent_kind)"
    )
    relabel_query = (
        f"SELECT * REPLACE ({relabel_expr} AS agent_kind) FROM agent_reviews"
    )
    modified_dir = copy_with_replaced_table(
        data_dir, tmp_path / "changed", "agent_reviews", relabel_query
    )
    assert rows(models.learned_agent_kind(spark, modified_dir)) == predictions


def test_models_handle_missing_names_and_no_reviews(spark, data):
    responses = [(1, 2, at(), body(hit("id-1"), None))]
    data.fill(
        agents=[(1,), (2, "?", None, "")], registry=[("id-1",)], responses=responses
    )
    ((*pair, probability),) = rows(models.learned_match_probability(spark, data.path))
    assert pair == [2, "id-1", False]
    assert 0 <= probability <= 1
    assert rows(models.learned_agent_kind(spark, data.path)) == [
        (1, False, "person"),
        (2, False, "person"),
    ]


def test_agreement_weights_match_row_level_em_fit(spark, sample_data):
    data_dir = f"{sample_data}/sf0.001"
    hits = rows(compute_sql_relation(data_dir, "agreement_flags"))
    match_prior, m_probs, u_probs = 0.1, [0.9] * 4, [0.1] * 4

    def posterior(flags):
        p_match, p_non_match = (
            prior
            * math.prod(
                prob if flag else 1 - prob
                for flag, prob in zip(flags, probs, strict=True)
            )
            for prior, probs in ((match_prior, m_probs), (1 - match_prior, u_probs))
        )
        return p_match / (p_match + p_non_match)

    def clamped_mean(values, weights=None):
        return min(max(fmean(values, weights), 0.001), 0.999)

    for _ in range(20):
        posteriors = [posterior(flags) for flags in hits]
        match_prior = clamped_mean(posteriors)
        m_probs = [
            clamped_mean(column, posteriors) for column in zip(*hits, strict=True)
        ]
        u_probs = [
            clamped_mean(column, [1 - prob for prob in posteriors])
            for column in zip(*hits, strict=True)
        ]

    expected = [
        (*flags, count, pytest.approx(posterior(flags)))
        for flags, count in sorted(Counter(hits).items())
    ]
    assert rows(models.learned_agreement_weights(spark, data_dir)) == expected


def learn_costs(spark, spelling_pairs):
    costs = spelling.learn_edit_costs(
        table(spark, "spelling string, other_spelling string", spelling_pairs)
    )
    return {
        (letter, other_letter): cost for letter, other_letter, _, cost in rows(costs)
    }


def test_systematic_substitutions_cost_less_than_typos(spark):
    identical_pairs = [("tom", "tom"), ("tim", "tim")] * 5000
    costs = learn_costs(
        spark,
        [
            *[("renée", "renee")] * 30,
            *[("tom", "tim")] * 20,
            *identical_pairs,
            ("ann", ""),
        ],
    )
    assert costs == {
        ("e", "é"): pytest.approx(2 / 32, abs=0.01),
        ("i", "o"): pytest.approx(0.997, abs=0.001),
    }


def test_unequal_length_transliterations_lower_edit_costs_but_nicknames_barely_do(
    spark,
):
    costs = learn_costs(
        spark,
        [
            *[("щукин", "shchukin")] * 50,
            ("bo", "bo" + "xyz" * 3),
            *[("xyz", "xyz")] * 20,
        ],
    )
    assert all(
        costs[substitution] < 0.1 for substitution in zip("ukin", "укин", strict=True)
    )
    assert all(costs["", letter] > 0.9 for letter in "xyz")


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(*[st.text("ab𠃟", max_size=9)] * 2), max_size=8))
def test_alignments_reconstruct_both_names_at_minimum_cost(pairs):
    costs = {("", "a"): 0.25, ("b", "𠃟"): 0.5}

    def edit_cost(*letters):
        return 0 if letters[0] == letters[1] else costs.get(tuple(sorted(letters)), 1)

    @cache
    def edit_distance(left, right):
        steps = {
            (left[:left_len], right[:right_len])
            for left_len, right_len in ((1, 0), (0, 1), (1, 1))
        } - {("", "")}
        return min(
            (
                edit_cost(a, b) + edit_distance(left[len(a) :], right[len(b) :])
                for a, b in steps
            ),
            default=0,
        )

    alignments = Aligner(costs)(
        *(pa.array([pair[side] for pair in pairs], pa.string()) for side in (0, 1))
    )
    for pair, steps in zip(pairs, alignments.to_pylist(), strict=True):
        assert (
            tuple("".join(step[side] for step in steps) for side in ("one", "other"))
            == pair
        )
        assert sum(step["cost"] for step in steps) == edit_distance(*pair)


def test_spelling_jobs_on_sample_data(spark, sample_data, output):
    data_dir = f"{sample_data}/sf0.01"
    scores = models.spelling_fitted_scores(spark, data_dir, output).toArrow()
    key_columns = "agent_id", "hit_pos", "orcid_id"
    assert rows(scores, *key_columns) == rows(
        compute_sql_relation(data_dir, "match_candidates"), *key_columns
    )
    score_pairs = rows(scores, "unit_score", "fitted_score")
    assert all(0 <= unit <= fitted + 0.1 <= 100.1 for unit, fitted in score_pairs)
    assert any(fitted > unit + 10 for unit, fitted in score_pairs)
    low_cost_edits = rows(
        spark.read.parquet(f"{output}/spelling_costs").where("cost < 0.5"),
        "letter",
        "other_letter",
    )
    assert ("", '"') in low_cost_edits
    assert any(
        letter.isalpha() and not other_letter.isascii()
        for letter, other_letter in low_cost_edits
    )
