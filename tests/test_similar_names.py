import random
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest

from namesake import definitions
from namesake.functions.subsequence import to_code_points, lcs_lengths
from namesake.operators import similar_names
from namesake.operators.similar_names import (
    build_similar_name_edges,
    find_similar_names,
    find_trigram_similar_names,
)
from namesake.plans.searching import approx_similar_names
from tests.support import rows, run_sql, table

LETTERS = "aeinorlstmdhuk ABC\né𠃟"


def generate_misspelled_names(seed, lengths, min_score):
    """Generate a name of each length, plus variants with about as many insertions and deletions as ``min_score`` allows."""
    rng = random.Random(seed)
    originals, variants = set(), set()
    for length in lengths:
        name = rng.choices(LETTERS, k=length)
        originals.add("".join(name))
        for insert_prob, edit_margin in product((0, 0.5, 1), (-1, 0, 1)):
            variant, edit_count = list(name), 0
            while edit_count + edit_margin < (100.5 - min_score) / 100 * (
                len(name) + len(variant)
            ):
                edit_count += 1
                if rng.random() < insert_prob or not variant:
                    variant.insert(rng.randint(0, len(variant)), rng.choice(LETTERS))
                else:
                    variant.pop(rng.randrange(len(variant)))
            variants.add("".join(variant))
    return sorted(originals), sorted(variants)


def brute_force_similar_pairs(pairs, min_score):
    pairs = list(pairs)
    left, right = (to_code_points(pa.array(side)) for side in zip(*pairs, strict=True))
    total_length = left.length + right.length
    scores = np.rint(
        100
        * (
            1
            - (total_length - 2 * lcs_lengths(left, right))
            / np.maximum(total_length, 1)
        )
    )
    return sorted(
        (*pair, int(score))
        for pair, score in zip(pairs, scores, strict=True)
        if score >= min_score
    )


def create_names_df(spark, names):
    return table(spark, "name string", [(name,) for name in names])


@pytest.mark.parametrize("min_score", [80, 90, 97])
def test_finds_all_similar_pairs_at_any_name_length(spark, min_score):
    originals, variants = generate_misspelled_names(
        min_score, [*range(60), *range(110, 135, 3), 300], min_score
    )
    left = sorted({*originals, *variants[::3]})
    right = sorted({*originals, *variants})
    result_df = find_similar_names(
        create_names_df(spark, [*left, None, left[5]]),
        create_names_df(spark, right),
        min_score,
    )
    candidate_pairs = (
        pair
        for pair in product(left, right)
        if min(map(len, pair)) >= 0.6 * max(map(len, pair))
    )
    assert rows(result_df) == brute_force_similar_pairs(candidate_pairs, min_score)


def test_tiling_skewed_buckets_does_not_change_result(spark):
    names = [
        "".join(given) + " van der Marden-Lee" for given in product("abcdefg", repeat=3)
    ]
    families_df = table(
        spark,
        "family string, name string",
        [("lee", name) for name in names] + [("other", names[0])],
    )
    result_df = find_similar_names(
        families_df, None, 90, within=["family"], names_per_tile=10
    )
    normalized_pairs = sorted(
        (*sorted(pair), score) for _, *pair, score in rows(result_df)
    )
    assert normalized_pairs == brute_force_similar_pairs(combinations(names, 2), 90)


def reference_components(names, edges):
    labels = dict(zip(names, names, strict=True))
    while unmerged_edges := [
        edge for edge in edges if labels[edge[0]] != labels[edge[1]]
    ]:
        for src, dst, *_ in unmerged_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels


def test_edges_yield_same_connected_components_as_all_similar_pairs(spark):
    rng = random.Random(5)
    originals, variants = generate_misspelled_names(5, [*range(0, 60, 2), 120], 90)
    names = sorted(
        {
            *originals,
            *variants,
            *("".join(rng.choices("abcd", k=7)) + " lee" for _ in range(400)),
        }
    )
    edges = rows(build_similar_name_edges(create_names_df(spark, names), 90))
    similar_pairs = brute_force_similar_pairs(combinations(names, 2), 90)
    assert {tuple(sorted(edge)) for edge in edges} <= {
        pair[:2] for pair in similar_pairs
    }
    assert reference_components(names, edges) == reference_components(
        names, similar_pairs
    )


def test_large_cluster_is_connected_with_linear_number_of_comparisons(
    spark, monkeypatch
):
    comparison_counts = []
    original_scorer = similar_names._scoring_at_least

    def counting_scorer(min_score, pairs):
        comparison_counts.append(pairs.count())
        return original_scorer(min_score, pairs)

    monkeypatch.setattr(similar_names, "_scoring_at_least", counting_scorer)
    names = [f"maximiliane {chr(0x4E00 + i)} marden" for i in range(10_000)]
    edges = rows(build_similar_name_edges(create_names_df(spark, names), 90))
    assert set(reference_components(names, edges).values()) == {names[0]}
    assert len(edges) <= 2 * len(names)
    assert sum(comparison_counts) <= 10 * len(names)


def test_min_score_below_supported_range_raises(spark):
    with pytest.raises(ValueError, match="min_score"):
        find_similar_names(create_names_df(spark, []), None, 60)


def brute_force_trigram_pairs(left, right):
    left_trigrams, right_trigrams = (
        {name: set(zip(name, name[1:], name[2:], strict=False)) for name in side}
        for side in (left, right)
    )
    pairs = {}
    for (left_name, left_set), (right_name, right_set) in product(
        left_trigrams.items(), right_trigrams.items()
    ):
        if (
            not left_set.isdisjoint(right_set)
            and (jaccard := len(left_set & right_set) / len(left_set | right_set))
            >= 0.7
        ):
            pairs[left_name, right_name] = jaccard
    return pairs


def assert_high_recall_and_no_false_positives(result_df, expected_pairs):
    actual_pairs = {
        (left, right): similarity for left, right, similarity in rows(result_df)
    }
    assert actual_pairs.items() <= expected_pairs.items()
    false_negatives = expected_pairs.keys() - actual_pairs.keys()
    assert all(left != right for left, right in false_negatives)
    assert len(false_negatives) <= 0.05 * sum(
        left != right for left, right in expected_pairs
    )


def test_trigram_pairs_on_edge_case_names(spark):
    left, right = generate_misspelled_names(1, [*range(50), 300], 95)
    left = [*left, "aaa", "ab"]
    right = [*right, "aaaaaaaa", "ab"]
    result_df = find_trigram_similar_names(
        create_names_df(spark, [*left, None]), create_names_df(spark, right)
    )
    assert_high_recall_and_no_false_positives(
        result_df, brute_force_trigram_pairs(left, right)
    )


def test_trigram_pairs_on_sample_data(spark, sample_data):
    data_dir = f"{sample_data}/sf0.001"
    left, right = (
        run_sql(data_dir, definitions.complete(query))[0].to_pylist()
        for query in (
            "SELECT lower(searched_name) FROM kept_agents",
            "SELECT lower(name) FROM name_variants",
        )
    )
    assert_high_recall_and_no_false_positives(
        approx_similar_names(spark, data_dir), brute_force_trigram_pairs(left, right)
    )
