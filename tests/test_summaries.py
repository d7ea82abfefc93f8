"""Test that approximate results stay within their error bounds and that samples are unbiased and reproducible."""

from collections import Counter

import pytest
from namesake.plans import reports, summaries
from tests.support import at, body, compute_sql_relation, hit, rows


def test_approx_distinct_counts_are_close_to_exact_counts(spark, sample_data):
    data_dir = f"{sample_data}/sf0.1"
    exact = rows(compute_sql_relation(data_dir, "exact_reach"))
    estimated = rows(summaries.approx_distinct_identities(spark, data_dir))
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    assert [row[2:] for row in estimated] == [
        pytest.approx(row[2:], rel=0.03) for row in exact
    ]


def test_approx_distinct_counts_ignore_duplicates_and_null_ids(spark, data):
    january_response = (
        1,
        1,
        at(days=31, microseconds=-1),
        body(hit("id-1"), hit("id-1"), hit("")),
    )
    data.fill(
        responses=[
            january_response,
            january_response,
            (2, 1, at(days=31), body(None)),
            (3, 2, at(days=60), "{}"),
        ]
    )
    expected = [("2025-01", 3, 2, 1), ("2025-02", 1, 0, 1), ("all", 4, 2, 1)]
    assert rows(summaries.approx_distinct_identities(spark, data.path)) == expected


def test_registry_screen_has_no_false_negatives_and_few_false_positives(
    spark, sample_data
):
    data_dir = f"{sample_data}/sf0.01"
    exact = rows(compute_sql_relation(data_dir, "known_last_names"))
    screened = rows(summaries.approx_registry_screen(spark, data_dir))
    assert [row[:2] for row in screened] == [row[:2] for row in exact]
    confusion_matrix = Counter(
        (exact_row[2], screened_row[2])
        for exact_row, screened_row in zip(exact, screened, strict=True)
    )
    assert confusion_matrix[True, False] == 0
    assert confusion_matrix[False, True] < 0.01 * confusion_matrix[False, False]


def test_registry_screen_ignores_case_and_rejects_names_without_tokens(spark, data):
    agents = [
        (1, "Ann", None, "van LEE"),
        (2, "Ann", None, "a b"),
        (3, "Ann", None, ""),
        (4, "Ann", None, "Other"),
    ]
    data.fill(
        agents=agents,
        registry=[("id-1", None, None, None, [None, "B. Lee"]), ("id-2",)],
    )
    screened_df = summaries.approx_registry_screen(spark, data.path)
    assert rows(screened_df, "agent_id", "worth_lookup") == [
        (1, True),
        (2, False),
        (3, False),
        (4, False),
    ]


def test_stratified_sample_caps_bands_at_fifty_rows_and_weights_sum_to_band_size(
    spark, sample_data
):
    data_dir = f"{sample_data}/sf0.001"
    population = rows(compute_sql_relation(data_dir, "banded_hits"))
    band_sizes = Counter(row[4] for row in population)
    sample = rows(reports.review_sample(spark, data_dir))

    assert len({row[:5] for row in sample} & set(population)) == len(sample)
    assert Counter(row[4] for row in sample) == {
        band: min(size, 50) for band, size in band_sizes.items()
    }
    assert {row[4:] for row in sample} == {
        (band, size / min(size, 50)) for band, size in band_sizes.items()
    }
