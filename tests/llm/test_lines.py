import random
from collections import defaultdict
from os.path import commonprefix

import pyarrow.parquet as pq
import pytest

from namesake.llm import lines, queries
from namesake.llm.lines import RunThreshold, remove_repeated_runs
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import LARGE_DATA_SETTINGS, get_executed_plan, rows, session_settings


def brute_force_deduplicate_lines(texts, threshold):
    """Return each text's non-blank lines after removing runs that repeat an earlier run and meet the threshold."""
    contexts_by_run = defaultdict(list)
    deduplicated = []
    for text in texts:
        doc_lines, duplicate_indices = filled_lines(text), set()
        words = [[], *(line.split() for line in doc_lines), []]
        for start in range(len(doc_lines)):
            for end in range(start + 1, len(doc_lines) + 1):
                run, context = tuple(doc_lines[start:end]), (
                    words[start][::-1],
                    words[end + 1],
                )
                shared_word_counts = (
                    sum(
                        len(commonprefix(pair))
                        for pair in zip(context, previous, strict=True)
                    )
                    for previous in contexts_by_run[run]
                )
                if any(
                    len(run) >= threshold.min_lines
                    or len(" ".join(run).split()) + n >= threshold.min_words
                    for n in shared_word_counts
                ):
                    duplicate_indices.update(range(start, end))
                contexts_by_run[run].append(context)
        deduplicated.append(
            [
                line
                for index, line in enumerate(doc_lines)
                if index not in duplicate_indices
            ]
        )
    return deduplicated


def filled_lines(text):
    return [line.strip() for line in text.split("\n") if line.strip()]


def test_removes_repeated_runs_and_preserves_other_lines(spark):
    passage = generate_text("passage", 50)
    below_threshold = generate_text("almost", 49)
    cases = [
        ("a\nb\nc\nd", "a\nb\nc\nd", []),
        ("x\n a\t\n\nb\r\nc\ny\n", "x\ny\n", [(1, 4)]),
        ("a\nb\nz\nc\nd\n\n\n\n", "a\nb\nz\nc\nd\n\n\n\n", []),
        (
            f"{passage}\nend\n{below_threshold}",
            f"{passage}\nend\n{below_threshold}",
            [],
        ),
        (
            f"{below_threshold}\n{passage}\nend\nown\nb\nc\nd",
            f"{below_threshold}\nown",
            [(1, 2), (4, 6)],
        ),
        ("a\nb\nc\nd", "", [(0, 3)]),
        ("again\n" * 9, "again\n", [(1, 8)]),
    ]
    result_df = remove_repeated_runs(
        documents(spark, [(doc_id, case[0]) for doc_id, case in enumerate(cases)])
    )
    for row, (_, text, runs) in zip(sorted(result_df.collect()), cases, strict=True):
        assert (row.text, list(map(tuple, row.removed_runs))) == (text, runs)
        assert row.removed_lines == sum(last - first + 1 for first, last in runs)


@pytest.mark.parametrize(
    "size", [RunThreshold(1), RunThreshold(3, 7), RunThreshold(5, 12)]
)
def test_detects_runs_of_frequent_lines_in_varying_contexts(spark, size):
    rng = random.Random(size.min_lines)
    line_pool = ["", "a", "b", "c", "d d d", "e e e e", "f f f f f f f f"]
    texts = ["\n".join(rng.choices(line_pool, k=rng.randrange(14))) for _ in range(120)]
    with session_settings(spark, LARGE_DATA_SETTINGS):
        actual = rows(
            remove_repeated_runs(documents(spark, enumerate(texts)), size),
            "doc_id",
            "text",
        )
    assert [filled_lines(text) for _, text in actual] == brute_force_deduplicate_lines(
        texts, size
    )


def test_shared_words_in_adjacent_lines_count_toward_threshold(spark):
    prefix = generate_text("above", 15)
    run = f"{generate_text('one', 10)}\n{generate_text('two', 10)}"
    suffix = generate_text("below", 14)
    texts = [
        f"{generate_text('other', 40)}\n{run}\nelsewhere",
        f"first {prefix}\n{run}\n{suffix} fiftieth first",
        f"second {prefix}\n\n{run}\n{suffix} fiftieth second",
        f"third {prefix}\n{run}\n{suffix} third",
    ]
    actual = rows(
        remove_repeated_runs(documents(spark, enumerate(texts))), "doc_id", "text"
    )
    assert [text for _, text in actual] == [
        *texts[:2],
        f"second {prefix}\n\n{suffix} fiftieth second",
        texts[3],
    ]


def test_adjacent_words_are_compared_with_every_earlier_occurrence(spark):
    rng = random.Random(0)
    threshold = RunThreshold(4, 8)
    line_pool = [" ".join(rng.choices("ab", k=rng.randrange(7))) for _ in range(60)]
    texts = ["\n".join(rng.choices(line_pool, k=rng.randrange(9))) for _ in range(120)]
    actual = rows(
        remove_repeated_runs(documents(spark, enumerate(texts)), threshold),
        "doc_id",
        "text",
    )
    assert [filled_lines(text) for _, text in actual] == brute_force_deduplicate_lines(
        texts, threshold
    )


def test_preserves_edge_case_rows_and_removes_long_duplicate_without_python_udfs(
    spark, monkeypatch
):
    plans = []
    original_materialize = lines.materialize
    monkeypatch.setattr(
        lines,
        "materialize",
        lambda df: plans.append(get_executed_plan(df)) or original_materialize(df),
    )
    duplicate_row = (9, f"own\n{EDGE_CASE_DOCUMENTS[-1][1]}")
    result_df = remove_repeated_runs(
        with_conflicting_columns(
            documents(spark, [*EDGE_CASE_DOCUMENTS, duplicate_row, duplicate_row])
        )
    )
    expected = [
        (*row[:2], "extra") for row in [*EDGE_CASE_DOCUMENTS, (9, "own"), (9, "own")]
    ]
    assert rows(result_df, "doc_id", "text", "document") == sort_rows(expected)
    assert not any(
        keyword in plan
        for plan in [*plans, get_executed_plan(result_df)]
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_deduplicated_lines_match_brute_force_on_sample_data(spark, sample_data):
    texts = [
        text
        for _, text in rows(
            pq.read_table(f"{sample_data}/sf0.01/documents.parquet"), "doc_id", "text"
        )
    ]
    actual = [
        text
        for _, text in rows(
            queries.deduplicated_lines(spark, f"{sample_data}/sf0.01"), "doc_id", "text"
        )
    ]
    assert list(map(filled_lines, actual)) == brute_force_deduplicate_lines(
        texts, RunThreshold()
    )
    assert actual != texts
