"""Small synthetic corpora and helpers for the tests."""

import random
from itertools import accumulate

from pyspark import TaskContext
from pyspark.sql.functions import lit

from namesake.llm.tables import SCHEMAS
from tests.support import table

WORDS = [
    onset + vowel + suffix
    for onset in "bdklmnst"
    for vowel in "aeiou"
    for suffix in ("", "n", "rk", "ße", "llo")
]
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(1, len(WORDS) + 1)))

# Names that the operators use for output or temporary columns.
CONFLICTING_COLUMN_NAMES = (
    "document fingerprint words line number first key rank row queue shard ids draw secrets token_ids is_good "
    "log_weight removed_runs removed_lines score range is_full original query_block candidate_block working"
).split()


def generate_text(seed, num_words):
    return " ".join(
        random.Random(seed).choices(WORDS, cum_weights=_ZIPF_CUM_WEIGHTS, k=num_words)
    )


# Covers nulls in every column, empty and blank texts, a very long text, an exact duplicate row and a duplicate ID.
EDGE_CASE_DOCUMENTS = [
    (1, None, None, None, None),
    (2, "", "en", "web", 0),
    (3, " \t\n\r\n", "en", "web", 5),
    (None, generate_text("no id", 30), "en", None, 1),
    (4, "Éa\x00 \U0001f600 K\xa0", None, "books", None),
    (5, generate_text("twice", 70), "en", "web", 1),
    (5, generate_text("twice", 70), "en", "web", 1),
    (5, generate_text("same id", 20), "en", "books", 1),
    (-6, "\n".join(generate_text(line, 60) for line in range(2000)), "en", "web", 1),
]


def documents(spark, rows):
    return table(spark, SCHEMAS["documents"], rows)


def with_conflicting_columns(df):
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra")))


def repartition_with_task_failures(df):
    """Repartition ``df`` and make one task fail on its first attempt in every stage that computes it."""

    def fail_on_first_attempt(batches):
        yield from batches
        if (TaskContext.get().attemptNumber(), TaskContext.get().partitionId()) == (
            0,
            1,
        ):
            raise OSError("executor lost")

    return df.repartition(3).mapInArrow(fail_on_first_attempt, df.schema)


def sort_rows(rows):
    """Sort rows as ``tests.support.rows`` does, with nulls first."""
    return sorted(rows, key=_nulls_first_key)


def _nulls_first_key(value):
    return (
        (True, list(map(_nulls_first_key, value)))
        if isinstance(value, tuple | list)
        else (value is not None, value)
    )
