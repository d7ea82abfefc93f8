"""Learn character edit costs from matching names, and score names by weighted edit distance.

An edit is cheap when it accounts for most occurrences of the rarer of its two letters. Across two spellings of
the same name, ``é`` nearly always aligns with ``e`` and ``н`` with ``n``, whereas ``a``
aligns with ``o`` only by chance.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    explode,
    expr,
    greatest,
    inline,
    least,
    split,
    struct,
)

from namesake.functions.alignment import ALIGNMENT_TYPE, Aligner
from namesake.functions.text import trim_and_lower
from namesake.operators.relational import (
    join_skewed,
    repartition_for_compute,
    with_columns_evaluated_once,
)
from namesake.workspace import materialize

# Additive smoothing: a pseudocount of unchanged occurrences per letter, so a single observation has little effect.
PRIOR_COUNT = 2
# Minimum weight of a pair, even if its spellings share no letters. This bootstraps learning across scripts.
MIN_WEIGHT = 0.25
# Only edits cheaper than this are passed to the aligner. A letter can be the rarer one in fewer than 20 of them,
# so the broadcast size is bounded by the alphabet size.
INITIAL_EDIT_COST = 0.95
SPELLING_COLUMNS = ["spelling", "other_spelling"]
EDIT_COLUMNS = ["letter", "other_letter"]


def build_spelling_pairs(pairs: DataFrame) -> DataFrame:
    """Explode each agent-profile pair into two rows: (first name, given names) and (last name, family names)."""
    spelling_structs = [
        struct(
            trim_and_lower(agent_col).alias("spelling"),
            trim_and_lower(profile_col).alias("other_spelling"),
        )
        for agent_col, profile_col in (
            ("entered_first_name", "given_names"),
            ("entered_last_name", "family_names"),
        )
    ]
    return pairs.select("*", inline(array(*spelling_structs))).fillna(
        "", SPELLING_COLUMNS
    )


def learn_edit_costs(matched_names: DataFrame, iterations: int = 3) -> DataFrame:
    """Learn a ``cost`` from 0 to 1 for each edit observed between a name's ``spelling`` and ``other_spelling``.

    Uses every pair with two non-empty spellings, including identical ones. Each iteration aligns the differing
    pairs under the current costs and weights them by the resulting similarity, so nicknames and mislabelled pairs
    have little influence. Edits are symmetric: ``letter`` is the one with the lower code point, and is empty for an
    insertion or deletion.
    """
    spellings = materialize(
        matched_names.filter("'' NOT IN (spelling, other_spelling)")
        .groupBy(*SPELLING_COLUMNS)
        .count()
    )
    letters = spellings.filter("spelling = other_spelling").withColumn(
        "letter", explode(split("spelling", ""))
    )
    unchanged_counts = materialize(
        letters.groupBy("letter").agg(F.sum("count").alias("weight"))
    )
    costs = None
    for _ in range(iterations):
        aligned = _with_alignment(spellings.filter("spelling <> other_spelling"), costs)
        similarity_sql = "1 - aggregate(alignment.cost, 0D, (total, cost) -> total + cost) / size(alignment)"
        weighted = with_columns_evaluated_once(
            aligned, weight=expr(f"count * greatest({similarity_sql}, {MIN_WEIGHT})")
        )
        agg_exprs = [
            F.sum("count").alias("change_count"),
            F.sum("weight").alias("weight"),
        ]
        costs = materialize(
            _costs(
                _explode_alignment(weighted).groupBy(*EDIT_COLUMNS).agg(*agg_exprs),
                unchanged_counts,
            )
        )
    return costs


def score_spellings(
    pairs: DataFrame, key_cols: Sequence[str], costs: DataFrame
) -> DataFrame:
    """Score each pair from 0 to 100 using unit edit costs (``unit_score``) and learned costs (``fitted_score``)."""
    spellings = materialize(
        build_spelling_pairs(pairs).select(*key_cols, *SPELLING_COLUMNS)
    )
    aligned = _explode_alignment(
        _with_alignment(spellings.select(*SPELLING_COLUMNS).distinct(), costs)
    )
    edits_with_costs = aligned.filter("letter <> other_letter").join(
        costs, EDIT_COLUMNS, "left"
    )
    fitted_distances = edits_with_costs.groupBy(*SPELLING_COLUMNS).agg(
        expr("sum(coalesce(cost, 1))").alias("fitted")
    )
    total_length_sql = "sum(greatest(length(spelling), length(other_spelling)))"
    scores = (
        expr(
            f"greatest(100 * (1 - try_divide(sum({distance_sql}), {total_length_sql})), 0)"
        ).alias(name)
        for name, distance_sql in (
            ("unit_score", "levenshtein(spelling, other_spelling)"),
            ("fitted_score", "nvl(fitted, 0)"),
        )
    )
    return (
        join_skewed(spellings, fitted_distances, SPELLING_COLUMNS, "left")
        .groupBy(*key_cols)
        .agg(*scores)
    )


def _costs(alignment_counts: DataFrame, unchanged_counts: DataFrame) -> DataFrame:
    alignment_counts = materialize(alignment_counts)
    letters = alignment_counts.selectExpr(
        "explode(array_distinct(array(letter, other_letter))) AS letter", "weight"
    )
    letter_totals = (
        letters.unionByName(unchanged_counts)
        .filter("letter <> ''")
        .groupBy("letter")
        .agg(F.sum("weight"))
    )
    edits = alignment_counts.filter("letter <> other_letter")
    for letter_col in EDIT_COLUMNS:
        edits = edits.join(
            letter_totals.toDF(letter_col, f"{letter_col}_uses"), letter_col, "left"
        )
    cost_sql = (
        f"1 - weight / (least(letter_uses, other_letter_uses) + {PRIOR_COUNT}) AS cost"
    )
    return edits.selectExpr(*EDIT_COLUMNS, "change_count", cost_sql)


def _with_alignment(spellings: DataFrame, costs: DataFrame | None) -> DataFrame:
    low_cost_edits = (
        [] if costs is None else costs.filter(col("cost") < INITIAL_EDIT_COST).collect()
    )
    broadcast_aligner = spellings.sparkSession.sparkContext.broadcast(
        Aligner({tuple(row[:2]): row.cost for row in low_cost_edits})
    )

    @arrow_udf(ALIGNMENT_TYPE)
    def cheapest_alignment(names: pa.Array, other_names: pa.Array) -> pa.Array:
        return broadcast_aligner.value(names, other_names)

    return with_columns_evaluated_once(
        repartition_for_compute(spellings),
        alignment=cheapest_alignment(*SPELLING_COLUMNS),
    )


def _explode_alignment(aligned: DataFrame) -> DataFrame:
    steps = aligned.select("*", inline("alignment")).drop("alignment", "cost")
    return steps.withColumns(
        {"letter": least("one", "other"), "other_letter": greatest("one", "other")}
    )
