"""Unsupervised scoring of agreement patterns, following Fellegi and Sunter, "A Theory for Record Linkage" (1969)."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, substring

from namesake.functions.text import trim_and_lower
from namesake.operators.matching import passes
from namesake.operators.relational import create_local_dataframe
from namesake.settings import CLOSE_SCORE

# Initial EM estimates for (match, non-match): the class priors and the per-flag agreement probabilities (m and u).
INITIAL_CLASS_PRIORS = (0.1, 0.9)
INITIAL_AGREEMENT_PROBS = (0.9, 0.1)
# Clip estimates away from 0 and 1, where EM would get stuck.
PROBABILITY_BOUNDS = (0.001, 0.999)


def count_agreement_patterns(scored_hits: DataFrame) -> DataFrame:
    """Count scored hits per combination of four agreement flags. Compares agent names as entered, before cleaning."""

    def is_non_empty_match(left: Column, right: Column) -> Column:
        return coalesce((left == right) & (left != ""), lit(False))

    def get_initial(col_name: str) -> Column:
        return substring(trim_and_lower(col_name), 1, 1)

    return scored_hits.groupBy(
        is_non_empty_match(
            trim_and_lower("entered_last_name"), trim_and_lower("family_names")
        ).alias("same_family"),
        is_non_empty_match(
            get_initial("entered_first_name"), get_initial("given_names")
        ).alias("same_initial"),
        (col("hit_pos") == 0).alias("is_first"),
        passes(CLOSE_SCORE).alias("is_close"),
    ).agg(count("*").alias("hit_count"))


def fit_agreement_model(patterns: DataFrame, iterations: int = 20) -> DataFrame:
    """Add each pattern's match ``probability`` by fitting a two-class mixture with expectation-maximisation (EM).

    The pattern counts (at most 16 rows) are sufficient statistics, so the hits are scanned only once.
    """
    rows = sorted(patterns.collect())
    schema = f"{patterns.schema.toDDL()}, probability double"
    if not rows:
        return create_local_dataframe(patterns.sparkSession, [], schema)
    flags = np.array([row[:-1] for row in rows])
    hit_counts = np.array([row[-1] for row in rows], float)

    def compute_posteriors(
        priors: np.ndarray, agreement_probs: np.ndarray
    ) -> np.ndarray:
        joint = priors[:, None] * np.where(
            flags, agreement_probs[:, None], 1 - agreement_probs[:, None]
        ).prod(axis=2)
        return joint / joint.sum(axis=0)

    priors, agreement_probs = np.array(INITIAL_CLASS_PRIORS), np.outer(
        INITIAL_AGREEMENT_PROBS, np.ones(flags.shape[1])
    )
    for _ in range(iterations):
        expected_counts = compute_posteriors(priors, agreement_probs) * hit_counts
        class_counts = expected_counts.sum(axis=1)
        priors = np.clip(class_counts / hit_counts.sum(), *PROBABILITY_BOUNDS)
        agreement_probs = np.clip(
            expected_counts @ flags / class_counts[:, None], *PROBABILITY_BOUNDS
        )
    fitted = zip(
        rows, compute_posteriors(priors, agreement_probs)[0].tolist(), strict=True
    )
    return create_local_dataframe(
        patterns.sparkSession,
        [(*row, probability) for row, probability in fitted],
        schema,
    )
