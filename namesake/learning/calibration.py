"""Calibrate raw match scores to probabilities using isotonic regression on curator verdicts."""

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame

from namesake.operators.curation import verdicts_by_score
from namesake.workspace import materialize


def calibrate_scores(reviewed_pairs: DataFrame) -> DataFrame:
    """Return a calibrated ``probability`` for each observed score, monotonically non-decreasing in the score.

    The fit needs only the match rate and weight of each score, so it runs on at most 101 rows.
    """
    counts = materialize(verdicts_by_score(reviewed_pairs))
    train_df = counts.selectExpr(
        "*", "double(score) AS features", "same_count / pair_count AS label"
    )
    if counts.isEmpty():
        return train_df.selectExpr(*counts.columns, "label AS probability")
    regression = IsotonicRegression(weightCol="pair_count", predictionCol="probability")
    return (
        regression.fit(train_df)
        .transform(train_df)
        .select(*counts.columns, "probability")
    )
