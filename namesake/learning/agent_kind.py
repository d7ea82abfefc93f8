"""Classify agents as persons, teams, organisations or placeholders based on their four text columns."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    get,
    lit,
    lower,
    max_by,
    regexp_extract_all,
    regexp_replace,
    struct,
    trim,
    when,
)

from namesake.operators.cleaning import AGENT_TEXT_COLUMNS
from namesake.operators.curation import REVIEW_ORDER
from namesake.operators.relational import create_local_dataframe
from namesake.workspace import materialize

KINDS = ("person", "team", "organisation", "placeholder")
HASHED_FEATURES = 1 << 13


def label_agents(
    agents: DataFrame, agent_reviews: DataFrame, test_start: datetime
) -> DataFrame:
    """Add the latest curator label before ``test_start`` (``known_kind``) and the latest overall (``true_kind``).

    ``is_test`` marks agents that were first labelled at or after ``test_start``.
    """
    review_order = struct(*REVIEW_ORDER)
    valid_reviews = agent_reviews.filter(col("agent_kind").isin(*KINDS))
    labels = valid_reviews.groupBy("agent_id").agg(
        max_by(
            "agent_kind", when(col("reviewed_at") < lit(test_start), review_order)
        ).alias("known_kind"),
        max_by("agent_kind", review_order).alias("true_kind"),
    )
    is_test = expr("true_kind IS NOT NULL AND known_kind IS NULL")
    return agents.join(labels, "agent_id", "left").withColumn("is_test", is_test)


def train(agents: DataFrame) -> LogisticRegressionModel:
    """Fit the classifier on agents that have a ``known_kind``.

    One low-weight synthetic example per class keeps the fit well defined when some classes have no reviews.
    """
    label = array_position(lit(list(KINDS)), col("known_kind")) - 1
    counts = (
        agents.filter("known_kind IS NOT NULL")
        .groupBy(_extract_terms(), label.alias("label"))
        .count()
    )
    synthetic_rows = [([], label, 0.1) for label in range(len(KINDS))]
    weighted_df = counts.union(
        create_local_dataframe(
            agents.sparkSession,
            synthetic_rows,
            "terms array<string>, label bigint, count double",
        )
    )
    train_df = _with_features(materialize(weighted_df.orderBy(*weighted_df.columns)))
    classifier = LogisticRegression(
        weightCol="count", regParam=0.001, standardization=False, maxIter=30, tol=1e-4
    )
    return classifier.fit(train_df)


def predict(model: LogisticRegressionModel, agents: DataFrame) -> DataFrame:
    """Add the ``predicted_kind`` column."""
    predictions = model.transform(_with_features(agents.select("*", _extract_terms())))
    predicted_kind = get(lit(list(KINDS)), col("prediction").cast("int"))
    return predictions.select(*agents.columns, predicted_kind.alias("predicted_kind"))


def held_out_accuracy(predictions: DataFrame) -> DataFrame:
    """Compute the number of test agents and the prediction accuracy for each ``true_kind``."""
    accuracy = expr("avg(int(predicted_kind = true_kind))").alias("share_right")
    return (
        predictions.filter("is_test")
        .groupBy("true_kind")
        .agg(count("*").alias("test_agents"), accuracy)
    )


def _extract_terms() -> Column:
    """Extract lowercased words and symbols, plus the word shapes of the first and last name, such as ``Aa & Aa``."""
    words = regexp_extract_all(
        lower(concat_ws(" ", *AGENT_TEXT_COLUMNS)), lit(r"[\p{L}\p{M}]+|\S"), 0
    )
    first_shape = _word_shape("first_name")
    last_shape = _word_shape("last_name")
    shapes = array(
        concat(lit("first "), first_shape),
        concat(lit("last "), last_shape),
        concat_ws(" | ", first_shape, last_shape),
    )
    return array_distinct(concat(words, shapes)).alias("terms")


def _word_shape(col_name: str) -> Column:
    lowercase_masked = regexp_replace(
        trim(coalesce(col_name, lit(""))), r"[\p{L}\p{M}&&\P{Lu}]+", "a"
    )
    return regexp_replace(
        regexp_replace(lowercase_masked, r"\p{Lu}+", "A"), r"\p{N}+", "9"
    )


def _with_features(df: DataFrame) -> DataFrame:
    return HashingTF(
        inputCol="terms", outputCol="features", numFeatures=HASHED_FEATURES, binary=True
    ).transform(df)
