"""Logistic regression model that predicts whether an agent and a registry profile are the same person."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat_ws,
    count,
    count_if,
    isnotnull,
    lit,
    lower,
    max_by,
    regexp_extract,
    struct,
    when,
)

from namesake.functions.similarity import best_choice, best_folded_choice
from namesake.functions.text import trim_and_lower
from namesake.functions.variants import variant_slots
from namesake.operators.curation import REVIEW_ORDER
from namesake.operators.identities import PAIR_KEY
from namesake.operators.relational import (
    join_skewed,
    create_local_dataframe,
    repartition_for_compute,
    with_columns_evaluated_once,
)
from namesake.workspace import materialize

# The model's binary features, as SQL predicates over the output of ``_with_comparison_columns``.
FEATURE_EXPRESSIONS = {
    "identical": "plain = 100",
    "same_when_folded": "folded = 100",
    "folded_from_92": "folded >= 92",
    "folded_from_85": "folded >= 85",
    "folded_from_75": "folded >= 75",
    "same_when_swapped": "swapped >= 95",
    "same_given": "given = 100",
    "similar_given": "given >= 60",
    "same_family": "family = 100",
    "similar_family": "family >= 85",
    "same_given_similar_family": "given = 100 AND family >= 85",
    "initial_fits": "family >= 85 AND has_bare_initial AND same_initial",
    "nickname_fits": "family >= 85 AND same_stem AND given < 85",
    "one_letter_replaced": "folded < 100 AND same_given_length AND given BETWEEN 70 AND 99",
    "middle_names_agree": "has_middle_name AND with_middle = 100",
    "other_script": "other_script AND folded < 40",
    "family_missing": "family_missing AND given >= 85",
    "some_namesakes": "folded >= 75 AND namesakes >= 3",
    "many_namesakes": "folded >= 75 AND namesakes >= 6",
    "large_family": "family >= 85 AND relatives >= 12",
    "very_large_family": "family >= 85 AND relatives >= 50",
}


def label_pairs(
    candidates: DataFrame, match_reviews: DataFrame, test_start: datetime
) -> DataFrame:
    """Return the distinct pairs from both inputs with their curator decisions.

    ``label`` is the latest decision before ``test_start`` and is safe to train on; ``verdict`` is the latest overall.
    ``is_test`` marks pairs that have a ``verdict`` but no review before ``test_start``.
    """
    all_pairs = candidates.select(*PAIR_KEY).unionByName(
        match_reviews, allowMissingColumns=True
    )
    in_train_period = col("reviewed_at") < lit(test_start)
    has_decision = isnotnull("is_same")
    review_order = struct(*REVIEW_ORDER)
    return all_pairs.groupBy(*PAIR_KEY).agg(
        max_by("is_same", when(has_decision & in_train_period, review_order)).alias(
            "label"
        ),
        max_by("is_same", when(has_decision, review_order)).alias("verdict"),
        (bool_or(has_decision) & (count_if(in_train_period) == 0)).alias("is_test"),
    )


def add_pair_features(
    pairs: DataFrame, valid_agents: DataFrame, registry: DataFrame
) -> DataFrame:
    """Add the ``evidence`` feature array to pairs with a valid agent and a registry profile. Uses names, never ids."""
    joined = pairs.join(valid_agents, "agent_id").join(
        _with_name_counts(registry), "orcid_id"
    )
    features_sql = ", ".join(
        f"({condition}) IS TRUE" for condition in FEATURE_EXPRESSIONS.values()
    )
    return _with_comparison_columns(repartition_for_compute(joined)).selectExpr(
        *pairs.columns, f"array({features_sql}) AS evidence"
    )


def train(pairs: DataFrame) -> LogisticRegressionModel:
    """Fit the model on pairs that have a ``label``.

    Pairs with the same features and label are aggregated into one weighted row, so the cost of each optimiser
    iteration doesn't grow with the number of reviews. One synthetic example per class keeps the fit well defined
    when reviews are scarce or all have the same label.
    """
    counts = pairs.filter("label IS NOT NULL").groupBy("evidence", "label").count()
    synthetic_rows = [
        ([label] * len(FEATURE_EXPRESSIONS), label, 1) for label in (False, True)
    ]
    weighted_df = counts.union(
        create_local_dataframe(
            pairs.sparkSession, synthetic_rows, counts.schema.toDDL()
        )
    )
    train_df = materialize(weighted_df.orderBy(*weighted_df.columns)).select(
        _feature_vector(), col("label").cast("double"), "count"
    )
    return LogisticRegression(
        weightCol="count", regParam=0.005, maxIter=50, tol=1e-5
    ).fit(train_df)


def predict(model: LogisticRegressionModel, pairs: DataFrame) -> DataFrame:
    """Replace ``evidence`` with ``probability``, rounded to hide floating-point noise from training summation order."""
    predictions = model.transform(pairs.select("*", _feature_vector()))
    probability = F.round(vector_to_array(col("probability"))[1], 6).alias(
        "probability"
    )
    return predictions.select(*pairs.columns, probability).drop("evidence")


def held_out_error(predictions: DataFrame) -> DataFrame:
    """Return one row with the test-set mean squared error of the model and of a constant match-rate baseline."""
    return predictions.filter("is_test").selectExpr(
        "count(*) AS test_pairs",
        "avg(pow(probability - int(verdict), 2)) AS squared_error",
        "var_pop(int(verdict)) AS constant_squared_error",
    )


def _feature_vector() -> Column:
    return array_to_vector(col("evidence").cast("array<double>")).alias("features")


def _with_name_counts(registry: DataFrame) -> DataFrame:
    """Add the number of profiles with the same full name (``namesakes``) and the same family name (``relatives``)."""
    keyed = registry.withColumns(
        {
            "family_key": trim_and_lower("family_names"),
            "given_key": trim_and_lower("given_names"),
        }
    )
    result = keyed
    for count_col, join_keys in (
        ("namesakes", ["family_key", "given_key"]),
        ("relatives", ["family_key"]),
    ):
        name_counts = (
            keyed.groupBy(*join_keys)
            .agg(count("*").alias(count_col))
            .filter(f"{count_col} > 2")
        )
        result = join_skewed(result, name_counts, join_keys, "left")
    return result


def _with_comparison_columns(pairs: DataFrame) -> DataFrame:
    first, middle, last = (
        col(f"entered_{part}_name") for part in ("first", "middle", "last")
    )
    with_variants = with_columns_evaluated_once(
        pairs,
        variants=variant_slots(),
        our_given=regexp_extract(lower(first), r"\p{L}+", 0),
        their_given=regexp_extract(lower("given_names"), r"\p{L}+", 0),
    )
    best_matches = {
        "plain": best_choice("searched_name", "variants"),
        "without_middle": best_folded_choice(concat_ws(" ", first, last), "variants"),
        "with_middle": best_folded_choice(
            concat_ws(" ", first, middle, last), "variants"
        ),
        "swapped": best_folded_choice(concat_ws(" ", last, first), "variants"),
        "given": best_folded_choice(first, array("given_names", "their_given")),
        "family": best_folded_choice(last, array("family_names")),
    }
    return with_columns_evaluated_once(
        with_variants,
        **{name: best_match["score"] for name, best_match in best_matches.items()},
    ).selectExpr(
        "*",
        "greatest(with_middle, without_middle) AS folded",
        "left(our_given, 1) = left(their_given, 1) AS same_initial",
        "left(our_given, 3) = left(their_given, 3) AS same_stem",
        "length(our_given) = length(their_given) AS same_given_length",
        "least(length(our_given), length(their_given)) = 1 AS has_bare_initial",
        "trim(entered_middle_name) <> '' AS has_middle_name",
        "coalesce(trim(family_names), '') = '' AS family_missing",
        "(entered_last_name RLIKE '[A-Za-z]') <> (family_names RLIKE '[A-Za-z]') AS other_script",
    )
