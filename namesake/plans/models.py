"""Jobs that fit a model and apply it."""

from datetime import datetime, timezone

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession

from namesake.catalog import job
from namesake.learning import agent_kind, agreement, calibration, match_model, spelling
from namesake.operators import cleaning, matching, replies
from namesake.plans.reports import read_reviewed_pairs
from namesake.sources.formats import CSV
from namesake.sources.published import publish
from namesake.sources.tables import read_table, read_tables
from namesake.workspace import materialize, new_run_label, resolve_output_folder

# Default train/test cutoff: reviews at or after this timestamp are held out as the test set.
TEST_SPLIT_START = datetime(2025, 5, 1, tzinfo=timezone.utc)


@job
def learned_match_probability(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_from: datetime = TEST_SPLIT_START,
) -> DataFrame:
    """Train on curator labels and predict the match probability of each candidate or reviewed agent-profile pair.

    The model is saved together with its error on the test set.
    """
    valid_agents = cleaning.kept_agents(read_table(spark, data_dir, "agents"))
    registry, responses, reviews = read_tables(
        spark, data_dir, "registry", "responses", "match_reviews"
    )
    labelled = match_model.label_pairs(
        replies.get_current_candidates(valid_agents, responses), reviews, test_from
    )
    pairs = materialize(match_model.add_pair_features(labelled, valid_agents, registry))

    run_dir = (
        f"{resolve_output_folder(spark, output_dir)}/match_model/{new_run_label()}"
    )
    match_model.train(pairs).save(f"{run_dir}/model")
    predictions = match_model.predict(
        LogisticRegressionModel.load(f"{run_dir}/model"), pairs
    )
    CSV.append(match_model.held_out_error(predictions), f"{run_dir}/held_out")
    return predictions.select("agent_id", "orcid_id", "is_test", "probability")


@job
def learned_agent_kind(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_from: datetime = TEST_SPLIT_START,
) -> DataFrame:
    """Train and apply a person/team/organisation/placeholder classifier to catch agents that the keyword lists miss.

    The model is saved together with its per-class accuracy on the test set.
    """
    agents = agent_kind.label_agents(
        *read_tables(spark, data_dir, "agents", "agent_reviews"), test_from
    )

    run_dir = (
        f"{resolve_output_folder(spark, output_dir)}/agent_kind_model/{new_run_label()}"
    )
    agent_kind.train(agents).save(f"{run_dir}/model")
    predictions = agent_kind.predict(
        LogisticRegressionModel.load(f"{run_dir}/model"), agents
    )
    CSV.append(agent_kind.held_out_accuracy(predictions), f"{run_dir}/held_out")
    return predictions.select("agent_id", "is_test", "predicted_kind")


@job
def learned_score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate the plain similarity score to a match probability, using curator labels."""
    return calibration.calibrate_scores(read_reviewed_pairs(spark, data_dir))


@job
def learned_agreement_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an unsupervised model that estimates the match weight of each agent-candidate agreement pattern."""
    agents, responses = read_tables(spark, data_dir, "agents", "responses")
    scored = matching.score_candidates(
        replies.get_current_candidates(cleaning.kept_agents(agents), responses)
    )
    return agreement.fit_agreement_model(agreement.count_agreement_patterns(scored))


@job
def learned_spelling_costs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Learn edit costs for character changes and transliterations from confirmed matches, and publish them."""
    costs = spelling.learn_edit_costs(
        spelling.build_spelling_pairs(
            read_reviewed_pairs(spark, data_dir).filter("is_same")
        )
    )
    return publish(costs, f"{resolve_output_folder(spark, output_dir)}/spelling_costs")


@job
def spelling_fitted_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the current hits with the learned edit costs, so that names match across accents and scripts."""
    agents, responses = read_tables(spark, data_dir, "agents", "responses")
    hits = replies.get_current_candidates(cleaning.kept_agents(agents), responses)
    costs = learned_spelling_costs(spark, data_dir, output_dir)
    return spelling.score_spellings(hits, ["agent_id", "hit_pos", "orcid_id"], costs)
