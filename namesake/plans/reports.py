"""Jobs that report run outcomes, measure match quality and prepare data for curator review."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from namesake.catalog import job
from namesake.operators import cleaning, curation, matching, outcomes, replies, search
from namesake.operators.identities import select_best_identity
from namesake.sources.tables import read_table, read_tables


@job
def name_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw name columns before a run, including how many values stripping would change or leave empty."""
    return outcomes.name_field_profile(read_table(spark, data_dir, "agents"))


@job
def agent_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the last step each agent reached in the main job, and the reason it stopped there."""
    return outcomes.agent_outcomes(
        outcomes.trace_agents(*read_tables(spark, data_dir, "agents", "responses"))
    )


@job
def link_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise a run as a funnel: how many agents end at each step, and how much of the collection they cover."""
    return outcomes.link_funnel(
        agent_outcomes(spark, data_dir), read_table(spark, data_dir, "collectors")
    )


@job
def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hits, agents, identities and ambiguous agents accepted at each possible match threshold."""
    return outcomes.threshold_sweep(
        matching.score_current_hits(
            *read_tables(spark, data_dir, "agents", "responses")
        )
    )


@job
def hit_position_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report match yield by hit position and name variant type, to help choose how many hits to request."""
    return outcomes.hit_position_yield(
        matching.score_current_hits(
            *read_tables(spark, data_dir, "agents", "responses")
        )
    )


@job
def attribution_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure, by year of cataloguing, how many collecting events have all or some of their collectors identified."""
    agents, responses, collectors = read_tables(
        spark, data_dir, "agents", "responses", "collectors"
    )
    return outcomes.attribution_coverage(
        collectors,
        select_best_identity(matching.get_accepted_matches(agents, responses)),
    )


@job
def review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank near misses and ties for curator review, prioritising decisions that attribute the most specimens."""
    agent_traces = outcomes.trace_agents(
        *read_tables(spark, data_dir, "agents", "responses")
    )
    return curation.review_queue(
        agent_traces, *read_tables(spark, data_dir, "collectors", "match_reviews")
    )


@job
def review_sample(
    spark: SparkSession, data_dir: str, rows_per_band: int = 50, seed: int = 0
) -> DataFrame:
    """Draw a reproducible random sample of hits, stratified by score band, for curators to label."""
    scored = matching.score_current_hits(
        *read_tables(spark, data_dir, "agents", "responses")
    )
    return curation.review_sample(scored, rows_per_band, seed)


@job
def match_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the plain score's precision and recall against curator labels at every possible match threshold."""
    return curation.match_quality(read_reviewed_pairs(spark, data_dir))


@job
def search_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the top-k recall of confirmed identities between recorded API responses and the local table search."""
    registry, responses = read_tables(spark, data_dir, "registry", "responses")
    confirmed = curation.confirmed_pairs(read_reviewed_pairs(spark, data_dir))
    # A name's hits don't depend on other names, so only agents with a confirmed identity need to be searched.
    names = confirmed.select("agent_id", "searched_name").distinct()
    return curation.search_recall(
        confirmed,
        recorded=replies.get_current_candidates(names, responses).withColumn(
            "hit_rank", col("hit_pos") + 1
        ),
        table=search.search_registry(names, search.token_index(registry)),
    )


@job
def mine_name_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine given-name nicknames and spellings from confirmed matches, flagging those not in the nicknames table."""
    return curation.mine_name_aliases(
        read_reviewed_pairs(spark, data_dir), read_table(spark, data_dir, "nicknames")
    )


def read_reviewed_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of a valid agent and a registry profile that have a curator decision."""
    agents, registry, match_reviews = read_tables(
        spark, data_dir, "agents", "registry", "match_reviews"
    )
    return curation.judged_pairs(cleaning.kept_agents(agents), registry, match_reviews)
