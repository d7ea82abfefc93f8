"""Find duplicate agents and registry profiles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr, lit, lower, nullif

from namesake.functions.text import trim_and_lower, sorted_words, trim_whitespace
from namesake.operators.collectors import with_collector_rows
from namesake.operators.graph import build_shared_key_edges, with_clusters
from namesake.operators.relational import join_skewed, with_columns_evaluated_once
from namesake.operators.similar_names import build_similar_name_edges
from namesake.settings import CLOSE_SCORE
from namesake.workspace import materialize


def find_duplicate_agents(names: DataFrame, collectors: DataFrame) -> DataFrame:
    """Find agents whose names have the same words. The agent with the most collector rows is each group's survivor."""
    keyed = with_columns_evaluated_once(
        names, name_key=sorted_words(lower("searched_name"))
    ).filter("name_key <> ''")
    agent_row_counts = materialize(
        with_collector_rows(keyed.select("agent_id", "name_key"), collectors)
    )
    groups = agent_row_counts.groupBy("name_key").agg(
        count("*").alias("group_size"),
        expr("min_by(agent_id, struct(-collector_rows, agent_id))").alias(
            "survivor_agent_id"
        ),
    )
    duplicates = join_skewed(
        agent_row_counts, groups.filter("group_size >= 2"), ["name_key"]
    )
    return duplicates.select(
        "agent_id", "name_key", "group_size", "collector_rows", "survivor_agent_id"
    )


def cluster_by_spelling(
    valid_agents: DataFrame, min_score: int = CLOSE_SCORE
) -> DataFrame:
    """Cluster agents with the same last name whose lower-cased names are linked by scores of at least ``min_score``.

    One agent represents each distinct spelling, and large groups of similar spellings are not linked pairwise.
    """
    spelling_keys = ["family", "name"]
    family_name = nullif(lower(trim_whitespace("last_name")), lit(""))
    agents = materialize(
        valid_agents.select(
            "agent_id",
            family_name.alias("family"),
            lower("searched_name").alias("name"),
        )
    )
    representatives = agents.groupBy(*spelling_keys).agg(F.min("agent_id"))
    similar_pairs = build_similar_name_edges(agents, min_score, within=["family"])
    for side in ("left", "right"):
        similar_pairs = join_skewed(
            similar_pairs,
            representatives.toDF("family", f"{side}_name", f"{side}_agent"),
            ["family", f"{side}_name"],
        )
    edges = similar_pairs.select("left_agent", "right_agent").union(
        build_shared_key_edges(agents, "agent_id", spelling_keys)
    )
    return with_clusters(agents.select("agent_id"), "agent_id", edges)


def cluster_profiles(registry: DataFrame) -> DataFrame:
    """Cluster profiles that are linked by sharing both an email address and a family name."""
    profiles = registry.select(
        "orcid_id", trim_and_lower("family_names").alias("family"), "email"
    )
    emails = profiles.withColumn("email", explode("email")).withColumn(
        "email", trim_and_lower("email")
    )
    edges = build_shared_key_edges(
        emails.filter("family <> '' AND email <> ''"), "orcid_id", ["family", "email"]
    )
    clustered = with_clusters(registry.select("orcid_id"), "orcid_id", edges)
    return clustered.withColumnRenamed("cluster_id", "cluster_orcid_id")
