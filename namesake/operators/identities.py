"""Resolve accepted matches to identities, compare them, and attribute collector rows to them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    desc,
    expr,
    lead,
    min_by,
    row_number,
)

from namesake.operators.graph import build_shared_key_edges, with_clusters
from namesake.operators.relational import (
    join_skewed,
    top_n_per_key,
    with_group_aggregates,
)
from namesake.settings import PERFECT_SCORE
from namesake.workspace import materialize

PAIR_KEY = ("agent_id", "orcid_id")


def linked_pairs(matches: DataFrame, *agent_columns: str) -> DataFrame:
    """Return distinct agent-identifier pairs with their highest ``match_confidence`` and any ``agent_columns``.

    An agent's matches all come from one hit list, so later per-agent steps can reuse this shuffle without skew.
    """
    identified = matches.filter("orcid_id IS NOT NULL").select(
        *PAIR_KEY, *agent_columns, "match_confidence"
    )
    pairs = identified.repartition("agent_id").groupBy(*PAIR_KEY, *agent_columns)
    return pairs.agg(F.max("match_confidence").alias("match_confidence"))


def rank_pairs(matches: DataFrame) -> DataFrame:
    """Return the linked pairs with a per-agent ``choice_rank``, ordered by descending score, then by identifier."""
    rank_window = Window.partitionBy("agent_id").orderBy(
        desc("match_confidence"), "orcid_id"
    )
    return linked_pairs(matches).withColumn(
        "choice_rank", row_number().over(rank_window)
    )


def select_best_identity(matches: DataFrame) -> DataFrame:
    """Return each agent's top identity, its ``margin`` over the runner-up, and ``is_clear`` (false for a tie)."""
    pairs = rank_pairs(matches)
    best_identities = pairs.groupBy("agent_id").agg(
        min_by("orcid_id", "choice_rank").alias("orcid_id"),
        F.max("match_confidence").alias("match_confidence"),
        count("*").alias("identity_count"),
        expr(
            "max(match_confidence) - max(match_confidence) FILTER (WHERE choice_rank = 2)"
        ).alias("margin"),
    )
    return best_identities.withColumn("is_clear", expr("NOT margin <=> 0"))


def find_shared_identities(matches: DataFrame) -> DataFrame:
    """Return the identities matched by two or more agents, each with its highest-scoring agent."""
    pairs = linked_pairs(matches, "full_name")
    identity_stats = pairs.groupBy("orcid_id").agg(
        count("*").alias("agent_count"),
        count_distinct("full_name").alias("name_count"),
        expr("min_by(agent_id, struct(-match_confidence, agent_id))").alias(
            "best_agent_id"
        ),
        F.max("match_confidence").alias("best_confidence"),
        F.min("match_confidence").alias("lowest_confidence"),
    )
    return identity_stats.filter("agent_count >= 2")


def attribute_collector_rows(collectors: DataFrame, identities: DataFrame) -> DataFrame:
    """Left-join the ``select_best_identity`` output to collector rows. Ties are ``ambiguous`` and get no identity."""
    agent_links = identities.selectExpr(
        "agent_id",
        "IF(is_clear, 'linked', 'ambiguous') AS link_state",
        "IF(is_clear, orcid_id, NULL) AS orcid_id",
        "IF(is_clear, match_confidence, NULL) AS match_confidence",
    )
    collector_rows = collectors.select(
        "collector_row_id", "agent_id", "collecting_event_id"
    )
    return join_skewed(collector_rows, agent_links, ["agent_id"], "left").fillna(
        {"link_state": "unlinked"}
    )


def cluster_by_shared_identity(matches: DataFrame) -> DataFrame:
    """Cluster agents transitively linked by shared identities, and count each cluster's agents and identities."""
    pairs = materialize(linked_pairs(matches).select(*PAIR_KEY))
    representatives = pairs.groupBy("orcid_id").agg(F.min("agent_id").alias("agent_id"))
    # Count each identity only under its lowest agent ID, so that a sum gives the cluster's distinct identity count.
    agents = (
        pairs.selectExpr("agent_id", "0 AS anchored")
        .union(representatives.selectExpr("agent_id", "1"))
        .groupBy("agent_id")
        .agg(F.sum("anchored").alias("anchored"))
    )
    clustered = materialize(
        with_clusters(
            agents, "agent_id", build_shared_key_edges(pairs, "agent_id", ["orcid_id"])
        )
    )
    with_counts = with_group_aggregates(
        clustered, ["cluster_id"], F.sum("anchored").alias("identity_count")
    )
    return with_counts.selectExpr(
        "agent_id", "cluster_id", "cluster_size AS agent_count", "identity_count"
    )


def compare_runs(old_matches: DataFrame, new_matches: DataFrame) -> DataFrame:
    """Classify each linked pair from either run as ``added``, ``removed``, ``rescored`` or ``unchanged``."""
    old_pairs = linked_pairs(old_matches).withColumnRenamed(
        "match_confidence", "old_confidence"
    )
    new_pairs = linked_pairs(new_matches).withColumnRenamed(
        "match_confidence", "new_confidence"
    )
    change_kind = """CASE
        WHEN old_confidence IS NULL THEN 'added'
        WHEN new_confidence IS NULL THEN 'removed'
        WHEN old_confidence <> new_confidence THEN 'rescored'
        ELSE 'unchanged' END AS change_kind"""
    return old_pairs.join(new_pairs, list(PAIR_KEY), "full").selectExpr(
        *PAIR_KEY, change_kind, "old_confidence", "new_confidence"
    )


def stale_matches(
    matches: DataFrame, profiles: DataFrame, resolved_merges: DataFrame
) -> DataFrame:
    """Return the linked pairs whose profile is inactive or missing, with the active replacement profile, if any."""
    pairs = materialize(linked_pairs(matches).select(*PAIR_KEY))
    profile_states = profiles.selectExpr("orcid_id", "profile_state AS problem")
    stale_pairs = (
        join_skewed(pairs, profile_states, ["orcid_id"], "left")
        .fillna({"problem": "missing"})
        .filter("problem <> 'active'")
    )
    replacements = resolved_merges.filter("outcome = 'active'").selectExpr(
        "orcid_id", "final_orcid_id AS replacement_orcid_id"
    )
    existing_links = pairs.selectExpr(
        "agent_id", "orcid_id AS replacement_orcid_id", "true AS already_linked"
    )
    return (
        stale_pairs.join(replacements, "orcid_id", "left")
        .join(existing_links, ["agent_id", "replacement_orcid_id"], "left")
        .fillna({"already_linked": False})
        .select(*PAIR_KEY, "problem", "replacement_orcid_id", "already_linked")
    )


def resolve_identities(
    matches: DataFrame, verdicts: DataFrame, valid_identifiers: DataFrame
) -> DataFrame:
    """Return each agent's identity after applying curator verdicts and merges, with its ``basis`` and ``is_clear``.

    Identifiers are first mapped to the currently valid ones, so merged profiles no longer tie with each other. A
    confirmed identity then outranks any score, and one that curators rejected and never confirmed is excluded.
    """
    links = matches.select(*PAIR_KEY, "match_confidence").unionByName(
        verdicts, allowMissingColumns=True
    )
    valid_links = links.join(valid_identifiers, "orcid_id")
    pair_summary = valid_links.groupBy(
        "agent_id", col("valid_orcid_id").alias("orcid_id")
    ).agg(
        bool_or("is_same").alias("confirmed"),
        F.max("match_confidence").alias("match_confidence"),
    )
    ranking_score = expr(f"IF(confirmed, {PERFECT_SCORE + 1}, match_confidence)")
    candidates = pair_summary.filter("confirmed IS NOT FALSE").withColumn(
        "strength", ranking_score
    )
    top_two = top_n_per_key(candidates, ["agent_id"], [desc("strength"), "orcid_id"], 2)
    runner_up_score = lead("strength").over(
        Window.partitionBy("agent_id").orderBy("rank")
    )
    return (
        top_two.withColumn("is_clear", ~runner_up_score.eqNullSafe(col("strength")))
        .filter("rank = 1")
        .selectExpr(
            *PAIR_KEY,
            "IF(confirmed, 'curator', 'score') AS basis",
            "match_confidence",
            "is_clear",
        )
    )
