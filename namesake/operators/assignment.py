"""Greedy one-to-one assignment of identities to agents, highest confidence first.

Greedy matching yields the unique stable matching, in which no pair outranks the assignments of both its sides.
Deferred acceptance (Gale and Shapley, 1962) computes the same matching using only joins.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, isnull, struct, when

from namesake.operators.graph import find_reachable_nodes
from namesake.operators.identities import rank_pairs
from namesake.operators.relational import with_group_aggregates
from namesake.workspace import materialize, materialize_pass


def assign_identities(matches: DataFrame) -> DataFrame:
    """Return the greedy matching: take pairs in descending order of confidence when both sides are unassigned.

    In each pass, every agent proposes to its best remaining identity. Each identity tentatively accepts its best
    proposal, and its lower-ranked pairs are pruned. A proposal that ranks first for both sides is final. A rejected
    agent can displace the holder of its next choice, who can displace another. Each displacement chain is fully
    resolved within the pass, in a number of steps logarithmic in its length.
    """
    pairs = materialize(rank_pairs(matches))
    assigned = []
    while True:
        pair_states = materialize_pass(_apply_claims(pairs), len(assigned) + 1)
        if pair_states.filter("is_turned_away").isEmpty():
            return reduce(
                DataFrame.union, assigned, pair_states.filter("is_held")
            ).select(*pairs.columns)
        assigned.append(pair_states.filter("is_settled AND is_held"))
        unresolved = pair_states.filter("NOT is_settled")
        displacement_edges = unresolved.filter("is_next_choice AND holder IS NOT NULL")
        directly_displaced = displacement_edges.filter("is_turned_away").select(
            "holder"
        )
        if not directly_displaced.isEmpty():
            displaced = find_reachable_nodes(
                directly_displaced, displacement_edges.select("agent_id", "holder")
            )
            unresolved = unresolved.join(
                displaced, expr("agent_id = node AND is_held"), "left_anti"
            )
        pairs = unresolved.select(*pairs.columns)


def _apply_claims(pairs: DataFrame) -> DataFrame:
    """Run one proposal round: drop pairs outranked by a proposal, and add the identity's ``holder`` and status flags."""
    # An agent's pairs all come from one search result list, so only identities can be hot keys.
    agent_window = Window.partitionBy("agent_id")
    sort_key = struct((-col("match_confidence")).alias("weakness"), "agent_id")
    proposal = when(
        col("choice_rank") == F.min("choice_rank").over(agent_window), sort_key
    )
    identity_aggs = [F.min("claim").alias("held"), F.min(sort_key).alias("best")]
    pairs_with_aggs = with_group_aggregates(
        pairs.withColumn("claim", proposal), ["orcid_id"], *identity_aggs
    )
    is_held = sort_key.eqNullSafe(col("held"))
    return pairs_with_aggs.filter(isnull("held") | (sort_key <= col("held"))).select(
        *pairs.columns,
        col("held.agent_id").alias("holder"),
        is_held.alias("is_held"),
        (
            col("choice_rank")
            == F.min(when(~is_held, col("choice_rank"))).over(agent_window)
        ).alias("is_next_choice"),
        (~bool_or(is_held).over(agent_window)).alias("is_turned_away"),
        bool_or(is_held & (sort_key == col("best")))
        .over(agent_window)
        .alias("is_settled"),
    )
