import random
from itertools import pairwise

import pytest

from namesake.operators import assignment, graph
from namesake.operators.assignment import assign_identities
from namesake.operators.graph import connected_components, resolve_pointer_chains
from namesake.plans import identities
from tests.support import (
    LARGE_DATA_SETTINGS,
    compute_sql_relation,
    rows,
    session_settings,
    table,
)

MATCHES = "agent_id bigint, orcid_id string, match_confidence int"


def test_finds_connected_components_spanning_multiple_partitions(spark):
    rng = random.Random(1)
    chain_nodes = rng.sample(range(1000), 400)
    star_edges = [(5000, leaf) for leaf in range(2000, 2300)]
    random_edges = [
        (rng.randrange(3000, 3300), rng.randrange(3000, 3300)) for _ in range(150)
    ]
    edges = [
        *pairwise(chain_nodes),
        *star_edges,
        *random_edges,
        (9000, 9000),
        *star_edges[:5],
    ]

    expected = {node: frozenset([node]) for edge in edges for node in edge}
    for src, dst in edges:
        expected |= dict.fromkeys(merged := expected[src] | expected[dst], merged)

    with session_settings(spark, LARGE_DATA_SETTINGS):
        labels = rows(
            connected_components(
                table(spark, "one bigint, other bigint", edges), edges_per_chunk=100
            )
        )
    components = {}
    for node, component in labels:
        components.setdefault(component, set()).add(node)
    assert len(labels) == len(expected)
    assert {frozenset(members) for members in components.values()} == set(
        expected.values()
    )
    assert all(component in members for component, members in components.items())


def test_resolves_pointer_chains_and_detects_cycles(spark):
    pointers = [
        *pairwise(range(71)),
        *pairwise([*range(100, 120), 112]),
        (200, 200),
        (300, 301),
        (301, None),
    ]
    expected = [(node, 70, 70 - node) for node in range(70)]
    expected += [(node, None, None) for node in (*range(100, 120), 200)] + [
        (300, None, 2),
        (301, None, 1),
    ]
    assert (
        rows(
            resolve_pointer_chains(
                table(spark, "profile int, merged_into int", pointers)
            )
        )
        == expected
    )


def test_plan_size_estimate_stays_bounded_over_many_iterations(spark):
    resolved_df = resolve_pointer_chains(spark.range(5000).selectExpr("id", "id + 1"))
    assert resolved_df.filter("target = 5000 AND hops = 5000 - node").count() == 5000
    assert (
        resolved_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        < 10**200
    )


def reference_greedy_assignment(matches):
    assigned = {}
    for agent_id, orcid_id, score in sorted(
        matches, key=lambda match: (-match[2], match[0], match[1])
    ):
        if agent_id not in assigned and all(
            orcid_id != assigned_id for assigned_id, _ in assigned.values()
        ):
            assigned[agent_id] = orcid_id, score
    return sorted((agent_id, *choice) for agent_id, choice in assigned.items())


@pytest.mark.parametrize("seed", [2, 3])
def test_assignment_matches_sequential_greedy_reference(spark, seed):
    rng = random.Random(seed)
    skewed_matches = [
        (rng.randrange(80), f"id-{int(rng.paretovariate(0.6))}", rng.choice([70, 90]))
        for _ in range(300)
    ]
    chained_matches = [
        (1000 + i // 2, f"chain-{(i + 1) // 2:02}", 80) for i in range(70)
    ]
    matches = skewed_matches + chained_matches
    assigned_df = assign_identities(
        table(spark, MATCHES, [*matches, (5000, None, 100)])
    )
    assert rows(assigned_df.drop("choice_rank")) == reference_greedy_assignment(matches)


def test_long_chain_of_decreasing_priority_pairs_converges_in_few_iterations(
    spark, monkeypatch
):
    calls = []
    materialize_pass = graph.materialize_pass
    for module in (assignment, graph):
        monkeypatch.setattr(
            module,
            "materialize_pass",
            lambda *args: calls.append(1) or materialize_pass(*args),
        )
    chained_matches = [((i + 1) // 2, f"id-{i // 2:04}", 80) for i in range(1001)]
    assigned_df = assign_identities(table(spark, MATCHES, chained_matches))
    assert rows(assigned_df, "agent_id", "orcid_id") == [
        (i, f"id-{i:04}") for i in range(501)
    ]
    assert len(calls) < 25


def test_assignment_matches_reference_on_sample_data(spark, sample_data):
    data_dir = f"{sample_data}/sf0.01"
    pairs = rows(
        compute_sql_relation(data_dir, "linked_pairs").drop_columns("full_name")
    )
    expected = set(reference_greedy_assignment([pair[:3] for pair in pairs]))
    assert rows(identities.assign_identities(spark, data_dir)) == [
        pair for pair in pairs if pair[:3] in expected
    ]
