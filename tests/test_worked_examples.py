"""Test jobs on small inputs against hand-computed expected results."""

import random
from collections import Counter

import pytest
from namesake.operators.directory import summarize_partners
from namesake.plans import identities, names, reports, searching, summaries, upkeep
from tests.support import at, body, hit, rows, table

# Synthetic ORCID iD with a valid check digit.
ANN = "0000-0000-0000-0001"
AGENTS = [
    (1, "Ann", None, "Lee"),
    (2, "Anne", None, "Lee"),
    (3, "Bo", None, "Fox"),
    (4, "Cy", None, "Ode"),
]
RESPONSES = [
    (1, 1, at(), body(hit(ANN, "Ann", "Lee"))),
    (2, 2, at(), body(hit(ANN, "Ann", "Lee"))),
    (3, 3, at(), body(hit("bo", "Bo", "Fox"), hit("bob", "Bob", "Fox"))),
    (4, 4, at(), body(hit("cy-1", "Cy", "Ode"), hit("cy-2", "Cy", "Ode"))),
]
COLLECTORS = [
    (1, 1, 100, at(days=-1)),
    (2, 2, 100, at()),
    (3, 3, 100, at()),
    (4, 1, 200, at(days=5)),
    (5, 1, 200, at(days=6)),
    (6, 4, 200, at(days=7)),
    (7, 4, 300, None),
    (8, 3, None, at(days=9)),
]


def test_distinct_agents_removes_duplicates_but_keeps_different_ids_with_same_name(
    spark, data
):
    data.fill(
        agents=[AGENTS[0], AGENTS[0], (9, "Ann", None, "Lee"), (8, "Dr", None, "Lee")]
    )
    assert rows(names.distinct_agents(spark, data.path), "agent_id") == [(1,), (9,)]


def test_only_title_rule_strips_names_before_matching(spark, data):
    data.fill(
        agents=enumerate(["&", " AND ", "Capt.", "College", "College.", "李", "B."])
    )
    rejected_ids_by_rule = {
        names.split_teams: [0, 1],
        names.split_titles: [2],
        names.split_institutions: [3],
    }
    for rule, agent_ids in (
        rejected_ids_by_rule | {names.split_short_names: [0, 5]}
    ).items():
        assert [
            row[0] for row in rows(rule(spark, data.path).filter("is_rejected"))
        ] == agent_ids


def test_approx_distinct_counts_are_zero_without_hits(spark, data):
    data.fill(responses=[(1, 1, at(), "{}")])
    assert rows(summaries.approx_distinct_identities(spark, data.path)) == [
        ("all", 0, 0, 0)
    ]


def test_coverage_counts_event_in_earliest_year_and_treats_ties_as_unidentified(
    spark, data
):
    data.fill(agents=AGENTS, responses=RESPONSES, collectors=COLLECTORS)
    assert rows(reports.attribution_coverage(spark, data.path)) == [
        (0, 1, 0, 0, 1, 0),
        (2024, 1, 1, 0, 3, 3),
        (2025, 1, 0, 1, 2, 1),
    ]


def test_curator_review_overrides_score_and_profile_merge_resolves_tie(spark, data):
    data.fill(
        agents=AGENTS,
        responses=RESPONSES,
        registry=[(orcid_id,) for orcid_id in (ANN, "bo", "bob", "cy-1", "cy-2")],
        registry_updates=[(1, "cy-1", at(), "merge", "cy-2")],
        match_reviews=[(1, 2, ANN, at(), False), (2, 3, "bob", at(), True)],
    )
    assert rows(upkeep.settled_identities(spark, data.path)) == [
        (1, ANN, "score", 100, True),
        (3, "bob", "curator", 92, True),
        (4, "cy-2", "score", 100, True),
    ]


def test_review_queue_ranks_by_activity_and_excludes_curator_confirmed_agents(
    spark, data
):
    near_misses = [
        (agent_id, agent_id, at(), body(hit("x", "Marden", "Alice")))
        for agent_id in (5, 6)
    ]
    data.fill(
        agents=[*AGENTS, (5, "Alice", None, "Marden"), (6, "Alice", None, "Marden")],
        responses=RESPONSES + near_misses,
        collectors=COLLECTORS,
        match_reviews=[
            (1, 6, "x", at(), True),
            (2, 4, "cy-1", at(), True),
            (3, 4, "cy-1", at(days=1), False),
        ],
    )
    assert rows(reports.review_queue(spark, data.path)) == [
        (4, "tie", 100, 2, 1),
        (5, "near_miss", 50, 0, 2),
    ]


def test_nickname_matches_only_when_it_improves_score(spark, data):
    response_body = body(
        hit("long", "Robert", "Fox"),
        hit("short", "Bob", "Fox"),
        hit("other", "Xu", "Qi"),
    )
    data.fill(
        agents=[(1, "Bob", None, "Fox")],
        responses=[(1, 1, at(), response_body)],
        nicknames=[("BOB", "Robert")],
    )
    assert rows(searching.match_nicknames(spark, data.path)) == [
        (1, 0, "long", "Robert", 100, 71)
    ]


def test_collector_directory_aggregates_agents_by_identity(spark, data):
    authors = [("a-1", "", 5, f"https://orcid.org/{ANN}")] * 2 + [
        ("a-2", "", 2, ANN),
        ("a-3", "", 9, "bo"),
    ]
    data.fill(
        agents=AGENTS, responses=RESPONSES, collectors=COLLECTORS, authors=authors
    )
    assert rows(identities.collector_directory(spark, data.path)) == [
        (ANN, [1, 2], 2, at(days=-1), at(days=6), 1, "bo", 1, 7),
        ("bo", [3], 1, at(), at(days=9), 1, ANN, 1, 0),
    ]


@pytest.mark.parametrize("crowd", [3, 16, 100])
def test_partner_summary_matches_brute_force(spark, crowd):
    rng = random.Random(1)
    events = [
        rng.sample(range(80), size) for size in (40, 25, *rng.choices([1, 2, 3], k=40))
    ]
    expected = []
    for member in range(80):
        if partner_counts := Counter(
            partner
            for event in events
            if member in event
            for partner in event
            if partner != member
        ):
            top_partner = min(
                partner_counts, key=lambda partner: (-partner_counts[partner], partner)
            )
            expected.append(
                (member, len(partner_counts), top_partner, partner_counts[top_partner])
            )
    members = [
        (member, event_id) for event_id, event in enumerate(events) for member in event
    ]
    assert (
        rows(
            summarize_partners(table(spark, "orcid_id int, event int", members), crowd)
        )
        == expected
    )


def test_partner_summary_handles_large_overlapping_events_without_pair_explosion(spark):
    events_expr = (
        "array(-1, IF(id < 60000, -2, NULL), IF(id >= 20000, -3, NULL), id div 2)"
    )
    members_df = (
        spark.range(100_000)
        .selectExpr("id AS orcid_id", f"explode({events_expr}) AS event")
        .dropna()
    )
    expected = [
        (member, 99_999, member ^ 1, 4 if 20_000 <= member < 60_000 else 3)
        for member in range(100_000)
    ]
    assert rows(summarize_partners(members_df)) == expected
