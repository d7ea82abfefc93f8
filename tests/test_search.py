import random

import pytest
from namesake.plans.linking import link_names_from_registry
from namesake.plans.searching import link_team_members, registry_token_index
from namesake.settings import HitWindow
from tests.support import compute_sql_relation, rows, run_sql, table

NAMES_SCHEMA = "agent_id bigint, searched_name string"
WORDS = "Lee ANN bo Zoë zoe Ode Иван 𠃟㕕 ｚｚ bax cax dax fax gax hax jax kax lax max x 7".split()


def generate_random_names(seed, count):
    """Generate names with Zipf-distributed words, ranging from no tokens to about a dozen distinct ones."""
    rng = random.Random(seed)
    weights = [1 / rank for rank in range(1, len(WORDS) + 1)]
    return [
        " ".join(rng.choices(WORDS, weights, k=rng.choice([0, 1, 2, 2, 3, 4, 30])))
        for _ in range(count)
    ]


def tokenize_name(name):
    return {word.lower() for word in name.split() if len(word) > 1}


def test_every_team_member_gets_a_link_status(spark, data):
    agents = [
        (1, "Ann Lee & Bo and X. & Cy J.", None, "Fox"),
        (2, "Bo", None, "Fox"),
        (3, "&"),
        (4, "Bo &"),
    ]
    agents += [
        (5, "A. & B. & C.", None, "Fox"),
        (6, "Ulf Ode & Capt. & Wilhelmina", None, "Fox"),
    ]
    fox_profiles = [
        ("id-2", "Bo", "Fox"),
        ("id-3", "Cy", "Fox"),
        ("id-4", "Agatha", "Fox"),
        ("id-5", "Cornelius", "Fox"),
    ]
    data.fill(agents=agents, registry=[("id-1", "Ann", "Lee"), *fox_profiles])
    assert rows(
        link_team_members(spark, data.path),
        "agent_id",
        "member_pos",
        "full_name",
        "orcid_id",
        "status",
    ) == [
        (1, 0, "Ann Lee", "id-1", "matched"),
        (1, 1, "Bo Fox", "id-2", "matched"),
        (1, 2, "X Fox", None, "no_hits"),
        (1, 3, "Cy J Fox", "id-3", "matched"),
        (4, 0, None, None, "ineligible"),
        (5, 0, "A Fox", "id-4", "matched_by_initial"),
        (5, 1, "B Fox", "id-2", "matched_by_initial"),
        (5, 2, "C Fox", None, "ambiguous_initial"),
        (6, 0, "Ulf Ode", None, "no_hits"),
        (6, 1, "Capt Fox", None, "title"),
        (6, 2, "Wilhelmina Fox", None, "below_pass_mark"),
    ]


def test_team_member_matches_equal_individual_agent_matches(spark, sample_data, data):
    data_dir = f"{sample_data}/sf0.01"
    members = rows(compute_sql_relation(data_dir, "split_team_members"))
    agents = []
    for agent_id, (_, position, name, member_count, shared_last_name) in enumerate(
        members
    ):
        first_name, last_name = (
            name.rsplit(" ", 1)
            if " " in name and position < member_count - 1
            else (name, shared_last_name)
        )
        agents.append((agent_id, first_name, None, last_name))
    data.fill(agents=agents, registry=rows(run_sql(data_dir, "SELECT * FROM registry")))

    individual_matches = rows(
        compute_sql_relation(data.path, "link_names_from_registry")
    )
    expected = sorted(
        (members[agent_id][0], *match, members[agent_id][1])
        for agent_id, *match in individual_matches
    )
    assert expected
    linked_rows = rows(link_team_members(spark, data_dir))
    assert [row[:-1] for row in linked_rows if row[-1] == "matched"] == expected
    assert {(row[0], row[-2]) for row in linked_rows} == {
        member[:2] for member in members
    }


def test_stored_index_is_searched_instead_of_registry(spark, data, output):
    data.fill(agents=[(1, "Ann", None, "Lee")], registry=[("id-1", "Ann", "Lee")])
    registry_token_index(spark, data.path, output)
    data.fill(registry=[("id-1", "Ann", "Lee"), ("not indexed", "Ann", "Lee")])
    assert rows(
        link_names_from_registry(spark, data.path, output, f"{output}/token_index"),
        "orcid_id",
    ) == [("id-1",)]
