import shutil

import pyarrow.parquet as pq

from namesake import definitions
from namesake.operators.lookup_history import audit_call_rate
from namesake.plans import upkeep
from tests.support import (
    assert_same_table,
    at,
    compute_sql_relation,
    rows,
    run_sql,
    table,
)


def test_stale_edit_in_later_run_does_not_overwrite_newer_state(spark, data, output):
    agents = [(1, "Ann", None, "Lee"), (2, "Bo", None, "Lee"), (3, "Cy", None, "Lee")]
    edits = [
        (10, 1, at(days=100), "delete"),
        (11, 2, at(days=5), "upsert", "Bob", None, None),
    ]
    upkeep.merge_agent_edits(spark, data.fill(agents=agents, agent_edits=edits), output)

    late_edits = [
        (12, 1, at(days=1), "upsert", "Anna", None, "Lee"),
        (13, 2, at(days=1), "delete"),
        edits[1],
    ]
    merged_df = upkeep.merge_agent_edits(
        spark, data.fill(agent_edits=late_edits), output
    )
    assert rows(merged_df) == [
        (2, "Bob", None, None, None, 11),
        (3, "Cy", None, "Lee", None, None),
    ]


def test_stale_update_in_later_run_does_not_reactivate_merged_profile(
    spark, data, output
):
    data.fill(
        registry=[("id-1", "Ann", "Lee")],
        registry_updates=[(1, "id-1", at(days=9), "merge", "id-2")],
    )
    upkeep.merge_registry_updates(spark, data.path, output)

    data.fill(registry_updates=[(2, "id-1", at(days=8), "upsert", None, "Anna", "Lee")])
    assert rows(upkeep.merge_registry_updates(spark, data.path, output)) == [
        ("id-1", "merged", "id-2", *[None] * 5)
    ]


def test_relinking_matches_full_recompute_and_is_idempotent(
    spark, sample_data, data, output
):
    data_dir = f"{sample_data}/sf0.01"
    pq.write_table(
        compute_sql_relation(data_dir, "merge_agent_edits"),
        f"{data.path}/agents.parquet",
    )
    shutil.copyfile(f"{data_dir}/responses.parquet", f"{data.path}/responses.parquet")
    full_recompute_sql = "SELECT m.*, last_edit_id IS NOT NULL AS is_relinked FROM link_names m JOIN agents USING (agent_id)"
    expected = run_sql(data.path, definitions.complete(full_recompute_sql))

    assert set(expected["is_relinked"].to_pylist()) == {True, False}
    for _ in range(2):
        assert_same_table(
            upkeep.relink_edited_agents(spark, data_dir, output), expected
        )


def test_call_rate_uses_trailing_one_second_window_with_exclusive_start(spark):
    calls = [
        (1, 1, at(hours=1, seconds=-1)),
        (2, 1, at(hours=1, microseconds=-999_999)),
        (3, 1, at(hours=1), None, "429"),
        (3, 1, at(hours=1), None, "429"),
        (4, 2, at(hours=1)),
        (5, 2, at(hours=1, seconds=1), None, "429"),
    ]
    assert rows(
        audit_call_rate(table(spark, "responses", calls), calls_per_second=2)
    ) == [
        (at(), 2, 2, 0, 0, 0),
        (at(hours=1), 3, 3, 2, 2, 1),
    ]
