"""Test that streaming jobs count late and duplicate rows exactly once, across restarts and batch replays."""

import os
import uuid
from pathlib import Path

from namesake.cli import main
from namesake.streaming.base import read_inbox
from namesake.streaming.linking import (
    EditRouter,
    IdentityTracker,
    RegistryAlerts,
    ResponseLinker,
)
from namesake.streaming.monitoring import EditLookupLag, LookupHealth, RetrySessions
from namesake.streaming.skew import SaltedTable, find_hot_keys
from tests.support import (
    LARGE_DATA_SETTINGS,
    at,
    body,
    get_executed_plan,
    hit,
    rows,
    session_settings,
    table,
    write_parquet,
)

AGENTS = [(1, "Ann", None, "Lee"), (2, "Ann", None, "Lee")]
RESPONSE_BODY = body(
    hit("id-2", "Ann", "Lee"),
    hit("id-1", "Ann", "Lee"),
    hit(None, "Ann", "Lee"),
    hit("id-0", "Xu", "Qi"),
)


def feed_stream(job, **tables):
    for name, records in tables.items():
        write_parquet(f"{job.inbox(name)}/{uuid.uuid4().hex}.parquet", name, records)
    job.follow()


def delete_last_commit(job):
    """Simulate a crash after the job wrote its last batch but before it committed that batch to the checkpoint."""
    commits_dir = Path(job.folder, "progress", "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def assert_buckets_are_not_shuffled(df):
    """Assert that the executed plan uses bucketed scans and that none of them were disabled.

    Spark disables a bucketed scan unless a downstream operator relies on its partitioning.
    """
    plan = get_executed_plan(df)
    assert "Bucketed: true" in plan and "Bucketed: false" not in plan


def corrupt_other_day_partitions(log, day_to_keep):
    """Corrupt the Parquet files in every partition except `day_to_keep`, so that reading any of them fails."""
    paths_to_corrupt = [
        path
        for path in Path(log.path).glob("day=*/*.parquet")
        if path.parent.name != f"day={day_to_keep}"
    ]
    assert paths_to_corrupt
    for path in paths_to_corrupt:
        path.write_bytes(b"damaged")


def test_stream_static_join_does_not_shuffle_static_side(spark, data, output):
    data.fill(agents=AGENTS)
    batches = {
        IdentityTracker: table(spark, "responses", [(1, 1, at(), RESPONSE_BODY)]),
        RegistryAlerts: table(
            spark, "registry_updates", [(1, "id-1", at(), "upsert", None, "Ann", "Lee")]
        ),
    }
    with session_settings(spark, LARGE_DATA_SETTINGS):
        for job_class, batch_df in batches.items():
            assert_buckets_are_not_shuffled(
                job_class.from_tables(spark, data.path, output).changes(batch_df)
            )


def test_late_row_prunes_other_day_partitions(spark, data, output):
    lag_job = EditLookupLag(spark, f"{output}/lag")
    alerts_job = RegistryAlerts.from_tables(spark, data.fill(agents=AGENTS), output)
    updates = [
        (day, "id-1", at(days=day), "upsert", None, "Ann", "Lee") for day in range(30)
    ]
    feed_stream(
        lag_job,
        agent_edits=[(day, 1, at(days=day, hours=5), "upsert") for day in range(30)],
    )
    feed_stream(alerts_job, registry_updates=updates)
    target_day = int(at(days=3).timestamp()) // 86_400
    for log in (lag_job.events, alerts_job.alerts):
        corrupt_other_day_partitions(log, target_day)

    feed_stream(lag_job, responses=[(7, 1, at(days=3, hours=5, seconds=1))])
    assert rows(lag_job.result().dropna()) == [(3, 1, 7, 1_000_000)]
    feed_stream(alerts_job, registry_updates=[updates[3], (99, *updates[3][1:])])
    assert rows(
        spark.read.parquet(f"{alerts_job.alerts.path}/day={target_day}"), "update_id"
    ) == [(3,), (99,)]


def test_salting_distributes_hot_key_without_changing_join_result(spark, output):
    calls_df = spark.range(9000).selectExpr("id", "IF(id % 3 = 0, 0, id) AS agent_id")
    names_df = spark.range(5000).selectExpr("id AS agent_id", "string(id) AS name")
    with session_settings(
        spark, {**LARGE_DATA_SETTINGS, "spark.sql.adaptive.enabled": "false"}
    ):
        joined_df = SaltedTable(
            names_df, find_hot_keys(calls_df, "agent_id"), output
        ).joined_to(calls_df, "id")
        rows_with_partition_id = rows(
            joined_df.selectExpr("*", "spark_partition_id() AS task")
        )
        assert_buckets_are_not_shuffled(joined_df)
    assert [row[:-1] for row in rows_with_partition_id] == rows(
        calls_df.join(names_df, "agent_id", "left")
    )
    assert (
        len(
            {
                partition_id
                for agent_id, *_, partition_id in rows_with_partition_id
                if agent_id == 0
            }
        )
        >= 4
    )


def test_edits_are_routed_exactly_once(spark, output):
    job = EditRouter(spark, output)
    first_edit = (1, 1, at(days=9), "upsert", "Ann", None, "Lee")
    feed_stream(job, agent_edits=[first_edit, first_edit, (2, 1, at(), "delete")])
    delete_last_commit(job)
    feed_stream(
        job,
        agent_edits=[
            first_edit,
            (3, 1, at(days=-400), "upsert", "A.", None, "Lee"),
            (4, 2, at(), "upsert"),
        ],
    )
    assert rows(job.result()) == [
        (1, 1, "lookup", "Ann Lee"),
        (3, 1, "short_name", "A Lee"),
        (4, 2, "ineligible", None),
    ]
    assert len(list(Path(output, "routed").glob("route=*"))) == 3


def test_responses_are_linked_exactly_once_and_failures_are_quarantined(
    spark, data, output
):
    job = ResponseLinker.from_tables(spark, data.fill(agents=AGENTS), output)
    feed_stream(
        job,
        responses=[
            (1, 1, at(days=9), RESPONSE_BODY),
            (2, 1, at(), RESPONSE_BODY[:-1]),
            (3, 99, at(), RESPONSE_BODY),
        ],
    )
    delete_last_commit(job)
    feed_stream(
        job,
        responses=[
            (1, 1, at(days=9), RESPONSE_BODY),
            (4, 1, at(days=-400), RESPONSE_BODY),
            (5, 99, at(), None, "429"),
        ],
    )
    assert rows(job.result(), "response_id", "hit_pos") == [
        (1, 0),
        (1, 1),
        (1, 2),
        (4, 0),
        (4, 1),
        (4, 2),
    ]
    assert rows(job.set_aside()) == [
        (2, 1, "unknown_error", None),
        (5, 99, "http_error", "429"),
    ]


def test_newer_failure_clears_identity_but_stale_failure_does_not(spark, data, output):
    job = IdentityTracker.from_tables(spark, data.fill(agents=AGENTS), output)
    feed_stream(
        job,
        responses=[
            (1, 1, at(days=1), RESPONSE_BODY),
            (2, 2, at(days=1), RESPONSE_BODY),
        ],
    )
    delete_last_commit(job)
    feed_stream(
        job, responses=[(3, 1, at(days=1), None, "503"), (4, 2, at(), None, "503")]
    )
    assert rows(job.result()) == [
        (1, 3, "http_error", None, None),
        (2, 2, "ok", "id-1", 100),
    ]


def test_registry_update_emits_one_alert_across_name_variants(spark, data, output):
    data.fill(
        agents=[
            (7, "Ann", None, "Lee"),
            (8, "ANN", None, "LEE"),
            (9, "Annie", None, "Lee"),
        ]
    )
    job = RegistryAlerts.from_tables(spark, data.path, output)
    update = (1, "id-1", at(), "upsert", None, "Ann", "Lee", "ann lee", ["Annie Lee"])
    feed_stream(
        job,
        registry_updates=[update, (2, "id-2", at(), "deactivate", None, "Ann", "Lee")],
    )
    delete_last_commit(job)
    feed_stream(
        job,
        registry_updates=[
            update,
            (3, "id-3", at(days=-400), "upsert", None, "Annie", "Lee"),
        ],
    )
    assert rows(job.result()) == [(1, "id-1", 3, 7), (3, "id-3", 1, 9)]


def test_hourly_metrics_include_late_calls(spark, output):
    job = LookupHealth(spark, output)
    feed_stream(
        job, responses=[(1, 1, at(), RESPONSE_BODY), (2, 1, at(days=400), "{}")]
    )
    assert rows(job.result(), "hour_start", "call_count") == [
        (at(), 1),
        (at(days=400), 1),
    ]
    delete_last_commit(job)
    feed_stream(
        job,
        responses=[
            (1, 1, at(), RESPONSE_BODY),
            (3, 2, at(hours=1, microseconds=-1), None, "429"),
        ],
    )
    assert rows(job.result()) == [
        (at(), 2, 1, 0, 1, 0, 0.5),
        (at(days=400), 1, 0, 1, 0, 0, 0.0),
    ]


def test_ingests_file_with_old_modification_time(spark, output):
    job = EditRouter(spark, output)
    feed_stream(job, agent_edits=[(1, 1, at(), "upsert")])
    old_file = f"{job.inbox('agent_edits')}/old.parquet"
    write_parquet(old_file, "agent_edits", [(2, 1, at(), "upsert")])
    os.utime(old_file, (0, at(days=-4000).timestamp()))
    job.follow()
    assert rows(job.result(), "edit_id") == [(1,), (2,)]


def test_late_call_merges_two_sessions(spark, output):
    job = RetrySessions(spark, output)
    after_session_gap = at(minutes=100, microseconds=1)
    calls = [
        (1, 1, at(minutes=10), None, "429"),
        (2, 1, at(minutes=70), RESPONSE_BODY),
        (3, 1, after_session_gap, "{}"),
    ]
    feed_stream(job, responses=calls)
    assert job.result().count() == 3
    delete_last_commit(job)
    feed_stream(job, responses=[calls[0], (4, 1, at(minutes=40), None)])
    assert rows(job.result()) == [
        (1, at(minutes=10), at(minutes=70), 3, 2, "ok"),
        (1, after_session_gap, after_session_gap, 1, 0, "no_hits"),
    ]


def test_edit_joins_to_first_call_regardless_of_arrival_order(spark, output):
    job = EditLookupLag(spark, output)
    feed_stream(
        job,
        responses=[(1, 1, at(minutes=110)), (2, 2, at(minutes=110, microseconds=1))],
    )
    edits = [(agent_id, agent_id, at(minutes=50), "upsert") for agent_id in (1, 2, 3)]
    feed_stream(job, agent_edits=edits, responses=[(9, 3, at(minutes=61))])
    delete_last_commit(job)
    late_calls = [
        (8, 3, at(minutes=50)),
        (7, 3, at(minutes=50)),
        (6, 3, at(minutes=49)),
    ]
    feed_stream(job, agent_edits=edits[:1], responses=late_calls)
    assert rows(job.result()) == [
        (1, 1, 1, 3_600_000_000),
        (2, 2, None, None),
        (3, 3, 7, 0),
    ]


def test_running_stream_ingests_files_as_they_arrive(spark, output, tmp_path):
    job = LookupHealth(spark, output)
    query = job.start(
        read_inbox(spark, job.inbox("responses"), "responses"), every="100 milliseconds"
    )
    try:
        for call_count in (1, 2):
            write_parquet(
                tmp_path / "complete.parquet",
                "responses",
                [(call_count, 1, at(), "{}")],
            )
            (tmp_path / "complete.parquet").rename(
                f"{job.inbox('responses')}/{call_count}.parquet"
            )
            while (
                sum(progress.numInputRows for progress in query.recentProgress)
                < call_count
            ):
                query.processAllAvailable()
            assert rows(job.result(), "call_count") == [(call_count,)]
    finally:
        query.stop()


def test_follow_command_leaves_session_config_unchanged(spark, output):
    job = LookupHealth(spark, output)
    write_parquet(
        f"{job.inbox('responses')}/first.parquet", "responses", [(1, 1, at(), "{}")]
    )
    original_conf = spark.conf.getAll
    main(["follow", "lookup_health", "--output-dir", output], spark)
    assert rows(job.result(), "no_hits_count") == [(1,)]
    assert spark.conf.getAll == original_conf
