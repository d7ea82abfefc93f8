"""Tests for the CLI, and for jobs whose loops, models or persisted tables could fail on empty input."""

from pathlib import Path

import pytest

from namesake.catalog import get_all_jobs
from namesake.cli import main
from namesake.sources.csv_outputs import RunFiles
from tests.support import at, body, hit, rows

EMPTY_INPUT_ROW_COUNTS = {
    "approx_common_tokens": 0,
    "approx_distinct_identities": 1,
    "approx_registry_screen": 0,
    "approx_similar_names": 0,
    "assign_identities": 0,
    "collector_directory": 0,
    "duplicate_agent_clusters": 0,
    "insert_matches": 0,
    "learned_agreement_weights": 0,
    "learned_score_calibration": 0,
    "link_funnel": 0,
    "link_names_from_registry": 0,
    "link_names_paged": 0,
    "link_team_members": 0,
    "match_quality": 51,
    "name_field_profile": 3,
    "search_recall": 12,
    "spelling_fitted_scores": 0,
    "stale_matches": 0,
    "stream_clean_edits": 0,
    "stream_retry_sessions": 0,
    "threshold_sweep": 51,
    "top_matches": 0,
    "write_rejects_csv": 0,
}


@pytest.mark.parametrize("name", EMPTY_INPUT_ROW_COUNTS)
def test_job_handles_empty_tables(spark, data, name):
    assert (
        len(rows(get_all_jobs()[name](spark, data.path)))
        == EMPTY_INPUT_ROW_COUNTS[name]
    )


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["run", "--help"])
    assert set(get_all_jobs()) <= set(capsys.readouterr().out.split())


def test_documentation_lists_every_job():
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in get_all_jobs() if f"| `{name}` |" not in jobs_doc] == []


def test_job_accepts_command_line_parameters(spark, data, output):
    responses = [
        (1, 1, at(hours=-1), body(hit("id-1", "Ann", "Lee"))),
        (2, 1, at(), None, "503"),
    ]
    data.fill(agents=[(1, "Ann", None, "Lee")], responses=responses)
    main(
        [
            "run",
            "match_run_diff",
            "--data-dir",
            data.path,
            "--earlier-end",
            "2025-01-01",
            "--save",
            output,
        ],
        spark,
    )
    assert rows(spark.read.parquet(output)) == [(1, "id-1", "removed", 100, None)]


def test_link_command_reads_arguments_from_file(spark, data, output, tmp_path):
    agents = [(1, "Zoë", None, "Lü"), (2, "Zoë", None, "Lü")]
    data.fill(agents=agents, collectors=[(1, 2)], registry=[("id-1", "Zoë", "Lü")])
    args_file = tmp_path / "nightly.args"
    args_file.write_text(
        "--candidates=registry\n--keep-all-scripts\n--collectors-only\n--run-label=nightly\n"
    )
    main(
        ["link", "--data-dir", data.path, "--output-dir", output, f"@{args_file}"],
        spark,
    )
    matches_df = RunFiles(spark, f"{output}/nightly").read_matches()
    assert rows(matches_df) == [(2, "Zoë Lü", "Zoë Lü", "full_name", "id-1", 100)]


def test_link_command_deduplicates_agents_and_publishes_outputs(spark, data, output):
    agents = [
        (1, "Ann", None, "Lee"),
        (2, "Ann", None, "Lee"),
        (3, "A.", None, "Lee"),
    ] * 2
    data.fill(agents=agents, responses=[(1, 1, at(), body(hit("id-1", "Ann", "Lee")))])
    main(
        [
            "link",
            "--data-dir",
            data.path,
            "--output-dir",
            output,
            "--run-label",
            "monday",
        ],
        spark,
    )
    run_files = RunFiles(spark, f"{output}/monday")
    assert rows(run_files.read_matches(), "agent_id") == rows(
        spark.read.parquet(f"{output}/match_table"), "agent_id"
    )
    assert (
        rows(run_files.read_matches(), "agent_id"),
        rows(run_files.read_rejects(), "agent_id"),
    ) == ([(1,)], [(3,)])
    drop_log_df = spark.read.csv(f"{output}/drop_log", header=True)
    assert rows(drop_log_df) == [
        ("2", "Ann Lee", "not_searched"),
        ("3", "A Lee", "short_name"),
    ]


def test_live_api_calls_require_access_token(spark, data, output, monkeypatch):
    monkeypatch.delenv("NAMESAKE_ACCESS_TOKEN", raising=False)
    with pytest.raises(SystemExit, match="access token"):
        main(
            [
                "link",
                "--data-dir",
                data.path,
                "--output-dir",
                output,
                "--candidates",
                "live",
            ],
            spark,
        )
