import csv
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.errors import AnalysisException

from namesake.operators.cleaning import get_rejected_agents
from namesake.operators.matching import (
    MATCH_COLUMNS,
    get_accepted_matches,
    score_current_hits,
)
from namesake.plans.linking import link_names, run_linking
from namesake.plans.lookups import drop_log, harvest_profiles
from namesake.plans.scoring import candidate_name, write_outcomes_csv
from namesake.settings import CleaningRules, Thresholds
from namesake.sources.candidates import RecordedResponses, RegistryTable
from namesake.sources.csv_outputs import RunFiles
from namesake.sources.tables import SCHEMAS, read_parquet, read_tables
from tests.support import (
    LARGE_DATA_SETTINGS,
    at,
    body,
    get_executed_plan,
    hit,
    rows,
    session_settings,
    table,
)

AGENTS = [
    (1, "Alice", None, "Marden"),
    (2, "Capt.", None, "Lee"),
    (3, " and ", None, "Lee"),
    (4, "Institute", None, "Lee"),
    (5, "B.", None, "Lee"),
    (6, "Never", None, "Searched"),
    (7, "Newest", None, "Failed"),
]
HITS = [
    hit("id-1", "Alice", "Marden"),
    hit("id-2", "A.", "Marden"),
    hit("id-3", "Marden", "Alice"),
]
RESPONSES = [
    (1, 1, at(days=1), body(*HITS)),
    (2, 1, at(), body(hit("id-old", "Alice", "Marden"))),
    (3, 7, at(), body(hit("id-7", "Newest", "Failed"))),
    (4, 7, at(), None, "503"),
]
MATCHES = [
    (1, "Alice Marden", "A. Marden", "full_name", "id-2", 76),
    (1, "Alice Marden", "Alice Marden", "full_name", "id-1", 100),
]


def read_csv_files(folder):
    """Return the rows of each CSV file under ``folder``, parsed with Python's ``csv`` module."""
    rows_per_file = []
    for path in Path(folder).rglob("*.csv"):
        with path.open(newline="", encoding="utf-8") as csv_file:
            rows_per_file.append(list(csv.reader(csv_file)))
    return rows_per_file


def test_run_accounts_for_every_eligible_agent(data, output):
    data.fill(agents=AGENTS, responses=RESPONSES)
    run = run_linking(
        data.read("agents"),
        RecordedResponses(data.read("responses")),
        output,
        run_label="monday",
    )

    assert run.files.folder == f"{output}/monday"
    assert rows(run.matches) == rows(run.files.read_matches()) == MATCHES
    assert {
        tuple(file_rows[0]) for file_rows in read_csv_files(f"{output}/monday/matched")
    } == {MATCH_COLUMNS}
    assert rows(run.files.read_rejects(), "agent_id", "output_name") == [
        (2, "Failed_Filtered_FirstNameTitles"),
        (3, "Failed_Filtered_CollectorTeams"),
        (4, "Failed_Filtered_Institutions"),
        (5, "Failed_Filtered_Short_Names"),
    ]
    assert rows(run.files.read_without_candidates(), "agent_id", "status") == [
        (6, "not_searched"),
        (7, "http_error"),
    ]


def test_word_lists_and_thresholds_are_configurable(data, output):
    data.fill(agents=AGENTS, responses=RESPONSES)
    source = RecordedResponses(data.read("responses"))
    rules = CleaningRules(titles=(), institution_words=("never",))
    run = run_linking(
        data.read("agents"), source, output, rules, Thresholds(floor=40, pass_mark=50)
    )
    assert rows(run.matches, "orcid_id") == [("id-1",), ("id-2",), ("id-3",)]
    assert rows(run.files.read_rejects(), "agent_id") == [(3,), (5,), (6,)]


def test_registry_table_reports_names_without_candidates(data, output):
    registry = [
        ("id-1", "Alice", "Marden"),
        *((f"id-{i}", "Bo", "Searched") for i in (2, 3, 4)),
    ]
    data.fill(agents=AGENTS, registry=registry)
    run = run_linking(
        data.read("agents"),
        RegistryTable(data.read("registry"), max_probe_profiles=2),
        output,
    )
    assert rows(run.matches) == MATCHES[1:]
    assert rows(run.files.read_without_candidates(), "agent_id", "status") == [
        (6, "too_common"),
        (7, "no_hits"),
    ]


def test_harvested_profiles_can_be_used_as_registry(spark, data, output):
    harvest_profiles(spark, data.fill(agents=AGENTS, responses=RESPONSES), output)
    profiles_df = read_parquet(spark, f"{output}/profiles", SCHEMAS["registry"])
    run = run_linking(data.read("agents"), RegistryTable(profiles_df), output)
    # "A. Marden" is not a candidate here because it lacks "alice", the rarer of the name's two tokens.
    assert rows(run.matches, "agent_id", "orcid_id") == [
        (1, "id-1"),
        (1, "id-old"),
        (7, "id-7"),
    ]


def test_selects_first_best_variant_and_nulls_scores_below_floor(spark):
    name = "Alice Marden"
    hits = [
        hit("tie", "Alice", "Marden", name, [name]),
        hit("credit", "A.", "Marden", name, [name]),
        hit("alias", "Xu", "Qi", None, ["", None, "A. Marden"]),
        hit("floor", "Marden", "Alice", ""),
        hit("no family", "Alice"),
        hit("poor", "Xu", "Qi"),
    ]
    scored_df = score_current_hits(
        table(spark, "agents", AGENTS),
        table(spark, "responses", [(1, 1, at(), body(*hits))]),
    )
    assert rows(
        scored_df,
        "hit_pos",
        "orcid_id",
        "best_match_source_field",
        "target_name",
        "match_confidence",
    ) == [
        (0, "tie", "full_name", name, 100),
        (1, "credit", "credit_names", name, 100),
        (2, "alias", "other_names_2", "A. Marden", 76),
        (3, "floor", "full_name", "Marden Alice", 50),
        (4, "no family", "full_name", "Alice", 59),
        (5, "poor", None, None, None),
    ]


def test_missing_name_part_placeholder_is_configurable(spark, data):
    data.fill(registry=[("id-1", "Alice")])
    assert rows(candidate_name(spark, data.path, missing_part="None")) == [
        ("id-1", "Alice None")
    ]


def test_matching_shuffles_each_input_once_and_scores_once(spark, sample_data):
    with session_settings(spark, LARGE_DATA_SETTINGS):
        plan = get_executed_plan(
            get_accepted_matches(
                *read_tables(spark, f"{sample_data}/sf0.001", "agents", "responses")
            )
        )
    assert plan.count("Exchange") == 2
    assert plan.count("ArrowEvalPython") == 1
    assert "row_number(), 1, Partial" in plan


def test_run_is_deterministic_under_repartitioning_and_task_retries(
    spark, sample_data, output
):
    def fail_first_attempt(batches):
        yield from batches
        if (
            TaskContext.get().attemptNumber() == 0
            and TaskContext.get().partitionId() == 1
        ):
            raise OSError("executor lost")

    data_dir = f"{sample_data}/sf0.001"
    agents_df, responses_df = (
        df.repartition(3).mapInArrow(fail_first_attempt, df.schema)
        for df in read_tables(spark, data_dir, "agents", "responses")
    )
    with session_settings(spark, LARGE_DATA_SETTINGS):
        run = run_linking(agents_df, RecordedResponses(responses_df), output)
    expected_df = link_names(spark, data_dir)
    assert rows(run.matches) == rows(expected_df)
    assert rows(run.files.read_matches()) == rows(expected_df.fillna(""))
    assert rows(run.files.read_rejects(), "agent_id") == rows(
        get_rejected_agents(agents_df), "agent_id"
    )


def test_missing_table_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        link_names(spark, str(tmp_path))


def test_missing_column_raises(spark, data):
    pq.write_table(
        data.read("agents").drop("last_name").toArrow(), f"{data.path}/agents.parquet"
    )
    with pytest.raises(ValueError, match="lacks the columns last_name"):
        link_names(spark, data.path)


def test_csv_round_trips_special_characters_and_appends_batches(spark, output):
    titles = [
        ' a, "b" ',
        "line\nfeed\r\nreturn\r",
        "back\\slash\\",
        '\\"',
        "\t#𠃟\ufeff",
        "title",
        "NULL",
    ]
    teams = [
        (agent_id, " and ", None, "Lee", title) for agent_id, title in enumerate(titles)
    ]
    rejected_df = get_rejected_agents(table(spark, "agents", teams))
    files = RunFiles(spark, output)
    files.append_rejects(rejected_df.filter("agent_id < 3"))
    files.append_rejects(rejected_df.filter("agent_id >= 3"))

    expected = [(agent_id, " and ", "", title) for agent_id, title in enumerate(titles)]
    assert (
        rows(files.read_rejects(), "agent_id", "first_name", "middle_name", "title")
        == expected
    )
    rows_per_file = read_csv_files(output)
    assert all(
        file_rows[0] == ["first_name", "middle_name", "last_name", "title", "agent_id"]
        for file_rows in rows_per_file
    )
    assert sorted(
        row[3] for file_rows in rows_per_file for row in file_rows[1:]
    ) == sorted(titles)


def test_empty_outcome_partition_is_not_written(spark, data, output):
    data.fill(agents=AGENTS, responses=RESPONSES[1:])
    assert rows(write_outcomes_csv(spark, data.path, output), "output_name") == [
        ("passed_fuzzymatch",)
    ]
    assert [path.name for path in Path(output, "outcomes").glob("output_name=*")] == [
        "output_name=passed_fuzzymatch"
    ]


def test_each_run_replaces_drop_log(spark, data, output):
    drop_log(spark, data.fill(agents=AGENTS), output)
    data.fill(agents=AGENTS[4:], responses=RESPONSES)
    assert rows(drop_log(spark, data.path, output)) == [
        (5, "B Lee", "short_name"),
        (6, "Never Searched", "not_searched"),
        (7, "Newest Failed", "http_error"),
    ]
    assert {tuple(file_rows[0]) for file_rows in read_csv_files(output)} == {
        ("agent_id", "name", "failure_point")
    }
