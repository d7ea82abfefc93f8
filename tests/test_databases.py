"""Tests for reading agents and loading matches, using files and the embedded Derby database bundled with Spark."""

import uuid

import pytest

from namesake.cli import main
from namesake.operators.matching import MATCH_SCHEMA
from namesake.sources.collection import scan_agents
from namesake.sources.database import DatabaseTable
from namesake.sources.match_table import (
    get_database_table,
    insert_matches,
    replace_matches,
)
from namesake.sources.published import PublishedTable
from tests.support import at, body, get_executed_plan, hit, rows, table

SOURCE_SCHEMA = "AgentID bigint, FirstName string, MiddleInitial string, LastName string, Title string"
AGENTS = [
    (-(2**63), " Ann ", "", 'O"Neil\n', None),
    (7, None, None, "𠃟é", None),
    (2**63 - 1, "Alice", None, "Marden", None),
]


@pytest.fixture
def database_url(spark, tmp_path):
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


@pytest.fixture(params=["files", "database"])
def target(request, spark, output, database_url):
    if request.param == "files":
        return PublishedTable(spark, output, MATCH_SCHEMA)
    return get_database_table(
        DatabaseTable(spark, database_url, "matches", "agent_id", connections=2)
    )


def load(spark, *matches):
    match_rows = [
        (agent_id, "Ann", name, "full_name", orcid_id, 90, hit_pos)
        for agent_id, name, orcid_id, hit_pos in matches
    ]
    return table(spark, f"{MATCH_SCHEMA}, hit_pos int", match_rows)


def test_agents_round_trip_through_jdbc(spark, database_url):
    source = DatabaseTable(spark, database_url, "agent", "AgentID", connections=4)
    source.append(table(spark, SOURCE_SCHEMA, []))
    assert rows(scan_agents(spark, source)) == []

    source.append(table(spark, SOURCE_SCHEMA, AGENTS))
    agents_df = scan_agents(spark, source)
    assert agents_df.columns == [
        "agent_id",
        "first_name",
        "middle_name",
        "last_name",
        "title",
    ]
    assert rows(agents_df) == AGENTS
    assert agents_df.selectExpr("spark_partition_id()").distinct().count() == 3
    assert rows(source.key_range()) == [(-(2**63), 2**63 - 1)]
    assert "Aggregate" not in get_executed_plan(source.key_range())


def test_agents_round_trip_through_parquet_export(spark, output):
    table(spark, SOURCE_SCHEMA, AGENTS).write.parquet(output)
    assert rows(scan_agents(spark, output)) == AGENTS


def test_missing_column_or_table_raises(spark, output, database_url):
    table(spark, SOURCE_SCHEMA, AGENTS).drop("Title").write.parquet(output)
    with pytest.raises(ValueError, match="lacks the columns Title"):
        scan_agents(spark, output)
    with pytest.raises(Exception, match="does not exist"):
        scan_agents(spark, DatabaseTable(spark, database_url, "agent", "AgentID"))


def test_insert_preserves_existing_rows_and_is_idempotent(spark, target):
    conflicting_matches = [
        (1, "Ann", "later", 2),
        (1, "Ann", None, 1),
        (1, "Ann", "x" * 256, 0),
    ]
    first_batch_df = load(spark, *conflicting_matches, (1, "é" * 255, "fits", 3))
    assert rows(insert_matches(target, first_batch_df), "hit_pos", "problem") == [
        (0, "too_long"),
        (2, "repeated"),
    ]

    second_batch_df = load(spark, (1, "Ann", "rival", 0), (1, "ann ", "distinct", 1))
    assert rows(insert_matches(target, second_batch_df), "orcid_id", "problem") == [
        ("rival", "already_stored")
    ]
    insert_matches(target, second_batch_df)
    assert rows(target.read(), "target_name", "orcid_id") == [
        ("Ann", None),
        ("ann ", "distinct"),
        ("é" * 255, "fits"),
    ]


def test_replace_overwrites_all_existing_rows(spark, target):
    replace_matches(target, load(spark, (1, "Ann", "old", 0), (2, "Ann", "gone", 0)))
    replace_matches(
        target, load(spark, (1, "Ann", "new", 0), (1, "Ann", "repeated", 1))
    )
    assert rows(target.read(), "agent_id", "orcid_id") == [(1, "new")]


def test_database_enforces_key_and_length_constraints_and_loads_atomically(
    spark, database_url
):
    target = get_database_table(
        DatabaseTable(spark, database_url, "matches", "agent_id")
    )
    duplicates_df = load(spark, *[(1, "Ann", "id-1", 0)] * 2)
    target.append(duplicates_df)
    target.append(duplicates_df)
    invalid_batches = {
        "duplicate key": [(2, "Bo", "id-2", 0), (2, "Bo", "id-3", 1)],
        "truncation": [(2, "o" * 256, "id-2", 0)],
    }
    for expected_error, matches in invalid_batches.items():
        with pytest.raises(Exception, match=expected_error):
            target.replace(load(spark, *matches))
    assert rows(
        insert_matches(target, load(spark, (1, "Ann ", "id-4", 0))), "problem"
    ) == [("already_stored",)]
    assert rows(target.read(), "agent_id", "orcid_id") == [(1, "id-1")]
    user_tables_query = "SELECT tablename FROM sys.systables WHERE tabletype = 'T'"
    assert rows(
        spark.read.format("jdbc")
        .options(url=database_url, query=user_tables_query)
        .load()
    ) == [("MATCHES",)]


def test_link_command_reads_from_and_writes_to_jdbc_tables(
    spark, data, output, database_url
):
    DatabaseTable(spark, database_url, "agent", "AgentID").append(
        table(spark, SOURCE_SCHEMA, AGENTS)
    )
    data.fill(responses=[(1, 2**63 - 1, at(), body(hit("id-1", "Alice", "Marden")))])
    database_args = ["--source-url", database_url, "--target-url", database_url]
    main(
        ["link", "--data-dir", data.path, "--output-dir", output, *database_args], spark
    )
    matches_df = DatabaseTable(spark, database_url, "matches", "agent_id").read()
    assert rows(matches_df) == [
        (2**63 - 1, "Alice Marden", "Alice Marden", "full_name", "id-1", 100)
    ]
