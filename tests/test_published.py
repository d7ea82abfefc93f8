"""Test that replaced outputs contain only the latest run's rows, regardless of how they are read."""

from pathlib import Path

import pytest

from namesake.catalog import get_all_jobs
from namesake.sources.published import HISTORY_FOLDER, PublishedTable
from tests.support import at, body, hit, rows, table

OUTPUT_FOLDERS = {
    "attribute_collector_rows": "attributed_collectors",
    "drop_log": "drop_log",
    "harvest_profiles": "profiles",
    "replace_match_table": "match_table",
}


@pytest.mark.parametrize("name", OUTPUT_FOLDERS)
def test_direct_read_returns_only_latest_run(spark, data, output, name):
    for run_id in (1, 2):
        agents = [(run_id, "Ann", None, "Lee"), (10 + run_id, "Bo", None, "Lee")]
        responses = [(run_id, run_id, at(), body(hit(f"id-{run_id}", "Ann", "Lee")))]
        result_df = get_all_jobs()[name](
            spark,
            data.fill(agents=agents, responses=responses, collectors=[(1, run_id)]),
            output,
        )
    if name == "drop_log":
        written_df = spark.read.csv(f"{output}/drop_log", header=True, inferSchema=True)
    else:
        written_df = spark.read.parquet(f"{output}/{OUTPUT_FOLDERS[name]}")
    (row,) = rows(written_df)
    assert [row] == rows(result_df)
    assert "id-2" in row or 12 in row


def test_replace_can_read_own_table_survives_failure_and_keeps_history(spark, output):
    published_table = PublishedTable(spark, f"{output}/numbers", "id int")
    assert rows(published_table.read()) == []
    published_table.replace(table(spark, "id int", [(1,), (2,)]))
    with pytest.raises(Exception, match="disk full"):
        published_table.replace(
            published_table.read().selectExpr(
                "IF(id = 2, raise_error('disk full'), id) AS id"
            )
        )
    published_table.replace(published_table.read().filter("id = 2"))
    assert rows(spark.read.parquet(published_table.path)) == [(2,)]
    (previous_version_path,) = Path(output, HISTORY_FOLDER, "numbers").glob(
        "*/replaced"
    )
    assert rows(spark.read.parquet(str(previous_version_path))) == [(1,), (2,)]
