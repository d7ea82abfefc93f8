"""Test that every job with a SQL definition returns exactly the same result as that definition."""

import shutil

import pytest

from namesake import definitions
from namesake.catalog import get_all_jobs
from namesake.sources.tables import SCHEMAS
from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import assert_same_table, compute_sql_relation, write_parquet

SQL_DEFINED_JOBS = sorted(definitions.get_relation_names() & set(get_all_jobs()))


@pytest.fixture(scope="module")
def data_dir(spark, sample_data, tmp_path_factory):
    """Return a directory of sample tables, each with a second Parquet file of edge-case rows."""
    base_dir = tmp_path_factory.mktemp("tables")
    for name in SCHEMAS:
        table_dir = base_dir / f"{name}.parquet"
        table_dir.mkdir()
        shutil.copyfile(
            f"{sample_data}/sf0.01/{name}.parquet", table_dir / "sample.parquet"
        )
        write_parquet(table_dir / "odd.parquet", name, EDGE_CASE_ROWS.get(name, ()))
    return str(base_dir)


@pytest.mark.parametrize("name", SQL_DEFINED_JOBS)
def test_job_matches_sql_definition(spark, data_dir, name):
    expected = compute_sql_relation(data_dir, name)
    assert expected.num_rows > 0
    assert_same_table(get_all_jobs()[name](spark, data_dir), expected)
