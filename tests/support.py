"""Test helpers: table builders, brute-force reference scorers and result assertions.

All names, identifiers and addresses in the tests are synthetic.
"""

import json
import math
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from namesake import definitions
from namesake.operators.relational import create_local_dataframe
from namesake.sources.tables import SCHEMAS, read_table

BASE_TIME = datetime(2025, 1, 1, tzinfo=timezone.utc)


class DataFolder:
    """A directory of Parquet input tables written from tuples. Omitted trailing columns default to null."""

    def __init__(self, spark, directory: Path):
        self.spark = spark
        self.path = str(directory)
        directory.mkdir()
        self.fill(**dict.fromkeys(SCHEMAS, ()))

    def fill(self, **tables) -> str:
        for table_name, table_rows in tables.items():
            write_parquet(f"{self.path}/{table_name}.parquet", table_name, table_rows)
        return self.path

    def read(self, table_name):
        return read_table(self.spark, self.path, table_name)


def write_parquet(path, table_name, table_rows):
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    records = [dict(zip(schema.names, row, strict=False)) for row in table_rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def table(spark, schema, table_rows):
    """Create a DataFrame from tuples. ``schema`` is either an input table name or a DDL string."""
    schema = SCHEMAS.get(schema, schema)
    num_columns = len(StructType.fromDDL(schema))
    return create_local_dataframe(
        spark,
        [(*row, *[None] * (num_columns - len(row))) for row in table_rows],
        schema,
    )


def at(**offset):
    return BASE_TIME + timedelta(**offset)


def hit(
    orcid_id, given_names=None, family_names=None, credit_name=None, other_names=None
):
    return {
        "orcid-id": orcid_id,
        "given-names": given_names,
        "family-names": family_names,
        "credit-name": credit_name,
        "other-name": other_names,
    }


def body(*hits):
    return json.dumps({"expanded-result": list(hits), "num-found": len(hits)})


def reference_lcs_length(left, right):
    prev_row = [0] * (len(right) + 1)
    for left_char in left:
        curr_row = [0]
        for j, right_char in enumerate(right):
            curr_row.append(
                prev_row[j] + 1
                if left_char == right_char
                else max(prev_row[j + 1], curr_row[-1])
            )
        prev_row = curr_row
    return prev_row[-1]


def reference_score(left, right):
    if left == right:
        return 100
    total_length = len(left) + len(right)
    return round(
        100
        * (1 - (total_length - 2 * reference_lcs_length(left, right)) / total_length)
    )


def get_executed_plan(df) -> str:
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def rows(result, *columns):
    """Collect a DataFrame or Arrow table as sorted tuples, with nulls first and timestamps in UTC."""
    result = result if isinstance(result, pa.Table) else result.toArrow()
    records = (result.select(columns) if columns else result).to_pylist()
    return sorted((tuple(record.values()) for record in records), key=_sort_key)


def _sort_key(value):
    if isinstance(value, tuple | list):
        return True, [_sort_key(element) for element in value]
    return value is not None, value


def run_sql(data_dir, query) -> pa.Table:
    return _get_database(data_dir).sql(query).to_arrow_table()


def compute_sql_relation(data_dir, relation_name) -> pa.Table:
    """Return the rows of a relation the library defines in SQL. Each is materialized once per data directory."""
    query = f"SELECT * FROM {relation_name}"
    for relation, sql in definitions.resolve_dependencies(query).items():
        _get_database(data_dir).execute(
            f"CREATE TABLE IF NOT EXISTS {relation} AS\n{sql}"
        )
    return run_sql(data_dir, query)


@cache
def _get_database(data_dir):
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        path = Path(data_dir, f"{table_name}.parquet")
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {table_name} AS SELECT * FROM '{file_pattern}'"
        )
    return connection


def assert_same_table(df, expected: pa.Table):
    """Assert that column names, integer types and rows match, including duplicates. Doubles use a tolerance."""
    actual = df.toArrow()
    assert actual.column_names == expected.column_names
    for actual_field, expected_field in zip(
        actual.schema, expected.schema, strict=True
    ):
        assert actual_field.type == expected_field.type or not pa.types.is_integer(
            actual_field.type
        ), actual_field.name
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(rows(actual), rows(expected), strict=True):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _values_equal(ours, theirs):
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, abs_tol=1e-12)
    return ours == theirs


@contextmanager
def session_settings(spark, settings):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


# Simulate large-scale execution on small inputs: shuffle joins, many tasks and many Arrow batches.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
}
