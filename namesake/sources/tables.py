"""Input tables and their declared schemas. Each table is stored in the data folder as ``<name>.parquet``."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from namesake.operators.relational import create_local_dataframe
from namesake.sources import filesystem

_AGENT_TEXT_FIELDS = (
    "first_name string, middle_name string, last_name string, title string"
)
_PROFILE_FIELDS = "given_names string, family_names string, credit_name string, other_names array<string>, email array<string>"

SCHEMAS = {
    "agents": f"agent_id bigint, {_AGENT_TEXT_FIELDS}",
    "agent_edits": f"edit_id bigint, agent_id bigint, edited_at timestamp, change_kind string, {_AGENT_TEXT_FIELDS}",
    "agent_reviews": "review_id bigint, agent_id bigint, reviewed_at timestamp, agent_kind string",
    "author_replies": "reply_id bigint, author_name string, status_code int, body string",
    "authors": "id string, display_name string, works_count bigint, orcid string",
    "collectors": "collector_row_id bigint, agent_id bigint, collecting_event_id bigint, created_at timestamp",
    "match_reviews": "review_id bigint, agent_id bigint, orcid_id string, reviewed_at timestamp, is_same boolean",
    "name_choices": "query_id bigint, query_name string, choices array<string>",
    "nicknames": "nickname string, given_name string",
    "registry": f"orcid_id string, {_PROFILE_FIELDS}",
    "registry_updates": (
        f"update_id bigint, orcid_id string, changed_at timestamp, change_kind string, merged_into string, {_PROFILE_FIELDS}"
    ),
    "responses": "response_id bigint, agent_id bigint, fetched_at timestamp, body string, error_code string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return read_parquet(spark, _table_path(data_dir, name), SCHEMAS[name])


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_table_if_present(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an optional input table, or return an empty DataFrame if it is missing."""
    if filesystem.exists(spark, _table_path(data_dir, name)):
        return read_table(spark, data_dir, name)
    return create_local_dataframe(spark, [], SCHEMAS[name])


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read Parquet with a declared schema. Fail on a missing path, or a missing column that Spark would null-fill."""
    df = spark.read.schema(schema).parquet(path)
    require_columns(spark.read.parquet(path), df.columns, path)
    return df


def require_columns(
    df: DataFrame, required_columns: Iterable[str], source: str
) -> None:
    actual_columns = {name.lower() for name in df.columns}
    if missing := [
        name for name in required_columns if name.lower() not in actual_columns
    ]:
        raise ValueError(f"{source} lacks the columns {', '.join(missing)}")


def _table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"
