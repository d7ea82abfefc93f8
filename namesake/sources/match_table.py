"""Load matches into the keyed target table, backed by either a database or files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnotnull,
    length,
    rtrim,
    struct,
    when,
)

from namesake.sources.database import DatabaseTable, KeyedDatabaseTable
from namesake.sources.published import PublishedTable
from namesake.workspace import materialize

MATCH_KEY = ("agent_id", "target_name")
MAX_TEXT_LENGTH = 255
DATABASE_COLUMNS = {
    "agent_id": "BIGINT",
    "full_name": f"VARCHAR({MAX_TEXT_LENGTH})",
    "target_name": f"VARCHAR({MAX_TEXT_LENGTH})",
    "best_match_source_field": f"VARCHAR({MAX_TEXT_LENGTH})",
    "orcid_id": f"VARCHAR({MAX_TEXT_LENGTH})",
    "match_confidence": "INTEGER",
}

TargetTable = PublishedTable | KeyedDatabaseTable


def get_database_table(
    location: DatabaseTable, key: Sequence[str] = MATCH_KEY
) -> KeyedDatabaseTable:
    return KeyedDatabaseTable(location, DATABASE_COLUMNS, key)


def replace_matches(
    table: TargetTable, matches: DataFrame, key: Sequence[str] = MATCH_KEY
) -> DataFrame:
    """Overwrite the table with the valid ``matches``, and return the rejected rows with their ``problem``.

    A row is rejected as ``too_long``, or as ``repeated`` if a row with a lower ``hit_pos`` has the same key.
    File-backed tables compare keys exactly. Database tables follow SQL semantics and ignore trailing spaces.
    """
    validated = materialize(
        _validate_matches(matches, _build_comparison_key(table, key))
    )
    table.replace(_filter_valid_matches(validated))
    return validated.filter("problem IS NOT NULL")


def insert_matches(
    table: TargetTable, matches: DataFrame, key: Sequence[str] = MATCH_KEY
) -> DataFrame:
    """Like ``replace_matches``, but append to the table and reject existing keys as ``already_stored``.

    The load is idempotent, so it can safely be rerun after an interruption.
    """
    join_key = _build_comparison_key(table, key)
    validated = _validate_matches(matches, join_key)
    stored_keys = table.read().select(join_key.alias("stored_key")).distinct()
    problem = coalesce("problem", when(isnotnull("stored_key"), "already_stored"))
    joined = validated.join(
        stored_keys, join_key == col("stored_key"), "left"
    ).withColumn("problem", problem)
    validated = materialize(joined.drop("stored_key"))
    table.append(_filter_valid_matches(validated))
    return validated.filter("problem IS NOT NULL")


def _build_comparison_key(table: TargetTable, key: Sequence[str]) -> Column:
    sql_types = table.columns if isinstance(table, KeyedDatabaseTable) else {}
    return struct(
        *(
            rtrim(name).alias(name) if "CHAR" in sql_types.get(name, "") else name
            for name in key
        )
    )


def _validate_matches(matches: DataFrame, key: Column) -> DataFrame:
    too_long = (
        greatest(*(length(name) for name in ("full_name", "target_name", "orcid_id")))
        > MAX_TEXT_LENGTH
    )
    # All rows with the same key come from a single agent's hit list.
    row_number = F.row_number().over(
        Window.partitionBy(key).orderBy(too_long, "hit_pos")
    )
    return matches.withColumn(
        "problem", when(too_long, "too_long").when(row_number > 1, "repeated")
    )


def _filter_valid_matches(validated: DataFrame) -> DataFrame:
    return validated.filter("problem IS NULL").drop("problem", "hit_pos")
