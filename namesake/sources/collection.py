"""Read agents in the collection database's schema, either directly or from an export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from namesake.sources.database import DatabaseTable
from namesake.sources.tables import read_parquet, require_columns

# Maps each source column to the name and data type used by the jobs.
AGENT_COLUMN_MAPPING = {
    "AgentID": ("agent_id", "bigint"),
    "FirstName": ("first_name", "string"),
    "MiddleInitial": ("middle_name", "string"),
    "LastName": ("last_name", "string"),
    "Title": ("title", "string"),
}


def scan_agents(spark: SparkSession, source: DatabaseTable | str) -> DataFrame:
    """Read all agents from a database table or Parquet export without cleaning them. Raise if a column is missing."""
    if isinstance(source, DatabaseTable):
        df = source.read()
        require_columns(df, AGENT_COLUMN_MAPPING, source.table)
    else:
        df = read_parquet(
            spark,
            source,
            ", ".join(
                f"{name} {dtype}" for name, (_, dtype) in AGENT_COLUMN_MAPPING.items()
            ),
        )
    return df.select(
        *(
            col(name).cast(dtype).alias(alias)
            for name, (alias, dtype) in AGENT_COLUMN_MAPPING.items()
        )
    )
