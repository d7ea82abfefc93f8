"""Persist the registry's token index as two published tables, so that later searches can skip tokenisation."""

from pyspark.sql import DataFrame, SparkSession

from namesake.operators.search import TokenIndex, token_index
from namesake.sources.published import publish
from namesake.sources.tables import read_parquet

PART_SCHEMAS = {
    "postings": "token string, orcid_id string, profile_tokens array<string>",
    "holders": "token string, holders bigint",
}


def write_token_index(index: TokenIndex, folder: str) -> TokenIndex:
    """Overwrite the index in ``folder`` and return the stored copy."""
    return TokenIndex(
        **{
            part: publish(df, f"{folder}/{part}")
            for part, df in index._asdict().items()
        }
    )


def read_token_index(spark: SparkSession, folder: str) -> TokenIndex:
    parts = {
        part: read_parquet(spark, f"{folder}/{part}", schema)
        for part, schema in PART_SCHEMAS.items()
    }
    return TokenIndex(**parts)


def read_or_build_index(registry: DataFrame, folder: str | None) -> TokenIndex:
    return (
        read_token_index(registry.sparkSession, folder)
        if folder
        else token_index(registry)
    )
