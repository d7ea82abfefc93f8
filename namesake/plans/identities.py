"""Jobs that resolve the main job's matches to identities, and that detect duplicate agents and profiles."""

from pyspark.sql import DataFrame, SparkSession

from namesake.catalog import job
from namesake.operators import assignment, cleaning, directory, duplicates, identities
from namesake.operators.matching import get_accepted_matches
from namesake.settings import CLOSE_SCORE
from namesake.sources.published import publish
from namesake.sources.tables import read_table, read_tables
from namesake.workspace import resolve_output_folder


@job
def best_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best identity for each matched agent, and flag ties."""
    return identities.select_best_identity(_load_matches(spark, data_dir))


@job
def shared_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find identities matched by multiple agents, which indicate duplicate agents or false matches."""
    return identities.find_shared_identities(_load_matches(spark, data_dir))


@job
def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster agents and identities connected by matches, so that curators can review each cluster as one case."""
    return identities.cluster_by_shared_identity(_load_matches(spark, data_dir))


@job
def assign_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign identities one-to-one, strongest matches first, so that no two agents share an identity."""
    return assignment.assign_identities(_load_matches(spark, data_dir))


@job
def attribute_collector_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every collector row with its agent's identity, so that specimens can be credited to researchers."""
    collectors = read_table(spark, data_dir, "collectors")
    attributed = identities.attribute_collector_rows(
        collectors, best_identity(spark, data_dir)
    )
    return publish(
        attributed, f"{resolve_output_folder(spark, output_dir)}/attributed_collectors"
    )


@job
def collector_directory(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish one record per identified researcher: agents, collecting activity, co-collectors and publications."""
    collectors, authors = read_tables(spark, data_dir, "collectors", "authors")
    records = directory.collector_directory(
        best_identity(spark, data_dir), collectors, authors
    )
    return publish(
        records, f"{resolve_output_folder(spark, output_dir)}/collector_directory"
    )


@job
def duplicate_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find agents whose names have the same tokens, ignoring order and case, and propose a canonical record."""
    agents, collectors = read_tables(spark, data_dir, "agents", "collectors")
    return duplicates.find_duplicate_agents(
        cleaning.get_searched_names(agents), collectors
    )


@job
def duplicate_agent_clusters(
    spark: SparkSession, data_dir: str, min_score: int = CLOSE_SCORE
) -> DataFrame:
    """Cluster agents whose names are spelling variants of one another, as candidates for merging."""
    return duplicates.cluster_by_spelling(
        cleaning.kept_agents(read_table(spark, data_dir, "agents")), min_score
    )


@job
def duplicate_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster profiles that likely belong to the same researcher, a common cause of ties between identities."""
    return duplicates.cluster_profiles(read_table(spark, data_dir, "registry"))


def _load_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_accepted_matches(*read_tables(spark, data_dir, "agents", "responses"))
