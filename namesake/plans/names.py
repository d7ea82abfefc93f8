"""Jobs that filter, clean and format agent names."""

from pyspark.sql import DataFrame, SparkSession

from namesake.catalog import job
from namesake.operators import cleaning, collectors
from namesake.operators.cleaning import AGENT_TEXT_COLUMNS, NAME_COLUMNS
from namesake.settings import STRICT_RULES
from namesake.sources.csv_outputs import RunFiles
from namesake.sources.tables import read_table, read_tables
from namesake.workspace import resolve_output_folder


@job
def eligible_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the agents eligible for search: both names present, no digits, and no title as the first name."""
    return cleaning.filter_eligible_agents(read_table(spark, data_dir, "agents"))


@job
def distinct_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the eligible agents. Agents with the same name but different ids remain separate rows."""
    return eligible_agents(spark, data_dir).distinct()


@job
def join_collectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which agents are collectors, their event counts, and each agent's fan-out in a join to collectors."""
    return collectors.collector_fan_out(
        *read_tables(spark, data_dir, "agents", "collectors")
    )


@job
def strip_punctuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all characters except ASCII letters, digits, underscores and whitespace from agent names."""
    return cleaning.strip_punctuation(read_table(spark, data_dir, "agents")).select(
        "agent_id", *AGENT_TEXT_COLUMNS
    )


@job
def split_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the agents whose stripped first name is only a title, such as ``Capt.``."""
    return cleaning.flag_by_rule(read_table(spark, data_dir, "agents"), "title")


@job
def split_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the agents whose first name is only a symbol or word that separates team members."""
    return cleaning.flag_by_rule(read_table(spark, data_dir, "agents"), "team")


@job
def split_institutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the agents whose first name is only an institution keyword."""
    return cleaning.flag_by_rule(read_table(spark, data_dir, "agents"), "institution")


@job
def split_short_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the agents whose first or last name is a single character."""
    return cleaning.flag_by_rule(read_table(spark, data_dir, "agents"), "short_name")


@job
def clean_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip punctuation from eligible agents' names, flag non-personal names as rejected, and build the search name."""
    cleaned = cleaning.clean_names(read_table(spark, data_dir, "agents"))
    return cleaned.select(
        "agent_id", *AGENT_TEXT_COLUMNS, "reject_reason", "searched_name"
    )


@job
def clean_names_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean only collectors' names, preserving all scripts and detecting teams and institutions within longer names."""
    agents = collectors.only_collectors(
        *read_tables(spark, data_dir, "agents", "collectors")
    )
    return cleaning.clean_names(agents, STRICT_RULES).select(
        "agent_id", "reject_reason", "searched_name"
    )


@job
def search_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the search name for each valid agent."""
    return cleaning.get_searched_names(read_table(spark, data_dir, "agents"))


@job
def format_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise quotes, whitespace and capitalisation in agent names."""
    return cleaning.format_names(read_table(spark, data_dir, "agents")).select(
        "agent_id", *NAME_COLUMNS
    )


@job
def preview_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each eligible name alongside its cleaned form, for review before running a search."""
    return cleaning.with_cleaned_name(eligible_agents(spark, data_dir)).select(
        "agent_id", *NAME_COLUMNS, "cleaned_name"
    )


@job
def split_team_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode first names such as ``Ann & Bob`` into one row per team member, so that each can be searched."""
    return cleaning.explode_team_members(read_table(spark, data_dir, "agents"))


@job
def write_rejects_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append rejected names to one CSV output per category for curator review, and read the outputs back."""
    run_files = RunFiles(spark, resolve_output_folder(spark, output_dir))
    run_files.append_rejects(
        cleaning.get_rejected_agents(read_table(spark, data_dir, "agents"))
    )
    return run_files.read_rejects().select(
        "agent_id", "output_name", *AGENT_TEXT_COLUMNS
    )
