"""Jobs that apply incremental changes to stored agents, profiles and matches."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, lit, struct

from namesake.catalog import job
from namesake.operators import changes, identities
from namesake.operators.cleaning import AGENT_TEXT_COLUMNS
from namesake.operators.curation import verdicts
from namesake.operators.matching import (
    MATCH_COLUMNS,
    MATCH_SCHEMA,
    get_accepted_matches,
    get_earlier_and_current_matches,
)
from namesake.operators.relational import join_skewed
from namesake.sources import match_table
from namesake.sources.published import PublishedTable, publish
from namesake.sources.stored import KeyedTable
from namesake.sources.tables import read_tables
from namesake.workspace import materialize, resolve_output_folder

# Default cutoff: records before this timestamp belong to the earlier run or batch.
EARLIER_RUN_END = datetime(2025, 4, 1, tzinfo=timezone.utc)


@job
def replace_match_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    earlier_end: datetime = EARLIER_RUN_END,
) -> DataFrame:
    """Overwrite the target table with the earlier run's matches, then with the current run's.

    The table has one row per agent and target name. Each load's rejected rows are written alongside the table.
    """
    folder = resolve_output_folder(spark, output_dir)
    table = PublishedTable(spark, f"{folder}/match_table", MATCH_SCHEMA)
    for load_no, matches in enumerate(
        _load_earlier_and_current_matches(spark, data_dir, earlier_end), start=1
    ):
        publish(
            match_table.replace_matches(table, matches),
            f"{folder}/left_out/load_{load_no}",
        )
    return table.read()


@job
def insert_matches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    earlier_end: datetime = EARLIER_RUN_END,
) -> DataFrame:
    """Insert the earlier run's matches into the target table, then the current run's, skipping existing keys.

    ``load_no`` records which load inserted each row. Each load's rejected rows are written alongside the table.
    """
    folder = resolve_output_folder(spark, output_dir)
    table = PublishedTable(
        spark, f"{folder}/match_table", f"{MATCH_SCHEMA}, load_no int"
    )
    for load_no, matches in enumerate(
        _load_earlier_and_current_matches(spark, data_dir, earlier_end), start=1
    ):
        rejected = match_table.insert_matches(
            table, matches.withColumn("load_no", lit(load_no))
        )
        publish(rejected, f"{folder}/left_out/load_{load_no}")
    return table.read()


@job
def match_run_diff(
    spark: SparkSession, data_dir: str, earlier_end: datetime = EARLIER_RUN_END
) -> DataFrame:
    """Diff the earlier and current runs to find links that were added, removed or scored differently."""
    return identities.compare_runs(
        *_load_earlier_and_current_matches(spark, data_dir, earlier_end)
    )


@job
def merge_agent_edits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    earlier_end: datetime = EARLIER_RUN_END,
) -> DataFrame:
    """Upsert two batches of edits into a stored copy of the agents, keeping the latest edit per agent."""
    agents, edits = read_tables(spark, data_dir, "agents", "agent_edits")
    path = f"{resolve_output_folder(spark, output_dir)}/agents"
    table = _open_versioned_table(
        changes.baseline_agent_versions(agents), path, "agent_id", changes.EDIT_ORDER
    )
    for batch in split_by_time(edits, "edited_at", earlier_end):
        table.merge(changes.latest_agent_versions(batch))
    return (
        table.read()
        .filter("NOT is_deleted")
        .selectExpr("agent_id", *AGENT_TEXT_COLUMNS, "edit_id AS last_edit_id")
    )


@job
def merge_registry_updates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    earlier_end: datetime = EARLIER_RUN_END,
) -> DataFrame:
    """Upsert two batches of updates into a stored copy of the registry, keeping the latest update per profile."""
    registry, updates = read_tables(spark, data_dir, "registry", "registry_updates")
    path = f"{resolve_output_folder(spark, output_dir)}/registry"
    table = _open_versioned_table(
        changes.baseline_profile_versions(registry),
        path,
        "orcid_id",
        changes.UPDATE_ORDER,
    )
    for batch in split_by_time(updates, "changed_at", earlier_end):
        table.merge(changes.profile_versions(batch))
    return table.read().drop(*changes.UPDATE_ORDER)


@job
def relink_edited_agents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update stored matches after name edits, cleaning and rescoring only the edited agents."""
    agents, edits, responses = read_tables(
        spark, data_dir, "agents", "agent_edits", "responses"
    )
    path = f"{resolve_output_folder(spark, output_dir)}/matches_by_agent"
    initial_matches = _collect_match_lists(agents, responses).selectExpr(
        "*", *changes.NULL_EDIT_COLUMNS
    )
    table = _open_versioned_table(initial_matches, path, "agent_id", changes.EDIT_ORDER)

    edited = materialize(changes.latest_agent_versions(edits))
    active_agents = edited.filter("NOT is_deleted")
    relinked = _collect_match_lists(
        active_agents, join_skewed(responses, active_agents, ["agent_id"], "left_semi")
    )
    # The left join keeps edited agents with no matches, so the upsert clears their previous matches.
    table.merge(edited.join(relinked, "agent_id", "left"))
    return table.read().selectExpr(
        "agent_id", "inline(matches)", "edit_id IS NOT NULL AS is_relinked"
    )


@job
def resolve_merged_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve profile merge chains to the currently valid identifier, flagging cycles and broken chains."""
    return changes.resolve_merges(_load_profile_states(spark, data_dir))


@job
def stale_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find links to deactivated, merged or unknown profiles, along with their replacements."""
    profiles = _load_profile_states(spark, data_dir)
    matches = get_accepted_matches(*read_tables(spark, data_dir, "agents", "responses"))
    return identities.stale_matches(matches, profiles, changes.resolve_merges(profiles))


@job
def settled_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each agent to a currently valid identifier to publish. Curator verdicts take precedence over scores."""
    agents, responses, match_reviews = read_tables(
        spark, data_dir, "agents", "responses", "match_reviews"
    )
    known_agent_verdicts = verdicts(match_reviews).join(agents, "agent_id", "left_semi")
    valid_ids = changes.valid_identifiers(_load_profile_states(spark, data_dir))
    return identities.resolve_identities(
        get_accepted_matches(agents, responses), known_agent_verdicts, valid_ids
    )


def _load_earlier_and_current_matches(
    spark: SparkSession, data_dir: str, earlier_end: datetime
) -> list[DataFrame]:
    matches = materialize(
        get_earlier_and_current_matches(
            *read_tables(spark, data_dir, "agents", "responses"), earlier_end
        )
    )
    return [
        matches.filter(run_flag).drop("is_earlier", "is_current")
        for run_flag in ("is_earlier", "is_current")
    ]


def split_by_time(
    df: DataFrame, time_column: str, earlier_end: datetime
) -> list[DataFrame]:
    """Split changes into two batches: those before ``earlier_end`` and those at or after it."""
    is_earlier = col(time_column) < lit(earlier_end)
    return [df.filter(is_earlier), df.filter(~is_earlier)]


def _open_versioned_table(
    initial_df: DataFrame, path: str, key: str, version_columns: tuple[str, ...]
) -> KeyedTable:
    """Open the table at ``path``. ``initial_df`` is only evaluated to initialise a table that doesn't exist yet."""
    table = KeyedTable(
        initial_df.sparkSession, path, initial_df.schema.toDDL(), [key], version_columns
    )
    if not table.exists():
        table.replace(initial_df)
    return table


def _collect_match_lists(agents: DataFrame, responses: DataFrame) -> DataFrame:
    """Collect each agent's ``matches`` into an array that can be replaced as a unit. One hit list bounds its size."""
    match = struct(*(column for column in MATCH_COLUMNS if column != "agent_id"))
    return (
        get_accepted_matches(agents, responses)
        .groupBy("agent_id")
        .agg(collect_list(match).alias("matches"))
    )


def _load_profile_states(spark: SparkSession, data_dir: str) -> DataFrame:
    profiles = changes.current_profiles(
        *read_tables(spark, data_dir, "registry", "registry_updates")
    )
    return materialize(profiles.select("orcid_id", "profile_state", "merged_into"))
