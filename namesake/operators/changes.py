"""Convert agent edits and registry updates into versioned rows, where the latest version per key is current.

Deletes are kept as tombstones so that a late-arriving older change cannot undo them.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from namesake.functions.variants import PROFILE_COLUMNS
from namesake.operators.cleaning import AGENT_TEXT_COLUMNS
from namesake.operators.graph import resolve_pointer_chains
from namesake.operators.relational import latest_per_key

EDIT_ORDER = ("edited_at", "edit_id")
UPDATE_ORDER = ("changed_at", "update_id")
NULL_EDIT_COLUMNS = ("timestamp(NULL) AS edited_at", "bigint(NULL) AS edit_id")
NULL_UPDATE_COLUMNS = ("timestamp(NULL) AS changed_at", "bigint(NULL) AS update_id")


def baseline_agent_versions(agents: DataFrame) -> DataFrame:
    """Convert agents to baseline versions that any edit supersedes."""
    return agents.selectExpr(
        "agent_id", *AGENT_TEXT_COLUMNS, "false AS is_deleted", *NULL_EDIT_COLUMNS
    )


def latest_agent_versions(edits: DataFrame) -> DataFrame:
    """Return the version produced by each agent's latest upsert or delete. Other change kinds are ignored."""
    latest_edits = latest_per_key(
        edits.filter("change_kind IN ('upsert', 'delete')"), ["agent_id"], EDIT_ORDER
    )
    return latest_edits.selectExpr(
        "agent_id",
        *AGENT_TEXT_COLUMNS,
        "change_kind = 'delete' AS is_deleted",
        *EDIT_ORDER,
    )


def baseline_profile_versions(registry: DataFrame) -> DataFrame:
    """Convert registry profiles to active baseline versions that any update supersedes."""
    state_columns = ["'active' AS profile_state", "string(NULL) AS merged_into"]
    return registry.selectExpr(
        "orcid_id", *state_columns, *PROFILE_COLUMNS, *NULL_UPDATE_COLUMNS
    )


def profile_versions(updates: DataFrame) -> DataFrame:
    """Convert each upsert, deactivation or merge to a profile version. Other change kinds are ignored."""
    state_sql = "CASE change_kind WHEN 'upsert' THEN 'active' WHEN 'merge' THEN 'merged' ELSE 'deactivated' END"
    return updates.filter(
        "change_kind IN ('upsert', 'deactivate', 'merge')"
    ).selectExpr(
        "orcid_id",
        f"{state_sql} AS profile_state",
        "IF(change_kind = 'merge', merged_into, NULL) AS merged_into",
        *(
            f"IF(change_kind = 'upsert', {column}, NULL) AS {column}"
            for column in PROFILE_COLUMNS
        ),
        *UPDATE_ORDER,
    )


def current_profiles(registry: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the latest version of every profile in the registry or the updates."""
    versions = baseline_profile_versions(registry).unionByName(
        profile_versions(updates)
    )
    return latest_per_key(versions, ["orcid_id"], UPDATE_ORDER)


def resolve_merges(profiles: DataFrame) -> DataFrame:
    """Resolve each merged profile to its final target, with an ``outcome``: the target's state, ``missing`` or ``cycle``."""
    chains = resolve_pointer_chains(
        profiles.filter("profile_state = 'merged'").select("orcid_id", "merged_into")
    )
    resolved = chains.join(
        profiles.select(col("orcid_id").alias("target"), "profile_state"),
        "target",
        "left",
    )
    return resolved.selectExpr(
        "node AS orcid_id",
        "IF(hops IS NULL, 'cycle', coalesce(profile_state, 'missing')) AS outcome",
        "target AS final_orcid_id",
        "int(hops) AS hops",
    )


def valid_identifiers(profiles: DataFrame) -> DataFrame:
    """Map each ``orcid_id`` that resolves to an active profile to that profile's ID, ``valid_orcid_id``."""
    active = profiles.filter("profile_state = 'active'").selectExpr(
        "orcid_id", "orcid_id AS valid_orcid_id"
    )
    return active.union(
        resolve_merges(profiles)
        .filter("outcome = 'active'")
        .select("orcid_id", "final_orcid_id")
    )
