"""Link the individual members of multi-collector entries to registry identities."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from namesake.operators import cleaning, search
from namesake.operators.matching import accept_hits
from namesake.operators.second_chance import match_initials
from namesake.settings import FIRST_HITS
from namesake.workspace import materialize

MEMBER_KEY = ["agent_id", "member_pos"]


def link_members(
    members: DataFrame, registry: DataFrame, index: search.TokenIndex
) -> DataFrame:
    """Match the output of ``explode_team_members`` against the registry.

    Returns one row per match. An unmatched member gets a single row whose ``status`` gives the reason.

    Searched members have status ``matched``, ``below_pass_mark``, ``too_common`` or ``no_hits``. A member with only
    a first initial is ``matched_by_initial`` if exactly one profile has that initial and family name, and
    ``ambiguous_initial`` if several do. All other members get ``ineligible`` or their reject reason.
    """
    routed = materialize(cleaning.route_names(cleaning.parse_member_names(members)))
    names = routed.filter("route = 'lookup'").select(*MEMBER_KEY, "searched_name")
    search_results = materialize(
        search.registry_hits(
            names, registry, index, FIRST_HITS, search.MAX_PROBE_PROFILES
        )
    )
    match_columns = [
        "target_name",
        "best_match_source_field",
        "orcid_id",
        "match_confidence",
    ]
    initial_matches = match_initials(
        cleaning.get_rejected_agents(routed), registry, MEMBER_KEY
    ).withColumnRenamed("orcid_id", "fit")
    status = """CASE
        WHEN match_confidence IS NOT NULL THEN 'matched'
        WHEN status = 'ok' THEN 'below_pass_mark'
        WHEN candidate_count = 0 THEN 'no_hits'
        WHEN candidate_count = 1 THEN 'matched_by_initial'
        WHEN candidate_count > 1 THEN 'ambiguous_initial'
        ELSE coalesce(status, route) END AS status"""
    return (
        routed.join(search_results.select(*MEMBER_KEY, "status"), MEMBER_KEY, "left")
        .join(
            accept_hits(search_results).select(*MEMBER_KEY, *match_columns),
            MEMBER_KEY,
            "left",
        )
        .join(initial_matches, MEMBER_KEY, "left")
        .withColumn("orcid_id", coalesce("orcid_id", "fit"))
        .selectExpr(
            "agent_id",
            "searched_name AS full_name",
            *match_columns,
            "member_pos",
            status
        )
    )
