"""Jobs that search a local copy of the registry, or apply fallback matching to names the main job didn't match."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lower

from namesake.catalog import job
from namesake.functions.similarity import best_folded_choice
from namesake.functions.variants import variant_slots
from namesake.operators import cleaning, matching, replies, search, second_chance, teams
from namesake.operators.collectors import only_collectors
from namesake.operators.search import MAX_PROBE_PROFILES
from namesake.operators.similar_names import HASHES_PER_BAND, find_trigram_similar_names
from namesake.settings import CLOSE_SCORE, REQUESTED_HITS, STRICT_RULES, HitWindow
from namesake.sources.tables import read_tables
from namesake.sources.token_index import read_or_build_index, write_token_index
from namesake.workspace import resolve_output_folder


@job
def search_registry(
    spark: SparkSession,
    data_dir: str,
    max_probe_profiles: int = MAX_PROBE_PROFILES,
    token_index: str | None = None,
) -> DataFrame:
    """Return each name's top six candidates, blocking on its rarest token, or a status explaining why it has none."""
    agents, registry = read_tables(spark, data_dir, "agents", "registry")
    names = cleaning.get_searched_names(agents)
    index = read_or_build_index(registry, token_index)
    hits = search.search_registry(names, index, max_probe_profiles=max_probe_profiles)
    return hits.select("agent_id", "hit_rank", "status", "orcid_id", "shared_tokens")


@job
def hit_window(
    spark: SparkSession,
    data_dir: str,
    offset: int = REQUESTED_HITS.offset,
    rows: int = REQUESTED_HITS.rows,
    token_index: str | None = None,
) -> DataFrame:
    """Paginate each name's ranked candidates: skip the first ``offset`` and return the next ``rows``."""
    agents, registry = read_tables(spark, data_dir, "agents", "registry")
    names = cleaning.get_searched_names(agents)
    index = read_or_build_index(registry, token_index)
    hits = search.search_registry(names, index, HitWindow(offset, rows))
    return hits.filter("orcid_id IS NOT NULL").select(
        "agent_id", "hit_rank", "orcid_id", "shared_tokens", "found_count"
    )


@job
def registry_token_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the registry's token index for later searches, and return usage statistics for each token.

    To reuse the index, pass ``output_dir/token_index`` as ``token_index`` to the jobs that search the registry.
    """
    agents, registry = read_tables(spark, data_dir, "agents", "registry")
    index = write_token_index(
        search.token_index(registry),
        f"{resolve_output_folder(spark, output_dir)}/token_index",
    )
    return search.token_usage(cleaning.get_searched_names(agents), index)


@job
def link_names_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link collectors ignoring case, accents and punctuation, to recover matches that the main job misses."""
    agents, collectors, responses = read_tables(
        spark, data_dir, "agents", "collectors", "responses"
    )
    names = cleaning.get_searched_names(
        only_collectors(agents, collectors), STRICT_RULES
    )
    scored = matching.score_candidates(
        replies.get_current_candidates(names, responses), scorer=best_folded_choice
    )
    return scored.filter(matching.passes()).select(
        "agent_id",
        "hit_pos",
        "orcid_id",
        "target_name",
        "best_match_source_field",
        "match_confidence",
    )


@job
def link_team_members(
    spark: SparkSession, data_dir: str, token_index: str | None = None
) -> DataFrame:
    """Link each member of a multi-collector agent record, or report why that member can't be linked."""
    agents, registry = read_tables(spark, data_dir, "agents", "registry")
    return teams.link_members(
        cleaning.explode_team_members(agents),
        registry,
        read_or_build_index(registry, token_index),
    )


@job
def match_initials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match agents rejected for having only a first initial, using their family name and that initial."""
    agents, registry = read_tables(spark, data_dir, "agents", "registry")
    return second_chance.match_initials(cleaning.get_rejected_agents(agents), registry)


@job
def match_nicknames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the matches that are new or score higher when a nickname is expanded to its full given name."""
    agents, responses, nicknames = read_tables(
        spark, data_dir, "agents", "responses", "nicknames"
    )
    return second_chance.match_nicknames(
        cleaning.kept_agents(agents), responses, nicknames
    )


@job
def nearest_registry_name(
    spark: SparkSession, data_dir: str, min_score: int = CLOSE_SCORE
) -> DataFrame:
    """Find each name's closest profile in the whole registry, including misspellings that share no token with it."""
    agents, registry = read_tables(spark, data_dir, "agents", "registry")
    return second_chance.find_nearest_profiles(
        cleaning.get_searched_names(agents), registry, min_score
    )


@job
def approx_similar_names(
    spark: SparkSession,
    data_dir: str,
    min_similarity: float = 0.7,
    hashes_per_band: int = HASHES_PER_BAND,
) -> DataFrame:
    """Join agent and registry names on case-insensitive trigram similarity. Approximate: a few pairs may be missed."""
    agents, registry = read_tables(spark, data_dir, "agents", "registry")
    agent_names = cleaning.get_searched_names(agents).select(
        lower("searched_name").alias("name")
    )
    registry_names = registry.select(explode(variant_slots()).alias("name")).select(
        lower("name").alias("name")
    )
    pairs = find_trigram_similar_names(
        agent_names, registry_names, min_similarity, hashes_per_band=hashes_per_band
    )
    return pairs.toDF("agent_name", "registry_name", "similarity")


@job
def rarity_weighted_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore the current hits with IDF weighting, so that rare shared tokens count for more than common ones."""
    agents, responses, registry = read_tables(
        spark, data_dir, "agents", "responses", "registry"
    )
    candidates = replies.get_current_candidates(
        cleaning.get_searched_names(agents), responses
    )
    return second_chance.compute_idf_weighted_scores(candidates, registry)
