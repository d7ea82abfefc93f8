"""Jobs that use the scholarly catalogue as a second source of identities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from namesake.catalog import job
from namesake.operators import replies, search
from namesake.operators.authors import (
    author_links,
    combine_evidence,
    validate_identifiers,
)
from namesake.operators.cleaning import get_searched_names
from namesake.operators.matching import get_accepted_matches
from namesake.sources.formats import CSV
from namesake.sources.lookup import NameLookup, RateLimit, RemoteSearch
from namesake.sources.services import HttpService, author_search_url
from namesake.sources.published import publish
from namesake.sources.tables import read_table, read_tables
from namesake.workspace import materialize, resolve_output_folder

AUTHOR_COLUMNS = ("author_id", "display_name", "works_count")
CATALOGUE_SEARCH = RemoteSearch(
    HttpService(),
    author_search_url,
    RateLimit(calls_per_second=10, max_tasks=5),
    layout=replies.AUTHOR_REPLY_LAYOUT,
)


@job
def list_author_hits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse recorded catalogue responses into ranked author hits, and write a report of the failed responses.

    A failed or empty response yields a single row with rank 0.
    """
    parsed = materialize(
        replies.parse_author_replies(read_table(spark, data_dir, "author_replies"))
    )
    failed = parsed.filter("failure IS NOT NULL").drop("hits")
    publish(
        failed, f"{resolve_output_folder(spark, output_dir)}/failed_author_replies", CSV
    )
    return _rank_authors(parsed).select(
        "reply_id", "hit_rank", "author_name", *AUTHOR_COLUMNS
    )


def lookup_authors(
    agents: DataFrame,
    remote: RemoteSearch = CATALOGUE_SEARCH,
    output_dir: str | None = None,
) -> DataFrame:
    """Query the catalogue's search API for each kept agent's name, and rank the authors in response order."""
    spark = agents.sparkSession
    lookup = NameLookup(
        spark, remote, f"{resolve_output_folder(spark, output_dir)}/author_replies"
    )
    status_code = expr("try_cast(coalesce(error_code, '200') AS int)")
    parsed = replies.parse_author_replies(
        lookup.enrich(get_searched_names(agents)).withColumn("status_code", status_code)
    )
    return _rank_authors(parsed).select(
        "agent_id", "hit_rank", "failure", *AUTHOR_COLUMNS
    )


@job
def search_authors(
    spark: SparkSession, data_dir: str, limit: int = search.AUTHORS_PER_NAME
) -> DataFrame:
    """Batch-search for the most published authors whose name contains every token of a kept agent's name."""
    agents, authors = read_tables(spark, data_dir, "agents", "authors")
    hits = search.search_authors(
        get_searched_names(agents), authors.drop("orcid"), limit
    )
    return hits.select("agent_id", "hit_rank", *AUTHOR_COLUMNS)


@job
def link_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link agents to authors whose display name meets the match threshold, and to their registry identifiers."""
    agents, authors = read_tables(spark, data_dir, "agents", "authors")
    return author_links(get_searched_names(agents), authors)


@job
def confirm_with_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each identity was found by the registry search, the catalogue or both."""
    matches = get_accepted_matches(*read_tables(spark, data_dir, "agents", "responses"))
    return combine_evidence(matches, link_authors(spark, data_dir))


@job
def validate_author_identifiers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the catalogue's ORCID identifiers before they are used as links, and quarantine the invalid ones."""
    validated = materialize(
        validate_identifiers(*read_tables(spark, data_dir, "authors", "registry"))
    )
    invalid = validated.filter("status IN ('bad_form', 'bad_check')").drop("orcid_id")
    publish(
        invalid, f"{resolve_output_folder(spark, output_dir)}/identifier_quarantine"
    )
    return validated.drop("orcid")


def _rank_authors(parsed_responses: DataFrame) -> DataFrame:
    hits = replies.explode_hits(parsed_responses, keep_empty=True)
    return hits.withColumn("hit_rank", expr("coalesce(hit_pos + 1, 0)"))
