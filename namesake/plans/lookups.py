"""Jobs that run, parse and audit calls to the registry search API."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from namesake.catalog import job
from namesake.functions.variants import PROFILE_COLUMNS
from namesake.operators import cleaning, lookup_history, replies
from namesake.settings import CALLS_PER_SECOND
from namesake.sources.csv_outputs import write_drop_log
from namesake.sources.lookup import NameLookup, RemoteSearch, read_call_logs
from namesake.sources.published import publish
from namesake.sources.tables import read_parquet, read_table, read_tables
from namesake.workspace import resolve_output_folder


def lookup_registry(
    agents: DataFrame, remote: RemoteSearch, output_dir: str | None = None
) -> DataFrame:
    """Enrich each valid agent with the ``body`` and ``error_code`` that the search API returns for its name.

    Each distinct name is requested once and cached. A later run with the same ``output_dir`` requests only new names.
    """
    return _enrich(cleaning.get_searched_names(agents), remote, output_dir).drop(
        "fetched_at"
    )


def fetch_responses(
    agents: DataFrame, remote: RemoteSearch, output_dir: str | None = None
) -> DataFrame:
    """Return ``lookup_registry`` results in the schema of the ``responses`` table, read by all other jobs and streams.

    A cached response has the same ``response_id`` in every run, so appending it again only adds a harmless duplicate.
    Agents with the same name share one API call but get one row each. Calls are logged in ``output_dir/replies``.
    """
    return _to_response_rows(
        _enrich(cleaning.get_searched_names(agents), remote, output_dir)
    )


def fetch_worklist(
    spark: SparkSession,
    worklist: str,
    remote: RemoteSearch,
    output_dir: str | None = None,
) -> DataFrame:
    """Like ``fetch_responses``, but fetch only the names in a saved ``retry_worklist`` and retry failed lookups."""
    names = read_parquet(spark, worklist, "agent_id bigint, searched_name string")
    return _to_response_rows(
        _enrich(names, replace(remote, retry_failures=True), output_dir)
    )


@job
def lookup_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify responses as failed, malformed, empty or successful, and flag each agent's current response."""
    return replies.get_lookup_status(read_table(spark, data_dir, "responses"))


@job
def parse_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw JSON of every successful response into one typed row per hit."""
    candidates = replies.get_all_candidates(read_table(spark, data_dir, "responses"))
    return candidates.select(
        "response_id", "hit_pos", "agent_id", "orcid_id", *PROFILE_COLUMNS
    )


@job
def drop_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a new CSV log of the eligible agents dropped before scoring, with the step that dropped each."""
    agents, responses = read_tables(spark, data_dir, "agents", "responses")
    unresolved = replies.get_current_lookups(
        cleaning.get_searched_names(agents), responses
    ).filter("status <> 'ok'")
    return write_drop_log(
        cleaning.get_rejected_agents(agents),
        unresolved,
        resolve_output_folder(spark, output_dir),
    )


@job
def harvest_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the latest record of each profile in the responses, as a table usable in place of the registry."""
    profiles = lookup_history.harvest_profiles(read_table(spark, data_dir, "responses"))
    return publish(profiles, f"{resolve_output_folder(spark, output_dir)}/profiles")


@job
def retry_worklist(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the names that still need a lookup, so that the next run calls the API only for those."""
    names = cleaning.get_searched_names(read_table(spark, data_dir, "agents"))
    worklist = lookup_history.retry_worklist(
        names, read_table(spark, data_dir, "responses")
    )
    return publish(
        worklist, f"{resolve_output_folder(spark, output_dir)}/retry_worklist"
    )


@job
def lookup_rate_audit(
    spark: SparkSession,
    data_dir: str,
    calls_per_second: int = CALLS_PER_SECOND,
    call_log: str | None = None,
) -> DataFrame:
    """Report per hour whether all workers combined stayed within the rate limit and excess calls were throttled.

    For live lookups, where agents with the same name share one call, pass the ``replies`` folder as ``call_log``.
    """
    calls = (
        read_call_logs(spark, call_log)
        if call_log
        else read_table(spark, data_dir, "responses")
    )
    return lookup_history.audit_call_rate(calls, calls_per_second)


def _enrich(
    names: DataFrame, remote: RemoteSearch, output_dir: str | None
) -> DataFrame:
    spark = names.sparkSession
    return NameLookup(
        spark, remote, f"{resolve_output_folder(spark, output_dir)}/replies"
    ).enrich(names)


def _to_response_rows(enriched: DataFrame) -> DataFrame:
    response_id_expr = "xxhash64(agent_id, fetched_at) AS response_id"
    return enriched.selectExpr(
        response_id_expr, "agent_id", "fetched_at", "body", "error_code"
    )
