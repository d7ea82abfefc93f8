"""Parse raw JSON responses from the registry and the scholarly catalogue. Malformed responses never raise an error."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, posexplode, posexplode_outer

from namesake.functions.reply_json import ResponseSchema
from namesake.operators.relational import latest_per_key, with_columns_evaluated_once

REGISTRY_REPLY_LAYOUT = ResponseSchema(
    "expanded-result",
    {
        "orcid-id": ("orcid_id", "string"),
        "given-names": ("given_names", "string"),
        "family-names": ("family_names", "string"),
        "credit-name": ("credit_name", "string"),
        "other-name": ("other_names", "array<string>"),
        "email": ("email", "array<string>"),
    },
)
AUTHOR_REPLY_LAYOUT = ResponseSchema(
    "results",
    {
        "id": ("author_id", "string"),
        "display_name": ("display_name", "string"),
        "works_count": ("works_count", "bigint"),
    },
)

RESPONSE_ORDER = ("fetched_at", "response_id")
FAILURE_STATUSES = ("http_error", "unknown_error")


def is_failure() -> Column:
    """Return whether ``status`` indicates a failed lookup. A successful response with no hits is not a failure."""
    return col("status").isin(*FAILURE_STATUSES)


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Drop duplicate deliveries, keeping one row per ``response_id``."""
    return responses.dropDuplicates(["response_id"])


def get_current_responses(responses: DataFrame) -> DataFrame:
    """Return the latest response for each agent, whether it succeeded or failed."""
    return latest_per_key(responses, ["agent_id"], RESPONSE_ORDER)


def with_current_response(
    agents: DataFrame, responses: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each agent to its latest response.

    Selecting the latest responses already sorts them by agent, and the sort-merge join reuses that ordering.
    """
    return agents.join(get_current_responses(responses).hint("merge"), "agent_id", how)


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse ``body`` into ``status`` and a ``hits`` array, which is null or empty unless the status is ``ok``."""
    status = """CASE
        WHEN error_code <> 'unknown_error' THEN 'http_error'
        WHEN hits IS NULL THEN 'unknown_error'
        WHEN size(hits) > 0 THEN 'ok'
        ELSE 'no_hits' END"""
    return parse_hits(
        responses, "error_code IS NULL", REGISTRY_REPLY_LAYOUT
    ).withColumn("status", expr(status))


def explode_hits(responses: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode ``hits`` into one row per hit, with ``hit_pos`` and the hit's fields as columns.

    With ``keep_empty``, a response with no hits yields one row with nulls in those columns.
    """
    explode = posexplode_outer if keep_empty else posexplode
    hits = responses.select("*", explode("hits").alias("hit_pos", "hit"))
    return hits.select("*", "hit.*").drop("hits", "hit")


def get_response_statuses(responses: DataFrame) -> DataFrame:
    """Return the status and hit count of each response. Parses before deduplicating to avoid shuffling bodies."""
    parsed = parse_responses(responses).withColumn(
        "hit_count", expr("IF(status = 'ok', size(hits), 0)")
    )
    return deduplicate_responses(parsed.drop("hits"))


def get_lookup_status(responses: DataFrame) -> DataFrame:
    """Return the status of every response, flagging each agent's latest one as ``is_current``."""
    current = get_current_responses(responses).select(
        "response_id", lit(True).alias("is_current")
    )
    flagged = (
        get_response_statuses(responses)
        .join(current, "response_id", "left")
        .fillna({"is_current": False})
    )
    return flagged.select(
        "response_id", "agent_id", "status", "error_code", "hit_count", "is_current"
    )


def get_calls_with_hits(responses: DataFrame) -> DataFrame:
    """Return one row per response with non-empty ``hits``. Parses before deduplicating to avoid shuffling bodies."""
    return (
        parse_responses(responses)
        .filter("size(hits) > 0")
        .select("agent_id", *RESPONSE_ORDER, "hits")
        .distinct()
    )


def get_all_candidates(responses: DataFrame) -> DataFrame:
    """Return all hits from every parseable response, including superseded responses."""
    return explode_hits(get_calls_with_hits(responses))


def get_current_lookups(names: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each name with the ``status`` and ``hits`` of its latest response, or ``not_searched`` if it has none.

    Parsing runs after the join, so bodies that the join filters out are never parsed.
    """
    parsed = parse_responses(with_current_response(names, responses, "left"))
    return parsed.withColumn(
        "status", expr("IF(response_id IS NULL, 'not_searched', status)")
    )


def get_current_candidates(names: DataFrame, responses: DataFrame) -> DataFrame:
    """Join each name to the hits in its latest response."""
    return explode_hits(parse_responses(with_current_response(names, responses)))


def get_historical_candidates(names: DataFrame, responses: DataFrame) -> DataFrame:
    """Join each name to the hits in all of its responses."""
    return explode_hits(get_calls_with_hits(responses).join(names, "agent_id"))


def parse_author_replies(responses: DataFrame) -> DataFrame:
    """Parse ``body`` into a ``hits`` array and a ``failure`` reason: ``bad_status``, ``unreadable`` or null."""
    failure = "CASE WHEN NOT status_code <=> 200 THEN 'bad_status' WHEN hits IS NULL THEN 'unreadable' END"
    return parse_hits(responses, "status_code = 200", AUTHOR_REPLY_LAYOUT).withColumn(
        "failure", expr(failure)
    )


def parse_hits(
    responses: DataFrame, success_condition: str, schema: ResponseSchema
) -> DataFrame:
    """Replace ``body`` with its parsed ``hits``: null unless ``success_condition`` holds and the body is valid."""
    parsed = with_columns_evaluated_once(
        responses, hits=schema.parse(f"IF({success_condition}, body, NULL)")
    )
    extracted = with_columns_evaluated_once(parsed, hits=schema.hits("hits"))
    return with_columns_evaluated_once(
        extracted, hits=schema.well_typed("hits", "body")
    ).drop("body")
