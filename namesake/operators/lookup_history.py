"""Derive profiles, retry lists and call-rate metrics from the log of registry calls."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    max_by,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from namesake.functions import utc
from namesake.functions.variants import PROFILE_COLUMNS
from namesake.operators import replies
from namesake.operators.relational import join_skewed
from namesake.settings import CALLS_PER_SECOND, HTTP_TOO_MANY_REQUESTS
from namesake.workspace import materialize


def harvest_profiles(responses: DataFrame) -> DataFrame:
    """Return the latest version of each profile across all responses, with when and how often it was seen."""
    calls_with_hits = replies.get_calls_with_hits(responses)
    hits = replies.explode_hits(
        calls_with_hits.withColumn("listed_ids", col("hits.orcid_id"))
    )
    deduplicated_hits = hits.filter(
        "array_position(listed_ids, orcid_id) = hit_pos + 1"
    )
    profiles = deduplicated_hits.groupBy("orcid_id").agg(
        max_by(struct(*PROFILE_COLUMNS), struct(*replies.RESPONSE_ORDER)).alias(
            "latest"
        ),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        count("*").alias("response_count"),
        count_distinct("agent_id").alias("agent_count"),
    )
    return profiles.select(
        "orcid_id",
        "latest.*",
        "first_seen",
        "last_seen",
        "response_count",
        "agent_count",
    )


def retry_worklist(names: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the names never searched or whose latest lookup failed, with the failure count since the last success."""
    call_order = struct(*replies.RESPONSE_ORDER).alias("call")
    calls = materialize(
        replies.get_response_statuses(responses).select(
            "agent_id", call_order, "status"
        )
    )
    latest_calls = calls.groupBy("agent_id").agg(
        max_by("status", "call").alias("reason"),
        F.max("call.fetched_at").alias("last_tried_at"),
        F.max(when(~replies.is_failure(), col("call"))).alias("last_answer"),
    )
    failing_agents = latest_calls.filter(col("reason").isin(*replies.FAILURE_STATUSES))
    failure_streaks = (
        join_skewed(
            calls.filter(replies.is_failure()),
            failing_agents.select("agent_id", "last_answer"),
            ["agent_id"],
        )
        .filter("last_answer IS NULL OR call > last_answer")
        .groupBy("agent_id")
        .agg(count("*").alias("failure_streak"))
    )
    return (
        names.join(
            latest_calls.join(failure_streaks, "agent_id", "left"), "agent_id", "left"
        )
        .filter("reason IS NULL OR failure_streak > 0")
        .fillna({"reason": "not_searched", "failure_streak": 0})
        .withColumn("last_answered_at", col("last_answer.fetched_at"))
        .select(
            *names.columns,
            "reason",
            "failure_streak",
            "last_tried_at",
            "last_answered_at",
        )
    )


def audit_call_rate(
    responses: DataFrame, calls_per_second: int = CALLS_PER_SECOND
) -> DataFrame:
    """Return hourly call counts, peak load, and the number of calls that exceeded the rate limit or were throttled."""
    calls = responses.select("response_id", "fetched_at", "error_code").distinct()
    call_counts = calls.groupBy(unix_micros("fetched_at").alias("instant")).agg(
        count("*").alias("calls"),
        count_if(col("error_code") == HTTP_TOO_MANY_REQUESTS).alias("throttled"),
    )
    exceeds_limit = f"load > {calls_per_second}"
    by_hour = _with_rolling_load(call_counts).groupBy(
        utc.hour_start(timestamp_micros("instant")).alias("hour_start")
    )
    return by_hour.agg(
        F.sum("calls").alias("call_count"),
        F.max("load").alias("peak_load"),
        expr(f"sum(IF({exceeds_limit}, calls, 0))").alias("excess_calls"),
        F.sum("throttled").alias("throttled_calls"),
        expr(f"sum(IF({exceeds_limit}, throttled, 0))").alias("throttled_excess_calls"),
    )


def _with_rolling_load(call_counts: DataFrame) -> DataFrame:
    """Add ``load``: the number of calls in the one-second sliding window ending at each ``instant``.

    Calls enter the window at their timestamp and expire a second later. The initial load of each clock second is
    the number of calls that expire during it, so the running sum can be computed independently per second, in
    window partitions of at most two million rows.
    """
    deltas = call_counts.selectExpr(
        f"stack(2, instant, calls, instant + {utc.SECOND}, -calls) AS (instant, calls)",
        "throttled",
    ).withColumn("second", utc.floor_to(col("instant"), utc.SECOND))
    running_window = Window.partitionBy("second").orderBy("instant")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    load = F.sum(expr("greatest(-calls, 0)")).over(full_window) + F.sum("calls").over(
        running_window
    )
    return deltas.withColumn("load", load).filter("calls > 0")
