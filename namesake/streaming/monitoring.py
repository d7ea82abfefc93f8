"""Streaming metrics for a running enrichment: hourly failure rates, retry sessions and edit-to-lookup lag."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    isnotnull,
    isnull,
    lag,
    lit,
    max_by,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from namesake.catalog import job
from namesake.functions import utc
from namesake.operators import replies
from namesake.operators.relational import join_skewed
from namesake.sources.stored import KeyedTable
from namesake.streaming.base import StreamJob
from namesake.streaming.skew import deduplicate_stream
from namesake.streaming.storage import DailyLog, to_epoch_day
from namesake.workspace import materialize

STATUSES = ("ok", "no_hits", *replies.FAILURE_STATUSES)
SESSION_GAP = 30 * utc.MINUTE
MAX_LAG = utc.HOUR


class LookupHealth(StreamJob):
    """Maintains a table of call counts by UTC hour and status."""

    inputs = ("responses",)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        count_ddl = ", ".join(f"{name}_count bigint" for name in ("call", *STATUSES))
        self.hours = _open_upsert_table(
            spark,
            f"{folder}/hours",
            f"hour_start timestamp, {count_ddl}",
            ["hour_start"],
        )

    def writer(self, responses: DataFrame) -> DataStreamWriter:
        status_counts = (
            count_if(col("status") == status).alias(f"{status}_count")
            for status in STATUSES
        )
        calls_by_hour = _get_distinct_calls(responses).groupBy(
            utc.hour_start("fetched_at").alias("hour_start")
        )
        return _write_updates(
            calls_by_hour.agg(count("*").alias("call_count"), *status_counts),
            self.hours,
        )

    def result(self) -> DataFrame:
        failure_share = (
            "(http_error_count + unknown_error_count) / call_count AS failure_share"
        )
        return self.hours.read().drop("batch_id").selectExpr("*", failure_share)


class RetrySessions(StreamJob):
    """Sessionises each agent's calls. A session ends after more than ``gap`` microseconds of inactivity.

    Spark's session windows need a watermark to emit results, which would drop late rows. Instead, the stream
    aggregates by agent and tumbling window (slot). A slot is as long as the gap, so all its calls belong to one
    session, and adjacent slots are merged on read. The default gap gives at most 48 slots per agent per day.
    """

    inputs = ("responses",)
    SCHEMA = (
        "agent_id bigint, slot bigint, started_at timestamp, ended_at timestamp, call_count bigint, "
        "failure_count bigint, last_status string"
    )

    def __init__(self, spark: SparkSession, folder: str, gap: int = SESSION_GAP):
        super().__init__(spark, folder)
        self.gap = gap
        self.slots = _open_upsert_table(
            spark, f"{folder}/slots", self.SCHEMA, ["agent_id", "slot"]
        )

    def writer(self, responses: DataFrame) -> DataStreamWriter:
        slot = utc.floor_to(unix_micros("fetched_at"), self.gap).alias("slot")
        agg_exprs = [
            F.min("fetched_at").alias("started_at"),
            F.max("fetched_at").alias("ended_at"),
            count("*").alias("call_count"),
            count_if(replies.is_failure()).alias("failure_count"),
            max_by("status", struct(*replies.RESPONSE_ORDER)).alias("last_status"),
        ]
        return _write_updates(
            _get_distinct_calls(responses).groupBy("agent_id", slot).agg(*agg_exprs),
            self.slots,
        )

    def result(self) -> DataFrame:
        agent_window = Window.partitionBy("agent_id").orderBy("slot")
        idle_micros = unix_micros("started_at") - unix_micros(
            lag("ended_at").over(agent_window)
        )
        slots = self.slots.read().withColumn("after_pause", idle_micros > self.gap)
        sessionized = slots.withColumn(
            "session", count_if("after_pause").over(agent_window)
        )
        sessions = sessionized.groupBy("agent_id", "session").agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("call_count").alias("call_count"),
            F.sum("failure_count").alias("failure_count"),
            max_by("last_status", "slot").alias("last_status"),
        )
        return sessions.drop("session")


class EditLookupLag(StreamJob):
    """Tracks, for each upserted name, the agent's first call within ``max_lag`` microseconds after the edit.

    A stream-stream join would pair every edit of a hot agent with all its calls, and needs a watermark to emit
    unmatched edits. Instead, both streams are appended to a narrow event log. Each micro-batch reads only the
    affected day partitions and runs an as-of join restricted to its own agents and periods.
    """

    inputs = ("agent_edits", "responses")
    EVENT_SCHEMA = "agent_id bigint, instant bigint, edit_id bigint, response_id bigint, period bigint"
    SCHEMA = "edit_id bigint, agent_id bigint, response_id bigint, lag_micros bigint"

    def __init__(self, spark: SparkSession, folder: str, max_lag: int = MAX_LAG):
        super().__init__(spark, folder)
        self.max_lag = max_lag
        self.events = DailyLog(spark, f"{folder}/events", self.EVENT_SCHEMA)
        self.lags = _open_upsert_table(
            spark, f"{folder}/lags", self.SCHEMA, ["edit_id"]
        )

    def writer(self, edits: DataFrame, responses: DataFrame) -> DataStreamWriter:
        upserts = edits.filter("change_kind = 'upsert'")
        edit_events = upserts.selectExpr(
            "agent_id", "unix_micros(edited_at) AS instant", "edit_id"
        )
        call_events = responses.selectExpr(
            "agent_id", "unix_micros(fetched_at) AS instant", "response_id"
        )
        return edit_events.unionByName(
            call_events, allowMissingColumns=True
        ).writeStream.foreachBatch(self._update)

    def result(self) -> DataFrame:
        return self.lags.read().drop("batch_id")

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        period_keys = ["agent_id", "period"]
        events = materialize(
            self._by_period(batch_df).withColumn(
                "day", to_epoch_day(timestamp_micros("period"))
            )
        )
        # A retried batch may log events twice. The duplicates are removed below.
        self.events.append(events)
        history = self.events.read(days_of=events)
        affected = join_skewed(
            history, events.select(*period_keys).distinct(), period_keys, "left_semi"
        ).distinct()

        lookahead_window = Window.partitionBy(*period_keys).orderBy(desc("instant"))
        call = when(isnotnull("response_id"), struct("instant", "response_id"))
        edits = affected.withColumn(
            "next_call", F.min(call).over(lookahead_window)
        ).filter("edit_id IS NOT NULL")
        within_max_lag = f"next_call.instant - instant <= {self.max_lag}"
        lags = edits.selectExpr(
            "edit_id",
            "agent_id",
            f"IF({within_max_lag}, next_call.response_id, NULL) AS response_id",
            f"IF({within_max_lag}, next_call.instant - instant, NULL) AS lag_micros",
        )
        _merge_batch(self.lags, lags, batch_id)

    def _by_period(self, events: DataFrame) -> DataFrame:
        """Assign each event to its ``period``. Calls also go to the previous period, whose edits they may match."""
        start = utc.floor_to(col("instant"), self.max_lag)
        periods = when(isnull("edit_id"), array(start, start - self.max_lag)).otherwise(
            array(start)
        )
        return events.withColumn("period", explode(periods))


@job
def stream_lookup_health(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count successful, empty and failed lookups per hour as responses arrive."""
    return LookupHealth.from_tables(spark, data_dir, output_dir).backfill(data_dir)


@job
def stream_retry_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group each agent's calls into retry sessions, to count attempts per lookup and find abandoned lookups."""
    return RetrySessions.from_tables(spark, data_dir, output_dir).backfill(data_dir)


@job
def stream_edit_lookup_lag(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Measure the lag from each name edit to its next lookup, and find edits with no lookup within an hour."""
    return EditLookupLag.from_tables(spark, data_dir, output_dir).backfill(data_dir)


def _get_distinct_calls(responses: DataFrame) -> DataFrame:
    statuses = replies.parse_responses(responses).select(
        "agent_id", *replies.RESPONSE_ORDER, "status"
    )
    return deduplicate_stream(statuses, "response_id")


def _open_upsert_table(
    spark: SparkSession, path: str, schema: str, key: list[str]
) -> KeyedTable:
    """Open a keyed table versioned by ``batch_id``, so that the latest batch's row is returned for each key."""
    return KeyedTable(
        spark, path, f"{schema}, batch_id bigint", key, version=["batch_id"]
    )


def _merge_batch(table: KeyedTable, rows: DataFrame, batch_id: int) -> None:
    table.merge(rows.withColumn("batch_id", lit(batch_id).cast("bigint")))


def _write_updates(aggregates: DataFrame, table: KeyedTable) -> DataStreamWriter:
    return aggregates.writeStream.outputMode("update").foreachBatch(
        partial(_merge_batch, table)
    )
