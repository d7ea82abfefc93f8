"""Resolve a crawl's "not modified" revisit records into full responses.

A crawler stores no payload for an HTTP 304. The payload is taken from the latest earlier full response for the same
canonical URL, provided that the validators match. That response's headers are then updated as a cache would (RFC 9111,
3.2 and 4.3.4). The as-of join excludes payloads, which are shuffled only once, to be joined to its result.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    coalesce,
    col,
    concat,
    get,
    isnotnull,
    isnull,
    last,
    lit,
    lower,
    md5,
    spark_partition_id,
    split,
    struct,
    to_json,
    unhex,
    unix_micros,
    when,
    xxhash64,
)

from namesake.llm.frames import bind_once
from namesake.llm.urls import canonical_url
from namesake.operators.relational import join_skewed
from namesake.workspace import materialize

# Connection-specific headers, and headers that describe the stored payload. A revisit can't update either.
HOP_BY_HOP_HEADERS = (
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)
CONTENT_HEADERS = (
    "content-digest",
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
)


def resolve_revisits(records: DataFrame, revisits_per_task: int = 1000) -> DataFrame:
    """Return one row per not-modified revisit in the parsed WARC ``records``, with its ``outcome``.

    A revisit has status 304 or the profile ``server-not-modified``. A full response has status 200 or 203
    and is not truncated. Records with an ``error`` are ignored. The outcomes are:

    * ``resolved``: ``status``, ``headers`` and ``payload`` are those of the refreshed response.
    * ``no_earlier_response``: no full response is strictly earlier, or the revisit's URL or timestamp is null.
    * ``etag_mismatch`` or ``last_modified_mismatch``: the latest response is another version. Older ones aren't tried.

    Validation uses the revisit's ETag if present, otherwise its Last-Modified. With neither, the latest response is
    accepted. Timestamp ties between responses go to the highest ``record_id``. Duplicate records count once.
    """
    is_full = (
        (col("record_type") == "response")
        & col("status").isin(200, 203)
        & isnull("truncated")
    )
    is_revisit = col("record_type").isin("response", "revisit") & (
        (col("status") == 304) | col("profile").endswith("/server-not-modified")
    )
    # Key each record by a content hash, since ids may be missing or duplicated.
    record_json = to_json(
        struct(
            "record_id",
            "url",
            unix_micros("fetched_at"),
            xxhash64("headers", "payload"),
        )
    )
    valid_df = records.filter(isnull("error")).select(
        unhex(md5(record_json)).alias("key"),
        when(is_full, True).when(is_revisit, False).alias("is_full"),
        *("record_id", "url", "fetched_at", "status", "headers", "payload"),
    )
    visits_df = (
        valid_df.filter(isnotnull("is_full")).drop("payload").dropDuplicates(["key"])
    )
    joined_df = _with_latest_response(
        materialize(visits_df.withColumn("canonical_url", canonical_url(col("url"))))
    )

    classified_df = joined_df.withColumn(
        "outcome", _revisit_outcome(col("headers"), col("original"))
    )
    is_resolved = col("outcome") == "resolved"
    revisits_df = classified_df.select(
        *("record_id", "url", "canonical_url", "fetched_at", "outcome"),
        col("original.record_id").alias("original_record_id"),
        col("original.fetched_at").alias("original_fetched_at"),
        when(is_resolved, col("original.status")).alias("status"),
        when(is_resolved, merge_headers(col("original.headers"), col("headers"))).alias(
            "headers"
        ),
        # Unresolved revisits join on their own key, which matches no payload, to avoid skew on a null join key.
        when(is_resolved, col("original.key")).otherwise(col("key")).alias("key"),
    )
    payloads_df = (
        valid_df.filter("is_full").select("key", "payload").dropDuplicates(["key"])
    )
    return _with_payload(materialize(revisits_df), payloads_df, revisits_per_task).drop(
        "key"
    )


def merge_headers(stored_headers: Column, new_headers: Column) -> Column:
    """Upsert the permitted new headers into the stored ones, replacing all stored headers with the same name."""
    new_headers = coalesce(new_headers, array())
    connection_options = split(
        lower(array_join(_header_values(new_headers, "connection"), ",")), r"\s*,\s*"
    )
    excluded_names = concat(
        lit([*HOP_BY_HOP_HEADERS, *CONTENT_HEADERS]), connection_options
    )

    def apply_updates(updates: Column) -> Column:
        return concat(
            F.filter(
                stored_headers,
                lambda header: ~array_contains(updates["name"], header["name"]),
            ),
            updates,
        )

    return bind_once(
        bind_once(
            excluded_names,
            lambda names: F.filter(
                new_headers, lambda h: ~array_contains(names, h["name"])
            ),
        ),
        apply_updates,
    )


def _with_latest_response(visits_df: DataFrame) -> DataFrame:
    """As-of join each revisit to its ``original``, the latest earlier full response with the same canonical URL.

    Visits are range-partitioned by URL and time, so that a hot URL is spread across many tasks. Each partition
    then needs only one row from outside: the latest response for its first URL in the preceding partitions.
    """
    sort_columns = ["fetched_at", "is_full", "record_id", "key"]
    partitioned_df = visits_df.repartitionByRange(
        "canonical_url", *sort_columns
    ).withColumn("range", spark_partition_id())
    is_candidate = col("is_full") & isnotnull("fetched_at") & isnotnull("canonical_url")
    partitioned_df = materialize(partitioned_df).withColumn(
        "response", when(is_candidate, struct(*sort_columns, "status", "headers"))
    )

    partition_keys = ["canonical_url", "range"]
    latest_per_range_df = partitioned_df.groupBy(*partition_keys).agg(
        F.max("response").alias("last")
    )
    prior_ranges_window = (
        Window.partitionBy("canonical_url")
        .orderBy("range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover_df = latest_per_range_df.select(
        *partition_keys, last("last", True).over(prior_ranges_window).alias("response")
    ).dropna()
    # Carry-over rows have a null ``fetched_at``, so they sort first.
    timeline_df = partitioned_df.unionByName(carryover_df, allowMissingColumns=True)
    running_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*sort_columns)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        timeline_df.withColumn("original", last("response", True).over(running_window))
        .filter("NOT is_full")
        .drop("response")
    )


def _with_payload(
    revisits_df: DataFrame, payloads_df: DataFrame, revisits_per_task: int
) -> DataFrame:
    """Join revisits to deduplicated payloads, reusing the payloads' partitioning. Hot keys use a skew join instead."""
    hot_keys_df = materialize(
        revisits_df.groupBy("key")
        .count()
        .filter(col("count") > revisits_per_task)
        .select("key")
    )
    if hot_keys_df.isEmpty():
        return revisits_df.join(payloads_df, "key", "left")
    non_skewed_df = join_skewed(revisits_df, hot_keys_df, ["key"], "left_anti").join(
        payloads_df, "key", "left"
    )
    return non_skewed_df.unionByName(
        join_skewed(
            revisits_df, payloads_df.join(hot_keys_df, "key", "left_semi"), ["key"]
        )
    )


def _revisit_outcome(headers: Column, original: Column) -> Column:
    etag, stored_etag = (
        get(_header_values(side, "etag"), 0) for side in (headers, original["headers"])
    )
    last_modified, stored_last_modified = (
        get(_header_values(side, "last-modified"), 0)
        for side in (headers, original["headers"])
    )
    # A strong ETag guarantees identical bytes, so it only matches a strong stored ETag. A weak ETag matches either.
    etag_matches = etag.eqNullSafe(stored_etag) | etag.eqNullSafe(
        concat(lit("W/"), stored_etag)
    )
    return (
        when(original.isNull(), "no_earlier_response")
        .when(
            etag.isNotNull(), when(etag_matches, "resolved").otherwise("etag_mismatch")
        )
        .when(
            last_modified.isNull() | last_modified.eqNullSafe(stored_last_modified),
            "resolved",
        )
        .otherwise("last_modified_mismatch")
    )


def _header_values(headers: Column, name: str) -> Column:
    return F.filter(headers, lambda header: header["name"] == name)["value"]
