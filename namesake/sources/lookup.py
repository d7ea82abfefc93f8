"""Query a rate-limited search service from the executors for a DataFrame of names, logging every call."""

import math
import time
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial
from itertools import batched

import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from namesake.functions.reply_json import ResponseSchema
from namesake.operators.relational import join_skewed, latest_per_key, get_parallelism
from namesake.operators.replies import REGISTRY_REPLY_LAYOUT, parse_hits
from namesake.settings import (
    CALLS_PER_SECOND,
    HTTP_TOO_MANY_REQUESTS,
    HTTP_UNAUTHORISED,
)
from namesake.sources import filesystem
from namesake.sources.formats import PARQUET
from namesake.sources.services import Reply, Service, registry_search_url
from namesake.sources.stored import StoredTable
from namesake.workspace import materialize, resolve_output_folder

CALL_SCHEMA = (
    "searched_name string, fetched_at timestamp, body string, error_code string"
)
CALLS_PER_ARROW_BATCH = 1000


@dataclass(frozen=True)
class RateLimit:
    """A global rate limit, split evenly across tasks so that they need no coordination.

    A task that is still throttled retries after each successive delay in ``back_off_seconds``.
    Disable speculative execution, which would run tasks twice.
    """

    calls_per_second: int = CALLS_PER_SECOND
    max_tasks: int = 8
    seconds_between_saves: int = 600
    back_off_seconds: tuple[float, ...] = (1, 2, 4, 8, 16)

    def __post_init__(self) -> None:
        if min(self.calls_per_second, self.max_tasks, self.seconds_between_saves) < 1:
            raise ValueError(f"all parts of a rate limit must be at least 1: {self}")

    def divide(self, cores: int) -> tuple[int, float]:
        """Return the number of tasks and the interval in seconds between each task's calls.

        The per-task rate is rounded down to whole calls per second, so no one-second window exceeds the limit.
        """
        num_tasks = min(self.max_tasks, self.calls_per_second, cores)
        return num_tasks, 1 / (self.calls_per_second // num_tasks)


@dataclass(frozen=True)
class RemoteSearch:
    """Configuration for a remote search: the service, URL builder, rate limit and retry policy.

    With ``retry_failures``, a name is refetched if its cached response is an error or can't be parsed with
    ``layout``. After ``max_refusals`` consecutive HTTP 401 responses, the access token is assumed to have expired.
    If ``max_refusals`` is ``None``, a 401 is treated like any other failure.
    """

    service: Service
    url_for: Callable[[str], str] = registry_search_url
    rate_limit: RateLimit | None = RateLimit()
    retry_failures: bool = False
    max_refusals: int | None = 3
    layout: ResponseSchema = REGISTRY_REPLY_LAYOUT


class NameLookup:
    """Fetches each distinct ``searched_name`` once, using the call log under ``path`` as a persistent cache.

    Each combination of endpoint and hit window has its own log.
    """

    def __init__(self, spark: SparkSession, remote: RemoteSearch, path: str):
        self.spark = spark
        self.remote = remote
        self.log = StoredTable(
            spark,
            f"{path}/search_{zlib.crc32(remote.url_for('').encode()):08x}",
            CALL_SCHEMA,
        )

    def enrich(self, names: DataFrame) -> DataFrame:
        """Add ``fetched_at``, ``body`` and ``error_code`` from the log. Recomputing the result makes no API calls."""
        self.fetch(names)
        return join_skewed(names, self.replies(), ["searched_name"], "left")

    def replies(self) -> DataFrame:
        """Return the latest logged response for each name."""
        return latest_per_key(self.log.read(), ["searched_name"], ["fetched_at"])

    def fetch(self, names: DataFrame) -> None:
        """Fetch names with no cached response. Results are saved in batches to limit the work lost on interruption.

        Raise ``PermissionError`` if the access token has expired. The next run resumes with the remaining names.
        """
        pending = materialize(
            names.select("searched_name")
            .distinct()
            .join(self._settled(), "searched_name", "anti")
        )
        if not (pending_count := pending.count()):
            return
        if limit := self.remote.rate_limit:
            num_batches = math.ceil(
                pending_count / (limit.calls_per_second * limit.seconds_between_saves)
            )
            num_tasks, call_interval = limit.divide(
                self.spark.sparkContext.defaultParallelism
            )
            pauses = [
                call_interval + backoff for backoff in (0, *limit.back_off_seconds)
            ]
        else:
            num_batches = 1
            num_tasks = get_parallelism(self.spark)
            pauses = [0.0]
        refused_tasks = self.spark.sparkContext.accumulator(0)
        fetch_partition = partial(
            _fetch_partition,
            remote=self.remote,
            pauses=pauses,
            refused_tasks=refused_tasks,
        )
        for batch in (
            _split_into_batches(pending, num_batches) if num_batches > 1 else [pending]
        ):
            sorted_batch = batch.repartitionByRange(
                num_tasks, "searched_name"
            ).sortWithinPartitions("searched_name")
            self.log.append(sorted_batch.mapInArrow(fetch_partition, CALL_SCHEMA))
            if refused_tasks.value:
                raise PermissionError(
                    "the search refuses the access token; the replies so far are saved"
                )

    def _settled(self) -> DataFrame:
        responses = self.replies()
        if self.remote.retry_failures:
            return parse_hits(
                responses, "error_code IS NULL", self.remote.layout
            ).filter("hits IS NOT NULL")
        return (
            responses.filter(~col("error_code").eqNullSafe(HTTP_UNAUTHORISED))
            if self.remote.max_refusals
            else responses
        )


def read_call_logs(spark: SparkSession, path: str) -> DataFrame:
    """Read all call logs under ``path``, returning one row per API call with a generated ``response_id``."""
    calls = (
        PARQUET.reader(spark, CALL_SCHEMA)
        .option("recursiveFileLookup", "true")
        .load(path)
    )
    return calls.withColumn("response_id", xxhash64("searched_name", "fetched_at"))


def _split_into_batches(names: DataFrame, batches: int) -> Iterator[DataFrame]:
    """Hash-partition the names into batches and write them once, so each batch scans only its own partition."""
    spark = names.sparkSession
    folder = f"{resolve_output_folder(spark, None)}/pending_names"
    bucketed_names = names.withColumn(
        "batch", pmod(xxhash64("searched_name"), lit(batches))
    )
    PARQUET.append(bucketed_names.repartition("batch"), folder, ["batch"])
    for child in filesystem.list_folder(spark, folder):
        if child.startswith("batch="):
            yield PARQUET.reader(spark, names.schema).load(f"{folder}/{child}")


def _fetch_partition(
    batches: Iterator[pa.RecordBatch],
    remote: RemoteSearch,
    pauses: list[float],
    refused_tasks: Accumulator,
) -> Iterator[pa.RecordBatch]:
    str_type = pa.string()
    ts_type = pa.timestamp("us", "UTC")
    schema = pa.schema(
        {
            "searched_name": str_type,
            "fetched_at": ts_type,
            "body": str_type,
            "error_code": str_type,
        }
    )
    names = (name for batch in batches for name in batch["searched_name"].to_pylist())
    for calls in batched(
        _fetch_with_retries(names, remote, pauses, refused_tasks), CALLS_PER_ARROW_BATCH
    ):
        yield pa.record_batch(list(zip(*calls, strict=True)), schema=schema)


def _fetch_with_retries(
    names: Iterable[str],
    remote: RemoteSearch,
    pauses: list[float],
    refused_tasks: Accumulator,
) -> Iterator[tuple]:
    """Request each name after the first delay in ``pauses``, retrying on HTTP 429 with the remaining delays."""
    # Delay the first call too, so it doesn't follow the previous task's last call too closely.
    last_call_time = time.monotonic()
    auth_failures = 0
    for name in names:
        url = remote.url_for(name)
        for pause in pauses:
            if (wait_seconds := last_call_time + pause - time.monotonic()) > 0:
                time.sleep(wait_seconds)
            last_call_time = time.monotonic()
            fetched_at = datetime.now(timezone.utc)
            response = _call_service(remote.service, url)
            yield name, fetched_at, *response
            if response.error_code != HTTP_TOO_MANY_REQUESTS:
                break
        auth_failures = (
            auth_failures + 1 if response.error_code == HTTP_UNAUTHORISED else 0
        )
        if auth_failures == remote.max_refusals:
            refused_tasks.add(1)
            return


def _call_service(service: Service, url: str) -> Reply:
    """Call the service, converting any exception to an error response so that one call can't fail the job."""
    try:
        return service(url)
    except Exception:
        return Reply(None, "unknown_error")
