"""Shared streaming infrastructure: file sources, query startup, checkpointing and backfills."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import floor, rand
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from namesake.operators.relational import get_parallelism
from namesake.sources import filesystem
from namesake.sources.tables import SCHEMAS, read_table
from namesake.workspace import is_local, new_run_label, resolve_output_folder

# Input bytes per parallel task in a micro-batch. Limits the batch size when processing a backlog.
BATCH_BYTES_PER_TASK = 128 * 1024**2

# Defaults that the session config can override. State is never evicted, so keep it on disk rather than on the heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_inbox(spark: SparkSession, inbox: str, table: str) -> DataFrame:
    """Stream the Parquet files in ``inbox`` and its subfolders, using the declared schema of ``table``."""
    options = {
        "recursiveFileLookup": "true",
        "maxBytesPerTrigger": str(BATCH_BYTES_PER_TASK * get_parallelism(spark)),
        # By default Spark skips files more than a week older than the newest file it has seen.
        "maxFileAge": "36500d",
    }
    return spark.readStream.schema(SCHEMAS[table]).options(**options).parquet(inbox)


class StreamJob(ABC):
    """A streaming job that stores its outputs and checkpoint in ``folder``, and resumes from there on restart."""

    # Names of the streaming input tables, in the order that ``start`` expects them.
    inputs: tuple[str, ...]

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @classmethod
    def from_tables(
        cls, spark: SparkSession, data_dir: str, output_dir: str | None = None
    ) -> "StreamJob":
        """Create the job, loading any static inputs from the tables in ``data_dir``."""
        return cls(
            spark,
            resolve_output_folder(spark, output_dir),
            **cls.fixed_inputs(spark, data_dir),
        )

    @staticmethod
    def fixed_inputs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
        """Return the constructor's static DataFrames. The job stores them because every micro-batch rereads them."""
        return {}

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Define the job's transformations and sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the output written so far."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Process the available data and stop, or keep running at trigger interval ``every``, such as ``1 minute``."""
        return self._start(self.writer(*streams), every)

    def inbox(self, table: str) -> str:
        """Return the folder that ``follow`` monitors for new files of ``table``, creating it if needed."""
        folder = f"{self.folder}/inbox/{table}"
        filesystem.make_folder(self.spark, folder)
        return folder

    def follow(self, every: str | None = None) -> None:
        """Run the job on its inbox folders and block until it terminates. See ``start`` for ``every``."""
        self.start(*self._inbox_streams(), every=every).awaitTermination()

    def backfill(self, data_dir: str, num_batches: int = 3) -> DataFrame:
        """Replay the stored input tables in batches, restarting the query for each, and return the job's result.

        The rows are copied to the job's inboxes. To read a folder in place, pass its ``read_inbox`` to ``start``.
        """
        run_label = new_run_label()
        staging_dir = f"{self.folder}/backfill/{run_label}"
        for table in self.inputs:
            df = read_table(self.spark, data_dir, table).withColumn(
                "delivery", floor(rand(0) * num_batches)
            )
            df.write.partitionBy("delivery").parquet(f"{staging_dir}/{table}")
        writer = self.writer(*self._inbox_streams())
        for batch_index in range(num_batches):
            for table in self.inputs:
                if filesystem.exists(
                    self.spark,
                    batch_dir := f"{staging_dir}/{table}/delivery={batch_index}",
                ):
                    filesystem.move(
                        self.spark,
                        batch_dir,
                        f"{self.inbox(table)}/{run_label}_{batch_index}",
                    )
            self._start(writer).awaitTermination()
        return self.result()

    def _inbox_streams(self) -> list[DataFrame]:
        return [
            read_inbox(self.spark, self.inbox(table), table) for table in self.inputs
        ]

    def _start(
        self, writer: DataStreamWriter, every: str | None = None
    ) -> StreamingQuery:
        trigger = {"processingTime": every} if every else {"availableNow": True}
        with _use_state_store_defaults(self.spark):
            return (
                writer.option("checkpointLocation", f"{self.folder}/progress")
                .trigger(**trigger)
                .start()
            )


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply state store defaults. A query copies the config on start, so they can be unset afterwards."""
    defaults = dict(STATE_STORE_SETTINGS)
    if is_local(spark):
        # Each shuffle partition has its own state store, and Spark's default of 200 is sized for a cluster.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    missing = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in missing.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in missing:
            spark.conf.unset(key)
