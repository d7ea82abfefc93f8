"""Shared storage for checkpoints and intermediate results, so that they survive executor loss."""

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
CHECKPOINT_INTERVAL = 5


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode rather than on a cluster."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without, and gets a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or checkpoint_dir
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="namesake-")
    if not checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_run_label() -> str:
    """Generate a unique folder name that sorts by start time."""
    return f"{datetime.now(timezone.utc):%Y-%m-%d_%H%M%S}_{uuid.uuid4().hex[:8]}"


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a new path under the shared folder."""
    return (
        output_dir.rstrip("/")
        if output_dir
        else f"{get_shared_folder(spark)}/runs/{new_run_label()}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder, truncating the lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_pass(rows: DataFrame, pass_number: int) -> DataFrame:
    """Materialise the result of one loop iteration. ``pass_number`` is 1-based.

    A checkpoint inherits Spark's size estimate, which every join multiplies, so after about twenty iterations
    arithmetic on the estimate dominates query planning. Writing to Parquet every ``CHECKPOINT_INTERVAL``
    iterations resets the estimate to the actual size.
    """
    if pass_number % CHECKPOINT_INTERVAL:
        return materialize(rows)
    path = f"{get_shared_folder(rows.sparkSession)}/passes/{new_run_label()}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
