"""Storage layouts that make a micro-batch's cost scale with its own size, not with static tables or history."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import unix_date

from namesake.functions import utc
from namesake.operators.relational import (
    create_local_dataframe,
    repartition_for_compute,
    get_parallelism,
)
from namesake.sources import filesystem
from namesake.sources.formats import PARQUET
from namesake.workspace import new_run_label


def write_bucketed(df: DataFrame, folder: str, keys: Sequence[str]) -> DataFrame:
    """Write ``df`` in sorted buckets to a new path under ``folder``, so that joins on ``keys`` needn't shuffle it."""
    spark = df.sparkSession
    table_name = f"namesake_{uuid.uuid4().hex}"
    writer = (
        repartition_for_compute(df, *keys)
        .write.bucketBy(get_parallelism(spark), *keys)
        .sortBy(*keys)
    )
    writer.saveAsTable(
        table_name,
        "parquet",
        path=filesystem.qualify_path(spark, f"{folder}/{new_run_label()}"),
    )
    bucketed_df = spark.table(table_name)
    # The table is external, so this drops only the catalog entry. The DataFrame retains the bucketing metadata.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def to_epoch_day(timestamp: Column | str) -> Column:
    """Convert a timestamp to the number of UTC days since the Unix epoch."""
    return unix_date(utc.utc_date(timestamp))


@dataclass(frozen=True)
class DailyLog:
    """An append-only Parquet log partitioned by ``day``, so that a micro-batch reads only the partitions it needs."""

    spark: SparkSession
    path: str
    schema: str

    def append(self, df: DataFrame) -> None:
        """Append ``df``, which must include a ``day`` column, rebalancing it to avoid small files."""
        PARQUET.append(df.hint("rebalance", "day"), self.path, ["day"])

    def read(self, days_of: DataFrame | None = None) -> DataFrame:
        """Read all partitions, or only the days in ``days_of``. Distinct days are few enough to collect safely."""
        partitions = {
            name
            for name in filesystem.list_folder(self.spark, self.path)
            if name.startswith("day=")
        }
        if days_of is not None:
            partitions &= {
                f"day={day}" for (day,) in days_of.select("day").distinct().collect()
            }
        if not partitions:
            return create_local_dataframe(self.spark, [], self.schema)
        return PARQUET.reader(self.spark, self.schema).load(
            [f"{self.path}/{name}" for name in sorted(partitions)]
        )
