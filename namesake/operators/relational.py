"""Skew-tolerant joins, rankings and row numbering."""

from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    desc,
    expr,
    inline,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from namesake.functions.text import ColumnOrName
from namesake.workspace import materialize


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like ``withColumns``, but evaluate each expensive expression only once per row.

    Catalyst inlines a projected expression into every filter that references it, but never a generator's output.
    """
    replaced_columns = ", ".join(name for name in rows.columns if name in columns)
    passthrough_columns = expr(
        f"* EXCEPT ({replaced_columns})" if replaced_columns else "*"
    )
    return rows.select(
        passthrough_columns, inline(array(struct(*columns.values()))).alias(*columns)
    )


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
    rank_column: str = "rank",
) -> DataFrame:
    """Return the first ``limit`` rows for each key, ranked from 1.

    Spark applies the limit in each task before the shuffle, so no single task receives all rows of a hot key.
    """
    ranked = rows.withColumn(
        rank_column, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.where(f"{rank_column} <= {limit}")


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, ordered by ``version_columns``. Nulls are treated as oldest."""
    return top_n_per_key(
        rows, keys, [desc(name) for name in version_columns], 1, "_age"
    ).drop("_age")


def join_skewed(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution can always split hot keys across tasks.

    Spark only splits a skewed join if both sides read directly from a shuffle and no later step relies on its
    partitioning. Neither holds next to an aggregation on the same key. Joining on an expression equivalent to the
    key forces a dedicated shuffle. This costs an extra shuffle and prevents filters on the key from being pushed to
    the other side, so use a plain join unless the key can be skewed and such an aggregation is adjacent.
    """
    key_aliases = {key: f"_other_{key}" for key in keys}
    conditions = (
        f"greatest({key}, {key}) = greatest({alias}, {alias})"
        for key, alias in key_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(key_aliases), expr(" AND ".join(conditions)), how
    ).drop(*key_aliases.values())


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Join each group's aggregates back to its rows. Unlike a window, this needn't process a group in one task."""
    return join_skewed(rows, rows.groupBy(*keys).agg(*aggregates), keys)


def apply_to_distinct_values(
    rows: DataFrame, column: str, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to the distinct values of one column, and join its result back to all rows."""
    return join_skewed(rows, transform(rows.select(column).distinct()), [column])


def get_parallelism(spark: SparkSession) -> int:
    """Return the larger of the default parallelism and the configured number of shuffle partitions."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions", "1")),
    )


def repartition_for_compute(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all cores before work that is far more expensive than the input size in bytes suggests."""
    return rows.repartition(get_parallelism(rows.sparkSession), *keys)


def with_row_number(
    rows: DataFrame, order_by: Sequence[ColumnOrName], output_column: str
) -> DataFrame:
    """Add a global row number from 1 in a total order, by numbering each range partition and adding its offset."""
    partitioned = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed = materialize(
        partitioned.withColumns(
            {
                "_range": spark_partition_id(),
                output_column: monotonically_increasing_id(),
            }
        )
    )
    offsets, preceding_rows = [], 0
    # There is one row per partition, which bounds both the collect and the broadcast.
    for partition_id, min_id, row_count in sorted(
        indexed.groupBy("_range").agg(F.min(output_column), count("*")).collect()
    ):
        offsets.append((partition_id, preceding_rows + 1 - min_id))
        preceding_rows += row_count
    offsets_df = broadcast(
        create_local_dataframe(rows.sparkSession, offsets, "_range int, _shift bigint")
    )
    return (
        indexed.join(offsets_df, "_range")
        .withColumn(output_column, col(output_column) + col("_shift"))
        .drop("_range", "_shift")
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows. Using Arrow yields a local relation that needs no worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
