"""Skew handling for stateful streams, where Spark neither splits skewed tasks nor deduplicates before a shuffle."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, desc, lit
from pyspark.sql.types import BooleanType

from namesake.operators.relational import get_parallelism
from namesake.sources.published import publish
from namesake.streaming.storage import write_bucketed

# Any key outside the top 1,000 accounts for at most 0.1% of the historical rows.
MAX_HOT_KEYS = 1000


def deduplicate_stream(stream: DataFrame, id_column: str) -> DataFrame:
    """Keep the first row seen for each ID. A map-side pass stops heavily duplicated IDs from skewing the shuffle."""
    return stream.filter(
        _is_first_in_batch.asNondeterministic()(id_column)
    ).dropDuplicates([id_column])


def find_hot_keys(history: DataFrame, key: str) -> DataFrame:
    """Return the most frequent values of ``key`` in the historical data."""
    return (
        history.groupBy(key)
        .count()
        .orderBy(desc("count"), key)
        .limit(MAX_HOT_KEYS)
        .select(key)
    )


class SaltedTable:
    """A bucketed static table for salted joins, in which the rows for ``hot_keys`` are replicated once per task."""

    def __init__(self, static_df: DataFrame, hot_keys: DataFrame, folder: str):
        (self.key,) = hot_keys.columns
        salt_counts = hot_keys.limit(MAX_HOT_KEYS).withColumn(
            "salts", lit(get_parallelism(static_df.sparkSession))
        )
        self._salts = broadcast(publish(salt_counts, f"{folder}/busy_keys"))
        replicated = self._salted(
            static_df, "explode(sequence(0, coalesce(salts, 1) - 1))"
        )
        self._rows = write_bucketed(replicated, folder, [self.key, "salt"])

    def joined_to(self, stream: DataFrame, id_column: str) -> DataFrame:
        """Left-join a stream to the table. Only the stream is shuffled, and hot keys are spread across tasks."""
        salted_stream = self._salted(
            stream, f"pmod(hash({id_column}), coalesce(salts, 1))"
        )
        return salted_stream.join(self._rows, [self.key, "salt"], "left").drop("salt")

    def _salted(self, df: DataFrame, salt_expr: str) -> DataFrame:
        return df.join(self._salts, self.key, "left").selectExpr(
            *df.columns, f"{salt_expr} AS salt"
        )


@arrow_udf(BooleanType())
def _is_first_in_batch(ids: pa.Array) -> pa.Array:
    is_first = np.zeros(len(ids), bool)
    is_first[np.unique(ids.to_numpy(), return_index=True)[1]] = True
    return pa.array(is_first)
