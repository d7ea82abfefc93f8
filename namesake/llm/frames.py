"""Column and DataFrame helpers that keep an operator's temporary columns from colliding with the caller's."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, lit, struct, transform, xxhash64

from namesake.sources.filesystem import temporary_folder
from namesake.workspace import get_shared_folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_FULL_RETRY_CONF = (
    "spark.sql.shuffle.orderIndependentChecksum.enableFullRetryOnMismatch"
)


def frees_shuffles(operator: Callable) -> Callable:
    """Decorate ``operator`` so Spark deletes each query's shuffle files on completion, not at garbage collection."""
    return _with_conf_enabled(_SHUFFLE_CLEANUP_CONF, operator)


def checks_retries(operator: Callable) -> Callable:
    """Decorate ``operator`` so Spark reruns all consumers of a shuffle if a retried task produces different output.

    This guards against nondeterministic values such as row numbers.
    """
    return _with_conf_enabled(_FULL_RETRY_CONF, operator)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like ``materialize`` whose tables are deleted when the context exits."""
    with temporary_folder(spark, get_shared_folder(spark)) as folder:
        paths = (f"{folder}/{index}" for index in count())

        def materialize_temporary(df: DataFrame) -> DataFrame:
            df.write.parquet(path := next(paths))
            return spark.read.schema(df.schema).parquet(path)

        yield materialize_temporary


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column), lit(""))


def document_key() -> Column:
    """Return a key that identifies documents even with null or duplicate ids. Exact duplicate rows share a key."""
    return struct(
        col("doc_id").alias("doc_id"), xxhash64(text_or_empty()).alias("text_hash")
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` references it for every array element."""
    return transform(array(value), lambda x: func(x))[0]


def unique_column_name(df: DataFrame) -> str:
    """Return a column name that cannot collide, because it is longer than every column name in ``df``."""
    return "working".ljust(1 + max(map(len, df.columns)), "_")


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns of the same name."""
    temp_name = unique_column_name(df)
    return _flatten_struct(df.withColumn(temp_name, struct_col), temp_name)


def join_document_results(documents: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``results``, which has at most one row per ``document`` key. Unmatched documents get nulls."""
    temp_name = unique_column_name(documents)
    result_structs = results.select(struct("*").alias(temp_name))
    joined = documents.join(
        result_structs, document_key() == col(temp_name)["document"], "left"
    )
    return _flatten_struct(
        joined.withColumn(temp_name, col(temp_name).dropFields("document")), temp_name
    )


def _flatten_struct(df: DataFrame, column: str) -> DataFrame:
    return df.withColumns(
        {field: col(column)[field] for field in df.schema[column].dataType.names}
    ).drop(column)


def _with_conf_enabled(conf_key: str, operator: Callable) -> Callable:
    @wraps(operator)
    def wrapper(documents: DataFrame, *args, **kwargs):
        conf = documents.sparkSession.conf
        previous_value = conf.get(conf_key)
        conf.set(conf_key, "true")
        try:
            return operator(documents, *args, **kwargs)
        finally:
            conf.set(conf_key, previous_value)

    return wrapper
