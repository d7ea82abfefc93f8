"""File formats that the jobs read and write."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source format and the options needed to round-trip data through it."""

    name: str
    options: Mapping[str, str]

    def append(
        self, df: DataFrame, path: str, partition_by: Sequence[str] = ()
    ) -> None:
        """Append files to ``path``, writing a ``_SUCCESS`` marker once all of them are committed."""
        marker_option = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
        df.write.save(
            path,
            self.name,
            "append",
            list(partition_by) or None,
            **self.options,
            **marker_option
        )

    def reader(self, spark: SparkSession, schema: StructType | str) -> DataFrameReader:
        return spark.read.format(self.name).options(**self.options).schema(schema)


PARQUET = FileFormat("parquet", {})

# RFC 4180 files with a header. Spark's defaults would trim values and escape quotes with a backslash.
CSV = FileFormat(
    "csv",
    {
        "header": "true",
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "multiLine": "true",
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
)
