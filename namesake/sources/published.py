"""Outputs for downstream tools. Each is a plain folder at a fixed path that contains only the latest data."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from namesake.operators.relational import create_local_dataframe
from namesake.sources import filesystem
from namesake.sources.formats import PARQUET, FileFormat
from namesake.workspace import new_run_label

HISTORY_FOLDER = "_history"


@dataclass(frozen=True)
class PublishedTable:
    """A file-backed table readable by any tool that supports its format. Concurrent writers are not supported."""

    spark: SparkSession
    path: str
    schema: str
    file_format: FileFormat = PARQUET

    def read(self) -> DataFrame:
        """Read the table, or an empty DataFrame if it doesn't exist. The result is valid until the next ``replace``."""
        if not filesystem.exists(self.spark, self.path):
            return create_local_dataframe(self.spark, [], self.schema)
        return self.file_format.reader(self.spark, self.schema).load(self.path)

    def append(self, df: DataFrame) -> None:
        self._write(df, self.path)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``. Data is staged and then swapped in, so a failed write leaves it intact.

        Nothing is deleted: the previous contents are archived in the sibling ``HISTORY_FOLDER``.
        """
        parent, separator, name = self.path.rstrip("/").rpartition("/")
        version_path = f"{parent}{separator}{HISTORY_FOLDER}/{name}/{new_run_label()}"
        self._write(df, f"{version_path}/incoming")
        if filesystem.exists(self.spark, self.path):
            filesystem.move(self.spark, self.path, f"{version_path}/replaced")
        filesystem.move(self.spark, f"{version_path}/incoming", self.path)

    def _write(self, df: DataFrame, folder: str) -> None:
        self.file_format.append(
            df.select(*StructType.fromDDL(self.schema).names), folder
        )


def publish(df: DataFrame, path: str, file_format: FileFormat = PARQUET) -> DataFrame:
    """Overwrite the published table at ``path`` with ``df``, and read it back."""
    table = PublishedTable(df.sparkSession, path, df.schema.toDDL(), file_format)
    table.replace(df)
    return table.read()
