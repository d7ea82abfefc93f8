"""Folder-based tables with atomic writes, so that an interrupted job can resume safely.

Each write goes to a new numbered folder and is committed only once Spark writes its ``_SUCCESS`` marker. Files
are never overwritten or deleted, so a failed write can't corrupt the table and a replacement can be computed
from the table itself. Concurrent writers are not supported.
"""

import re
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from namesake.operators.relational import latest_per_key, create_local_dataframe
from namesake.sources import filesystem
from namesake.sources.formats import PARQUET, FileFormat

LABEL_PATTERN = r"[\w-]*"
WRITE_FOLDER_PATTERN = re.compile(
    rf"write=(?P<number>\d+)\.(?P<kind>batch|snapshot)\.(?P<label>{LABEL_PATTERN})\.\w+"
)


class CommittedWrite(NamedTuple):
    """A committed write. A ``snapshot`` supersedes all earlier writes, and a ``batch`` appends to them."""

    number: int
    kind: str
    label: str
    path: str


class StoredTable:
    """A table that supports atomic replacement and idempotent appends of labelled batches."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        file_format: FileFormat = PARQUET,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names
        self.file_format = file_format
        self.partition_by = partition_by

    def exists(self) -> bool:
        """Return whether any write has been committed, even an empty one."""
        return bool(self._live_writes())

    def labels(self) -> set[str]:
        """Return the labels of the writes that make up the table."""
        return {write.label for write in self._live_writes()}

    def read(self) -> DataFrame:
        """Read the current version of the table, isolated from later writes. An unwritten table is empty."""
        return self._read(self._live_writes())

    def append(self, df: DataFrame, label: str = "") -> None:
        """Append rows, unless the table already contains a write with this non-empty label."""
        live_writes = self._live_writes()
        if not label or label not in {write.label for write in live_writes}:
            self._write(df, "batch", label, live_writes)

    def replace(self, df: DataFrame, label: str = "") -> None:
        """Atomically replace the table's contents with ``df``."""
        self._write(df, "snapshot", label, self._live_writes())

    def obsolete_folders(self) -> list[str]:
        """Return the superseded and uncommitted folders, which are safe to delete while no job uses the table."""
        live_writes = self._live_writes()
        return [
            write.path for write in self._started_writes() if write not in live_writes
        ]

    def _started_writes(self) -> list[CommittedWrite]:
        matches = (
            WRITE_FOLDER_PATTERN.fullmatch(name)
            for name in filesystem.list_folder(self.spark, self.path)
        )
        return sorted(
            CommittedWrite(
                int(m["number"]), m["kind"], m["label"], f"{self.path}/{m[0]}"
            )
            for m in matches
            if m
        )

    def _live_writes(self) -> list[CommittedWrite]:
        """Return the latest committed snapshot and the committed batches after it, oldest first."""
        live_writes = []
        for write in reversed(self._started_writes()):
            if filesystem.exists(self.spark, f"{write.path}/_SUCCESS"):
                live_writes.append(write)
                if write.kind == "snapshot":
                    break
        return live_writes[::-1]

    def _write(
        self, df: DataFrame, kind: str, label: str, live_writes: list[CommittedWrite]
    ) -> None:
        if not re.fullmatch(LABEL_PATTERN, label):
            raise ValueError(
                f"a label may hold only letters, digits, '_' and '-': {label!r}"
            )
        write_number = live_writes[-1].number + 1 if live_writes else 0
        folder = f"{self.path}/write={write_number:06d}.{kind}.{label}.{uuid.uuid4().hex[:8]}"
        self.file_format.append(df.select(*self.columns), folder, self.partition_by)

    def _read(self, writes: list[CommittedWrite]) -> DataFrame:
        if not writes:
            return create_local_dataframe(self.spark, [], self.schema)
        reader = self.file_format.reader(self.spark, self.schema).option(
            "basePath", self.path
        )
        return reader.load([write.path for write in writes]).select(*self.columns)


class KeyedTable(StoredTable):
    """A merge-on-read table that returns the row with the highest ``version`` for each ``key``.

    A merge writes only the changed rows, so its cost is independent of table size, and late or duplicate rows
    are safe. Versions are resolved on read, and compacted into a snapshot every ``compact_after`` merges.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        version: Sequence[str],
        compact_after: int = 32,
    ):
        super().__init__(spark, path, schema)
        self.key = list(key)
        self.version = version
        self.compact_after = compact_after

    def merge(self, changes: DataFrame, label: str = "") -> None:
        """Upsert rows. Versions may arrive in any order."""
        self.append(changes, label)
        if len(self._live_writes()) > self.compact_after:
            self.replace(self.read(), label)

    def read(self) -> DataFrame:
        live_writes = self._live_writes()
        batches = [write for write in live_writes if write.kind == "batch"]
        if not batches:
            return self._read(live_writes)
        changes = self._read(batches)
        if batches == live_writes:
            return latest_per_key(changes, self.key, self.version)
        snapshot = self._read(live_writes[:1])
        changed_keys = changes.select(*self.key).distinct()
        row_versions = snapshot.join(changed_keys, self.key, "left_semi").unionByName(
            changes
        )
        unchanged = snapshot.join(changed_keys, self.key, "left_anti")
        return unchanged.unionByName(
            latest_per_key(row_versions, self.key, self.version)
        ).select(*self.columns)
