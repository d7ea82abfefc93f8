"""Tables in a relational database, read and written by the executors over JDBC."""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameReader, SparkSession

# Wider than any text column in a keyed table, so oversized values are rejected rather than truncated to fit.
STAGED_TEXT_LENGTH = 4000


@dataclass(frozen=True)
class DatabaseTable:
    """A table accessed through a JDBC ``url``.

    ``options`` are passed to Spark's JDBC source, e.g. ``user`` and ``password``. Reads are range-partitioned
    on the integer column ``split_by``, and ``connections`` caps the parallelism of both reads and writes.
    """

    spark: SparkSession
    url: str
    table: str
    split_by: str
    connections: int = 8
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def key_range(self) -> DataFrame:
        """Return one row with the ``lowest`` and ``highest`` value of ``split_by``, computed in the database."""
        key = self.quoted(self.split_by)
        return self._reader(
            f"(SELECT MIN({key}) AS lowest, MAX({key}) AS highest FROM {self.table}) key_range"
        ).load()

    def read(self) -> DataFrame:
        """Read all rows. The first and last partitions are unbounded, so no rows are lost if the key range changes."""
        lower_bound, upper_bound = self.key_range().first()
        partition_options = {
            "partitionColumn": self.split_by,
            "lowerBound": lower_bound,
            "upperBound": upper_bound,
        }
        return (
            self._reader(self.table)
            .options(**({} if lower_bound is None else partition_options))
            .load()
        )

    def append(self, df: DataFrame) -> None:
        """Append rows, creating the table with Spark's column types if needed. Task retries may write duplicates."""
        df.write.format("jdbc").options(**self._all_options(self.table)).mode(
            "append"
        ).save()

    def exists(self) -> bool:
        with self._transaction() as connection:
            return self._jdbc().JdbcUtils.tableExists(connection, self._jvm_options())

    def execute(self, *statements: str) -> None:
        """Execute the statements atomically in a single transaction."""
        with self._transaction() as connection:
            for statement in statements:
                connection.createStatement().executeUpdate(statement)

    def quoted(self, column: str) -> str:
        return self._dialect().quoteIdentifier(column)

    @contextmanager
    def _transaction(self) -> Iterator[JavaObject]:
        connection = (
            self._dialect().createConnectionFactory(self._jvm_options()).apply(-1)
        )
        connection.setAutoCommit(False)
        try:
            yield connection
            connection.commit()
        finally:
            connection.rollback()
            connection.close()

    def _all_options(self, relation: str) -> dict[str, str]:
        defaults = {
            "fetchsize": "10000",
            "batchsize": "10000",
            "numPartitions": str(self.connections),
        }
        return {**defaults, **self.options, "url": self.url, "dbtable": relation}

    def _reader(self, relation: str) -> DataFrameReader:
        return self.spark.read.format("jdbc").options(**self._all_options(relation))

    def _dialect(self) -> JavaObject:
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)

    def _jdbc(self) -> JavaObject:
        return self.spark._jvm.org.apache.spark.sql.execution.datasources.jdbc

    def _jvm_options(self) -> JavaObject:
        return self._jdbc().JdbcOptionsInWrite(
            self.spark._jvm.PythonUtils.toScalaMap(self._all_options(self.table))
        )


@dataclass(frozen=True)
class KeyedDatabaseTable:
    """A table with a primary ``key``, created from the SQL types in ``columns`` if it doesn't exist.

    Executors write each load to a staging table. A single transaction then inserts the distinct rows into the
    target, so task retries can't create duplicates and readers never see a partial load.
    """

    location: DatabaseTable
    columns: Mapping[str, str]
    key: Sequence[str]

    def read(self) -> DataFrame:
        self._create_if_missing()
        return self.location.read()

    def append(self, df: DataFrame) -> None:
        """Insert the rows whose key is not already in the table."""
        self._load(df)

    def replace(self, df: DataFrame) -> None:
        self._load(df, f"DELETE FROM {self.location.table}")

    def _create_if_missing(self) -> None:
        if self.location.exists():
            return
        quote = self.location.quoted
        clauses = [
            f"{quote(name)} {dtype}{' NOT NULL' * (name in self.key)}"
            for name, dtype in self.columns.items()
        ]
        clauses.append(f"PRIMARY KEY ({', '.join(map(quote, self.key))})")
        self.location.execute(
            f"CREATE TABLE {self.location.table} ({', '.join(clauses)}) {self._table_options()}"
        )

    def _load(self, df: DataFrame, *pre_statements: str) -> None:
        self._create_if_missing()
        target = self.location
        quote = self.location.quoted
        options = {**target.options, "createTableOptions": self._table_options()}
        staging = replace(
            target, table=f"{target.table}_load_{uuid.uuid4().hex[:8]}", options=options
        )
        # Most databases can't compare Spark's unbounded text columns. MySQL can, and doesn't support this cast.
        text_template = (
            "{0}"
            if self._is_mysql()
            else f"CAST({{0}} AS VARCHAR({STAGED_TEXT_LENGTH})) AS {{0}}"
        )
        select_exprs = [
            text_template.format(quote(name)) if "CHAR" in dtype else quote(name)
            for name, dtype in self.columns.items()
        ]
        key_condition = " AND ".join(
            f"present.{name} = staged.{name}" for name in map(quote, self.key)
        )
        insert_sql = (
            f"INSERT INTO {target.table} ({', '.join(map(quote, self.columns))})"
            f" SELECT * FROM (SELECT DISTINCT {', '.join(select_exprs)} FROM {staging.table}) staged"
            f" WHERE NOT EXISTS (SELECT 1 FROM {target.table} present WHERE {key_condition})"
        )
        try:
            staging.append(df.select(*self.columns))
            target.execute(*pre_statements, insert_sql)
        finally:
            if staging.exists():
                staging.execute(f"DROP TABLE {staging.table}")

    def _is_mysql(self) -> bool:
        return self.location.url.startswith(("jdbc:mysql", "jdbc:mariadb"))

    def _table_options(self) -> str:
        """Default to a binary collation on MySQL, which otherwise ignores case and accents when comparing keys."""
        default_options = (
            "CHARACTER SET utf8mb4 COLLATE utf8mb4_bin" if self._is_mysql() else ""
        )
        return self.location.options.get("createTableOptions", default_options)
