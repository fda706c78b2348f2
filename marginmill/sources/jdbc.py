"""Parallel JDBC reads and writes for relational database tables."""

import logging
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from dataclasses import dataclass, field
from functools import cached_property

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from marginmill.errors import MissingInputError
from marginmill.schemas import ALL_SOURCES
from marginmill.session import is_local_mode

log = logging.getLogger(__name__)

DEFAULT_BATCH_SIZE = 5000
URL_CONF_KEY = "spark.marginmill.jdbc.url"

# Source string columns keep their declared length in every table; all other strings are short labels.
_DECLARED_SIZES = {
    column.name: column.size
    for source in ALL_SOURCES
    for column in source.public.fields
}
_DEFAULT_VARCHAR_SIZE = 50


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[str]:
    """Yield the URL of a temporary in-memory Derby database, for testing a load in local mode."""
    if not is_local_mode(spark):
        raise MissingInputError(
            f"set {URL_CONF_KEY} to a database that every executor can reach"
        )
    # Derby would otherwise leave a log file in the working directory.
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    connect = spark._jvm.java.sql.DriverManager.getConnection
    connect(f"{url};create=true").close()
    try:
        yield url
    finally:
        # Derby raises an exception even when the drop succeeds.
        with suppress(Py4JJavaError):
            connect(f"{url};drop=true")


def _build_partition_predicates(
    partition_column: str, split_points: Sequence[str | int]
) -> list[str]:
    """Build partition predicates so that every key matches exactly one, regardless of database collation."""
    # Split points are only a hint, so skip any that might need escaping.
    bounds = [
        repr(point)
        for point in split_points
        if str(point).replace("-", "").encode().isalnum()
    ]
    lower_conditions = [f"{partition_column} >= {bound}" for bound in bounds]
    range_conditions = [
        [*lower_conditions[:index], f"{partition_column} < {bound}"]
        for index, bound in enumerate(bounds)
    ]
    return [
        " AND ".join(conditions) or "1 = 1"
        for conditions in (*range_conditions, lower_conditions)
    ]


def _column_type(name: str, data_type: str, is_derby: bool) -> str:
    if data_type != "string":
        return data_type
    # Derby measures string length in UTF-16 code units, and one character can take two.
    return f"varchar({_DECLARED_SIZES.get(name, _DEFAULT_VARCHAR_SIZE) * (2 if is_derby else 1)})"


@dataclass(frozen=True)
class Database:
    """A database accessible to all executors. ``properties`` are passed to the JDBC driver."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    batch_size: int = DEFAULT_BATCH_SIZE
    connections: int = 8
    attempts: int = 3

    @contextmanager
    def _connection(self) -> Iterator:
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        connection = jvm.java.sql.DriverManager.getConnection(self.url, properties)
        try:
            yield connection
        finally:
            connection.close()

    @cached_property
    def _quote_mark(self) -> str:
        with self._connection() as connection:
            return connection.getMetaData().getIdentifierQuoteString()

    def _quoted(self, column: str) -> str:
        return f"{self._quote_mark}{column}{self._quote_mark}"

    def recreate(self, table: str, df: DataFrame, primary_key: str) -> None:
        """Drop and recreate the table with the schema of ``df``, NOT NULL columns and the given primary key."""
        is_derby = self.url.startswith("jdbc:derby:")
        column_defs = [
            f"{self._quoted(name)} {_column_type(name, data_type, is_derby)} NOT NULL"
            for name, data_type in df.dtypes
        ]
        with self._connection() as connection:
            metadata = connection.getMetaData()
            statement = connection.createStatement()
            stored_name = (
                table.upper() if metadata.storesUpperCaseIdentifiers() else table
            )
            if metadata.getTables(
                connection.getCatalog(), connection.getSchema(), stored_name, None
            ).next():
                statement.execute(f"DROP TABLE {table}")
            statement.execute(
                f"CREATE TABLE {table} ({', '.join(column_defs)}, PRIMARY KEY ({self._quoted(primary_key)}))"
            )

    def append(self, table: str, df: DataFrame) -> None:
        """Insert rows in batches, using one transaction per task."""
        writer = df.write.options(
            batchsize=self.batch_size, numPartitions=self.connections
        )
        writer.jdbc(self.url, table, "append", dict(self.properties))

    def replace(self, table: str, df: DataFrame, primary_key: str) -> None:
        """Overwrite the table with ``df``. Each connection inserts one primary key range in sorted order.

        If an executor is lost just after a task commits, the retried task violates the primary key
        constraint, so a failed insert is retried from an empty table.
        """
        partitioned_df = df.repartitionByRange(
            self.connections, primary_key
        ).sortWithinPartitions(primary_key)
        for attempt in range(1, self.attempts + 1):
            self.recreate(table, df, primary_key)
            try:
                return self.append(table, partitioned_df)
            except (Py4JJavaError, PySparkException):
                if attempt == self.attempts:
                    raise
                log.warning(
                    "insert into %s failed on attempt %d; starting over", table, attempt
                )

    def read(
        self, table: str, partition_column: str, split_points: Sequence[str | int]
    ) -> DataFrame:
        """Read a table in parallel, with one task per ``partition_column`` range defined by the split points."""
        predicates = _build_partition_predicates(
            self._quoted(partition_column), split_points
        )
        return self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=dict(self.properties)
        )
