"""JDBC source for relational database tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from orderlake.errors import OrderLakeError
from orderlake.session import is_single_process
from orderlake.workspace import new_scratch_path

DATABASE_SETTING = "spark.orderlake.database.url"


@dataclass(frozen=True)
class Database:
    """JDBC connection settings, including the maximum number of concurrent connections.

    ``options`` are Spark's JDBC options, such as ``user`` and ``password``.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    batch_rows: int = 10_000


class PartitionRange(NamedTuple):
    """Numeric column and bounds for a partitioned read. Rows outside the bounds are still read."""

    column: str
    lower: int
    upper: int


def get_configured_database(spark: SparkSession) -> Database | None:
    """Return the database set in the session config, if any."""
    url = spark.conf.get(DATABASE_SETTING, None)
    return Database(url) if url else None


def create_embedded_database(spark: SparkSession) -> Database:
    """Create an embedded Derby database, for trying out an export without a server.

    No other process can open it, so a session with separate executors raises an error.
    """
    location = urlsplit(new_scratch_path(spark, "database"))
    if not is_single_process(spark):
        raise OrderLakeError(
            f"set {DATABASE_SETTING} to a database that all executors can reach"
        )
    storage_type = "directory" if location.scheme in ("", "file") else "memory"
    return Database(f"jdbc:derby:{storage_type}:{location.path};create=true")


def read_jdbc(
    spark: SparkSession,
    database: Database,
    table: str,
    partitioning: PartitionRange | list[str] | None = None,
) -> DataFrame:
    """Read a database table, over parallel connections if ``partitioning`` is given.

    ``partitioning`` is a range or a list of SQL predicates, of which each row must match
    exactly one.
    """
    reader = spark.read.options(
        **database.options, fetchsize=database.batch_rows, preferTimestampNTZ=True
    )
    if isinstance(partitioning, PartitionRange):
        return reader.jdbc(
            database.url, table, *partitioning, numPartitions=database.connections
        )
    return reader.jdbc(database.url, table, predicates=partitioning)
