"""Manage tables and views in the Spark catalog.

Tables are external and stored at their :class:`~orderlake.layout.Table` location, so a session
without a persistent metastore can re-register them from their files. A table is replaced by writing
a new *version* alongside the old one. A commit log in storage tracks the current version.
"""

import logging
from collections.abc import Iterable, Mapping, Sequence
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderlake import storage
from orderlake.errors import OrderLakeError, SchemaDriftError
from orderlake.frames import create_local_df
from orderlake.layout import Table, quote_identifier, quote_literal
from orderlake.operators.lots import repartition_by_day_if_scattered
from orderlake.sinks.journal import CommitLog
from orderlake.workspace import unique_suffix

log = logging.getLogger(__name__)

OnDrift = Literal["fail", "recreate"]

# Set as a table option because inserts ignore the writer option and the session config is shared.
PARTITION_OVERWRITE_OPTION = "partitionOverwriteMode"
# View property listing the partition columns, which an expected schema may omit.
PARTITION_COLUMNS_PROPERTY = "orderlake.filing_columns"


def ensure_namespace(spark: SparkSession, table: Table) -> None:
    location = _qualified_location(spark, table.namespace_location)
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {quote_identifier(table.namespace)} {location}"
    )


def is_view(spark: SparkSession, table: Table) -> bool:
    return _get_table_type(spark, table) == "VIEW"


def register_dataset(spark: SparkSession, table: Table, path: str) -> None:
    """Register existing Parquet files as an external table without copying them."""
    ensure_namespace(spark, table)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table.name} USING parquet {_qualified_location(spark, path)}"
    )


def create_table(
    spark: SparkSession,
    table: Table,
    schema: StructType,
    partition_by: Sequence[str],
    path: str,
) -> None:
    """Create an external Parquet table at ``path``, preserving any existing files."""
    ensure_namespace(spark, table)
    storage.make_folder(spark, path)
    partition_clause = (
        f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table.name} ({schema.toNullable().toDDL()}) USING parquet "
        f"OPTIONS ({PARTITION_OVERWRITE_OPTION} 'dynamic') {partition_clause} {_qualified_location(spark, path)}"
    )


def compare_columns(actual: Iterable[str], expected: Iterable[str]) -> dict[str, str]:
    """Map each actual or expected column name to ``ok``, ``missing`` or ``unexpected``."""
    actual = list(actual)
    statuses = {name: "ok" if name in actual else "missing" for name in expected}
    return statuses | {name: "unexpected" for name in actual if name not in statuses}


def detect_schema_drift(
    spark: SparkSession, table: Table, expected: StructType
) -> DataFrame:
    """Compare a table's column names to a schema, ignoring types, order and partition columns."""
    statuses = _compare_table_columns(spark, table, expected.names)
    return create_local_df(spark, statuses.items(), "column_name string, status string")


def must_recreate(
    spark: SparkSession, table: Table, expected: Sequence[str], on_drift: OnDrift
) -> bool:
    """Return whether a table's schema has drifted. Raise on drift unless recreating is allowed."""
    return apply_drift_policy(
        table.name, _compare_table_columns(spark, table, expected), on_drift
    )


def apply_drift_policy(
    table_name: str, statuses: Mapping[str, str], on_drift: OnDrift
) -> bool:
    """Apply the drift policy of :func:`must_recreate` to any table's column comparison."""
    drift = ", ".join(
        f"{column} is {status}" for column, status in statuses.items() if status != "ok"
    )
    if not drift:
        return False
    if on_drift != "recreate":
        raise SchemaDriftError(f"{table_name} has drifted: {drift}")
    log.warning("recreating %s without its rows: %s", table_name, drift)
    return True


def attach_table(spark: SparkSession, table: Table) -> bool:
    """Register a table's committed version if not in the catalog. Return whether it now exists."""
    if spark.catalog.tableExists(table.name):
        return True
    if commit := _editions(spark, table).read():
        _register_table(spark, table, **commit)
    return bool(commit)


def ensure_table(
    spark: SparkSession,
    table: Table,
    schema: StructType,
    *,
    partition_by: Sequence[str] = (),
    on_drift: OnDrift = "fail",
) -> bool:
    """Create the namespace and table if absent. Return True if a drifted table was recreated empty.

    A recreated table or view uses a new directory, so the old files remain recoverable.
    """
    if not attach_table(spark, table):
        _register_table(spark, table, table.location, schema.toDDL(), partition_by)
        return False
    has_drifted = must_recreate(spark, table, schema.names, on_drift)
    if has_drifted:
        _publish_version(spark, table, _new_version_path(table), schema, partition_by)
    return has_drifted


def rename_to_backup(spark: SparkSession, table: Table) -> Table:
    """Rename a table to a unique backup name and return the backup table."""
    backup = table.sibling(f"former_{unique_suffix()}")
    commit_log = _editions(spark, table)
    if commit := commit_log.read():
        _editions(spark, backup).append(commit)
        commit_log.append({})
    object_type = "VIEW" if is_view(spark, table) else "TABLE"
    spark.sql(f"ALTER {object_type} {table.name} RENAME TO {backup.name}")
    log.info("kept the former %s as %s", table.name, backup.name)
    return backup


def overwrite_date_partitions(df: DataFrame, table: Table) -> None:
    """Overwrite only the ``batch_date`` partitions present in ``df``."""
    spark = df.sparkSession
    ddl = spark.sql(f"SHOW CREATE TABLE {table.name}").first()[0]
    required_clauses = (
        "PARTITIONED BY (batch_date)",
        f"'{PARTITION_OVERWRITE_OPTION}' = 'dynamic'",
    )
    if not all(clause in ddl for clause in required_clauses):
        raise OrderLakeError(
            f"an overwrite would erase all of {table.name}, not just some days"
        )
    aligned_df = df.select(spark.table(table.name).columns)
    repartition_by_day_if_scattered(aligned_df, "batch_date").write.insertInto(
        table.name, overwrite=True
    )


def replace_table(df: DataFrame, table: Table) -> int:
    """Replace a table's data and schema, and return the new row count.

    The existing table is replaced only after the write completes, so a failed write leaves it intact.
    """
    spark = df.sparkSession
    version_path = _new_version_path(table)
    df.write.parquet(version_path)
    _publish_version(spark, table, version_path, df.schema)
    return spark.table(table.name).count()


def list_stale_versions(spark: SparkSession, table: Table) -> list[str]:
    """List the directories of a table's superseded and failed versions for cleanup."""
    current_dir = _editions(spark, table).read().get("folder", "").rpartition("/")[2]
    root = _versions_root(table)
    return [
        f"{root}/{name}"
        for name in storage.list_child_names(spark, root)
        if name != current_dir
    ]


def materialize_table(model_df: DataFrame, table: Table) -> int:
    """Rebuild a summary table with rebalanced file sizes and return its row count."""
    return replace_table(model_df.hint("rebalance"), table)


def materialize_view(
    spark: SparkSession, query: str, view: Table, partition_columns: Iterable[str] = ()
) -> None:
    """Publish a query as a persistent view that stores no data and is visible to other sessions."""
    # CREATE OR REPLACE would drop the old view first, making it briefly unavailable to readers.
    if spark.catalog.tableExists(view.name):
        spark.sql(f"ALTER VIEW {view.name} AS {query}")
    else:
        ensure_namespace(spark, view)
        partition_property = f"'{PARTITION_COLUMNS_PROPERTY}' = {quote_literal(','.join(partition_columns))}"
        spark.sql(
            f"CREATE VIEW {view.name} TBLPROPERTIES ({partition_property}) AS {query}"
        )


def _get_table_type(spark: SparkSession, table: Table) -> str | None:
    catalog = spark.catalog
    return (
        catalog.getTable(table.name).tableType
        if catalog.tableExists(table.name)
        else None
    )


def _compare_table_columns(
    spark: SparkSession, table: Table, expected: Sequence[str]
) -> dict[str, str]:
    properties = dict(spark.sql(f"SHOW TBLPROPERTIES {table.name}").collect())
    ignored = set(properties.get(PARTITION_COLUMNS_PROPERTY, "").split(",")).difference(
        expected
    )
    actual = (name for name in spark.table(table.name).columns if name not in ignored)
    return compare_columns(actual, expected)


def _publish_version(
    spark: SparkSession,
    table: Table,
    folder: str,
    schema: StructType,
    partition_by: Sequence[str] = (),
) -> None:
    """Point a table at the version in ``folder``, updating the commit log before the catalog."""
    table_type = _get_table_type(spark, table)
    if table_type == "MANAGED":
        # Dropping a managed table would delete its files.
        rename_to_backup(spark, table)
    commit = {
        "folder": folder,
        "columns": schema.toDDL(),
        "partition_by": list(partition_by),
    }
    _editions(spark, table).append(
        commit | {"folder": storage.qualify_path(spark, folder)}
    )
    if table_type in ("VIEW", "EXTERNAL"):
        spark.sql(f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {table.name}")
    _register_table(spark, table, **commit)


def _register_table(
    spark: SparkSession,
    table: Table,
    folder: str,
    columns: str,
    partition_by: Sequence[str],
) -> None:
    create_table(spark, table, StructType.fromDDL(columns), partition_by, folder)
    if partition_by:
        spark.catalog.recoverPartitions(table.name)


def _versions_root(table: Table) -> str:
    return f"{table.location}_editions"


def _editions(spark: SparkSession, table: Table) -> CommitLog:
    return CommitLog(spark, f"{_versions_root(table)}/_record")


def _new_version_path(table: Table) -> str:
    return f"{_versions_root(table)}/{unique_suffix()}"


def _qualified_location(spark: SparkSession, path: str) -> str:
    """Build a ``LOCATION`` clause with a fully qualified path.

    Unlike readers and writers, the catalog resolves relative paths against its own directory.
    """
    return f"LOCATION {quote_literal(storage.qualify_path(spark, path))}"
