"""Batch readers for Parquet datasets and named tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderlake.sources.jdbc import Database, PartitionRange, read_jdbc


def read_parquet_dataset(
    spark: SparkSession, root: str, schema: StructType | None = None
) -> DataFrame:
    """Read a Parquet file or directory. Partition directories become columns."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(root)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table stored at ``<data_dir>/<name>.parquet``."""
    return read_parquet_dataset(spark, table_path(data_dir, name))


def read_source_table(
    spark: SparkSession,
    name: str,
    database: Database | None = None,
    partitioning: PartitionRange | None = None,
) -> DataFrame:
    """Read a table or view from the Spark catalog, or from ``database`` if one is given."""
    return (
        read_jdbc(spark, database, name, partitioning)
        if database
        else spark.table(name)
    )
