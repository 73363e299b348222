"""Readers for datasets partitioned into ``date=YYYY-MM-DD`` directories.

The partition date is exposed as ``batch_date``. Files are listed only for the requested partitions,
so the cost of a nightly read does not grow with the dataset's history.
"""

from collections.abc import Callable, Iterable
from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlake import storage
from orderlake.frames import create_batch_dates_df, create_empty_df
from orderlake.schemas import ORDER_SCHEMA, with_date_fields

PARTITION_COLUMN = "date"


def day_partition_path(root: str, day: date) -> str:
    return f"{root}/{PARTITION_COLUMN}={day.isoformat()}"


def list_partition_dates(spark: SparkSession, root: str) -> list[date]:
    """List partition dates in ascending order, ignoring other entries under ``root``."""
    days = []
    for name in storage.list_child_names(spark, root):
        with suppress(ValueError):
            day = date.fromisoformat(name.removeprefix(f"{PARTITION_COLUMN}="))
            if day_partition_path(root, day) == f"{root}/{name}":
                days.append(day)
    return days


def read_day_partitions(
    spark: SparkSession,
    load: Callable[[DataFrameReader, list[str], StructType], DataFrame],
    root: str,
    schema: StructType,
    days: Iterable[date] | None = None,
) -> DataFrame:
    """Read selected or all partitions with ``load(reader, paths, schema)``, skipping missing ones."""
    existing_days = set(list_partition_dates(spark, root))
    selected_days = sorted(
        existing_days if days is None else existing_days.intersection(days)
    )
    if not selected_days:
        return create_empty_df(spark, with_date_fields(schema, "batch_date"))
    paths = [day_partition_path(root, day) for day in selected_days]
    df = load(
        spark.read.option("basePath", root),
        paths,
        with_date_fields(schema, PARTITION_COLUMN),
    )
    return df.select(*schema.names, F.col(PARTITION_COLUMN).alias("batch_date"))


def read_parquet_days(
    spark: SparkSession,
    root: str,
    days: Iterable[date] | None = None,
    schema: StructType = ORDER_SCHEMA,
) -> DataFrame:
    """Read the Parquet partitions for ``days``, or all partitions by default."""

    def load_parquet(
        reader: DataFrameReader, paths: list[str], read_schema: StructType
    ) -> DataFrame:
        return reader.schema(read_schema).parquet(*paths)

    return read_day_partitions(spark, load_parquet, root, schema, days)


def read_parquet_day(
    spark: SparkSession, root: str, day: date, schema: StructType = ORDER_SCHEMA
) -> DataFrame:
    """Read one day's Parquet partition."""
    return read_parquet_days(spark, root, [day], schema)


def list_landed_files(
    spark: SparkSession, root: str, days: Iterable[date]
) -> dict[date, list[storage.StoredFile]]:
    """List the files for each expected day, including empty files that Spark scans skip."""
    existing_days = set(list_partition_dates(spark, root))
    return {
        day: (
            storage.list_files(spark, day_partition_path(root, day))
            if day in existing_days
            else []
        )
        for day in sorted(set(days))
    }


def partition_arrivals(
    spark: SparkSession, root: str, days: Iterable[date]
) -> DataFrame:
    """Count landed files per expected day, including empty files, without opening them."""
    expected_days = set(days)
    paths = [
        day_partition_path(root, day)
        for day in list_partition_dates(spark, root)
        if day in expected_days
    ]
    day = (
        F.substring_index(F.col("levels")[0], "=", -1).cast("date").alias("batch_date")
    )
    counts_df = storage.list_file_paths(spark, root, paths).groupBy(day).count()
    n_files = F.zeroifnull("count")
    return (
        create_batch_dates_df(spark, expected_days)
        .join(counts_df, "batch_date", "left")
        .select("batch_date", n_files.alias("n_files"), (n_files > 0).alias("arrived"))
        .orderBy("batch_date")
    )
