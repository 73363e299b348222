"""Overwrite selected date partitions of a dataset, leaving the others untouched."""

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter

from orderlake.frames import create_empty_df
from orderlake.operators.lots import (
    repartition_by_day_size,
    repartition_by_day_if_scattered,
)
from orderlake.session import run_concurrently
from orderlake.sources.day_folders import (
    PARTITION_COLUMN,
    day_partition_path,
    list_partition_dates,
)


def day_partition_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that dynamically overwrites the partition of each ``batch_date`` in ``rows``.

    It writes one file per task and date, so the input should already be partitioned by date.
    """
    return (
        rows.withColumnRenamed("batch_date", PARTITION_COLUMN)
        .write.partitionBy(PARTITION_COLUMN)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
    )


def overwrite_day_partitions(rows: DataFrame, root: str) -> None:
    """Overwrite the Parquet partition of each date present in ``rows``."""
    day_partition_writer(repartition_by_day_if_scattered(rows, "batch_date")).parquet(
        root
    )


def overwrite_day(rows: DataFrame, root: str, day: date) -> None:
    """Overwrite one day's Parquet partition with ``rows``, even if the input is empty."""
    rows.drop("batch_date").write.mode("overwrite").parquet(
        day_partition_path(root, day)
    )


def write_day_partitions(
    partitioned_df: DataFrame, root: str, row_counts: Mapping[date, int]
) -> None:
    """Overwrite the Parquet partitions for the dates in ``row_counts``.

    Partitions for dates with zero rows are cleared so that no data from an earlier load remains.
    """
    spark = partitioned_df.sparkSession
    if any(row_counts.values()):
        day_partition_writer(partitioned_df).parquet(root)
    if empty_days := {day for day, n_rows in row_counts.items() if not n_rows}:
        empty_df = create_empty_df(spark, partitioned_df.schema)
        stale_days = empty_days.intersection(list_partition_dates(spark, root))
        run_concurrently(
            spark, [partial(overwrite_day, empty_df, root, day) for day in stale_days]
        )


def write_quarantine(
    rejected_df: DataFrame, root: str, row_counts: Mapping[date, int]
) -> None:
    """Overwrite the quarantine for each date in ``row_counts``, including dates with no rejects."""
    write_day_partitions(
        repartition_by_day_size(rejected_df, row_counts).drop("lot"), root, row_counts
    )
