"""Repartitioning strategies for date-partitioned writes.

Writing without a shuffle produces one file per task and day, while repartitioning by day alone
sends a large day to a single task. These strategies colocate small days and split large ones.
"""

import math
from collections.abc import Mapping
from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.frames import create_local_df
from orderlake.functions import is_any_day

# Bounds on the target size of a shuffle partition ("lot"), which one task sorts and writes.
MIN_LOT_ROWS = 10_000
MAX_LOT_ROWS = 2_000_000

DAY_SALTS = 4


def target_partition_rows(spark: SparkSession, n_rows: int) -> int:
    """Return the rows per partition that give two tasks per core, clamped to the bounds above."""
    rows_per_task = math.ceil(n_rows / (2 * spark.sparkContext.defaultParallelism))
    return min(max(rows_per_task, MIN_LOT_ROWS), MAX_LOT_ROWS)


def target_partition_count(spark: SparkSession, n_rows: int) -> int:
    """Return the number of partitions needed for ``n_rows``, at least one."""
    return max(1, math.ceil(n_rows / target_partition_rows(spark, n_rows)))


def repartition_by_day_size(
    df: DataFrame, day_sizes: Mapping[date, int], key: str | None = None
) -> DataFrame:
    """Repartition into evenly sized, date-ordered partitions using the row counts in ``day_sizes``.

    Adds the partition id as ``lot``. Within a day, rows are colocated by ``key`` or, if no key is
    given, by input partition. Rows for days missing from ``day_sizes`` are dropped.
    """
    spark = df.sparkSession
    days = sorted(day_sizes)
    row_counts = [max(day_sizes[day], 1) for day in days]
    *offsets, n_rows = accumulate(row_counts, initial=0)
    # A single task is slow to write many partition directories, even if they hold few rows.
    min_partitions = min(len(days), spark.sparkContext.defaultParallelism)
    n_partitions = max(min_partitions, target_partition_count(spark, n_rows))
    row_ranges = zip(days, offsets, row_counts, strict=True)
    # Safe to broadcast: there is only one row per day.
    row_ranges = F.broadcast(
        create_local_df(spark, row_ranges, "batch_date date, _start long, _length long")
    )
    position = F.col("_start") + F.pmod(
        F.xxhash64(key or F.spark_partition_id()), "_length"
    )
    return (
        df.filter(is_any_day("batch_date", days))
        .join(row_ranges, "batch_date")
        .select(
            *df.columns,
            F.floor(position / n_rows * n_partitions).cast("int").alias("lot"),
        )
        .repartitionById(n_partitions, "lot")
    )


def repartition_by_salted_day(df: DataFrame, date_col: str) -> DataFrame:
    """Repartition by ``date_col`` and a salt, for use when daily row counts are unknown.

    The salt comes from the input partition id, so only days spanning several input partitions are
    split. AQE splits any partition that is still too large.
    """
    salted_df = df.withColumn("_salt", F.spark_partition_id() % DAY_SALTS)
    if df.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true":
        return salted_df.hint("rebalance", date_col, "_salt").drop("_salt")
    return salted_df.repartition(date_col, "_salt").drop("_salt")


def repartition_by_day_if_scattered(df: DataFrame, date_col: str) -> DataFrame:
    """Apply :func:`repartition_by_salted_day`, if needed, to data read directly from storage.

    Stored orders are often already clustered by time. The shuffle is skipped if a scan of
    ``date_col`` shows that the current partitioning gives few output files and enough parallelism.
    An input with too few partitions is repartitioned without that scan.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() <= n_cores:
        return repartition_by_salted_day(df, date_col)
    task_days_df = df.select(F.spark_partition_id().alias("task"), date_col).distinct()
    count_exprs = [F.count("*"), *map(F.approx_count_distinct, task_days_df.columns)]
    n_files, n_tasks, n_days = task_days_df.agg(*count_exprs).first()
    has_few_files = n_files <= 2 * (n_tasks + n_days)
    return (
        df
        if has_few_files and 2 * n_tasks > n_cores
        else repartition_by_salted_day(df, date_col)
    )
