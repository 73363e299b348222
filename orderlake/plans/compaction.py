"""Compaction of the small files produced by nightly loads and late-arriving rows."""

import logging
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake import storage
from orderlake.frames import create_local_df
from orderlake.functions import filing_date, written_date
from orderlake.operators.lots import MAX_LOT_ROWS
from orderlake.schemas import SALES_SCHEMA, with_date_fields
from orderlake.sinks.versioned import WRITE_COLUMN, Day, VersionedTable

log = logging.getLogger(__name__)

SMALL_FILE_BYTES = 32 << 20
# Target file size as a multiple of the small-file threshold, with headroom for better compression.
TARGET_FACTOR = 4

MONTHLY_SALES_SCHEMA = with_date_fields(SALES_SCHEMA, "order_month")

# File sizes in bytes for one partition, keyed by folder.
FileSizes = Mapping[str, list[int]]


def compact(
    table: VersionedTable, small_file_bytes: int = SMALL_FILE_BYTES
) -> DataFrame:
    """Compact each partition until at most one file is smaller than ``small_file_bytes``.

    Row contents are unchanged. Only folders with a small file are rewritten, and only in partitions
    with several small files. Readers switch to the compacted files atomically, so an interrupted
    run cannot lose or duplicate rows. Returns each ``partition`` with its ``files_before`` and
    ``files_after`` counts.
    """
    sizes_before = sizes_after = _file_sizes(table)
    # Compacted files may still be small. Each pass reduces the file count, so the loop terminates.
    while fragmented := _find_fragmented_partitions(sizes_after, small_file_bytes):
        _compact_partitions(table, fragmented, small_file_bytes)
        sizes_after = _file_sizes(table)
    report = [
        (day, _count_files(sizes_before[day]), _count_files(sizes_after[day]))
        for day in sizes_before
    ]
    for day, n_before, n_after in report:
        if sizes_before[day] != sizes_after[day]:
            log.info("%s: merged %d files into %d", day, n_before, n_after)
    return create_local_df(
        table.spark, report, "partition date, files_before long, files_after long"
    )


def open_monthly_sales(spark: SparkSession, root: str) -> VersionedTable:
    """Open a sales table partitioned by order month. Undated lines share one partition."""
    return VersionedTable(spark, root, MONTHLY_SALES_SCHEMA, "order_month")


def append_loads(sales_df: DataFrame, table: VersionedTable) -> None:
    """Append sales lines in separate files per load, as if the loads had run sequentially."""
    lines_df = sales_df.withColumns(
        {
            "order_month": filing_date(written_date("order_ts"), "month"),
            WRITE_COLUMN: F.regexp_replace(
                F.col("processed_at").cast("string"), r"\D", ""
            ),
        }
    )
    table.swap((), lines_df.hint("rebalance", WRITE_COLUMN, "order_month"))


def _file_sizes(table: VersionedTable) -> dict[Day, FileSizes]:
    def list_sizes(folder: str) -> list[int]:
        return [
            file.size for file in storage.list_files(table.spark, table.path_of(folder))
        ]

    return {
        day: {f: list_sizes(f) for f in folders}
        for day, folders in table.folders_by_day().items()
    }


def _count_files(file_sizes: FileSizes) -> int:
    return sum(map(len, file_sizes.values()))


def _find_fragmented_partitions(
    partitions: Mapping[Day, FileSizes], small_file_bytes: int
) -> dict[Day, FileSizes]:
    return {
        day: {
            folder: sizes
            for folder, sizes in file_sizes.items()
            if min(sizes) < small_file_bytes
        }
        for day, file_sizes in partitions.items()
        if sum(
            size < small_file_bytes for sizes in file_sizes.values() for size in sizes
        )
        > 1
    }


def _compact_partitions(
    table: VersionedTable, partitions: Mapping[Day, FileSizes], small_file_bytes: int
) -> None:
    """Rewrite the folders in ``partitions``, using one task per output file.

    Sales data compresses so well that a file can hold far more rows than a task should sort. Each
    partition with such files is written separately, which avoids the sort. All other partitions
    share a single write.
    """
    folders = {folder for file_sizes in partitions.values() for folder in file_sizes}
    large_partition_dfs = {
        day: _repartition_for_compaction(
            table, {day: partitions[day]}, small_file_bytes
        )
        for day, n_rows in table.scan(folders)
        .groupBy(table.day_column)
        .count()
        .collect()
        if n_rows > _target_file_count(partitions[day], small_file_bytes) * MAX_LOT_ROWS
    }
    other_partitions = {
        day: file_sizes
        for day, file_sizes in partitions.items()
        if day not in large_partition_dfs
    }
    table.swap(
        folders,
        _repartition_for_compaction(table, other_partitions, small_file_bytes),
        large_days=large_partition_dfs,
    )


def _target_file_count(file_sizes: FileSizes, small_file_bytes: int) -> int:
    n_bytes = sum(map(sum, file_sizes.values()))
    return max(
        1,
        min(
            n_bytes // (TARGET_FACTOR * small_file_bytes), _count_files(file_sizes) // 2
        ),
    )


def _repartition_for_compaction(
    table: VersionedTable, partitions: Mapping[Day, FileSizes], small_file_bytes: int
) -> DataFrame:
    """Distribute each table partition's rows evenly across tasks, one per output file."""
    if not partitions:
        return table.scan(())
    file_counts = [
        _target_file_count(file_sizes, small_file_bytes)
        for file_sizes in partitions.values()
    ]
    *offsets, n_tasks = accumulate(file_counts, initial=0)
    task_ranges = zip(partitions, offsets, file_counts, strict=True)
    # Safe to broadcast: there is only one row per date partition.
    task_ranges = F.broadcast(
        create_local_df(table.spark, task_ranges, "_day date, _first int, _files int")
    )
    task_id = F.col("_first") + F.pmod(F.xxhash64("_row"), "_files")
    return (
        table.scan(
            {folder for file_sizes in partitions.values() for folder in file_sizes}
        )
        .withColumn("_row", F.monotonically_increasing_id())
        .join(task_ranges, F.equal_null(table.day_column, "_day"))
        .repartitionById(n_tasks, task_id.cast("int"))
        .select(table.schema.names)
    )
