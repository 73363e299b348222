"""Skew-tolerant equivalents of the ``row_number`` and ``lag`` window functions.

A window sorts each group in one task, which fails for large groups such as a whole day or a shared
customer account. These functions range-partition the rows evenly, regardless of group boundaries.
Each partition is processed independently, and small per-partition summaries propagate the results
across partition boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions import ascending
from orderlake.operators.joins import all_equal
from orderlake.workspace import materialize


def with_row_numbers(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add zero-based row numbers per group as ``output_col``, sorted ascending with nulls last."""
    sorted_df = _range_partition_and_sort(df, [*group_by, *order_by])
    join_keys = [*group_by, "_slice"]
    running_count = F.sum("_rows").over(Window.partitionBy(*group_by).orderBy("_slice"))
    offsets_df = (
        sorted_df.groupBy(*join_keys)
        .agg(F.count("*").alias("_rows"), F.min("_position").alias("_first"))
        .select(
            *join_keys,
            (running_count - F.col("_rows") - F.col("_first")).alias("_shift"),
        )
    )
    # Materialize the offsets so Spark knows their size when deciding whether to broadcast them.
    offsets_df = materialize(offsets_df, "slice-offsets")
    return (
        sorted_df.alias("row")
        .join(offsets_df.alias("piece"), all_equal("row", "piece", join_keys))
        .select(
            *(f"row.{name}" for name in df.columns),
            (F.col("_position") + F.col("_shift")).alias(output_col),
        )
    )


def with_previous(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Add a ``previous`` struct of the preceding row's ``columns``, null on a group's first row."""
    # Groups only need to be contiguous, and a hash sorts faster than the group keys.
    hashed_df = df.withColumn("_hash", F.xxhash64(*group_by))
    group_keys = ["_hash", *group_by]
    sorted_df = _range_partition_and_sort(hashed_df, [*group_keys, *order_by])
    row_struct = F.struct(*hashed_df.columns, "_position")
    boundaries_df = sorted_df.groupBy("_slice").agg(
        F.array(
            F.min_by(row_struct, "_position"), F.max_by(row_struct, "_position")
        ).alias("_ends")
    )
    # Copy a partition's last row into the next partition if its group continues there.
    overlap_df = (
        boundaries_df.select("_slice", F.inline("_ends"))
        .withColumn(
            "_next",
            F.lead("_slice").over(Window.partitionBy(*group_keys).orderBy("_position")),
        )
        .filter(F.col("_next") != F.col("_slice"))
        .select(*hashed_df.columns, "_position", F.col("_next").alias("_slice"))
    )
    lag_window = Window.partitionBy(*group_keys, "_slice").orderBy("_position")
    return (
        sorted_df.withColumn("_own", F.lit(True))
        .unionByName(overlap_df.withColumn("_own", F.lit(False)))
        .withColumn("previous", F.lag(F.struct(*columns)).over(lag_window))
        .filter("_own")
        .select(*df.columns, "previous")
    )


def _range_partition_and_sort(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Range-partition and sort by ``columns``, adding ``_slice`` and ``_position``.

    ``_slice`` is the partition id, and ``_position`` is consecutive within a partition. The input
    partition id breaks ties, which lets a long run of equal rows span several partitions. Range
    boundaries are sampled, so the result is materialized to keep them stable across reads.
    """
    sort_order = [*ascending(columns), "_origin"]
    sorted_df = (
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*sort_order)
        .sortWithinPartitions(*sort_order)
        .select(
            *df.columns,
            F.spark_partition_id().alias("_slice"),
            F.monotonically_increasing_id().alias("_position"),
        )
    )
    return materialize(sorted_df, "sorted-slices")
