"""Shared training utilities: time-based holdout and deterministic partitioning."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK = 500_000
MIN_TASKS = 4


def with_days_before_cutoff(orders_df: DataFrame, holdout_days: int) -> DataFrame:
    """Add each row's ``age`` in days at the cutoff, ``holdout_days`` before the latest batch.

    Rows with a negative age fall in the holdout period.
    """
    max_date = orders_df.agg(F.max("batch_date")).first()[0]
    return orders_df.withColumn(
        "age", F.datediff(F.lit(max_date), "batch_date") - holdout_days
    )


def repartition_deterministically(df: DataFrame, key: str, n_rows: int) -> DataFrame:
    """Repartition and sort by a unique ``key`` so seeded runs are reproducible on any cluster."""
    n_partitions = max(MIN_TASKS, math.ceil(n_rows / ROWS_PER_TASK))
    return df.repartition(n_partitions, key).sortWithinPartitions(key)
