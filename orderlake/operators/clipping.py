"""Sigma clipping: iteratively remove outliers from each group until convergence."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.workspace import materialize


def clip_outliers(
    df: DataFrame, key_col: str, value_col: str, n_sigma: float, tolerance: float
) -> DataFrame:
    """Iteratively remove outliers for each non-null key and return summary statistics.

    An outlier is more than ``n_sigma`` standard deviations plus ``tolerance`` from the mean.

    Returns the number of ``passes`` that removed rows, the ``kept`` and ``dropped`` row counts, and
    the ``low``, ``mean`` and ``high`` of the retained values. The input is scanned once to build a
    histogram. Retained values always form a contiguous range, so each pass materializes only one
    row per unconverged key.
    """
    counts_df = df.groupBy(key_col, F.col(value_col).alias("value")).agg(
        F.count("*").alias("n")
    )
    histogram_df = materialize(counts_df, "histogram")
    threshold = n_sigma * F.col("deviation") + tolerance
    has_outliers = (
        F.greatest(F.col("high") - F.col("mean"), F.col("mean") - F.col("low"))
        > threshold
    )

    remaining_df = histogram_df
    stats_by_pass: list[DataFrame] = []
    while True:
        stats_df = materialize(_compute_group_stats(remaining_df, key_col), "clipping")
        stats_by_pass.append(stats_df.withColumn("passes", F.lit(len(stats_by_pass))))
        if stats_df.filter(has_outliers).isEmpty():
            break
        remaining_df = (
            histogram_df.join(stats_df.filter(has_outliers), key_col)
            .filter(F.col("value").between(F.col("low"), F.col("high")))
            .filter(F.abs(F.col("value") - F.col("mean")) <= threshold)
            .select(histogram_df.columns)
        )

    pass_summary = F.struct("passes", "kept", "low", "mean", "high")
    return (
        reduce(DataFrame.unionByName, stats_by_pass)
        .groupBy(key_col)
        .agg(
            F.max(pass_summary).alias("last"),
            (F.max("kept") - F.min("kept")).alias("dropped"),
        )
        .select(
            key_col,
            "last.passes",
            "last.kept",
            "dropped",
            "last.low",
            "last.mean",
            "last.high",
        )
    )


def _compute_group_stats(histogram_df: DataFrame, key_col: str) -> DataFrame:
    """Compute the row count, range, mean and population standard deviation for each key.

    The sum-of-squares formula suffers catastrophic cancellation for large values, and Spark's
    numerically stable variance does not support weights. Values are therefore aggregated by
    frequency first, and the statistics of those few buckets are pooled.
    """
    buckets_df = histogram_df.groupBy(key_col, "n").agg(
        F.sum("n").alias("rows"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.avg("value").alias("centre"),
        F.var_pop("value").alias("variance"),
    )

    def sum_over_key(value: Column) -> Column:
        return F.sum(value).over(Window.partitionBy(key_col))

    squared_deviations = buckets_df.rows * (
        buckets_df.variance + (buckets_df.centre - F.col("mean")) ** 2
    )
    return (
        buckets_df.withColumn(
            "mean",
            sum_over_key(buckets_df.rows * buckets_df.centre)
            / sum_over_key(buckets_df.rows),
        )
        .groupBy(key_col, "mean")
        .agg(
            F.sum("rows").alias("kept"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
            F.sqrt(F.sum(squared_deviations) / F.sum("rows")).alias("deviation"),
        )
    )
