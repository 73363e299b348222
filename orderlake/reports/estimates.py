"""Approximate aggregates using mergeable sketches, which shuffle a few KB per group, not rows."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions import customer_address, is_finite, week_start
from orderlake.operators.calendar import build_date_spine, explode_trailing_window

# 2^14 registers give distinct counts a standard error of 0.8%, so a 5% error is six sigma.
HLL_LG_CONFIG_K = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
# Tracking this many items bounds each count's error to 0.035% of the total row count.
MAX_ITEMS_TRACKED = 10_000
# Pre-aggregate table-wide sketches into this many groups to avoid merging them all in one task.
SKETCH_MERGE_TASKS = 512


def build_daily_order_sketches(staged_df: DataFrame) -> DataFrame:
    """Compute the exact ``n_lines`` and an HLL ``sketch`` of order IDs per order date and store."""
    return (
        staged_df.dropna(subset=["order_id", "store_id", "order_date"])
        .groupBy("order_date", "store_id")
        .agg(
            F.count("*").alias("n_lines"),
            _build_hll_sketch(F.col("order_id")).alias("sketch"),
        )
    )


def estimate_weekly_orders(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct orders per week and store from :func:`build_daily_order_sketches`."""
    return sketches_df.groupBy(
        week_start("order_date").alias("week_start"), "store_id"
    ).agg(
        F.sum("n_lines").alias("n_lines"),
        _estimate_hll_union(F.col("sketch")).alias("approx_orders"),
    )


def estimate_rolling_customers(
    clean_df: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Estimate distinct customers over the trailing windows ending on each calendar day."""
    daily_df = (
        clean_df.filter(F.isnotnull("customer_email"))
        .groupBy("batch_date")
        .agg(_build_hll_sketch(customer_address()).alias("sketch"))
    )
    estimates = [
        _estimate_hll_union(F.when(F.col("age") < days, F.col("sketch"))).alias(
            f"customers_{days}d"
        )
        for days in window_days
    ]
    rolling_df = (
        explode_trailing_window(daily_df, 0, max(window_days) - 1)
        .groupBy("batch_date")
        .agg(*estimates)
    )
    return build_date_spine(clean_df).join(rolling_df, "batch_date", "left").fillna(0)


def estimate_amount_quantiles(
    orders_df: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate quantiles of the finite, positive order amounts for each product."""
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = F.percentile_approx("amount", probabilities, QUANTILE_ACCURACY)
    return (
        orders_df.filter((F.col("amount") > 0) & is_finite("amount"))
        .groupBy("product_id")
        .agg(
            F.count("*").alias("n_rows"),
            *(
                quantiles[index].alias(f"p{percentile}")
                for index, percentile in enumerate(percentiles)
            ),
        )
    )


def find_heavy_hitter_customers(
    orders_df: DataFrame, min_share: float = 0.0045
) -> DataFrame:
    """Return customers whose estimated share of orders with an email is at least ``min_share``.

    The default threshold includes every customer at or above 0.5% and none below 0.4%.
    """
    max_tracked = F.lit(MAX_ITEMS_TRACKED)
    k = F.lit(min(MAX_ITEMS_TRACKED, 2 * math.ceil(1 / min_share)))
    sketch = F.call_function("approx_top_k_accumulate", customer_address(), max_tracked)
    merged_sketch = F.call_function("approx_top_k_combine", "sketch", max_tracked)
    top_k = F.call_function("approx_top_k_estimate", "sketch", k)
    return (
        orders_df.filter(F.isnotnull("customer_email"))
        .groupBy(F.spark_partition_id() % SKETCH_MERGE_TASKS)
        .agg(sketch.alias("sketch"), F.count("*").alias("n_rows"))
        # Use a single group instead of a global aggregate: combining fails on empty partitions.
        .groupBy(F.col("n_rows") > 0)
        .agg(merged_sketch.alias("sketch"), F.sum("n_rows").alias("total_rows"))
        .select(F.inline(top_k).alias("customer", "approx_rows"), "total_rows")
        .filter(F.col("approx_rows") >= min_share * F.col("total_rows"))
    )


def _build_hll_sketch(column: Column) -> Column:
    """Build an HLL sketch, hashing values first so that empty strings are not skipped."""
    return F.hll_sketch_agg(F.xxhash64(column), HLL_LG_CONFIG_K)


def _estimate_hll_union(sketch: Column) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketch, True))
