"""Approximate aggregates and anomaly scores, tested against error bounds, not reference SQL."""

from pyspark.sql import DataFrame, SparkSession

from orderlake.learning.anomalies import fit_order_profile, score_orders
from orderlake.models.staging import stage_sales
from orderlake.operators.validation import tag_rejects
from orderlake.reports import estimates
from orderlake.sources.tables import read_table
from orderlake.workspace import materialize


def approx_store_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize one sketch per day and store, then estimate weekly distinct orders from them."""
    staged_sales = stage_sales(read_table(spark, data_dir, "warehouse_sales"))
    sketches = materialize(
        estimates.build_daily_order_sketches(staged_sales), "order-sketches"
    )
    return estimates.estimate_weekly_orders(sketches)


def approx_rolling_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active customers over rolling 1-, 7- and 28-day windows.

    One sketch is built per day, and each window merges its daily sketches. The error is under 5%.
    """
    return estimates.estimate_rolling_customers(
        read_table(spark, data_dir, "processed_orders")
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of order amount per product.

    These can inform outlier thresholds. Each is an observed amount with a rank error under 0.5%.
    """
    return estimates.estimate_amount_quantiles(
        read_table(spark, data_dir, "raw_orders")
    )


def approx_heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: shared or business email addresses with a large share of raw orders.

    Each of these addresses represents many people and skews customer-level reports.
    """
    return estimates.find_heavy_hitter_customers(
        read_table(spark, data_dir, "raw_orders")
    )


def order_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a baseline profile on the clean orders, and score every raw order against it.

    Anomalies with an empty ``reject_reason`` are data quality issues that validation misses.
    """
    profile = fit_order_profile(read_table(spark, data_dir, "processed_orders"))
    return score_orders(tag_rejects(read_table(spark, data_dir, "raw_orders")), profile)
