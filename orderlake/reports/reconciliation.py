"""Reconciliation reports that explain discrepancies between sales figures."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions import (
    cents_or_zero,
    first_row,
    hash_first,
    line_amount_exact,
    line_cents_rounded,
    money_sum,
)
from orderlake.models.marts import line_totals
from orderlake.models.staging import stage_sales
from orderlake.operators.validation import is_accepted
from orderlake.schemas import MART_KEYS, ORDER_COLUMNS, TOTAL_TYPE

LINE_COLUMNS = ("order_id", "product_id", "quantity", "unit_price", "order_ts")


def diff_lake_and_warehouse(clean_df: DataFrame, sales_df: DataFrame) -> DataFrame:
    """Return orders whose lines, compared as multisets, differ between the lake and warehouse."""
    lake_df = clean_df.select(*LINE_COLUMNS, F.lit(True).alias("in_lake"))
    warehouse_df = sales_df.select(*LINE_COLUMNS, F.lit(False).alias("in_lake"))
    lake_count = F.col("lake_rows")
    warehouse_count = F.col("warehouse_rows")
    status = (
        F.when(warehouse_count == 0, "lake_only")
        .when(lake_count == 0, "warehouse_only")
        .when(lake_count != warehouse_count, "count_differs")
        .otherwise("values_differ")
    )
    return (
        lake_df.unionByName(warehouse_df)
        .filter(F.isnotnull("order_id"))
        .groupBy(*LINE_COLUMNS)
        .agg(
            F.count_if("in_lake").alias("lake_rows"),
            F.count_if(~F.col("in_lake")).alias("warehouse_rows"),
        )
        .groupBy("order_id")
        .agg(
            F.sum(lake_count).alias("lake_rows"),
            F.sum(warehouse_count).alias("warehouse_rows"),
            F.bool_or(lake_count != warehouse_count).alias("differs"),
        )
        .filter("differs")
        .select("order_id", lake_count, warehouse_count, status.alias("status"))
    )


def build_revenue_bridge(tagged_df: DataFrame) -> DataFrame:
    """Reconcile daily charged amounts to mart revenue via rejects, duplicates and repricing."""
    # order_id is constant within an order, and rows differing only by email have equal amounts.
    sort_columns = [
        name for name in ORDER_COLUMNS if name not in ("order_id", "customer_email")
    ]
    orders_df = (
        tagged_df.withColumn("accepted_id", F.when(is_accepted(), F.col("order_id")))
        .groupBy(*hash_first(["batch_date", "accepted_id"]))
        .agg(
            F.sum(cents_or_zero("amount")).alias("charged"),
            first_row(sort_columns).alias("first"),
        )
    )
    deduped_row = F.when(F.isnotnull("accepted_id"), F.col("first"))
    rejected_amount = F.when(F.isnull("accepted_id"), F.col("charged")).otherwise(0)
    repriced_amount = F.coalesce(
        line_amount_exact(deduped_row["quantity"], deduped_row["unit_price"]), F.lit(0)
    )
    daily_df = orders_df.groupBy("batch_date").agg(
        money_sum("charged").alias("raw_amount"),
        money_sum(rejected_amount).alias("rejected_amount"),
        money_sum(cents_or_zero(deduped_row["amount"])).alias("clean_amount"),
        money_sum(repriced_amount).alias("mart_revenue"),
    )
    duplicate_amount = (
        daily_df.raw_amount - daily_df.rejected_amount - daily_df.clean_amount
    )
    return daily_df.select(
        "batch_date",
        "raw_amount",
        "rejected_amount",
        duplicate_amount.cast(TOTAL_TYPE).alias("duplicate_amount"),
        "clean_amount",
        (daily_df.mart_revenue - daily_df.clean_amount)
        .cast(TOTAL_TYPE)
        .alias("repricing"),
        "mart_revenue",
    )


def compute_restatements(sales_df: DataFrame) -> DataFrame:
    """Compute cumulative metrics per store and day as of each load that changed them.

    Each order is counted in the first load containing it, so distinct orders are a running sum.
    """
    staged_df = stage_sales(sales_df, "processed_at").dropna(subset=list(MART_KEYS))
    load_keys = [*MART_KEYS, "processed_at"]
    order_window = Window.partitionBy(*MART_KEYS, "order_id").orderBy("processed_at")
    is_new = F.isnotnull("order_id") & (F.row_number().over(order_window) == 1)
    cumulative_window = Window.partitionBy(*MART_KEYS).orderBy("processed_at")
    return (
        staged_df.groupBy(*load_keys, "order_id")
        .agg(*line_totals())
        .withColumn("new_orders", is_new.cast("long"))
        .groupBy(*load_keys)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("new_orders", "units_sold", "revenue")
            )
        )
        .select(
            *load_keys,
            F.row_number().over(cumulative_window).alias("version_no"),
            F.sum("new_orders").over(cumulative_window).alias("orders"),
            F.sum("units_sold").over(cumulative_window).alias("units_sold"),
            F.sum("revenue").over(cumulative_window).cast(TOTAL_TYPE).alias("revenue"),
        )
    )


def compute_rounding_gap(sales_df: DataFrame) -> DataFrame:
    """Compute each product's revenue gap between rounding unit prices and rounding line amounts."""
    cents = line_cents_rounded("quantity", "unit_price")
    amounts_df = sales_df.select(
        "product_id",
        line_amount_exact("quantity", "unit_price").alias("price_first"),
        (cents.try_cast("decimal(21,0)") / 100)
        .cast("decimal(21,2)")
        .alias("product_first"),
    ).filter(F.isnotnull("price_first"))
    totals_df = amounts_df.groupBy("product_id").agg(
        F.count("*").alias("n_lines"),
        F.count_if(amounts_df.price_first != amounts_df.product_first).alias(
            "differing_lines"
        ),
        money_sum("price_first").alias("price_first"),
        money_sum("product_first").alias("product_first"),
    )
    return totals_df.withColumn(
        "gap", (totals_df.price_first - totals_df.product_first).cast(TOTAL_TYPE)
    )
