"""Reports on duplicates that daily deduplication by order ID masks or fails to detect."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions import (
    cents_or_zero,
    customer_address,
    hash_first,
    parse_timestamp,
    seconds_between,
)
from orderlake.operators.dedup import DAILY_KEY
from orderlake.operators.sequences import with_previous
from orderlake.schemas import ORDER_COLUMNS, TOTAL_TYPE


def find_conflicting_duplicates(accepted_orders: DataFrame) -> DataFrame:
    """Find orders with conflicting duplicates within a batch date, and the columns that differ."""
    non_key_columns = [name for name in ORDER_COLUMNS if name not in DAILY_KEY]

    def has_conflict(name: str) -> Column:
        is_partially_null = F.count(name).between(1, F.count("*") - 1)
        return is_partially_null | (F.min(name) != F.max(name))

    differing_columns = F.concat_ws(
        ",", *(F.when(has_conflict(name), name) for name in non_key_columns)
    )
    return (
        accepted_orders.groupBy(*DAILY_KEY, *non_key_columns)
        .agg(F.count("*").alias("copies"))
        .groupBy(*hash_first(DAILY_KEY))
        .agg(
            F.sum("copies").alias("copies"),
            F.count("*").alias("variants"),
            differing_columns.alias("differing_columns"),
        )
        .filter(F.col("variants") > 1)
        .select(*DAILY_KEY, "copies", "variants", "differing_columns")
    )


def find_cross_day_duplicates(clean_orders: DataFrame) -> DataFrame:
    """Find orders duplicated across batch dates, with the overcounted units and amount."""

    def sum_excluding_first_day(value: Column) -> Column:
        return F.sum(value) - F.min_by(value, "batch_date")

    return (
        clean_orders.groupBy("order_id")
        .agg(
            F.count("*").alias("n_days"),
            F.min("batch_date").alias("first_batch_date"),
            F.max("batch_date").alias("last_batch_date"),
            sum_excluding_first_day(F.col("quantity")).alias("extra_units"),
            sum_excluding_first_day(cents_or_zero("amount"))
            .cast(TOTAL_TYPE)
            .alias("extra_amount"),
        )
        .filter(F.col("n_days") > 1)
    )


def find_double_submissions(
    clean_orders: DataFrame, within_seconds: int = 300
) -> DataFrame:
    """Find orders that closely follow another ID with the same customer, product and quantity."""
    parsed_orders = clean_orders.select(
        "batch_date",
        "order_id",
        customer_address().alias("customer"),
        "product_id",
        "quantity",
        parse_timestamp("order_ts", strict=False).alias("ordered_at"),
    ).dropna(subset=["customer", "product_id"])
    # Unparseable timestamps sort last with a null gap. Filtering them would parse every row twice.
    lagged_orders = with_previous(
        parsed_orders,
        group_by=["customer", "product_id", "quantity"],
        order_by=["ordered_at", "order_id", "batch_date"],
        columns=["order_id", "ordered_at"],
    )
    gap_seconds = seconds_between("previous.ordered_at", "ordered_at")
    return lagged_orders.filter(
        (F.col("previous.order_id") != F.col("order_id"))
        & (gap_seconds <= within_seconds)
    ).select(
        "batch_date",
        "order_id",
        "customer",
        "product_id",
        F.col("previous.order_id").alias("previous_order_id"),
        gap_seconds.cast("double").alias("gap_seconds"),
    )
