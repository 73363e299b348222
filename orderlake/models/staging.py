"""Staging model: sales lines with decimal prices and parsed timestamps. No rows are dropped.

If the sales table is partitioned by ``order_date``, that column is passed through instead of being
derived again, so that filters on it benefit from partition pruning.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions import (
    event_date,
    line_amount_exact,
    parse_timestamp,
    round_to_cents,
    written_date,
)
from orderlake.functions.times import OFFSET_PATTERN, ORDER_TIME_PATTERN
from orderlake.operators.validation import Rule
from orderlake.schemas import PRICE_TYPE


def cast_measures(sales_df: DataFrame) -> DataFrame:
    """Cast the quantity to an integer and round the price to cents."""
    return sales_df.withColumns(
        {
            "quantity": F.col("quantity").cast("int"),
            "unit_price": round_to_cents("unit_price"),
        }
    )


def stage_sales(sales_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Cast sales lines to the staging schema, keeping any ``passthrough_cols``.

    Invalid prices and timestamps become null.
    """
    typed_df = cast_measures(sales_df).withColumn(
        "ordered_at", parse_timestamp("order_ts", strict=False)
    )
    if "order_date" not in sales_df.columns:
        typed_df = typed_df.withColumn("order_date", event_date("ordered_at"))
    return typed_df.select(
        "order_id",
        "store_id",
        "product_id",
        "quantity",
        "unit_price",
        line_amount_exact("quantity", "unit_price").alias("line_amount"),
        "ordered_at",
        "order_date",
        *passthrough_cols,
    )


def staging_query(sales_table: str, columns: Collection[str]) -> str:
    """Return the Spark SQL equivalent of :func:`stage_sales`, as persistent views require SQL."""
    price = f"try_cast(unit_price AS {PRICE_TYPE.simpleString()})"
    ordered_at = f"""CASE WHEN order_ts RLIKE r'{ORDER_TIME_PATTERN}' THEN coalesce(
        try_cast(order_ts AS timestamp_ntz),
        try_cast(regexp_replace(order_ts, r'{OFFSET_PATTERN}', '') AS timestamp_ntz)) END"""
    order_date = "order_date" if "order_date" in columns else f"date({ordered_at})"
    return f"""
        SELECT order_id, store_id, product_id, int(quantity) AS quantity,
               {price} AS unit_price,
               int(quantity) * {price} AS line_amount,
               {ordered_at} AS ordered_at,
               {order_date} AS order_date
        FROM {sales_table}
    """


def cast_rules() -> list[Rule]:
    """Return rules that flag values staging cannot cast. Null inputs are not violations."""
    return [
        Rule("bad_time", F.isnotnull("order_ts") & written_date("order_ts").isNull()),
        Rule(
            "bad_price",
            F.isnotnull("unit_price") & round_to_cents("unit_price").isNull(),
        ),
    ]


def find_cast_failures(sales_df: DataFrame) -> DataFrame:
    """Return sales lines that fail a strict build, flagged with ``bad_time`` and ``bad_price``."""
    flagged_df = sales_df.withColumns(dict(cast_rules()))
    return flagged_df.filter(flagged_df.bad_time | flagged_df.bad_price)
