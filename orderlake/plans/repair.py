"""Repair rejected orders using only the values in each row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions import line_amount_exact, round_to_cents
from orderlake.operators.validation import (
    REASON_COLUMN,
    accepted_rows,
    is_accepted,
    rejected_rows,
    rule_bad_amount,
    tag_rejects,
)
from orderlake.schemas import ORDER_COLUMNS
from orderlake.sinks.day_folders import overwrite_day_partitions, write_quarantine
from orderlake.workspace import materialize


def repair_orders(rejected: DataFrame) -> DataFrame:
    """Trim spaces from emails, recompute invalid amounts, and revalidate.

    The original reject reason is kept as ``old_reason``. Repairs never introduce new violations.
    """
    is_recomputable = (F.col("quantity") > 0) & (round_to_cents("unit_price") > 0)
    exact_amount = line_amount_exact("quantity", "unit_price").cast("double")
    amount = F.when(
        rule_bad_amount().violated & is_recomputable, exact_amount
    ).otherwise(F.col("amount"))
    repaired = rejected.withColumns(
        {"amount": amount, "customer_email": F.trim("customer_email")}
    )
    return tag_rejects(
        repaired.select(
            *ORDER_COLUMNS, "batch_date", F.col(REASON_COLUMN).alias("old_reason")
        )
    )


def repair_quarantine(
    rejected: DataFrame, quarantine_path: str, resubmissions_path: str
) -> DataFrame:
    """Repair complete days of rejects, and return each row with ``old_reason`` and ``new_reason``.

    Orders that are now valid go to daily partitions under ``resubmissions_path``; the rest overwrite
    their partitions in ``quarantine_path``. The repaired rows are materialized first, so
    ``rejected`` can safely be read from the quarantine being overwritten.
    """
    repaired = materialize(repair_orders(rejected), "mended-orders")
    reject_counts = dict(
        repaired.groupBy("batch_date").agg(F.count_if(~is_accepted())).collect()
    )
    orders = repaired.drop("old_reason")
    overwrite_day_partitions(accepted_rows(orders), resubmissions_path)
    write_quarantine(rejected_rows(orders), quarantine_path, reject_counts)
    return repaired.withColumnRenamed(REASON_COLUMN, "new_reason")
