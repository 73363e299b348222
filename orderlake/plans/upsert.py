"""Upsert clean orders into a sales table by key, instead of overwriting whole days.

The table is partitioned by the date in the order id, so a merge reads only the partitions that can
contain its orders, and rewrites only those with changes.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType

from orderlake.frames import collect_distinct_dates
from orderlake.functions import filing_date, is_any_day, order_key_date
from orderlake.models.sales import to_sales_contract
from orderlake.operators.dedup import dedup_by_key
from orderlake.operators.merge import INSERTED, KEPT, UPDATED, merge_rows
from orderlake.schemas import SALES_SCHEMA, extend_schema
from orderlake.sinks.versioned import VersionedTable
from orderlake.workspace import cached

log = logging.getLogger(__name__)

MERGED_SALES_SCHEMA = extend_schema(
    SALES_SCHEMA, key_date=DateType(), merge_action=StringType()
)


def open_merged_sales(spark: SparkSession, root: str) -> VersionedTable:
    """Open a sales table whose ``merge_action`` records how a merge last changed each row, if ever."""
    return VersionedTable(spark, root, MERGED_SALES_SCHEMA, "key_date")


def import_sales(sales: DataFrame, table: VersionedTable) -> None:
    """Initialize ``table`` from existing sales lines, replacing its contents."""
    table.commit(
        _with_key_date(sales).withColumn("merge_action", F.lit(KEPT)),
        replace=table.days,
    )


def upsert_orders(
    clean_orders: DataFrame, table: VersionedTable, processed_at: Column
) -> dict[str, int]:
    """Upsert each order's latest version into ``table``, and return row counts by merge action."""
    sales = _with_key_date(to_sales_contract(clean_orders, processed_at))
    days = collect_distinct_dates(sales, "key_date")
    latest_sales = dedup_by_key(sales, ["order_id"], [F.desc("batch_date")]).drop(
        "batch_date"
    )
    merged = merge_rows(
        table.read(days),
        latest_sales,
        on=["order_id", "product_id"],
        compare=["quantity", "unit_price", "order_ts"],
        stamp=["processed_at"],
        action="change",
    )
    counts = {
        INSERTED: 0,
        UPDATED: 0,
        KEPT: table.read(table.days.difference(days)).count(),
    }
    with cached(merged):
        changed_days = set()
        for day, action, n_rows in (
            merged.groupBy("key_date", "change").count().collect()
        ):
            counts[action] += n_rows
            if action != KEPT:
                changed_days.add(day)
        if changed_days:
            last_action = F.coalesce(F.nullif("change", F.lit(KEPT)), "merge_action")
            rows_to_write = merged.filter(is_any_day("key_date", changed_days))
            table.commit(
                rows_to_write.withColumn("merge_action", last_action),
                replace=changed_days,
            )
    log.info("merged into %s: %s", table.root, counts)
    return counts


def _with_key_date(sales: DataFrame) -> DataFrame:
    return sales.withColumn("key_date", filing_date(order_key_date("order_id")))
