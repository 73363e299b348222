"""Loads that overwrite by delivery batch instead of by order date.

Partitioning the sales table by ``batch_date`` ensures that reloading an old day never removes
late-arriving lines from another batch.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions import event_date, is_any_day, written_date
from orderlake.layout import Table
from orderlake.models.sales import to_sales_contract
from orderlake.plans.loading import count_deliveries
from orderlake.schemas import SALES_SCHEMA, with_date_fields
from orderlake.sinks.catalog import ensure_table, overwrite_date_partitions
from orderlake.sinks.versioned import VersionedTable

BATCH_SALES_SCHEMA = with_date_fields(SALES_SCHEMA, "batch_date")


def reload_batches(
    clean_df: DataFrame, table: Table, batch_dates: Iterable[date], processed_at: Column
) -> DataFrame:
    """Overwrite the ``batch_dates`` partitions of an unversioned table and report their ``n_rows``.

    Empty batches are not loaded. The overwrite is not atomic: after a crash, a batch may be missing
    until it is reloaded.
    """
    ensure_table(
        clean_df.sparkSession, table, BATCH_SALES_SCHEMA, partition_by=["batch_date"]
    )
    report_df, non_empty_dates = count_deliveries(clean_df, batch_dates)
    if non_empty_dates:
        overwrite_date_partitions(
            _build_sales_lines(clean_df, non_empty_dates, processed_at), table
        )
    return report_df


def open_published_sales(spark: SparkSession, root: str) -> VersionedTable:
    """Open a sales table partitioned by ``batch_date`` whose commits are atomic to readers."""
    return VersionedTable(spark, root, BATCH_SALES_SCHEMA, "batch_date")


def import_history(sales_df: DataFrame, table: VersionedTable) -> None:
    """Initialize ``table`` from historical sales lines that have no batch date.

    Each line's batch date is its order date, falling back to the day before it was loaded.
    """
    batch_date = F.coalesce(
        written_date("order_ts"), F.date_sub(event_date("processed_at"), 1)
    )
    table.commit(sales_df.withColumn("batch_date", batch_date), replace=table.days)


def publish_batches(
    clean_df: DataFrame,
    table: VersionedTable,
    batch_dates: Iterable[date],
    processed_at: Column,
) -> DataFrame:
    """Like :func:`reload_batches`, but atomic: a crash leaves the existing batches intact."""
    report_df, non_empty_dates = count_deliveries(clean_df, batch_dates)
    if non_empty_dates:
        table.commit(
            _build_sales_lines(clean_df, non_empty_dates, processed_at),
            replace=non_empty_dates,
        )
    return report_df


def _build_sales_lines(
    clean_df: DataFrame, batch_dates: list[date], processed_at: Column
) -> DataFrame:
    return to_sales_contract(
        clean_df.filter(is_any_day("batch_date", batch_dates)), processed_at
    )
