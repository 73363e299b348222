"""Streaming jobs that incrementally aggregate sales lines into store totals.

Each micro-batch writes only its deltas, which are summed on read. No state is held in memory
between batches, so data may arrive arbitrarily late.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from orderlake.functions import (
    event_date,
    filing_date,
    hour_start,
    line_amount_exact,
    order_key_date,
)
from orderlake.models.marts import COUNTED_KEY, mart_additions
from orderlake.models.staging import stage_sales
from orderlake.schemas import MART_KEYS, MART_SCHEMA, build_schema, with_date_fields
from orderlake.sinks.versioned import VersionedTable
from orderlake.streaming.batches import (
    COMPACTION_THRESHOLD,
    batch_commit_metadata,
    is_batch_committed,
    find_existing_keys,
    start_foreach_batch,
)
from orderlake.workspace import cached

COUNTED_ORDERS_SCHEMA = build_schema(
    order_date=DateType(),
    store_id=StringType(),
    order_id=StringType(),
    filed_on=DateType(),
)
HOURLY_SCHEMA = build_schema(
    hour_start=TimestampNTZType(),
    store_id=LongType(),
    n_lines=LongType(),
    units_sold=LongType(),
    revenue=DecimalType(38, 2),
)


def start_daily_mart(
    sales: DataFrame, root: str, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update :func:`daily_mart` to match a full rebuild from all sales so far."""
    staged = stage_sales(sales).select(*COUNTED_KEY, "quantity", "line_amount")
    return start_foreach_batch(staged, root, add_to_daily_mart, interval)


def add_to_daily_mart(staged: DataFrame, batch_id: int, root: str) -> None:
    """Add a batch's totals to the mart, counting each order only once per store and date.

    The counted orders are committed last, so a replay after a crash finds the same new orders.
    """
    spark = staged.sparkSession
    counted_table = VersionedTable(
        spark,
        f"{root}/counted",
        COUNTED_ORDERS_SCHEMA,
        "filed_on",
        fold_at=COMPACTION_THRESHOLD,
    )
    if is_batch_committed(counted_table, batch_id):
        return
    # Partition undated orders by the date in their id, or every batch would scan all of them.
    partition_date = F.coalesce(
        filing_date("order_date"), filing_date(order_key_date("order_id"))
    )
    with cached(staged.withColumn("filed_on", partition_date)) as lines:
        existing_keys_df = find_existing_keys(
            counted_table, lines.filter(F.isnotnull("order_id")), COUNTED_KEY
        )
        with cached(mart_additions(lines, existing_keys_df, "filed_on")) as orders_df:
            mart = daily_mart(spark, root)
            if not is_batch_committed(mart, batch_id):
                deltas_df = orders_df.withColumn(
                    "month", filing_date("order_date", "month")
                )
                mart.commit(deltas_df, marks=batch_commit_metadata(batch_id))
            counted_table.commit(
                orders_df.filter("orders > 0"), marks=batch_commit_metadata(batch_id)
            )


def daily_mart(spark: SparkSession, root: str) -> VersionedTable:
    """Open the table of orders, units and revenue per date and store, partitioned by ``month``."""
    return _open_totals_table(spark, f"{root}/mart", MART_SCHEMA, MART_KEYS)


def start_hourly_totals(
    till_sales: DataFrame, root: str, interval: str | None = None
) -> StreamingQuery:
    """Incrementally aggregate point-of-sale lines into :func:`hourly_totals` per store."""
    timestamped_df = till_sales.filter(F.isnotnull("ordered_at"))
    lines = timestamped_df.select(
        hour_start("ordered_at").alias("hour_start"),
        "store_id",
        F.lit(1).alias("n_lines"),
        F.col("quantity").alias("units_sold"),
        line_amount_exact("quantity", "unit_price").alias("revenue"),
        filing_date(event_date("ordered_at"), "month").alias("month"),
    )
    return start_foreach_batch(lines, root, add_to_hourly_totals, interval)


def add_to_hourly_totals(lines: DataFrame, batch_id: int, root: str) -> None:
    table = hourly_totals(lines.sparkSession, root)
    if not is_batch_committed(table, batch_id):
        table.commit(lines, marks=batch_commit_metadata(batch_id))


def hourly_totals(spark: SparkSession, root: str) -> VersionedTable:
    """Open the table of lines, units and revenue per hour and store, partitioned by ``month``."""
    return _open_totals_table(
        spark, f"{root}/hourly", HOURLY_SCHEMA, ("hour_start", "store_id")
    )


def _open_totals_table(
    spark: SparkSession, root: str, schema: StructType, keys: Sequence[str]
) -> VersionedTable:
    """Open an aggregate table that groups by ``keys`` and sums the other columns of ``schema``."""

    def sum_by_keys(df: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in schema.names if name not in keys)
        return df.groupBy(*keys, "month").agg(*sums)

    table_schema = with_date_fields(schema, "month")
    return VersionedTable(
        spark,
        root,
        table_schema,
        "month",
        fold_at=COMPACTION_THRESHOLD,
        combine=sum_by_keys,
    )
