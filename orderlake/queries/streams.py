"""Streaming queries that replay a stored table in batches, restarting the job between batches."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.plans.cleaning import read_clean
from orderlake.queries import sql_terms as sql
from orderlake.sinks.csv_files import land_csv
from orderlake.sources.tables import read_table
from orderlake.streaming import orders, sales
from orderlake.streaming.ingest import ingest_new_files, read_ingest_report
from orderlake.streaming.replay import replay, split_by_arrival
from orderlake.workspace import new_scratch_path, scratch_layout


def stream_ingest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean orders as files land and return final metrics and stored row counts per batch date.

    A late file reruns cleaning and the quality gate for its date, so arrival order doesn't matter.
    """
    layout = scratch_layout(spark, "ingest", multiline=True)
    raw_orders = read_table(spark, data_dir, "raw_orders")
    for batch in split_by_arrival(raw_orders, raw_orders.landed_at):
        land_csv(batch, layout.landing, append=True)
        ingest_new_files(spark, layout).awaitTermination()
    stored_counts = (
        read_clean(spark, layout)
        .groupBy("batch_date")
        .agg(F.count("*").alias("stored_rows"))
    )
    return (
        read_ingest_report(spark, layout)
        .join(stored_counts, "batch_date", "left")
        .withColumn("stored_rows", F.when(F.col("passed"), F.col("stored_rows")))
    )


STREAM_INGEST_ORDERS_SQL = f"""
    WITH {sql.LANDED_CTE}, {sql.cleaning("landed")}
    SELECT *, CASE WHEN passed THEN clean END AS stored_rows FROM metrics
"""


def stream_quarantine_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate orders as they arrive and return the quarantined rows.

    Each row is routed to exactly one of the two outputs. The quality gate does not apply because
    a batch date is never complete in a stream.
    """
    root = new_scratch_path(spark, "routed-orders")
    raw_orders = read_table(spark, data_dir, "raw_orders")
    replay(raw_orders, raw_orders.landed_at, partial(orders.start_routing, root=root))
    return orders.read_routed_output(spark, root, "quarantine")


STREAM_QUARANTINE_REJECTS_SQL = f"""
    WITH {sql.cleaning()} SELECT * FROM tagged WHERE reject_reason <> ''
"""


def stream_dedup_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream and return the first valid record per order ID and batch date."""
    root = new_scratch_path(spark, "passed-orders")
    raw_orders = read_table(spark, data_dir, "raw_orders")
    replay(raw_orders, raw_orders.landed_at, partial(orders.start_dedup, root=root))
    return orders.passed_orders(spark, root).read()


STREAM_DEDUP_ORDERS_SQL = f"""
    WITH {sql.cleaning()}
    SELECT {sql.ORDER_FIELDS}, batch_date FROM tagged WHERE reject_reason = ''
    QUALIFY row_number() OVER (
        PARTITION BY batch_date, order_id ORDER BY landed_at, {sql.ORDER_FIELDS}) = 1
"""


def stream_latest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert orders as corrections arrive and return the latest valid version of each."""
    root = new_scratch_path(spark, "latest-orders")
    raw_orders = read_table(spark, data_dir, "raw_orders")
    replay(
        raw_orders, raw_orders.landed_at, partial(orders.start_latest_orders, root=root)
    )
    return orders.latest_orders(spark, root).read().drop("key_month")


STREAM_LATEST_ORDERS_SQL = f"""
    WITH {sql.cleaning()}
    SELECT * EXCLUDE (reject_reason), count(*) OVER (PARTITION BY order_id) AS versions
    FROM tagged WHERE reject_reason = ''
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY landed_at DESC, {sql.ORDER_FIELDS}, batch_date) = 1
"""


def stream_daily_store_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the daily store sales mart as loads arrive and return it."""
    root = new_scratch_path(spark, "daily-mart")
    sales_lines = read_table(spark, data_dir, "warehouse_sales")
    replay(
        sales_lines,
        sales_lines.processed_at,
        partial(sales.start_daily_mart, root=root),
    )
    return sales.daily_mart(spark, root).read().drop("month")


STREAM_DAILY_STORE_SALES_SQL = f"WITH {sql.staging_ctes()} SELECT * FROM mart"


def stream_hourly_store_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate POS sales by store and hour, replayed in file order and including late events."""
    root = new_scratch_path(spark, "hourly-totals")
    pos_sales = read_table(spark, data_dir, "store_orders")
    replay(
        pos_sales,
        F.col("_metadata.row_index"),
        partial(sales.start_hourly_totals, root=root),
    )
    return sales.hourly_totals(spark, root).read().drop("month")


STREAM_HOURLY_STORE_SALES_SQL = f"""
    SELECT date_trunc('hour', ordered_at) AS hour_start, store_id, count(*) AS n_lines,
        sum(quantity)::BIGINT AS units_sold,
        sum(quantity::DECIMAL(20,0) * {sql.round_to_cents("unit_price")}) AS revenue
    FROM store_orders WHERE ordered_at IS NOT NULL GROUP BY ALL
"""
