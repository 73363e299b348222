"""Reconciliation queries for duplicates, late loads, rounding and lake/warehouse mismatches."""

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators.validation import accepted_rows, tag_rejects
from orderlake.queries import sql_terms as sql
from orderlake.reports import duplicates, reconciliation
from orderlake.sources.tables import read_table


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate orders with conflicting values, where it matters which record is retained."""
    accepted = accepted_rows(tag_rejects(read_table(spark, data_dir, "raw_orders")))
    return duplicates.find_conflicting_duplicates(accepted)


_CONFLICTING_COLUMNS_SQL = ", ".join(
    f"CASE WHEN count(DISTINCT [{name}]) > 1 THEN '{name}' END"
    for name in sql.ORDER_FIELDS.split(", ")
)

DUPLICATE_CONFLICTS_SQL = f"""
    WITH {sql.cleaning()}
    SELECT batch_date, order_id, count(*) AS copies,
        count(DISTINCT ({sql.ORDER_FIELDS})) AS variants,
        concat_ws(',', {_CONFLICTING_COLUMNS_SQL}) AS differing_columns
    FROM tagged WHERE reject_reason = '' GROUP BY batch_date, order_id HAVING variants > 1
"""


def cross_day_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that were counted more than once because they appear on multiple batch dates."""
    return duplicates.find_cross_day_duplicates(
        read_table(spark, data_dir, "processed_orders")
    )


CROSS_DAY_REPEATS_SQL = f"""
    SELECT order_id, count(*) + 1 AS n_days, first_batch_date, max(batch_date) AS last_batch_date,
        sum(quantity)::BIGINT AS extra_units,
        sum(coalesce({sql.round_to_cents("amount")}, 0))::DECIMAL(31,2) AS extra_amount
    FROM (
        SELECT *, min(batch_date) OVER (PARTITION BY order_id) AS first_batch_date
        FROM processed_orders)
    WHERE batch_date > first_batch_date GROUP BY order_id, first_batch_date
"""


def suspected_double_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that appear to have been submitted twice under different IDs.

    The same customer, product and quantity within five minutes is likely a double click, which
    deduplication by order ID cannot catch.
    """
    return duplicates.find_double_submissions(
        read_table(spark, data_dir, "processed_orders")
    )


SUSPECTED_DOUBLE_ORDERS_SQL = f"""
    WITH {sql.CUSTOMER_ORDERS_CTE}
    SELECT batch_date, order_id, customer, product_id,
        lag(order_id) OVER alike AS previous_order_id,
        date_diff('microsecond', lag(ordered_at) OVER alike, ordered_at) / 1e6 AS gap_seconds
    FROM (SELECT *, {sql.ORDERED_AT} AS ordered_at FROM customer_orders)
    WHERE product_id IS NOT NULL AND ordered_at IS NOT NULL
    WINDOW alike AS (
        PARTITION BY customer, product_id, quantity ORDER BY ordered_at, order_id, batch_date)
    QUALIFY previous_order_id <> order_id AND gap_seconds <= 300
"""


def reconcile_lake_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that differ between the lake's clean layer and the warehouse.

    The ``status`` is ``lake_only``, ``warehouse_only``, ``count_differs`` or ``values_differ``.
    """
    return reconciliation.diff_lake_and_warehouse(
        read_table(spark, data_dir, "processed_orders"),
        read_table(spark, data_dir, "warehouse_sales"),
    )


RECONCILE_LAKE_WAREHOUSE_SQL = """
    WITH lake AS (
        SELECT order_id, list_sort(list((product_id, quantity, unit_price, order_ts))) AS in_lake
        FROM processed_orders GROUP BY order_id),
    warehouse AS (
        SELECT order_id, list_sort(list((product_id, quantity, unit_price, order_ts))) AS in_sales
        FROM warehouse_sales WHERE order_id IS NOT NULL GROUP BY order_id)
    SELECT order_id, coalesce(len(in_lake), 0) AS lake_rows,
        coalesce(len(in_sales), 0) AS warehouse_rows,
        CASE WHEN warehouse_rows = 0 THEN 'lake_only' WHEN lake_rows = 0 THEN 'warehouse_only'
            WHEN lake_rows <> warehouse_rows THEN 'count_differs' ELSE 'values_differ' END AS status
    FROM lake FULL JOIN warehouse USING (order_id) WHERE in_lake IS DISTINCT FROM in_sales
"""


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily adjustments that reconcile raw revenue to mart revenue.

    The mart excludes rejects and duplicates, and uses quantity times price instead of the amount
    charged.
    """
    return reconciliation.build_revenue_bridge(
        tag_rejects(read_table(spark, data_dir, "raw_orders"))
    )


REVENUE_BRIDGE_SQL = f"""
    WITH {sql.cleaning()}, classed AS (
        SELECT batch_date, coalesce({sql.round_to_cents("amount")}, 0) AS charged,
            quantity::DECIMAL(19,0) * coalesce({sql.round_to_cents("unit_price")}, 0) AS repriced,
            CASE WHEN reject_reason <> '' THEN 'rejected'
                WHEN row_number() OVER (PARTITION BY batch_date, order_id, reject_reason
                    ORDER BY {sql.ORDER_FIELDS}) = 1 THEN 'kept'
                ELSE 'duplicate' END AS fate
        FROM tagged)
    SELECT batch_date, COLUMNS(* EXCLUDE (batch_date))::DECIMAL(31,2) FROM (
        SELECT batch_date, sum(charged) AS raw_amount,
            sum(if(fate = 'rejected', charged, 0)) AS rejected_amount,
            sum(if(fate = 'duplicate', charged, 0)) AS duplicate_amount,
            sum(if(fate = 'kept', charged, 0)) AS clean_amount,
            sum(if(fate = 'kept', repriced - charged, 0)) AS repricing,
            sum(if(fate = 'kept', repriced, 0)) AS mart_revenue
        FROM classed GROUP BY batch_date)
"""


def mart_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's daily metrics as of each load that affected them.

    Late-arriving rows restate dates already reported; this shows the dashboard's values over time.
    """
    return reconciliation.compute_restatements(
        read_table(spark, data_dir, "warehouse_sales")
    )


MART_RESTATEMENTS_SQL = f"""
    WITH {sql.staging_ctes()}, loads AS (SELECT DISTINCT order_date, store_id, processed_at FROM staged)
    SELECT order_date, store_id, loads.processed_at,
        count(DISTINCT staged.processed_at)::INTEGER AS version_no, {sql.SALES_METRICS}
    FROM loads JOIN staged USING (order_date, store_id)
    WHERE staged.processed_at <= loads.processed_at GROUP BY ALL
"""


def money_rounding_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-product difference between warehouse and point-of-sale rounding."""
    return reconciliation.compute_rounding_gap(
        read_table(spark, data_dir, "warehouse_sales")
    )


MONEY_ROUNDING_GAP_SQL = f"""
    SELECT product_id, count(*) AS n_lines, count(*) FILTER (exact <> rounded) AS differing_lines,
        sum(exact)::DECIMAL(31,2) AS price_first, sum(rounded)::DECIMAL(31,2) AS product_first,
        sum(exact - rounded)::DECIMAL(31,2) AS gap
    FROM (
        SELECT product_id, quantity::DECIMAL(19,0) * {sql.round_to_cents("unit_price")} AS exact,
            TRY_CAST(round_even(quantity * unit_price * 100, 0) AS DECIMAL(21,0)) * 0.01 AS rounded
        FROM warehouse_sales)
    WHERE exact IS NOT NULL GROUP BY product_id
"""
