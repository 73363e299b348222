"""Queries for the staging view, the daily store sales mart, their data tests and store reports."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from orderlake.functions import load_timestamp
from orderlake.layout import Layout
from orderlake.models.data_tests import no_negative_revenue
from orderlake.models.marts import daily_store_sales
from orderlake.models.staging import find_cast_failures, stage_sales
from orderlake.operators import checks
from orderlake.plans.incremental import (
    build_mart,
    open_incremental_mart,
    refresh_mart,
    store_by_order_date,
)
from orderlake.plans.modelling import build_models, check_models, publish_staging
from orderlake.queries import sql_terms as sql
from orderlake.reports.stores import (
    rollup_by_month_and_store,
    compute_revenue_trend,
    rank_weekly_top_products,
)
from orderlake.sinks.catalog import register_dataset
from orderlake.sources.tables import read_table, table_path
from orderlake.workspace import new_scratch_path, scratch_layout

FRESHNESS_CHECK_TIMES = (
    datetime(2025, 4, 1, 5),
    datetime(2025, 4, 1, 7, 45),
    datetime(2025, 4, 3, 5),
)


def build_staging_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staging view over the sales table and return its rows.

    The view is not materialized. It gives all models consistent decimal prices and timestamps.
    """
    return publish_staging(spark, _create_scratch_warehouse(spark, data_dir))


BUILD_STAGING_VIEW_SQL = f"""
    WITH {sql.staging_ctes()}
    SELECT order_id, store_id, product_id, quantity, unit_price,
        line_amount::DECIMAL(21,2) AS line_amount, ordered_at, order_date
    FROM staged
"""


def build_daily_store_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the daily store sales mart from the staging view and return the stored table.

    Rows with an unparseable timestamp or no store are grouped under null keys to preserve revenue.
    """
    return build_models(spark, _create_scratch_warehouse(spark, data_dir))


BUILD_DAILY_STORE_SALES_SQL = f"WITH {sql.staging_ctes()} SELECT * FROM mart"


def incremental_mart_refresh(
    spark: SparkSession, data_dir: str, first_built_at: datetime = datetime(2025, 3, 15)
) -> DataFrame:
    """Build the mart as of ``first_built_at``, apply later loads incrementally, and return it.

    The metrics match a full rebuild. ``refreshed`` flags the order dates that were overwritten.
    """
    sales = read_table(spark, data_dir, "warehouse_sales")
    sales = store_by_order_date(sales, new_scratch_path(spark, "dated-sales"))
    mart = open_incremental_mart(spark, new_scratch_path(spark, "mart"))
    build_mart(sales.filter(sales.processed_at < load_timestamp(first_built_at)), mart)
    refresh_mart(sales, mart)
    return mart.read().drop("order_year")


INCREMENTAL_MART_REFRESH_SQL = f"""
    WITH {sql.staging_ctes()}
    SELECT *, EXISTS (
        FROM staged WHERE processed_at >= TIMESTAMP '2025-03-15'
            AND staged.order_date IS NOT DISTINCT FROM mart.order_date) AS refreshed
    FROM mart
"""


def run_data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staging and mart models, run the five data tests, and return the results.

    Staging rows require an order ID and quantity; mart rows, a store ID and non-negative revenue.
    """
    layout = _create_scratch_warehouse(spark, data_dir)
    build_models(spark, layout)
    return check_models(spark, layout)


RUN_DATA_TESTS_SQL = f"""
    WITH {sql.staging_ctes()}
    SELECT *, failures = 0 AS passed FROM (VALUES
        ('staging', 'not_null_order_id', (SELECT count(*) FROM staged WHERE order_id IS NULL)),
        ('staging', 'not_null_quantity', (SELECT count(*) FROM staged WHERE quantity IS NULL)),
        ('mart', 'not_null_revenue', (SELECT count(*) FROM mart WHERE revenue IS NULL)),
        ('mart', 'not_null_store_id', (SELECT count(*) FROM mart WHERE store_id IS NULL)),
        ('mart', 'no_negative_revenue', (SELECT count(*) FROM mart WHERE revenue < 0))
    ) tests(model, test_name, failures)
"""


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in every staging column, not just the two covered by the nightly tests."""
    staged = _read_staged_sales(spark, data_dir)
    return checks.check_not_null(staged, staged.columns)


CHECK_NOT_NULL_SQL = f"""
    SELECT 'not_null_' || name AS test_name, value AS failures, value = 0 AS passed
    FROM (
        UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM ({BUILD_STAGING_VIEW_SQL})) ON COLUMNS(*))
"""


def negative_revenue_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily store sales rows with negative revenue.

    These rows fail the revenue test and indicate invalid prices or quantities upstream.
    """
    return checks.check_no_rows(
        daily_store_sales(_read_staged_sales(spark, data_dir)), no_negative_revenue()
    )


NEGATIVE_REVENUE_ROWS_SQL = f"{BUILD_DAILY_STORE_SALES_SQL} WHERE revenue < 0"


def check_source_freshness(
    spark: SparkSession,
    data_dir: str,
    check_times: Sequence[datetime] = FRESHNESS_CHECK_TIMES,
) -> DataFrame:
    """Check whether the latest sales load is over 26 hours old at each of ``check_times``.

    This catches missed loads, which the data tests cannot detect.
    """
    return checks.check_freshness(
        read_table(spark, data_dir, "warehouse_sales"), clocks=check_times
    )


CHECK_SOURCE_FRESHNESS_SQL = """
    SELECT *, date_diff('microsecond', max_loaded_at, checked_at) / 1e6 AS age_seconds,
        if(age_seconds <= 93600, 'pass', 'warn') AS status
    FROM (
        SELECT unnest(['2025-04-01 05:00:00', '2025-04-01 07:45:00', '2025-04-03 05:00:00'])
            ::TIMESTAMP AS checked_at, max(processed_at) AS max_loaded_at
        FROM warehouse_sales)
"""


def staging_cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales rows whose timestamp or price would fail to cast in a strict build.

    A non-strict build silently converts these values to null.
    """
    return find_cast_failures(read_table(spark, data_dir, "warehouse_sales"))


STAGING_CAST_FAILURES_SQL = f"""
    SELECT *, order_ts IS NOT NULL AND {sql.ORDERED_AT} IS NULL AS bad_time,
        unit_price IS NOT NULL AND {sql.round_to_cents("unit_price")} IS NULL AS bad_price
    FROM warehouse_sales WHERE bad_time OR bad_price
"""


def store_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue per store with rolling 7-day, month-to-date and prior-week values."""
    return compute_revenue_trend(_read_staged_sales(spark, data_dir))


STORE_REVENUE_TREND_SQL = f"""
    WITH {sql.staging_ctes()}, daily AS (
        SELECT store_id, order_date, coalesce(revenue, 0) AS revenue FROM mart)
    SELECT store_id, d.order_date, d.revenue,
        sum(e.revenue) FILTER (d.order_date - e.order_date < 7) AS revenue_7d,
        sum(e.revenue) FILTER (e.order_date >= date_trunc('month', d.order_date)) AS month_to_date,
        max(e.revenue) FILTER (d.order_date - e.order_date = 7) AS week_before
    FROM daily d JOIN daily e USING (store_id) WHERE e.order_date <= d.order_date
    GROUP BY store_id, d.order_date, d.revenue
"""


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, units and revenue by month and store, with subtotals."""
    return rollup_by_month_and_store(_read_staged_sales(spark, data_dir))


SALES_ROLLUP_SQL = f"""
    WITH {sql.staging_ctes()}
    SELECT ['month_store', 'month', 'store', 'all'][grouping(order_month, store_id) + 1] AS grain,
        order_month, store_id, {sql.SALES_METRICS}
    FROM (SELECT *, date_trunc('month', order_date)::DATE AS order_month FROM staged)
    GROUP BY CUBE (order_month, store_id) HAVING count(*) > 0
"""


def top_products_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by revenue for each store and week."""
    catalog = read_table(spark, data_dir, "product_catalog")
    return rank_weekly_top_products(_read_staged_sales(spark, data_dir), catalog)


TOP_PRODUCTS_PER_STORE_SQL = f"""
    WITH {sql.staging_ctes()}, totals AS (
        SELECT date_trunc('week', order_date)::DATE AS week_start, store_id, product_id,
            {sql.SALES_METRICS}
        FROM staged
        WHERE COLUMNS(['order_date', 'store_id', 'product_id', 'line_amount']) IS NOT NULL
        GROUP BY ALL)
    SELECT week_start, store_id, row_number() OVER (
            PARTITION BY week_start, store_id ORDER BY revenue DESC, product_id)::INTEGER
            AS product_rank,
        product_id, product_name, units_sold, revenue
    FROM totals LEFT JOIN product_catalog USING (product_id) QUALIFY product_rank <= 5
"""


def _create_scratch_warehouse(spark: SparkSession, data_dir: str) -> Layout:
    """Create an isolated warehouse and register the sales table from ``data_dir`` in it."""
    layout = scratch_layout(spark, "models")
    register_dataset(spark, layout.sales, table_path(data_dir, "warehouse_sales"))
    return layout


def _read_staged_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_sales(read_table(spark, data_dir, "warehouse_sales"))
