"""Customer analytics queries: profiles, purchase patterns and predictions."""

from pyspark.sql import DataFrame, SparkSession

from orderlake.learning.recommendations import recommend_products
from orderlake.learning.repeat_purchase import predict_repeat_purchases
from orderlake.learning.segments import segment_customers
from orderlake.learning.training import with_days_before_cutoff
from orderlake.queries import sql_terms as sql
from orderlake.reports import customers
from orderlake.sources.tables import read_table


def customer_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each customer's first and last active date, order count, spend and top product."""
    return customers.summarize_customers(
        read_table(spark, data_dir, "processed_orders")
    )


CUSTOMER_ORDER_SUMMARY_SQL = f"""
    WITH {sql.CUSTOMER_ORDERS_CTE}
    SELECT customer, count(*) AS orders, count(DISTINCT batch_date) AS active_days,
        min(batch_date) AS first_date, max(batch_date) AS last_date, sum(quantity)::BIGINT AS units,
        sum(coalesce({sql.round_to_cents("amount")}, 0))::DECIMAL(31,2) AS spend,
        first(product_id ORDER BY alike DESC, product_id) AS top_product_id
    FROM (
        SELECT *, count(product_id) OVER (PARTITION BY customer, product_id) AS alike
        FROM customer_orders)
    GROUP BY customer
"""


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention by week for each weekly cohort of new customers."""
    return customers.compute_cohort_retention(
        read_table(spark, data_dir, "processed_orders")
    )


CUSTOMER_COHORT_RETENTION_SQL = f"""
    WITH {sql.CUSTOMER_ORDERS_CTE}, visits AS (
        SELECT DISTINCT customer, date_trunc('week', batch_date)::DATE AS week,
            min(week) OVER (PARTITION BY customer) AS cohort_week
        FROM customer_orders),
    grid AS (
        SELECT cohort_week, unnest(generate_series(
                0, ((SELECT max(batch_date) FROM processed_orders) - cohort_week) // 7))::INTEGER
                AS weeks_later,
            count(DISTINCT customer) AS cohort_size
        FROM visits GROUP BY cohort_week)
    SELECT grid.*, count(customer) AS active_customers, active_customers / cohort_size AS retention
    FROM grid LEFT JOIN visits
        ON visits.cohort_week = grid.cohort_week AND week = grid.cohort_week + 7 * weeks_later
    GROUP BY grid.cohort_week, weeks_later, cohort_size
"""


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs ordered by the same customer on the same day.

    A ``lift`` above 1 means that a pair co-occurs in more baskets than expected by chance.
    """
    return customers.find_product_pairs(read_table(spark, data_dir, "processed_orders"))


PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
    WITH {sql.CUSTOMER_ORDERS_CTE}, contents AS (
        SELECT *, count(*) OVER (PARTITION BY product_id) AS n FROM (
            SELECT DISTINCT customer, batch_date, product_id FROM customer_orders
            WHERE product_id IS NOT NULL))
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets,
        a.n AS baskets_a, b.n AS baskets_b,
        count(*) * (SELECT count(DISTINCT (customer, batch_date)) FROM contents) / (a.n * b.n)
            AS lift
    FROM contents a JOIN contents b USING (customer, batch_date) WHERE a.product_id < b.product_id
    GROUP BY product_a, product_b, a.n, b.n HAVING baskets >= 2
"""


def link_customer_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve customer identities by mapping linked email addresses to a shared customer key.

    An order resent with a different email links both addresses to one customer, who would otherwise
    be counted twice.
    """
    return customers.cluster_linked_emails(read_table(spark, data_dir, "raw_orders"))


LINK_CUSTOMER_EMAILS_SQL = f"""
    WITH RECURSIVE uses AS (
        SELECT DISTINCT order_id, lower(customer_email) AS address FROM raw_orders
        WHERE {sql.VALID_EMAIL}),
    genuine AS (SELECT * FROM uses QUALIFY count(*) OVER (PARTITION BY order_id) BETWEEN 2 AND 3),
    links AS (SELECT a.address AS a, b.address AS b FROM genuine a JOIN genuine b USING (order_id)),
    reach AS (
        SELECT address, address AS reached FROM uses
        UNION SELECT address, b FROM reach JOIN links ON a = reached)
    SELECT address, min(reached) AS customer_key, count(*) AS n_addresses
    FROM reach GROUP BY address
"""


def customer_segments(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Group customers into five segments by recency, frequency and monetary value (RFM)."""
    return segment_customers(read_table(spark, data_dir, "processed_orders"), seed=seed)


def repeat_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's probability of reordering within two weeks, and the actual outcome."""
    return predict_repeat_purchases(read_table(spark, data_dir, "processed_orders"))


def product_recommendations(
    spark: SparkSession, data_dir: str, holdout_days: int = 14
) -> DataFrame:
    """Recommend five new products per customer, holding out the latest days to measure hit rate."""
    orders = with_days_before_cutoff(
        read_table(spark, data_dir, "processed_orders"), holdout_days
    )
    return recommend_products(orders.filter(orders.age >= 0))
