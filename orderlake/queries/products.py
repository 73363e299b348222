"""Product pricing and demand queries."""

from pyspark.sql import DataFrame, SparkSession

from orderlake.learning.forecast import forecast_demand
from orderlake.queries import sql_terms as sql
from orderlake.reports import prices
from orderlake.sources.tables import read_table

_PRICED_CTE = f"""priced AS (
    SELECT product_id, batch_date, quantity, {sql.round_to_cents("unit_price")} AS price
    FROM processed_orders WHERE product_id IS NOT NULL AND price > 0)"""


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's selling price history as validity periods.

    The catalog stores only the current list price, so promotions must be derived from orders.
    """
    return prices.build_price_periods(read_table(spark, data_dir, "processed_orders"))


PRICE_HISTORY_SQL = f"""
    WITH {_PRICED_CTE}, daily AS (
        SELECT product_id, batch_date, price FROM priced GROUP BY product_id, batch_date, price
        QUALIFY row_number() OVER (
            PARTITION BY product_id, batch_date ORDER BY count(*) DESC, price) = 1),
    runs AS (
        SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY batch_date)
            - row_number() OVER (PARTITION BY product_id, price ORDER BY batch_date) AS run
        FROM daily)
    SELECT product_id, min(batch_date) AS valid_from,
        lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from) AS valid_to,
        price, count(*) AS days_seen
    FROM runs GROUP BY product_id, price, run
"""


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of daily demand for each product.

    An ``elasticity`` of -2 means a 1% price cut is associated with about 2% more units sold.
    """
    return prices.estimate_elasticities(read_table(spark, data_dir, "processed_orders"))


PRICE_ELASTICITY_SQL = f"""
    WITH {_PRICED_CTE}, daily AS (
        SELECT product_id, ln(first(price ORDER BY n DESC, price)) AS x, ln(sum(units)) AS y
        FROM (
            SELECT product_id, batch_date, price, count(*) AS n, sum(quantity) AS units
            FROM priced WHERE quantity > 0 GROUP BY ALL)
        GROUP BY product_id, batch_date)
    SELECT product_id, count(*) AS n_days,
        if(abs(regr_slope(y, x)) <= 1e-6, 0, regr_slope(y, x)) AS elasticity,
        if(abs(regr_intercept(y, x)) <= 1e-6, 0, regr_intercept(y, x)) AS intercept
    FROM daily GROUP BY product_id HAVING n_days >= 5 AND count(DISTINCT x) > 1
"""


def clip_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's typical price band by sigma clipping until no outliers remain.

    Validation does not check prices. Multiple passes are needed because extreme outliers mask
    smaller ones.
    """
    return prices.compute_price_bands(read_table(spark, data_dir, "raw_orders"))


CLIP_PRICE_OUTLIERS_SQL = """
    WITH RECURSIVE passes AS (
        SELECT product_id, 0 AS pass, count(*) AS n, list(unit_price) AS kept FROM raw_orders
        WHERE product_id IS NOT NULL AND unit_price > 0 AND unit_price < 1e12 GROUP BY product_id
        UNION ALL
        SELECT product_id, pass + 1, n, list_filter(kept, lambda p: abs(p - mean) <= reach) AS fewer
        FROM (
            SELECT *, list_avg(kept) AS mean, 3 * list_stddev_pop(kept) + 0.001 AS reach
            FROM passes)
        WHERE list_max(kept) - mean > reach OR mean - list_min(kept) > reach)
    SELECT product_id, pass AS rounds, len(kept) AS kept_rows, n - len(kept) AS dropped_rows,
        list_min(kept) AS low_price, list_avg(kept) AS mean_price, list_max(kept) AS high_price
    FROM passes QUALIFY pass = max(pass) OVER (PARTITION BY product_id)
"""


def forecast_product_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each product's daily unit demand for the next seven days."""
    return forecast_demand(read_table(spark, data_dir, "processed_orders"))
