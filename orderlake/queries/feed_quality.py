"""Data quality reports on the order feed: volume, column profiles, lateness, gaps and rejects."""

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators.validation import rejected_rows, tag_rejects
from orderlake.queries import sql_terms as sql
from orderlake.reports import deliveries, rejects
from orderlake.sources.tables import read_table


def daily_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days whose batch is missing, or far smaller or larger than the baseline.

    The quality gate only checks the reject rate, so a partial batch of valid rows would pass it.
    """
    return deliveries.detect_volume_anomalies(read_table(spark, data_dir, "raw_orders"))


DAILY_VOLUME_ANOMALIES_SQL = f"""
    WITH {sql.calendar("raw_orders")}, daily AS (
        SELECT batch_date, count(landed_at) AS n_rows
        FROM calendar LEFT JOIN raw_orders USING (batch_date) GROUP BY ALL)
    SELECT *, CASE WHEN count(*) OVER earlier >= 7 THEN median(n_rows) OVER earlier END AS baseline,
        CASE WHEN n_rows = 0 THEN 'missing' WHEN baseline IS NULL THEN 'no_baseline'
            WHEN n_rows < baseline / 2 THEN 'low' WHEN n_rows > baseline * 2 THEN 'high'
            ELSE 'normal' END AS status
    FROM daily WINDOW earlier AS (ORDER BY batch_date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
"""


def daily_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the null count, cardinality and range of every order column per day.

    A sudden change in these metrics indicates data drift, even if no validation rule is violated.
    """
    return deliveries.profile_columns(read_table(spark, data_dir, "raw_orders"))


_NUMERIC_STATS_SQL = """min(v::DOUBLE) FILTER (isfinite(v::DOUBLE)) AS min_value,
    max(v::DOUBLE) FILTER (isfinite(v::DOUBLE)) AS max_value, NULL::INTEGER AS max_length"""
_STRING_STATS_SQL = """NULL::DOUBLE AS min_value, NULL::DOUBLE AS max_value,
    max(length(v))::INTEGER AS max_length"""

DAILY_COLUMN_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT batch_date, '{name}' AS column_name, count(*) - count(v) AS n_nulls,
        count(DISTINCT v) AS n_distinct, max(alike) AS top_count,
        {_NUMERIC_STATS_SQL if name in ("quantity", "unit_price", "amount") else _STRING_STATS_SQL}
    FROM (
        SELECT batch_date, {name} AS v, count(v) OVER (PARTITION BY batch_date, v) AS alike
        FROM raw_orders)
    GROUP BY batch_date
    """ for name in sql.ORDER_FIELDS.split(", "))


def late_order_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the lag between order date and batch date.

    Reloading an order date would delete its late-arriving rows without restoring them.
    """
    return deliveries.profile_lateness(read_table(spark, data_dir, "raw_orders"))


LATE_ORDER_PROFILE_SQL = f"""
    SELECT *, n_rows / sum(n_rows) OVER (PARTITION BY batch_date) AS share
    FROM (
        SELECT batch_date, (batch_date - {sql.ORDER_DATE})::INTEGER AS lag_days, count(*) AS n_rows
        FROM raw_orders GROUP BY ALL)
"""


def order_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each day's order sequence numbers.

    The shop numbers each day's orders from 0, so a gap means missing orders, which row-level
    validation cannot detect.
    """
    return deliveries.find_sequence_gaps(read_table(spark, data_dir, "raw_orders"))


ORDER_SEQUENCE_GAPS_SQL = r"""
    WITH numbers AS (
        SELECT DISTINCT order_id[:8] AS day_prefix, TRY_CAST(order_id[10:] AS BIGINT) AS n
        FROM raw_orders WHERE regexp_full_match(order_id, '\d{8}-\d{5,18}'))
    SELECT day_prefix, lag(n, 1, -1) OVER (PARTITION BY day_prefix ORDER BY n) + 1 AS gap_start,
        n - 1 AS gap_end, n - gap_start AS n_missing
    FROM numbers QUALIFY n_missing > 0
"""


def reject_reason_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each day's rejects by validation rule.

    ``sole_failures`` counts the rows that violate only that rule and would otherwise pass.
    """
    return rejects.count_rejects_by_rule(read_table(spark, data_dir, "raw_orders"))


REJECT_REASON_BREAKDOWN_SQL = f"""
    WITH {sql.cleaning()}
    SELECT batch_date, rule_name, count(*) FILTER (contains(reject_reason, rule_name)) AS failures,
        count(*) FILTER (reject_reason = rule_name) AS sole_failures,
        failures / count(*) AS failure_rate
    FROM (
        SELECT batch_date, reject_reason,
            unnest(['missing order_id', 'bad amount', 'bad quantity', 'invalid email']) AS rule_name
        FROM tagged)
    GROUP BY batch_date, rule_name
"""


def quarantine_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether, and how soon, each rejected order was resent as a valid row.

    The status is ``recovered``, ``already_accepted`` or ``never_accepted``. Orders that were never
    accepted are still missing from sales.
    """
    return rejects.find_reject_recoveries(
        tag_rejects(read_table(spark, data_dir, "raw_orders"))
    )


QUARANTINE_RECOVERY_SQL = f"""
    WITH {sql.cleaning()}
    SELECT order_id, count(*) FILTER (reject_reason <> '') AS rejected_rows,
        min(landed_at) FILTER (reject_reason <> '') AS first_rejected_at,
        min(landed_at) FILTER (reject_reason = '') AS first_accepted_at,
        CASE WHEN first_accepted_at IS NULL THEN 'never_accepted'
            WHEN first_accepted_at > first_rejected_at THEN 'recovered'
            ELSE 'already_accepted' END AS status,
        CASE WHEN status = 'recovered'
            THEN date_diff('microsecond', first_rejected_at, first_accepted_at) // 1000000
            END AS wait_seconds
    FROM tagged WHERE order_id IS NOT NULL GROUP BY order_id HAVING rejected_rows > 0
"""


def quarantine_review_sample(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Randomly sample five rejects per day and reason for manual review."""
    rejected = rejected_rows(tag_rejects(read_table(spark, data_dir, "raw_orders")))
    return rejects.sample_rejects(rejected, seed=seed)


def extended_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean orders with issues that the validation rules do not cover.

    Invalid timestamps, prices and products reach the mart unchecked, as do mismatched amounts.
    """
    catalog = read_table(spark, data_dir, "product_catalog")
    return rejects.audit_orders(
        read_table(spark, data_dir, "processed_orders"), catalog
    )


EXTENDED_RULE_AUDIT_SQL = f"""
    SELECT batch_date, order_id, concat_ws('; ',
        CASE WHEN {sql.ORDERED_AT} IS NULL THEN 'bad order_ts' END,
        CASE WHEN price IS NULL OR price <= 0 THEN 'bad unit_price' END,
        CASE WHEN charged IS NULL THEN 'unusable amount' END,
        CASE WHEN abs(charged - quantity::DECIMAL(19,0) * price) > 0.01 THEN 'amount mismatch' END,
        CASE WHEN c.product_name IS NULL THEN 'unknown product'
            WHEN c.product_name IS DISTINCT FROM o.product_name THEN 'name mismatch' END) AS issues
    FROM (
        SELECT *, {sql.round_to_cents("unit_price")} AS price, {sql.round_to_cents("amount")} AS charged
        FROM processed_orders) o
    LEFT JOIN product_catalog c USING (product_id) WHERE issues <> ''
"""
