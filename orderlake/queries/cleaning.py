"""Queries for validation, deduplication, the quality gate, and the clean and quarantine datasets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.frames import collect_distinct_dates
from orderlake.operators import gates, validation
from orderlake.operators.calendar import build_date_spine
from orderlake.operators.dedup import collapse_copies
from orderlake.operators.defects import inject_default_defects
from orderlake.operators.headers import realign_lines
from orderlake.operators.validation import REASON_COLUMN, tag_rejects
from orderlake.plans.cleaning import (
    backfill,
    clean_batches,
    read_clean,
    read_quarantine,
    rebuild_quarantine,
    verify_partitions,
)
from orderlake.plans.repair import repair_quarantine
from orderlake.queries import sql_terms as sql
from orderlake.queries.landing import read_files_and_lines
from orderlake.schemas import ORDER_COLUMNS
from orderlake.sinks.csv_files import unpack_files
from orderlake.sinks.day_folders import overwrite_day_partitions
from orderlake.sources.csv_files import ORDER_HEADER
from orderlake.sources.tables import read_table
from orderlake.workspace import new_scratch_path, scratch_layout


def tag_order_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each raw order with all the validation rules it violates.

    Listing every violation lets the shop fix a row in one pass. Valid rows get an empty string.
    """
    tagged = tag_rejects(read_table(spark, data_dir, "raw_orders"))
    return tagged.select(*ORDER_COLUMNS, "batch_date", REASON_COLUMN)


TAG_ORDER_REJECTS_SQL = (
    f"WITH {sql.cleaning()} SELECT * EXCLUDE (landed_at) FROM tagged"
)


def accepted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw orders that pass validation, before deduplication."""
    return validation.accepted_rows(tag_order_rejects(spark, data_dir))


ACCEPTED_ROWS_SQL = f"""
    WITH {sql.cleaning()} SELECT {sql.ORDER_FIELDS}, batch_date FROM tagged WHERE reject_reason = ''
"""


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid raw orders, including those from days never written to quarantine."""
    return validation.rejected_rows(tag_order_rejects(spark, data_dir))


REJECTED_ROWS_SQL = f"{TAG_ORDER_REJECTS_SQL} WHERE reject_reason <> ''"


def dedup_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate accepted rows by order id and batch date, and count the copies of each.

    Resends and corrections would otherwise be double-counted as sales. An id that appears on two
    days is kept on both.
    """
    return collapse_copies(accepted_rows(spark, data_dir))


DEDUP_ORDERS_SQL = f"""
    WITH {sql.cleaning()}
    SELECT kept.*, copies FROM kept JOIN (
        SELECT batch_date, order_id, count(*) AS copies FROM tagged WHERE reject_reason = ''
        GROUP BY ALL) USING (batch_date, order_id)
"""


def check_reject_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the cleaning job: return daily row counts and quality gate results without writing."""
    metrics = gates.run_metrics(tag_order_rejects(spark, data_dir))
    return gates.check_reject_rate(metrics.drop("most_copies"))


CHECK_REJECT_RATE_SQL = f"""
    WITH {sql.cleaning()}
    SELECT * EXCLUDE (passed), rejected / total AS reject_rate, passed FROM metrics
"""


def clean_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job on the delivered CSV files, and return the clean dataset.

    The listed files are first unpacked into daily partitions. Days with a reject rate above 5% are
    excluded.
    """
    layout = scratch_layout(spark, "clean-files")
    files, lines = read_files_and_lines(spark, data_dir)
    unpack_files(files, lines, layout.landing)
    backfill(spark, layout, collect_distinct_dates(files))
    return read_clean(spark, layout)


CLEAN_ORDER_FILES_SQL = f"""
    WITH {sql.CELLS_CTE}, {sql.file_orders()}, {sql.cleaning("file_orders")} SELECT * FROM written
"""


def clean_realigned_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Realign reordered CSV columns before cleaning, so those days do not fail the quality gate."""
    layout = scratch_layout(spark, "realigned-files")
    files, lines = read_files_and_lines(spark, data_dir)
    normalized_files = files.withColumn("header_line", F.lit(ORDER_HEADER))
    unpack_files(normalized_files, realign_lines(files, lines), layout.landing)
    backfill(spark, layout, collect_distinct_dates(files))
    return read_clean(spark, layout)


CLEAN_REALIGNED_FILES_SQL = f"""
    WITH {sql.CELLS_CTE}, {sql.HEADERS_CTE}, realigned AS (
        SELECT file_id, line_text, CASE WHEN list_sort(found) = list_sort(expected)
            THEN list_transform(expected, lambda name: cell[list_position(found, name)])
            ELSE cell END AS cell
        FROM cells JOIN headers USING (file_id)),
    {sql.file_orders("realigned")}, {sql.cleaning("file_orders")}
    SELECT * FROM written
"""


def backfill_requested_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean every requested run date, and report its row counts and status.

    A day's ``status`` is ``written``, ``too_many_rejects`` or ``no_input``. Only ``written`` days
    have their partitions overwritten.
    """
    days = collect_distinct_dates(
        read_table(spark, data_dir, "run_requests"), "run_date"
    )
    raw_orders = read_table(spark, data_dir, "raw_orders")
    report = clean_batches(raw_orders, scratch_layout(spark, "backfill"), days)
    return report.withColumnRenamed("batch_date", "run_date").drop("passed")


BACKFILL_REQUESTED_DAYS_SQL = f"""
    WITH {sql.cleaning()}
    SELECT run_date, coalesce(m.total, 0) AS total, coalesce(m.clean, 0) AS clean,
        coalesce(m.rejected, 0) AS rejected,
        coalesce(m.duplicates_removed, 0) AS duplicates_removed,
        m.rejected / m.total AS reject_rate,
        CASE WHEN passed THEN 'written' WHEN NOT passed THEN 'too_many_rejects'
            ELSE 'no_input' END AS status
    FROM (SELECT DISTINCT run_date FROM run_requests) LEFT JOIN metrics m ON batch_date = run_date
"""


def overwrite_clean_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean new batches into the existing clean dataset, and return the full dataset.

    A day that passes the quality gate overwrites its partition. A failed or missing batch leaves
    the existing partition intact.
    """
    layout = scratch_layout(spark, "lake")
    overwrite_day_partitions(
        read_table(spark, data_dir, "processed_orders"), layout.clean
    )
    clean_batches(read_table(spark, data_dir, "raw_orders"), layout)
    return read_clean(spark, layout)


OVERWRITE_CLEAN_DAYS_SQL = f"""
    WITH {sql.cleaning()}
    SELECT * FROM written
    UNION ALL SELECT * FROM processed_orders ANTI JOIN written USING (batch_date)
"""


def quarantine_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the quarantine: the rejects from days that pass the quality gate."""
    layout = scratch_layout(spark, "quarantine")
    rebuild_quarantine(read_table(spark, data_dir, "raw_orders"), layout)
    return read_quarantine(spark, layout)


QUARANTINE_ORDERS_SQL = f"""
    WITH {sql.cleaning()}
    SELECT {sql.ORDER_FIELDS}, reject_reason, batch_date
    FROM tagged JOIN metrics USING (batch_date) WHERE passed AND reject_reason <> ''
"""


def verify_clean_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean orders, then verify from storage that every calendar day has rows.

    Counting stored rows rather than input rows catches writes that report success without output.
    """
    clean_orders = read_table(spark, data_dir, "processed_orders")
    lake_path = new_scratch_path(spark, "lake")
    overwrite_day_partitions(clean_orders, lake_path)
    return verify_partitions(
        spark, lake_path, collect_distinct_dates(build_date_spine(clean_orders))
    )


VERIFY_CLEAN_DAYS_SQL = f"""
    WITH {sql.calendar("processed_orders")}
    SELECT batch_date, count(order_id) AS n_rows, n_rows > 0 AS passed
    FROM calendar LEFT JOIN processed_orders USING (batch_date) GROUP BY batch_date
"""


def repair_quarantined_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair rejected orders, and return each with its old and new reject reason.

    Orders that are now valid are staged for resubmission, so sales are not lost to extra spaces or
    missing amounts.
    """
    root = new_scratch_path(spark, "repair")
    rejected = rejected_rows(spark, data_dir)
    return repair_quarantine(rejected, f"{root}/quarantine", f"{root}/resubmissions")


REPAIR_QUARANTINED_ORDERS_SQL = f"""
    WITH {sql.cleaning()}, mended AS (
        SELECT * EXCLUDE (landed_at, reject_reason) REPLACE (
            CASE WHEN reject_reason LIKE '%bad amount%' AND quantity > 0
                    AND {sql.round_to_cents("unit_price")} > 0
                THEN (quantity::DECIMAL(19,0) * {sql.round_to_cents("unit_price")})::VARCHAR::DOUBLE
                ELSE amount END AS amount,
            trim(customer_email, ' ') AS customer_email), reject_reason AS old_reason
        FROM tagged WHERE reject_reason <> '')
    SELECT *, {sql.REJECT_REASON} AS new_reason FROM mended
"""


def inject_order_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject the default test defects and duplicates into the clean orders.

    The pattern is deterministic, so the expected validation and quality gate results are known.
    """
    return inject_default_defects(read_table(spark, data_dir, "processed_orders"))


INJECT_ORDER_DEFECTS_SQL = """
    WITH numbered AS (
        SELECT *, row_number() OVER (PARTITION BY batch_date ORDER BY order_id) - 1 AS row_no
        FROM processed_orders),
    spoiled AS (
        SELECT * REPLACE (
            CASE WHEN row_no % 50 <> 0 THEN amount END AS amount,
            CASE WHEN row_no % 61 = 0 THEN -2 ELSE quantity END AS quantity,
            CASE WHEN row_no % 73 = 0 THEN 'not-an-email' ELSE customer_email END AS customer_email)
        FROM numbered)
    SELECT * FROM spoiled UNION ALL SELECT * FROM spoiled WHERE row_no = 10
"""
