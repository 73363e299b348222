"""Landing zone queries: writing and reading order files, and file-level reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType

from orderlake.frames import collect_distinct_dates
from orderlake.models import marts
from orderlake.operators.calendar import build_date_spine
from orderlake.operators.ranking import preview
from orderlake.queries import sql_terms as sql
from orderlake.reports.files import (
    classify_file_arrivals,
    infer_column_types,
    detect_header_drift,
)
from orderlake.schemas import ORDER_SCHEMA, extend_schema
from orderlake.sinks.csv_files import land_csv, unpack_files
from orderlake.sources import day_folders
from orderlake.sources.csv_files import read_csv_days, read_csv_inferred
from orderlake.sources.tables import read_table
from orderlake.workspace import new_scratch_path


def read_files_and_lines(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the order file listing and the text lines of those files."""
    files = read_table(spark, data_dir, "order_files")
    return files, read_table(spark, data_dir, "order_file_lines")


def land_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw orders as daily CSV partitions, and read them back.

    All values round-trip, except that CSV cannot distinguish empty strings from nulls.
    """
    return read_csv_days(
        spark,
        _write_landing_files(read_table(spark, data_dir, "raw_orders")),
        multiline=True,
    )


LAND_ORDER_FILES_SQL = (
    f"WITH {sql.LANDED_CTE} SELECT {sql.ORDER_FIELDS}, batch_date FROM landed"
)


def read_order_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivered CSV files with the order schema; malformed values become null.

    Rows with malformed values are kept so that validation can check and count them.
    """
    landing_path = new_scratch_path(spark, "landing")
    unpack_files(*read_files_and_lines(spark, data_dir), landing_path)
    return read_csv_days(
        spark, landing_path, schema=extend_schema(ORDER_SCHEMA, file_id=LongType())
    )


READ_ORDER_CSV_SQL = (
    f"WITH {sql.CELLS_CTE}, {sql.file_orders()} SELECT * FROM file_orders"
)


def revenue_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum order amounts by product name across the landing zone, using an inferred schema.

    This exploratory query includes invalid and duplicate rows, so its totals differ from the mart.
    """
    landing_path = _write_landing_files(read_table(spark, data_dir, "raw_orders"))
    orders = read_csv_inferred(
        spark, landing_path, as_text=["product_name"], multiline=True
    )
    return marts.revenue_by_product(orders)


REVENUE_BY_PRODUCT_SQL = f"""
    WITH {sql.LANDED_CTE} SELECT product_name, round(sum(amount), 2) AS revenue FROM landed GROUP BY 1
"""


def partition_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw orders to the landing zone, then count the stored files per calendar day."""
    raw_orders = read_table(spark, data_dir, "raw_orders")
    return day_folders.partition_arrivals(
        spark,
        _write_landing_files(raw_orders),
        collect_distinct_dates(build_date_spine(raw_orders)),
    )


# ``n_files`` is omitted because the number of files written per day depends on the Spark session.
ARRIVED_DAYS_SQL = f"""
    WITH {sql.calendar("raw_orders")}
    SELECT batch_date, batch_date IN (SELECT batch_date FROM raw_orders) AS arrived FROM calendar
"""


def check_file_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each day's files landed in time for the nightly run.

    The status is ``ready`` if the first file landed by 05:00 the next morning, ``waited`` if by
    07:00, ``timed_out`` if later, and ``missing`` if there are no files.
    """
    return classify_file_arrivals(*read_files_and_lines(spark, data_dir))


CHECK_FILE_ARRIVALS_SQL = f"""
    WITH {sql.calendar("order_files")}
    SELECT batch_date, count(DISTINCT file_id) AS n_files, count(line_id) AS n_lines,
        min(landed_at) AS first_landed_at,
        CASE WHEN n_files = 0 THEN 'missing'
            WHEN first_landed_at <= batch_date + INTERVAL 29 HOUR THEN 'ready'
            WHEN first_landed_at <= batch_date + INTERVAL 31 HOUR THEN 'waited'
            ELSE 'timed_out' END AS status
    FROM calendar LEFT JOIN order_files USING (batch_date)
        LEFT JOIN order_file_lines USING (file_id)
    GROUP BY batch_date
"""


def header_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each file's header with the order schema to detect drift that positional reads hide.

    The status is ``exact``, ``cosmetic`` (case, padding or a byte order mark), ``reordered``,
    ``different`` or ``no_header``.
    """
    return detect_header_drift(*read_files_and_lines(spark, data_dir))


HEADER_DRIFT_REPORT_SQL = f"""
    WITH {sql.HEADERS_CTE}
    SELECT file_id, batch_date,
        CASE WHEN coalesce(header_line, '') = '' THEN 'no_header'
            WHEN header_line = array_to_string(expected, ',') THEN 'exact'
            WHEN found = expected THEN 'cosmetic'
            WHEN list_sort(found) = list_sort(expected) THEN 'reordered'
            ELSE 'different' END AS status,
        (SELECT count(*) FROM order_file_lines l WHERE l.file_id = headers.file_id) AS n_lines
    FROM headers
"""


def infer_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each column in each delivered file.

    A type mismatch, such as a quantity that is not ``int``, identifies a file with values that the
    fixed schema would read as null.
    """
    return infer_column_types(read_table(spark, data_dir, "order_file_lines"))


INFER_FILE_SCHEMAS_SQL = rf"""
    WITH {sql.CELLS_CTE}, positions AS (
        SELECT file_id, unnest(range(1, 9))::INTEGER AS column_no, cell FROM cells),
    typed AS (
        SELECT file_id, column_no, cell[column_no] AS order_ts,
            regexp_full_match(order_ts, '[+-]?\d+') AS whole
        FROM positions)
    SELECT file_id, column_no, count(order_ts) AS filled_cells,
        CASE filled_cells WHEN 0 THEN 'empty'
            WHEN count(TRY_CAST(order_ts AS INTEGER)) FILTER (whole) THEN 'int'
            WHEN count(TRY_CAST(order_ts AS BIGINT)) FILTER (whole) THEN 'bigint'
            WHEN count(*) FILTER (regexp_full_match(order_ts, '{sql.NUMERIC_PATTERN}')) THEN 'double'
            WHEN count({sql.ORDERED_AT}) THEN 'timestamp'
            ELSE 'string' END AS inferred_type
    FROM typed GROUP BY file_id, column_no
"""


def preview_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 raw orders, sorted deterministically."""
    return preview(read_table(spark, data_dir, "raw_orders"))


PREVIEW_ORDERS_SQL = f"""
    SELECT row_number() OVER (
        ORDER BY {sql.ORDER_FIELDS}, batch_date, landed_at)::INTEGER AS row_no, *
    FROM raw_orders QUALIFY row_no <= 20
"""


def _write_landing_files(raw_orders: DataFrame) -> str:
    landing_path = new_scratch_path(raw_orders.sparkSession, "landing")
    land_csv(raw_orders, landing_path)
    return landing_path
