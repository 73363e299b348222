"""Shared SQL expressions and CTEs that define the business logic for the DuckDB queries."""

ORDER_FIELDS = "order_id, order_ts, product_id, product_name, quantity, unit_price, amount, customer_email"

VALID_EMAIL = r"""regexp_full_match(
    customer_email, '[^@\s\x0B]+@[^@\s\x0B]+\.[^@\s\x0B]+(\r\n|\r|\n)?')"""

REJECT_REASON = f"""concat_ws('; ',
    CASE WHEN order_id IS NULL THEN 'missing order_id' END,
    CASE WHEN amount IS NULL OR amount <= 0 THEN 'bad amount' END,
    CASE WHEN quantity IS NULL OR quantity <= 0 THEN 'bad quantity' END,
    CASE WHEN NOT {VALID_EMAIL} THEN 'invalid email' END)"""

ORDERED_AT = r"""CASE WHEN order_ts NOT LIKE '0000%' AND regexp_full_match(order_ts,
        '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?)?')
    THEN TRY_CAST(regexp_extract(order_ts, '^.{10}(.[0-9:.]+)?') AS TIMESTAMP) END"""

ORDER_DATE = f"CAST({ORDERED_AT} AS DATE)"

SALES_METRICS = """count(DISTINCT order_id) AS orders, sum(quantity)::BIGINT AS units_sold,
    sum(line_amount)::DECIMAL(31,2) AS revenue"""

# Raw orders after a CSV round trip, which cannot distinguish empty strings from nulls.
LANDED_CTE = """landed AS (
    SELECT * REPLACE (
        nullif(order_id, '') AS order_id, nullif(order_ts, '') AS order_ts,
        nullif(product_id, '') AS product_id, nullif(product_name, '') AS product_name,
        nullif(customer_email, '') AS customer_email)
    FROM raw_orders)"""

# Parse each CSV line into a list of unquoted fields.
CELLS_CTE = """cells AS (
    SELECT file_id, line_text, list_transform(
        regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1),
        lambda c: nullif(CASE WHEN c LIKE '"%' THEN replace(c[2:-2], '""', '"') ELSE c END, '')
    ) AS cell
    FROM order_file_lines)"""

NUMERIC_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|[+-]?Infinity"

# Each file with its normalized header columns (``found``) and the ``expected`` columns.
HEADERS_CTE = rf"""headers AS (
    SELECT *, string_split('{ORDER_FIELDS}', ', ') AS expected, list_transform(
        string_split(regexp_replace(header_line, '^\x{{FEFF}}', ''), ','),
        lambda name: lower(trim(name, ' '))) AS found
    FROM order_files)"""

CUSTOMER_ORDERS_CTE = """customer_orders AS (
    SELECT *, lower(customer_email) AS customer FROM processed_orders
    WHERE customer_email IS NOT NULL)"""


def round_to_cents(expr: str) -> str:
    """Return SQL to round half-up to cents, via VARCHAR for the double's shortest decimal form."""
    return f"TRY_CAST(CAST({expr} AS VARCHAR) AS DECIMAL(10,2))"


def calendar(table: str) -> str:
    """Build the ``calendar`` CTE: a date spine covering the table's batch date range."""
    return f"""calendar AS (
        SELECT unnest(generate_series(min(batch_date), max(batch_date), INTERVAL 1 DAY))::DATE
            AS batch_date
        FROM {table})"""


def file_orders(cells_table: str = "cells") -> str:
    """Build the ``file_orders`` CTE: CSV fields of the listed order files, cast by position."""
    return rf"""file_orders AS (
        SELECT cell[1] AS order_id, cell[2] AS order_ts, cell[3] AS product_id,
            cell[4] AS product_name,
            CASE WHEN regexp_full_match(cell[5], '[+-]?\d+')
                THEN TRY_CAST(cell[5] AS INTEGER) END AS quantity,
            CASE WHEN regexp_full_match(cell[6], '{NUMERIC_PATTERN}')
                THEN TRY_CAST(cell[6] AS DOUBLE) END AS unit_price,
            CASE WHEN regexp_full_match(cell[7], '{NUMERIC_PATTERN}')
                THEN TRY_CAST(cell[7] AS DOUBLE) END AS amount,
            cell[8] AS customer_email, file_id, batch_date
        FROM {cells_table} JOIN order_files USING (file_id)
        WHERE trim(line_text, ' ') <> '')"""


def cleaning(raw_table: str = "raw_orders") -> str:
    """Build the CTEs that validate and deduplicate raw orders.

    ``tagged`` adds reject reasons, ``metrics`` holds daily counts, ``kept`` holds deduplicated
    valid orders, and ``written`` limits those to batches that pass the quality gate.
    """
    return f"""
    tagged AS (SELECT *, {REJECT_REASON} AS reject_reason FROM {raw_table}),
    metrics AS (
        SELECT batch_date, count(*) AS total,
            count(DISTINCT order_id) FILTER (reject_reason = '') AS clean,
            count(*) FILTER (reject_reason <> '') AS rejected,
            total - clean - rejected AS duplicates_removed,
            rejected * 20 <= total AS passed
        FROM tagged GROUP BY batch_date),
    kept AS (
        SELECT {ORDER_FIELDS}, batch_date FROM tagged WHERE reject_reason = ''
        QUALIFY row_number() OVER (PARTITION BY batch_date, order_id ORDER BY {ORDER_FIELDS}) = 1),
    written AS (SELECT kept.* FROM kept JOIN metrics USING (batch_date) WHERE passed)"""


def staging_ctes(sales_table: str = "warehouse_sales") -> str:
    """Build the ``staged`` (typed sales lines) and ``mart`` (daily store sales) CTEs."""
    return f"""
    staged AS (
        SELECT * REPLACE ({round_to_cents("unit_price")} AS unit_price),
            quantity::DECIMAL(19,0) * {round_to_cents(f"{sales_table}.unit_price")} AS line_amount,
            {ORDERED_AT} AS ordered_at, {ORDER_DATE} AS order_date
        FROM {sales_table}),
    mart AS (SELECT order_date, store_id, {SALES_METRICS} FROM staged GROUP BY ALL)"""


def sales_lines_cte(orders_table: str) -> str:
    """Build the ``lines`` CTE, assigning stores by Spark's 32-bit Murmur3 hash of the order ID."""
    return f"""
    id_bytes AS (
        SELECT order_id, strlen(order_id) AS n, list_transform(
            regexp_extract_all(hex(order_id), '..'), lambda x: ('0x' || x)::UBIGINT) AS b
        FROM (SELECT DISTINCT order_id FROM {orders_table})),
    id_words AS (
        SELECT order_id, n,
            list_transform(range(n // 4), lambda i:
                b[4*i+1] + (b[4*i+2] << 8) + (b[4*i+3] << 16) + (b[4*i+4] << 24))
            || list_transform(range(n - n % 4, n), lambda i:
                b[i+1] + (b[i+1] >> 7) * 4294967040) AS words
        FROM id_bytes),
    id_mixed AS (
        SELECT order_id,
            list_transform(words, lambda k: k * 3432918353 % 4294967296) AS k1,
            list_transform(k1, lambda k:
                ((k << 15) | (k >> 17)) % 4294967296 * 461845907 % 4294967296) AS k2,
            xor(list_reduce(k2, lambda h, k:
                (((xor(h, k) << 13) | (xor(h, k) >> 19)) % 4294967296 * 5 + 3864292196)
                % 4294967296, 42::UBIGINT), n::UBIGINT) AS h0
        FROM id_words),
    id_hashes AS (
        SELECT order_id, xor(h0, h0 >> 16) * 2246822507 % 4294967296 AS h1,
            xor(h1, h1 >> 13) * 3266489909 % 4294967296 AS h2, xor(h2, h2 >> 16)::BIGINT AS h3
        FROM id_mixed),
    lines AS (
        SELECT order_id, 'S0' || (least(h3, 4294967296 - h3) % 5 + 1) AS store_id,
            product_id, quantity, unit_price, order_ts, batch_date
        FROM {orders_table} JOIN id_hashes USING (order_id))"""


# Sales lines that remain after all batches are loaded in ascending date order.
SURVIVING_LINES_CTE = f"""surviving AS (
    SELECT * FROM lines
    WHERE NOT coalesce(
        {ORDER_DATE} > batch_date AND {ORDER_DATE} IN (SELECT batch_date FROM lines), false))"""
