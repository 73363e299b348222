"""Column expressions that use only Spark built-ins and are independent of the session time zone."""

from orderlake.functions.keys import (
    customer_address,
    format_order_key,
    hash_bucket_label,
    order_key_date,
)
from orderlake.functions.money import (
    cents_or_zero,
    is_finite,
    line_amount_exact,
    line_amount_rounded,
    line_cents_rounded,
    money_sum,
    round_to_cents,
)
from orderlake.functions.ordering import ascending, first_row, hash_first, sort_key
from orderlake.functions.times import (
    event_date,
    filing_date,
    format_iso_minute,
    hour_start,
    is_any_day,
    load_timestamp,
    next_morning,
    parse_timestamp,
    seconds_between,
    week_start,
    written_date,
)

__all__ = [
    "ascending",
    "cents_or_zero",
    "customer_address",
    "event_date",
    "filing_date",
    "first_row",
    "format_iso_minute",
    "format_order_key",
    "hash_bucket_label",
    "hash_first",
    "hour_start",
    "is_any_day",
    "is_finite",
    "line_amount_exact",
    "line_amount_rounded",
    "line_cents_rounded",
    "load_timestamp",
    "money_sum",
    "next_morning",
    "order_key_date",
    "parse_timestamp",
    "round_to_cents",
    "seconds_between",
    "sort_key",
    "week_start",
    "written_date",
]
