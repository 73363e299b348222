"""Column expressions for store, order and customer keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.functions.columns import ColumnOrName, as_column


def hash_bucket_label(
    key: ColumnOrName, buckets: int = 5, prefix: str = "S", width: int = 2
) -> Column:
    """Hash a key to a deterministic bucket label, by default a store ID from ``S01`` to ``S05``.

    The hash is cast to long first because ``abs`` overflows on the minimum 32-bit integer.
    """
    bucket = F.abs(F.hash(key).cast("long")) % buckets + 1
    return F.concat(F.lit(prefix), _zero_pad(bucket, width))


def format_order_key(day: ColumnOrName, number: ColumnOrName, width: int = 5) -> Column:
    """Format a date and sequence number as the business key ``YYYYMMDD-00042``."""
    date_prefix = F.replace(as_column(day).cast("string"), F.lit("-"))
    return F.concat(date_prefix, F.lit("-"), _zero_pad(as_column(number), width))


def order_key_date(order_id: ColumnOrName) -> Column:
    """Parse the date prefix of a business key, or return null if the ID has no valid prefix.

    This date never changes for an order, so it is the partition key for tables keyed by order.
    """
    order_id = as_column(order_id)
    iso_date = F.concat_ws(
        "-", order_id.substr(1, 4), order_id.substr(5, 2), order_id.substr(7, 2)
    )
    return F.when(order_id.rlike(r"^[1-9]\d{7}"), iso_date.try_cast("date"))


def customer_address(email: ColumnOrName = "customer_email") -> Column:
    """Return the customer key: the email address, lowercased but not trimmed."""
    return F.lower(email)


def _zero_pad(number: Column, width: int) -> Column:
    """Zero-pad to ``width`` digits. A plain ``lpad`` would truncate longer numbers."""
    text = number.cast("string")
    return F.when(number < 10**width, F.lpad(text, width, "0")).otherwise(text)
