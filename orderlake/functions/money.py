"""Monetary expressions. Amounts arrive as doubles and are cast to decimals before aggregation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.functions.columns import ColumnOrName, as_column
from orderlake.schemas import PRICE_TYPE, TOTAL_TYPE


def is_finite(value: ColumnOrName) -> Column:
    """Check that a value is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(value) < float("inf")


def round_to_cents(value: ColumnOrName) -> Column:
    """Round half-up to cents (1.005 gives 1.01); null if not finite or too large for a price."""
    return as_column(value).try_cast(PRICE_TYPE)


def cents_or_zero(value: ColumnOrName) -> Column:
    """Round like :func:`round_to_cents`, but return 0 for null or invalid values."""
    return F.coalesce(round_to_cents(value), F.lit(0).cast(PRICE_TYPE))


def line_amount_exact(quantity: ColumnOrName, price: ColumnOrName) -> Column:
    """Compute the exact warehouse amount: round the price, then multiply (3 * 1.005 = 3.03)."""
    return as_column(quantity) * round_to_cents(price)


def line_cents_rounded(quantity: ColumnOrName, price: ColumnOrName) -> Column:
    """Compute quantity * price in whole cents, using doubles and half-even rounding."""
    return F.rint(as_column(quantity) * as_column(price) * 100)


def line_amount_rounded(quantity: ColumnOrName, price: ColumnOrName) -> Column:
    """Compute the point-of-sale amount: multiply as doubles, then round (3 * 1.005 = 3.01)."""
    return line_cents_rounded(quantity, price) / 100


def money_sum(amount: ColumnOrName) -> Column:
    """Sum decimal amounts exactly and cast to ``TOTAL_TYPE``, which all reports use."""
    return F.sum(amount).cast(TOTAL_TYPE)
