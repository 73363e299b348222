"""Date spine and date range helpers, so that reports include days with no activity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def build_date_spine(df: DataFrame, date_col: str = "batch_date") -> DataFrame:
    """Return one row per day from the minimum to the maximum of ``date_col``, inclusive."""
    date_range_df = df.agg(F.sequence(F.min(date_col), F.max(date_col)).alias("days"))
    return date_range_df.select(F.explode("days").alias(date_col))


def max_date_subquery(df: DataFrame, date_col: str = "batch_date") -> Column:
    """Return the maximum of ``date_col`` as a scalar subquery."""
    return df.agg(F.max(date_col)).scalar()


def explode_trailing_window(
    daily_df: DataFrame, min_age: int, max_age: int, date_col: str = "batch_date"
) -> DataFrame:
    """Copy each row to the dates ``min_age`` to ``max_age`` days later, with the offset in ``age``.

    Grouping the result by day gives a trailing window without sorting all days in one task.
    """
    exploded_df = daily_df.withColumn(
        "age", F.explode(F.sequence(F.lit(min_age), F.lit(max_age)))
    )
    return exploded_df.withColumn(date_col, F.date_add(date_col, "age"))
