"""Fault injection: corrupt valid orders predictably to test validation and the quality gate."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.operators.sequences import with_row_numbers


class Defect(NamedTuple):
    """A ``value`` to write to ``column`` in each row whose index is a multiple of ``every``."""

    column: str
    every: int
    value: object


# The defaults corrupt 24 of a day's 500 rows, which narrowly passes the quality gate, and
# duplicate one row.
DEFAULT_DEFECTS = (
    Defect("amount", 50, None),
    Defect("quantity", 61, -2),
    Defect("customer_email", 73, "not-an-email"),
)
DUPLICATED_ROW_NUMBER = 10


def inject_defects(
    df: DataFrame, index_col: str, defects: Sequence[Defect] = DEFAULT_DEFECTS
) -> DataFrame:
    """Apply ``defects``, selecting rows by the integer column ``index_col``."""
    for column, interval, value in defects:
        corrupted_value = F.when(
            F.col(index_col) % interval == 0, F.lit(value)
        ).otherwise(F.col(column))
        df = df.withColumn(column, corrupted_value)
    return df


def inject_duplicates(df: DataFrame, condition: Column) -> DataFrame:
    """Duplicate the rows that match ``condition`` without scanning the input twice."""
    copies = F.array_repeat(F.lit(0), F.when(condition, 2).otherwise(1))
    return df.withColumn("_copy", F.explode(copies)).drop("_copy")


def inject_default_defects(clean_df: DataFrame) -> DataFrame:
    """Number each day's orders by id in ``row_no`` and inject the default defects and duplicate."""
    numbered_df = with_row_numbers(clean_df, ["batch_date"], ["order_id"], "row_no")
    corrupted_df = inject_defects(numbered_df, "row_no")
    return inject_duplicates(corrupted_df, F.col("row_no") == DUPLICATED_ROW_NUMBER)
