"""Top-N selection and sampling, over a whole table or per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions import ascending, sort_key


def first_rows(
    rows: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str],
    n: int,
    rank: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in the column ``rank``.

    Spark also applies window group limits of up to 1000 before the shuffle, so each task emits at
    most ``n`` rows per group regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn(rank, row_number).filter(F.col(rank) <= n)


def most_frequent(value_col: str, count_col: str) -> Column:
    """Aggregate value counts to the most frequent non-null value, taking the smallest on a tie."""
    candidate = F.struct((-F.col(count_col)).alias("rarity"), value_col)
    return F.min(F.when(F.isnotnull(value_col), candidate))[value_col]


def preview(rows: DataFrame, n: int = 20, order_by: Sequence[str] = ()) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, then other columns, numbered in ``row_no``."""
    sort_cols = [*order_by, *(name for name in rows.columns if name not in order_by)]
    head_df = rows.orderBy(*ascending(sort_cols)).limit(n)
    return (
        head_df.agg(F.sort_array(F.collect_list(sort_key(sort_cols))).alias("head"))
        .select(F.posexplode("head").alias("position", "row"))
        .select(
            (F.col("position") + 1).alias("row_no"),
            *(f"row.{name}" for name in rows.columns),
        )
    )


def sample_groups(
    rows: DataFrame, keys: Sequence[str], n: int, seed: int, rank: str
) -> DataFrame:
    """Sample ``n`` rows uniformly from each group without replacement.

    Each row gets an exponentially distributed arrival time, and the earliest ``n`` are selected.
    The time is derived from a row hash, so the sample is stable across repartitioning and task
    retries. Duplicate rows would share a hash, so they are counted and their earliest arrival times
    are generated directly: with k copies remaining, the next gap is exponential with rate k.
    """
    row_json = F.to_json(F.struct(*rows.columns))

    def draw_interarrival_time(copy_index: Column) -> Column:
        random_bits = F.shiftrightunsigned(F.xxhash64("_content", copy_index), 11)
        return -F.log((random_bits + 1) / 2**53) / (F.col("_copies") - copy_index)

    candidates_df = (
        rows.groupBy(*rows.columns)
        .agg(F.count("*").alias("_copies"))
        .withColumn("_content", F.xxhash64(F.lit(seed), row_json))
        .withColumn(
            "_copy", F.explode(F.sequence(F.lit(0), F.least("_copies", F.lit(n)) - 1))
        )
    )
    arrival_time = F.aggregate(
        F.sequence(F.lit(0), "_copy"),
        F.lit(0.0),
        lambda acc, i: acc + draw_interarrival_time(i),
    )
    return first_rows(candidates_df, keys, [arrival_time, "_content"], n, rank).select(
        *rows.columns, rank
    )
