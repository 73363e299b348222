"""Raw feed reports: volume anomalies, column profiles, lateness, sequence gaps and run history."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from orderlake.functions import is_finite, written_date
from orderlake.operators.calendar import build_date_spine, explode_trailing_window
from orderlake.operators.gates import (
    TOO_MANY_REJECTS,
    WRITTEN,
    reject_counts,
    within_limit,
)
from orderlake.operators.sequences import with_previous
from orderlake.operators.validation import is_accepted, tag_rejects
from orderlake.schedule import WAIT_HOURS
from orderlake.schemas import ORDER_COLUMNS
from orderlake.workspace import materialize

ORDER_KEY_PATTERN = r"^\d{8}-\d{5,18}\z"


def detect_volume_anomalies(
    raw_orders: DataFrame,
    baseline_days: int = 14,
    min_days: int = 7,
    factor: float = 2.0,
) -> DataFrame:
    """Flag volume anomalies by comparing each calendar day's row count with a trailing median."""
    counts = raw_orders.groupBy("batch_date").agg(F.count("*").alias("n_rows"))
    daily_counts = (
        build_date_spine(raw_orders)
        .join(counts, "batch_date", "left")
        .fillna({"n_rows": 0})
    )
    current_count = F.max(F.when(F.col("age") == 0, F.col("n_rows")))
    prior_count = F.when(F.col("age") > 0, F.col("n_rows"))
    n_rows = F.col("n_rows")
    baseline = F.col("baseline")
    status = (
        F.when(n_rows == 0, "missing")
        .when(baseline.isNull(), "no_baseline")
        .when(n_rows < baseline / factor, "low")
        .when(n_rows > baseline * factor, "high")
        .otherwise("normal")
    )
    return (
        explode_trailing_window(daily_counts, 0, baseline_days)
        .groupBy("batch_date")
        .agg(
            current_count.alias("n_rows"),
            F.when(F.count(prior_count) >= min_days, F.median(prior_count)).alias(
                "baseline"
            ),
        )
        .filter(n_rows.isNotNull())
        .withColumn("status", status)
    )


def profile_columns(
    raw_orders: DataFrame, columns: Sequence[str] = ORDER_COLUMNS
) -> DataFrame:
    """Profile columns per batch date: null and exact distinct counts, mode frequency and ranges."""

    def to_unpivot_struct(name: str) -> Column:
        is_numeric = isinstance(raw_orders.schema[name].dataType, NumericType)
        return F.struct(
            F.lit(name).alias("column_name"),
            (F.col(name) if is_numeric else F.lit(None)).cast("double").alias("number"),
            (F.lit(None) if is_numeric else F.col(name)).cast("string").alias("text"),
        )

    value_counts = (
        raw_orders.select(
            "batch_date", F.inline(F.array(*map(to_unpivot_struct, columns)))
        )
        .groupBy("batch_date", "column_name", "number", "text")
        .agg(F.count("*").alias("n"))
    )
    is_not_null = F.isnotnull("number") | F.isnotnull("text")
    finite_value = F.when(is_finite("number"), F.col("number"))
    return value_counts.groupBy("batch_date", "column_name").agg(
        F.sum(F.when(is_not_null, 0).otherwise(F.col("n"))).alias("n_nulls"),
        F.count_if(is_not_null).alias("n_distinct"),
        F.max(F.when(is_not_null, F.col("n")).otherwise(0)).alias("top_count"),
        F.min(finite_value).alias("min_value"),
        F.max(finite_value).alias("max_value"),
        F.max(F.length("text")).alias("max_length"),
    )


def profile_lateness(raw_orders: DataFrame) -> DataFrame:
    """Compute each batch's distribution of lag, in days, between order date and batch date."""
    lag = F.datediff("batch_date", written_date("order_ts"))
    counts = raw_orders.groupBy("batch_date", lag.alias("lag_days")).agg(
        F.count("*").alias("n_rows")
    )
    daily_total = F.sum("n_rows").over(Window.partitionBy("batch_date"))
    return counts.withColumn("share", F.col("n_rows") / daily_total)


def find_sequence_gaps(raw_orders: DataFrame) -> DataFrame:
    """Find ranges of order sequence numbers missing from the feed, from 0 to each day's maximum.

    Numbers are packed into 64-bit bitmaps before the shuffle, so only the bitmaps need sorting.
    """
    seq_num = F.substring_index("order_id", "-", -1).cast("long")
    bitmask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (seq_num % 64).cast("int")
    )
    bitmaps = (
        raw_orders.filter(F.col("order_id").rlike(ORDER_KEY_PATTERN))
        .groupBy(
            F.substring_index("order_id", "-", 1).alias("day_prefix"),
            (seq_num - seq_num % 64).alias("base"),
        )
        .agg(F.bit_or(bitmask).alias("bits"))
    )
    offsets = F.filter(
        F.sequence(F.lit(0), F.lit(63)), lambda i: F.bit_get("bits", i) == 1
    )
    blocks = bitmaps.withColumn(
        "numbers", F.transform(offsets, lambda i: F.col("base") + i)
    )
    prev_seq_num = F.coalesce(
        F.get("numbers", F.col("position") - 1),
        F.array_max("previous.numbers"),
        F.lit(-1),
    )
    return (
        with_previous(blocks, ["day_prefix"], ["base"], ["numbers"])
        .select("*", F.posexplode("numbers").alias("position", "number"))
        .select(
            "day_prefix",
            (prev_seq_num + 1).alias("gap_start"),
            (F.col("number") - 1).alias("gap_end"),
            (F.col("number") - 1 - prev_seq_num).alias("n_missing"),
        )
        .filter(F.col("n_missing") > 0)
    )


def build_run_history(run_requests: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """Reconstruct each requested run's row counts at read time and its quality gate outcome.

    Counts are pre-aggregated by landing time to avoid joining runs to individual rows.
    """
    landing_counts = materialize(_count_by_landing_time(raw_orders), "landings")
    first_landing = landing_counts.groupBy(F.col("batch_date").alias("run_date")).agg(
        F.min("landed_at").alias("first_landed_at")
    )
    within_timeout = F.col("first_landed_at") <= F.col("started_at") + timedelta(
        hours=WAIT_HOURS
    )
    runs = run_requests.join(first_landing, "run_date", "left").withColumn(
        "read_at", F.when(within_timeout, F.greatest("started_at", "first_landed_at"))
    )
    is_visible = (F.col("batch_date") == F.col("run_date")) & (
        F.col("landed_at") <= F.col("read_at")
    )
    count_columns = ["total", "rejected", "clean"]
    run_counts = (
        runs.join(landing_counts, is_visible)
        .groupBy("run_id")
        .agg(*(F.sum(c).alias(c) for c in count_columns))
    )
    outcome = (
        F.when(F.isnull("read_at"), "timed_out")
        .when(within_limit(), WRITTEN)
        .otherwise(TOO_MANY_REJECTS)
    )
    latest_run_window = Window.partitionBy("run_date", "outcome").orderBy(
        F.desc("started_at"), F.desc("run_id")
    )
    is_current = (F.col("outcome") == WRITTEN) & (
        F.row_number().over(latest_run_window) == 1
    )
    return (
        runs.join(run_counts, "run_id", "left")
        .fillna(0, count_columns)
        .withColumn("outcome", outcome)
        .select(
            "run_id",
            "run_date",
            "read_at",
            *count_columns,
            "outcome",
            is_current.alias("is_current")
        )
    )


def _count_by_landing_time(raw_orders: DataFrame) -> DataFrame:
    """Count total, rejected and clean rows per batch date and landing time.

    An order counts as clean once per batch date, when its first valid record lands.
    """
    tagged = tag_rejects(raw_orders)
    row_counts = reject_counts(tagged, "batch_date", "landed_at")
    clean_counts = (
        tagged.filter(is_accepted())
        .groupBy("batch_date", "order_id")
        .agg(F.min("landed_at").alias("landed_at"))
        .groupBy("batch_date", "landed_at")
        .agg(F.count("*").alias("clean"))
    )
    return row_counts.unionByName(clean_counts, allowMissingColumns=True)
