"""Reports on landed files, built from the file listing and raw text lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions import next_morning, written_date
from orderlake.operators.calendar import build_date_spine
from orderlake.operators.headers import (
    parse_header_names,
    is_reordered,
    parse_csv_fields,
)
from orderlake.schedule import RUN_HOUR, WAIT_HOURS
from orderlake.schemas import ORDER_COLUMNS
from orderlake.sources.csv_files import INTEGER_PATTERN, NUMBER_PATTERN, ORDER_HEADER

# Bit flags for candidate types, from narrowest to widest. Any value is a valid 'string'.
TYPE_BITS = {"int": 1, "bigint": 2, "double": 4, "timestamp": 8}


def classify_file_arrivals(files_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Classify each calendar day's first file arrival against the run time and wait timeout."""
    daily_df = (
        _with_line_counts(files_df, lines_df)
        .groupBy("batch_date")
        .agg(
            F.count("*").alias("n_files"),
            F.sum("n_lines").alias("n_lines"),
            F.min("landed_at").alias("first_landed_at"),
        )
    )
    first_landed_at = F.col("first_landed_at")
    status = (
        F.when(first_landed_at.isNull(), "missing")
        .when(first_landed_at <= next_morning("batch_date", RUN_HOUR), "ready")
        .when(
            first_landed_at <= next_morning("batch_date", RUN_HOUR + WAIT_HOURS),
            "waited",
        )
        .otherwise("timed_out")
    )
    return (
        build_date_spine(files_df)
        .join(daily_df, "batch_date", "left")
        .fillna(0, ["n_files", "n_lines"])
        .withColumn("status", status)
    )


def detect_header_drift(files_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Classify each file's header against the order schema and count the affected lines."""
    header_names = parse_header_names()
    status = (
        F.when(F.coalesce("header_line", F.lit("")) == "", "no_header")
        .when(F.col("header_line") == ORDER_HEADER, "exact")
        .when(header_names == F.lit(list(ORDER_COLUMNS)), "cosmetic")
        .when(is_reordered(header_names), "reordered")
        .otherwise("different")
    )
    file_stats_df = _with_line_counts(files_df, lines_df)
    return file_stats_df.select(
        "file_id", "batch_date", status.alias("status"), "n_lines"
    )


def infer_column_types(lines_df: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all non-empty values per file and column position."""
    return (
        lines_df.select("file_id", F.inline(F.array(parse_csv_fields())))
        .select(
            "file_id", F.posexplode(F.array(*ORDER_COLUMNS)).alias("position", "cell")
        )
        .groupBy("file_id", (F.col("position") + 1).alias("column_no"))
        .agg(
            F.count("cell").alias("filled_cells"),
            _narrowest_type(F.bit_and(_compatible_type_mask(F.col("cell")))).alias(
                "inferred_type"
            ),
        )
    )


def _with_line_counts(files_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    counts_df = lines_df.groupBy("file_id").agg(F.count("*").alias("n_lines"))
    return files_df.join(counts_df, "file_id", "left").fillna({"n_lines": 0})


def _compatible_type_mask(cell: Column) -> Column:
    """Return a bitmask of the types compatible with a cell, or null if it is empty."""
    as_long = cell.try_cast("bigint")
    integer_mask = (
        F.when(~cell.rlike(INTEGER_PATTERN) | as_long.isNull(), 0)
        .when(
            as_long.between(-(2**31), 2**31 - 1), TYPE_BITS["int"] | TYPE_BITS["bigint"]
        )
        .otherwise(TYPE_BITS["bigint"])
    )
    return (
        F.when(cell.rlike(NUMBER_PATTERN), integer_mask + TYPE_BITS["double"])
        .when(written_date(cell).isNotNull(), TYPE_BITS["timestamp"])
        .when(cell.isNotNull(), 0)
    )


def _narrowest_type(type_mask: Column) -> Column:
    narrowest = F.when(type_mask.isNull(), "empty")
    for name, bit in TYPE_BITS.items():
        narrowest = narrowest.when(type_mask.bitwiseAND(bit) != 0, name)
    return narrowest.otherwise("string")
