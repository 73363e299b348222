"""Helpers for small control DataFrames: batch dates and reports with one row per day or check."""

from collections.abc import Iterable, Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow so that Spark knows its exact size."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    return create_local_df(spark, [], schema)


def create_batch_dates_df(spark: SparkSession, days: Iterable[date]) -> DataFrame:
    """Create a DataFrame with one ``batch_date`` row per distinct date in ``days``."""
    return create_local_df(
        spark, [(day,) for day in sorted(set(days))], "batch_date date"
    )


def materialize_report(report: DataFrame) -> DataFrame:
    """Materialize a per-day or per-check report on the driver so later writes cannot change it."""
    return create_local_df(report.sparkSession, report.collect(), report.schema)


def collect_distinct_dates(df: DataFrame, column: str = "batch_date") -> list[date]:
    """Collect distinct dates, ascending with null first. Low cardinality keeps the result small."""
    days = (row[0] for row in df.select(column).distinct().collect())
    return sorted(days, key=lambda day: day or date.min)
