"""Streaming file sources for CSV and Parquet directories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from orderlake import storage
from orderlake.schemas import ORDER_SCHEMA, with_date_fields
from orderlake.sources.csv_files import (
    csv_read_options,
    landed_name,
    numbers_as_text,
    parse_numbers,
)
from orderlake.sources.day_folders import PARTITION_COLUMN

# Bounds the size of a micro-batch when a stream starts with a backlog.
MAX_FILES_PER_TRIGGER = 10_000
# By default, Spark skips files copied in with a modification time more than a week old.
MAX_FILE_AGE = "36500d"


def stream_csv_days(
    spark: SparkSession, root: str, *, multiline: bool = False
) -> DataFrame:
    """Stream orders from date-partitioned CSV files, adding ``batch_date`` and ``file``."""
    schema = with_date_fields(ORDER_SCHEMA, PARTITION_COLUMN)
    reader = _build_stream_reader(spark, root, numbers_as_text(schema))
    raw_df = reader.options(**csv_read_options(multiline)).csv(root)
    orders_df = parse_numbers(raw_df.withColumn("file", landed_name()), schema)
    return orders_df.withColumnRenamed(PARTITION_COLUMN, "batch_date")


def stream_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Stream the Parquet files that arrive in ``path`` or its subdirectories."""
    return (
        _build_stream_reader(spark, path, schema)
        .option("recursiveFileLookup", True)
        .parquet(path)
    )


def _build_stream_reader(
    spark: SparkSession, path: str, schema: StructType
) -> DataStreamReader:
    """Build a stream reader and create its source directory, which may be empty but must exist."""
    storage.make_folder(spark, path)
    reader = spark.readStream.schema(schema)
    return reader.options(
        maxFilesPerTrigger=MAX_FILES_PER_TRIGGER, maxFileAge=MAX_FILE_AGE
    )
