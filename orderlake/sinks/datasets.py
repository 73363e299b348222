"""Full-overwrite writer for Parquet datasets."""

from pyspark.sql import DataFrame

from orderlake.operators.lots import repartition_by_day_if_scattered
from orderlake.sources.tables import read_parquet_dataset


def export_parquet(df: DataFrame, path: str, partition_by: str | None = None) -> int:
    """Overwrite the dataset at ``path`` with ``df`` and return the new row count."""
    writer = df.write
    if partition_by:
        writer = repartition_by_day_if_scattered(df, partition_by).write.partitionBy(
            partition_by
        )
    writer.mode("overwrite").parquet(path)
    return read_parquet_dataset(df.sparkSession, path, df.schema).count()
