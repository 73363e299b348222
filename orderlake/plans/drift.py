"""Detect and repair schema drift in target tables that should match the sales schema."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.layout import Table
from orderlake.schemas import SALES_SCHEMA
from orderlake.sinks.catalog import ensure_table, detect_schema_drift


def recreate_drifted(spark: SparkSession, target_tables: Iterable[Table]) -> DataFrame:
    """Report schema drift by column for each target table, and recreate any that has drifted.

    Recreating a table deletes all of its rows. Missing tables are created.
    """
    return reduce(
        DataFrame.unionByName,
        (_recreate_if_drifted(spark, table) for table in target_tables),
    )


def _recreate_if_drifted(spark: SparkSession, table: Table) -> DataFrame:
    if not spark.catalog.tableExists(table.name):
        ensure_table(spark, table, SALES_SCHEMA)
    drift_df = detect_schema_drift(spark, table, SALES_SCHEMA)
    was_recreated = ensure_table(spark, table, SALES_SCHEMA, on_drift="recreate")
    ensure_table(spark, table, SALES_SCHEMA, on_drift="fail")
    return drift_df.select(
        F.lit(table.short_name).alias("table_name"),
        "*",
        F.lit(was_recreated).alias("recreated"),
        F.lit(spark.table(table.name).count()).cast("long").alias("rows_after"),
    )
