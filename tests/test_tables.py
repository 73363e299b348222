"""Test catalog tables and tables with atomic updates to daily partitions."""

import pytest
from pyspark.sql import functions as F
from orderlake.errors import SchemaDriftError
from orderlake.plans.drift import recreate_drifted
from orderlake.schemas import SALES_SCHEMA
from orderlake.sinks.catalog import (
    ensure_table,
    replace_table,
    detect_schema_drift,
)
from tests.builders import Sale, sales
from tests.compare import collect_column, collect_rows

SCHEMA = "n int, day date"


def reset_catalog(spark, *namespaces: str) -> None:
    """Drop all tables and views in the namespaces to simulate a restart without a metastore."""
    for namespace in namespaces:
        for table in spark.catalog.listTables(namespace):
            object_type = "VIEW" if table.tableType == "VIEW" else "TABLE"
            spark.sql(f"DROP {object_type} {namespace}.{table.name}")


def test_schema_drift_ignores_column_types_and_order(spark, layout):
    reordered_df = sales(spark, [Sale("a")]).select(*reversed(Sale._fields))
    replace_table(reordered_df.withColumn("quantity", F.lit("many")), layout.sales)
    assert set(
        collect_column(detect_schema_drift(spark, layout.sales, SALES_SCHEMA), "status")
    ) == {"ok"}
    assert not ensure_table(spark, layout.sales, SALES_SCHEMA)


def test_drifted_table_is_rejected_or_recreated_without_losing_files(spark, layout):
    drifted_table = layout.raw_table("drifted")
    missing_table = layout.model("absent")
    replace_table(
        sales(spark, [Sale("a")]).withColumnRenamed("order_id", "sale_id"),
        drifted_table,
    )
    files = spark.table(drifted_table.name).inputFiles()
    with pytest.raises(
        SchemaDriftError, match="order_id is missing, sale_id is unexpected"
    ):
        ensure_table(spark, drifted_table, SALES_SCHEMA)

    def recreate_and_report() -> list[tuple]:
        report_df = recreate_drifted(spark, [drifted_table, missing_table])
        return collect_rows(
            report_df.select("table_name", "recreated", "rows_after").distinct()
        )

    assert recreate_and_report() == [("absent", False, 0), ("drifted", True, 0)]
    assert recreate_and_report() == [("absent", False, 0), ("drifted", False, 0)]
    assert collect_column(spark.read.parquet(*files), "sale_id") == ["a"]
