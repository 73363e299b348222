"""Test sales table loads: by order date, by batch, atomic publishing and upserts."""

from datetime import datetime
from math import nan

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from orderlake import OrderLakeError
from orderlake.functions import load_timestamp
from orderlake.plans.batch_loading import (
    open_published_sales,
    publish_batches,
    reload_batches,
)
from orderlake.plans.upsert import import_sales, open_merged_sales, upsert_orders
from orderlake.sinks.catalog import replace_table
from orderlake.sinks.day_folders import overwrite_day_partitions
from tests.builders import (
    MON,
    TUE,
    Order,
    Sale,
    day_of_orders,
    get_file_mtimes,
    orders,
    sales,
)
from tests.compare import collect_column, collect_rows

LOAD_TIME = datetime(2026, 7, 10, 5)

LAKE_ORDERS = [
    Order("monday"),
    Order("ahead", f"{TUE}T00:10:00"),
    Order("undated", None),
    Order("tuesday", f"{TUE}T08:00:00", batch_date=TUE),
    Order("late", batch_date=TUE),
]


def get_loaded_order_ids(spark, layout) -> list[str]:
    return collect_column(spark.table(layout.sales.name), "order_id")


def failing_clock():
    """Return a load timestamp expression that fails the write on order ID ``late``."""
    return F.when(F.col("order_id") == "late", F.raise_error("crash")).otherwise(
        load_timestamp()
    )


@pytest.fixture
def lake(spark, layout):
    overwrite_day_partitions(orders(spark, LAKE_ORDERS), layout.clean)
    return layout


def test_batch_reload_does_not_rewrite_other_partitions(spark, layout):
    table = layout.raw_table("by_batch")
    load_ts = load_timestamp(LOAD_TIME)
    reload_batches(orders(spark, LAKE_ORDERS), table, [MON, TUE], load_ts)
    tuesday_mtimes = get_file_mtimes(f"{table.location}/batch_date={TUE}")
    report_df = reload_batches(
        orders(spark, [Order("corrected")]), table, [MON, TUE], load_ts
    )
    assert collect_rows(report_df) == [(MON, 1, True), (TUE, 0, False)]
    assert collect_column(spark.table(table.name), "order_id") == [
        "corrected",
        "late",
        "tuesday",
    ]
    assert get_file_mtimes(f"{table.location}/batch_date={TUE}") == tuesday_mtimes != {}


def test_batch_reload_rejects_unpartitioned_table_to_prevent_data_loss(spark, layout):
    table = layout.raw_table("unpartitioned")
    replace_table(sales(spark, [Sale("a")]).withColumn("batch_date", F.lit(TUE)), table)
    with pytest.raises(OrderLakeError, match="would erase all"):
        reload_batches(
            orders(spark, LAKE_ORDERS), table, [MON], load_timestamp(LOAD_TIME)
        )
    assert spark.table(table.name).count() == 1


def test_batch_publish_is_atomic_with_snapshot_isolation(spark, layout):
    def open_table():
        return open_published_sales(spark, layout.state)

    initial_orders = day_of_orders(MON, 2) + day_of_orders(TUE, 2)
    publish_batches(
        orders(spark, initial_orders),
        open_table(),
        [MON, TUE],
        load_timestamp(LOAD_TIME),
    )
    snapshot_df = open_table().read()
    initial_rows = collect_rows(snapshot_df)

    with pytest.raises(PySparkException, match="crash"):
        publish_batches(
            orders(spark, LAKE_ORDERS).repartition(4),
            open_table(),
            [MON, TUE],
            failing_clock(),
        )
    assert collect_rows(open_table().read()) == initial_rows

    publish_batches(
        orders(spark, LAKE_ORDERS), open_table(), [MON, TUE], load_timestamp(LOAD_TIME)
    )
    assert collect_column(open_table().read(), "order_id") == sorted(
        order.order_id for order in LAKE_ORDERS
    )
    assert collect_rows(snapshot_df) == initial_rows


def test_upsert_applies_changes_and_is_idempotent(spark, layout):
    existing_sales = [
        Sale("20260706-1", "S09"),
        Sale("20260706-1", "S09", quantity=5),
        Sale("20260706-2", product_id=None, unit_price=nan),
        Sale("20250101-3"),
        Sale(None),
    ]
    incoming_orders = [
        Order("20260706-1", quantity=2),
        Order("20260706-1", quantity=5, batch_date=TUE),
        Order("20260706-2", product_id=None, unit_price=nan),
        Order("no date in this id"),
    ]
    table = open_merged_sales(spark, layout.state)
    import_sales(sales(spark, existing_sales), table)
    counts = upsert_orders(
        orders(spark, incoming_orders), table, load_timestamp(LOAD_TIME)
    )
    assert counts == {"inserted": 1, "updated": 1, "kept": 4}
    updated_df = table.read().filter("merge_action = 'updated'").select(*Sale._fields)
    assert collect_rows(updated_df) == [
        Sale("20260706-1", "S09", quantity=5, processed_at=LOAD_TIME)
    ]

    version = table.version
    counts = upsert_orders(orders(spark, incoming_orders), table, load_timestamp())
    assert counts == {"inserted": 0, "updated": 0, "kept": 6}
    assert table.version == version
