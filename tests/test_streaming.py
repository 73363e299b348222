"""Test streaming jobs with late-arriving files, replayed batches and crashes."""

import os
from datetime import datetime, timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from orderlake import storage
from orderlake.models.staging import stage_sales
from orderlake.streaming import orders as order_streams
from orderlake.streaming import sales as sales_streams
from tests.builders import (
    MON,
    TUE,
    Order,
    Sale,
    sales,
    table,
)
from tests.compare import collect_column, collect_rows

EARLY = datetime(2026, 7, 7, 3)
LATE = datetime(2026, 7, 9, 3)
JULY = MON.replace(day=1)


@pytest.fixture
def root(tmp_path) -> str:
    return str(tmp_path / "job")


@pytest.fixture
def feed(spark, tmp_path, root):
    """Return a helper that appends input rows, restarts the stream and waits for it to finish."""

    def append_and_run(start_query, df=None):
        input_dir = str(tmp_path / "inbox")
        if df is not None:
            df.coalesce(1).write.mode("append").parquet(input_dir)
        stream_df = spark.readStream.schema(
            spark.read.parquet(input_dir).schema
        ).parquet(input_dir)
        start_query(stream_df, root).awaitTermination()

    return append_and_run


@pytest.fixture
def crash_after_commit(monkeypatch):
    """Return a helper that crashes a stream after its first table commit, before checkpointing."""
    original_publish = storage.publish_text

    def publish_and_crash(*args):
        original_publish(*args)
        raise OSError("crash")

    def run(job):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="crash"
        ):
            patch.setattr(storage, "publish_text", publish_and_crash)
            job()

    return run


def raw(spark, landed_at: datetime, *rows: Order):
    return table(spark, "raw_orders", [(*order, landed_at) for order in rows])


def test_route_batch_is_idempotent_per_batch_id(spark, root):
    valid_order = Order("a")
    invalid_order = Order("a", amount=None)
    for batch_id in (0, 0, 1):
        order_streams.route_batch(
            raw(spark, EARLY, valid_order, invalid_order, invalid_order), batch_id, root
        )
    assert (
        collect_rows(order_streams.read_routed_output(spark, root, "accepted"))
        == [(*valid_order, EARLY)] * 2
    )
    quarantined = collect_rows(
        order_streams.read_routed_output(spark, root, "quarantine")
    )
    assert quarantined == [(*invalid_order, EARLY, "bad amount")] * 4


def test_dedup_emits_each_order_once_per_day(spark, root, feed, crash_after_commit):
    job = partial(feed, order_streams.start_dedup)
    job(raw(spark, LATE, Order("a", quantity=2), Order("b", amount=None)))
    initial_files = order_streams.passed_orders(spark, root).read().inputFiles()

    resent_df = raw(
        spark, EARLY, Order("a"), Order("a", batch_date=TUE), Order("b"), Order("b")
    )
    crash_after_commit(partial(job, resent_df))
    job()
    deduplicated_df = order_streams.passed_orders(spark, root).read()
    assert collect_rows(deduplicated_df) == [
        Order("a", batch_date=TUE),
        Order("a", quantity=2),
        Order("b"),
    ]
    assert set(initial_files) < set(deduplicated_df.inputFiles())


def test_older_version_does_not_overwrite_newer_version(
    spark, root, feed, crash_after_commit
):
    job = partial(feed, order_streams.start_latest_orders)
    latest_order = Order("20260706-00001", quantity=2)
    job(
        raw(
            spark,
            LATE,
            latest_order,
            latest_order._replace(quantity=3),
            latest_order._replace(quantity=0),
        )
    )
    crash_after_commit(
        partial(job, raw(spark, EARLY, latest_order._replace(quantity=1)))
    )
    job()
    latest_df = order_streams.latest_orders(spark, root).read()
    assert collect_rows(latest_df) == [(*latest_order, LATE, 3, JULY)]


def test_mart_counts_distinct_orders_across_batches(
    spark, root, feed, crash_after_commit
):
    job = partial(feed, sales_streams.start_daily_mart)
    job(sales(spark, [Sale("a"), Sale(None, None, quantity=None, order_ts=None)]))
    crash_after_commit(partial(job, sales(spark, [Sale("a"), Sale("b")])))
    job(sales(spark, [Sale("b")]))
    mart_rows = collect_rows(sales_streams.daily_mart(spark, root).read())
    assert mart_rows == [
        (None, None, 0, None, None, None),
        (MON, "S01", 2, 4, 40, JULY),
    ]


def test_replaying_fully_committed_batch_leaves_mart_unchanged(spark, root):
    for _ in range(2):
        sales_streams.add_to_daily_mart(stage_sales(sales(spark, [Sale("a")])), 0, root)
    assert collect_rows(sales_streams.daily_mart(spark, root).read()) == [
        (MON, "S01", 1, 1, 10, JULY)
    ]


def test_hourly_totals_include_sale_arriving_one_year_late(
    spark, root, feed, crash_after_commit
):
    def make_store_orders(*timestamps: datetime):
        return table(
            spark,
            "store_orders",
            [("TIL-1", None, 100, 2, 1.5, ts) for ts in timestamps],
        )

    job = partial(feed, sales_streams.start_hourly_totals)
    next_year = EARLY + timedelta(365)
    job(make_store_orders(EARLY, next_year))
    crash_after_commit(
        partial(job, make_store_orders(EARLY + timedelta(minutes=59), None))
    )
    job()
    totals_df = sales_streams.hourly_totals(spark, root).read()
    assert collect_rows(totals_df.select("hour_start", "n_lines")) == [
        (EARLY, 2),
        (next_year, 1),
    ]
    assert collect_column(totals_df, "revenue") == [3, 6]
