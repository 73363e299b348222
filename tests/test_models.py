"""Test the staging view, the mart, their data tests and incremental mart refreshes."""

from datetime import date, timedelta

import pytest
from orderlake.plans.incremental import build_mart, open_incremental_mart, refresh_mart
from tests.builders import MON, TUE, Sale, sales
from tests.compare import collect_column, collect_rows

LOADED_AT = Sale("").processed_at


def test_refresh_picks_up_remaining_rows_of_partial_load(spark, layout):
    mart = open_incremental_mart(spark, layout.state)
    build_mart(sales(spark, [Sale("a")]), mart)
    sales_df = sales(spark, [Sale("a"), Sale("b"), Sale("c", order_ts=str(TUE))])
    assert set(refresh_mart(sales_df, mart)) == {MON, TUE}
    assert collect_rows(mart.read().select("order_date", "orders")) == [
        (MON, 2),
        (TUE, 1),
    ]
    assert refresh_mart(sales_df, mart) == []


def test_partition_count_stays_small_for_thousands_of_dates(spark, layout):
    days = [MON - timedelta(n) for n in range(3000)] + [
        date(n, 1, 1) for n in range(3000, 4000)
    ]
    mart = open_incremental_mart(spark, layout.state)
    refresh_mart(sales(spark, [Sale("a", order_ts=str(day)) for day in days]), mart)
    assert len(mart.days) == 9 + 1
    assert collect_column(mart.read(), "order_date") == sorted(days)
