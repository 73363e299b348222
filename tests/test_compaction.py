"""Tests for small-file compaction."""

from datetime import date, timedelta
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F

from orderlake import storage
from orderlake.plans import compaction
from orderlake.plans.compaction import append_loads, compact, open_monthly_sales
from tests.builders import Sale, sales
from tests.compare import sort_rows, collect_rows

JUNE, JULY = date(2026, 6, 1), date(2026, 7, 1)
LOAD_TIMES = [Sale("").processed_at + timedelta(microseconds=n) for n in range(3)]
SALES_LINES = [
    Sale("june", order_ts=str(JUNE)),
    *(Sale("july", processed_at=load_time) for load_time in LOAD_TIMES * 2),
    Sale("undated", order_ts=None),
    Sale("implausible", order_ts="1970-01-01", processed_at=LOAD_TIMES[1]),
]


@pytest.fixture
def reopen(spark, layout):
    append_loads(sales(spark, SALES_LINES), open_monthly_sales(spark, layout.state))
    return lambda: open_monthly_sales(spark, layout.state)


def test_rewrites_only_partitions_with_multiple_small_files_and_is_idempotent(reopen):
    june_files = reopen().read([JUNE]).inputFiles()
    assert collect_rows(compact(reopen())) == [(None, 2, 1), (JUNE, 1, 1), (JULY, 3, 1)]
    assert collect_rows(reopen().read().drop("order_month")) == sort_rows(SALES_LINES)
    assert reopen().read([JUNE]).inputFiles() == june_files

    version = reopen().version
    assert collect_rows(compact(reopen())) == [(None, 1, 1), (JUNE, 1, 1), (JULY, 1, 1)]
    assert reopen().version == version


def test_interrupted_compaction_does_not_lose_or_duplicate_rows(reopen, monkeypatch):
    monkeypatch.setattr(storage, "publish_text", Mock(side_effect=OSError("crash")))
    with pytest.raises(OSError, match="crash"):
        compact(reopen())
    assert collect_rows(reopen().read().drop("order_month")) == sort_rows(SALES_LINES)


def test_large_partition_compacts_into_multiple_files_meeting_size_threshold(
    spark, reopen
):
    min_file_bytes = 50_000
    sales_df = (
        sales(spark, [Sale("a")])
        .withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(20_000))))
        .withColumn("order_id", F.md5(F.col("n").cast("string")))
        .withColumn(
            "processed_at", F.col("processed_at") + F.make_dt_interval(F.col("n") % 25)
        )
    )
    append_loads(sales_df.drop("n"), reopen())
    compact(reopen(), min_file_bytes)
    july_df = reopen().read([JULY])
    file_sizes = [
        Path(urlsplit(file).path).stat().st_size for file in july_df.inputFiles()
    ]
    assert len(file_sizes) > 1 and min(file_sizes) >= min_file_bytes
    assert july_df.count() == 20_006


@pytest.mark.parametrize(("lot_rows", "n_sorted"), [(6, 8), (2, 2), (1, 0)])
def test_file_exceeding_row_limit_is_compacted_without_sorting(
    reopen, monkeypatch, lot_rows, n_sorted
):
    monkeypatch.setattr(compaction, "MAX_LOT_ROWS", lot_rows)
    table = reopen()
    sorted_write_spy = Mock(wraps=table._write)
    monkeypatch.setattr(table, "_write", sorted_write_spy)
    assert collect_rows(compact(table)) == [(None, 2, 1), (JUNE, 1, 1), (JULY, 3, 1)]
    assert [call.args[0].count() for call in sorted_write_spy.call_args_list] == [
        n_sorted
    ]
    assert collect_rows(reopen().read().drop("order_month")) == sort_rows(SALES_LINES)
    assert collect_rows(reopen().read([None]).drop("order_month")) == sort_rows(
        SALES_LINES[-2:]
    )
    compact(reopen())
    assert reopen().version == table.version == 2
