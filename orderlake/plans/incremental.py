"""Incremental refresh of the daily store mart from an externally loaded sales table.

The source table has no change tracking, so new rows are detected with a load timestamp watermark.
"""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType

from orderlake.functions import filing_date, is_any_day, load_timestamp
from orderlake.models.marts import daily_store_sales
from orderlake.models.sales import with_written_date
from orderlake.models.staging import stage_sales
from orderlake.schemas import MART_SCHEMA, SALES_SCHEMA, extend_schema, with_date_fields
from orderlake.sinks.versioned import Day, VersionedTable
from orderlake.sources.tables import read_parquet_dataset

log = logging.getLogger(__name__)

REFRESHED_MART_SCHEMA = extend_schema(
    MART_SCHEMA, refreshed=BooleanType(), order_year=DateType()
)
DATED_SALES_SCHEMA = with_date_fields(SALES_SCHEMA, "order_date", "order_year")
WATERMARK_KEY = "newest_load"


def open_incremental_mart(spark: SparkSession, root: str) -> VersionedTable:
    """Open the mart table, which is partitioned by year because each day has few rows.

    ``refreshed`` flags the order dates that were recomputed since the last full build.
    """
    return VersionedTable(spark, root, REFRESHED_MART_SCHEMA, "order_year")


def store_by_order_date(sales: DataFrame, path: str) -> DataFrame:
    """Append sales lines to a Parquet dataset and return the full dataset.

    ``order_date`` is computed once, at write time. Rows are partitioned by year and sorted by
    order date, so a refresh can skip unaffected data.
    """
    sorted_sales = _with_order_year(with_written_date(sales)).sortWithinPartitions(
        "order_year", "order_date"
    )
    sorted_sales.write.partitionBy("order_year").mode("append").parquet(path)
    return read_parquet_dataset(sales.sparkSession, path, DATED_SALES_SCHEMA)


def build_mart(sales: DataFrame, mart: VersionedTable) -> None:
    """Rebuild the entire mart and record the latest load as its watermark."""
    commit_metadata = {WATERMARK_KEY: _compute_watermark(sales)}
    mart.commit(
        _aggregate_mart_rows(sales, refreshed=False),
        replace=mart.days,
        marks=commit_metadata,
    )


def refresh_mart(sales: DataFrame, mart: VersionedTable) -> list[Day]:
    """Recompute the order dates affected by loads since the last run, and return those dates.

    Each affected date is recomputed in full because distinct order counts are not additive across
    loads. The watermark (latest load timestamp and its row count) is saved in the same commit, so
    the refresh is idempotent and a load that was incomplete during the last run is reprocessed.
    """
    # A stored order date avoids parsing timestamps and scanning unaffected dates.
    if "order_date" not in sales.columns:
        sales = with_written_date(sales)
    new_lines = _filter_since_watermark(sales, mart.marks.get(WATERMARK_KEY))
    if not (new_watermark := _compute_watermark(new_lines)):
        return []
    year_by_date = dict(
        _with_order_year(new_lines.select("order_date").distinct()).collect()
    )
    is_affected_date = is_any_day("order_date", year_by_date)
    if ("order_year", "date") in sales.dtypes:
        sales = sales.filter(is_any_day("order_year", year_by_date.values()))
    refreshed_rows = _aggregate_mart_rows(
        sales.filter(is_affected_date), refreshed=True
    )
    mart.commit(
        refreshed_rows.unionByName(
            mart.read(year_by_date.values()).filter(~is_affected_date)
        ),
        replace=year_by_date.values(),
        marks={WATERMARK_KEY: new_watermark},
    )
    log.info("refreshed %d order dates of %s", len(year_by_date), mart.root)
    return list(year_by_date)


def _filter_since_watermark(sales: DataFrame, watermark: dict | None) -> DataFrame:
    if not watermark:
        return sales
    load_ts = sales.processed_at
    watermark_ts = load_timestamp(datetime.fromisoformat(watermark["at"]))
    was_complete = sales.filter(load_ts == watermark_ts).count() == watermark["lines"]
    return sales.filter(
        load_ts > watermark_ts if was_complete else load_ts >= watermark_ts
    )


def _compute_watermark(sales: DataFrame) -> dict | None:
    latest_load = (
        sales.groupBy("processed_at").count().orderBy(F.desc("processed_at")).first()
    )
    return latest_load and {
        "at": latest_load.processed_at.isoformat(),
        "lines": latest_load["count"],
    }


def _aggregate_mart_rows(sales: DataFrame, refreshed: bool) -> DataFrame:
    daily_sales = daily_store_sales(stage_sales(sales))
    return _with_order_year(daily_sales.withColumn("refreshed", F.lit(refreshed)))


def _with_order_year(df: DataFrame) -> DataFrame:
    return df.withColumn("order_year", filing_date("order_date", "year"))
