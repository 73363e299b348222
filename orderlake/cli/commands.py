"""CLI command handlers. Each handler's docstring is also its help text."""

from argparse import Namespace
from datetime import date, timedelta
from itertools import islice

from pyspark.sql import DataFrame, SparkSession

from orderlake.errors import OrderLakeError
from orderlake.frames import materialize_report
from orderlake.functions import load_timestamp
from orderlake.layout import Layout
from orderlake.models.marts import revenue_by_product
from orderlake.operators.checks import check_freshness, enforce
from orderlake.plans import compaction
from orderlake.plans.batch_loading import open_published_sales, publish_batches
from orderlake.plans.cleaning import (
    backfill,
    read_clean,
    read_quarantine,
    verify_partitions,
)
from orderlake.plans.database_loading import load_sales_table
from orderlake.plans.exports import export_till_sales, full_refresh, load_database_day
from orderlake.plans.loading import load_days, open_sales
from orderlake.plans.modelling import attach_warehouse, build_models, check_models
from orderlake.plans.nightly import check_arrivals, run_nightly
from orderlake.plans.recleaning import reclean_changed
from orderlake.plans.repair import repair_quarantine
from orderlake.plans.upsert import open_merged_sales, upsert_orders
from orderlake.queries.index import discover_queries
from orderlake.schemas import RAW_ORDER_SCHEMA, SALES_SCHEMA, POS_SCHEMA
from orderlake.sources.csv_files import read_csv_inferred
from orderlake.sources.jdbc import DATABASE_SETTING, get_configured_database
from orderlake.sources.streams import stream_parquet
from orderlake.sources.tables import read_parquet_dataset
from orderlake.streaming.ingest import ingest_new_files, read_ingest_report
from orderlake.streaming.orders import start_dedup, start_latest_orders, start_routing
from orderlake.streaming.sales import start_daily_mart, start_hourly_totals
from orderlake.workspace import unique_suffix

# Reports are printed in pages so that a large one never has to fit in driver memory.
PAGE_ROWS = 1000

# Maps each streaming job to its start function and input schema.
STREAMING_JOBS = {
    "route": (start_routing, RAW_ORDER_SCHEMA),
    "dedup": (start_dedup, RAW_ORDER_SCHEMA),
    "latest": (start_latest_orders, RAW_ORDER_SCHEMA),
    "daily-mart": (start_daily_mart, SALES_SCHEMA),
    "hourly-totals": (start_hourly_totals, POS_SCHEMA),
}


def nightly(spark: SparkSession, args: Namespace) -> None:
    """Clean, verify and load daily batches, then publish and test the models."""
    result = run_nightly(
        spark,
        _build_layout(args),
        _requested_days(args),
        run_id=args.run_id,
        stop_after=args.stop_after,
        threshold=args.threshold,
        on_drift=args.on_drift,
        strict=args.strict,
    )
    _print_report(result.days)
    if result.tests is not None:
        _print_report(result.tests)
    result.enforce()


def arrivals(spark: SparkSession, args: Namespace) -> None:
    """Check that a file has landed for each day."""
    _require_checks_passed(
        check_arrivals(spark, _build_layout(args), _requested_days(args)), "arrival"
    )


def clean(spark: SparkSession, args: Namespace) -> None:
    """Validate and deduplicate daily batches, and write those that pass the quality gate."""
    _require_checks_passed(
        backfill(
            spark, _build_layout(args), _requested_days(args), threshold=args.threshold
        ),
        "cleaning",
    )


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Clean the daily batches that have received new files since the last run."""
    layout = _build_layout(args)
    run_id = unique_suffix()
    ingest_new_files(
        spark, layout, threshold=args.threshold, interval=args.interval, run_id=run_id
    ).awaitTermination()
    _output_result(
        read_ingest_report(spark, layout).orderBy("batch_date", ascending=False), args
    )
    enforce(read_ingest_report(spark, layout, run_id), "cleaning")


def reclean(spark: SparkSession, args: Namespace) -> None:
    """Reprocess daily batches whose files were added or replaced since they were last cleaned."""
    report = reclean_changed(
        spark, _build_layout(args), _requested_days(args), threshold=args.threshold
    )
    _require_checks_passed(report, "cleaning")


def verify(spark: SparkSession, args: Namespace) -> None:
    """Verify that each day's partition in storage contains clean orders."""
    _require_checks_passed(
        verify_partitions(spark, _build_layout(args).clean, _requested_days(args)),
        "verification",
    )


def repair(spark: SparkSession, args: Namespace) -> None:
    """Repair quarantined orders and move those that pass validation to a resubmission folder."""
    layout = _build_layout(args)
    quarantined = read_quarantine(spark, layout, _requested_days(args))
    repaired = repair_quarantine(quarantined, layout.quarantine, args.to)
    _print_report(repaired.groupBy("old_reason", "new_reason").count())


def load(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the given days in the sales table with their clean orders."""
    _require_checks_passed(
        load_days(
            spark, _build_layout(args), _requested_days(args), on_drift=args.on_drift
        ),
        "loading",
    )


def publish(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the given batches in the sales_by_batch table in a single transaction."""
    layout = _build_layout(args)
    days = _requested_days(args)
    catalog_table = layout.raw_table("sales_by_batch")
    table = open_published_sales(spark, catalog_table.location)
    report = publish_batches(
        read_clean(spark, layout, days), table, days, load_timestamp()
    )
    table.register(catalog_table)
    _require_checks_passed(report, "publishing")


def upsert(spark: SparkSession, args: Namespace) -> None:
    """Upsert the clean orders for the given days into the sales_by_order table."""
    layout = _build_layout(args)
    catalog_table = layout.raw_table("sales_by_order")
    table = open_merged_sales(spark, catalog_table.location)
    upsert_orders(
        read_clean(spark, layout, _requested_days(args)), table, load_timestamp()
    )
    table.register(catalog_table)


def load_database(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the given days in a JDBC sales table with their clean orders."""
    database = get_configured_database(spark)
    if database is None:
        raise OrderLakeError(f"set {DATABASE_SETTING} to the database's JDBC URL")
    layout = _build_layout(args)
    days = _requested_days(args)
    if args.by_batch:
        for day in days:
            load_database_day(spark, layout, day, database, args.table)
    else:
        report = load_sales_table(
            spark, layout, days, database, args.table, on_drift=args.on_drift
        )
        _require_checks_passed(report, "loading")


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact small files in the sales table."""
    layout = _build_layout(args)
    sales = open_sales(spark, layout)
    report = compaction.compact(sales, args.small_mib << 20)
    sales.register(layout.sales)
    _print_report(report.orderBy("partition"))


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Fully refresh a warehouse table from a Parquet dataset, replacing its data and schema."""
    full_refresh(spark, args.dataset, _build_layout(args).raw_table(args.table))


def models(spark: SparkSession, args: Namespace) -> None:
    """Publish the staging view and rebuild the daily store mart."""
    mart = build_models(spark, _attach_layout(spark, args), strict=args.strict)
    _output_result(mart.orderBy(mart.order_date.desc(), "store_id"), args)


def test(spark: SparkSession, args: Namespace) -> None:
    """Run the data tests on the published models."""
    _require_checks_passed(
        check_models(spark, _attach_layout(spark, args)), "data tests"
    )


def freshness(spark: SparkSession, args: Namespace) -> None:
    """Report the age of the latest load. A stale table is a warning, not a failure."""
    sales = spark.table(_attach_layout(spark, args).sales.name)
    _print_report(
        check_freshness(sales, warn_after=timedelta(hours=args.warn_after_hours))
    )


def revenue(spark: SparkSession, args: Namespace) -> None:
    """Sum the charged amounts per product over all landed files, before any cleaning."""
    landing = _build_layout(args).landing
    orders = read_csv_inferred(
        spark, landing, as_text=["product_name"], multiline=args.multiline
    )
    _output_result(revenue_by_product(orders).orderBy("revenue", ascending=False), args)


def export_tills(spark: SparkSession, args: Namespace) -> None:
    """Price a Parquet dataset of point-of-sale transactions and export it as a snapshot."""
    export_till_sales(read_parquet_dataset(spark, args.dataset), args.to)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on the Parquet files that arrive in a folder."""
    start, schema = STREAMING_JOBS[args.job]
    start(
        stream_parquet(spark, args.dataset, schema), args.to, args.interval
    ).awaitTermination()


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a folder of Parquet tables."""
    _output_result(discover_queries()[args.name](spark, args.data_dir), args)


def _build_layout(args: Namespace) -> Layout:
    return Layout.under(args.root, multiline=args.multiline)


def _attach_layout(spark: SparkSession, args: Namespace) -> Layout:
    layout = _build_layout(args)
    attach_warehouse(spark, layout)
    return layout


def _requested_days(args: Namespace) -> list[date]:
    return sorted({day for days in args.days for day in days})


def _output_result(result: DataFrame, args: Namespace) -> None:
    """Write the result as Parquet to ``--output`` if set, otherwise print it."""
    if args.output:
        result.write.parquet(args.output)
    else:
        _print_report(result)


def _print_report(report: DataFrame) -> None:
    """Print the full report as a table with a header row."""
    str_df = report.select(
        *(report[name].cast("string") for name in report.columns)
    ).fillna("NULL")
    rows = str_df.toLocalIterator()
    page = [report.columns, *islice(rows, PAGE_ROWS)]
    while page:
        widths = [max(map(len, cells)) for cells in zip(*page, strict=True)]
        for cells in page:
            print("|", " | ".join(map(str.ljust, cells, widths)), "|")
        page = list(islice(rows, PAGE_ROWS))
    print()


def _require_checks_passed(report: DataFrame, check_name: str) -> None:
    """Print a report with one row per day or check, failures first, and raise if any failed."""
    report = materialize_report(report.orderBy("passed", *report.columns))
    _print_report(report)
    enforce(report, check_name)
