"""Streaming jobs on raw orders: routing, deduplication and latest-version upserts."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType

from orderlake.functions import (
    filing_date,
    first_row,
    hash_first,
    load_timestamp,
    order_key_date,
)
from orderlake.operators.dedup import DAILY_KEY, dedup_by_key
from orderlake.operators.validation import accepted_rows, rejected_rows, tag_rejects
from orderlake.schemas import DAILY_ORDER_SCHEMA, RAW_ORDER_SCHEMA, extend_schema
from orderlake.session import run_concurrently
from orderlake.sinks.versioned import VersionedTable
from orderlake.streaming.batches import (
    COMPACTION_THRESHOLD,
    batch_commit_metadata,
    is_batch_committed,
    find_existing_keys,
    start_foreach_batch,
)
from orderlake.workspace import cached

LATEST_ORDER_SCHEMA = extend_schema(
    RAW_ORDER_SCHEMA, versions=LongType(), key_month=DateType()
)


def start_routing(
    raw: DataFrame, root: str, interval: str | None = None
) -> StreamingQuery:
    """Route each order in a stream to either the ``accepted`` or the ``quarantine`` output."""
    return start_foreach_batch(raw, root, route_batch, interval)


def route_batch(raw: DataFrame, batch_id: int, root: str) -> None:
    """Write accepted and rejected rows to per-batch partitions, so replays are idempotent."""
    tagged_df = tag_rejects(raw)
    outputs = {
        "accepted": accepted_rows(tagged_df),
        "quarantine": rejected_rows(tagged_df),
    }
    writes = [
        partial(
            df.write.parquet, f"{root}/{output}/batch_id={batch_id}", mode="overwrite"
        )
        for output, df in outputs.items()
    ]
    run_concurrently(tagged_df.sparkSession, writes)


def read_routed_output(spark: SparkSession, root: str, output: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{output}").drop("batch_id")


def start_dedup(
    raw: DataFrame, root: str, interval: str | None = None
) -> StreamingQuery:
    """Append a stream's accepted orders to :func:`passed_orders`, deduplicated within each day."""
    return start_foreach_batch(raw, root, append_new_orders, interval)


def append_new_orders(raw: DataFrame, batch_id: int, root: str) -> None:
    """Append previously unseen orders, using the output table as the deduplication state.

    Existing keys are unioned with the batch and sort first, so incoming duplicates are dropped.
    """
    table = passed_orders(raw.sparkSession, root)
    if is_batch_committed(table, batch_id):
        return
    with cached(accepted_rows(tag_rejects(raw))) as accepted:
        existing_keys_df = find_existing_keys(table, accepted, DAILY_KEY)
        combined_df = accepted.unionByName(existing_keys_df, allowMissingColumns=True)
        deduped_df = dedup_by_key(
            combined_df, order_by=[F.asc_nulls_last("known"), "landed_at"]
        )
        table.commit(
            deduped_df.filter(F.isnull("known")), marks=batch_commit_metadata(batch_id)
        )


def passed_orders(spark: SparkSession, root: str) -> VersionedTable:
    return VersionedTable(spark, f"{root}/passed", DAILY_ORDER_SCHEMA, "batch_date")


def start_latest_orders(
    raw: DataFrame, root: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert each order's latest valid row, by ``landed_at``, into :func:`latest_orders`."""
    return start_foreach_batch(
        accepted_rows(tag_rejects(raw)), root, upsert_versions, interval
    )


def upsert_versions(accepted: DataFrame, batch_id: int, root: str) -> None:
    """Append the batch's latest version of each order, to be merged with stored ones on read."""
    table = latest_orders(accepted.sparkSession, root)
    if not is_batch_committed(table, batch_id):
        month = filing_date(order_key_date("order_id"), "month")
        updates_df = accepted.withColumns({"versions": F.lit(1), "key_month": month})
        table.commit(updates_df, marks=batch_commit_metadata(batch_id))


def latest_orders(spark: SparkSession, root: str) -> VersionedTable:
    """Open the table holding each order's latest row and its number of ``versions``.

    The table is partitioned by the month in the order id.
    """
    return VersionedTable(
        spark,
        f"{root}/latest",
        LATEST_ORDER_SCHEMA,
        "key_month",
        fold_at=COMPACTION_THRESHOLD,
        combine=_get_latest_versions,
    )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return each order's latest row and total version count, regardless of processing order."""
    return (
        versions.withColumn("age", load_timestamp(datetime.max) - F.col("landed_at"))
        .groupBy(*hash_first(["order_id"]), "key_month")
        .agg(
            first_row(["age", *RAW_ORDER_SCHEMA.names]).alias("winner"),
            F.sum("versions").alias("versions"),
        )
        .select(
            *(f"winner.{name}" for name in RAW_ORDER_SCHEMA.names),
            "versions",
            "key_month",
        )
    )
