"""``foreachBatch`` helpers for exactly-once writes to versioned tables."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake.functions import is_any_day
from orderlake.operators.joins import prefilter_by_keys
from orderlake.sinks.versioned import VersionedTable

LAST_BATCH_KEY = "last_batch"
# Compacting eight appends at a time rewrites a row about once per 4x growth of its partition.
COMPACTION_THRESHOLD = 8


def start_foreach_batch(
    stream_df: DataFrame,
    root: str,
    process_batch: Callable[[DataFrame, int, str], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch(batch_df, batch_id, root)`` on each micro-batch.

    It triggers every ``interval`` or, if none is given, processes the available input and stops.
    The checkpoint is stored under ``root`` with the output, since batch ids are only meaningful
    for that checkpoint.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(partial(process_batch, root=root))
        .trigger(**trigger)
        .option("checkpointLocation", f"{root}/progress")
        .start()
    )


def is_batch_committed(table: VersionedTable, batch_id: int) -> bool:
    """Return whether ``table`` already has the batch, as when Spark replays it after a crash."""
    return table.marks.get(LAST_BATCH_KEY, -1) >= batch_id


def batch_commit_metadata(batch_id: int) -> dict[str, int]:
    return {LAST_BATCH_KEY: batch_id}


def find_existing_keys(
    table: VersionedTable, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the stored ``keys`` that also occur in the batch, flagged as ``known``.

    The result may contain a few false positives. Only the batch's date partitions are read. Usually
    few batch rows fall in existing partitions, in which case their key hashes are broadcast to
    filter out the other stored keys before any shuffle.
    """
    date_column = table.day_column
    row_counts = (
        dict(batch_df.groupBy(date_column).count().collect()) if table.days else {}
    )
    overlapping_dates = table.days.intersection(row_counts)
    stored_keys_df = table.read(overlapping_dates).select(
        *dict.fromkeys([*keys, date_column]), F.lit(True).alias("known")
    )
    return prefilter_by_keys(
        stored_keys_df,
        batch_df.filter(is_any_day(date_column, overlapping_dates)),
        keys,
        sum(map(row_counts.get, overlapping_dates)),
    )
