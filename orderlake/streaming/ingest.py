"""Streaming ingestion that cleans each date partition as its files arrive.

Deduplication and the quality gate apply to a whole day, so each micro-batch is cleaned together
with all earlier files for the same dates. This is idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake import storage
from orderlake.layout import Layout
from orderlake.operators.dedup import dedup_by_key
from orderlake.operators.gates import MAX_REJECT_RATE
from orderlake.operators.validation import Rules
from orderlake.plans.cleaning import clean_arrivals
from orderlake.sources.streams import stream_csv_days
from orderlake.streaming.batches import start_foreach_batch

GATE_RESULT_SCHEMA = """batch_date date, total long, clean long, rejected long,
    duplicates_removed long, passed boolean, batch_id long, run_id string"""


def ingest_new_files(
    spark: SparkSession,
    layout: Layout,
    *,
    rules: Rules | None = None,
    threshold: float = MAX_REJECT_RATE,
    interval: str | None = None,
    run_id: str = "",
) -> StreamingQuery:
    """Start cleaning dates that receive new files, recording quality gate results under ``run_id``.

    Files that are overwritten in place or contain only a header are not detected here;
    :func:`~orderlake.plans.recleaning.reclean_changed` picks them up.
    """

    def clean_affected_dates(batch_df: DataFrame, batch_id: int, root: str) -> None:
        report_df = clean_arrivals(
            spark, layout, batch_df, rules=rules, threshold=threshold
        )
        gate_results_df = report_df.withColumns(
            {"batch_id": F.lit(batch_id).cast("long"), "run_id": F.lit(run_id)}
        )
        gate_results_df.coalesce(1).write.mode("append").parquet(f"{root}/verdicts")

    stream_df = stream_csv_days(spark, layout.landing, multiline=layout.multiline)
    return start_foreach_batch(stream_df, _root(layout), clean_affected_dates, interval)


def read_ingest_report(
    spark: SparkSession, layout: Layout, run_id: str | None = None
) -> DataFrame:
    """Return the latest row counts and quality gate result per date, for all runs or for one."""
    results_path = f"{_root(layout)}/verdicts"
    storage.make_folder(spark, results_path)
    gate_results_df = spark.read.schema(GATE_RESULT_SCHEMA).parquet(results_path)
    if run_id is not None:
        gate_results_df = gate_results_df.filter(F.col("run_id") == run_id)
    latest_first = [F.desc("batch_id"), F.desc("total")]
    return dedup_by_key(gate_results_df, ["batch_date"], latest_first).drop(
        "batch_id", "run_id"
    )


def _root(layout: Layout) -> str:
    return f"{layout.state}/ingest"
