"""Reprocess days whose source files have changed, e.g. after the shop sends a corrected file."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderlake.frames import create_local_df
from orderlake.layout import Layout
from orderlake.operators.gates import MAX_REJECT_RATE, WRITTEN
from orderlake.operators.validation import Rules
from orderlake.plans.cleaning import backfill
from orderlake.plans.ledger import files_last_cleaned
from orderlake.sources.day_folders import list_landed_files
from orderlake.storage import StoredFile

NOT_ARRIVED = "not_arrived"
UNCHANGED = "unchanged"
NEW = "new"
REPLACED = "replaced"


def detect_file_changes(
    spark: SparkSession, layout: Layout, days: Iterable[date]
) -> dict[date, str]:
    """Compare each day's landed files with those read by its last cleaning run.

    Only metadata is compared (name, size and modification time), so no file is opened. Empty files
    are included.
    """
    landed_files = list_landed_files(spark, layout.landing, days)
    processed_files = files_last_cleaned(spark, layout, landed_files)
    return {
        day: _classify_file_state(files, processed_files.get(day))
        for day, files in landed_files.items()
    }


def reclean_changed(
    spark: SparkSession,
    layout: Layout,
    days: Iterable[date],
    *,
    rules: Rules | None = None,
    threshold: float = MAX_REJECT_RATE,
) -> DataFrame:
    """Clean the days with new or replaced files, and return a report covering all ``days``.

    The report has each day's ``file_state`` and, if it was cleaned, the quality gate's ``outcome``.
    A day that fails the gate has ``passed`` set to false and is retried once its files change again.
    """
    file_states, outcomes = detect_file_changes(spark, layout, days), {}
    if changed_days := [
        day for day, state in file_states.items() if state in (NEW, REPLACED)
    ]:
        report = backfill(spark, layout, changed_days, rules=rules, threshold=threshold)
        outcomes = {row.batch_date: row.status for row in report.collect()}
    rows = [
        (day, state, outcomes.get(day), outcomes.get(day, WRITTEN) == WRITTEN)
        for day, state in file_states.items()
    ]
    return create_local_df(
        spark,
        rows,
        "batch_date date, file_state string, outcome string, passed boolean",
    )


def _classify_file_state(
    landed_files: list[StoredFile], processed_files: list[StoredFile] | None
) -> str:
    if not landed_files:
        return NOT_ARRIVED
    if not processed_files:
        return NEW
    return UNCHANGED if landed_files == processed_files else REPLACED
