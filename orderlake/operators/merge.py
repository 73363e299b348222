"""Upserts for table formats that do not support ``MERGE INTO``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.operators.joins import all_equal, salted_full_outer_join

INSERTED = "inserted"
UPDATED = "updated"
KEPT = "kept"


def merge_rows(
    target_df: DataFrame,
    source_df: DataFrame,
    *,
    on: Sequence[str],
    compare: Sequence[str],
    stamp: Sequence[str] = (),
    action: str = "merge_action",
) -> DataFrame:
    """Upsert ``source_df`` into ``target_df``, recording each row's outcome in column ``action``.

    The source must have one row per key. If a matched row differs in any ``compare`` column, its
    ``compare`` and ``stamp`` columns are updated from the source. Unmatched source rows are
    inserted, with null in any column that the source lacks. No rows are deleted, and all
    comparisons are null-safe.
    """
    is_insert = F.isnull("old")
    is_update = F.isnotnull("new") & ~all_equal("old", "new", compare)

    def merge_column(name: str) -> Column:
        if name not in source_df.columns:
            return F.col(f"old.{name}")
        use_source = is_insert | is_update if name in (*compare, *stamp) else is_insert
        return F.when(use_source, F.col(f"new.{name}")).otherwise(F.col(f"old.{name}"))

    return salted_full_outer_join(target_df, source_df, on).select(
        *(merge_column(name).alias(name) for name in target_df.columns),
        F.when(is_insert, INSERTED)
        .when(is_update, UPDATED)
        .otherwise(KEPT)
        .alias(action),
    )
