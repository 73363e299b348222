"""Helpers for intermediate results: shared scratch directories, lineage truncation and caching."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from orderlake.errors import OrderLakeError
from orderlake.layout import Layout
from orderlake.session import is_single_machine

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_root(spark: SparkSession) -> str:
    """The folder that all executors can reach, as the session's settings name it.

    Where they name none, a session on one machine gets a temporary folder, and a cluster a folder
    in its SQL warehouse, provided that this lies on shared storage.
    """
    sc = spark.sparkContext
    if root := spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir():
        return root.rstrip("/")
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    if is_single_machine(spark):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="orderlake-"))
    elif urlsplit(warehouse_dir).scheme not in ("", "file"):
        sc.setCheckpointDir(f"{warehouse_dir}/checkpoints")
    else:
        raise OrderLakeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path in the shared directory."""
    return f"{get_shared_root(spark)}/orderlake/{prefix}-{unique_suffix()}"


def unique_suffix() -> str:
    """Return a random suffix that keeps directory and table names unique across runs."""
    return uuid.uuid4().hex[:12]


def scratch_layout(
    spark: SparkSession, prefix: str, *, multiline: bool = False
) -> Layout:
    """Return an empty lake and warehouse layout with its own directories and namespaces."""
    suffix = unique_suffix()
    return Layout.under(
        new_scratch_path(spark, prefix),
        raw_namespace=f"raw_{suffix}",
        analytics_namespace=f"analytics_{suffix}",
        multiline=multiline,
    )


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write ``rows`` to the shared directory and read them back.

    This truncates the lineage, so recomputation after an executor is lost cannot change the rows.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, prefix)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across actions in a ``with`` block, and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
