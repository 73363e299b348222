"""Shared operator utilities: document keys, materialization and skew-aware joins."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.workspace import materialize, unique_suffix

BROADCAST_KEYS = 10_000
# Maximum number of 64-bit rows in a Bloom filter.
SIEVE_ROWS = 1 << 19
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Default word pattern: any run of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def document_key() -> Column:
    """Build the ``document`` join key. The text hash disambiguates null or duplicate ids."""
    return F.struct("doc_id", F.xxhash64("text").alias("digest")).alias("document")


def join_document_results(
    documents: DataFrame, results_df: DataFrame
) -> tuple[DataFrame, Column]:
    """Left join the documents to ``results_df``, which has at most one row per ``document``.

    Returns the joined DataFrame and the results as a struct column, null for unmatched rows and
    uniquely named to avoid clashing with the caller's columns. Results grow with the corpus, so
    this always uses a shuffled hash join. Building on the results side avoids sorting the texts.
    """
    col_name = f"findings_{unique_suffix()}"
    result = F.col(col_name)
    struct_df = results_df.select(F.struct("*").alias(col_name)).hint("shuffle_hash")
    return (
        documents.join(struct_df, document_key() == result["document"], "left"),
        result,
    )


def join_text_results(texts_df: DataFrame, results_df: DataFrame) -> DataFrame:
    """Inner join on ``document``, optimised for materialized results that match few texts."""
    return bloom_prefilter(texts_df, results_df, "document").join(
        results_df.hint("shuffle_hash"), "document"
    )


def quoted_columns(documents: DataFrame) -> list[Column]:
    """Return all columns, quoted to support names that contain dots or backticks."""
    return [F.col(f"`{name.replace('`', '``')}`") for name in documents.columns]


def columns_with_text(documents: DataFrame, text: Column) -> list[Column]:
    """Return all columns with ``text`` replaced and ``n_chars``, if present, recomputed."""
    replacements = {
        "text": text.alias("text"),
        "n_chars": F.length(text).cast("long").alias("n_chars"),
    }
    return list(map(replacements.get, documents.columns, quoted_columns(documents)))


def evaluate_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, however often the array functions in ``body`` use it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def hash_to_uniform(*cols: Column | str) -> Column:
    """Hash the given columns to a deterministic, uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / float(1 << 53)


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` to shared storage and clean up the shuffle files used to compute it."""
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_SETTING)
    conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return materialize(df, label)
    finally:
        conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def ensure_parallelism(documents: DataFrame) -> DataFrame:
    """Repartition stored documents into a new copy if scanning them would leave most cores idle.

    Each row group is read by one task, so smaller file splits cannot parallelise a few large ones.
    """
    n_cores = documents.sparkSession.sparkContext.defaultParallelism
    # Count in the JVM, since fetching the file names of a large corpus would take minutes.
    n_files = len(documents._jdf.inputFiles())
    partition_ids_df = documents.select(F.spark_partition_id()).distinct()
    if 2 * n_files >= n_cores or 2 * partition_ids_df.count() >= n_cores:
        return documents
    return store(documents.repartition(n_cores), "spread-documents")


def skew_aware_join(
    df: DataFrame, table: DataFrame, key: str, count_col: str
) -> DataFrame:
    """Join to a materialized ``table`` with one row per ``key`` and its row count in ``count_col``.

    Hot keys, with more than ``1 / BROADCAST_KEYS`` of all rows, are broadcast because there can be
    at most ``BROADCAST_KEYS`` of them. The rest are shuffled and are too small to cause stragglers.
    """
    n_keys, n_rows = table.agg(F.count("*"), F.sum(count_col)).first()
    if n_keys <= BROADCAST_KEYS:
        return df.join(F.broadcast(table), key)
    hot_keys_df = F.broadcast(table.filter(F.col(count_col) > n_rows / BROADCAST_KEYS))
    non_skewed_df = bloom_prefilter(df, table, key).join(hot_keys_df, key, "left_anti")
    return non_skewed_df.join(table, key).unionByName(df.join(hot_keys_df, key))


def bloom_prefilter(df: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` may be in a materialized ``table``, without shuffling ``df``.

    Broadcasts a fixed-size Bloom filter that sets one bit per key, so false positives are possible.
    If ``table`` is large enough to saturate the filter, all rows are returned.
    """
    if table.count() > 64 * SIEVE_ROWS:
        return df
    key_hash = F.xxhash64(key)
    slot = F.pmod(key_hash, SIEVE_ROWS)
    bit = F.shiftrightunsigned(key_hash, 58).cast("int")
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    bloom_df = table.groupBy(slot.alias("slot")).agg(F.bit_or(bit_mask).alias("flags"))
    might_contain = (slot == F.col("slot")) & (F.getbit("flags", bit) == 1)
    return df.join(F.broadcast(bloom_df), might_contain, "left_semi")


def task_count(spark: SparkSession, n_rows: int, rows_per_task: int) -> int:
    """Return the task count needed to stay within ``rows_per_task``, at least one per core."""
    return max(-(-n_rows // rows_per_task), spark.sparkContext.defaultParallelism)
