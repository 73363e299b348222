"""Null-safe joins that handle skewed join keys."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.operators.lots import target_partition_rows
from orderlake.workspace import materialize

BROADCAST_ROW_LIMIT = 1_000_000
# Expected sample size per target partition when detecting skewed keys.
SAMPLED_ROWS_PER_PARTITION = 100


def broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint if ``n_rows`` is within the limit, otherwise return ``df`` unchanged.

    Only the row count is checked, so ``df`` should be narrow.
    """
    return F.broadcast(df) if n_rows <= BROADCAST_ROW_LIMIT else df


def prefilter_by_keys(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], n_lookup_rows: int
) -> DataFrame:
    """Keep rows whose ``keys`` appear in ``lookup_df``, plus rare hash collisions.

    If ``n_lookup_rows`` is small, the key hashes are broadcast, so non-matching rows are dropped
    before any shuffle.
    """
    key_hash = F.xxhash64(*keys)
    hashes_df = broadcast_if_small(
        lookup_df.select(key_hash.alias("_key_hash")), n_lookup_rows
    )
    return df.join(hashes_df, key_hash == F.col("_key_hash"), "left_semi")


def all_equal(left: str, right: str, columns: Sequence[str]) -> Column:
    """Check two aliased DataFrames or structs for null-safe equality on all ``columns``."""
    return reduce(
        and_, (F.equal_null(f"{left}.{name}", f"{right}.{name}") for name in columns)
    )


def salted_full_outer_join(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Full outer join on ``keys``, returning the two sides as structs ``old`` and ``new``.

    ``new_df`` must have one row per key. AQE cannot split skewed keys in a full outer join, so the
    old rows of a skewed key are salted and its new row is replicated for each salt.
    """
    old_df, new_df = (
        side_df.select(F.struct(*keys).alias("key"), F.struct("*").alias(name))
        for side_df, name in ((old_df, "old"), (new_df, "new"))
    )
    skewed_keys_df = _find_skewed_keys(old_df)
    n_salts = F.coalesce("salts", F.lit(1))
    salted_df = old_df.join(skewed_keys_df, "key", "left").withColumn(
        "salt", F.pmod(F.xxhash64(F.spark_partition_id(), "old"), n_salts)
    )
    replicated_df = new_df.join(skewed_keys_df, "key", "left").withColumn(
        "salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    # A numeric leading join key makes both sides much faster to sort.
    salted_hash = F.xxhash64("key").bitwiseXOR(F.col("salt")).alias("route")
    joined_df = salted_df.select(salted_hash, "key", "old").join(
        replicated_df.select(salted_hash, "key", "new", "salts"),
        ["route", "key"],
        "full",
    )
    # Skewed keys always exist on the old side, so drop unmatched replicas: they are not new keys.
    return joined_df.filter(F.isnotnull("old") | F.isnull("salts")).select("old", "new")


def _find_skewed_keys(df: DataFrame) -> DataFrame:
    """Sample ``df`` to find keys that exceed the target partition size.

    Returns each skewed ``key`` with the number of ``salts`` it needs.
    """
    fraction = SAMPLED_ROWS_PER_PARTITION / target_partition_rows(
        df.sparkSession, df.count()
    )
    skewed_keys_df = (
        df.select("key")
        .sample(fraction, seed=0)
        .groupBy("key")
        .agg(F.ceil(F.count("*") / SAMPLED_ROWS_PER_PARTITION).alias("salts"))
        .filter(F.col("salts") > 1)
    )
    skewed_keys_df = materialize(skewed_keys_df, "crowded-keys")
    return broadcast_if_small(skewed_keys_df, skewed_keys_df.count())
