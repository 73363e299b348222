"""Item co-occurrence counts, computed without exploding each group into item pairs.

The counts are the product X^T X of the group-by-item indicator matrix. Items are split into
fixed-width tiles, and each task multiplies the tiles of the groups in its partition. A group of a
thousand items thus takes one row instead of half a million, and pair counts are aggregated before
the shuffle.
"""

from collections.abc import Callable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.joins import broadcast_if_small
from orderlake.operators.sequences import with_row_numbers
from orderlake.workspace import materialize

TILE_WIDTH = 1024
# Dense multiplication is cheaper for a group that updates more than this many cells of a block.
SPARSE_CELLS = 400

Batches = Iterator[pa.RecordBatch]


def rank_items(memberships_df: DataFrame) -> DataFrame:
    """Rank items by descending frequency, given distinct ``(group, item)`` rows.

    Returns each item with its group count (``groups``) and zero-based ``rank``.
    """
    counts_df = memberships_df.groupBy("item").agg(F.count("*").alias("groups"))
    rarity_df = counts_df.withColumn("rarity", -F.col("groups"))
    ranked_df = with_row_numbers(rarity_df, [], ["rarity", "item"], "rank")
    return materialize(ranked_df.drop("rarity"), "item-ranks")


def count_cooccurrences(
    memberships_df: DataFrame,
    items_df: DataFrame,
    min_groups: int = 1,
    tile_width: int = TILE_WIDTH,
) -> DataFrame:
    """Return the pairs ``item_a`` < ``item_b`` that co-occur in at least ``min_groups`` groups.

    ``together`` is the co-occurrence count. ``items_df`` is the output of :func:`rank_items` and
    supplies ``groups_a`` and ``groups_b``.
    """
    frequent_df = items_df.filter(F.col("groups") >= min_groups)
    n_items = frequent_df.count()
    frequent_df = broadcast_if_small(frequent_df, n_items)
    width = max(1, min(tile_width, n_items))
    n_tiles = max(1, -(-n_items // width))

    tiles_df = (
        memberships_df.join(frequent_df, "item")
        .groupBy("group", F.floor(F.col("rank") / width).alias("tile"))
        .agg(F.collect_list((F.col("rank") % width).cast("int")).alias("slots"))
    )
    counts_df = (
        _build_blocks(tiles_df, n_tiles)
        .withColumn("dense", F.size("left") * F.size("right") > SPARSE_CELLS)
        .mapInArrow(
            _make_block_multiplier(width, n_tiles),
            "rank_a long, rank_b long, together long",
        )
        .groupBy("rank_a", "rank_b")
        .agg(F.sum("together").alias("together"))
        .filter(F.col("together") >= min_groups)
    )
    for side in "ab":
        lookup_df = frequent_df.select("rank", F.struct("item", "groups")).toDF(
            f"rank_{side}", side
        )
        counts_df = counts_df.join(lookup_df, f"rank_{side}")
    first = F.least("a", "b")
    second = F.greatest("a", "b")
    return counts_df.select(
        first["item"].alias("item_a"),
        second["item"].alias("item_b"),
        "together",
        first["groups"].alias("groups_a"),
        second["groups"].alias("groups_b"),
    )


def _build_blocks(tiles_df: DataFrame, n_tiles: int) -> DataFrame:
    """Build each group's ``left`` and ``right`` operands for blocks on and above the diagonal."""
    diagonal_df = tiles_df.filter(F.size("slots") > 1).select(
        (F.col("tile") * (n_tiles + 1)).alias("block"),
        F.col("slots").alias("left"),
        F.col("slots").alias("right"),
    )
    if n_tiles == 1:
        return diagonal_df
    upper_df = (
        tiles_df.toDF("group", "row", "left")
        .join(tiles_df.toDF("group", "column", "right"), "group")
        .filter(F.col("row") < F.col("column"))
        .select(
            (F.col("row") * n_tiles + F.col("column")).alias("block"), "left", "right"
        )
    )
    return (
        diagonal_df.unionByName(upper_df)
        .hint("rebalance", "block")
        .sortWithinPartitions("block")
    )


def _make_block_multiplier(width: int, n_tiles: int) -> Callable[[Batches], Batches]:
    """Build the ``mapInArrow`` function that computes the block products.

    Closures are serialized by value, so executors do not need this package installed.
    """

    def split_by_block(batches: Batches) -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            block_ids = batch["block"].to_numpy()
            starts = np.flatnonzero(np.diff(block_ids, prepend=-1))
            for start, end in pairwise([*starts, len(block_ids)]):
                yield block_ids[start], batch.slice(start, end - start)

    def build_indicator_matrix(indices: pa.ListArray) -> np.ndarray:
        matrix = np.zeros((len(indices), width), np.float32)
        rows = np.repeat(np.arange(len(indices)), indices.value_lengths().to_numpy())
        matrix[rows, indices.flatten().to_numpy()] = 1
        return matrix

    def compute_dense_product(chunk: pa.RecordBatch) -> np.ndarray:
        return (
            build_indicator_matrix(chunk["left"]).T
            @ build_indicator_matrix(chunk["right"])
        ).astype(np.int64)

    def add_sparse_product(counts: np.ndarray, chunk: pa.RecordBatch) -> None:
        """Increment ``counts`` for each (left, right) index pair, vectorized across groups."""
        left, right = chunk["left"], chunk["right"]
        rows, columns = left.flatten().to_numpy(), right.flatten().to_numpy()
        lengths = right.value_lengths().to_numpy()
        starts, remaining = np.repeat(
            [lengths.cumsum() - lengths, lengths], left.value_lengths(), 1
        )
        while len(rows):
            remaining = remaining - 1
            np.add.at(counts, (rows, columns[starts + remaining]), 1)
            rows, starts, remaining = (
                values[remaining > 0] for values in (rows, starts, remaining)
            )

    def multiply_blocks(batches: Batches) -> Batches:
        for block_id, chunks in groupby(split_by_block(batches), itemgetter(0)):
            counts = np.zeros((width, width), np.int64)
            for _, chunk in chunks:
                is_dense = chunk["dense"].to_numpy(zero_copy_only=False)
                add_sparse_product(counts, chunk.filter(~is_dense))
                if is_dense.any():
                    counts += compute_dense_product(chunk.filter(is_dense))
            block_row, block_col = divmod(block_id, n_tiles)
            a, b = np.nonzero(np.triu(counts, 1) if block_row == block_col else counts)
            arrays = [a + block_row * width, b + block_col * width, counts[a, b]]
            yield pa.record_batch(arrays, names=["rank_a", "rank_b", "together"])

    return multiply_blocks
