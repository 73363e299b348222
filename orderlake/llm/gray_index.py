"""A tree index over Gray-ordered 64-bit codes for Hamming distance search.

Adjacent codes in Gray order share most of their leading bits. Each node stores the bits common to
its subtree, and its children store only the remaining bits. A search accumulates Hamming distance
as it descends and prunes subtrees that exceed the threshold (Tang et al., EDBT 2015).
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

BITS = 64
ALL_BITS = np.uint64((1 << BITS) - 1)
FANOUT = 4
# Maximum number of (code, node) pairs per search batch.
MAX_FRONTIER_SIZE = 1 << 16


def gray_rank(code: Column) -> Column:
    """Return a code's rank in Gray order, as the prefix XOR from its most significant bit."""

    def xor_shift(acc: Column, shift: Column) -> Column:
        return acc.bitwiseXOR(F.call_function("shiftrightunsigned", acc, shift))

    return F.aggregate(F.lit([1, 2, 4, 8, 16, 32]), code, xor_shift)


class GrayIndex:
    """A search tree over Gray-ordered leaves. Each leaf's mask selects the bits to compare."""

    def __init__(self, patterns: np.ndarray, masks: np.ndarray | None = None):
        masks = np.full(len(patterns), ALL_BITS) if masks is None else masks
        self._levels = []
        while len(patterns) > 1:
            parent_patterns, parent_masks = common_bits(
                patterns, masks, np.arange(0, len(masks), FANOUT)
            )
            self._levels.append(
                (patterns, masks & ~np.repeat(parent_masks, FANOUT)[: len(masks)])
            )
            patterns, masks = parent_patterns, parent_masks
        self._levels.append((patterns, masks))

    def search(
        self, codes: np.ndarray, max_distance: int, prefix_bits: int = 0
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices of (code, leaf) pairs within Hamming distance ``max_distance``.

        The leading ``prefix_bits`` must match exactly. Pairs are yielded in bounded batches.
        """
        prefix_mask = ~(ALL_BITS >> prefix_bits)
        zeros = np.zeros(len(codes), np.int64)
        stack = [(len(self._levels) - 1, np.arange(len(codes)), zeros, zeros)]
        while stack:
            level, query_indices, nodes, distances = stack.pop()
            patterns, masks = self._levels[level]
            diff_bits = (codes[query_indices] ^ patterns[nodes]) & masks[nodes]
            distances = distances + np.bitwise_count(diff_bits)
            matches = np.flatnonzero(
                (distances <= max_distance) & ((diff_bits & prefix_mask) == 0)
            )
            if level == 0:
                yield query_indices[matches], nodes[matches]
                continue
            children = (nodes[matches, None] * FANOUT + np.arange(FANOUT)).ravel()
            in_bounds = children < len(self._levels[level - 1][0])
            children = children[in_bounds]
            parents = np.repeat(matches, FANOUT)[in_bounds]
            for start in range(0, len(children), MAX_FRONTIER_SIZE):
                batch = slice(start, start + MAX_FRONTIER_SIZE)
                batch_parents = parents[batch]
                stack.append(
                    (
                        level - 1,
                        query_indices[batch_parents],
                        children[batch],
                        distances[batch_parents],
                    )
                )

    @property
    def root(self) -> tuple[np.ndarray, np.ndarray]:
        """The pattern and mask common to all leaves, as single-element arrays."""
        return self._levels[-1]


def common_bits(
    patterns: np.ndarray, masks: np.ndarray, group_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pattern and mask of each group's common bits. Groups begin at ``group_starts``."""
    ones = np.bitwise_and.reduceat(patterns & masks, group_starts)
    zeros = np.bitwise_and.reduceat(~patterns & masks, group_starts)
    return ones, ones | zeros
