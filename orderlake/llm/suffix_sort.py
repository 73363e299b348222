"""Multikey quicksort for byte strings (Bentley and Sedgewick, SODA 1997)."""

from collections.abc import Sequence

import numpy as np

from orderlake.llm.arrays import positions_within_groups, prefix_sums

TOKEN_BYTES = 8


def sort_strings(strings: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort indices and the longest common prefix (LCP) array.

    Each LCP entry is the number of leading bytes a string shares with its sorted predecessor.
    """
    lengths = np.array([len(string) for string in strings], np.int64)
    n_tokens = lengths.max(initial=0) // TOKEN_BYTES + 2
    padded = np.array(strings, f"S{n_tokens * TOKEN_BYTES}").view(np.uint8)
    padded = padded.reshape(len(strings), n_tokens * TOKEN_BYTES)
    tokens = padded.view(">u8")
    # Store the length in the last token to distinguish padding from actual zero bytes.
    tokens[:, -1] = lengths
    order = multikey_quicksort(tokens)
    padded, lengths = padded[order], lengths[order]
    mismatches = padded[1:] != padded[:-1]
    mismatches[:, -1] = True
    lcp = np.zeros(len(strings), np.int64)
    lcp[1:] = np.minimum(
        mismatches.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1])
    )
    return order, lcp


def multikey_quicksort(tokens: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of a matrix lexicographically.

    Each segment is partitioned three ways around a pivot token, and only the partition equal to
    the pivot advances to the next token. All active segments are processed in one vectorised step.
    """
    n_rows, n_tokens = tokens.shape
    order = np.arange(n_rows)
    starts = np.array([0])
    sizes = np.array([n_rows])
    depths = np.array([0])
    rng = np.random.default_rng(0)
    while (is_active := (sizes > 1) & (depths < n_tokens)).any():
        starts = starts[is_active]
        sizes = sizes[is_active]
        depths = depths[is_active]
        segment_ids = np.repeat(np.arange(len(sizes)), sizes)
        positions = starts[segment_ids] + positions_within_groups(sizes)
        rows = order[positions]
        keys = tokens[rows, depths[segment_ids]]
        pivots = keys[prefix_sums(sizes)[:-1] + rng.integers(sizes)][segment_ids]
        partition_ids = 3 * segment_ids + (keys >= pivots) + (keys > pivots)
        order[positions] = rows[np.argsort(partition_ids, kind="stable")]
        partition_sizes = np.bincount(partition_ids, minlength=3 * len(sizes)).reshape(
            -1, 3
        )
        starts = (
            starts[:, None] + np.cumsum(partition_sizes, axis=1) - partition_sizes
        ).ravel()
        sizes = partition_sizes.ravel()
        depths = (depths[:, None] + [0, 1, 0]).ravel()
    return order
