"""Select the suffixes that a sparse suffix array needs to find every duplicate window.

A window's *anchor* is the start of its minimizer (``lead``): the fixed-length substring with the
smallest hash (Roberts et al., Bioinformatics 2004). It depends only on the window's bytes, so
identical windows have the same anchor offset, and adjacent windows usually share an anchor.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from orderlake.llm.arrays import (
    CHUNK_BYTES,
    RollingHash,
    concat_texts,
    to_list_array,
    concat_ranges,
    find_true_runs,
    to_struct_array,
)

ANCHORS_SCHEMA = (
    "anchors array<struct<lead: long, anchor: int, n_before: short, n_after: short>>,"
    " periodic array<struct<start: int, end: int>>"
)
POSITION_MASK = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class ByteWindows:
    """Parameters for sliding windows of ``length`` bytes."""

    length: int

    @property
    def lead(self) -> int:
        """Minimizer length: long enough to be rare, short enough for many windows to share."""
        return -(-3 * self.length // 8)

    @property
    def slack(self) -> int:
        """Maximum byte offset of an anchor within its window."""
        return self.length - self.lead


def find_anchors(windows: ByteWindows, texts: list[bytes]) -> pa.StructArray:
    """Return each text's anchors with their minimizer hash and the byte range their windows cover.

    In text that repeats with a short period, nearly every position would be an anchor. Such a span
    is already known to repeat, so it is reported as ``periodic`` and keeps only its first anchor.
    """
    data, offsets = concat_texts(texts)
    chunk_results = (
        _scan_chunk(windows, data, offsets, pos)
        for pos in range(0, len(data), CHUNK_BYTES)
    )
    (minimizer_hashes, anchors, starts, ends), periodic = map(
        np.hstack, zip(*chunk_results, strict=True)
    )

    def get_text_starts(positions: np.ndarray) -> np.ndarray:
        return offsets[offsets.searchsorted(positions, "right") - 1]

    anchor_structs = to_struct_array(
        lead=minimizer_hashes,
        anchor=anchors - get_text_starts(anchors),
        n_before=anchors - starts,
        n_after=ends - anchors,
    )
    start, end = periodic - get_text_starts(periodic[0])
    return to_struct_array(
        anchors=to_list_array(anchor_structs, anchors.searchsorted(offsets)),
        periodic=to_list_array(
            to_struct_array(start=start, end=end), periodic[0].searchsorted(offsets)
        ),
    )


def _scan_chunk(
    windows: ByteWindows, data: np.ndarray, text_offsets: np.ndarray, offset: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find the anchors and periodic spans of the windows that start in one chunk.

    The anchor array has rows (minimizer hash, position, start, end); the span array (start, end).
    """
    data = data[offset : offset + CHUNK_BYTES + windows.length]
    rolling_hash = RollingHash(data)
    kgram_hashes = rolling_hash.of(
        slice(None, -windows.lead), slice(windows.lead, None)
    )
    text_starts = np.clip(text_offsets[:-1] - offset, 0, CHUNK_BYTES)
    positions = concat_ranges(
        text_starts,
        np.clip(text_offsets[1:] - windows.length - offset, text_starts, CHUNK_BYTES),
    )
    window_anchors = _leftmost_minima(kgram_hashes, windows.slack + 1)[positions]
    run_bounds = np.flatnonzero(np.diff(window_anchors, prepend=-1, append=-1))
    anchors = window_anchors[run_bounds[:-1]]
    starts = positions[run_bounds[:-1]]
    ends = positions[run_bounds[1:] - 1] + windows.length

    first_idx, last_idx = _periodic_runs(
        data, rolling_hash.of(starts, ends), starts, ends
    )
    anchor_data = np.vstack(
        [
            kgram_hashes[anchors].view(np.int64),
            np.stack([anchors, starts, ends]) + offset,
        ]
    )
    periodic = np.stack([starts[first_idx], ends[last_idx]]) + offset
    return (
        np.delete(anchor_data, concat_ranges(first_idx + 1, last_idx + 1), axis=1),
        periodic,
    )


def _leftmost_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the leftmost argmin of each window of ``width`` hashes, by their upper 32 bits."""
    minima = (hashes & ~POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width += step
    return (minima & POSITION_MASK).view(np.int64)


def _periodic_runs(
    data: np.ndarray, digests: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of each run of overlapping, byte-identical spans."""
    first_idx, last_idx = find_true_runs(
        (digests[1:] == digests[:-1]) & (starts[1:] < ends[:-1])
    )

    def is_periodic(first: int, last: int) -> bool:
        run = slice(first, last + 1)
        period = starts[first + 1] - starts[first]
        run_bytes = data[starts[first] : ends[last]]
        evenly_spaced = (np.diff([starts[run], ends[run]]) == period).all()
        return evenly_spaced and np.array_equal(run_bytes[period:], run_bytes[:-period])

    verified = np.fromiter(map(is_periodic, first_idx, last_idx), bool)
    return first_idx[verified], last_idx[verified]
