"""Reading texts as numpy arrays inside a task."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Texts are handled in portions of about this size, which bounds the arrays made from them.
CHUNK_BYTES = 1 << 19

ASCII_WHITESPACE = b" \t\n\v\f\r"
LINE_FEED = ord("\n")

# The golden ratio in 64 bits, and the multipliers of the SplitMix64 finaliser.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
SPLITMIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def byte_lookup_table(members: bytes) -> np.ndarray:
    """A table that says for each byte value whether it is one of ``members``."""
    return np.isin(np.arange(256), list(members))


IS_NON_WHITESPACE = ~byte_lookup_table(ASCII_WHITESPACE)


def make_text_udf(
    measure: Callable[..., pa.Array | Sequence], returns: str
) -> Callable[..., Column]:
    """Turn a function of a list of UTF-8 texts into a function of a text column.

    ``measure`` gives one value of the type ``returns`` for each text; null arrives as empty. Any
    further columns arrive as lists too.
    """
    kind = DataType.fromDDL(returns)
    arrow_kind = to_arrow_type(kind)

    def measure_batch(*columns: pa.Array) -> pa.Array:
        results = [pa.array([], arrow_kind)]
        for portion in _iter_chunk_slices(columns[0]):
            values = measure(*(column[portion].to_pylist() for column in columns))
            is_arrow = isinstance(values, pa.Array)
            results.append(
                values.cast(arrow_kind) if is_arrow else pa.array(values, arrow_kind)
            )
        return pa.concat_arrays(results)

    # Marked as nondeterministic, the function is not copied into filters and so runs once per row.
    function = F.arrow_udf(measure_batch, kind).asNondeterministic()
    return lambda text, *others: function(
        F.coalesce(text, F.lit("")).cast("binary"), *others
    )


def _iter_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    start = size = 0
    for end, text in enumerate(texts, 1):
        size += text.as_buffer().size
        if size >= CHUNK_BYTES or end == len(texts):
            yield slice(start, end)
            start, size = end, 0


def concat_texts(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, each followed by a line feed, and the offsets that bound them."""
    data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    return data, prefix_sums(np.array([len(text) + 1 for text in texts], np.int64))


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """The sum before each value, and the sum of all. Unsigned values wrap around."""
    totals = np.zeros(
        len(values) + 1, np.uint64 if values.dtype == np.uint64 else np.int64
    )
    np.cumsum(values, out=totals[1:])
    return totals


def find_true_runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of true values starts, and where it ends (exclusive)."""
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return edges[::2], edges[1::2]


def positions_within_groups(sizes: np.ndarray) -> np.ndarray:
    """Each element's position in its group, for consecutive groups of the given sizes."""
    bounds = prefix_sums(sizes)
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], sizes)


def concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All numbers from each start up to its end (exclusive), one range after the other."""
    return np.repeat(starts, ends - starts) + positions_within_groups(ends - starts)


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The longest spans that the given ones cover, in order. Spans that touch become one."""
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = starts[1:] > ends[:-1]
    return np.append(starts[:1], starts[1:][gaps]), np.append(
        ends[:-1][gaps], ends[-1:]
    )


def remove_spans(text: bytes, starts: np.ndarray, ends: np.ndarray) -> bytes:
    """What is left of ``text`` between spans that are in order and apart."""
    return b"".join(text[a:b] for a, b in zip([0, *ends], [*starts, None], strict=True))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, so that every bit depends on all others."""
    values = values + GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), SPLITMIX_MULTIPLIERS, strict=True):
        values ^= values >> shift
        values *= multiplier
    return values ^ (values >> 31)


class RollingHash:
    """Polynomial hashes of any spans of a sequence, equal wherever the same values stand."""

    def __init__(self, values: np.ndarray):
        powers = np.cumprod(np.broadcast_to(GOLDEN_RATIO_64, len(values) + 1))
        self._sums = prefix_sums((values + np.uint64(1)) * powers[:-1])
        self._inverses = powers[::-1] * np.uint64(
            pow(int(GOLDEN_RATIO_64), -len(values), 1 << 64)
        )

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        return mix64((self._sums[ends] - self._sums[starts]) * self._inverses[starts])


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
